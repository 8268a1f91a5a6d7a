"""Fill-in-middle outputs against a plain version that cuts the text itself.  All texts are made up."""

from __future__ import annotations

import hashlib
import io
import re

import pytest
import zstandard

from oncocohort.llm import infilling

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc\n", "x<S>y\nz", "Öl\n漢字\n😀\n" * 40, "long " * 900 + "\nend",
         *["".join(f"line {i} of {n}\n" for i in range(n)) for n in range(1, 30)], "same\ntext", "same\ntext"]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("frame_chars", [1, 20, 1 << 16])
def test_equals_plain_version(spark, frame_chars):
    rows = [(i, t, "kept", 1) for i, t in enumerate(TEXTS)] + [(None, "no\nid\nhere", "kept", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, infilling int")
    made = infilling.fill_in_middle(infilling.store_frames(docs, frame_chars=frame_chars))
    out = made.select("doc_id", "text", "form", "infilling.*", infilling.frame_texts("infilling.frames").alias("output"),
                      infilling.output_digests(made.infilling.frames, made.infilling.form).alias("sha")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r[2] == "kept"
        assert (r.lines, r[4], r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text)
        assert r.sha.output == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.sha.restored == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_only_cut_frames_are_decompressed(monkeypatch):
    frames = infilling.Frames.of_text("".join(f"{i}\n" for i in range(1000)), 100)
    read = []
    plain = zstandard.decompress
    monkeypatch.setattr(infilling.zstandard, "decompress", lambda body: read.append(1) or plain(body))
    before, after = frames.split(457)
    assert len(frames.bodies) > 30 and len(read) == 1
    assert before.text() + after.text() == frames.text() and before.size()[0] == 457


def test_frames_are_readable_without_their_table():
    text = "one\ntwo\nthree\n" * 50
    stored = infilling.Frames.of_text(text, 40).to_bytes()
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(stored), read_across_frames=True)
    assert reader.read().decode() == text


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(infilling.store_frames(empty)).count() == 0
