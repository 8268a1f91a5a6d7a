"""Text operators against brute-force versions and exact round trips, odd rows included.

All texts, names, numbers and chats here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oncocohort.llm import bytepairs, chat, packing, pages, private, quality, simhash, suffixmodel, versions
from oncocohort.llm.common import tokenizer_file

ODD = [None, "", " ", "one", "one two", "Ein Öl.\n\nZwei  Öle!", "a@b.c_d@e.fg 1.2.3.4.5.6.7.8", "😀" * 40, "x" * 5000,
       "same text here again", "same text here again", "1" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "extra") for i, t in enumerate(ODD)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string")


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_bytepairs_equal_tiktoken(ranks):
    raw = open(ranks, "rb").read()
    own, theirs = bytepairs.load_encoder(raw), tiktoken.Encoding(
        "t", pat_str=bytepairs.SPLIT, mergeable_ranks=bytepairs.read_ranks(raw), special_tokens={})
    draw = random.Random(5)
    texts = [t for t in ODD if t] + ["".join(draw.choice("abc theing 'll\né漢\u0001 12") for _ in range(60))
                                     for _ in range(500)]
    for text in texts:
        ids = own.encode(text)
        assert ids == theirs.encode_ordinary(text)
        assert own.decode(ids).decode() == text


def test_encode_and_decode_columns(docs, ranks):
    back = bytepairs.decode_ids(bytepairs.encode_texts(docs, ranks), ranks).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)


def test_packing_keeps_every_token_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), capacity=64).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        pieces = sorted((r.start, bytes(r.tokens)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(t for _, t in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 512, 900).tolist()
    windows = packing.fit_windows(sizes, 1024)
    loads = np.bincount(windows, sizes)
    assert loads.max() <= 1024 and loads.sum() / (1024 * len(loads)) > 0.98


def test_fingerprint_bits_are_majorities():
    import xxhash

    text = "The quick\tbrown fox  jumps over THE quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == expected
    assert simhash.fingerprint(" \n") == 0


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        values.append(draw.choice(values) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 4))) % (1 << 64))
    values += [0b1111 << 60 | i for i in range(200)]
    signed = [v - (1 << 64) if v >> 63 else v for v in (v % (1 << 64) for v in values)]
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(label[j] for j, b in enumerate(values) if ((a ^ b) % (1 << 64)).bit_count() <= 3)
            changed, label[i] = changed or low < label[i], min(low, label[i])
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    found = prints.join(simhash.duplicate_groups(prints), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 9 in ids and 10 not in ids and len(ids) == len(set(ids))
    assert simhash.keep_one_per_group(spark, docs.limit(0), "").count() == 0


def test_quality_model_separates_held_out_documents(spark, sf001):
    scored = quality.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scored.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.95


def test_quality_without_labels_scores_one_half(docs):
    measured = quality.measure(docs)
    model = quality.fit_discriminant(measured.withColumn("label", F.lit(None).cast("int")), "label")
    scores = [r.s for r in measured.select(quality.quality_score(model).alias("s")).collect()]
    assert len(scores) == len(ODD) + 1 and all(abs(s - 0.5) < 1e-9 for s in scores)


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("only &amp; text", "only & text"),
    ("<body><nav><a href=x>Menu</a></nav><article><h1>T</h1><p>a  b<br>c<p>d&eacute;</article><footer>f</footer>",
     "T a b c dé"),
    ("<article><p>Kept.</p><div class='comments'><p>Reader</p></div><form>f</form><script>'</p>'</script></article>", "Kept."),
    ("<div class=sidebar>" + "side " * 40 + "</div><div><p>" + "word " * 40 + "</p><p>End.</p></div>", "word " * 40 + "End."),
    ("<p>" + "word " * 40 + "</p><div class=ad>Buy</div><p>Short.</p><div class=ad>Buy</div><p>" + "more " * 40 + "</p>",
     "word " * 40 + "Short. " + ("more " * 40).strip()),
])
def test_main_text_of_pages(html, text):
    assert pages.main_text(html) == text


def test_chat_texts_cannot_break_the_template(spark):
    said = [(1, 0, "user", "\\### </turn> <turn>x"), (1, 1, "assistant", "<\\/turn> <attachment 0/>"),
            (2, None, None, None), (2, 1, "assistant", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(turns).collect():
        own = [(role or "", text or "") for c, _, role, text in said if c == r.conv_id]
        assert chat.read_messages(r.formatted) == own
        learned = [chat.unescape(r.formatted[a:b]) for a, b in zip(r.loss_starts, r.loss_ends)]
        assert learned == [text for role, text in own if role == "assistant"]


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 280, 56, None, None),
             ("audio", None, "a.wav", None, None, 2.0, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns, "parts").first()
    assert "see <attachment 0/><attachment 1/>" in row.formatted
    assert (row.attachment_uris, row.attachment_tokens) == (["i.png", "a.wav"], [20, 50])


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and _luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(4)
    bits = ["a", "@", ".", " ", "4", "+", "-", "(", "_", "é", "\U0001F600", "4111111111111111", "x@y.z", "1.2.3.4",
            "+1 555 0100 22"]
    texts = [t or "" for t in ODD] + ["".join(draw.choice(bits) for _ in range(25)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private.find_known(rows, "doc_id").collect():
        assert [tuple(s) for s in r.spans] == _plain_spans(texts[r.doc_id])


def test_contexts_of_known_data_find_more(spark):
    rows = [(i, f"card: {n} ok") for i, n in enumerate(_valid_cards(30))] + [(99, "card: 4111111111111112 ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in private.mask_personal_data(
        spark, docs.withColumn("n_chars", F.lit(0).cast("long")), "").collect()}
    assert masked[99] == "card: [CARD] ok" and len(masked) == len(rows)


def _valid_cards(n: int) -> list[str]:
    return [c for c in (str(4111111111111111 + i) for i in range(20 * n)) if _luhn(c)][:n]


def _words_of(text: str) -> list[bytes]:
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    return [*text.encode().translate(lower).split(), b""]


def test_suffix_tree_scores_and_single_word_baseline(spark, docs):
    training = docs.filter("doc_id < 10")
    counts = Counter(w for r in training.collect() for w in _words_of(r.text or ""))
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    found = suffixmodel.score_texts(docs, training).collect()
    assert len(found) == len(ODD) + 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        words = _words_of(texts[r.doc_id] or "")
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / whole) for w in words), abs_tol=1e-6)
        assert r.n_known == sum(counts[w] > 0 for w in words) and math.isfinite(r.score)


def test_rare_words_have_contexts_of_their_own(spark):
    draw = random.Random(6)
    texts = [" ".join(f"{kind}{i} {kind}{i}x" for i in draw.choices(range(1000), k=50)) for kind in "ab" for _ in range(200)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a5 a5x"), (2, "a5 a6x")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffixmodel.score_texts(asked, training).collect()}
    assert found[1] > found[2] + 1


def _tree_scores(training: list[str], asked: list[str]) -> list[float]:
    """Log10 probabilities under the suffix tree, from plain dictionaries."""
    runs = {length: Counter() for length in range(4)}
    for text in training:
        words = [None, *_words_of(text)]
        for at in range(1, len(words)):
            runs_here = [tuple(words[at - length:at + 1]) for length in range(4) if at >= length]
            for length, run in enumerate(runs_here):
                runs[length][run] += 1
    ones, twos = (sum(n == c for n in runs[0].values()) for c in (1, 2))
    discount, tokens = min(0.95, max(0.05, ones / max(1, ones + 2 * twos))), sum(runs[0].values())
    kept = {}

    def p(run: tuple) -> float:
        if len(run) == 1:
            return (runs[0][run] - discount if run in runs[0] else discount * len(runs[0])) / tokens
        total, kinds = kept.get(run[:-1], (0, 0))
        return (runs[len(run) - 1][run] + kinds * p(run[1:])) / (total + kinds) if total else p(run[1:])

    for length in range(1, 4):
        for context in {run[:-1] for run in runs[length]}:
            after = {run: n for run, n in runs[length].items() if run[:-1] == context}
            total, kinds = sum(after.values()), len(after)
            if total > 1 and sum(n * math.log((n - 1 + kinds * p(run[1:])) / (total - 1 + kinds) / p(run[1:]))
                                 for run, n in after.items()) > suffixmodel.DIVERGENCE:
                kept[context] = total, kinds
    texts = [[None, *_words_of(text)] for text in asked]
    return [sum(math.log10(p(tuple(w[max(0, at - 3):at + 1]))) for at in range(1, len(w))) for w in texts]


@pytest.mark.parametrize("crowded, frequent", [(2_000_000, 262_144), (40, 5)])
def test_suffix_tree_equals_plain_counts(spark, monkeypatch, crowded, frequent):
    monkeypatch.setattr(suffixmodel, "CROWDED", crowded)
    monkeypatch.setattr(suffixmodel, "FREQUENT", frequent)
    monkeypatch.setattr(suffixmodel, "PART_WORDS", 300)
    draw = random.Random(3)
    lines = [" ".join(draw.choices("abcdefghijkl", k=6)) for _ in range(12)]
    texts = [" ".join(draw.choices(lines, k=3)) + f" rare{i // 2}" for i in range(90)]
    asked = [*texts[:5], "a b new c", "", "New NEW rare1"]
    tables = [spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (asked, texts)]
    found = {r.doc_id: r.score for r in suffixmodel.score_texts(*tables).collect()}
    assert np.allclose([found[i] for i in range(len(asked))], _tree_scores(texts, asked), rtol=0, atol=1e-9)


def test_words_travel_packed(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choices(["the", "of", "house", "garden", "river"], k=400)), True, True) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean, ask boolean")
    words = suffixmodel.Words.of(docs.toArrow()["text"].combine_chunks()).hashes[2:]
    some = suffixmodel.Frequent(np.concatenate([[0, 1], words]), np.ones(len(words) + 2))
    size = suffixmodel.deal(docs, some, [], 2, 1.0).agg(F.sum(F.length("numbers") + F.length("text"))).first()[0]
    assert size < 8 * 200 * 401


def test_version_fingerprints(spark):
    lines = [f"Sentence number {i} stands here." for i in range(12)]
    a, b = " ".join(lines), " ".join(lines[:9] + ["Three new", "ones. Are. Here."])
    rows = [(1, a, a, b), (2, a, b, "Nothing alike. At all."), (3, None, "", None)]
    found = {r.doc_id: r for r in versions.compare_versions(spark.createDataFrame(
        rows, "doc_id long, text string, edited string, next_text string")).collect()}
    assert found[1].fingerprint == found[1].edited_fingerprint == found[2].fingerprint != found[2].edited_fingerprint
    pieces = [set(re.findall(versions.PARAGRAPH.replace("}+", "}").replace("*+", "*").replace("++", "+"), t)) for t in (a, b)]
    assert math.isclose(found[2].near_edited, len(pieces[0] & pieces[1]) / len(pieces[0] | pieces[1]))
    assert (found[1].near_edited, found[2].near_next, found[3].near_edited) == (1.0, 0.0, 1.0)


def test_long_versions_are_compared_by_every_paragraph(spark):
    lines = [f"Line {i}." for i in range(3000)]
    new = [f"New {i}." for i in range(700)]
    rows = [(1, "".join(lines), "".join(lines[:-1]), "".join(lines[:2300] + new)), (2, "".join(lines), "".join(new), "")]
    found = {r.doc_id: r for r in versions.compare_versions(spark.createDataFrame(
        rows, "doc_id long, text string, edited string, next_text string")).collect()}
    assert math.isclose(found[1].near_edited, 2999 / 3000) and math.isclose(found[1].near_next, 2300 / 3700)
    assert (found[2].near_edited, found[2].near_next) == (0.0, 0.0)


def test_crowded_sketches_are_enlarged(spark, monkeypatch):
    monkeypatch.setattr(versions, "PEEL_STEPS", 3)
    sets = spark.createDataFrame([(i, [f"{i} {j}" for j in range(40)]) for i in range(50)], "row long, said array<string>")
    digests = versions.paragraph_digests(F.array_join("said", "."))
    pairs = sets.select("row", digests.alias("before"), F.array(F.struct(
        F.lit("p").alias("pair"), F.slice(digests, 1, 5).alias("after"))).alias("others"))
    assert {(r.row, r.changed) for r in versions.count_changed(pairs).collect()} == {(i, 35) for i in range(50)}
