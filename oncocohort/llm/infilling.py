"""Fill-in-middle training texts from seekable compressed frames.

A text is stored as independent zstandard frames of whole lines, followed by a table
that gives for each frame its compressed size and the lines and characters up to its
end, and whether the text holds a marker.  The table sits in a skippable frame, so any zstandard reader sees just the text.
To cut a text at two lines, only the frames that hold the cuts are decompressed; the
others move into the output as they are.  Digests read the frames one after another,
so a long text is never held whole in a second form.

The cuts and the form follow from a hash of the document's id, so a rerun gives the
same output.  A text that is empty, or holds a marker of its own, stays plain.

Rules for odd rows: a null text counts as empty; a null id is hashed as an empty id;
rows that repeat are transformed alike; an empty table gives an empty result; a column
of ``docs`` with the name of the output is replaced, and every other one is kept.
"""

from __future__ import annotations

import hashlib
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .common import table, text_or_empty

LINES = re.compile(r"[^\n]*\n|[^\n]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 1 << 16
SKIPPABLE = 0x184D2A5E
SEED = 7


class Frames:
    """A text as compressed frames with running counts of lines and characters."""

    def __init__(self, bodies: list[bytes] = (), lines: list[int] = (), chars: list[int] = (), marked: bool = False):
        self.bodies, self.lines, self.chars, self.marked = list(bodies), list(lines), list(chars), marked

    def add(self, body: bytes, lines: int, chars: int) -> None:
        self.bodies.append(body)
        self.lines.append(lines + (self.lines[-1] if self.lines else 0))
        self.chars.append(chars + (self.chars[-1] if self.chars else 0))

    def add_text(self, text: str, lines: int) -> None:
        if text:
            self.add(zstandard.compress(text.encode(), 1), lines, len(text))

    @classmethod
    def of_text(cls, text: str, frame_chars: int = FRAME_CHARS) -> Frames:
        """Frames of whole lines that end with the line in which ``frame_chars`` is reached."""
        frames = cls(marked=any(m in text for m in (PREFIX, SUFFIX, MIDDLE)))
        start, lines, end = 0, 0, 0
        for line in LINES.finditer(text):
            lines, end = lines + 1, line.end()
            if end - start >= frame_chars:
                frames.add_text(text[start:end], lines)
                start, lines = end, 0
        frames.add_text(text[start:end], lines)
        return frames

    def to_bytes(self) -> bytes:
        rows = b"".join(struct.pack("<QQQ", len(b), n, c) for b, n, c in zip(self.bodies, self.lines, self.chars))
        return b"".join([*self.bodies, struct.pack("<II", SKIPPABLE, len(rows) + 5), rows,
                         struct.pack("<?I", self.marked, len(self.bodies))])

    @classmethod
    def from_bytes(cls, stored: bytes) -> Frames:
        marked, count = struct.unpack("<?I", stored[-5:])
        rows = list(struct.iter_unpack("<QQQ", stored[len(stored) - 5 - 24 * count:-5]))
        bodies, at = [], 0
        for size, _, _ in rows:
            bodies.append(stored[at:at + size])
            at += size
        return cls(bodies, [r[1] for r in rows], [r[2] for r in rows], marked)

    def size(self) -> tuple[int, int]:
        """Lines and characters of the whole text."""
        return (self.lines[-1], self.chars[-1]) if self.bodies else (0, 0)

    def read(self) -> Iterator[bytes]:
        """The text, frame by frame, as UTF-8."""
        return map(zstandard.decompress, self.bodies)

    def text(self) -> str:
        return b"".join(self.read()).decode()

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.read():
            digest.update(part)
        return digest.hexdigest()

    def split(self, line: int) -> tuple[Frames, Frames]:
        """The text's first ``line`` lines and the rest; at most one frame is decompressed."""
        at = bisect_left(self.lines, line) if line else 0
        before, after = Frames(), Frames()
        for i, body in enumerate(self.bodies):
            lines = self.lines[i] - (self.lines[i - 1] if i else 0)
            chars = self.chars[i] - (self.chars[i - 1] if i else 0)
            first = line - (self.lines[i - 1] if i else 0)
            if i == at and 0 < first < lines:
                text = zstandard.decompress(body).decode()
                cut = 0
                for _ in range(first):
                    cut = text.index("\n", cut) + 1
                before.add_text(text[:cut], first)
                after.add_text(text[cut:], lines - first)
            else:
                (before if line and i <= at else after).add(body, lines, chars)
        return before, after


def joined(parts: list[str | Frames]) -> Frames:
    """Frames of the parts in order; markers are given as plain strings and count no lines."""
    whole = Frames()
    for part in parts:
        if isinstance(part, str):
            whole.add_text(part, 0)
            continue
        for i, body in enumerate(part.bodies):
            whole.add(body, part.lines[i] - (part.lines[i - 1] if i else 0),
                      part.chars[i] - (part.chars[i - 1] if i else 0))
    return whole


def rearranged(frames: Frames, key: str, rate: int, suffix_first: int) -> tuple[str, int | None, int | None, Frames]:
    """Form, characters of prefix and middle, and the output of one text.

    ``rate`` is the percentage of texts to transform, ``suffix_first`` the percentage of
    those that start with the suffix ("spm") instead of the prefix ("psm").
    """
    digest = hashlib.sha256(f"{SEED}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    lines, chars = frames.size()
    if not chars or frames.marked or h3 % 100 >= rate:
        return "plain", None, None, frames
    first, second = sorted((h1 % (lines + 1), h2 % (lines + 1)))
    prefix, rest = frames.split(first)
    middle, suffix = rest.split(second - first)
    if h4 % 100 < suffix_first:
        form, order = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    else:
        form, order = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
    return form, prefix.size()[1], middle.size()[1], joined(order)


def restored_text(output: str, form: str) -> str:
    """The original text, from an output and its form alone."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    left, right = rest[len(PREFIX):].split(SUFFIX if form == "psm" else PREFIX)
    prefix, suffix = (left, right) if form == "psm" else (right, left)
    return prefix + middle + suffix


def store_frames(docs: DataFrame, text: str = "text", output: str = "frames",
                 frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``docs`` with each whole text as seekable frames in the binary column ``output``."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("binary")
    def store(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([Frames.of_text(t, frame_chars).to_bytes() for t in texts], dtype="object")

    return docs.withColumn(output, store(text_or_empty(text)))


def fill_in_middle(framed: DataFrame, key: str = "doc_id", frames: str = "frames", output: str = "infilling",
                   rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``framed`` with a struct ``output``: lines, form, prefix_chars, middle_chars and the output's frames."""
    ship_library(framed.sparkSession)

    @F.pandas_udf("lines long, form string, prefix_chars long, middle_chars long, frames binary")
    def transform(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, stored in batches:
            rows = []
            for k, body in zip(keys, stored):
                source = Frames.from_bytes(body)
                form, prefix, middle, made = rearranged(source, k, rate, suffix_first)
                rows.append((source.size()[0], form, prefix, middle, made.to_bytes()))
            found = pd.DataFrame(rows, columns=["lines", "form", "prefix_chars", "middle_chars", "frames"])
            yield found.astype({"lines": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return framed.withColumn(output, transform(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(frames)))


def frame_texts(frames: Column | str) -> Column:
    """The texts of a column of frames."""

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for stored in batches:
            yield pd.Series([Frames.from_bytes(b).text() for b in stored], dtype="object")

    return read(frames)


def output_digests(frames: Column, form: Column) -> Column:
    """SHA-256 of each output, read frame by frame, and of the text restored from it."""

    @F.pandas_udf("output string, restored string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for stored, forms in batches:
            rows = []
            for body, kind in zip(stored, forms):
                made = Frames.from_bytes(body)
                rows.append((made.sha256(), hashlib.sha256(restored_text(made.text(), kind).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["output", "restored"], dtype="object")

    return digest(frames, form)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for infilling; its cuts, form and the digests of output and restored text."""
    framed = store_frames(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    made = fill_in_middle(framed).select("doc_id", "infilling.*")
    digests = output_digests(F.col("frames"), F.col("form"))
    return made.withColumn("sha256", digests).select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.col("sha256.output").alias("output_sha256"), F.col("sha256.restored").alias("restored_sha256"))
