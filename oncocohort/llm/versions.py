"""Document fingerprints that tell what changed: invertible Bloom lookup sketches.

A text is cut into short paragraphs (sentences, or stretches of at most 120
characters), and each distinct one into a digest that carries its own check bits.  A
sketch adds every digest to one cell in each of three parts: cells hold the XOR of
their digests and a count.  Subtracting the sketches of two versions cancels what
they share.  Cells with a single digest left give it away, which frees further cells,
until the differing digests are all recovered.  Versions whose sketch cannot be
emptied are tried again with a larger one, until none is left.

Fingerprints are sketches of a fixed size, made on one row.  To compare versions, the
sketches are tables of filled cells that grow with the texts.  They are dealt by row
once; a part is peeled at a time, so no digest is found twice, and each step adds up
cells where they are.

Rules for odd rows: a null text counts as empty, has an empty sketch and is wholly
like another empty text; a paragraph that repeats counts once; equal texts have equal
fingerprints.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import let, text_or_empty

PARAGRAPH = r"[^.!?\n]{1,120}+[.!?\n]*+|[.!?\n]++"
PARTS = 3
CELLS = 24
LEAST_WIDTH = 64
PEEL_STEPS = 9
TASK_DIGESTS = 200_000
BROADCAST_ROWS = 1_000_000
CHECK_BITS = 16
_CHECK = (1 << CHECK_BITS) - 1


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, CHECK_BITS)).bitwiseAND(F.lit(_CHECK).cast("long"))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; the low bits check the others."""
    def digest(paragraph: Column) -> Column:
        high = F.xxhash64(paragraph).bitwiseAND(F.lit(~_CHECK).cast("long"))
        return high.bitwiseOR(_check(high))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), digest))


def _cell(at: Column, key: Column, n: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), key.alias("key"), n.cast("int").alias("n"))


def _spread(digests: Column, cells: Column) -> Column:
    """The entries that digests (key, n) make in their three cells."""
    width = (cells / PARTS).cast("int")
    return F.flatten(F.transform(digests, lambda d: F.array(*[
        _cell(F.pmod(F.xxhash64(d["key"], F.lit(part)), width) + width * part, d["key"], d["n"])
        for part in range(PARTS)])))


def _add_up(entries: Column) -> Column:
    """One entry per cell, its keys joined by XOR and its counts summed; empty cells are left out."""
    def total(e: Column) -> Column:
        first = F.element_at(e, F.lit(1))
        none = F.struct(F.lit(0).cast("long").alias("key"), F.lit(0).alias("n"))
        return F.aggregate(e, none, lambda s, x: F.struct(
            s["key"].bitwiseXOR(x["key"]).alias("key"), (s["n"] + x["n"]).alias("n")),
            lambda s: _cell(first["at"], s["key"], s["n"]))

    def join(e: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(e)), lambda i: (i == 1) | (
            F.get(e, i - 1)["at"] != F.get(e, i - 2)["at"]))
        return let(starts, lambda at: F.transform(at, lambda i, k: total(
            F.slice(e, i, F.coalesce(F.get(at, k + 1), F.size(e) + 1) - i))))

    cells = F.when(F.size(entries) > 0, let(F.sort_array(entries), join)).otherwise(entries)
    return F.filter(cells, lambda c: (c["n"] != 0) | (c["key"] != 0))


def sketch(digests: Column, cells: Column) -> Column:
    """The filled cells (at, key, n) of a set of digests, a third of ``cells`` in each part."""
    return _add_up(_spread(F.transform(digests, lambda d: F.struct(d.alias("key"), F.lit(1).alias("n"))), cells))


def _place(key: Column, part: int, width: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(part)), width)


def _join_cells(entries: DataFrame) -> DataFrame:
    """One row per filled cell: keys joined by XOR, counts summed."""
    return entries.groupBy("row", "pair", "width", "part", "at").agg(
        F.bit_xor("key").alias("key"), F.sum("n").alias("n")).filter((F.col("n") != 0) | (F.col("key") != 0))


def _entry(part: int, at: Column, n: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), at.alias("at"), F.col("key"), n.alias("n"))


def subtracted_sketches(digests: DataFrame) -> DataFrame:
    """The filled cells of each pair's subtracted sketch.

    ``digests`` has row, pair, width (cells in each part), key, and n: 1 for a digest
    of the first version and -1 for one of the second.
    """
    cells = F.array(*[_entry(p, _place(F.col("key"), p, F.col("width")), F.col("n")) for p in range(PARTS)])
    return _join_cells(digests.select("row", "pair", "width", F.inline(cells)))


def peel(cells: DataFrame, part: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one part out of all their cells.

    They stay as rows of part ``PARTS``, placed by their own value.
    """
    key, n = F.col("key"), F.col("n")
    alone = (F.col("part") == part) & (F.abs(n) == 1) & (
        key.bitwiseAND(F.lit(_CHECK).cast("long")) == _check(key))
    others = [_entry(p, _place(key, p, F.col("width")), -n) for p in range(PARTS) if p != part]
    same = F.struct("part", "at", "key", "n")
    return _join_cells(cells.select("row", "pair", "width", F.inline(
        F.when(alone, F.array(_entry(PARTS, key, n), *others)).otherwise(F.array(same)))))


def changed_paragraphs(digests: DataFrame) -> DataFrame:
    """row, pair, key and n of the digests recovered from subtracted sketches, and what could not be (``part`` < PARTS)."""
    cells = subtracted_sketches(digests)
    for step in range(PEEL_STEPS):
        cells = peel(cells, step % PARTS)
    return cells


def _signed(digests: str, n: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("key"), F.lit(n).cast("long").alias("n")))


def count_changed(sets: DataFrame) -> DataFrame:
    """row, pair and how many digests only one of two sets holds, for each pair where any does.

    ``sets`` has row, ``before`` and ``others``, an array of (pair, after).
    """
    total = F.size("before") + F.size("after")
    digests = sets.select("before", F.inline("others")).agg(F.sum(total)).first()[0] or 0
    tasks = max(math.ceil(digests / TASK_DIGESTS), sets.sparkSession.sparkContext.defaultParallelism)
    width = F.greatest(F.lit(LEAST_WIDTH), total).cast("long")
    signed = F.concat(_signed("before", 1), _signed("after", -1))
    done, tried, scale = [], sets, 1
    while True:
        pairs = tried.repartition(tasks, "row").select("row", "before", F.inline("others"))
        counted = cut_lineage(changed_paragraphs(pairs.select("row", "pair", (width * scale).alias("width"), F.inline(signed)))
                              .groupBy("row", "pair").agg(F.count(F.lit(1)).alias("changed"),
                                                          F.min("part").alias("least")))
        still_open = counted.filter(F.col("least") < PARTS).groupBy("row").agg(F.collect_set("pair").alias("open"))
        done.append(counted.filter(F.col("least") == PARTS).drop("least"))
        n_open = still_open.count()
        if not n_open:
            return reduce(DataFrame.union, done)
        wanted = F.broadcast(still_open) if n_open <= BROADCAST_ROWS else still_open
        tried = sets.join(wanted, "row").select("row", "before", F.filter(
            "others", lambda o: F.array_contains("open", o["pair"])).alias("others"))
        scale *= 2


def likeness(total: Column, changed: Column) -> Column:
    """The share of the paragraphs of two versions that both hold, from 0 to 1."""
    return F.when(total == 0, 1.0).otherwise((total - changed) / (total + changed))


def written(cells: Column) -> Column:
    """A sketch as text: place, count and key of each filled cell in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["at"]), 2, "0"), F.lpad(F.hex(c["n"]), 4, "0"), F.lpad(F.hex(c["key"]), 16, "0"))), ""))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited version, and compare them.

    ``docs`` has doc_id, text, edited and next_text.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness of text and
    edited text) and near_next (of text and next_text).
    """
    texts = {"text": "_a", "edited": "_b", "next_text": "_c"}
    cut = cut_lineage(docs.select("doc_id", F.length(text_or_empty()).cast("long").alias("n_chars"),
                      F.sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
                      *[paragraph_digests(text_or_empty(t)).alias(d) for t, d in texts.items()])
                      .withColumn("row", F.monotonically_increasing_id()))
    near = {"near_edited": "_b", "near_next": "_c"}
    changed = count_changed(cut.select("row", F.col("_a").alias("before"), F.array(*[
        F.struct(F.lit(name).alias("pair"), F.col(other).alias("after")) for name, other in near.items()]).alias("others")))
    changed = changed.groupBy("row").agg(*[
        F.max(F.when(F.col("pair") == name, F.col("changed"))).alias(f"_{name}") for name in near])
    cells = F.lit(CELLS)
    marked = cut.select("row", "doc_id", "n_chars", "edited_sha256", written(sketch(F.col("_a"), cells)).alias("fingerprint"),
                        written(sketch(F.col("_b"), cells)).alias("edited_fingerprint"),
                        *[(F.size("_a") + F.size(other)).alias(name) for name, other in near.items()])
    return marked.join(changed, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        *[likeness(F.col(name), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in near])
