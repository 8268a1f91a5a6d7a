"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has a bit set where more than half of the text's shingle hashes have
it.  Two fingerprints within ``radius`` differing bits agree wholly on at least two
of ``radius + 2`` slices of the 64 bits, so fingerprints are dealt to one bucket per
pair of slices, and no link can be missed.  Equal fingerprints are merged first.

Inside a bucket the fingerprints stand as 64 bit planes, one bit of every
fingerprint per plane.  A probe is compared with the whole block at once: each
plane adds its differences to a carry-save counter, also held as planes, and the
block is left as soon as every remaining fingerprint is past the radius.  A block
returns the tree that connects its members, never all pairs.  Buckets beyond
``BLOCK`` fingerprints are split, and every two parts meet in a task of their own.

Rules for odd rows: a null text counts as empty, and texts without words share the
fingerprint zero, which links like any other; a null doc_id takes part but never
names a component unless nothing else is in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from .common import per_text, row_key, table, text_or_empty
from .components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
BLOCK = 2048
SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CHUNK = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer (zero without words)."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each whole text as a long column."""
    ship_library(docs.sparkSession)
    prints = per_text(lambda t: fingerprint(t, shingle_words), "long", text_or_empty(text))
    return docs.withColumn(output, prints)


def bit_planes(values: np.ndarray) -> list[int]:
    """Plane k holds bit k of every value, value i at bit i of the plane."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rows = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(r.tobytes(), "little") for r in rows]


def within_radius(planes: list[int], probe: int, radius: int, lanes: int) -> int:
    """The lanes whose value differs from ``probe`` in at most ``radius`` bits."""
    counters = [0] * (radius + 1).bit_length()
    for k, plane in enumerate(planes):
        carry = (plane ^ lanes if probe >> k & 1 else plane) & lanes
        for i, held in enumerate(counters):
            counters[i], carry = held ^ carry, held & carry
            if not carry:
                break
        past = _above(counters, radius)
        if past:
            lanes &= ~past
            if not lanes:
                return 0
            counters = [c & lanes for c in counters]
    return lanes


def _above(counters: list[int], radius: int) -> int:
    """Lanes whose count is ``radius + 1``; counts rise by one, so none passes it unseen."""
    hit = -1
    for i, held in enumerate(counters):
        hit &= held if (radius + 1) >> i & 1 else ~held
    return hit


def connect_block(values: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect all values within ``radius`` of one another, as a forest."""
    planes = bit_planes(values)
    numbers = [int(v) & 0xFFFFFFFFFFFFFFFF for v in values]
    waiting = (1 << len(numbers)) - 1
    links = []
    while waiting:
        low = waiting & -waiting
        waiting ^= low
        queue = [low.bit_length() - 1]
        while queue and waiting:
            lane = queue.pop()
            near = within_radius(planes, numbers[lane], radius, waiting)
            waiting &= ~near
            while near:
                low = near & -near
                near ^= low
                other = low.bit_length() - 1
                links.append((int(values[lane]), int(values[other])))
                queue.append(other)
    return links


def _slice_masks(radius: int) -> list[int]:
    """One mask per pair of slices, as signed 64-bit integers."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    slices = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(slices, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _connect_sorted(radius: int):
    keys = ["slot", "part_a", "part_b", "key"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            k = pdf[keys].to_numpy()
            cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
            bounds = [0, *cuts.tolist()]
            values = pdf["value"].to_numpy(np.int64)
            links = [x for lo, hi in zip(bounds, bounds[1:]) if hi - lo > 1
                     for x in connect_block(values[lo:hi], radius)]
            held = pdf.iloc[bounds[-1]:]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if held is not None and len(held) > 1:
            yield pd.DataFrame(connect_block(held["value"].to_numpy(np.int64), radius),
                               columns=["a", "b"], dtype="int64")
    return run


def link_fingerprints(values: DataFrame, column: str, radius: int = RADIUS) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all within ``radius`` bits.

    ``values`` holds each fingerprint once.
    """
    ship_library(values.sparkSession)
    v = F.col(column)
    masks = _slice_masks(radius)
    slots = values.select(v.alias("value"), F.posexplode(F.array(*[
        v.bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("slot", "key"))
    crowded = slots.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), parts).cast("int")
    meeting = F.when(parts < 2, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), parts - 1), lambda p: (p != own)))
    shared = (slots.join(crowded, ["slot", "key"])
              .select("slot", "key", "value", own.alias("own"), F.explode(meeting).alias("other"))
              .select("slot", "key", "value", F.least("own", "other").alias("part_a"),
                      F.greatest("own", "other").alias("part_b")))
    keys = ["slot", "key", "part_a", "part_b"]
    return (shared.repartition(*keys).sortWithinPartitions(*keys, "value")
            .mapInPandas(_connect_sorted(radius), "a long, b long"))


def duplicate_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Columns fingerprint and component_id for every distinct fingerprint.

    ``prints`` has doc_id and fingerprint; component_id is the smallest doc_id
    among all documents that can be reached over links.
    """
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(link_fingerprints(distinct, "fingerprint", radius), "a", "b")
    members = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(least, "root").select("fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    prints = cut_lineage(add_fingerprints(docs).select("doc_id", "fingerprint"))
    return prints.join(duplicate_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each duplicate group: that with the smallest id, then the smallest text hash."""
    columns = docs.columns
    id_key, text_key = row_key("doc_id", "text")
    prints = cut_lineage(add_fingerprints(docs.select("doc_id", "text"))
                         .select("doc_id", id_key.alias("_id"), text_key.alias("_text"), "fingerprint"))
    groups = prints.join(duplicate_groups(prints), "fingerprint")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_text", "_id")
    kept = (groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
            .agg(F.min(rank).alias("first")).select("first._id", "first._text"))
    return (docs.withColumns({"_id": id_key, "_text": text_key}).join(kept, ["_id", "_text"])
            .dropDuplicates(["_id", "_text"]).select(*columns))
