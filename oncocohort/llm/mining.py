"""Hard negatives from blocks of vectors along a Hilbert curve.

Candidates are ordered along a Hilbert curve through their leading components and cut
into blocks.  A block is one row of a Parquet table: its vectors packed together, and a
zone map with the smallest and largest value of each component.  Anchors are packed the
same way into parts.  Interval arithmetic on two zone maps bounds every product between
a part and a block, so only pairs that can matter are read; inside a pair the block's
zone map bounds each anchor's products before any is worked out.

A first pass finds each anchor's positives, the best rows of its own label.  Each positive
then opens a window of scores just below its own, and a second pass reads the blocks that
can reach one of the anchor's windows.  Each pair of part and block returns at most the
wanted number of rows per window, so the result is exact and no list of all pairs exists.

Rules for odd rows: rows without an id or label, and vectors that are null or hold null or
non-finite components, take no part; of rows that repeat an id the smallest label and
vector count; vectors of different dimension are not compared; ties go to the smaller id;
scores past the range of a long stop at its ends.  A table without anchors gives an empty
result.  Columns of ``rows`` other than the three named ones are ignored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import running_sums
from ..session import shared_dir, ship_library

BLOCK_ROWS = 8192
PART_ROWS = 2048
CURVE_COMPONENTS = 6
CURVE_BITS = 5
SALTS = 32
PRODUCT_ROWS = 256
TOP = 2 ** 63 - 1
BLOCK = ("block long, dims int, low array<double>, high array<double>, ids binary, labels binary, vectors binary")
EXACT = float(2 ** 53)
SLACK = 1e-9


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole coordinates below 2**bits."""
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            upper = (x[:, i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(upper, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    index = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | x[:, i] >> level & 1
    return index


def labelled_vectors(rows: DataFrame, scale: float, key: str, vector: str, label: str) -> DataFrame:
    """id, label, v (components as floor(scale * x)) and dims of every usable row."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def whole(c: Column) -> Column:
        scaled = c.cast("double") * scale
        return F.when(F.abs(scaled) < EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    usable = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & finite)
    return (usable.groupBy(F.col(key).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).cast("long").alias("label"), F.transform(x, whole).alias("v"))).alias("row"))
            .select("id", "row.label", "row.v", F.size("row.v").alias("dims")))


def on_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their position ``cell`` on the Hilbert curve."""
    lead = [F.coalesce(F.try_element_at("v", F.lit(i + 1)), F.lit(0.0)) for i in range(CURVE_COMPONENTS)]
    ends = vectors.agg(F.array(*map(F.min, lead)).alias("low"), F.array(*map(F.max, lead)).alias("high")).first()
    low = np.array([0.0 if c is None else c for c in ends.low])
    span = np.array([0.0 if c is None else c for c in ends.high]) - low

    @F.pandas_udf("long")
    def position(values: pd.Series) -> pd.Series:
        if values.empty:
            return pd.Series([], dtype="int64")
        share = (np.stack(values.to_numpy()) - low) / np.where(span > 0, span, 1.0)
        cells = np.minimum((share * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_index(cells, CURVE_BITS))

    return vectors.withColumn("cell", position(F.array(*lead)))


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    """One row for a group of vectors: ids, labels and components packed, with the zone map."""
    group = group.sort_values("id")
    v = np.stack(group["v"].to_numpy())
    exact = np.float32 if np.abs(v).max(initial=0) < 2 ** 24 else np.float64
    return pd.DataFrame({
        "block": [group["id"].iloc[0]], "dims": [v.shape[1]], "low": [v.min(axis=0)], "high": [v.max(axis=0)],
        "ids": [group["id"].to_numpy(np.int64).tobytes()], "labels": [group["label"].to_numpy(np.int64).tobytes()],
        "vectors": [v.astype(exact).tobytes()]})


def _unpack(ids: bytes, labels: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    kind = np.float32 if len(vectors) == 4 * len(names) * dims else np.float64
    return names, np.frombuffer(labels, np.int64), np.frombuffer(vectors, kind).reshape(-1, dims).astype(np.float64)


def zoned_blocks(placed: DataFrame, rows: int) -> DataFrame:
    """Vectors packed along the curve, one row per block of about ``rows`` of them, named by its smallest id.

    Block limits follow from counts per cell.  A cell with more rows than a block, such as
    many copies of one vector, is cut by id.
    """
    cells = placed.groupBy("dims", "cell").agg(F.count(F.lit(1)).alias("n"))
    ordered = running_sums(cells, "cell", ["n"], ["dims"],
                           bucket_by=F.shiftright("cell", CURVE_COMPONENTS * CURVE_BITS // 2))
    limits = ordered.select("dims", "cell", F.floor((F.col("cum_n") - F.col("n")) / rows).alias("run"),
                            F.ceil(F.col("n") / rows).alias("slices"),
                            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = placed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(
        limits, ["dims", "cell", "salt"])
    alone = F.when(F.col("slices") > 1, F.col("cell")).otherwise(-1)
    return dealt.select("id", "label", "v", "dims", "run", alone.alias("alone"),
                        F.pmod(F.xxhash64(F.lit(1), "id"), "slices").alias("slice")).groupBy(
        "dims", "run", "alone", "slice").applyInPandas(_pack, BLOCK)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; past 2**53 in whole numbers, kept within the range of a long."""
    longest = [np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (queries, candidates)]
    if longest[0] * longest[1] < EXACT:
        return queries @ candidates.T
    whole = np.vectorize(int, otypes=[object])
    return np.maximum(np.minimum(whole(queries).dot(whole(candidates).T), TOP), -TOP - 1)


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> list[int]:
    """Positions of the ``count`` highest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > count and scores.dtype != object:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return sorted(at.tolist(), key=lambda i: (-scores[i], ids[i]))[:count]


def best_in_windows(part: tuple, asked: np.ndarray, lows: np.ndarray, highs: np.ndarray, block: tuple,
                    zone: tuple[np.ndarray, np.ndarray], same_label: bool, count: int) -> list[tuple[int, int, int, int]]:
    """(anchor, window, id, score): for each window of scores of an anchor, its best rows in one block.

    ``asked`` names the anchor of each window from ``lows`` to ``highs``; a window is known
    by its upper end.  Anchors whose products with the zone map miss all their windows are skipped.
    """
    (anchors, own_labels, q), (ids, labels, c) = part, block
    at = np.searchsorted(anchors, asked)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    most, least = up @ zone[1] + down @ zone[0], up @ zone[0] + down @ zone[1]
    slack = SLACK * (np.abs(most) + np.abs(least))
    open_to = ((most + slack)[at] >= lows) & ((least - slack)[at] <= highs)
    found = []
    positions = np.unique(at[open_to])
    for start in range(0, len(positions), PRODUCT_ROWS):
        chosen = positions[start:start + PRODUCT_ROWS]
        for i, scores in zip(chosen, products(q[chosen], c)):
            fits = np.flatnonzero(((labels == own_labels[i]) == same_label) & (ids != anchors[i]))
            for w in np.flatnonzero((at == i) & open_to):
                inside = fits[(scores[fits] >= lows[w]) & (scores[fits] <= highs[w])]
                found += [(int(anchors[i]), int(highs[w]), int(ids[inside[j]]), int(scores[inside[j]]))
                          for j in _first(scores[inside], ids[inside], count)]
    return found


def search_blocks(parts: DataFrame, windows: DataFrame, blocks: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each window of scores: anchor_id, part, window, rank, id and score.

    ``windows`` holds for each part the arrays asked, lows and highs.  Only pairs of part and
    block whose zone maps allow a product inside some window are joined with their vectors.
    """
    wide = [F.transform(F.arrays_zip(F.col("p.low").alias("a"), F.col("p.high").alias("b"), F.col("c.low").alias("c"),
                                     F.col("c.high").alias("d")),
                        lambda z: end(z["a"] * z["c"], z["a"] * z["d"], z["b"] * z["c"], z["b"] * z["d"]))
            for end in (F.least, F.greatest)]
    least, most = (F.aggregate(w, F.lit(0.0), lambda a, x: a + x) for w in wide)
    slack = SLACK * (F.abs(least) + F.abs(most))
    zones = parts.select("block", "dims", "low", "high").join(windows, "block").select(
        "*", F.array_min("lows").alias("from"), F.array_max("highs").alias("to"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")).alias("p")
    others = blocks.select("block", "dims", "low", "high", F.pmod(F.xxhash64("block"), F.lit(SALTS)).alias("salt")).alias("c")
    pairs = zones.join(others, (F.col("p.dims") == F.col("c.dims")) & (F.col("p.salt") == F.col("c.salt"))).filter(
        (most + slack >= F.col("p.from")) & (least - slack <= F.col("p.to"))).select(
        F.col("p.block").alias("part"), F.col("c.block").alias("block"), "asked", "lows", "highs")
    packed = parts.select(F.col("block").alias("part"), *[F.col(c).alias(f"part_{c}") for c in ("ids", "labels", "vectors")])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                found = best_in_windows(
                    _unpack(r.part_ids, r.part_labels, r.part_vectors, r.dims), r.asked, r.lows, r.highs,
                    _unpack(r.ids, r.labels, r.vectors, r.dims), (r.low, r.high), same_label, count)
                yield pd.DataFrame([(f[0], r.part, *f[1:]) for f in found],
                                   columns=["anchor_id", "part", "window", "id", "score"], dtype="int64")

    met = pairs.join(packed, "part").join(blocks, "block").mapInPandas(
        search, "anchor_id long, part long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _open_windows(parts: DataFrame, count: int) -> DataFrame:
    """For each anchor a window from its ``count``-th best product within its own part upwards."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids, labels, v = _unpack(r.ids, r.labels, r.vectors, r.dims)
                lows = np.full(len(ids), -TOP - 1, np.int64)
                for start in range(0, len(ids), PRODUCT_ROWS):
                    for i, scores in enumerate(products(v[start:start + PRODUCT_ROWS], v), start):
                        others = scores[(labels == labels[i]) & (ids != ids[i])]
                        if len(others) >= count:
                            lows[i] = int(np.sort(others)[-count])
                yield pd.DataFrame({"block": [r.block], "asked": [ids], "lows": [lows], "highs": [np.full(len(ids), TOP)]})

    return parts.select("block", "dims", "ids", "labels", "vectors").mapInPandas(
        ask, "block long, asked array<long>, lows array<long>, highs array<long>")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 1.0, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below.

    ``is_anchor`` picks anchors by the column ``id``.  A negative's score lies between
    ``least_percent`` of the positive's score and that score.  Components are taken as
    floor(scale * x).  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.
    """
    spark = rows.sparkSession
    ship_library(spark)
    root = os.path.join(shared_dir(spark), "vector-blocks", uuid.uuid4().hex)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    placed = stored("curve", on_curve(stored("vectors", labelled_vectors(rows, scale, key, vector, label))))
    blocks = stored("blocks", zoned_blocks(placed, BLOCK_ROWS))
    parts = stored("parts", zoned_blocks(placed.filter(is_anchor), PART_ROWS))
    near = stored("positives", search_blocks(parts, _open_windows(parts, positives), blocks, True, positives))
    # least_percent of a whole score, rounded up, without leaving the range of a long
    score, whole = F.col("score"), F.expr("score div 100")
    least = whole * least_percent + F.ceil((score - whole * 100) * least_percent / 100)
    windows = near.filter(score >= 0).select("part", "anchor_id", "score", least.alias("least")).distinct().groupBy(
        F.col("part").alias("block")).agg(F.collect_list(F.struct("anchor_id", "score", "least")).alias("w")).select(
        "block", F.col("w.anchor_id").alias("asked"), F.col("w.least").alias("lows"), F.col("w.score").alias("highs"))
    far = search_blocks(parts, windows, blocks, False, negatives)
    return near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("window")).join(
        far.select("anchor_id", "window", "rank", "id", "score"), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("window").alias("positive_score"),
        F.col("score").alias("negative_score"))
