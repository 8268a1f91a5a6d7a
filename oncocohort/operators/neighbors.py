"""Exact and approximate k-nearest-neighbour joins over array<double> feature columns.

The corpus is dealt around pivots, a bounded sample of its rows: a row belongs to the cell
of its nearest pivot, and each cell is cut into rings by the distance to that pivot.  By the
triangle inequality, a query at distance d from a pivot is at least as far from every row of
a ring as d is from the ring's own range of distances.  Each query is first searched in the
ring where it would lie itself, which bounds the distance of its k-th neighbour, and then
only in the rings that can hold a nearer row.

Queries and ring meet in a cogrouped pandas task that keeps each query's k best.  A ring or
a set of queries larger than ``block_rows``, such as many copies of one row, is split by key,
so no task grows with the data and no table of all pairs exists.  Pivots and ranges of rings
are bounded by ``PIVOTS`` and ``STEPS``.

Where neighbours are nearly as far apart as any other rows, as in many independent features,
no ring can be left out.  A bounded sample shows this beforehand.  Then both sides are stored as
packed blocks.  Each task reads the corpus from there and compares it, block by block, with its
queries' k-th best distances found so far, so the disk used grows with the rows and not with pairs.
Single queries for which most rings stay open, such as the few rows without copies, are searched so too.

Distances are Euclidean; ties in distance go to the smaller corpus key.  Squared differences
are summed in order of size, so rows that differ alike in other features tie exactly.

The approximate join searches only the rings nearest to a query, whatever may lie beyond.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library

BLOCK_ROWS = 2048
PIVOTS = 512
STEPS = 32
SLACK = 1e-9
SAMPLE = 256
OPEN_SHARE = 0.25
PACKED_ROWS = 10_000
QUERY_GROUP = 65_536
CORPUS_GROUP = 2_097_152


def _local_topk(k: int):
    """The k nearest rows of ``c`` for every row of ``q`` that are not beyond its limit."""
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(q) and len(c):
            qx, cx = (np.stack(side["x"].to_numpy()).astype(np.float64) for side in (q, c))
            qid, cid, limit = q["id"].to_numpy(np.int64), c["id"].to_numpy(np.int64), q["within"].to_numpy(np.float64)
            fast = (qx * qx).sum(1)[:, None] + (cx * cx).sum(1)[None, :] - 2.0 * qx @ cx.T
            kk = min(k, len(cx))
            kth = np.minimum(np.partition(fast, kk - 1, axis=1)[:, kk - 1], limit ** 2)
            # The fast form loses digits against the size of its terms, so near candidates are measured again.
            slack = 1e-7 * (1.0 + np.abs(kth)) + 1e-12 * (qx * qx).sum(1)
            for i in range(len(qx)):
                at = np.flatnonzero(fast[i] <= kth[i] + slack[i])
                exact = np.sort((cx[at] - qx[i]) ** 2, axis=1).sum(1)
                best = np.lexsort((cid[at], exact))[:kk]
                found.append((np.full(len(best), qid[i]), cid[at][best], exact[best]))
        return pd.DataFrame({n: np.concatenate(v) for n, v in zip(("query_id", "neighbour_id", "d2"), zip(*found))})
    return run


def _merge_topk(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("d2", "neighbour_id")
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "neighbour_id",
                         F.sqrt("d2").alias("distance"))


@dataclass(frozen=True)
class Rings:
    """Where the corpus lies: pivots, and for each ring its cell and the range of distances to the pivot."""

    pivots: np.ndarray
    cell: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def distances(self, x: np.ndarray) -> np.ndarray:
        d2 = (x * x).sum(1)[:, None] + (self.pivots ** 2).sum(1)[None, :] - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(d2, 0))

    def least(self, x: np.ndarray) -> np.ndarray:
        """The smallest possible distance of each row of ``x`` to the rows of each ring."""
        d = self.distances(x)[:, self.cell]
        return np.maximum(np.maximum(d - self.high, self.low - d), 0)

    def column(self, choose: Callable, kind: str, *columns: str) -> Column:
        """``choose(x, *columns)`` for Arrow batches of rows."""
        @F.pandas_udf(kind)
        def run(x: pd.Series, *others: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype="object")
            return pd.Series(list(choose(np.stack(x.to_numpy()).astype(float), *[o.to_numpy() for o in others])))
        return run("x", *columns)

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The ring of the nearest pivot's cell in which each row would lie."""
        own = self.distances(x).argmin(axis=1)
        return np.where(self.cell[None, :] == own[:, None], self.least(x), np.inf).argmin(axis=1)


def _place(corpus: DataFrame, block_rows: int) -> tuple[DataFrame, Rings]:
    """The corpus (id, x) with the ring of every row."""
    rows = corpus.count()
    count = 1 if rows <= block_rows else min(PIVOTS, math.ceil(4 * rows / block_rows))
    pivots = np.array([r.x for r in corpus.orderBy(F.xxhash64("id"), "id").limit(count).collect()], dtype=float)
    if count == 1:
        return corpus.withColumn("ring", F.lit(0)), Rings(pivots, np.zeros(1, int), np.zeros(1), np.full(1, np.inf))
    whole = Rings(pivots, np.arange(count), np.zeros(count), np.full(count, np.inf))

    def nearest(x: np.ndarray) -> list:
        d = whole.distances(x)
        return [[float(c), float(r)] for c, r in zip(d.argmin(axis=1), d.min(axis=1))]

    near = cut_lineage(corpus.withColumn("near", whole.column(nearest, "array<double>")))
    widest = near.agg(F.max(F.col("near")[1])).first()[0] or 1.0
    cell, step = F.col("near")[0].cast("int"), F.floor(F.col("near")[1] / F.lit(widest) * STEPS).cast("int")
    near = near.select("id", "x", cell.alias("cell"), step.alias("step"), F.col("near")[1].alias("reach"))
    parts = sorted(near.groupBy("cell", "step").agg(F.count("*").alias("n"), F.min("reach").alias("low"),
                                                    F.max("reach").alias("high")).collect())
    rings, of_step, filled = [], [], 0
    for p in parts:
        if not rings or rings[-1][0] != p.cell or filled + p.n > block_rows:
            rings.append([p.cell, p.low, p.high])
            filled = 0
        rings[-1][2], filled = p.high, filled + p.n
        of_step.append((p.cell, p.step, len(rings) - 1))
    cells, low, high = (np.array(c) for c in zip(*rings))
    slack = SLACK * (1 + widest + np.abs(pivots).max())
    limits = corpus.sparkSession.createDataFrame(of_step, "cell int, step int, ring int")
    placed = near.join(F.broadcast(limits), ["cell", "step"]).select("id", "x", "ring")
    return cut_lineage(placed), Rings(pivots, cells, low - slack, high + slack)


def _search(queries: DataFrame, corpus: DataFrame, k: int, block_rows: int) -> DataFrame:
    """k best (query_id, neighbour_id, d2) of queries (id, x, ring, within) in each of their rings."""
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("ring").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias(name))

    # One row per ring; its lineage is cut so that the joins below are no self-joins.
    sizes = F.broadcast(cut_lineage(parts(queries, "qparts").join(parts(corpus, "cparts"), "ring")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(sizes, "ring").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}parts")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}parts") - 1)))

    keys = ["ring", "q", "c"]
    return dealt(queries, "q", "c").groupBy(*keys).cogroup(dealt(corpus, "c", "q").groupBy(*keys)).applyInPandas(
        _local_topk(k), "query_id long, neighbour_id long, d2 double")


class Nearest:
    """The k nearest of all corpus rows shown so far, for each row of ``x``."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.norms = (x * x).sum(1)
        self.left = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
        self.d2 = np.full((len(x), k), np.inf)
        self.found = np.full((len(x), k), np.iinfo(np.int64).max)

    def show(self, ids: np.ndarray, x: np.ndarray, rows: int = 4096) -> None:
        """Compare with more corpus rows.  Single precision leaves out only rows that its error cannot bring nearer."""
        halves = (x * x).sum(1) / 2
        with np.errstate(over="ignore"):
            right = np.column_stack([x, -halves]).astype(np.float32)
        error = (x.shape[1] + 8) * 2.0 ** -23 * (self.norms + 2 * halves.max(initial=0))
        start = 0
        while start < len(x):
            # A short first block gives bounds, so that later ones have few rows to measure.
            stop = start + (max(512, self.k) if np.isinf(self.d2[:, -1]).any() else rows)
            with np.errstate(over="ignore", invalid="ignore"):  # values too large for single precision are measured
                for first in range(0, len(self.x), 1024):
                    self._compare(slice(first, first + 1024), right[start:stop], ids[start:stop], x[start:stop], error)
            start = stop

    def _compare(self, part: slice, right: np.ndarray, ids: np.ndarray, x: np.ndarray, error: np.ndarray) -> None:
        near = self.left[part] @ right.T
        least = (self.norms[part] - self.d2[part, -1]) / 2 - error[part]
        if np.isinf(least).any() and len(x) >= self.k:
            least = np.maximum(least, np.partition(near, -self.k, axis=1)[:, -self.k] - 2 * error[part])
        q, c = np.divmod(np.flatnonzero(~(near < least.astype(np.float32)[:, None])), len(x))
        if not len(q):
            return
        d2 = np.concatenate([np.sort((x[c[i:i + 65_536]] - self.x[part][q[i:i + 65_536]]) ** 2, axis=1).sum(1)
                             for i in range(0, len(q), 65_536)])
        count = len(near)
        q = np.concatenate([np.repeat(np.arange(count), self.k), q])
        d2, found = np.concatenate([self.d2[part].ravel(), d2]), np.concatenate([self.found[part].ravel(), ids[c]])
        order = np.lexsort((found, d2, q))
        starts = np.searchsorted(q[order], np.arange(count))
        best = order[starts[:, None] + np.arange(self.k)]
        self.d2[part], self.found[part] = d2[best], found[best]

    def frame(self) -> pd.DataFrame:
        known = np.isfinite(self.d2)
        return pd.DataFrame({"query_id": np.repeat(self.ids, known.sum(1)), "neighbour_id": self.found[known],
                             "d2": self.d2[known]})


def _packed(df: DataFrame, rows: int, groups: int) -> DataFrame:
    """Rows (id, x) as numbered compressed blocks, dealt in turn to ``groups`` partitions and stored."""
    most = min(PACKED_ROWS, max(512, math.ceil(rows / groups)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = int(np.random.default_rng(TaskContext.get().partitionId()).integers(groups))
        for batch in batches:
            size = math.ceil(len(batch) / max(1, math.ceil(len(batch) / most))) or 1
            for start in range(0, len(batch), size):
                some = batch.iloc[start:start + size]
                x = np.stack(some["x"].to_numpy()).astype(np.float64)
                block = zlib.compress(some["id"].to_numpy(np.int64).tobytes() + x.T.tobytes(), 1)
                yield pd.DataFrame({"own": [number % groups], "rows": [len(some)], "block": [block]})
                number += 1

    dealt = df.mapInPandas(run, "own int, rows int, block binary").repartitionById(groups, "own")
    return cut_lineage(dealt.select(F.monotonically_increasing_id().alias("number"), "rows", "block"))


def _unpacked(rows: int, block: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zlib.decompress(block)
    return np.frombuffer(data, np.int64, rows), np.frombuffer(data, np.float64, offset=8 * rows).reshape(-1, rows).T.copy()


def _search_all(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """k best (query_id, neighbour_id, d2) of queries (id, x) in each group of corpus rows (id, x).

    Both sides are stored once.  Each task reads its blocks from there, so no copies are shuffled.
    """
    asked, rows = queries.count(), corpus.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    cgroups = max(1, math.ceil(rows / CORPUS_GROUP))
    qgroups = max(1, math.ceil(asked / QUERY_GROUP), min(4 * cores, math.ceil(asked / 1024)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, nearest, shown = None, None, []

        def show() -> None:
            if shown:
                nearest.show(*[np.concatenate(part) for part in zip(*shown)])
                shown.clear()

        for batch in batches:
            for asking, count, block, *other in batch.itertuples(index=False, name=None):
                if asking != number:
                    if nearest:
                        show()
                        yield nearest.frame()
                    number, nearest = asking, Nearest(*_unpacked(count, block), k)
                shown.append(_unpacked(*other))
                if sum(len(ids) for ids, _ in shown) >= PACKED_ROWS:
                    show()
        if nearest:
            show()
            yield nearest.frame()

    # This join keeps the pairs of one block of queries together.
    others = _packed(corpus, rows, cgroups).select(F.col("rows").alias("other_rows"), F.col("block").alias("other"))
    return _packed(queries, asked, qgroups).crossJoin(others.hint("shuffle_replicate_nl")).mapInPandas(
        run, "query_id long, neighbour_id long, d2 double")


def _open_share(queries: DataFrame, corpus: DataFrame, k: int) -> float:
    """Share of the corpus that distances to pivots cannot rule out, from a bounded sample of each side.

    The sample's k-th neighbours are found in the whole corpus, in one pass.
    """
    def sample(df: DataFrame, count: int) -> np.ndarray:
        return np.array([r.x for r in df.orderBy(F.xxhash64("id"), "id").limit(count).collect()], dtype=float)

    x, rows = sample(queries, SAMPLE), sample(corpus, PIVOTS + 4 * SAMPLE)
    if not len(x) or len(rows) < 2:
        return 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = Nearest(np.arange(len(x)), x, k)
        for batch in batches:
            if len(batch):
                nearest.show(batch["id"].to_numpy(np.int64), np.stack(batch["x"].to_numpy()).astype(float))
        yield nearest.frame()

    found = corpus.mapInPandas(run, "query_id long, neighbour_id long, d2 double")
    best = _merge_topk(found, k).groupBy("query_id").agg(F.max("distance").alias("within")).collect()
    within = np.full(len(x), np.inf)
    within[[r.query_id for r in best]] = [r.within for r in best]
    pivots = rows[:min(PIVOTS, len(rows) // 2)]
    whole = Rings(pivots, np.arange(len(pivots)), np.zeros(len(pivots)), np.zeros(len(pivots)))
    reach = whole.distances(rows[len(pivots):])
    own = reach.argmin(axis=1)
    return float((np.abs(whole.distances(x)[:, own] - reach.min(axis=1)) <= within[:, None]).mean())


def _rows(df: DataFrame, key: str, features: str) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("id"), F.col(features).alias("x"))


def knn_join(queries: DataFrame, corpus: DataFrame, k: int = 5, qkey: str = "patient_id",
             ckey: str = "patient_id", features: str = "features",
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest corpus rows of every query: (query_id, rank, neighbour_id, distance)."""
    ship_library(queries.sparkSession)
    asked, rows = _rows(queries, qkey, features), _rows(corpus, ckey, features)
    if rows.count() > block_rows and _open_share(asked, rows, k) > OPEN_SHARE:
        return _merge_topk(_search_all(asked, rows, k), k)
    placed, rings = _place(rows, block_rows)
    if len(rings.cell) == 1:
        every = asked.select("*", F.lit(0).alias("ring"), F.lit(math.inf).alias("within"))
        return _merge_topk(_search(every, placed, k, block_rows), k)
    asked = cut_lineage(asked.withColumn("ring", rings.column(rings.nearest, "int")))
    first = cut_lineage(_search(asked.withColumn("within", F.lit(math.inf)), placed, k, block_rows))
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.sqrt(F.max("d2"))).alias("within"))

    def reachable(x: np.ndarray, own: np.ndarray, within: np.ndarray) -> list:
        open_to = rings.least(x) <= within[:, None] * (1 + SLACK)
        open_to[np.arange(len(x)), own] = False
        return [np.flatnonzero(row).tolist() for row in open_to]

    wider = asked.join(bounds.withColumnRenamed("query_id", "id"), "id", "left").fillna(math.inf, ["within"])
    wider = cut_lineage(wider.withColumn("rings", rings.column(reachable, "array<int>", "ring", "within")))
    is_far = F.size("rings") > F.lit(OPEN_SHARE * len(rings.cell))
    near = wider.filter(~is_far).withColumn("ring", F.explode("rings")).drop("rings")
    far = wider.filter(is_far).select("id", "x")
    if far.isEmpty():
        return _merge_topk(first.union(_search(near, placed, k, block_rows)), k)
    kept = first.join(far.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return _merge_topk(kept.union(_search(near, placed, k, block_rows)).union(_search_all(far, rows, k)), k)


def approx_knn_join(queries: DataFrame, corpus: DataFrame, k: int = 5, qkey: str = "patient_id",
                    ckey: str = "patient_id", features: str = "features", probes: int = 12,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate k nearest neighbours: the best rows of the ``probes`` rings around the nearest pivots.

    Queries that find fewer than k rows there are searched exactly, so each gets its k neighbours.
    """
    ship_library(queries.sparkSession)
    placed, rings = _place(_rows(corpus, ckey, features), block_rows)

    def nearest(x: np.ndarray) -> list:
        order = np.lexsort((rings.distances(x)[:, rings.cell], rings.least(x)))
        return order[:, :probes].tolist()

    asked = cut_lineage(_rows(queries, qkey, features))
    near = asked.select("*", F.lit(math.inf).alias("within"), F.explode(rings.column(nearest, "array<int>")).alias("ring"))
    found = cut_lineage(_merge_topk(_search(near, placed, k, block_rows), k))
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    lacking = cut_lineage(asked.join(full, "id", "left_anti"))
    if lacking.isEmpty() or len(rings.cell) <= probes:
        return found
    exact = knn_join(lacking, corpus.withColumnRenamed(features, "x"), k, "id", ckey, "x", block_rows)
    return found.join(lacking.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(exact)
