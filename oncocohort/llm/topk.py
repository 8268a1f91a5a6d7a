"""Exact top-k inner products by norm buckets.

Vectors are sorted by length and cut into buckets, so a bucket holds vectors of
similar length.  A query starts from a threshold: its k-th best product with the
longest vectors.  Divided by the lengths of the query and of a bucket's longest
vector, the threshold becomes the cosine that a winner must reach there.  Above one
the bucket is skipped; a high cosine is pruned by the query's strongest coordinate, a
low one by length alone.  What is left is verified with full products, so the result
is exact whatever the pruning lets through.

Queries are a stated set; they meet the buckets in blocks, and each pair of blocks
returns at most k rows per query.  Products stay exact in doubles while the lengths
multiply to less than 2**53 and are taken in whole numbers beyond.

Rules for odd rows: vectors that are null, or hold null or non-finite components,
and rows without an id take no part; of rows that repeat an id the smallest vector
counts; vectors of different dimension are not compared; scores past the range of a
long stop at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from .common import table

BUCKET_ROWS = 8192
QUERY_ROWS = 4096
SEED_ROWS = 1024
COORDINATE_COSINE = 0.5
EXACT = float(2 ** 53)
SLACK = 1e-9


def usable_vectors(rows: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """id, v (components as floor(scale * x)), length and dims of every usable row."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: _floor(c.cast("double") * scale))
    return (rows.filter(F.col(key).isNotNull() & x.isNotNull() & finite)
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(scaled).alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)))
            .withColumn("dims", F.size("v")))


def _floor(x: Column) -> Column:
    """floor() that stays a double; doubles from 2**53 on are whole already."""
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def _products(q: np.ndarray, c: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return q @ c.T
    whole = np.vectorize(int, otypes=[object])
    return whole(q).dot(whole(c).T) if q.size and c.size else np.zeros((len(q), len(c)), object)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k and scores.dtype != object:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return np.array(sorted(near.tolist(), key=lambda i: (-scores[i], ids[i]))[:k], dtype=np.int64)


def search_bucket(queries: pd.DataFrame, bucket: pd.DataFrame, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of each query's best k in one bucket that can reach its threshold."""
    bucket = bucket.sort_values(["length", "id"], ascending=[False, True])
    c, ids, lengths = np.stack(bucket["v"].to_numpy()), bucket["id"].to_numpy(), bucket["length"].to_numpy()
    q, names, own = np.stack(queries["v"].to_numpy()), queries["id"].to_numpy(), queries["length"].to_numpy()
    needed = queries["threshold"].to_numpy()
    exact = float(own.max() * lengths[0]) < EXACT
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where((needed > 0) & (own * lengths[0] > 0), needed / (own * lengths[0]), 0.0)
        unit = np.where(lengths[:, None] > 0, c / lengths[:, None], 0.0)
    found = []

    def keep(i: int, scores: np.ndarray, at: np.ndarray) -> None:
        ok = (ids[at] != names[i]) & (scores >= needed[i])
        scores, at = scores[ok], at[ok]
        for j in _best(scores, ids[at], k):
            found.append((int(names[i]), int(ids[at[j]]), max(-2 ** 63, min(2 ** 63 - 1, int(scores[j])))))

    for i in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + SLACK)):
        direction = q[i] / own[i]
        strongest = int(np.argmax(np.abs(direction)))
        d, u = direction[strongest], unit[:, strongest]
        reach = d * u + np.sqrt(np.maximum(0, 1 - d * d) * np.maximum(0, 1 - u * u))
        at = np.flatnonzero(reach * lengths * own[i] >= needed[i] * (1 - SLACK))
        keep(i, _products(q[i:i + 1], c[at], exact)[0], at)
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    long_enough = np.array([np.searchsorted(-lengths, -needed[i] / own[i] * (1 - SLACK), "right")
                            if needed[i] > 0 and own[i] > 0 else len(c) for i in by_length], dtype=np.int64)
    order = np.argsort(long_enough, kind="stable")
    for part in np.array_split(order, max(1, -(-len(order) // 128))):
        if len(part):
            upto = np.arange(int(long_enough[part].max()))
            for i, scores in zip(by_length[part], _products(q[by_length[part]], c[upto], exact)):
                keep(i, scores, upto)
    return found


def _thresholds(seeds: list, k: int) -> Column:
    """The k-th best product of each query with the seeds, its own row left out."""
    vectors = {}
    for r in seeds:
        vectors.setdefault(len(r.v), []).append(r)
    stacked = {d: (np.array([r.id for r in rows]), np.array([r.v for r in rows])) for d, rows in vectors.items()}

    @F.pandas_udf("double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, values in batches:
            out = []
            for name, v in zip(names, values):
                ids, rows = stacked.get(len(v), (np.zeros(0), np.zeros((0, len(v)))))
                scores = (rows @ np.asarray(v))[ids != name]
                kth = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
                out.append(kth - SLACK * abs(kth) if abs(kth) < np.inf else -np.inf)
            yield pd.Series(out, dtype="float64")
    return run("id", "v")


def top_products(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
                 scale: float = 1.0) -> DataFrame:
    """Each query's k best rows by inner product: query_id, rank, vec_id and score.

    ``is_query`` picks the queries by the column ``id``; every other row is a
    candidate for each of them.  Components are taken as floor(scale * x).
    """
    ship_library(rows.sparkSession)
    vectors = cut_lineage(usable_vectors(rows, key, vector, scale))
    count = vectors.count()
    buckets = cut_lineage(vectors.repartitionByRange(max(1, -(-count // BUCKET_ROWS)), F.desc("length"), "id")
                          .withColumn("bucket", F.spark_partition_id()))
    reach = buckets.groupBy("bucket").agg(F.max("length").alias("longest")).orderBy("bucket").collect()
    seeds = buckets.filter(F.col("bucket") == (reach[0].bucket if reach else 0)).orderBy(
        F.desc("length"), "id").limit(SEED_ROWS).collect()
    queries = vectors.filter(is_query).withColumn("threshold", _thresholds(seeds, k))
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    bounds = F.array(*[F.struct(F.lit(r.bucket).alias("bucket"), F.lit(r.longest).alias("longest")) for r in reach]
                     or [F.struct(F.lit(0).alias("bucket"), F.lit(0.0).alias("longest"))])
    open_to = F.filter(bounds, lambda b: b["longest"] * F.col("length") * (1 + SLACK) >= F.col("threshold"))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
        "bucket", F.explode(F.transform(open_to, lambda b: b["bucket"])))
    offered = buckets.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_bucket(left, right, k) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["bucket", "part", "dims"]
    best = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, in sixty-fourths."""
    return top_products(table(spark, folder, "embeddings"), F.col("id") % 20 == 0, 20, scale=64.0)
