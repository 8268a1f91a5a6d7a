"""Stratified splits and folds from keyed draws.

Within each class, rows are ranked by a draw of (seed, key); the rank decides
test membership or fold.  The rank is computed in two levels (draw buckets,
then a window inside each bucket), so a binary label never funnels every row
into two tasks.  A split only needs the draw at which each class is cut, so its rows
stay where they are.  Only row counts and those cuts reach the driver.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import key_draw
from .ranking import draw_bucket, rank_within


def class_quotas(counts: dict, fraction: Fraction | float) -> dict:
    """Test rows per class: ceil(fraction * n) shared by largest remainder (ties: smaller class)."""
    frac = Fraction(fraction).limit_denominator(10**6)
    n = sum(counts.values())
    total = -((-frac.numerator * n) // frac.denominator)
    floors, rems = {}, {}
    for c, nc in counts.items():
        floors[c] = (total * nc) // n
        rems[c] = (total * nc) % n
    left = total - sum(floors.values())
    for c in sorted(counts, key=lambda k: (-rems[k], k))[:left]:
        floors[c] += 1
    return floors


def _ranked(df: DataFrame, label: str, key: str, salt: str, buckets: int) -> DataFrame:
    d = df.withColumn("_draw", key_draw(salt, key))
    return rank_within(d, [label], ["_draw", key], rank_col="_rank",
                       bucket_by=draw_bucket("_draw", buckets)).drop("_draw")


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2,
                     seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Adds ``is_test`` (1/0) with exact per-class test counts."""
    draw = key_draw(str(seed), key)
    drawn = df.select(label, F.struct(draw.alias("draw"), F.col(key).alias("key")).alias("at"),
                      draw_bucket(draw, buckets).alias("bucket"))
    sizes = drawn.groupBy(label, "bucket").agg(F.count("*").alias("n")).collect()
    counts = {}
    for r in sizes:
        counts[r[label]] = counts.get(r[label], 0) + r["n"]
    quotas = class_quotas(counts, test_size)
    cut_in, passed = {}, {c: 0 for c in quotas}
    for r in sorted(sizes, key=lambda r: r["bucket"]):
        c = r[label]
        if c is not None and c not in cut_in and quotas[c] > 0:
            if passed[c] + r["n"] >= quotas[c]:
                cut_in[c] = r["bucket"]
            else:
                passed[c] += r["n"]
    there, place = F.lit(False), F.lit(0)
    for c, bucket in cut_in.items():
        there = there | ((F.col(label) == F.lit(c)) & (F.col("bucket") == F.lit(bucket)))
        place = F.when(F.col(label) == F.lit(c), F.lit(quotas[c] - passed[c])).otherwise(place)
    ranked = drawn.filter(there).withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy("at")))
    around = ranked.filter((F.col("rank") - place).isin(0, 1)).orderBy(label, "rank").collect()
    last = {}
    for r in around:
        last.setdefault(r[label], []).append(r["at"])
    if all(len(set(at)) == len(at) and at[0]["key"] is not None for at in last.values()):
        is_test = F.lit(0)
        for c, at in last.items():
            before = (draw < F.lit(at[0]["draw"])) | ((draw == F.lit(at[0]["draw"])) & (F.col(key) <= F.lit(at[0]["key"])))
            is_test = F.when(F.col(label) == F.lit(c), F.coalesce(before, F.lit(True)).cast("int")).otherwise(is_test)
        return df.withColumn("is_test", is_test)
    # Rows with one key lie on both sides of a cut: only their ranks tell them apart.
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = _ranked(df, label, key, str(seed), buckets)
    return ranked.withColumn("is_test", (F.col("_rank") <= quota).cast("int")).drop("_rank")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     buckets: int = 1024) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    ranked = _ranked(df, label, key, f"fold{seed}", buckets)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def ordered_folds(df: DataFrame, order_by: str, k: int = 5) -> DataFrame:
    """Contiguous, unshuffled folds in ``order_by`` order; the first n mod k folds get one more row."""
    n = df.count()
    q, r = divmod(n, k)
    ranked = rank_within(df, [], [order_by], rank_col="_idx")
    idx = F.col("_idx") - 1
    big = F.lit(q + 1)
    fold = F.when(idx < F.lit((q + 1) * r), F.floor(idx / big)).otherwise(
        F.lit(r) + F.floor((idx - F.lit((q + 1) * r)) / F.lit(max(q, 1))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_idx")
