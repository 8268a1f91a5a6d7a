"""Descriptive statistics of a numeric column: medians, bands, quantiles, histograms, densities.

All grouping is done with partial aggregates.  Exact quantiles use Spark's
``percentile`` (linear interpolation between order statistics), which keeps a
count per distinct value: cheap for months and ages, whatever the row count.
For continuous data at scale, ``approx_quantiles`` bounds the memory instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import key_draw


def median_band(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Median, the standard error of the mean (sample SD / sqrt(n)) and median -/+ that, by group."""
    g = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.percentile(F.col(value), 0.5).alias("median"),
        (F.stddev_samp(F.col(value)) / F.sqrt(F.count("*"))).alias("sem"))
    return g.select(*by, "rows", "median", "sem",
                    (F.col("median") - F.col("sem")).alias("lower"),
                    (F.col("median") + F.col("sem")).alias("upper"))


def group_median(df: DataFrame, value: str, factors: dict[str, Column]) -> DataFrame:
    """Median and size of ``value`` per level of several factors, in one scan.

    ``factors`` maps a factor name to the column giving each row's level (as text).
    """
    stacked = df.select(F.col(value).alias("_v"),
                        F.explode(F.array(*[F.struct(F.lit(n).alias("factor"),
                                                     c.cast("string").alias("level"))
                                            for n, c in factors.items()])).alias("_f"))
    return (stacked.groupBy("_f.factor", "_f.level")
            .agg(F.percentile("_v", 0.5).alias("median"), F.count("*").alias("rows"))
            .select("factor", "level", "median", "rows"))


def outcome_rate(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Row count, positives and 100 x the positive share, by group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == 1).alias("survivors"),
        (F.lit(100.0) * F.count_if(F.col(label) == 1) / F.count("*")).alias("rate"))


def period_panel(df: DataFrame, period: str, medians: Sequence[str],
                 shares: dict[str, Column]) -> DataFrame:
    """By period: medians of continuous columns and the share of rows where each flag is 1."""
    aggs = [F.percentile(F.col(c), 0.5).cast("double").alias(c) for c in medians]
    aggs += [(F.count_if(c == 1) / F.count("*")).cast("double").alias(n) for n, c in shares.items()]
    return df.groupBy(period).agg(*aggs)


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles of several columns: (column_name, p, value)."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), list(probs)).alias(c) for c in columns])
    parts = [row.select(F.lit(c).alias("column_name"),
                        F.posexplode(F.col(c)).alias("_i", "value")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    return out.select("column_name", F.element_at(prob_arr, F.col("_i") + 1).alias("p"), "value")


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about n / accuracy), in bounded memory."""
    g = df.groupBy(*by).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    return g.select(*by, F.posexplode("_q").alias("_i", "value")).select(
        *by, F.element_at(prob_arr, F.col("_i") + 1).alias("p"), "value")


def histogram(df: DataFrame, value: str, width: float = 5.0) -> DataFrame:
    """Right-closed bins of ``width`` centred on its multiples, empty inner bins included."""
    x = F.col(value).cast("double")
    binned = df.select(F.ceil(x / F.lit(width) - F.lit(0.5)).alias("_b")).filter(F.col("_b").isNotNull())
    counts = binned.groupBy("_b").agg(F.count("*").alias("rows"))
    span = counts.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"), F.sum("rows").alias("n"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("_b"), "n")
    out = grid.join(counts, "_b", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select((F.col("_b") * F.lit(width)).cast("double").alias("centre"), rows.alias("rows"),
                      (rows / (F.lit(width) * F.col("n"))).alias("density"))


def density_bandwidth(n: int, sd: float, q1: float, q3: float) -> float:
    """Silverman's rule: 0.9 min(sd, IQR / 1.34) n^-0.2, falling back to sd when that is 0."""
    lo = min(sd, (q3 - q1) / 1.34)
    if lo <= 0:
        lo = sd
    return 0.9 * lo * n ** (-0.2)


def density(df: DataFrame, value: str, points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on an even grid from min - cut bw to max + cut bw.

    The data are reduced to counts per distinct value first; each distinct
    value then adds its kernel to every grid point, and a partial aggregate sums
    the contributions per point.
    """
    x = F.col(value).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"),
                F.percentile(x, [0.25, 0.75]).alias("q"), F.min(x).alias("lo"),
                F.max(x).alias("hi")).first()
    n, sd = st["n"], st["sd"]
    bw = density_bandwidth(n, sd, st["q"][0], st["q"][1])
    start = st["lo"] - cut * bw
    step = ((st["hi"] + cut * bw) - start) / (points - 1)
    norm = 1.0 / (n * bw * math.sqrt(2 * math.pi))
    counts = df.select(x.alias("_x")).filter(F.col("_x").isNotNull()).groupBy("_x").agg(
        F.count("*").alias("_c"))
    contrib = counts.select("_x", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    gx = F.lit(start) + F.col("point") * F.lit(step)
    contrib = contrib.select("point", (F.col("_c") * F.exp(-F.pow((gx - F.col("_x")) / F.lit(bw), 2) / 2))
                             .alias("_k"))
    out = contrib.groupBy("point").agg(F.sum("_k").alias("_s"))
    return out.select(F.col("point").cast("int"), (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
                      (F.col("_s") * F.lit(norm)).alias("density"))


def box_summary(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outlier count, by group.

    Rows are reduced to counts per group and distinct value, from which all else follows.
    """
    v = F.col("_v")
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    q = counts.groupBy(*by).agg(F.percentile(v.cast("double"), [0.25, 0.5, 0.75], F.col("_n")).alias("_q"),
                                F.collect_list(F.struct("_v", "_n")).alias("_c"))
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    low, high = q1 - F.lit(whisker) * (q3 - q1), q3 + F.lit(whisker) * (q3 - q1)

    def inside(c: Column) -> Column:
        return (c["_v"] >= low) & (c["_v"] <= high)

    def rows(kept) -> Column:
        return F.aggregate(F.filter("_c", kept), F.lit(0).cast("long"), lambda n, c: n + c["_n"])

    kept = F.transform(F.filter("_c", inside), lambda c: c["_v"])
    return q.select(*by, q1.alias("q1"), median.alias("median"), q3.alias("q3"),
                    F.array_min(kept).alias("lower_whisker"), F.array_max(kept).alias("upper_whisker"),
                    rows(lambda c: ~inside(c)).alias("outliers"), rows(lambda c: F.lit(True)).alias("rows"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely, chosen by a keyed draw.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its n best
    rows and only those meet at the end.
    """
    return (df.withColumn("_draw", key_draw(f"sample{seed}", key))
            .orderBy("_draw", key).limit(n).drop("_draw"))
