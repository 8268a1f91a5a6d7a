"""Two-level ranks and running sums.

A window partitioned only by a small key (a binary label, one factor) puts all
of that key's rows into one task.  These helpers split each partition into
ordered buckets, compute the bucket totals with an aggregate (a table of
partitions x buckets, small by construction), and run the window inside each
bucket, adding the totals of the buckets before it.  The result equals the
plain window; only the work is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_BUCKET = "_bucket"


def _order_exprs(order_cols: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def rank_within(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str | Column],
                rank_col: str = "rank", bucket_by: Column | None = None,
                descending: bool = False) -> DataFrame:
    """1-based row number within ``partition_cols`` in ``order_cols`` order.

    ``bucket_by`` must be monotone in the order (non-decreasing, or
    non-increasing with ``descending``); rows are numbered inside each bucket and
    shifted by the row counts of the earlier buckets.
    """
    partition_cols = list(partition_cols)
    if bucket_by is None:
        w = Window.partitionBy(*partition_cols).orderBy(*_order_exprs(order_cols, descending))
        return df.withColumn(rank_col, F.row_number().over(w))
    b = df.withColumn(_BUCKET, bucket_by)
    totals = b.groupBy(*partition_cols, _BUCKET).agg(F.count("*").alias("_n"))
    border = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    wo = Window.partitionBy(*partition_cols).orderBy(border).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*partition_cols, _BUCKET,
                            F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"))
    wi = Window.partitionBy(*partition_cols, _BUCKET).orderBy(*_order_exprs(order_cols, descending))
    ranked = b.withColumn("_rn", F.row_number().over(wi))
    return (ranked.join(offsets, [*partition_cols, _BUCKET])
            .withColumn(rank_col, F.col("_offset") + F.col("_rn"))
            .drop(_BUCKET, "_rn", "_offset"))


def draw_bucket(draw: str | Column, buckets: int = 1024) -> Column:
    """Bucket of a uniform draw in [0, 1): monotone, balanced."""
    d = F.col(draw) if isinstance(draw, str) else draw
    return F.least(F.floor(d * F.lit(buckets)), F.lit(buckets - 1))


def range_buckets(df: DataFrame, order_col: str, buckets: int = 64) -> Column:
    """Monotone bucket of ``order_col`` from approximate quantile edges (one small pass)."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 1000)
                   .alias("e")).first()["e"]
    edges = sorted({e for e in (edges or []) if e is not None})
    if not edges:
        return F.lit(0)
    x = F.col(order_col).cast("double")
    out = F.lit(len(edges))
    for i in range(len(edges) - 1, -1, -1):
        out = F.when(x <= F.lit(edges[i]), F.lit(i)).otherwise(out)
    return out


def running_sums(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                 partition_cols: Sequence[str] = (), descending: bool = False,
                 prefix: str = "cum_", buckets: int = 16,
                 bucket_by: Column | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over this row and all earlier rows of its partition.

    "Earlier" follows ``order_col`` (ascending, or descending for suffix sums).
    Meant for tables already reduced to one row per partition key and order
    value, such as counts per distinct time or score.  Without ``bucket_by`` the
    table is stored first, so finding its buckets does not compute it twice.
    """
    partition_cols = list(partition_cols)
    if bucket_by is None:
        df = cut_lineage(df)
        bucket_by = range_buckets(df, order_col, buckets)
    b = df.withColumn(_BUCKET, bucket_by)
    totals = b.groupBy(*partition_cols, _BUCKET).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    border = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    wo = Window.partitionBy(*partition_cols).orderBy(border).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*partition_cols, _BUCKET, *[
        F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    wi = (Window.partitionBy(*partition_cols, _BUCKET)
          .orderBy(*_order_exprs([order_col], descending))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.select("*", *[F.sum(c).over(wi).alias(f"_w_{c}") for c in sum_cols])
    out = inner.join(offsets, [*partition_cols, _BUCKET])
    out = out.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{prefix}{c}")
                                    for c in sum_cols])
    return out
