"""Frequency profiles and registry-level counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and percent of rows for each distinct value of each column; null is a value.

    One scan: the columns are unpivoted to (column, value-as-text) and counted
    with a partial aggregate, so the unpivot never reaches the shuffle at full
    width.  Percent uses the per-column total of the counts, which is the row
    count, without a second scan.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rows",
                         (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def registry_counts(records: DataFrame, cohort: DataFrame, registries: DataFrame) -> DataFrame:
    """Submitted records, cohort patients and patients per 100,000 population, per registry.

    ``cohort`` carries the registry of each cohort row's record.  Both sides are
    aggregated to one row per registry before the joins.
    """
    rec = records.groupBy("registry_code").agg(F.count("*").alias("records"))
    coh = cohort.groupBy("registry_code").agg(F.count("*").alias("cohort_patients"))
    out = (registries.select("registry_code", "registry_name", "region", "catchment_population")
           .join(rec, "registry_code", "left").join(coh, "registry_code", "left")
           .fillna(0, ["records", "cohort_patients"]))
    return out.select("registry_code", "registry_name", "region",
                      F.col("records").cast("long"), F.col("cohort_patients").cast("long"),
                      (F.lit(100000.0) * F.col("cohort_patients") / F.col("catchment_population"))
                      .alias("rate"))


def batch_reconciliation(records: DataFrame, batches: DataFrame, late_days: int = 7) -> DataFrame:
    """Declared versus received rows per extract batch, late arrivals, and a status.

    Records are reduced to (batch, arrival) before meeting the batch table; the
    batch table grows with registries x weeks, far slower than the records, and
    the planner broadcasts it only when its measured size allows.
    """
    rec = records.select("batch_id", "received_at")
    b = batches.select("batch_id", "opened_at", "declared_rows", F.lit(True).alias("_known"))
    late_after = F.lit(late_days * 86_400_000_000)
    joined = rec.join(b, "batch_id", "left")
    per_batch = joined.groupBy("batch_id").agg(
        F.count("*").alias("received"),
        F.count_if((F.unix_micros("received_at") - F.unix_micros("opened_at")) > late_after)
        .alias("late"))
    out = per_batch.join(b, "batch_id", "full")
    received = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    status = (F.when(F.col("_known").isNull(), "unknown_batch")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == received, "match").otherwise("mismatch"))
    return out.select("batch_id", F.col("declared_rows").alias("declared"),
                      received.alias("received"),
                      F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
                      status.alias("status"))
