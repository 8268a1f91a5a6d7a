"""Landing raw submissions: validation, quarantine, idempotent appends, partitioned exports.

Appends are made idempotent by key: rows already landed (by ``record_id``) are
removed with an anti-join before the append, so rerunning a job, or
restarting it after a stop, lands each record exactly once.  Each append is a
single Spark write job, which commits as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_match
from ..session import list_names

VALID_YEARS = (1973, 2025)


def validation_reason(known_registry: Column) -> Column:
    """The first rule a submission breaks, or null when it is valid.

    Text compares exactly: case and spaces count.
    """
    age, months, year = F.col("age_text"), F.col("survival_months"), F.col("diag_year")
    age_ok = age.isNull() | full_match(age, "[0-9]{2} years") | (age == "90+ years")
    months_ok = months.isNull() | full_match(months, "[0-9]{4}") | (months == "Unknown")
    year_ok = year.isNull() | year.between(*VALID_YEARS)
    return (F.when(~age_ok, "age_text").when(~months_ok, "survival_months")
            .when(~year_ok, "diag_year").when(~known_registry, "registry_code"))


def validate(records: DataFrame, registries: DataFrame) -> DataFrame:
    """Records with a ``reason`` column (null when valid).

    The registry list is a fixed reference table of a few dozen rows, so it is
    broadcast.
    """
    known = F.broadcast(registries.select("registry_code", F.lit(True).alias("_known")).distinct())
    joined = records.join(known, "registry_code", "left")
    out = joined.withColumn("reason", validation_reason(F.coalesce(F.col("_known"), F.lit(False))))
    return out.select(*records.columns, "reason")


def append_new(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> None:
    """Append the rows whose ``key`` is not yet in the table at ``path``.

    Keys are compared by themselves first: a rerun that brings nothing new moves no whole rows.
    """
    spark = df.sparkSession
    if any(not n.startswith(("_", ".")) for n in list_names(spark, path)):
        stored = spark.read.schema(df.schema).parquet(path).select(key)
        if df.select(key).join(stored, key, "left_anti").isEmpty():
            return
        df = df.join(stored, key, "left_anti")
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def land_records(validated: DataFrame, root: str) -> tuple[str, str]:
    """Append valid rows to ``records`` and invalid rows (with reason) to ``quarantine``."""
    records_path = os.path.join(root, "records")
    quarantine_path = os.path.join(root, "quarantine")
    valid = validated.filter(F.col("reason").isNull()).drop("reason")
    invalid = validated.filter(F.col("reason").isNotNull())
    append_new(valid, records_path, "record_id", ["registry_code"])
    append_new(invalid, quarantine_path, "record_id")
    return records_path, quarantine_path


def batch_outcomes(validated: DataFrame) -> DataFrame:
    """Per extract batch: valid (landed) and invalid (quarantined) row counts."""
    return validated.groupBy("batch_id").agg(
        F.count_if(F.col("reason").isNull()).alias("landed"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite); others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
