"""Streaming receipt counts per registry and UTC day of arrival.

Late records still count on their own receipt day, so nothing may be dropped
by a watermark; instead each micro-batch writes its own partial results into
partitions named by the micro-batch id (overwritten on replay, so a restart
never double counts):

* ``counts/batch=<id>``: records per (registry, day) in that batch;
* ``pairs/batch=<id>``: distinct (registry, day, patient) in that batch.

The current table sums the counts and counts distinct patients over the pairs.
The per-batch work is proportional to the batch, not to the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..session import list_names, path_exists
from ..sources.tables import TUMOR_RECORDS


def record_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, read as a stream."""
    reader = spark.readStream.schema(TUMOR_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def run_receipt_stream(spark: SparkSession, folder: str, root: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None, available_now: bool = True):
    def apply(batch: DataFrame, batch_id: int) -> None:
        day = batch.select("registry_code", utc_day("received_at").alias("day"), "patient_id")
        (day.groupBy("registry_code", "day").agg(F.count("*").alias("records"))
         .write.mode("overwrite").parquet(os.path.join(root, "counts", f"batch={batch_id}")))
        (day.dropDuplicates(["registry_code", "day", "patient_id"])
         .write.mode("overwrite").parquet(os.path.join(root, "pairs", f"batch={batch_id}")))

    writer = (record_stream(spark, folder, pattern, files_per_batch).writeStream
              .foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _committed(spark: SparkSession, path: str) -> list[str]:
    return [os.path.join(path, n) for n in sorted(list_names(spark, path))
            if n.startswith("batch=") and path_exists(spark, os.path.join(path, n, "_SUCCESS"))]


def receipt_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct patients per registry and receipt day, over all committed batches."""
    counts = _committed(spark, os.path.join(root, "counts"))
    pairs = _committed(spark, os.path.join(root, "pairs"))
    if not counts:
        return spark.createDataFrame([], "registry_code string, day date, records bigint, patients bigint")
    c = spark.read.parquet(*counts).groupBy("registry_code", "day").agg(
        F.sum("records").cast("long").alias("records"))
    p = spark.read.parquet(*pairs).groupBy("registry_code", "day").agg(
        F.count_distinct("patient_id").alias("patients"))
    return c.join(p, ["registry_code", "day"], "left").select(
        "registry_code", "day", "records", F.coalesce("patients", F.lit(0)).cast("long").alias("patients"))
