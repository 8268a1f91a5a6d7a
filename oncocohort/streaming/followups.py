"""Streaming upkeep of the patient status table from follow-up updates.

The source is a file stream of follow-up deliveries.  Each micro-batch is
applied through ``foreachBatch`` as a run of the status table numbered by the
micro-batch id, which starts from the table as the runs before it left it.  So
a batch replayed after a restart (the stream's checkpoint records which files
each batch took) replaces what it wrote, and nothing is counted twice.  Ordering inside the table is by report time, so
neither landing order nor batch boundaries change the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.status import PatientStatusTable
from ..sources.tables import FOLLOWUP_UPDATES


def followup_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, read as a stream."""
    reader = spark.readStream.schema(FOLLOWUP_UPDATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def run_status_stream(spark: SparkSession, folder: str, root: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream into the status table at ``root``; returns the streaming query.

    With ``available_now`` the query processes what has arrived and stops.
    """
    table = PatientStatusTable(spark, os.path.join(root, "status"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, run=batch_id)

    writer = (followup_stream(spark, folder, pattern, files_per_batch).writeStream
              .foreachBatch(apply)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def status_table(spark: SparkSession, root: str) -> PatientStatusTable:
    return PatientStatusTable(spark, os.path.join(root, "status"))
