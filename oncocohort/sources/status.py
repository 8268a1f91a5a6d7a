"""The patient status table fed by vital-status follow-ups.

The table holds one row per patient: the latest known vital status, months and cause, each
with the report it came from, and how many updates counted.  Patients are dealt into
buckets.  An upsert reads and rewrites only the buckets of the patients it touches, into a
folder of its own run, and then stores which run holds the current rows of every bucket.
Replaying a run, as a stream does after a restart, starts from the runs before it and
replaces what it wrote, so nothing is counted twice.

Beside the patients lie the ids of the updates that were applied, in the same buckets, so
an update that is sent again changes nothing.  Reports are ordered by ``reported_at``
(then ``update_id``), never by landing order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lenient_int
from ..session import cut_lineage, list_names, path_exists

BUCKETS = 64
REPORT = "struct<reported_at: timestamp, update_id: bigint>"
VALUES = {"vital_status": "string", "survival_months": "int", "other_cause_death": "string"}
STATUS = ("patient_id bigint, " + ", ".join(f"{n} {t}, {n}_from {REPORT}" for n, t in VALUES.items())
          + ", last_reported_at timestamp, updates bigint, bucket int")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _merged(rows: DataFrame) -> DataFrame:
    """One row per patient from several, the value of the latest report winning."""
    latest = [c for n in VALUES for c in (F.max_by(n, f"{n}_from").alias(n), F.max(f"{n}_from").alias(f"{n}_from"))]
    return rows.groupBy("patient_id", "bucket").agg(
        *latest, F.max("last_reported_at").alias("last_reported_at"), F.sum("updates").alias("updates"))


class PatientStatusTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, kind: str, run: int) -> str:
        return os.path.join(self.root, kind, f"run={run}")

    def last_run(self, before: int | None = None) -> int | None:
        """The latest run that committed, optionally of those before ``before``."""
        names = [n for n in list_names(self.spark, os.path.join(self.root, "current")) if n.startswith("run=")]
        for run in sorted((int(n[4:]) for n in names), reverse=True):
            if (before is None or run < before) and path_exists(
                    self.spark, os.path.join(self._path("current", run), "_SUCCESS")):
                return run
        return None

    def _current(self, run: int | None) -> dict[int, tuple[int, list[int]]]:
        """For each bucket, the run that holds its patients and the runs that hold its applied ids."""
        if run is None:
            return {}
        rows = self.spark.read.schema("bucket int, patients int, applied array<int>").json(self._path("current", run))
        return {r.bucket: (r.patients, list(r.applied)) for r in rows.collect()}

    def _read(self, kind: str, schema: str, wanted: list[tuple[int, int]]) -> DataFrame:
        """Rows of (run, bucket) folders."""
        paths = [os.path.join(self._path(kind, run), f"bucket={bucket}") for run, bucket in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema.removesuffix(", bucket int")).parquet(*paths)
        return stored.withColumn("bucket", _bucket())

    def upsert(self, updates: DataFrame, run: int | None = None) -> int:
        """Apply a set of updates as run ``run`` (a new run when not given)."""
        previous = self.last_run(run)
        if run is None:
            run = 0 if previous is None else previous + 1
        current = self._current(previous)
        months = lenient_int("survival_months", digits=4)
        known = {"vital_status": F.col("vital_status"), "survival_months": months,
                 "other_cause_death": F.col("other_cause_death")}
        report = F.struct("reported_at", "update_id")
        values = [c for n, v in known.items() for c in (v.alias(n), F.when(v.isNotNull(), report).alias(f"{n}_from"))]
        distinct = cut_lineage(updates.dropDuplicates(["update_id"]).select(
            "patient_id", "update_id", *values, F.col("reported_at").alias("last_reported_at"),
            F.lit(1).cast("long").alias("updates"), _bucket()))
        touched = [r.bucket for r in distinct.select("bucket").distinct().collect()]
        applied = self._read("applied", "update_id bigint, patient_id bigint, bucket int",
                             [(r, b) for b in touched if b in current for r in current[b][1]])
        fresh = cut_lineage(distinct.join(applied.select("update_id"), "update_id", "left_anti"))
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        stored = self._read("patients", STATUS, [(current[b][0], b) for b in touched if b in current])
        changed = _merged(stored.unionByName(fresh.drop("update_id")))
        for kind, rows in (("patients", changed), ("applied", fresh.select("update_id", "patient_id", "bucket"))):
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._path(kind, run))
        for b in touched:
            current[b] = (run, [*(current[b][1] if b in current else []), run])
        self.spark.createDataFrame([(b, p, a) for b, (p, a) in current.items()],
                                   "bucket int, patients int, applied array<int>").coalesce(1).write.mode(
            "overwrite").json(self._path("current", run))
        return run

    def latest(self) -> DataFrame:
        """The stored row of every patient with updates."""
        current = self._current(self.last_run())
        return self._read("patients", STATUS, [(run, b) for b, (run, _) in current.items()]).select(
            "patient_id", *VALUES, "last_reported_at", "updates")


def merge_with_base(base: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per base patient: updates override the base values where they know better."""
    b = base.select("patient_id", F.col("vital_status").alias("_bv"), F.col("months").alias("_bm"))
    j = b.join(latest, "patient_id", "left")
    return j.select("patient_id", F.coalesce("vital_status", "_bv").alias("vital_status"),
                    F.coalesce("survival_months", "_bm").cast("int").alias("survival_months"),
                    "last_reported_at",
                    F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"))
