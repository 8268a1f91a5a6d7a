"""Jobs that land and maintain tables: ingest, follow-up upserts, streams, cohort export.

Every table these jobs write lives under the session's shared folder, in a
folder keyed by the input they read, so reruns over the same input find their
earlier output (and add nothing), while different inputs never mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..session import job_dir
from ..sources import landing as L
from ..sources.status import PatientStatusTable, merge_with_base
from ..sources.tables import read_table, stream_location, write_table
from ..streaming.followups import run_status_stream, status_table
from ..streaming.receipts import receipt_counts, run_receipt_stream
from .cohort_jobs import cohort_with_recodes

# The cohort table's 29 columns: key, months, year, then the predictors.
COHORT_TABLE_COLUMNS = (
    "patient_id", "months", "diag_year", "age", "race", "sex", "hispanic", "married", "income",
    "first_primary", "site", "grade", "stage", "histology", "ajcc_t", "ajcc_n", "ajcc_m", "size",
    "polyposis", "extension", "lymph_nodes", "mets", "in_situ_malignant_total",
    "benign_tumors_total", "surgery", "scope", "rad_sequence", "radiation", "chemo",
)


def ingest_tumor_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate submissions, land valid rows once each, quarantine the rest; counts per batch."""
    raw = read_table(spark, source_dir, "tumor_records")
    validated = L.validate(raw, read_table(spark, source_dir, "registries"))
    root = job_dir(spark, "landing", source_dir)
    L.land_records(validated, root)
    return L.batch_outcomes(validated)


def base_status(raw: DataFrame) -> DataFrame:
    """Vital status and months of each patient's first record."""
    from ..functions.columns import lenient_int
    first = C.first_per_key(raw.select("patient_id", "received_at", "record_id", "vital_status",
                                       "survival_months"))
    return first.select("patient_id", "vital_status",
                        lenient_int("survival_months", digits=4).alias("months"))


def updated_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient status table after an upsert of the feed's follow-ups."""
    table = PatientStatusTable(spark, job_dir(spark, "patient_status", source_dir))
    table.upsert(read_table(spark, source_dir, "followup_updates"))
    return table.latest()


def apply_followup_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert follow-ups into the patient status table; one row per patient of the feed."""
    return merge_with_base(base_status(read_table(spark, source_dir, "tumor_records")), updated_status(spark, source_dir))


def refresh_cohort_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the cohort anew with the latest follow-ups; who enters, leaves or changes the five-year outcome.

    Writes the refreshed cohort as a table that a rerun replaces.
    """
    raw = read_table(spark, source_dir, "tumor_records")
    known = {"vital_status": F.col("s.vital_status"), "other_cause_death": F.col("s.other_cause_death"),
             "survival_months": F.format_string("%04d", "s.survival_months")}
    named = ["patient_id", "record_id", "received_at", "age_text", "diag_year", *known]
    others = C.complete_case([c for c in raw.columns if c not in named])
    slim = raw.select(*named, F.when(others, True).alias("others")).alias("r").join(
        updated_status(spark, source_dir).alias("s"), "patient_id", "left")
    updated = slim.select("patient_id", *[
        F.when(F.col(f"s.{c}").isNotNull(), known[c]).otherwise(F.col(f"r.{c}")).alias(c) if c in known else F.col(f"r.{c}")
        for c in [*named[1:], "others"]])
    path = os.path.join(job_dir(spark, "refreshed_cohort", source_dir), "cohort")
    after = write_table(C.membership(updated), path)
    return membership_changes(C.membership(raw), after)


def membership_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per patient of either cohort: months and label in both, and whether it entered, left or changed its label."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("patient_id", F.col("months").alias(f"months_{name}"), F.col("y5").alias(f"y5_{name}"))

    old, new = F.col("y5_before"), F.col("y5_after")
    change = F.when(old.isNull(), "entered").when(new.isNull(), "left").when(old != new, "relabelled").otherwise("same")
    return side(before, "before").join(side(after, "after"), "patient_id", "full").withColumn("change", change)


def stream_followup_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream follow-ups into the status table; the current status of every updated patient."""
    root = job_dir(spark, "followup_stream", source_dir)
    folder, pattern = stream_location(spark, source_dir, "followup_updates")
    q = run_status_stream(spark, folder, root, pattern=pattern)
    q.awaitTermination()
    latest = status_table(spark, root).latest()
    return latest.select("patient_id", "vital_status", F.col("survival_months").cast("int"),
                         "last_reported_at", F.col("updates").cast("long"))


def stream_receipt_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream tumor records into per-registry, per-day receipt counts (late arrivals included)."""
    root = job_dir(spark, "receipt_stream", source_dir)
    folder, pattern = stream_location(spark, source_dir, "tumor_records")
    q = run_receipt_stream(spark, folder, root, pattern=pattern)
    q.awaitTermination()
    return receipt_counts(spark, root)


def export_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cohort rows partitioned by diagnosis year (reruns replace them); rows per year."""
    path = os.path.join(job_dir(spark, "cohort_export", source_dir), "cohort")
    cohort = C.membership(read_table(spark, source_dir, "tumor_records"))
    L.write_partitions(cohort, path, ["diag_year"])
    written = spark.read.parquet(path)
    years = cohort.select("diag_year").distinct()
    return (written.join(years, "diag_year", "left_semi").groupBy("diag_year")
            .agg(F.count("*").alias("rows_written"))
            .select(F.col("diag_year").cast("int"), "rows_written"))


def cohort_table(raw: DataFrame) -> DataFrame:
    """The 29-column analysis table: key, months, year and the recoded predictors."""
    carried = [c for c in COHORT_TABLE_COLUMNS if c not in ("patient_id", "months", "age")]
    return cohort_with_recodes(raw, carried).select(*COHORT_TABLE_COLUMNS)


def build_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole raw-to-cohort job: parse, recode, exclude, deduplicate, restrict, write; the written table."""
    path = os.path.join(job_dir(spark, "cohort_table", source_dir), "cohort")
    table = cohort_table(read_table(spark, source_dir, "tumor_records"))
    return write_table(table, path, ["diag_year"]).select(*COHORT_TABLE_COLUMNS)
