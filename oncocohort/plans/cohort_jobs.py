"""Jobs over the raw registry feed: cohort selection, recodes, profiles and counts.

Each job takes a session and the folder holding the feed tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import profile as PR
from ..operators import recode as R
from ..sources.tables import read_table

PROFILE_EXCLUDED = ("record_id", "patient_id", "batch_id", "received_at", "abstractor_note")


def records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tumor_records")


def cohort_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis cohort: one row per patient with year, age, months and five-year label."""
    return C.membership(records(spark, source_dir))


def cohort_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows left after each cohort step, in order."""
    return C.attrition(records(spark, source_dir))


def recode_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age, race, sex, hispanic, married, income band and rural flag of every record."""
    return R.apply(records(spark, source_dir), R.demographics(), ["record_id"])


def recode_tumor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months, first-primary flag, site, grade, stage and histology of every record."""
    return R.apply(records(spark, source_dir), R.tumor(), ["record_id"])


def recode_stage_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, polyposis flag, extension, node and metastasis codes of every record."""
    return R.apply(records(spark, source_dir), R.stage_codes(), ["record_id"])


def recode_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surgery group, node scope, radiation order, radiation and chemotherapy of every record."""
    return R.apply(records(spark, source_dir), R.treatment(), ["record_id"])


def duplicate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of a patient who has more than one, with its arrival rank."""
    return C.duplicate_rows(records(spark, source_dir))


def resubmitted_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records submitted again under a new record id, with the first submission of each."""
    return C.resubmitted_rows(records(spark, source_dir))


def value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percent of each distinct raw value of each profiled column."""
    raw = records(spark, source_dir)
    cols = [c for c in raw.columns if c not in PROFILE_EXCLUDED]
    return PR.value_profile(raw, cols)


def registry_case_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, cohort patients and cohort patients per 100,000 people, per registry."""
    raw = records(spark, source_dir)
    cohort = C.cohort_rows(raw, {"registry_code": F.col("registry_code")}).select("registry_code")
    return PR.registry_counts(raw, cohort, read_table(spark, source_dir, "registries"))


def batch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against received rows per extract batch, with late and unknown batches."""
    return PR.batch_reconciliation(records(spark, source_dir),
                                   read_table(spark, source_dir, "extract_batches"))


RAW_KEPT = ("record_id", "registry_code", "diag_year", "vital_status", "surgery_code", "ajcc_t", "ajcc_n", "ajcc_m",
            "in_situ_malignant_total", "benign_tumors_total")


def cohort_with_recodes(raw: DataFrame, columns: Sequence[str] | None = None, open_cases: bool = False) -> DataFrame:
    """Cohort rows with patient_id, age, months, y5 and the named raw or recoded columns (all of them by default)."""
    known = {c: F.col(c) for c in RAW_KEPT} | R.all_rules()
    for c in ("age", "months"):
        known.pop(c)
    return C.cohort_rows(raw, known if columns is None else {c: known[c] for c in columns}, open_cases)


def survival_set(raw: DataFrame) -> DataFrame:
    """Cohort rows as survival data: duration, event and the four binary factors."""
    df = cohort_with_recodes(raw, ("registry_code", "diag_year", "size", "stage", "vital_status", "surgery_code", "mets",
                                   "ajcc_m"))
    return df.select(
        "patient_id", "registry_code", "age", "size", "stage", "diag_year",
        F.col("months").alias("duration"),
        F.coalesce((F.col("vital_status") == "Dead").cast("int"), F.lit(0)).alias("event"),
        F.coalesce((F.col("surgery_code") == 0).cast("int"), F.lit(0)).alias("no_surgery"),
        F.coalesce((F.col("stage") == "Dist+LN").cast("int"), F.lit(0)).alias("distant"),
        F.coalesce((F.col("mets") == 0).cast("int"), F.lit(0)).alias("mets0"),
        F.coalesce((F.col("ajcc_m") == "M1b").cast("int"), F.lit(0)).alias("m1b"),
    )
