"""Descriptive jobs over the analysis cohort: yearly summaries, quantiles, histograms, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import describe as D
from .cohort_jobs import cohort_with_recodes, records

PANEL_MEDIANS = ("age", "months", "size", "in_situ_malignant_total", "benign_tumors_total")
PANEL_FLAGS = ("sex", "hispanic", "married", "first_primary", "polyposis", "scope", "radiation",
               "chemo", "y5")
PANEL_SOURCES = ("diag_year", "size", "in_situ_malignant_total", "benign_tumors_total", "surgery", *PANEL_FLAGS[:-1])
PANEL_COLUMNS = PANEL_MEDIANS + PANEL_FLAGS + ("no_surgery",)


def cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.membership(records(spark, source_dir))


def yearly_median_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median months per diagnosis year with a band of -/+ the standard error of the mean."""
    return D.median_band(cohort(spark, source_dir), "months", ["diag_year"])


def group_median_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median months for each age and each summary stage group."""
    df = cohort_with_recodes(records(spark, source_dir), ["stage"])
    return D.group_median(df, "months", {"age": F.col("age"), "stage": F.col("stage")})


def yearly_survival_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-year survival percent and cohort size per diagnosis year."""
    return D.outcome_rate(cohort(spark, source_dir), "y5", ["diag_year"])


def yearly_panel(df: DataFrame) -> DataFrame:
    """Per diagnosis year: medians of the continuous columns, shares of the flags."""
    shares = {c: F.col(c) for c in PANEL_FLAGS}
    shares["no_surgery"] = F.when(F.col("surgery") == "No_surgery", 1).otherwise(0)
    return D.period_panel(df, "diag_year", PANEL_MEDIANS, shares)


def period_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly panel of the cohort: continuous medians and flag shares, all doubles."""
    return yearly_panel(cohort_with_recodes(records(spark, source_dir), PANEL_SOURCES))


def survival_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of cohort months on a 512-point grid."""
    return D.density(cohort(spark, source_dir), "months", points=512)


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of months per diagnosis year."""
    return D.box_summary(cohort(spark, source_dir), "months", ["diag_year"])


def survival_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and median of months and age over the cohort."""
    return D.quantiles(cohort(spark, source_dir), ["months", "age"], [0.25, 0.5, 0.75])


def approx_survival_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of months per registry over every record with four-digit months."""
    from ..functions.columns import lenient_int
    rec = records(spark, source_dir).select(
        "registry_code", lenient_int("survival_months", digits=4).alias("months")) \
        .filter(F.col("months").isNotNull())
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    out = D.approx_quantiles(rec, "months", ["registry_code"], probs, accuracy=10000)
    return out.select("registry_code", "p", F.col("value").cast("int"))


def survival_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of cohort months in right-closed bins of width 5 centred on multiples of 5."""
    return D.histogram(cohort(spark, source_dir), "months", 5.0)


def sample_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable uniform sample of 500 cohort rows for display."""
    return D.sample_rows(cohort(spark, source_dir).select("patient_id", "months", "diag_year"),
                         500, "patient_id", seed=0)


def _with_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_with_recodes(records(spark, source_dir), ["size"]).select("patient_id", "age", "size")


def median_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cohort row below or above the median of age and of tumor size (ties go below)."""
    from ..operators.features import median_split as split
    df = _with_size(spark, source_dir)
    df = split(df, "age", "Below_Median_Age", "Above_Median_Age", "age_group")
    df = split(df, "size", "Below_Median_TumorSize", "Above_Median_TumorSize", "size_group")
    return df.select("patient_id", "age_group", "size_group")


def quartile_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cohort row grouped by the 25th and 75th percentiles of age and of tumor size."""
    from ..operators.features import quartile_groups as groups
    df = _with_size(spark, source_dir)
    df = groups(df, "age", "age_group")
    df = groups(df, "size", "size_group")
    return df.select("patient_id", "age_group", "size_group")
