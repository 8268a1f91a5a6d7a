"""Splits, folds and evaluation jobs.

The evaluation jobs score the cohort with a fixed stand-in score, (80 - age) /
60, so confusion counts, metrics and curves can be checked exactly without a
trained model; the same operators evaluate the trained models in model_jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import threshold
from ..operators import evaluate as E
from ..operators import sampling as SM
from ..session import cut_lineage
from .describe_jobs import cohort

SPLIT_SEED = 42
TEST_SIZE = 0.2


def split_cohort(df: DataFrame) -> DataFrame:
    """Cohort rows with ``is_test``: 20% test, stratified by the five-year label.

    The split reads its rows several times, so they are stored first.
    """
    return SM.stratified_split(cut_lineage(df), "y5", "patient_id", TEST_SIZE, SPLIT_SEED)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and test rows of the cohort, stratified by the five-year label."""
    return split_cohort(cohort(spark, source_dir)).select("patient_id", "y5", "is_test")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five shuffled folds of the cohort, stratified by the five-year label."""
    return SM.stratified_folds(cohort(spark, source_dir), "y5", "patient_id", 5, SPLIT_SEED) \
        .select("patient_id", "y5", "fold")


def scored(spark: SparkSession, source_dir: str) -> DataFrame:
    df = split_cohort(cohort(spark, source_dir))
    score = (F.lit(80.0) - F.col("age")) / F.lit(60.0)
    return df.select("patient_id", F.col("y5").alias("label"), score.alias("score"), "is_test") \
        .withColumn("prediction", threshold("score", 0.5)) \
        .withColumn("split", F.when(F.col("is_test") == 1, "test").otherwise("train"))


def threshold_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in scores with predictions at a strict cut of 0.5."""
    return scored(spark, source_dir).select("patient_id", "label", "score", "prediction", "is_test")


def _test(spark, source_dir):
    return scored(spark, source_dir).filter(F.col("is_test") == 1)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual versus predicted counts for test and training rows."""
    return E.confusion(scored(spark, source_dir), by=["split"])


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and MCC for test and training rows."""
    return E.binary_metrics(scored(spark, source_dir), by=["split"])


def class_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 on test rows."""
    return E.class_report(_test(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points of the stand-in score on test rows."""
    return E.roc_curve(_test(spark, source_dir), "label", "score")


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under the ROC curve for test and training rows."""
    return E.roc_auc(scored(spark, source_dir), "label", "score", by=["split"])


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision-recall points of the stand-in score on test rows."""
    return E.pr_curve(_test(spark, source_dir), "label", "score")


def tag_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct/incorrect tags and display groups of the test predictions."""
    return E.tag_predictions(_test(spark, source_dir)).select("patient_id", "outcome", "grp")
