"""Whole study jobs: each runs a chain of the library's steps and writes every result.

A study writes one table per step under its own job folder in the shared
working folder and returns a manifest (step, rows, path) read back from what
it wrote, so a rerun over the same input replaces its tables rather than
adding to them.  The matrix and series jobs write the feature tables that the
classification and survival studies start from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify as CL
from ..operators import describe as D
from ..operators import features as FE
from ..operators import survival as SV
from ..operators import trend as TR
from ..session import at_once, cut_lineage, job_dir
from ..sources.tables import write_table
from . import describe_jobs as DJ
from . import model_jobs as MJ
from . import survival_jobs as SJ
from . import trend_jobs as TJ


def _column_name(feature: str) -> str:
    """A Parquet-safe column name for an encoded feature."""
    return re.sub(r"[^0-9A-Za-z_]", "_", feature)


def _column_names(features: list[str]) -> list[str]:
    """A column name for each feature; names that Parquet readers could not tell apart get a number."""
    names, used = [], set()
    for feature in features:
        name = base = _column_name(feature)
        number = 2
        while name.lower() in used:
            name, number = f"{base}_{number}", number + 1
        used.add(name.lower())
        names.append(name)
    return names


def _write_steps(spark: SparkSession, job: str, source_dir: str,
                 steps: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Compute and write every step, side by side; the manifest of what was written."""
    root = job_dir(spark, job, source_dir)

    def write(name: str) -> int:
        return write_table(steps[name](), os.path.join(root, name)).count()

    rows = at_once(spark, [partial(write, name) for name in steps])
    manifest = [(i + 1, name, n, os.path.join(root, name)) for i, (name, n) in enumerate(zip(steps, rows))]
    return spark.createDataFrame(manifest, "position int, step string, rows long, path string")


def _wide(df: DataFrame, names: list[str], idx: list[int], keep: list[str]) -> DataFrame:
    columns = _column_names([names[i] for i in idx])
    return df.select(*keep, *[F.col("features")[i].alias(c) for i, c in zip(idx, columns)])


def build_model_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature matrix for the classifiers, written as a table.

    Label and split the cohort, fit scaling and levels on training rows only, rank
    features by the gains of boosted trees on the balanced training rows, and keep
    those above the median for every cohort row.  Synthetic rows serve the ranking
    alone, so a later split of the matrix cannot leak them.
    """
    enc_df, enc = MJ.prepared(spark, source_dir, fit_on="train")
    balanced, _ = MJ.balance_split(enc_df)
    imp = CL.mean_gains(MJ._gbt(balanced))
    keep = sorted(MJ._above(imp, float(np.percentile(imp, 50))), key=lambda i: (-imp[i], enc.names[i]))
    path = os.path.join(job_dir(spark, "model_matrix", source_dir), "matrix")
    _wide(enc_df, enc.names, keep, ["patient_id", "is_test", "y5"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_series_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series table for the survival and trend studies, written as a table.

    Preparation is fitted on every cohort row; the features kept are those above
    the median boosted-tree importance, plus diagnosis year and survival months.
    """
    enc_df, enc = MJ.prepared(spark, source_dir)
    names, imp = enc.names, CL.mean_gains(MJ._gbt(MJ.balance_split(enc_df)[0]))
    keep = sorted(MJ._above(imp, float(np.percentile(imp, 50))), key=lambda i: (-imp[i], names[i]))
    path = os.path.join(job_dir(spark, "series_table", source_dir), "series")
    _wide(enc_df, names, keep, ["patient_id", "y5", "diag_year", "months"]).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def classifier_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate the forest, then refit and compare every classifier on one split.

    The encoded cohort, its balanced training rows and the boosted-tree fit are
    built once and shared by the steps.
    """
    enc_df, enc = MJ.prepared(spark, source_dir)
    balanced, test = MJ.balance_split(enc_df)
    gbt = MJ._gbt(balanced)
    return _write_steps(spark, "classifier_study", source_dir, {
        "cross_validated_accuracy": lambda: MJ.cv_accuracy_of(spark, enc_df),
        "compare_models": lambda: MJ.compare_of(balanced, test, gbt),
        "feature_importances": lambda: MJ.importance_frame(spark, enc.names, CL.mean_gains(gbt)),
        "pca_scores": lambda: MJ.pca_of(enc_df),
    })


def survival_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cox fit and concordance, then curves, log-rank tests, box summaries and rank tests.

    The survival set is built once and checkpointed; every step reads it.
    """
    data = SJ.survival_data(spark, source_dir)
    cox_df = cut_lineage(SJ.cox_input(data))
    fit = SV.cox_fit(cox_df, SJ.COX_COVARIATES)
    return _write_steps(spark, "survival_study", source_dir, {
        "cox_regression": lambda: fit.summary(spark),
        "concordance_index": lambda: SJ.concordance_of(cox_df, fit),
        "risk_table": lambda: SJ.risk_table_of(data),
        "kaplan_meier": lambda: SV.kaplan_meier(data, SJ.FACTORS),
        "logrank_two_groups": lambda: SV.logrank_binary(data, SJ.FACTORS),
        "logrank_multi_group": lambda: SV.logrank_groups(spark, data, "stage"),
        "box_summary": lambda: D.box_summary(data.withColumnRenamed("duration", "months"),
                                             "months", ["diag_year"]),
        "mann_whitney": lambda: SJ.mann_whitney_of(data),
        "factor_survival_report": lambda: SJ.factor_report_of(
            spark, data, job_dir(spark, "factor_survival", source_dir)),
        "cox_survival_curves": lambda: SJ.cox_curves_of(cox_df, fit),
    })


def trend_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate trend, yearly panel, z-scores, variance filter, correlations, elimination, regression.

    The panel's own columns and, in ``feature_trend_study``, every encoded feature.

    The yearly panel and rates come from one pass over the cohort; every step
    reads those one-row-per-year tables.
    """
    panel, rates = TJ.trend_inputs(spark, source_dir)
    z = cut_lineage(FE.standardize(panel, DJ.PANEL_COLUMNS))
    pts, cols = TJ.points_of(panel, rates)
    pts = cut_lineage(pts)
    elimination = TJ.rfe_of(pts, cols)
    survivors = TJ.survivors_of(elimination)
    predictions = cut_lineage(TJ.cross_predict_of(pts, survivors))
    return _write_steps(spark, "trend_study", source_dir, {
        "survival_rate_trend": lambda: TR.linear_trend(rates, "diag_year", "rate"),
        "trend_bootstrap_band": lambda: TJ.bootstrap_band_of(rates),
        "period_panel": lambda: panel,
        "standardize_panel": lambda: TJ.standardized_long(z),
        "variance_filter": lambda: TJ.variance_filter_of(z),
        "correlation_matrix": lambda: TR.correlation_long(panel, DJ.PANEL_COLUMNS),
        "target_correlations": lambda: TJ.target_correlations_of(pts, cols),
        "recursive_feature_elimination": lambda: TJ.rfe_frame(spark, elimination),
        "linear_regression_ranking": lambda: TJ.ranking_of(spark, pts, survivors),
        "cross_predict": lambda: predictions,
        "regression_metrics": lambda: TJ.regression_metrics_of(predictions),
        "feature_trend_study": lambda: TJ.feature_trend_study(spark, source_dir),
    })


#: Tables that readers of each study rely on.
STUDY_TABLES = {
    "survival_study": ("cox_regression", "concordance_index", "risk_table", "kaplan_meier", "logrank_two_groups",
                       "logrank_multi_group", "mann_whitney", "factor_survival_report"),
    "trend_study": ("survival_rate_trend", "period_panel", "standardize_panel", "variance_filter", "target_correlations",
                    "correlation_matrix", "recursive_feature_elimination", "cross_predict", "regression_metrics",
                    "feature_trend_study"),
    "classifier_study": ("cross_validated_accuracy", "compare_models", "feature_importances", "pca_scores"),
}


def study_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three studies and describe every column that they promise, as read back from storage."""
    studies = {"survival_study": survival_study, "trend_study": trend_study, "classifier_study": classifier_study}
    parts = []
    for study, run in studies.items():
        paths = {r["step"]: r["path"] for r in run(spark, source_dir).collect()}
        parts += [described(spark.read.parquet(paths[name])).select(F.lit(study).alias("study"), F.lit(name).alias(
            "table_name"), "*") for name in STUDY_TABLES[study]]
    return reduce(DataFrame.union, parts)


def described(table: DataFrame) -> DataFrame:
    """column_name, column_type, rows and nulls of every column."""
    columns = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("column_type"),
                                 F.count("*").alias("rows"), F.count_if(F.col(n).isNull()).alias("nulls"))
                        for n, t in table.dtypes])
    return table.agg(columns.alias("c")).select(F.explode("c").alias("c")).select("c.*")
