"""Trend jobs over the yearly panel: survival-rate trend, correlations, ridge, elimination, CV.

The yearly panel (one row per diagnosis year) is derived from the cohort by
Spark and written to the shared folder once per job, so the several small
aggregates each job runs read it instead of recomputing the cohort.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feature_trend as FT
from ..operators import features as FE
from ..operators import sampling as SM
from ..operators import trend as TR
from ..session import cut_lineage, job_dir
from ..sources.tables import write_table
from .cohort_jobs import cohort_with_recodes, records
from .describe_jobs import PANEL_COLUMNS, PANEL_SOURCES, cohort, yearly_panel

RIDGE_ALPHA = 0.1
RFE_KEEP = 15
OUTCOME_COLUMNS = ("y5", "months")


def yearly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators.describe import outcome_rate
    return outcome_rate(cohort(spark, source_dir), "y5", ["diag_year"])


def trend_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The yearly panel and yearly survival rates, both from one pass over the cohort.

    Both are one row per diagnosis year and are checkpointed, so every later
    step of a trend job reads them instead of the raw records.
    """
    from ..operators.describe import outcome_rate
    coh = cut_lineage(cohort_with_recodes(records(spark, source_dir), PANEL_SOURCES))
    return (cut_lineage(yearly_panel(coh)),
            cut_lineage(outcome_rate(coh, "y5", ["diag_year"])))


def survival_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of the yearly five-year survival percent on diagnosis year."""
    return TR.linear_trend(yearly_rates(spark, source_dir), "diag_year", "rate")


def trend_bootstrap_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted yearly survival trend with a 95% percentile bootstrap band (1000 draws)."""
    return bootstrap_band_of(cut_lineage(yearly_rates(spark, source_dir)))


def bootstrap_band_of(rates: DataFrame) -> DataFrame:
    out = TR.bootstrap_band(rates, "diag_year", "rate", draws=1000, level=0.95, seed=0)
    return out.select(F.col("diag_year").cast("int"), "fitted", "lower", "upper")


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(yearly_panel(cohort_with_recodes(records(spark, source_dir), PANEL_SOURCES)))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of yearly panel columns."""
    return TR.correlation_long(panel(spark, source_dir), PANEL_COLUMNS)


def strong_correlation_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unordered pair of panel columns banded as below -0.8, between, or above 0.8."""
    corr = correlation_matrix(spark, source_dir)
    order = {c: i for i, c in enumerate(PANEL_COLUMNS)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    pairs = corr.filter(pos[F.col("col_a")] < pos[F.col("col_b")])
    return pairs.select("col_a", "col_b", "r", TR.band_of(F.col("r")).alias("band"))


def z_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.standardize(panel(spark, source_dir), PANEL_COLUMNS)


def _long(df: DataFrame, columns, value: str) -> DataFrame:
    return df.unpivot(["diag_year"], list(columns), "column_name", value)


def standardize_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores (population SD) of every yearly panel column."""
    return standardized_long(z_panel(spark, source_dir))


def standardized_long(z: DataFrame) -> DataFrame:
    return _long(z, PANEL_COLUMNS, "z")


def variances(z: DataFrame) -> DataFrame:
    row = z.agg(*[F.var_pop(c).alias(c) for c in PANEL_COLUMNS])
    return _long(row.withColumn("diag_year", F.lit(0)), PANEL_COLUMNS, "variance").drop("diag_year")


def variance_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population variance of each z-scored panel column, kept when above 0.1."""
    return variance_filter_of(z_panel(spark, source_dir))


def variance_filter_of(z: DataFrame) -> DataFrame:
    v = variances(z)
    return v.select("column_name", "variance", (F.col("variance") > 0.1).cast("int").alias("kept"))


def kept_columns(z: DataFrame) -> list[str]:
    """Panel columns (outcomes excluded) whose z-score variance is above 0.1, in panel order."""
    row = z.agg(*[F.var_pop(c).alias(c) for c in PANEL_COLUMNS]).first()
    return [c for c in PANEL_COLUMNS if c not in OUTCOME_COLUMNS and row[c] is not None and row[c] > 0.1]


def regression_points(spark: SparkSession, source_dir: str):
    """Z-scored kept panel columns beside the yearly survival rate, one row per year."""
    return points_of(*trend_inputs(spark, source_dir))


def points_of(panel_df: DataFrame, rates: DataFrame):
    z = cut_lineage(FE.standardize(panel_df, PANEL_COLUMNS))
    cols = kept_columns(z)
    return z.select("diag_year", *cols).join(rates.select("diag_year", "rate"), "diag_year"), cols


def target_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of each kept panel column with the yearly survival percent."""
    return target_correlations_of(*regression_points(spark, source_dir))


def target_correlations_of(pts: DataFrame, cols) -> DataFrame:
    aggs = []
    for c in cols:
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             TR.safe_corr(F.col(c).cast("double"), F.col("rate").cast("double"))
                             .alias("r")))
    return pts.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def _moments(pts: DataFrame, cols, by=()):
    return TR.moments(pts, cols, "rate", by)


def _coef_frame(spark, names, values, extra_name=None, extra_value=None) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, values)]
    if extra_name:
        rows.append((extra_name, float(extra_value)))
    return spark.createDataFrame(rows, "column_name string, coefficient double")


def ridge_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridge (alpha 0.1, intercept unpenalised) of yearly survival percent on the kept columns."""
    pts, cols = regression_points(spark, source_dir)
    m = TR.Moments.from_row(_moments(pts, cols).first(), len(cols))
    w, b = TR.ridge_solve(m, RIDGE_ALPHA)
    return _coef_frame(spark, cols, w, "intercept", b)


def rfe_of(pts: DataFrame, cols):
    """Ridge elimination order of the kept columns: [(column, eliminated_at or None)]."""
    m = TR.Moments.from_row(_moments(pts, cols).first(), len(cols))
    return TR.rfe(m, cols, RFE_KEEP, RIDGE_ALPHA)


def recursive_feature_elimination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order in which ridge elimination drops panel columns until 15 remain."""
    return rfe_frame(spark, rfe_of(*regression_points(spark, source_dir)))


def rfe_frame(spark: SparkSession, result) -> DataFrame:
    rows = [(n, e, 1 if e is None else 0) for n, e in result]
    return spark.createDataFrame(rows, "column_name string, eliminated_at int, kept int")


def survivors_of(result) -> list[str]:
    return [n for n, e in result if e is None]


def _survivors(spark, source_dir):
    pts, cols = regression_points(spark, source_dir)
    return pts, survivors_of(rfe_of(pts, cols))


def linear_regression_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum-norm least squares on the elimination survivors, coefficients ranked by value."""
    return ranking_of(spark, *_survivors(spark, source_dir))


def ranking_of(spark: SparkSession, pts: DataFrame, cols) -> DataFrame:
    m = TR.Moments.from_row(_moments(pts, cols).first(), len(cols))
    w, _, rank = TR.lstsq_min_norm(m)
    order = sorted(range(len(cols)), key=lambda i: (-w[i], cols[i]))
    pos = {i: r + 1 for r, i in enumerate(order)}
    rows = [(cols[i], float(w[i]), pos[i], rank) for i in range(len(cols))]
    return spark.createDataFrame(rows, "column_name string, coefficient double, rank int, "
                                       "matrix_rank int")


def ordered_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five contiguous folds of the diagnosis years in order."""
    return SM.ordered_folds(yearly_rates(spark, source_dir).select("diag_year"), "diag_year", 5) \
        .select(F.col("diag_year").cast("int"), "fold")


def cross_predict_of(pts: DataFrame, cols) -> DataFrame:
    """Out-of-fold predictions: each fold predicted by least squares on the other folds."""
    folds = SM.ordered_folds(pts, "diag_year", 5)
    folds = cut_lineage(folds)
    per_fold = {r["fold"]: TR.Moments.from_row(r, len(cols))
                for r in _moments(folds, cols, ["fold"]).collect()}
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    coefs = {}
    for f, m in per_fold.items():
        w, b, _ = TR.lstsq_min_norm(total - m)
        coefs[f] = (w, b)
    pred = TR.predict(coefs, cols, "fold")
    return folds.select(F.col("diag_year").cast("int"), F.col("fold").cast("int"),
                        F.col("rate").alias("actual"), pred.alias("predicted"))


def cross_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold predictions of yearly survival percent from five contiguous folds of years."""
    return cross_predict_of(*_survivors(spark, source_dir))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-fold and pooled MSE and R squared of the out-of-fold predictions, and the mean fold R squared."""
    return regression_metrics_of(cross_predict_of(*_survivors(spark, source_dir)))


def regression_metrics_of(cp: DataFrame) -> DataFrame:
    err = F.pow(F.col("actual") - F.col("predicted"), 2)
    g = cp.rollup("fold").agg(F.avg(err).alias("mse"), F.sum(err).alias("sse"),
                              F.sum(F.col("actual") * F.col("actual")).alias("syy"),
                              F.sum("actual").alias("sy"), F.count("*").alias("n"))
    sst = F.col("syy") - F.pow(F.col("sy"), 2) / F.col("n")
    r2 = F.when(sst > 1e-12 * F.col("syy"), F.lit(1.0) - F.col("sse") / sst)
    rows = g.select(F.coalesce(F.col("fold"), F.lit(-1)).cast("int").alias("fold"), "mse", r2.alias("r2"))
    rows = cut_lineage(rows)
    mean = rows.filter(F.col("fold") >= 0).agg(F.avg("r2").alias("r2")).select(
        F.lit(-2).alias("fold"), F.lit(None).cast("double").alias("mse"), "r2")
    return rows.unionByName(mean)


# ---------------------------------------------------------------- encoded features

#: Features that the analyst takes out after elimination, as other survivors tell the same story.
DROPPED_BY_HAND = ("surgery_Local_excision", "extension_200", "lymph_nodes_610")

#: Prognostic features whose trends are shown beside that of survival.
TREND_FEATURES = ("mets_0", "race_Other", "grade_Unknown", "histology_Other", "histology_SRC_carcinoma", "extension_200")


def encoded_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly median or share of every encoded feature and of five-year survival, in long form."""
    spec = FE.COHORT_FEATURES
    needed = ["diag_year", *spec.nominal, *spec.flags, *spec.continuous[1:]]
    return FT.feature_panel(cohort_with_recodes(records(spark, source_dir), needed), "diag_year", spec, "y5")


def feature_trend_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded features whose yearly share moves with five-year survival.

    Writes the yearly panel, the correlations between kept features, and the out-of-fold
    predictions of the final regression with their errors, and returns every feature's part.
    """
    root = job_dir(spark, "feature_trend_study", source_dir)
    panel = write_table(encoded_panel(spark, source_dir), os.path.join(root, "panel"))
    return feature_trends_of(spark, panel, root)


def feature_trends_of(spark: SparkSession, panel: DataFrame, root: str) -> DataFrame:
    matrix = FT.panel_matrix(panel, "diag_year", ["y5", *FE.COHORT_FEATURES.continuous, *FE.COHORT_FEATURES.flags])
    z = FT.z_scores(matrix)
    rate, features = z["y5"], z.drop(columns="y5")
    moving = [c for c in features if features[c].any()]
    left = FT.eliminate(features[moving], rate, RFE_KEEP, RIDGE_ALPHA)
    kept = [c for c in left if c not in DROPPED_BY_HAND]
    weights = dict(zip(kept, FT.least_squares(features[kept].to_numpy(), rate.to_numpy())[0]))
    status = {c: "kept" if c in kept else "dropped" if c in left else "eliminated" for c in moving}
    rows = [(c, status.get(c, "constant"), float(features[c] @ rate / len(rate)) if c in status and rate.any() else None,
             float(weights[c]) if c in weights else None) for c in features]

    pairs = [(a, b, float(features[a] @ features[b] / len(rate))) for a in kept for b in kept]
    write_table(spark.createDataFrame(pairs, "feature_a string, feature_b string, r double"),
                os.path.join(root, "correlations"))
    folds = FT.fold_predictions(features[kept], rate, 5)
    predictions = write_table(spark.createDataFrame(
        list(folds.itertuples(index=False, name=None)), "diag_year int, fold int, actual double, predicted double"),
        os.path.join(root, "predictions"))
    write_table(regression_metrics_of(predictions), os.path.join(root, "errors"))
    return write_table(spark.createDataFrame(rows, "feature string, status string, r double, coefficient double"),
                       os.path.join(root, "features"))


def feature_trend_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly z-scores of six prognostic features and of survival, with their trend lines and bootstrap bands."""
    names = [*TREND_FEATURES, "y5"]
    panel = encoded_panel(spark, source_dir).filter(F.col("feature").isin("age", *names))
    z = FT.z_scores(FT.panel_matrix(panel, "diag_year", names))[names]
    points = [(name, int(year), float(v)) for name in names for year, v in z[name].items()]
    return FT.trend_bands(spark.createDataFrame(points, "feature string, diag_year int, z double"))
