"""Feature, resampling and classification jobs over the encoded cohort.

The cohort is encoded once per job (scaling and one-hot levels fitted on the
rows the job names), split 80/20 by the stratified keyed split, and written to
the shared folder so the resampling and model fits that follow read it
instead of recomputing the cohort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import threshold
from ..operators import classify as CL
from ..operators import evaluate as E
from ..operators import features as FE
from ..operators import neighbors as NB
from ..operators import sampling as SM
from ..operators.decompose import principal_axes, project
from ..operators.network import NeuralNet
from ..operators.resample import smote
from ..session import at_once, cut_lineage
from .cohort_jobs import cohort_with_recodes, records
from .evaluation_jobs import SPLIT_SEED, TEST_SIZE

SEED = 42


def recoded(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The cohort with the named recoded columns; by default the diagnosis year and every predictor."""
    spec = FE.COHORT_FEATURES
    named = ("diag_year", *spec.continuous, *spec.nominal, *spec.flags) if columns is None else columns
    return cohort_with_recodes(records(spark, source_dir), [c for c in named if c != "age"])


def with_split(df: DataFrame) -> DataFrame:
    """Cohort rows with ``is_test``.  The split reads its rows several times, so they are stored before it."""
    return SM.stratified_split(cut_lineage(df), "y5", "patient_id", TEST_SIZE, SPLIT_SEED)


def prepared(spark: SparkSession, source_dir: str, fit_on: str = "all"):
    """Encoded cohort with its split: (patient_id, y5, is_test, features), and the encoder.

    ``fit_on`` is ``"all"`` (scaling and levels from every cohort row) or
    ``"train"`` (from training rows only).
    """
    out, enc = encoded(spark, source_dir, fit_on)
    return cut_lineage(out), enc


def encoded(spark: SparkSession, source_dir: str, fit_on: str = "all"):
    """As ``prepared``, but rows are encoded when they are read: cheaper than storing them for a few passes."""
    df = with_split(recoded(spark, source_dir))
    fit_rows = df if fit_on == "all" else df.filter(F.col("is_test") == 0)
    enc = FE.fit_encoder(fit_rows)
    return enc.transform(df, keep=["patient_id", "y5", "is_test", "diag_year", "months"]), enc


def encode_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort's numeric features in long form: scaled continuous, one-hot levels, flags."""
    df = cut_lineage(recoded(spark, source_dir))
    enc = FE.fit_encoder(df)
    return FE.long_form(enc.transform(df, keep=["patient_id"]), enc.names, "patient_id")


def minmax_scale_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scaling fitted on training rows only, applied to every row."""
    df = with_split(recoded(spark, source_dir, FE.COHORT_FEATURES.continuous))
    ranges = FE.fit_ranges(df.filter(F.col("is_test") == 0), FE.COHORT_FEATURES.continuous)
    return FE.minmax_long(df, ranges, "patient_id")


def align_test_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot test rows with the levels seen in training rows (unseen levels give all zeros)."""
    df = with_split(recoded(spark, source_dir, FE.COHORT_FEATURES.nominal))
    levels = FE.fit_levels(df.filter(F.col("is_test") == 0), FE.COHORT_FEATURES.nominal)
    structs = []
    for c in FE.COHORT_FEATURES.nominal:
        for v in levels[c]:
            structs.append(F.struct(F.lit(f"{c}_{FE.level_text(v)}").alias("feature"),
                                    F.col(c).eqNullSafe(F.lit(v)).cast("int").alias("value")))
    test = df.filter(F.col("is_test") == 1)
    return test.select("patient_id", F.explode(F.array(*structs)).alias("_s")).select(
        "patient_id", "_s.feature", "_s.value")


def balanced_training(spark: SparkSession, source_dir: str, fit_on: str = "all"):
    """SMOTE-balanced training rows (row_id, is_synthetic, y5, features), test rows and encoder."""
    enc_df, enc = prepared(spark, source_dir, fit_on)
    balanced, test = balance_split(enc_df)
    return balanced, test, enc


def balance_split(enc_df: DataFrame):
    """Balanced training rows and the untouched test rows of an encoded, split cohort."""
    train = enc_df.filter(F.col("is_test") == 0)
    test = enc_df.filter(F.col("is_test") == 1)
    return cut_lineage(smote(train, "y5", "patient_id", "features", k=5, seed=SEED)), test


def smote_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes are equal, in long form."""
    balanced, _, enc = balanced_training(spark, source_dir)
    return FE.long_form(balanced, enc.names, "row_id", keep=["is_synthetic", "y5"]).select(
        "row_id", "is_synthetic", "y5", "feature", "value")


def knn_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 5 nearest training rows of every cohort row over the encoded features."""
    enc_df, _ = prepared(spark, source_dir)
    train = enc_df.filter(F.col("is_test") == 0)
    return NB.knn_join(enc_df, train, 5).select("query_id", "rank", "neighbour_id", "distance")


def approx_knn_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5 nearest training rows of every cohort row (the rings around its nearest pivots)."""
    enc_df, _ = prepared(spark, source_dir)
    train = enc_df.filter(F.col("is_test") == 0)
    return NB.approx_knn_join(enc_df, train, 5).select(
        "query_id", "rank", "neighbour_id", "distance")


# ---------------------------------------------------------------- models

def _gbt(balanced):
    return CL.fit_boosted_trees(balanced, "y5", rounds=100, depth=6, rate=0.3, seed=SEED)


def train_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, rate 0.3) on balanced training rows; test probabilities."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return CL.score_model(_gbt(balanced), test)


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 10, 5 rows per leaf, sqrt features); test probabilities."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return CL.score_model(CL.fit_random_forest(balanced, "y5", seed=SEED), test)


def _network(balanced):
    split = SM.stratified_split(balanced, "y5", "row_id", 0.2, seed=7)
    return NeuralNet.fit(split.filter(F.col("is_test") == 0), split.filter(F.col("is_test") == 1),
                         "y5", hidden=(64, 32), dropout=0.5, lr=0.001, batch=32, epochs=100,
                         patience=10, seed=SEED)


def train_neural_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two ReLU layers (64, 32) with dropout, Adam, early stopping; test probabilities."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return _network(balanced).score(test)


def knn_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive share among the 5 nearest balanced training rows of each test row."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return CL.knn_scores(test, balanced, "y5", 5, "patient_id", "row_id")


def _adaboost(balanced):
    return CL.AdaBoost.fit(balanced, "y5", rounds=100, depth=10, rate=0.1, seed=SEED)


def train_adaboost(spark: SparkSession, source_dir: str) -> DataFrame:
    """SAMME boosting of depth-10 trees (100 rounds, rate 0.1); test probabilities."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return _adaboost(balanced).score(test)


def score_open_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-year survival predicted for living patients whose follow-up is too short to know it.

    Boosted trees learn from the whole balanced cohort.  Open cases are encoded with the
    cohort's ranges and levels and take no other part, so each is scored by itself.
    """
    cohort = cut_lineage(recoded(spark, source_dir))
    encoder = FE.fit_encoder(cohort)
    train = cut_lineage(encoder.transform(cohort, keep=["patient_id", "y5"]))
    model = _gbt(cut_lineage(smote(train, "y5", "patient_id", "features", k=5, seed=SEED)))
    cases = cohort_with_recodes(records(spark, source_dir), open_cases=True).join(cohort, "patient_id", "left_anti")
    encoded = cut_lineage(encoder.transform(cases, keep=["patient_id", "record_id", "months"]))
    return encoded.select("patient_id", "record_id", "months").join(CL.score_model(model, encoded), "patient_id")


def gaussian_naive_bayes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian naive Bayes on balanced training rows; test probabilities."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return CL.GaussianNB.fit(balanced).score(test)


def inverse_variance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by 1 / smoothed class-0 variance of the naive Bayes fit."""
    balanced, _, enc = balanced_training(spark, source_dir)
    nb = CL.GaussianNB.fit(balanced)
    scores = 1.0 / nb.variances[0]
    names = enc.names
    order = sorted(range(len(names)), key=lambda i: (-scores[i], names[i]))
    rows = [(names[i], float(scores[i]), r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, score double, rank int")


# ---------------------------------------------------------------- importances and subsets

def importances(spark: SparkSession, source_dir: str):
    balanced, _, enc = balanced_training(spark, source_dir)
    return enc.names, CL.mean_gains(_gbt(balanced))


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean split gain of every encoded feature in the boosted trees, ranked, with those above 0.05 marked."""
    return importance_frame(spark, *importances(spark, source_dir))


def importance_frame(spark: SparkSession, names, imp) -> DataFrame:
    order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))
    rows = [(names[i], float(imp[i]), r + 1, int(imp[i] > 0.05)) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, highlight int")


def ensemble_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every encoded feature in the random forest and in the AdaBoost trees, ranked per model.

    A split counts with its decrease in impurity times the training weight that reaches it.
    """
    balanced, _, enc = balanced_training(spark, source_dir)
    found = at_once(spark, [
        lambda: CL.fit_random_forest(balanced, "y5", seed=SEED).featureImportances.toArray(),
        lambda: _adaboost(balanced).feature_importances()])
    parts = [importance_frame(spark, enc.names, values).select(F.lit(name).alias("model"), "*")
             for name, values in zip(("train_random_forest", "train_adaboost"), found)]
    return parts[0].union(parts[1])


def _above(values: np.ndarray, cut: float) -> list[int]:
    return [i for i, v in enumerate(values) if v > cut]


def select_by_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features with importance strictly above the median, in importance order."""
    names, imp = importances(spark, source_dir)
    keep = sorted(_above(imp, float(np.percentile(imp, 50))), key=lambda i: (-imp[i], names[i]))
    rows = [(names[i], r + 1, float(imp[i])) for r, i in enumerate(keep)]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def _subset(df: DataFrame, idx: list[int]) -> DataFrame:
    return df.withColumn("features", F.array(*[F.col("features")[i] for i in idx]))


def _test_metrics(scored: DataFrame, label: DataFrame, by: str) -> DataFrame:
    j = scored.join(label, "patient_id").withColumn("prediction", threshold("probability"))
    m = E.binary_metrics(j, "label", "prediction", [by])
    a = E.roc_auc(j, "label", "probability", [by])
    return m.join(a, by)


def evaluate_feature_subsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit boosted trees on feature subsets chosen by importance and score each on test rows."""
    enc_df, enc = prepared(spark, source_dir)
    balanced, test = balance_split(enc_df)
    full = _gbt(balanced)
    imp = CL.mean_gains(full)
    subsets = {
        "above_median": _above(imp, float(np.percentile(imp, 50))),
        "above_zero": _above(imp, 0.0),
        "above_p25": _above(imp, float(np.percentile(imp, 25))),
    }

    def scored(name: str) -> DataFrame:
        refit, rows = balance_split(_subset(enc_df, subsets[name]))
        return cut_lineage(CL.score_model(_gbt(refit), rows).withColumn("subset", F.lit(name)))

    out = CL.score_model(full, test).withColumn("subset", F.lit("all"))
    for part in at_once(spark, [partial(scored, name) for name in subsets]):
        out = out.unionByName(part)
    sizes = F.create_map(*[F.lit(v) for n, idx in {"all": imp, **subsets}.items() for v in (n, len(idx))])
    metrics = _test_metrics(out, test.select("patient_id", F.col("y5").alias("label")), "subset")
    return metrics.select("subset", sizes[F.col("subset")].cast("long").alias("features"), "accuracy", "auc", "f1")


def cross_validated_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold accuracy of the random forest on training rows (balanced inside each fold)."""
    return cv_accuracy_of(spark, prepared(spark, source_dir)[0])


def cv_accuracy_of(spark: SparkSession, enc_df: DataFrame) -> DataFrame:
    train = SM.stratified_folds(enc_df.filter(F.col("is_test") == 0), "y5", "patient_id", 5, SPLIT_SEED)
    train = cut_lineage(train)

    def accuracy(f: int) -> float:
        fit_rows = smote(train.filter(F.col("fold") != f), "y5", "patient_id", "features", 5, SEED)
        model = CL.fit_random_forest(cut_lineage(fit_rows), "y5", seed=SEED)
        held = train.filter(F.col("fold") == f)
        scored = CL.score_model(model, held).join(held.select("patient_id", "y5"), "patient_id")
        return float(scored.agg(F.avg((threshold("probability") == F.col("y5")).cast("double"))).first()[0])

    accs = at_once(spark, [partial(accuracy, f) for f in range(5)])
    rows = [(f, a) for f, a in enumerate(accs)]
    rows += [(-1, float(np.mean(accs))), (-2, float(np.std(accs)))]
    return spark.createDataFrame(rows, "fold int, accuracy double")


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six classifiers trained on the same balanced rows, compared on the same test rows."""
    balanced, test, _ = balanced_training(spark, source_dir)
    return compare_of(balanced, test)


def compare_of(balanced: DataFrame, test: DataFrame, gbt=None) -> DataFrame:
    models = {
        "train_adaboost": lambda: _adaboost(balanced).score(test),
        "train_boosted_trees": lambda: CL.score_model(gbt if gbt is not None else _gbt(balanced), test),
        "train_neural_net": lambda: _network(balanced).score(test),
        "train_random_forest": lambda: CL.score_model(CL.fit_random_forest(balanced, "y5", seed=SEED), test),
        "knn_classifier": lambda: CL.knn_scores(test, balanced, "y5", 5, "patient_id", "row_id").drop("prediction"),
        "gaussian_naive_bayes": lambda: CL.GaussianNB.fit(balanced).score(test),
    }

    def scored(name: str) -> DataFrame:
        return cut_lineage(models[name]().withColumn("model", F.lit(name)))

    parts = at_once(test.sparkSession, [partial(scored, name) for name in models])
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    labels = test.select("patient_id", F.col("y5").alias("label"))
    m = _test_metrics(allp, labels, "model")
    return m.select("model", "accuracy", "auc", "f1",
                    (F.col("accuracy") + F.col("auc") + F.col("f1")).alias("total"))


def pca_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """First three principal-component scores of the test rows' encoded features, with the label."""
    return pca_of(encoded(spark, source_dir)[0])


def pca_of(enc_df: DataFrame) -> DataFrame:
    test = enc_df.filter(F.col("is_test") == 1)
    mean, axes, _ = principal_axes(test, 3)
    return test.select("patient_id", *[project("features", mean, axes[:, j]).alias(f"pc{j + 1}")
                                       for j in range(3)], "y5")
