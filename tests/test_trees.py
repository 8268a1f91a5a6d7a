"""Tree ensembles: the flat form against the fitted models, importances of a tree known by hand, open cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from oncocohort.operators import classify as CL
from oncocohort.plans import model_jobs as J
from oncocohort.session import at_once


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 4, (400, 5)).astype(float)
    y = ((x[:, 0] > 1) ^ (x[:, 3] > 2) ^ (rng.random(400) < 0.1)).astype(int)
    return spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "row_id long, features array<double>, y5 int").cache()


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_flat_tree_predicts_like_its_model(rows, depth):
    data = CL.with_vector(rows)
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="y5", maxDepth=depth).fit(data)
    found = model.transform(data).select("features", "prediction").collect()
    flat = CL.FlatTree.of_model(model)
    assert flat.predict(np.array([r["features"] for r in found])).tolist() == [r["prediction"] for r in found]


def test_boosting_learns_and_scores_in_one_pass(rows):
    model = CL.AdaBoost.fit(rows, rounds=5, depth=3)
    scored = model.score(rows, "row_id").join(rows, "row_id").collect()
    x, y = np.array([r["features"] for r in scored]), np.array([r["y5"] for r in scored])
    votes = sum(a * (2 * t.predict(x) - 1) for t, a in zip(model.trees, model.alphas))
    assert [r["probability"] for r in scored] == pytest.approx(list(1 / (1 + np.exp(-2 * votes / sum(model.alphas)))))
    assert ((np.array([r["probability"] for r in scored]) > 0.5) == y).mean() > 0.85
    importances = model.feature_importances()
    assert importances.sum() == pytest.approx(1) and importances.min() >= 0
    assert set(np.argsort(importances)[-2:]) == {0, 3}


def test_importances_of_a_tree_known_by_hand(spark):
    # Label 1 needs both features.  The first splits all weight (8) from impurity 30/64 to 12/64, the
    # second splits the remaining half from 24/64 to 0: decreases of 18/64 and 12/64.
    points = [([0.0, 0.0, 7.0], 0, 2.0), ([0.0, 1.0, 7.0], 0, 2.0), ([1.0, 0.0, 7.0], 0, 1.0), ([1.0, 1.0, 7.0], 1, 3.0)]
    data = spark.createDataFrame(points, "features array<double>, y int, w double")
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="y", weightCol="w", maxDepth=2).fit(CL.with_vector(data))
    assert model.featureImportances.toArray() == pytest.approx([0.6, 0.4, 0])


def test_importances_weigh_trees_by_their_votes():
    model = CL.AdaBoost([], [3.0, 1.0, 0.5], [np.array([1.0, 0, 0]), np.array([0, 1.0, 0]), np.zeros(3)])
    assert model.feature_importances() == pytest.approx([0.75, 0.25, 0])


def test_tasks_run_side_by_side_in_order(spark):
    assert at_once(spark, [lambda n=n: spark.range(n).count() for n in range(12)]) == list(range(12))


def test_open_cases(spark, sf0001, monkeypatch):
    monkeypatch.setattr(J, "_gbt", lambda rows: CL.fit_boosted_trees(rows, "y5", rounds=3, depth=3))
    cases = J.score_open_cases(spark, sf0001)
    assert cases.columns == ["patient_id", "record_id", "months", "probability"]
    found = cases.collect()
    cohort = {r["patient_id"] for r in J.recoded(spark, sf0001).collect()}
    assert found and not cohort & {r["patient_id"] for r in found}
    assert all(1 <= r["months"] < 60 and 0 <= r["probability"] <= 1 for r in found)
    assert len({r["patient_id"] for r in found}) == len(found)


def test_many_training_rows_come_in_few_partitions(spark):
    rows = spark.range(4000).select(F.col("id").alias("row_id"), F.array(F.col("id").cast("double")).alias("features"),
                                    (F.col("id") % 2).alias("y5"))
    data = CL.training_input(rows, "y5", rows_per_partition=10)
    assert data.rdd.getNumPartitions() == 50 and data.count() == 4000
    data.unpersist()
