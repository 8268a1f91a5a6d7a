"""Binary classifiers over an ``array<double>`` feature column.

Boosted trees and random forests are MLlib estimators.  Gaussian naive Bayes
is one grouped aggregate (class priors, means and population variances) plus a
scoring expression.  Discrete AdaBoost (SAMME) grows trees on weighted rows that
are binned once for all rounds; every tenth round checkpoints the rows with their
weights into the shared folder, so a lost executor recomputes at most ten rounds.  The k-nearest-neighbour classifier is the exact
neighbour join plus an average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_library
from .neighbors import knn_join
from .weighted_trees import Block, FlatTree, binned, grow


ROWS_PER_PARTITION = 8_192
PARTITIONS = 48
ROUNDS_PER_CHECKPOINT = 10


def with_vector(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def training_input(df: DataFrame, label: str, key: str = "row_id",
                   rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Persisted training rows (fv, label) in a layout that only the rows decide.

    Tree fitters draw bootstrap samples and split candidates by partition and
    position.  Rows are therefore placed by key and sorted within partitions whose
    number follows from the row count alone, so a seed gives the same model
    whatever the cluster or the partitioning of the input.

    Every pass of a fit merges one set of split statistics from each partition, so
    beyond ``PARTITIONS`` the partitions first grow to eight times their rows.
    """
    rows = df.count()
    parts = max(1, min(math.ceil(rows / rows_per_partition), max(PARTITIONS, math.ceil(rows / (8 * rows_per_partition)))))
    placed = with_vector(df).select(key, "fv", F.col(label).cast("double").alias(label)).repartition(
        parts, key).sortWithinPartitions(key)
    return placed.select("fv", label).persist()


def positive_probability(pred: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def fit_boosted_trees(train: DataFrame, label: str = "y5", rounds: int = 100, depth: int = 6,
                      rate: float = 0.3, seed: int = 42):
    gbt = GBTClassifier(featuresCol="fv", labelCol=label, maxIter=rounds, maxDepth=depth,
                        stepSize=rate, lossType="logistic", seed=seed)
    data = training_input(train, label)
    model = gbt.fit(data)
    data.unpersist()
    return model


def fit_random_forest(train: DataFrame, label: str = "y5", trees: int = 100, depth: int = 10,
                      min_leaf: int = 5, seed: int = 42):
    rf = RandomForestClassifier(featuresCol="fv", labelCol=label, numTrees=trees, maxDepth=depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
                                impurity="gini", bootstrap=True, seed=seed)
    data = training_input(train, label)
    model = rf.fit(data)
    data.unpersist()
    return model


def mean_gains(model) -> np.ndarray:
    """Mean gain of the splits on each feature over all trees, normalised to sum to 1.

    A split's gain is the loss that it takes off all rows that reach it: MLlib's gain
    per row times those rows.  Features that no split uses get 0.  The walk covers
    the nodes of the fitted trees, whose number the depth and the rounds bound.
    """
    gains, splits = np.zeros(model.numFeatures), np.zeros(model.numFeatures)
    for tree in model.trees:
        nodes = [tree._call_java("rootNode")]
        while nodes:
            node = nodes.pop()
            if node.subtreeDepth() > 0:
                feature = node.split().featureIndex()
                gains[feature] += node.gain() * node.impurityStats().count()
                splits[feature] += 1
                nodes += [node.leftChild(), node.rightChild()]
    means = gains / np.maximum(splits, 1)
    return means / (means.sum() or 1.0)


def score_model(model, rows: DataFrame, key: str = "patient_id") -> DataFrame:
    """(key, probability of class 1) for each row."""
    pred = model.transform(with_vector(rows).select(key, "fv"))
    return pred.select(key, positive_probability(pred).alias("probability"))


# ---------------------------------------------------------------- Gaussian naive Bayes

class GaussianNB:
    """Class priors, per-class means and variances (plus 1e-9 x the largest feature variance)."""

    def __init__(self, priors, means, variances, labels):
        self.priors, self.means, self.variances, self.labels = priors, means, variances, labels

    @classmethod
    def fit(cls, train: DataFrame, label: str = "y5", features: str = "features",
            smoothing: float = 1e-9) -> "GaussianNB":
        long = train.select(F.col(label).alias("_y"), F.posexplode(features).alias("_j", "_v"))
        per_class = long.groupBy("_y", "_j").agg(F.count("*").alias("n"), F.avg("_v").alias("m"),
                                                F.var_pop("_v").alias("v")).collect()
        overall = long.groupBy("_j").agg(F.var_pop("_v").alias("v")).agg(F.max("v")).first()[0]
        eps = smoothing * (overall or 0.0)
        labels = sorted({r["_y"] for r in per_class})
        p = 1 + max(r["_j"] for r in per_class)
        means = {c: np.zeros(p) for c in labels}
        var = {c: np.zeros(p) for c in labels}
        counts = {c: 0 for c in labels}
        for r in per_class:
            means[r["_y"]][r["_j"]] = r["m"]
            var[r["_y"]][r["_j"]] = r["v"] + eps
            counts[r["_y"]] = r["n"]
        total = sum(counts.values())
        priors = {c: counts[c] / total for c in labels}
        return cls(priors, means, var, labels)

    def log_likelihood(self, c, features: str = "features") -> Column:
        mu = F.array(*[F.lit(float(v)) for v in self.means[c]])
        var = F.array(*[F.lit(float(v)) for v in self.variances[c]])
        const = math.log(self.priors[c]) - 0.5 * float(np.sum(np.log(2 * math.pi * self.variances[c])))
        terms = F.zip_with(F.zip_with(F.col(features), mu, lambda x, m: x - m), var,
                           lambda d, v: d * d / v)
        return F.lit(const) - F.lit(0.5) * F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)

    def score(self, rows: DataFrame, key: str = "patient_id", positive=1,
              features: str = "features") -> DataFrame:
        """Posterior probability of the positive class."""
        others = [c for c in self.labels if c != positive]
        l1 = self.log_likelihood(positive, features)
        l0 = self.log_likelihood(others[0], features)
        return rows.select(key, (F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))).alias("probability"))


# ---------------------------------------------------------------- AdaBoost (SAMME)

class AdaBoost:
    """Trees with their votes' weights, and each tree's impurity decrease per feature."""

    def __init__(self, trees: list[FlatTree], alphas: list[float], importances: list[np.ndarray]):
        self.trees, self.alphas, self.importances = trees, alphas, importances

    @classmethod
    def fit(cls, train: DataFrame, label: str = "y5", rounds: int = 100, depth: int = 10,
            rate: float = 0.1, seed: int = 42) -> AdaBoost:
        bins, blocks, weights = binned(train, label, seed=seed)
        trees, alphas, importances, before = [], [], [], None
        for r in range(rounds):
            tree, by_bins, leaves, gains = grow(blocks, bins, weights, depth)
            if before:
                before.unpersist()
            # A leaf is wrong about its lighter class.
            err = float(leaves.min(axis=1).sum() / leaves.sum())
            settled = err <= 0 or err >= 0.5
            if not settled or err <= 0 or not trees:
                trees.append(tree)
                importances.append(gains)
                alphas.append(1.0 if settled else rate * math.log((1 - err) / err))
            if settled or r == rounds - 1:
                break
            # Weights sum to 1, so after the update they sum to (1 - e) + e exp(alpha).
            total = (1.0 - err) + err * math.exp(alphas[-1])
            wrong, right = math.exp(alphas[-1]) / total, 1.0 / total
            positive = leaves[:, 1] > leaves[:, 0]
            weights = np.array([(leaves[:, c] * np.where(positive == c, right, wrong)).sum() for c in (0, 1)])
            before, blocks = blocks, blocks.map(partial(_reweighted, by_bins, wrong, right)).persist(
                StorageLevel.MEMORY_AND_DISK)
            if r % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                blocks.checkpoint()
        blocks.unpersist()
        return cls(trees, alphas, importances)

    def score(self, rows: DataFrame, key: str = "patient_id", features: str = "features") -> DataFrame:
        """probability = sigmoid(2 sum(alpha h) / sum(alpha)), votes h = +1 / -1, all trees in one pass."""
        ship_library(rows.sparkSession)
        trees, alphas = self.trees, self.alphas

        @F.pandas_udf("double")
        def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, 1))
                votes = sum((a * (2 * t.predict(x) - 1) for t, a in zip(trees, alphas)), np.zeros(len(x)))
                yield pd.Series(1 / (1 + np.exp(-2 * votes / sum(alphas))))

        return rows.select(key, vote(features).alias("probability"))

    def feature_importances(self) -> np.ndarray:
        """Mean of the trees' importances by the weight of their votes, normalised to sum to 1."""
        mean = np.average(self.importances, axis=0, weights=self.alphas)
        return mean / (mean.sum() or 1.0)


def _reweighted(tree: FlatTree, wrong: float, right: float, block: Block) -> Block:
    return block.reweighted(tree, wrong, right)


# ---------------------------------------------------------------- k nearest neighbours

def knn_scores(test: DataFrame, train: DataFrame, label: str = "y5", k: int = 5,
               test_key: str = "patient_id", train_key: str = "row_id") -> DataFrame:
    """Share of positives among the k nearest training rows (ties to the smaller training key)."""
    nn = knn_join(test, train, k, test_key, train_key)
    labels = train.select(F.col(train_key).cast("long").alias("neighbour_id"), F.col(label).alias("_y"))
    probs = nn.join(labels, "neighbour_id").groupBy("query_id").agg(F.avg("_y").alias("probability"))
    return probs.select(F.col("query_id").alias(test_key), "probability",
                        (F.col("probability") > 0.5).cast("int").alias("prediction"))
