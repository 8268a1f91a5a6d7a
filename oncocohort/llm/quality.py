"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a few statistics (length, word length, shares of symbols,
capitals, digits, repeats and punctuation), each taken through a logarithm so that
classes look roughly normal.  Every class keeps its own covariance, shrunk towards
the pooled one and then towards a sphere, so a class with few labels still gives an
invertible matrix.  The score is the posterior of label 1 from the difference of
the two log densities; the Cholesky factors are computed once and kept in the model.

Rules for odd rows: a null text counts as empty and is scored like any other; a
label that is null takes no part in fitting; when fewer than two classes are
labelled, every document scores the share of label 1 (one half without labels).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library
from .common import id_remainder, per_text, table, text_or_empty

SYMBOLS = b"#%&*$|!@^~=<>{}[]\\/_+`"
PUNCTUATION = b".,;:?"
STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "doubled_words", "top_word",
              "repeated_words", "punctuation", "line_breaks")
KEEP_SCORE = 0.3


def _log_share(part: float, whole: float, part_prior: float, rest_prior: float) -> float:
    return float(np.log((part + part_prior) / (max(whole - part, 0.0) + rest_prior)))


def document_statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``STATISTICS``."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    capitals, small = int(raw[65:91].sum()), int(raw[97:123].sum())
    words = text.split()
    n, seen = len(words), Counter(words)
    return [
        float(np.log1p(n)),
        float(np.log((len(text) + 5.0) / (n + 1.0))),
        _log_share(int(raw[list(SYMBOLS)].sum()), n, 0.5, 20.0),
        _log_share(capitals, capitals + small, 1.0, 40.0),
        _log_share(int(raw[48:58].sum()), n, 0.5, 20.0),
        _log_share(sum(map(str.__eq__, words, words[1:])), n, 0.5, 20.0),
        _log_share(max(seen.values(), default=0), n, 1.0, 10.0),
        _log_share(n - len(seen), n, 1.0, 10.0),
        _log_share(int(raw[list(PUNCTUATION)].sum()), n, 1.0, 5.0),
        _log_share(text.count("\n"), n, 0.5, 20.0),
    ]


def measure(docs: DataFrame, text: str = "text", output: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each text in the column ``output``."""
    ship_library(docs.sparkSession)
    return docs.withColumn(output, per_text(document_statistics, "array<double>", text_or_empty(text)))


@dataclass(frozen=True)
class Discriminant:
    """A fitted two-class quadratic discriminant."""

    share: float
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    means: tuple = ()
    whitening: tuple = ()
    constants: tuple = ()

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row of statistics."""
        if self.centre is None:
            return np.full(len(x), np.log(self.share + 1e-12) - np.log(1.0 - self.share + 1e-12))
        z = (x - self.centre) / self.scale
        density = [c - 0.5 * (((z - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whitening, self.constants)]
        return density[1] - density[0]


def fit_discriminant(labelled: DataFrame, label: str, statistics: str = "statistics",
                     pooling: float = 0.3, rounding: float = 0.01) -> Discriminant:
    """Fit from all rows of ``labelled`` whose label is 0 or 1.

    Only counts, sums and sums of products per class leave the executors.
    ``pooling`` is the weight of the pooled covariance in each class, ``rounding``
    that of the sphere.
    """
    p = len(STATISTICS)
    x = F.col(statistics)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    rows = (labelled.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("y"))
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x[i]) for i in range(p)]).alias("s"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss")).collect())
    total = sum(r.n for r in rows)
    if len(rows) < 2:
        return Discriminant(float(rows[0].y) if rows else 0.5)
    rows = sorted(rows, key=lambda r: r.y)
    means, covariances = [], []
    for r in rows:
        mean = np.array(r.s) / r.n
        cov = np.zeros((p, p))
        for (i, j), v in zip(pairs, r.ss):
            cov[i, j] = cov[j, i] = v / r.n - mean[i] * mean[j]
        means.append(mean)
        covariances.append(cov)
    weights = [r.n / total for r in rows]
    centre = sum(w * m for w, m in zip(weights, means))
    within = sum(w * c for w, c in zip(weights, covariances))
    between = sum(w * np.outer(m - centre, m - centre) for w, m in zip(weights, means))
    scale = np.sqrt(np.maximum(np.diag(within + between), 1e-12))
    pooled = within / np.outer(scale, scale)
    whitening, constants = [], []
    for w, cov in zip(weights, covariances):
        shrunk = (1 - pooling) * cov / np.outer(scale, scale) + pooling * pooled
        shrunk = (1 - rounding) * shrunk + (rounding * np.trace(shrunk) / p + 1e-9) * np.eye(p)
        factor = np.linalg.cholesky(shrunk)
        whitening.append(np.linalg.inv(factor))
        constants.append(float(np.log(w) - np.log(np.diag(factor)).sum()))
    return Discriminant(weights[1], centre, scale, tuple((m - centre) / scale for m in means),
                        tuple(whitening), tuple(constants))


def quality_score(model: Discriminant, statistics: str = "statistics") -> Column:
    """The posterior of label 1, from 0 to 1, for a column of statistics."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if column.empty:
            return pd.Series([], dtype="float64")
        odds = model.log_odds(np.stack(column.to_numpy()).astype(np.float64))
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(odds, -700.0, 700.0))))

    return score(F.col(statistics))


def learn_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled rows of ``measured`` (doc_id, statistics)."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_discriminant(measured.select("doc_id", "statistics").join(known, "doc_id"), "label")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    measured = cut_lineage(measure(table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    labels = table(spark, folder, "labels").filter(id_remainder("doc_id", 5) != 0)
    model = learn_quality(measured, labels)
    return (measured.withColumn("score", quality_score(model))
            .select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                    "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts, learned from all labels of the folder."""
    measured = cut_lineage(measure(docs.select("doc_id", "text")).drop("text"))
    model = learn_quality(measured, table(spark, folder, "labels"))
    columns = docs.columns
    kept = measure(docs, output="_statistics").filter(quality_score(model, "_statistics") >= KEEP_SCORE)
    return kept.select(*columns)
