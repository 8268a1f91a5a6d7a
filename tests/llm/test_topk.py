"""Exact top-k search against brute force, for even and very uneven lengths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oncocohort.llm import topk


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BUCKET_ROWS", 100)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(600, 6)) * np.exp(rng.normal(size=(600, 1)) * spread), 1)
    vectors[50:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (620, [1.0, None]), (640, [float("nan")] * 6), (None, [1.0] * 6)]
    found = topk.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                              F.col("id") % 20 == 0, 20, scale=64.0).collect()
    whole = np.floor(64 * vectors)
    expected = set()
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_products(empty, F.col("id") % 20 == 0, 20).count() == 0
