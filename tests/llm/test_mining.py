"""Hard negatives against brute force, with ties, copies and unusable rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from oncocohort.llm import mining

SCHEMA = "vec_id long, embedding array<double>, label int, block string, score int"


def brute_force(v: np.ndarray, labels: np.ndarray, anchors: range) -> set:
    expected = set()
    for a in anchors:
        scores = v @ v[a]
        order = [int(i) for i in np.lexsort((np.arange(len(v)), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, p, n + 1, i, int(scores[p]), int(scores[i])) for n, i in enumerate(fits[:5])}
    return expected


@pytest.mark.parametrize("size", [1.0, 1e7])
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 60)
    monkeypatch.setattr(mining, "PART_ROWS", 10)
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 3, 500)
    v = np.round(rng.normal(size=(500, 7)) + labels[:, None] * 0.3, 1) * size
    v[100:250] = v[99]  # one vector holds a third of the rows
    rows = [(i, x.tolist(), int(y), "x", 1) for i, (x, y) in enumerate(zip(v, labels))]
    odd = [(500, None, 1), (510, [1.0, None], 1), (520, [float("inf")] * 7, 1), (530, [1.0] * 7, None), (None, [1.0] * 7, 1)]
    found = mining.hard_negatives(spark.createDataFrame(rows + [(*r, None, None) for r in odd], SCHEMA),
                                  F.col("id") % 10 == 0, scale=16.0).collect()
    whole = np.floor(16.0 * v)
    exact = whole if size == 1.0 else np.vectorize(int, otypes=[object])(whole)
    expected = brute_force(exact, labels, range(0, 500, 10))
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = mining.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_distant_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    centres = np.repeat(np.eye(4) * 100, 100, axis=0)
    rows = [(i, x.tolist(), i % 2, None, None) for i, x in enumerate(centres + rng.normal(size=(400, 4)))]
    read = spark.sparkContext.accumulator(0)
    search = mining.best_in_windows
    placed = mining.on_curve(mining.labelled_vectors(spark.createDataFrame(rows, SCHEMA), 1.0, "vec_id", "embedding", "label"))
    blocks, parts = mining.zoned_blocks(placed, 50).cache(), mining.zoned_blocks(placed.filter("id < 100"), 200).cache()
    monkeypatch.setattr(mining, "best_in_windows", lambda *a: read.add(1) or search(*a))
    found = mining.search_blocks(parts, mining._open_windows(parts, 5), blocks, True, 5).collect()
    assert len(found) == 500 and 0 < read.value < blocks.count() / 2


def test_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
