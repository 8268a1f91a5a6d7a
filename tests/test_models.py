"""Model operators against brute-force numpy versions on small rows built here.

The rows include exact duplicates (distance ties), a constant feature and a
lone far point, so tie-breaking and degenerate variances are exercised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oncocohort.operators import classify as CL
from oncocohort.operators import neighbors as NB
from oncocohort.operators.resample import smote


def _points(n: int, dim: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, dim)), 2)
    x[:, 1] = 0.5                      # constant feature
    x[5] = x[3]                        # exact duplicate: tied distances
    x[7] = x[3]
    x[n - 1] = 40.0                    # a lone far point
    return x


def _frame(spark, ids, x, label=None):
    rows = [(int(i), [float(v) for v in r]) + (() if label is None else (int(label[j]),))
            for j, (i, r) in enumerate(zip(ids, x))]
    schema = "patient_id long, features array<double>" + ("" if label is None else ", y5 int")
    return spark.createDataFrame(rows, schema)


def _brute_knn(qx, qid, cx, cid, k):
    out = {}
    for i in range(len(qx)):
        d2 = np.round(((cx - qx[i]) ** 2).sum(1), 9)
        order = np.lexsort((cid, d2))[:k]
        out[int(qid[i])] = [(int(cid[j]), float(np.sqrt(d2[j]))) for j in order]
    return out


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_knn_join_matches_brute_force(spark, block_rows):
    x = _points(60, 4, 1)
    ids = np.arange(100, 160)
    q = _frame(spark, ids, x)
    corpus_idx = np.arange(0, 60, 2)
    c = _frame(spark, ids[corpus_idx], x[corpus_idx])
    got = NB.knn_join(q, c, 5, block_rows=block_rows).collect()
    want = _brute_knn(x, ids, x[corpus_idx], ids[corpus_idx], 5)
    by_q: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_q.setdefault(r["query_id"], []).append((r["neighbour_id"], r["distance"]))
    assert set(by_q) == set(want)
    for qid, pairs in want.items():
        assert [p[0] for p in by_q[qid]] == [p[0] for p in pairs], qid
        assert np.allclose([p[1] for p in by_q[qid]], [p[1] for p in pairs])


def test_approx_knn_join_finds_neighbours_of_far_rows(spark):
    corpus = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(8)], "patient_id long, features array<double>")
    queries = spark.createDataFrame([(100, [1e6, 1e6]), (101, [3.0, 0.0])], "patient_id long, features array<double>")
    got = NB.approx_knn_join(queries, corpus, 5).collect()
    assert sorted((r.query_id, r.rank) for r in got) == [(q, r) for q in (100, 101) for r in range(1, 6)]
    assert [r.neighbour_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 100] == [7, 6, 5, 4, 3]


def test_approx_knn_join_returns_true_distances_in_order(spark):
    x = _points(80, 3, 2)
    ids = np.arange(80)
    df = _frame(spark, ids, x)
    got = NB.approx_knn_join(df, df, 5, probes=12, block_rows=9).collect()
    exact = _brute_knn(x, ids, x, ids, 5)
    pos = {int(i): x[j] for j, i in enumerate(ids)}
    found = 0
    by_q: dict[int, list] = {}
    for r in got:
        d = float(np.sqrt(((pos[r["query_id"]] - pos[r["neighbour_id"]]) ** 2).sum()))
        assert r["distance"] == pytest.approx(d)
        by_q.setdefault(r["query_id"], []).append(r)
    for qid, rows in by_q.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["distance"] <= b["distance"] for a, b in zip(rows, rows[1:]))
        found += len({r["neighbour_id"] for r in rows} & {p[0] for p in exact[qid]})
    # every query shares at least its own bucket with itself
    assert set(by_q) == set(int(i) for i in ids)
    assert found >= 0.9 * 5 * len(ids)


def test_knn_join_with_ties_and_many_copies(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.integers(0, 3, (150, 4)).astype(float), np.ones((75, 4)), rng.normal(size=(75, 4)) + 9])
    ids = rng.permutation(len(x))
    df = _frame(spark, ids, x)
    want = _brute_knn(x, ids, x, ids, 5)
    got: dict[int, list] = {}
    for r in sorted(NB.knn_join(df, df, 5, block_rows=20).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["neighbour_id"])
    assert got == {q: [n for n, _ in pairs] for q, pairs in want.items()}


def test_knn_join_compares_far_fewer_than_all_pairs(spark, monkeypatch):
    plain = NB._local_topk
    compared = []
    for n in (600, 1200):
        seen = spark.sparkContext.accumulator(0)

        def counted(k, seen=seen):
            run = plain(k)
            return lambda q, c: seen.add(len(q) * len(c)) or run(q, c)

        monkeypatch.setattr(NB, "_local_topk", counted)
        df = _frame(spark, np.arange(n), np.random.default_rng(6).random((n, 2)))
        assert NB.knn_join(df, df, 3, block_rows=30).count() == 3 * n
        compared.append(seen.value)
    assert compared[1] < 0.3 * 1200 ** 2 and compared[1] < 3 * compared[0]


def test_smote_balances_and_interpolates_toward_near_neighbours(spark):
    x = _points(40, 3, 3)
    ids = np.arange(1000, 1040)
    y = np.array([1 if i % 4 == 0 else 0 for i in range(40)])
    df = _frame(spark, ids, x, y)
    out = smote(df, "y5", "patient_id", "features", k=3, seed=11).collect()
    real = [r for r in out if r["is_synthetic"] == 0]
    syn = [r for r in out if r["is_synthetic"] == 1]
    assert len(real) == 40
    assert sum(r["y5"] == 1 for r in out) == sum(r["y5"] == 0 for r in out) == 30
    assert all(r["y5"] == 1 for r in syn)
    assert len({r["row_id"] for r in out}) == len(out)
    mx, mid = x[y == 1], ids[y == 1]
    nn = _brute_knn(mx, mid, mx, mid, 4)
    pos = {int(i): mx[j] for j, i in enumerate(mid)}
    for r in syn:
        s = np.array(r["features"])
        ok = False
        for base in mid:
            b = pos[int(base)]
            for nb, _ in nn[int(base)]:
                if nb == base:
                    continue
                z = pos[nb]
                seg = z - b
                den = float(seg @ seg)
                u = 0.0 if den == 0 else float((s - b) @ seg) / den
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(b + u * seg, s, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok, r["row_id"]


def test_smote_is_deterministic(spark):
    x = _points(30, 3, 4)
    y = np.array([1 if i % 3 == 0 else 0 for i in range(30)])
    df = _frame(spark, np.arange(30), x, y)
    a = sorted((r["row_id"], tuple(r["features"])) for r in smote(df, k=3, seed=5).collect())
    b = sorted((r["row_id"], tuple(r["features"])) for r in
               smote(df.repartition(5), k=3, seed=5).collect())
    assert a == b


def test_gaussian_naive_bayes_matches_numpy(spark):
    x = _points(50, 4, 5)
    y = np.array([i % 2 for i in range(50)])
    df = _frame(spark, np.arange(50), x, y)
    nb = CL.GaussianNB.fit(df)
    got = {r["patient_id"]: r["probability"] for r in nb.score(df).collect()}
    eps = 1e-9 * x.var(0).max()
    logp = {}
    for c in (0, 1):
        xc = x[y == c]
        m, v = xc.mean(0), xc.var(0) + eps
        logp[c] = (np.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * v).sum()
                   - 0.5 * (((x - m) ** 2) / v).sum(1))
    want = 1.0 / (1.0 + np.exp(logp[0] - logp[1]))
    for i in range(50):
        assert got[i] == pytest.approx(want[i], rel=1e-6, abs=1e-12)


def test_knn_join_sends_no_query_to_every_ring(spark, monkeypatch):
    """Independent 0/1 features: all rows are about equally far apart, so rings rule out nothing."""
    plain, seen = NB._local_topk, spark.sparkContext.accumulator(0)

    def counted(k):
        run = plain(k)
        return lambda q, c: seen.add(len(q)) or run(q, c)

    monkeypatch.setattr(NB, "_local_topk", counted)
    monkeypatch.setattr(NB, "CORPUS_GROUP", 250)
    x = np.random.default_rng(9).integers(0, 2, (600, 30)).astype(float)
    x[::7, 3] = 0.25
    df = _frame(spark, np.arange(600), x)
    got: dict[int, list] = {}
    for r in sorted(NB.knn_join(df, df, 5, block_rows=30).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.neighbour_id)
    ids = np.arange(600)
    assert got == {q: [n for n, _ in pairs] for q, pairs in _brute_knn(x, ids, x, ids, 5).items()}
    assert seen.value <= 2 * 600


def test_comparing_all_rows_shuffles_no_copies(spark):
    x = np.random.default_rng(11).integers(0, 2, (3000, 12)).astype(float)
    rows = _frame(spark, np.arange(3000), x).select(F.col("patient_id").alias("id"), F.col("features").alias("x"))
    found = NB._search_all(rows, rows, 3)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 9000


def test_rows_without_copies_are_not_sent_to_every_ring(spark, monkeypatch):
    plain, far = NB._search_all, []

    def counted(queries, corpus, k):
        far.append(queries.count())
        return plain(queries, corpus, k)

    monkeypatch.setattr(NB, "_search_all", counted)
    x = np.random.default_rng(12).integers(0, 2, (120, 30)).astype(float)
    x = np.vstack([np.repeat(x[:100], 8, axis=0), x[100:]])
    ids = np.arange(len(x))
    df = _frame(spark, ids, x)
    got: dict[int, list] = {}
    for r in sorted(NB.knn_join(df, df, 5, block_rows=30).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.neighbour_id)
    assert got == {q: [n for n, _ in pairs] for q, pairs in _brute_knn(x, ids, x, ids, 5).items()}
    assert far and 0 < far[0] <= 20


@pytest.mark.parametrize("offset", [0.0, 1e6, 1e25])
def test_nearest_rows_survive_single_precision(offset):
    x = np.random.default_rng(10).normal(size=(3000, 6)) * max(1.0, offset / 1e3) + offset
    found = NB.Nearest(np.arange(40), x[:40], 4)
    found.show(np.arange(3000), x)
    d2 = np.sort((x[:40, None] - x[None]) ** 2, axis=2).sum(2)
    assert (found.found == np.argsort(d2, axis=1, kind="stable")[:, :4]).all()


def test_knn_block_task_handles_an_empty_side():
    run = NB._local_topk(3)
    q = pd.DataFrame({"id": pd.Series([1, 2], dtype="int64"), "within": [np.inf, np.inf],
                      "x": [np.array([0.0, 1.0]), np.array([2.0, 3.0])]})
    empty_c = pd.DataFrame({"id": pd.Series([], dtype="int64"), "x": pd.Series([], dtype=object)})
    for out in (run(q, empty_c), run(q.iloc[0:0], empty_c)):
        assert out.empty
        assert list(out.columns) == ["query_id", "neighbour_id", "d2"]
        assert str(out["query_id"].dtype) == "int64" and str(out["d2"].dtype) == "float64"


def _labelled(n: int = 300):
    """Two informative features and one that is noise, with a few labels flipped."""
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(n, 3)), 2)
    y = ((x[:, 0] + 0.5 * x[:, 1] > 0) ^ (rng.random(n) < 0.1)).astype(int)
    return x, y


def _training(spark, x, y):
    return _frame(spark, np.arange(len(x)), x, y).withColumnRenamed("patient_id", "row_id")


def test_adaboost_runs_many_rounds_and_separates_classes(spark):
    x, y = _labelled()
    model = CL.AdaBoost.fit(_training(spark, x, y), rounds=12, depth=2)
    assert len(model.trees) == 12
    got = {r["patient_id"]: r["probability"] for r in model.score(_frame(spark, np.arange(len(x)), x)).collect()}
    p = np.array([got[i] for i in range(len(x))])
    assert ((p >= 0) & (p <= 1)).all()
    assert ((p > 0.5) == y).mean() > 0.8


def test_forest_depends_on_rows_and_seed_only(spark):
    x, y = _labelled()
    test = _frame(spark, np.arange(len(x)), x)
    train = _training(spark, x, y)
    scores = [sorted(map(tuple, CL.score_model(CL.fit_random_forest(rows, trees=5, seed=3), test).collect()))
              for rows in (train.coalesce(1), train.orderBy(F.rand(1)).repartition(7))]
    assert scores[0] == scores[1]


def test_mean_gains_favour_the_informative_feature(spark):
    x, y = _labelled()
    x = np.hstack([x, np.ones((len(x), 1))])
    gains = CL.mean_gains(CL.fit_boosted_trees(_training(spark, x, y), rounds=3, depth=2))
    assert gains.sum() == pytest.approx(1.0)
    assert gains.argmax() == 0 and gains[3] == 0
