import os

import numpy as np
import pytest
from oncocohort.plans import reference_sql as S
from oncocohort.plans import trend_jobs as J
from helpers import assert_same, duck

CASES = [
    ("survival_rate_trend", S.SURVIVAL_RATE_TREND),
    ("correlation_matrix", S.CORRELATION_MATRIX),
    ("strong_correlation_pairs", S.STRONG_CORRELATION_PAIRS),
    ("standardize_panel", S.STANDARDIZE_PANEL),
    ("variance_filter", S.VARIANCE_FILTER),
    ("target_correlations", S.TARGET_CORRELATIONS),
    ("ordered_folds", S.ORDERED_FOLDS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duck(sf001, sql), rel=1e-6)


def _points(spark, sf001):
    pts, cols = J.regression_points(spark, sf001)
    pdf = pts.toPandas().sort_values("diag_year")
    return pdf, cols


def test_ridge_matches_numpy(spark, sf001):
    pdf, cols = _points(spark, sf001)
    x = pdf[cols].to_numpy(float)
    y = pdf["rate"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 0.1 * np.eye(len(cols)), xc.T @ yc)
    got = {r["column_name"]: r["coefficient"] for r in J.ridge_regression(spark, sf001).collect()}
    for c, v in zip(cols, w):
        assert got[c] == pytest.approx(v, rel=1e-6, abs=1e-9)
    assert got["intercept"] == pytest.approx(y.mean() - x.mean(0) @ w, rel=1e-6)


def test_cross_predict_and_metrics(spark, sf001):
    cp = J.cross_predict(spark, sf001).toPandas()
    folds = J.ordered_folds(spark, sf001).toPandas()
    assert sorted(cp.diag_year) == sorted(folds.diag_year)
    m = J.regression_metrics(spark, sf001).toPandas().set_index("fold")
    pooled = ((cp.actual - cp.predicted) ** 2).mean()
    assert m.loc[-1, "mse"] == pytest.approx(pooled)
    assert m.loc[-2, "r2"] == pytest.approx(m.loc[m.index >= 0, "r2"].dropna().mean())


def test_bootstrap_band_brackets_fit(spark, sf001):
    band = J.trend_bootstrap_band(spark, sf001).toPandas()
    trend = J.survival_rate_trend(spark, sf001).first()
    for r in band.itertuples():
        assert r.fitted == pytest.approx(trend["intercept"] + trend["slope"] * r.diag_year)
        assert r.lower <= r.fitted <= r.upper
