"""Feature trends against plain numpy versions, on the feed and on small made-up panels."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from oncocohort.operators import features as FE
from oncocohort.plans import trend_jobs as J
from oncocohort.plans.cohort_jobs import cohort_with_recodes, records


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return cohort_with_recodes(records(spark, sf001)).toPandas()


def test_study_equals_a_plain_version(spark, sf001, cohort):
    found = {r["feature"]: r for r in J.feature_trend_study(spark, sf001).collect()}
    spec, columns = FE.COHORT_FEATURES, {}
    years = cohort.groupby("diag_year")
    for c in spec.continuous:
        columns[c] = years[c].median()
    for c in spec.nominal:
        for level in cohort[c].dropna().unique():
            columns[f"{c}_{level}"] = (cohort[c] == level).groupby(cohort["diag_year"]).mean()
    for c in spec.flags:
        columns[c] = (cohort[c] == 1).groupby(cohort["diag_year"]).mean()
    assert set(found) == set(columns)
    rate = years["y5"].mean()
    rate = (rate - rate.mean()) / rate.std(ddof=0)
    z = {c: (v - v.mean()) / v.std(ddof=0) for c, v in columns.items() if v.max() > v.min()}
    left = sorted(z)
    while len(left) > 15:
        x = np.stack([z[c] for c in left], axis=1)
        w = np.abs(np.linalg.solve(x.T @ x + 0.1 * np.eye(len(left)), x.T @ rate))
        left.pop(int(np.flatnonzero(w <= w.min() * (1 + 1e-9))[-1]))
    kept = [c for c in left if c not in J.DROPPED_BY_HAND]
    assert [c for c in sorted(found) if found[c]["status"] == "kept"] == kept
    assert {c for c, r in found.items() if r["status"] == "constant"} == set(columns) - set(z)
    weights = np.linalg.pinv(np.stack([z[c] for c in kept], axis=1), rcond=1e-10) @ rate
    assert [found[c]["coefficient"] for c in kept] == pytest.approx(list(weights))
    for c in z:
        assert found[c]["r"] == pytest.approx(np.corrcoef(z[c], rate)[0, 1])


def test_bands_agree_with_independent_resamples(spark, sf001):
    rows = J.feature_trend_bands(spark, sf001).toPandas()
    assert set(rows["feature"]) == {*J.TREND_FEATURES, "y5"}
    draw = np.random.default_rng(99)
    for _, part in rows.groupby("feature"):
        part = part.sort_values("diag_year")
        x, y = part["diag_year"].to_numpy(float), part["z"].to_numpy()
        if not y.any():
            assert not part[["fitted", "lower", "upper"]].to_numpy().any()
            continue
        assert part["fitted"].to_numpy() == pytest.approx(np.polyval(np.polyfit(x - 2010, y, 1), x - 2010))
        picks = draw.integers(0, len(x), (20_000, len(x)))
        px, py = x[picks] - 2010, y[picks]
        dx = px - px.mean(axis=1, keepdims=True)
        slope = (dx * py).sum(axis=1) / (dx ** 2).sum(axis=1)
        lines = py.mean(axis=1)[:, None] + slope[:, None] * (x - 2010 - px.mean(axis=1, keepdims=True))
        width = (part["upper"] - part["lower"]).to_numpy()
        for end, q in (("lower", 2.5), ("upper", 97.5)):
            assert (np.abs(part[end] - np.percentile(lines, q, axis=0)) < 0.1 * width).all()
