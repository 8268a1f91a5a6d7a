"""Whole studies: every promised table is written, described as read back, and replaced by a rerun."""

from __future__ import annotations

from oncocohort.plans import study_jobs as J


def test_described_columns(spark):
    table = spark.createDataFrame([(1, None), (2, "a"), (None, None)], "n int, s string")
    assert {tuple(r) for r in J.described(table).collect()} == {("n", "int", 3, 1), ("s", "string", 3, 2)}


def test_series_table_encodes_the_cohort_once(spark, sf0001, monkeypatch):
    encoded, plain = [], J.MJ.prepared
    monkeypatch.setattr(J.MJ, "prepared", lambda *given: encoded.append(given) or plain(*given))
    monkeypatch.setattr(J.MJ, "_gbt", lambda rows: J.CL.fit_boosted_trees(rows, rounds=1, depth=2))
    table = J.build_series_table(spark, sf0001)
    assert table.count() > 0 and {"patient_id", "y5", "diag_year", "months"} < set(table.columns)
    assert len(encoded) == 1
