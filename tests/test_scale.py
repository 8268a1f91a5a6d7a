"""Shared steps do their work once, and only on the rows that need it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oncocohort.operators import cohort as C
from oncocohort.operators import sampling as SM
from oncocohort.plans import cohort_jobs, evaluation_jobs, model_jobs
from oncocohort.sources import landing as L


def test_rows_outside_the_cohort_are_not_recoded(spark, sf0001):
    raw = cohort_jobs.records(spark, sf0001)
    old = F.col("age_text") == "90+ years"
    assert raw.filter(old).count() > 0
    carried = {"checked": F.when(old, F.raise_error(F.lit("recoded")).cast("int")).otherwise(1)}
    assert C.cohort_rows(raw, carried).agg(F.sum("checked")).first()[0] == C.membership(raw).count()


@pytest.mark.parametrize("split", [model_jobs.with_split, evaluation_jobs.split_cohort])
def test_a_split_computes_its_rows_once(spark, split):
    seen = spark.sparkContext.accumulator(0)
    label = F.udf(lambda i: seen.add(1) or i % 2, "int")
    rows = split(spark.range(200).select(F.col("id").alias("patient_id"), label("id").alias("y5")))
    assert rows.filter("is_test = 1").count() == 40
    assert seen.value == 200


def test_a_split_moves_no_rows(spark):
    rows = spark.createDataFrame([(i, i % 3 == 0, "x" * 50) for i in range(1000)], "patient_id long, y5 boolean, note string")
    found = SM.stratified_split(rows, "y5", "patient_id")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    ranked = SM._ranked(rows, "y5", "patient_id", "42", 16).filter("_rank <= if(y5, 67, 133)")
    assert sorted(r.patient_id for r in found.filter("is_test = 1").collect()) == sorted(r.patient_id for r in ranked.collect())


def test_a_split_of_repeated_keys_keeps_exact_counts(spark):
    rows = spark.range(100).select(F.lit(7).alias("patient_id"), (F.col("id") % 2).alias("y5"))
    found = SM.stratified_split(rows, "y5", "patient_id").groupBy("y5").agg(F.sum("is_test").alias("n")).collect()
    assert sorted((r.y5, r.n) for r in found) == [(0, 10), (1, 10)]


def test_scaling_stores_only_the_columns_it_scales(spark, sf0001, monkeypatch):
    stored = []
    plain = model_jobs.cut_lineage
    monkeypatch.setattr(model_jobs, "cut_lineage", lambda df: stored.append(df.columns) or plain(df))
    model_jobs.minmax_scale_train(spark, sf0001)
    assert [set(columns) for columns in stored] == [
        {"patient_id", "months", "y5", "age", "size", "in_situ_malignant_total", "benign_tumors_total"}]


def test_encoded_rows_are_not_stored_for_one_pass(spark, sf0001, monkeypatch):
    stored = []
    plain = model_jobs.cut_lineage
    monkeypatch.setattr(model_jobs, "cut_lineage", lambda df: stored.append(df.columns) or plain(df))
    model_jobs.encode_features(spark, sf0001)
    model_jobs.pca_scores(spark, sf0001)
    assert len(stored) == 2 and not any("features" in columns for columns in stored)


def test_only_new_rows_are_written(spark, tmp_path):
    target = os.path.join(tmp_path, "records")
    L.append_new(spark.range(0, 300, 1, 3), target, "id")
    stored = spark.read.parquet(target).groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    assert sorted((r.low, r.high) for r in stored.collect()) == [(0, 99), (100, 199), (200, 299)]
    files = sorted(os.listdir(target))
    L.append_new(spark.range(100, 300), target, "id")
    assert sorted(os.listdir(target)) == files
    L.append_new(spark.range(250, 350), target, "id")
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(350))
