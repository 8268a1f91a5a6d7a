import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oncocohort.plans import feed_jobs as J
from oncocohort.plans import reference_sql as S
from oncocohort.sources import landing as L
from oncocohort.sources.tables import read_table
from oncocohort.streaming import followups, receipts
from helpers import assert_same, duck

CASES = [
    ("ingest_tumor_records", S.INGEST_TUMOR_RECORDS),
    ("apply_followup_updates", S.APPLY_FOLLOWUP_UPDATES),
    ("stream_followup_status", S.STREAM_FOLLOWUP_STATUS),
    ("stream_receipt_counts", S.STREAM_RECEIPT_COUNTS),
    ("export_cohort", S.EXPORT_COHORT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql_and_reruns(spark, data_root, name, sql, folder):
    src = os.path.join(data_root, folder)
    expected = duck(src, sql)
    assert_same(getattr(J, name)(spark, src), expected)
    assert_same(getattr(J, name)(spark, src), expected)


def test_ingest_lands_each_record_once(spark, sf001):
    J.ingest_tumor_records(spark, sf001)
    J.ingest_tumor_records(spark, sf001)
    from oncocohort.session import job_dir
    root = job_dir(spark, "landing", sf001)
    landed = spark.read.parquet(os.path.join(root, "records"))
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    n = read_table(spark, sf001, "tumor_records").count()
    assert landed.count() + quarantined.count() == n
    assert landed.select("record_id").distinct().count() == landed.count()


def test_validation_rules(spark):
    # Made-up submissions covering each rule, exact text matching included.
    rows = [(1, "RG01", "45 years", "0012", 2010), (2, "RG01", "45 Years", "0012", 2010),
            (3, "RG01", "90+ years", "Unknown", 2010), (4, "RG01", "45 years", "12", 2010),
            (5, "RG01", None, None, 1972), (6, "XX99", "45 years", "0012", 2010),
            (7, "RG01", "45 years ", "0012", 2010), (8, "RG01", "100 years", "0012", None)]
    df = spark.createDataFrame(rows, "record_id long, registry_code string, age_text string, "
                                     "survival_months string, diag_year int")
    reg = spark.createDataFrame([("RG01",)], "registry_code string")
    got = {r["record_id"]: r["reason"] for r in L.validate(df, reg).collect()}
    assert got == {1: None, 2: "age_text", 3: None, 4: "survival_months", 5: "diag_year",
                   6: "registry_code", 7: "age_text", 8: "age_text"}


def _split_by_landing(src_file, out_dir, parts, order_col):
    table = pq.read_table(src_file).sort_by(order_col)
    n = table.num_rows
    step = (n + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _forget_commit(commits, batch):
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_status_stream_restart_and_replay(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged, live, root = (os.path.join(scratch, d) for d in ("staged", "live", "root"))
    os.makedirs(staged)
    os.makedirs(live)
    files = _split_by_landing(os.path.join(sf001, "followup_updates.parquet"), staged, 5, "ingested_at")
    for f in files[:2]:
        shutil.copy(f, live)
    followups.run_status_stream(spark, live, root, files_per_batch=1).awaitTermination()
    # Pretend the last batch's commit never happened: the stream must replay it.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    _forget_commit(commits, last)
    for f in files[2:]:
        shutil.copy(f, live)
    followups.run_status_stream(spark, live, root, files_per_batch=1).awaitTermination()
    got = followups.status_table(spark, root).latest()
    assert_same(got.select("patient_id", "vital_status", got.survival_months.cast("int"),
                           "last_reported_at", got.updates.cast("long")),
                duck(sf001, S.STREAM_FOLLOWUP_STATUS))


def test_receipt_stream_restart_and_replay(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged, live, root = (os.path.join(scratch, d) for d in ("staged", "live", "root"))
    os.makedirs(staged)
    os.makedirs(live)
    files = _split_by_landing(os.path.join(sf001, "tumor_records.parquet"), staged, 4, "received_at")
    shutil.copy(files[0], live)
    receipts.run_receipt_stream(spark, live, root, files_per_batch=1).awaitTermination()
    commits = os.path.join(root, "checkpoint", "commits")
    _forget_commit(commits, 0)
    for f in files[1:]:
        shutil.copy(f, live)
    receipts.run_receipt_stream(spark, live, root, files_per_batch=1).awaitTermination()
    assert_same(receipts.receipt_counts(spark, root), duck(sf001, S.STREAM_RECEIPT_COUNTS))


def test_build_cohort_table(spark, sf001):
    out = J.build_cohort(spark, sf001)
    assert len(out.columns) == 29
    assert out.count() == J.C.membership(read_table(spark, sf001, "tumor_records")).count()
    assert out.dropna().count() == out.count()


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    from oncocohort.plans import feed_jobs

    for name in ("followup_updates", "tumor_records"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (feed_jobs.stream_followup_status, feed_jobs.stream_receipt_counts):
        one_file, folder = job(spark, sf0001), job(spark, str(tmp_path))
        assert folder.count() == one_file.count() > 0
        assert folder.exceptAll(one_file).count() == 0


def test_levels_compare_exactly_and_have_no_limit(spark):
    from oncocohort.operators.features import fit_levels
    from oncocohort.plans.study_jobs import _column_names

    rows = [("White",), ("WHITE",), (None,)] + [(f"level {i}",) for i in range(1500)]
    levels = fit_levels(spark.createDataFrame(rows, "race string"), ["race"])["race"]
    assert len(levels) == 1502 and {"White", "WHITE"} <= set(levels)
    assert _column_names(["race=White", "race=WHITE", "race-White"]) == ["race_White", "race_WHITE_2", "race_White_3"]


def test_small_upsert_reads_and_rewrites_only_its_patients_buckets(spark, sf001, tmp_path):
    from oncocohort.sources.status import BUCKETS, PatientStatusTable

    table = PatientStatusTable(spark, str(tmp_path))
    updates = read_table(spark, sf001, "followup_updates")
    table.upsert(updates)
    patients = updates.select("patient_id").distinct().count()
    assert table.latest().count() == patients
    one = updates.orderBy("update_id").limit(1).withColumns({
        "update_id": F.lit(-1).cast("long"), "reported_at": F.lit("2030-01-01").cast("timestamp"),
        "survival_months": F.lit("0999")})
    run = table.upsert(one.union(updates.limit(1)))
    assert len([n for n in os.listdir(tmp_path / "patients" / f"run={run}") if n.startswith("bucket=")]) == 1 < BUCKETS
    assert table.latest().count() == patients
    changed = table.latest().join(one.select("patient_id"), "patient_id").first()
    assert changed["survival_months"] == 999
    before = changed["updates"]
    table.upsert(one, run=run + 1)
    assert table.latest().join(one.select("patient_id"), "patient_id").first()["updates"] == before


def test_refreshed_cohort_equals_a_plain_version(spark, data_root):
    from oncocohort.operators.cohort import membership

    for folder in ("sf0.01", "odd"):
        src = os.path.join(data_root, folder)
        raw = read_table(spark, src, "tumor_records")
        latest = duck(src, """
            SELECT patient_id, arg_max(vital_status, (reported_at, update_id)) FILTER (vital_status IS NOT NULL) AS v,
                   arg_max(other_cause_death, (reported_at, update_id)) FILTER (other_cause_death IS NOT NULL) AS o,
                   arg_max(survival_months, (reported_at, update_id))
                       FILTER (regexp_full_match(survival_months, '[0-9]{4}')) AS m
            FROM followup_updates GROUP BY patient_id""").astype(object)
        latest = latest.where(latest.notna(), None)
        joined = raw.join(spark.createDataFrame(latest, "patient_id long, v string, o string, m string"), "patient_id", "left")
        changed = joined.withColumns({
            "vital_status": F.coalesce("v", "vital_status"), "other_cause_death": F.coalesce("o", "other_cause_death"),
            "survival_months": F.coalesce("m", "survival_months")}).select(*raw.columns)
        sides = [{r["patient_id"]: (r["months"], r["y5"]) for r in membership(df).collect()} for df in (raw, changed)]
        expected = {}
        for p in sides[0].keys() | sides[1].keys():
            old, new = (s.get(p, (None, None)) for s in sides)
            kind = ("entered" if p not in sides[0] else "left" if p not in sides[1]
                    else "relabelled" if old[1] != new[1] else "same")
            expected[p] = (*old, *new, kind)
        found = {r["patient_id"]: tuple(r)[1:] for r in J.refresh_cohort_outcomes(spark, src).collect()}
        assert found == expected and len({k[-1] for k in expected.values()}) >= 3
