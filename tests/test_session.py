"""The shared folder, job folders and library shipping."""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from oncocohort import session


def test_job_folder_does_not_depend_on_the_working_directory(spark, sf0001, tmp_path, monkeypatch):
    first = session.job_dir(spark, "probe", sf0001, "hdfs://name-node:8020/feed")
    monkeypatch.chdir(tmp_path)
    assert session.job_dir(spark, "probe", sf0001, "hdfs://name-node:8020/feed") == first
    assert session.job_dir(spark, "probe", "file://" + os.path.abspath(sf0001),
                           "hdfs://name-node:8020/feed") == first


def test_library_is_importable_in_python_workers(spark):
    session.ship_library(spark)

    def probe(batches):
        import oncocohort.session as shipped

        for pdf in batches:
            yield pdf.assign(found=shipped.__name__)

    rows = spark.range(3).mapInPandas(probe, "id long, found string").collect()
    assert {r.found for r in rows} == {"oncocohort.session"}


def test_steps_side_by_side_ship_the_library_once():
    sent = []
    context = SimpleNamespace(applicationId=uuid.uuid4().hex, addPyFile=lambda path: time.sleep(0.05) or sent.append(path))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(session.ship_library, [SimpleNamespace(sparkContext=context)] * 5))
    assert len(sent) == 1
