"""Session helpers: the shared working folder and lineage cuts.

Tables that jobs write for themselves (status tables, landed records, stream
checkpoints) live under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset and the session runs in
    local mode, a new folder is made and set, so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="oncocohort-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's own tables, keyed by the inputs it reads.

    Two runs over the same input share the folder (so reruns are idempotent);
    runs over different inputs never mix.  Inputs are compared by their full
    file-system path, so the working directory of a rerun does not matter.
    """
    tag = hashlib.sha1("|".join(qualified(spark, i) for i in inputs).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tables", f"{job}-{tag}")


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a machine-local one)."""
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, tasks: Sequence[Callable[[], T]], limit: int = 8) -> list[T]:
    """Results of independent tasks that start Spark jobs of their own, run side by side.

    Fits of small data leave most of a cluster idle between their many short jobs; others
    can use it meanwhile.  The tasks keep the caller's job group, so cancelling it stops them.
    """
    with ThreadPoolExecutor(max(1, min(limit, len(tasks)))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
        return [s.result() for s in started]


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Pandas-backed operators reference helpers of this package.  A zip of it is
    built beside the Spark driver and handed to ``addPyFile``, which serves it to
    every executor, whatever file system the shared folder lies on.  Tasks that run
    side by side wait for the first: a cluster refuses a second file of that name.
    """
    with _SHIPPING:
        _ship(spark.sparkContext)


def _ship(sc) -> None:
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="oncocohort-zip-"), "oncocohort.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, authority and working directory filled in."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.Path(path).makeQualified(default, hadoop.Path(os.getcwd())).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
