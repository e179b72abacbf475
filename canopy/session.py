"""Session settings and the shared work folder.

canopy cuts long plans with reliable checkpoints and keeps job state in tables, all
under the folder the session names in ``spark.checkpoint.dir``. On a cluster that
folder must be on shared storage (HDFS, S3, ...), so every executor can read what
another wrote and a lost executor costs only a recomputation.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings canopy's plans are designed for; see README for why.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where ``spark.checkpoint.dir`` is not set, a folder in the session's warehouse is
    taken, which all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/canopy-work"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark)}/canopy-{label}-{uuid.uuid4().hex[:12]}"


_open = threading.local()


def step_dir(spark: SparkSession) -> str:
    """A fresh folder for an intermediate table, which ``temporary_steps`` removes."""
    path = new_work_dir(spark, "step")
    if getattr(_open, "steps", None) is not None:
        _open.steps.append(path)
    return path


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that this thread makes inside the block when it ends.

    Results computed from them have to be written by then::

        with temporary_steps(spark):
            resolve_lineage(log).write.parquet(out)
    """
    outer, made = getattr(_open, "steps", None), []
    _open.steps = made
    try:
        yield
    finally:
        _open.steps = outer
        for path in made:
            remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (Hadoop file system API)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
