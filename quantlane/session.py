"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_local_work_dirs: dict[str, str] = {}


def build_session(app: str = "quantlane", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the engine relies on (UTC session zone, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting is required. In local mode without it, a
    private folder is made once per session and registered as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    key = sc.applicationId
    if key in _local_work_dirs:
        return _local_work_dirs[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="quantlane-")
    sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    _local_work_dirs[key] = base
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder, under the shared folder."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "quantlane", job, tag)


def size_partitions(table: DataFrame, per_split: int = 16) -> int:
    """Partition count for a shuffle of a stored table's rows that grows with the table.

    Spark reads a table in splits of limited size. With some partitions for each, a task holds about as many
    rows however large the table is.
    """
    return per_split * max(1, table.rdd.getNumPartitions())


def cpu_partitions(spark: SparkSession, per_core: int = 4) -> int:
    """Partition count for CPU-bound per-symbol stages: a few tasks per core.

    Window and model stages do much work per row on little data, so
    size-based coalescing would leave most cores idle. An explicit count
    is kept as given by adaptive execution.
    """
    return per_core * spark.sparkContext.defaultParallelism
