"""Session construction and the shared folder for written tables.

Jobs that persist tables, models or streaming checkpoints write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that must
be a shared file system; only in local mode is a fresh local folder made
when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shopsight",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew-join split handles the hot walk-in customer key.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (per-day totals, per-customer state, seen orders) lives in
        # RocksDB on local disk and is checkpointed to the shared folder, so it can
        # outgrow executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables: the session's checkpoint directory.

    In local mode an unset checkpoint directory is replaced by a new local
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder of the cluster")
    folder = tempfile.mkdtemp(prefix="shopsight-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shopsight/{job}/{uuid.uuid4().hex}"
