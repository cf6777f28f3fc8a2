"""Session settings the reports rely on, and the shared work folder for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Times in the source tables are wall-clock UTC without a zone. Formatting and parsing go through the
# session zone, so it is pinned to UTC; zone shifts for display are explicit in the reports.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per work order in the anomaly stream) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tallyworks", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return pin_session(spark)


def pin_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC on a session created elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
    folder of its own (a local session runs on one machine, so a local folder is shared by all tasks).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tallyworks-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of one job."""
    return f"{work_root(spark)}/tallyworks/{label}/{uuid.uuid4().hex}"
