"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, adaptive execution, no web UI, and
# streaming state in RocksDB (off-heap, spills to disk) since retraction keeps
# one state row per key.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerline",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor.  When neither the setting nor the
    context names a folder, one below the session's warehouse directory is used;
    on a cluster that must be shared storage, not a path local to the driver.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.getCheckpointDir():
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_ledgerline_checkpoints"
        if not context.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder: {root} is local to the driver")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
