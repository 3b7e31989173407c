"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch conversions, AQE for runtime
# re-planning (partition coalescing, skew splitting, join conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # streaming state (the current record per e-mail) lives in RocksDB on
    # local disk instead of executor memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "zonecraft", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Epoch-millisecond conversions are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that must write intermediate tables or streaming progress keep them
    here, so that every executor can read them after a task is retried.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
