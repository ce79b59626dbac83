"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tickflow job relies on: UTC wall clock for partition columns,
# adaptive execution for partition coalescing and skewed joins, and a disk-backed
# state store for streaming aggregations whose state grows with symbols x hours.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


# Extra settings for single-machine runs over small tables: keep enough write
# tasks when adaptive execution coalesces tiny shuffles, list partition folders
# with a few tasks instead of one per folder, and commit task output directly
# (the local file system renames each file at job commit otherwise).
LOCAL_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_session(master: str | None = None, app_name: str = "tickflow",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tickflow's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables (lake, tick store, logs, stream checkpoints)
    write below it, so every executor sees the same files and lineage can be cut
    by writing instead of recomputing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        current = None
    if current:
        return current.rstrip("/")
    if _is_single_machine(spark):
        # Driver and executors share one file system only in local mode.
        folder = tempfile.mkdtemp(prefix="tickflow-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def _is_single_machine(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tickflow/{job}-{uuid.uuid4().hex[:12]}"


def observed(observation, **defaults) -> dict:
    """Metrics of an ``Observation`` after its action ran.

    When Spark found the observed plan empty and skipped it, no metrics exist;
    the given defaults are returned instead.
    """
    try:
        values = observation.get
    except Exception:
        return dict(defaults)
    if not values:
        return dict(defaults)
    return {**defaults, **{k: v for k, v in values.items() if v is not None}}
