"""Operational jobs: run records, producer sends, topic progress, storage use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import runs as R
from tickflow.operators import storage_stats as S
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.session import new_run_dir
from tickflow.sources import logs, tables

RUN_COLUMNS = ["run_id", "try_number", "pipeline_run_timestamp", "kafka_messages_sent",
               "mongodb_records_processed", "s3_records_uploaded", "s3_upload_status",
               "pipeline_success_rate"]

# Run metrics of every attempt in SQL: counts as 0 when missing, rate unclamped.
RUN_METRICS_CTE = """
filled AS (
  SELECT run_id, try_number, pipeline_run_timestamp,
         coalesce(kafka_messages_sent, 0) AS kafka_messages_sent,
         coalesce(mongodb_records_processed, 0) AS mongodb_records_processed,
         coalesce(s3_records_uploaded, 0) AS s3_records_uploaded,
         coalesce(s3_upload_status, 'failed') AS s3_upload_status
  FROM ingest_runs),
metrics AS (
  SELECT *, CASE WHEN kafka_messages_sent > 0
                 THEN least(mongodb_records_processed, s3_records_uploaded)
                      / kafka_messages_sent * 100.0
                 ELSE 0.0 END AS pipeline_success_rate
  FROM filled)
"""


@job
def run_metrics(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Per run attempt: counts, upload status, success rate and validity.

    The records are appended to the run log (``log_path``, or a fresh folder) and
    the appended batch is read back; ``valid = false`` flags records that fail run
    validation, such as a rate above 100.
    """
    metrics = R.run_metrics(tables.ingest_runs(spark, root)).select(*RUN_COLUMNS, "valid")
    path = log_path or new_run_dir(spark, "run_log")
    batch = logs.append_log(metrics, path)
    return logs.read_log(spark, path, batch).select(*RUN_COLUMNS, "valid")


RUN_METRICS_SQL = "WITH " + RUN_METRICS_CTE + """
SELECT run_id, try_number, timezone('UTC', pipeline_run_timestamp) AS pipeline_run_timestamp,
       kafka_messages_sent, mongodb_records_processed, s3_records_uploaded, s3_upload_status,
       pipeline_success_rate,
       (pipeline_run_timestamp IS NOT NULL AND kafka_messages_sent >= 0
        AND mongodb_records_processed >= 0 AND s3_records_uploaded >= 0
        AND pipeline_success_rate BETWEEN 0 AND 100) AS valid
FROM metrics
"""


@job
def recent_runs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten newest run attempts with counts and rate; row 1 is the current rate."""
    return R.recent_runs(tables.ingest_runs(spark, root), k).select(
        F.col("position").cast("int").alias("position"), "run_id", "try_number",
        "pipeline_run_timestamp", "kafka_messages_sent", "mongodb_records_processed",
        "s3_records_uploaded", "pipeline_success_rate")


RECENT_RUNS_SQL = "WITH " + RUN_METRICS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY pipeline_run_timestamp DESC, run_id DESC, try_number DESC) AS position
  FROM metrics)
SELECT CAST(position AS INTEGER) AS position, run_id, try_number,
       timezone('UTC', pipeline_run_timestamp) AS pipeline_run_timestamp, kafka_messages_sent,
       mongodb_records_processed, s3_records_uploaded, pipeline_success_rate
FROM ranked WHERE position <= 10
"""


@job
def run_history(spark: SparkSession, root: str, hours: int = 24,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Run attempts of the last ``hours`` before the reference time, newest first."""
    as_of = as_of or params.as_of(spark)
    return R.run_history(tables.ingest_runs(spark, root), as_of, hours).select(RUN_COLUMNS)


RUN_HISTORY_SQL = "WITH " + RUN_METRICS_CTE + """
SELECT run_id, try_number, timezone('UTC', pipeline_run_timestamp) AS pipeline_run_timestamp,
       kafka_messages_sent, mongodb_records_processed, s3_records_uploaded, s3_upload_status,
       pipeline_success_rate
FROM metrics
WHERE pipeline_run_timestamp >= TIMESTAMPTZ '2024-04-30 23:59:59.999999+00' - INTERVAL 24 HOUR
ORDER BY pipeline_run_timestamp DESC, run_id DESC, try_number DESC
"""


@job
def producer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per producer loop iteration: fetched, sent, failed, fetch seconds, success rate."""
    return R.producer_metrics(tables.producer_sends(spark, root))


PRODUCER_METRICS_SQL = """
SELECT producer_id, iteration, min(topic) AS topic, count(*) AS records_fetched,
       count(*) FILTER (WHERE status = 'sent') AS records_sent,
       count(*) FILTER (WHERE status = 'failed') AS records_failed,
       (epoch_us(max(fetch_finished_at)) - epoch_us(min(fetch_started_at))) / 1e6
         AS fetch_time_seconds,
       count(*) FILTER (WHERE status = 'sent') * 100.0 / count(*) AS success_rate
FROM producer_sends GROUP BY producer_id, iteration
"""


@job
def partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Next offset to read and message count of every topic partition in the log."""
    return (tables.topic_messages(spark, root)
            .groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("message_count")))


PARTITION_PROGRESS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, count(*) AS message_count
FROM topic_messages GROUP BY topic, partition
"""


@job
def storage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Lake storage report over the bucket listing: bytes, MiB, objects, raw and
    processed file counts and objects per extension."""
    return S.storage_metrics(tables.lake_files(spark, root))


STORAGE_METRICS_SQL = """
WITH per_ext AS (
  SELECT lower(CASE WHEN position('.' IN key) > 0
                    THEN regexp_extract(key, '[^.]*$') ELSE key END) AS ext,
         count(*) AS n
  FROM lake_files GROUP BY 1),
totals AS (
  SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_size_bytes,
         count(*) AS total_objects,
         count(*) FILTER (WHERE starts_with(key, 'raw/')) AS raw_data_files,
         count(*) FILTER (WHERE starts_with(key, 'processed/')) AS processed_data_files
  FROM lake_files)
SELECT total_size_bytes, round(total_size_bytes / 1048576.0, 2) AS total_size_mb, total_objects,
       raw_data_files, processed_data_files,
       (SELECT map(list(ext), list(n)) FROM per_ext) AS file_types_distribution
FROM totals
"""


@job
def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bytes on storage and mean row size of every stored table, plus total."""
    paths = {name: tables.table_path(root, name) for name in tables.TABLE_NAMES}
    return S.table_stats(spark, paths).select("table_name", "row_count", "size_bytes",
                                              "avg_row_bytes")
