"""Ingest run records and producer send attempts: rates, histories, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant

COUNTS = ["kafka_messages_sent", "mongodb_records_processed", "s3_records_uploaded"]


def success_rate(sent, stored, uploaded):
    """``min(stored, uploaded) / sent * 100`` when anything was sent, else 0.

    Not clamped: stored counts above the sent count give more than 100.
    """
    return F.when(sent > 0, F.least(stored, uploaded).cast("double") / sent * 100.0) \
        .otherwise(F.lit(0.0))


def run_metrics(runs: DataFrame) -> DataFrame:
    """Per run attempt: counts with null as 0, upload status ('failed' when
    unknown), success rate and whether the record passes run validation."""
    filled = runs.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in COUNTS})
    rate = success_rate(*(F.col(c) for c in COUNTS))
    out = filled.withColumns({
        "s3_upload_status": F.coalesce(F.col("s3_upload_status"), F.lit("failed")),
        "pipeline_success_rate": rate,
    })
    return out.withColumn("valid", run_record_valid(out))


def run_record_valid(runs: DataFrame):
    """Run-record rules: run time present, counts >= 0, rate within 0..100."""
    rate = F.col("pipeline_success_rate")
    cond = F.col("pipeline_run_timestamp").isNotNull()
    for c in COUNTS:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(True))
    cond = cond & F.coalesce((rate >= 0) & (rate <= 100), F.lit(True))
    return cond


def run_recency():
    """Newest run first; ties by the larger run id, then the later try."""
    return [F.col("pipeline_run_timestamp").desc_nulls_last(), F.col("run_id").desc(),
            F.col("try_number").desc()]


def recent_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest run attempts with their counts and rate; position 1 is the
    current success rate."""
    w = Window.orderBy(*run_recency())
    return run_metrics(runs).withColumn("position", F.row_number().over(w)) \
        .where(F.col("position") <= k)


def run_history(runs: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Run attempts at or after ``as_of - hours`` (no upper bound), newest first."""
    since = as_of - dt.timedelta(hours=hours)
    return run_metrics(runs.where(F.col("pipeline_run_timestamp") >= utc_instant(since))) \
        .orderBy(*run_recency())


def producer_metrics(sends: DataFrame) -> DataFrame:
    """Per producer loop iteration: records fetched, sent and failed, fetch
    seconds (earliest start to latest finish) and send success rate."""
    agg = sends.groupBy("producer_id", "iteration").agg(
        F.min("topic").alias("topic"),
        F.count(F.lit(1)).alias("records_fetched"),
        F.count_if(F.col("status") == "sent").alias("records_sent"),
        F.count_if(F.col("status") == "failed").alias("records_failed"),
        F.min("fetch_started_at").alias("_start"),
        F.max("fetch_finished_at").alias("_finish"))
    seconds = (F.unix_micros("_finish") - F.unix_micros("_start")).cast("double") / 1e6
    return agg.select(
        "producer_id", "iteration", "topic", "records_fetched", "records_sent", "records_failed",
        seconds.alias("fetch_time_seconds"),
        (F.col("records_sent").cast("double") / F.col("records_fetched") * 100.0)
        .alias("success_rate"))
