"""Operational jobs match their SQL twins; table sizes are checked by listing."""

import os

import pytest

from tickflow.plans import operations as O
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    (O.run_metrics, O.RUN_METRICS_SQL),
    (O.recent_runs, O.RECENT_RUNS_SQL),
    (O.run_history, O.RUN_HISTORY_SQL),
    (O.producer_metrics, O.PRODUCER_METRICS_SQL),
    (O.partition_progress, O.PARTITION_PROGRESS_SQL),
    (O.storage_metrics, O.STORAGE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def test_recent_runs_order(spark, sf001):
    assert_same_rows(O.recent_runs(spark, sf001), O.RECENT_RUNS_SQL, sf001, ordered=True)


def test_run_metrics_examples(spark):
    rows = [(1, 1, "2024-04-01 00:00:00", 0, 5, 5), (2, 1, "2024-04-01 00:05:00", 4, 3, 4),
            (3, 1, "2024-04-01 00:10:00", 2, 4, 4), (4, 1, None, None, None, None)]
    df = spark.createDataFrame(rows, "run_id bigint, try_number int, ts string, sent bigint, "
                                     "stored bigint, uploaded bigint")
    from pyspark.sql import functions as F
    from tickflow.operators.runs import run_metrics
    runs = df.select("run_id", "try_number",
                     F.col("ts").cast("timestamp").alias("pipeline_run_timestamp"),
                     F.col("sent").alias("kafka_messages_sent"),
                     F.col("stored").alias("mongodb_records_processed"),
                     F.col("uploaded").alias("s3_records_uploaded"),
                     F.lit(None).cast("string").alias("s3_upload_status"))
    got = {r.run_id: (r.pipeline_success_rate, r.valid, r.s3_upload_status)
           for r in run_metrics(runs).collect()}
    assert got == {1: (0.0, True, "failed"), 2: (75.0, True, "failed"),
                   3: (200.0, False, "failed"), 4: (0.0, False, "failed")}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_table_stats(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {r.table_name: r for r in O.table_stats(spark, root).collect()}
    total_rows = total_bytes = 0
    for name in ["coin_ticks", "raw_payloads", "topic_messages", "market_snapshots",
                 "ingest_runs", "lake_files", "producer_sends", "watchlists"]:
        _, rows = duckdb_rows(f"SELECT count(*) FROM {name}", root)
        size = os.path.getsize(os.path.join(root, f"{name}.parquet"))
        assert got[name].row_count == rows[0][0]
        assert got[name].size_bytes == size
        total_rows += rows[0][0]
        total_bytes += size
    assert got["total"].row_count == total_rows
    assert got["total"].size_bytes == total_bytes
    assert abs(got["total"].avg_row_bytes - total_bytes / total_rows) < 1e-9
