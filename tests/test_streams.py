"""Streaming jobs over the topic log equal their batch statement in SQL, and
resume from their checkpoints without losing or repeating records."""

import json
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tickflow.session import new_run_dir
from tickflow.streaming import jobs as J
from tickflow.streaming import runner
from tickflow.streaming.sources import file_topics, in_small_batches
from tests.support import assert_same_rows

CASES = [
    (J.decode_messages, J.DECODE_MESSAGES_SQL),
    (J.route_by_topic, J.ROUTE_BY_TOPIC_SQL),
    (J.alert_stream, J.ALERT_STREAM_SQL),
    (J.consumer_stats, J.CONSUMER_STATS_SQL),
    (J.subscribe_messages, J.SUBSCRIBE_MESSAGES_SQL),
    (J.stream_consumer, J.STREAM_CONSUMER_SQL),
    (J.tick_store_stream, J.TICK_STORE_STREAM_SQL),
    (J.hourly_rollup_stream, J.HOURLY_ROLLUP_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_equals_batch_sql(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def _topic_dir(spark, source_root, parts):
    """A topic folder holding copies of the landed log, one file per delivery."""
    folder = new_run_dir(spark, "topic_copy")
    os.makedirs(f"{folder}/topic_messages.parquet")
    for i in range(parts):
        shutil.copy(f"{source_root}/topic_messages.parquet",
                    f"{folder}/topic_messages.parquet/part-{i}.parquet")
    return folder


def test_restart_resumes_without_loss_or_repeat(spark, sf0001):
    root = _topic_dir(spark, sf0001, 1)
    base = new_run_dir(spark, "alerts_restart")
    first = J.alert_stream(spark, root, base=base).count()
    # A second delivery lands; the restarted query reads only the new file.
    shutil.copy(f"{sf0001}/topic_messages.parquet",
                f"{root}/topic_messages.parquet/part-1.parquet")
    second = J.alert_stream(spark, root, base=base).count()
    assert second == 2 * first


def test_stats_survive_restart(spark, sf0001):
    root = _topic_dir(spark, sf0001, 1)
    base = new_run_dir(spark, "stats_restart")
    one = J.consumer_stats(spark, root, base=base).collect()[0]
    shutil.copy(f"{sf0001}/topic_messages.parquet",
                f"{root}/topic_messages.parquet/part-1.parquet")
    two = J.consumer_stats(spark, root, base=base).collect()[0]
    assert two.messages_processed == 2 * one.messages_processed
    assert two.messages_invalid == 2 * one.messages_invalid


def test_tick_store_stream_replay_is_idempotent(spark, sf0001):
    root = _topic_dir(spark, sf0001, 1)
    base = new_run_dir(spark, "tick_stream_restart")
    once = sorted(map(repr, J.tick_store_stream(spark, root, base=base).collect()))
    shutil.copy(f"{sf0001}/topic_messages.parquet",
                f"{root}/topic_messages.parquet/part-1.parquet")
    twice = sorted(map(repr, J.tick_store_stream(spark, root, base=base).collect()))
    assert once == twice


def test_subscribe_from_latest_delivers_nothing_present(spark, sf0001):
    out = J.subscribe_messages(spark, sf0001, starting="latest")
    assert out.count() == 0


def test_continuous_trigger_processes_what_is_available(spark, sf0001):
    once = J.alert_stream(spark, sf0001).count()
    running = J.alert_stream(spark, sf0001, trigger="1 second")
    try:
        assert running.count() == once
    finally:
        for q in spark.streams.active:
            q.stop()


def test_same_rows_from_a_folder_by_path_and_by_uri(spark, sf0001, tmp_path):
    folder = tmp_path / "topic_messages.parquet"
    folder.mkdir()
    shutil.copy(f"{sf0001}/topic_messages.parquet", folder / "part-0.parquet")
    by_path = J.subscribe_messages(spark, str(tmp_path)).count()
    assert by_path == J.subscribe_messages(spark, f"file://{tmp_path}").count() > 0


def test_restart_from_latest_gets_what_landed_meanwhile(spark, sf0001, tmp_path):
    folder = tmp_path / "topic_messages.parquet"
    folder.mkdir()
    shutil.copy(f"{sf0001}/topic_messages.parquet", folder / "part-0.parquet")
    base = str(tmp_path / "job")
    assert J.subscribe_messages(spark, str(tmp_path), starting="latest", base=base).count() == 0
    time.sleep(1.1)
    shutil.copyfile(f"{sf0001}/topic_messages.parquet", folder / "part-1.parquet")
    assert J.subscribe_messages(spark, str(tmp_path), starting="latest", base=base).count() > 0


def test_consumer_without_any_priced_record_gives_no_rows(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/topic_messages.parquet").withColumn("value", F.lit(b"{}")).write.parquet(
        f"{tmp_path}/topic_messages.parquet")
    assert J.stream_consumer(spark, str(tmp_path)).count() == 0


def _write_records(spark, folder, part, values, first=0):
    """One file of made-up raw-topic records with the given JSON values."""
    rows = [(None, json.dumps(v).encode(), "crypto-raw-data", 0, first + i, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestampType int"
                          ).withColumn("timestamp", F.timestamp_seconds(F.col("offset"))).coalesce(1).write.parquet(
        f"{folder}/{part}")
    os.makedirs(f"{folder}/topic_messages.parquet", exist_ok=True)
    file = next(f for f in os.listdir(f"{folder}/{part}") if f.endswith(".parquet"))
    shutil.copyfile(f"{folder}/{part}/{file}", f"{folder}/topic_messages.parquet/{part}.parquet")


def test_one_large_file_comes_in_small_batches(spark, tmp_path):
    root, base = str(tmp_path), str(tmp_path / "job")
    batches = []

    def deliver():
        stream = in_small_batches(file_topics(spark, root), base, max_records=500)
        query = runner.for_each_batch(
            stream, lambda df, _: batches.append([r.offset for r in df.select("offset").collect()]), f"{base}/checkpoint")
        runner.run_until_done(query)

    _write_records(spark, root, "a", [{"n": n} for n in range(1700)])
    deliver()
    assert max(map(len, batches)) == 500
    assert sorted(sum(batches, [])) == list(range(1700))
    batches.clear()
    _write_records(spark, root, "b", [{"n": n} for n in range(501)], first=1700)
    deliver()
    assert len(batches) == 2 and sorted(sum(batches, [])) == list(range(1700, 2201))


def test_consumers_share_a_subscription(spark, tmp_path):
    root, base = str(tmp_path), str(tmp_path / "job")
    _write_records(spark, root, "a", [{"n": n} for n in range(4000)])
    offsets = lambda: sorted(r.offset for r in J.subscribe_messages(spark, root, base=base).select("offset").collect())
    assert offsets() == list(range(4000))
    # Eight batches of 500, which one consumer would have to take one after the other.
    batches = [len(list(f.glob("[0-9]*"))) for f in (tmp_path / "job").rglob("checkpoint/commits")]
    assert sum(batches) >= 8 and max(batches) <= 4
    files = spark.read.parquet(*map(str, (tmp_path / "job").glob("**/messages"))).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] == 500
    _write_records(spark, root, "b", [{"n": n} for n in range(10)], first=4000)
    assert offsets() == list(range(4010))


def test_tick_store_counts_duplicates_as_successes(spark, tmp_path):
    tick = {"symbol": "btc", "current_price_usd": 5, "producer_timestamp": "2024-05-01T10:00:00"}
    root, base = str(tmp_path), str(tmp_path / "job-1")
    _write_records(spark, root, "a", [
        tick, tick, tick | {"fetch_timestamp": None}, tick | {"fetch_timestamp": "soon"},
        tick | {"fetch_timestamp": "2024-05-01T11:00:00"}, tick | {"symbol": ""}])
    assert J.tick_store_stream(spark, root, base=base).count() == 2
    assert J.tick_store_counts(spark, base).first().asDict() == {
        "succeeded": 4, "stored": 2, "duplicates": 2, "rejected": 2}
    _write_records(spark, root, "b", [tick], first=6)
    assert J.tick_store_stream(spark, root, base=base).count() == 2
    assert J.tick_store_counts(spark, base).first().duplicates == 3
