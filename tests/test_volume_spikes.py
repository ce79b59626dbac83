"""Volume alerts: against SQL, however the stream is cut, and across a restart."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickflow.session import new_run_dir
from tickflow.streaming import volume_spikes as V
from tickflow.streaming.sources import file_topics


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_same_rows(V.volume_spike_stream(spark, root), V.VOLUME_SPIKE_STREAM_SQL, root)


def test_baseline_window():
    assert V.spikes([], [1.0, 5.0, 16.0]) == ([(2, 3.0)], [1.0, 5.0, 16.0])
    assert V.spikes([0.0], [9.0]) == ([], [0.0, 9.0])
    readings = [1000.0] + [1.0] * 288
    found, last = V.spikes(readings[:289][-288:], [6.0])
    assert found == [(0, 1.0)] and len(last) == 288


def _append(spark, root, rows):
    """Made-up raw-topic messages, as one more file of the topic."""
    spark.createDataFrame(rows, "partition int, offset long, value string").coalesce(1).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), F.lit("crypto-raw-data").alias("topic"),
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.mode(
        "append").parquet(f"{root}/topic_messages.parquet")


def test_same_alerts_however_cut_and_after_a_restart(spark):
    rng = random.Random(3)
    rows = [(i % 2, i, json.dumps({"symbol": rng.choice(["A", "B"]), "total_volume_usd": rng.choice([1, 2.5, 3, 7] * 4 + [60.1])}))
            for i in range(900)]
    whole, cut = new_run_dir(spark, "topic"), new_run_dir(spark, "topic")
    _append(spark, whole, rng.sample(rows, len(rows)))
    want = sorted(map(tuple, V.volume_spike_stream(spark, whole).collect()))
    base = new_run_dir(spark, "spikes")
    for start, end in ((0, 5), (5, 400), (400, 401)):
        _append(spark, cut, rows[start:end])
    V.volume_spike_stream(spark, cut, base=base, source=file_topics(spark, cut, max_files=1))
    _append(spark, cut, rows[401:])
    got = V.volume_spike_stream(spark, cut, base=base, source=file_topics(spark, cut, max_files=1))
    assert len(want) > 20
    assert sorted(map(tuple, got.collect())) == want
