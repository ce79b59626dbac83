"""Producer side and the scheduled ingest, batch and continuous."""

import json

import pytest
from pyspark.sql import functions as F

from tickflow.plans import ingest as I
from tickflow.session import new_run_dir
from tickflow.streaming.ingest_cycle import INGEST_CYCLE_STREAM_SQL, ingest_cycle_stream
from tests.support import assert_same_rows

CASES = [
    (I.publish_ticks, I.PUBLISH_TICKS_SQL),
    (I.scheduled_ingest, I.SCHEDULED_INGEST_SQL),
    (I.feed_delivery_report, I.FEED_DELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def test_stream_equals_batch_ingest(spark, sf001):
    stream_rows = ingest_cycle_stream(spark, sf001)
    assert_same_rows(stream_rows, INGEST_CYCLE_STREAM_SQL, sf001)


def test_ingest_rerun_stores_same_rows(spark, sf0001):
    base = new_run_dir(spark, "ingest_rerun")
    first = sorted(map(repr, I.scheduled_ingest(spark, sf0001, base=base).collect()))
    lake = I.IngestStores.under(spark, base).lake
    filed = lake.table().count()
    second = sorted(map(repr, I.scheduled_ingest(spark, sf0001, base=base).collect()))
    assert first == second
    assert lake.table().count() == filed > 0


def test_feed_producer_publishes_every_feed_record(spark, sf001):
    out = I.feed_producer(spark, sf001)
    feed = I.N.normalize_markets_feed(I.tables.raw_payloads(spark, sf001))
    assert out.count() == feed.count()
    keyed = {(r.payload_id, r.entry): r.key for r in out.collect()}
    for r in feed.select("payload_id", "entry", "symbol").collect():
        assert keyed[(r.payload_id, r.entry)] == (r.symbol or None)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_feed_producer_matches_sql_twin(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(I.feed_producer(spark, root), I.FEED_PRODUCER_SQL, root)


def _land(spark, root, payloads):
    """Made-up detail payloads of one watched coin, as one more landed file: id, minute and price."""
    rows = [(i, "coins/aurumcoin", "coingecko", 200, f"2024-04-20 10:{minute:02}:00", json.dumps(
        {"id": "aurumcoin", "symbol": "aurm", "market_data": {"current_price": {"usd": price}}})) for i, minute, price in payloads]
    (spark.createDataFrame(rows, "payload_id long, endpoint string, source string, http_status int, fetched_at string, body string")
     .withColumn("fetched_at", F.to_timestamp("fetched_at")).coalesce(1).write.mode("append").parquet(f"{root}/raw_payloads.parquet"))


def test_smaller_payload_id_wins_across_batches(spark):
    root, base = new_run_dir(spark, "payloads"), new_run_dir(spark, "cycle")
    spark.createDataFrame([("default", "aurumcoin")], "list_name string, coin_ids string").write.parquet(f"{root}/watchlists.parquet")
    prices = lambda rows: sorted((r.payload_id, r.current_price_usd) for r in rows.collect())
    _land(spark, root, [(9, 1, 1.0), (3, 2, 2.0)])
    assert prices(ingest_cycle_stream(spark, root, base=base)) == [(3, 2.0), (9, 1.0)]
    _land(spark, root, [(5, 1, 5.0), (4, 2, 4.0), (6, 3, 6.0)])
    assert prices(ingest_cycle_stream(spark, root, base=base)) == [(3, 2.0), (5, 5.0), (6, 6.0)]
    stores = I.IngestStores.under(spark, base)
    assert prices(stores.store.read()) == [(3, 2.0), (5, 5.0), (6, 6.0)] and stores.lake.table().count() == 3
    runs = spark.read.parquet(stores.run_log).orderBy("run_id").collect()
    assert [(r.mongodb_records_processed, r.s3_records_uploaded, r.duplicate_records) for r in runs] == [(2, 2, 0), (3, 3, 1)]
    assert [r.pipeline_success_rate for r in runs] == [100, 100]


def test_new_ticks_are_looked_up_in_their_partitions_only(spark, capsys):
    root, base = new_run_dir(spark, "payloads"), new_run_dir(spark, "pruned")
    spark.createDataFrame([("default", "aurumcoin")], "list_name string, coin_ids string").write.parquet(f"{root}/watchlists.parquet")
    _land(spark, root, [(1, 1, 1.0)])
    I.scheduled_ingest(spark, root, base=base)
    lake = I.IngestStores.under(spark, base).lake
    rows = lake.table().where("hour = 10")
    I._new_to(lake, rows).explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert any("2024/4/20/10" in line for line in filters)


def test_refused_messages_are_counted_and_kept(spark):
    from tickflow.sources.topics import FileTopic
    rows = [("a", "{}"), (None, "{}"), ("b", None), ("c", "x" * 50), ("a", "{}")]
    messages = spark.createDataFrame(rows, "key string, value string").withColumn("topic", F.lit("t"))
    topic = FileTopic(new_run_dir(spark, "refusing"), compacted=True, max_bytes=20)
    report = topic.publish(messages)
    assert (report.sent, report.failed) == (2, 3) and spark.read.parquet(topic.path).count() == 2
    assert {r.error for r in spark.read.parquet(topic.refused).collect()} == {"no_key", "no_value", "too_large"}
    assert topic.publish(messages.where("key = 'a'")).failed == 0


def test_every_response_gets_a_metrics_message(spark, sf0001):
    path = new_run_dir(spark, "delivery")
    report = I.feed_delivery_report(spark, sf0001, topic_path=path)
    sent = spark.read.parquet(path).groupBy("topic").count().collect()
    assert {r.topic: r["count"] for r in sent} == {
        I.METRICS_TOPIC: report.count(), I.RAW_TOPIC: report.agg(F.sum("records_sent")).first()[0]}
