"""Streaming jobs of the consumer side: decode, route, alert, store, roll up.

Each job reads the topic log as a stream (the file-backed log under ``root``, or
any stream with the Kafka source's columns passed as ``source``, such as
``streaming.sources.kafka_topics``), runs with a checkpoint below a fresh
folder of the shared folder, and here processes everything available before
returning its output read back as a batch DataFrame. With ``trigger`` set to a
duration the same query runs continuously; restarted on the same checkpoint it
resumes where it stopped without losing or repeating records.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import messages as Msg
from tickflow.operators.latest import newest_per_key
from tickflow.plans.job import job
from tickflow.session import new_run_dir
from tickflow.sources import files
from tickflow.sources.keyed import KeyedTable
from tickflow.streaming import runner
from tickflow.streaming.sources import file_topics, in_small_batches, share_of

DECODED_COLUMNS = ["topic", "partition", "offset", "message_key", "kafka_timestamp", "valid",
                   "reason", "symbol"]
ENRICHED_COLUMNS = ["topic", "partition", "offset", "symbol", "current_price_usd",
                    "market_cap_usd", "total_volume_usd", "price_change_percentage_24h",
                    "volume_market_cap_ratio", "price_category", "market_cap_category",
                    "volatility_24h"]
ALERT_COLUMNS = ["topic", "partition", "offset", "symbol", "price_change_percentage_24h",
                 "message"]

# Consumers that share a subscription. A job restarted in its folder needs the same number.
CONSUMERS = 8


class StreamRun:
    """Folders of one streaming job run: checkpoint and outputs."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.spark = spark
        self.base = base or new_run_dir(spark, name)
        self.checkpoint = f"{self.base}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.base}/{name}"

    def read(self, name: str) -> DataFrame:
        columns = self.out(name) + runner.COLUMNS_SUFFIX
        if files.exists(self.spark, columns):
            return self.spark.read.schema(self.spark.read.parquet(columns).schema).parquet(self.out(name))
        return self.spark.read.parquet(self.out(name))


def _messages(spark: SparkSession, root: str, source: DataFrame | None) -> DataFrame:
    """The message stream: ``source`` when given (e.g. ``kafka_topics(...)``),
    else the file-backed topic log under ``root``."""
    return source if source is not None else file_topics(spark, root)


def _latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest micro-batch of a snapshot output."""
    newest = df.agg(F.max("batch_id").alias("b"))
    return df.join(newest, df["batch_id"] == newest["b"], "left_semi")


@job
def decode_messages(spark: SparkSession, root: str, base: str | None = None,
                    trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Decode every message's JSON value with its metadata; values that are not
    JSON objects also go to the rejected output with the reason."""
    run = StreamRun(spark, "decode_messages", base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = Msg.decode(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            runner.write_batch(decoded.select(*DECODED_COLUMNS, "kafka_metadata"),
                               run.out("decoded"), batch_id)
            rejected = decoded.where(~F.col("valid")).select(
                "topic", "partition", "offset", "message_key", "reason",
                F.col("_text").alias("value_text"))
            runner.write_batch(rejected, run.out("rejected"), batch_id)
        finally:
            decoded.unpersist()

    q = runner.for_each_batch(_messages(spark, root, source), handle, run.checkpoint, trigger)
    runner.settle(q, trigger)
    return run.read("decoded").select(DECODED_COLUMNS)


@job
def route_by_topic(spark: SparkSession, root: str, base: str | None = None,
                   trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Route decodable messages by topic and mark whether each succeeded."""
    run = StreamRun(spark, "route_by_topic", base)
    routed = Msg.route(Msg.decode(_messages(spark, root, source))).select(
        "topic", "partition", "offset", "route", "succeeded")
    q = runner.to_files(routed, run.out("routed"), run.checkpoint, trigger)
    runner.settle(q, trigger)
    return run.read("routed")


@job
def alert_stream(spark: SparkSession, root: str, base: str | None = None,
                 trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Price alerts of priced raw-topic records whose 24h change passes 10%."""
    run = StreamRun(spark, "alert_stream", base)
    decoded = Msg.decode(_messages(spark, root, source))
    alerts = Msg.record_alerts(Msg.priced_raw_records(decoded))
    q = runner.to_files(alerts.select(ALERT_COLUMNS), run.out("alerts"), run.checkpoint, trigger)
    runner.settle(q, trigger)
    return run.read("alerts")


def _stats_query(spark: SparkSession, root: str, run: StreamRun, trigger: str | None,
                 source: DataFrame | None = None):
    stats = Msg.consumer_stats(Msg.decode(_messages(spark, root, source)))
    writer = (stats.writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: runner.write_batch(df, run.out("stats"), bid)))
    return runner.start(writer, f"{run.checkpoint}-stats", trigger)


@job
def consumer_stats(spark: SparkSession, root: str, base: str | None = None,
                   trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Consumer health over the topic stream; counts live in the query's state
    and survive restarts through its checkpoint."""
    run = StreamRun(spark, "consumer_stats", base)
    q = _stats_query(spark, root, run, trigger, source)
    runner.settle(q, trigger)
    return Msg.stats_with_rate(_latest_batch(run.read("stats")))


def _deliver(run: StreamRun, stream: DataFrame, trigger: str | None) -> None:
    """Store a stream's messages with key and value as text (invalid bytes replaced)."""
    out = stream.select("topic", "partition", "offset",
                        Msg.utf8_text(F.col("key")).alias("key"),
                        Msg.utf8_text(F.col("value")).alias("value"), "timestamp")
    q = runner.to_files(out, run.out("messages"), run.checkpoint, trigger)
    runner.settle(q, trigger)


@job
def subscribe_messages(spark: SparkSession, root: str, starting: str = "earliest",
                       base: str | None = None, trigger: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Deliver every message of the raw and processed topics with key and value
    as text (invalid bytes replaced), at most 500 at a time. ``source`` may be a broker
    subscription (``kafka_topics`` with these topics, ``starting`` and the same limit).

    A batch of 500 takes far longer to start and commit than to read. The file-backed log is
    therefore read by a group of consumers side by side, each with its share of the messages,
    its own limit and its own checkpoint."""
    run = StreamRun(spark, "subscribe_messages", base)
    if source is not None:
        _deliver(run, source, trigger)
        return run.read("messages")
    log = file_topics(spark, root, [Msg.RAW_TOPIC, Msg.PROCESSED_TOPIC], starting=starting,
                      started=run.out("first-start"))
    group = [StreamRun(spark, "subscribe_messages", run.out(f"consumer-{i}")) for i in range(CONSUMERS)]

    def consume(i: int) -> None:
        _deliver(group[i], in_small_batches(share_of(log, i, CONSUMERS), group[i].base, trigger), trigger)

    with ThreadPoolExecutor(CONSUMERS) as pool:
        list(pool.map(consume, range(CONSUMERS)))
    return functools.reduce(DataFrame.union, [member.read("messages") for member in group])


@job
def stream_consumer(spark: SparkSession, root: str, base: str | None = None,
                    trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """The topic consumer: enrich priced raw records, pass processed records
    through, write alerts and rejects, and keep consumer statistics."""
    run = StreamRun(spark, "stream_consumer", base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = Msg.with_outcome(Msg.decode(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = Msg.enrich_records(Msg.priced_raw_records(decoded))
            runner.write_batch(records.select(*ENRICHED_COLUMNS, "kafka_metadata",
                                              "enrichment_timestamp"),
                               run.out("enriched"), batch_id)
            runner.write_batch(Msg.record_alerts(records).select(ALERT_COLUMNS),
                               run.out("alerts"), batch_id)
            passed = decoded.where(F.col("valid") & (F.col("topic") == Msg.PROCESSED_TOPIC))
            runner.write_batch(passed.select("topic", "partition", "offset", "kafka_metadata",
                                             F.col("_text").alias("value_text")),
                               run.out("processed"), batch_id)
            rejects = decoded.where(F.col("outcome") != "processed").select(
                "topic", "partition", "offset", "message_key",
                F.coalesce("reason", F.when(F.col("topic") == Msg.RAW_TOPIC, F.lit("missing_price"))
                           .otherwise(F.lit("unknown_topic"))).alias("reason"),
                F.col("_text").alias("value_text"))
            runner.write_batch(rejects, run.out("rejected"), batch_id)
        finally:
            decoded.unpersist()

    records_q = runner.for_each_batch(_messages(spark, root, source), handle, run.checkpoint,
                                      trigger)
    stats_q = _stats_query(spark, root, run, trigger, source)
    runner.settle(records_q, trigger)
    runner.settle(stats_q, trigger)
    return run.read("enriched").select(ENRICHED_COLUMNS)


def _first_by_arrival():
    return [F.col("kafka_ts").asc(), F.col("partition").asc(), F.col("offset").asc()]


def _tick_store(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.out("store"), "tick_stream_" + run.base.rsplit("-", 1)[-1],
                      ["symbol", "fetch_timestamp", "data_source"], "fetch_date",
                      "fetch_timestamp", prefer=_first_by_arrival)


def tick_store_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row on the tick store stream that runs in ``base``: records that ``succeeded``
    (``stored`` and ``duplicates``) and records ``rejected``, over all its starts."""
    run = StreamRun(spark, "tick_store_stream", base)
    store = _tick_store(run)
    totals = run.read("counts").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("succeeded", "rejected")])
    stored = store.stored().select(store.key).distinct().count() if store.exists() else 0
    return totals.select("succeeded", F.lit(stored).cast("long").alias("stored"),
                         (F.col("succeeded") - stored).alias("duplicates"), "rejected")


@job
def tick_store_stream(spark: SparkSession, root: str, base: str | None = None,
                      trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Insert raw-topic feed records into the tick store once per key; the first
    record of a key by (Kafka time, partition, offset) wins, later ones are
    duplicates. Unusable records go to the rejected output with a reason.

    Each micro-batch appends its records (first per key within the batch); the
    store's view keeps the first record per key over all batches, so a record
    that arrives in a later batch with an earlier Kafka time still wins.
    ``tick_store_counts`` tells how many records succeeded, duplicates included."""
    run = StreamRun(spark, "tick_store_stream", base)
    store = _tick_store(run)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = Msg.feed_ticks(Msg.decode(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            runner.write_batch(ticks.where(F.col("reject_reason").isNotNull()).select(
                "topic", "partition", "offset", "reject_reason", F.col("_text").alias("value_text")),
                run.out("rejected"), batch_id)
            good = ticks.where(F.col("reject_reason").isNull()).select(
                "symbol", "fetch_timestamp", "data_source", "current_price_usd", "topic",
                "partition", "offset", F.col("timestamp").alias("kafka_ts"))
            runner.write_batch(ticks.agg(
                F.count_if(F.col("reject_reason").isNull()).alias("succeeded"),
                F.count("reject_reason").alias("rejected")), run.out("counts"), batch_id)
            store.append(newest_per_key(good, store.key, _first_by_arrival()))
        finally:
            ticks.unpersist()

    q = runner.for_each_batch(_messages(spark, root, source), handle, run.checkpoint, trigger)
    runner.settle(q, trigger)
    if not store.table.exists():
        return spark.createDataFrame([], "symbol string, fetch_timestamp timestamp, "
                                         "data_source string, current_price_usd double, "
                                         "topic string, partition int, offset bigint")
    return store.read().select("symbol", "fetch_timestamp", "data_source", "current_price_usd",
                               "topic", "partition", "offset")


@job
def hourly_rollup_stream(spark: SparkSession, root: str, base: str | None = None,
                         trigger: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Keep the hourly rollup of raw-topic records current. The aggregation has
    no watermark, so a record counts however late it arrives; each micro-batch
    emits the updated hours, appended to the rollup table, whose view keeps each
    hour's newest values."""
    run = StreamRun(spark, "hourly_rollup_stream", base)
    rollup = KeyedTable(spark, run.out("rollup"), "rollup_stream_" + run.base.rsplit("-", 1)[-1],
                        ["symbol", "hour"], "rollup_date", "hour",
                        prefer=lambda: [F.col("batch_id").desc()])
    decoded = Msg.decode(_messages(spark, root, source))
    groups = Msg.hourly_rollup_records(Msg.rollup_records(decoded))
    # Update mode emits the current values of the hours a batch changed; the
    # newest batch's row of an hour is its current value.
    writer = (groups.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: rollup.append(df.withColumn("batch_id", F.lit(bid)))))
    q = runner.start(writer, run.checkpoint, trigger)
    runner.settle(q, trigger)
    if not rollup.table.exists():
        return spark.createDataFrame([], "symbol string, hour timestamp, avg_price double, "
                                         "min_price double, max_price double, "
                                         "data_points bigint, last_updated timestamp")
    return rollup.read().select("symbol", "hour", "avg_price", "min_price", "max_price",
                                "data_points", "last_updated")


# Decoded messages in SQL: value text, JSON-object test and reason.
DECODED_CTE = """
m AS (SELECT *, try(decode(value)) AS txt FROM topic_messages),
d AS (
  SELECT *,
         CASE WHEN txt IS NULL THEN false WHEN NOT json_valid(txt) THEN false
              ELSE json_type(txt) = 'OBJECT' END AS valid,
         CASE WHEN txt IS NULL THEN 'not_json' WHEN NOT json_valid(txt) THEN 'not_json'
              WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM m)
"""

# Truthiness of the record's price in SQL.
PRICE_TRUTHY = """CASE json_type(txt, '$.current_price_usd')
  WHEN 'BIGINT' THEN CAST(json_extract(txt, '$.current_price_usd') AS DOUBLE) <> 0
  WHEN 'UBIGINT' THEN CAST(json_extract(txt, '$.current_price_usd') AS DOUBLE) <> 0
  WHEN 'DOUBLE' THEN CAST(json_extract(txt, '$.current_price_usd') AS DOUBLE) <> 0
  WHEN 'VARCHAR' THEN length(json_extract_string(txt, '$.current_price_usd')) > 0
  WHEN 'BOOLEAN' THEN CAST(json_extract(txt, '$.current_price_usd') AS BOOLEAN)
  WHEN 'ARRAY' THEN json_array_length(txt, '$.current_price_usd') > 0
  WHEN 'OBJECT' THEN len(json_keys(txt, '$.current_price_usd')) > 0
  ELSE false END"""


def _num_sql(field: str) -> str:
    return (f"CASE WHEN json_type(txt, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(txt, '$.{field}') AS DOUBLE) END")


def _str_sql(field: str) -> str:
    return (f"CASE WHEN json_type(txt, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(txt, '$.{field}') END")


DECODE_MESSAGES_SQL = "WITH " + DECODED_CTE + f"""
SELECT topic, partition, "offset", try(decode(key)) AS message_key,
       timezone('UTC', "timestamp") AS kafka_timestamp, valid, reason,
       CASE WHEN valid THEN {_str_sql('symbol')} END AS symbol
FROM d
"""

ROUTE_BY_TOPIC_SQL = "WITH " + DECODED_CTE + f"""
SELECT topic, partition, "offset",
       CASE topic WHEN 'crypto-raw-data' THEN 'enrich' WHEN 'crypto-processed-data' THEN 'pass'
            ELSE 'unknown_topic' END AS route,
       CASE topic WHEN 'crypto-raw-data' THEN {PRICE_TRUTHY}
            WHEN 'crypto-processed-data' THEN true ELSE false END AS succeeded
FROM d WHERE valid
"""

PRICED_RAW_CTE = DECODED_CTE + f""",
priced AS (
  SELECT *, {_num_sql('current_price_usd')} AS current_price_usd,
         {_num_sql('market_cap_usd')} AS market_cap_usd,
         {_num_sql('total_volume_usd')} AS total_volume_usd,
         {_num_sql('price_change_percentage_24h')} AS price_change_percentage_24h
  FROM d WHERE valid AND topic = 'crypto-raw-data' AND {PRICE_TRUTHY})
"""

ALERT_STREAM_SQL = "WITH " + PRICED_RAW_CTE + """,
s AS (
  SELECT *, CASE WHEN json_type(txt, '$.symbol') IS NULL OR json_type(txt, '$.symbol') = 'NULL'
                 THEN 'UNKNOWN'
                 WHEN json_type(txt, '$.symbol') = 'VARCHAR' THEN json_extract_string(txt, '$.symbol')
                 ELSE CAST(json_extract(txt, '$.symbol') AS VARCHAR) END AS sym
  FROM priced WHERE abs(price_change_percentage_24h) > 10)
SELECT topic, partition, "offset", sym AS symbol, price_change_percentage_24h,
       'ALERT: ' || sym || ' has ' || printf('%.2f', price_change_percentage_24h)
         || '% price change in 24h' AS message
FROM s
"""

CONSUMER_STATS_SQL = "WITH " + DECODED_CTE + f""",
o AS (
  SELECT *, CASE WHEN NOT valid THEN 'invalid'
                 WHEN topic = 'crypto-raw-data' AND {PRICE_TRUTHY} THEN 'processed'
                 WHEN topic = 'crypto-processed-data' THEN 'processed'
                 ELSE 'failed' END AS outcome
  FROM d),
c AS (
  SELECT count(*) FILTER (WHERE outcome = 'processed') AS messages_processed,
         count(*) FILTER (WHERE outcome = 'failed') AS messages_failed,
         count(*) FILTER (WHERE outcome = 'invalid') AS messages_invalid,
         max("timestamp") FILTER (WHERE outcome = 'processed') AS last_message_time
  FROM o)
SELECT messages_processed, messages_failed, messages_invalid,
       CASE WHEN messages_processed + messages_failed > 0
            THEN messages_processed * 100.0 / (messages_processed + messages_failed)
            ELSE 0.0 END AS success_rate,
       timezone('UTC', last_message_time) AS last_message_time
FROM c
"""

SUBSCRIBE_MESSAGES_SQL = """
SELECT topic, partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value,
       timezone('UTC', "timestamp") AS "timestamp"
FROM topic_messages WHERE topic IN ('crypto-raw-data', 'crypto-processed-data')
"""

STREAM_CONSUMER_SQL = "WITH " + PRICED_RAW_CTE + """
SELECT topic, partition, "offset", CASE WHEN json_type(txt, '$.symbol') = 'VARCHAR'
       THEN json_extract_string(txt, '$.symbol') END AS symbol,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
       CASE WHEN current_price_usd IS NOT NULL AND market_cap_usd <> 0 AND total_volume_usd <> 0
            THEN total_volume_usd / market_cap_usd END AS volume_market_cap_ratio,
       CASE WHEN current_price_usd IS NULL THEN NULL
            WHEN current_price_usd < 0.01 THEN 'micro' WHEN current_price_usd < 1 THEN 'low'
            WHEN current_price_usd < 100 THEN 'medium' WHEN current_price_usd < 1000 THEN 'high'
            ELSE 'ultra_high' END AS price_category,
       CASE WHEN current_price_usd IS NULL OR market_cap_usd IS NULL OR market_cap_usd = 0
            THEN NULL
            WHEN market_cap_usd < 1e6 THEN 'nano' WHEN market_cap_usd < 1e8 THEN 'micro'
            WHEN market_cap_usd < 1e9 THEN 'small' WHEN market_cap_usd < 1e10 THEN 'medium'
            WHEN market_cap_usd < 1e11 THEN 'large' ELSE 'mega' END AS market_cap_category,
       CASE WHEN current_price_usd IS NULL OR price_change_percentage_24h IS NULL THEN NULL
            WHEN abs(price_change_percentage_24h) < 2 THEN 'low'
            WHEN abs(price_change_percentage_24h) < 5 THEN 'medium'
            WHEN abs(price_change_percentage_24h) < 10 THEN 'high'
            ELSE 'extreme' END AS volatility_24h
FROM priced
"""

_ISO = "'^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?$'"
_ZONED = "'(Z|[+-]\\d{2}:\\d{2})$'"


def _iso_sql(text: str) -> str:
    return (f"CASE WHEN NOT regexp_full_match({text}, {_ISO}) THEN NULL "
            f"WHEN regexp_matches({text}, {_ZONED}) "
            f"THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) "
            f"ELSE try_cast(replace({text}, 'T', ' ') AS TIMESTAMP) END")


TICK_STORE_STREAM_SQL = "WITH " + DECODED_CTE + f""",
f AS (
  SELECT topic, partition, "offset", "timestamp" AS kafka_ts,
         {_str_sql('symbol')} AS symbol, {_num_sql('current_price_usd')} AS current_price_usd,
         {_str_sql('data_source')} AS data_source,
         CASE WHEN coalesce(json_type(txt, '$.fetch_timestamp'), 'NULL') <> 'NULL'
              THEN {_iso_sql(_str_sql('fetch_timestamp'))}
              ELSE {_iso_sql(_str_sql('producer_timestamp'))} END AS fetch_timestamp
  FROM d WHERE valid AND topic = 'crypto-raw-data'),
g AS (
  SELECT * FROM f
  WHERE coalesce(symbol, '') <> '' AND coalesce(current_price_usd, 0) <> 0
    AND fetch_timestamp IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source
                               ORDER BY kafka_ts, partition, "offset") AS rn
  FROM g)
SELECT symbol, fetch_timestamp, data_source, current_price_usd, topic, partition, "offset"
FROM r WHERE rn = 1
"""

HOURLY_ROLLUP_STREAM_SQL = "WITH " + DECODED_CTE + f""",
f AS (
  SELECT {_str_sql('symbol')} AS symbol, {_num_sql('current_price_usd')} AS current_price_usd,
         {_iso_sql(_str_sql('producer_timestamp'))} AS producer_ts
  FROM d WHERE valid AND topic = 'crypto-raw-data')
SELECT symbol, date_trunc('hour', producer_ts) AS hour, avg(current_price_usd) AS avg_price,
       min(current_price_usd) AS min_price, max(current_price_usd) AS max_price,
       count(*) AS data_points, max(producer_ts) AS last_updated
FROM f WHERE symbol IS NOT NULL AND producer_ts IS NOT NULL
GROUP BY 1, 2
"""
