"""The ingest side: publishing ticks, the feed producer and the scheduled run.

One ingest run takes landed coin-detail payloads, flattens them, keeps the
watched coins, publishes them as JSON to the raw topic, quarantines ticks that
break the store rules, appends the rest to the tick store (whose view keeps the
smallest payload id per key), appends them to the hour-partitioned lake under their batch
time, appends a run record and then applies retention to the store. The same
``ingest_run`` serves the batch job and every micro-batch of the continuous job.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import normalize as N
from tickflow.operators.enrich import stamp_publish_lineage, stamp_realtime_lineage
from tickflow.operators.latest import newest_per_key
from tickflow.operators.messages import METRICS_TOPIC, RAW_TOPIC
from tickflow.operators.retention import expire_rows
from tickflow.operators.runs import run_metrics
from tickflow.operators.validate import validate_ticks
from tickflow.operators.watchlist import on_watchlist, watchlist_ids
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.plans.payloads import NORMALIZE_MARKETS_FEED_SQL, EmptyWatchlistSelection
from tickflow.session import new_run_dir
from tickflow.sources import files, logs, tables
from tickflow.sources.keyed import KeyedTable
from tickflow.sources.lake import LakeTable, lake_rows
from tickflow.sources.topics import FileTopic, symbol_key, to_messages
from tickflow.sources.tick_store import STORE_KEY

log = logging.getLogger(__name__)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def decoded_values(topic_path: str, spark: SparkSession, schema: str) -> DataFrame:
    """Messages of a file-backed topic with their JSON values decoded."""
    msgs = spark.read.parquet(topic_path)
    return msgs.select(
        "topic", F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), schema,
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}).alias("v"))


@job
def publish_ticks(spark: SparkSession, root: str, topic_path: str | None = None,
                  sink=None) -> DataFrame:
    """Publish detail-fetch ticks as JSON messages keyed by symbol to the raw
    topic, stamped with the publishing stage's lineage; returns the published
    messages by their decoded fields. ``sink`` may be a ``KafkaTopic``; the
    messages are then also written to the file-backed log at ``topic_path``
    that the result is read from."""
    topic_path = topic_path or new_run_dir(spark, "topic")
    ticks = tables.ticks(spark, root).where(F.col("data_source") == "coingecko")
    stamped = stamp_publish_lineage(ticks, _now())
    messages = to_messages(stamped, symbol_key(F.col("symbol")), RAW_TOPIC)
    if sink is not None:
        sent = sink.publish(messages)
        log.info("published %d ticks to the sink, %d failed", sent.sent, sent.failed)
    report = FileTopic(topic_path).publish(messages)
    log.info("published %d ticks, %d were refused", report.sent, report.failed)
    schema = ("symbol string, fetch_timestamp timestamp, current_price_usd double, "
              "pipeline_source string, pipeline_version string")
    return decoded_values(topic_path, spark, schema).select(
        "topic", "key", "v.symbol", "v.fetch_timestamp", "v.current_price_usd",
        "v.pipeline_source", "v.pipeline_version")


PUBLISH_TICKS_SQL = """
SELECT 'crypto-raw-data' AS topic, CASE WHEN coalesce(symbol, '') <> '' THEN symbol END AS key,
       symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, current_price_usd,
       'airflow_dag' AS pipeline_source, '1.0' AS pipeline_version
FROM coin_ticks WHERE data_source = 'coingecko'
"""


def producer_metrics_message(spark: SparkSession, producer_id: str, iteration: int, fetched: int,
                             sent: int, failed: int, seconds: float) -> DataFrame:
    """The producer's per-iteration metrics record (one row)."""
    rate = sent / fetched * 100.0 if fetched else 0.0
    row = (iteration, fetched, sent, failed, seconds, rate, producer_id, RAW_TOPIC, _now())
    return spark.createDataFrame(
        [row], "iteration bigint, records_fetched bigint, records_sent bigint, "
               "records_failed bigint, fetch_time_seconds double, success_rate double, "
               "producer_id string, topic string, timestamp timestamp")


@job
def feed_producer(spark: SparkSession, root: str, topic_path: str | None = None,
                  producer_id: str = "feed-producer") -> DataFrame:
    """Turn bulk market responses into feed records, publish each keyed by symbol
    to the raw topic and send the iteration's metrics keyed ``producer_metrics``."""
    topic_path = topic_path or new_run_dir(spark, "topic")
    started = _now()
    records = N.normalize_markets_feed(tables.raw_payloads(spark, root))
    topic = FileTopic(topic_path)
    report = topic.publish(to_messages(records, symbol_key(F.col("symbol")), RAW_TOPIC))
    seconds = (_now() - started).total_seconds()
    fetched = report.sent + report.failed
    metrics = producer_metrics_message(spark, producer_id, 1, fetched, report.sent, report.failed,
                                       seconds)
    topic.publish(to_messages(metrics, F.lit("producer_metrics"), METRICS_TOPIC))
    schema = ("payload_id bigint, entry int, symbol string, current_price_usd double, "
              "price_change_percentage_24h double, producer_timestamp timestamp")
    return decoded_values(topic_path, spark, schema).where(F.col("topic") == RAW_TOPIC).select(
        "v.payload_id", "v.entry", "topic", "key", "v.symbol", "v.current_price_usd",
        "v.price_change_percentage_24h", "v.producer_timestamp")


FEED_PRODUCER_SQL = f"""
WITH f AS ({NORMALIZE_MARKETS_FEED_SQL})
SELECT payload_id, entry, 'crypto-raw-data' AS topic,
       CASE WHEN coalesce(symbol, '') <> '' THEN symbol END AS key, symbol, current_price_usd,
       price_change_percentage_24h, producer_timestamp
FROM f
"""


@job
def feed_delivery_report(spark: SparkSession, root: str, topic_path: str | None = None,
                         producer_id: str = "feed-producer") -> DataFrame:
    """Publish the feed records of every bulk market response to a compacted topic, and report for
    each response how many it accepted and how many it refused.

    Refused records stay with their reason beside the topic. Each response also gets a metrics message.
    """
    topic = FileTopic(topic_path or new_run_dir(spark, "topic"), compacted=True)
    records = N.normalize_markets_feed(tables.raw_payloads(spark, root))
    messages = to_messages(records, symbol_key(F.col("symbol")), RAW_TOPIC, keep=("payload_id",))
    report = topic.publish(messages)
    fetched = messages.groupBy("payload_id").agg(F.count("*").alias("records_fetched"))
    if report.failed:
        refused = spark.read.parquet(topic.refused).groupBy(F.col("payload_id").alias("_id")).agg(F.count("*").alias("refused"))
        fetched = fetched.join(refused, F.col("payload_id") == F.col("_id"), "left").drop("_id")
    else:
        fetched = fetched.withColumn("refused", F.lit(0))
    failed = F.coalesce("refused", F.lit(0)).cast("bigint")
    counts = fetched.select("payload_id", "records_fetched", (F.col("records_fetched") - failed).alias("records_sent"),
                            failed.alias("records_failed"))
    counts = counts.withColumn("success_rate", F.col("records_sent") / F.col("records_fetched") * 100)
    metrics = counts.withColumns({"producer_id": F.lit(producer_id), "topic": F.lit(RAW_TOPIC), "timestamp": F.lit(_now())})
    topic.publish(to_messages(metrics, F.lit("producer_metrics"), METRICS_TOPIC))
    return counts


FEED_DELIVERY_REPORT_SQL = f"""
WITH f AS ({NORMALIZE_MARKETS_FEED_SQL})
SELECT payload_id, count(*) AS records_fetched, count(*) FILTER (coalesce(symbol, '') <> '') AS records_sent,
       count(*) FILTER (coalesce(symbol, '') = '') AS records_failed,
       count(*) FILTER (coalesce(symbol, '') <> '') / count(*) * 100 AS success_rate
FROM f GROUP BY payload_id
"""


@dataclass
class IngestStores:
    """Where an ingest run writes: topic, tick store, lake, logs."""
    topic: FileTopic
    store: KeyedTable
    lake: LakeTable
    run_log: str
    quarantine: str
    ledger: str

    @classmethod
    def under(cls, spark: SparkSession, base: str) -> "IngestStores":
        tag = base.rstrip("/").rsplit("-", 1)[-1]
        return cls(
            topic=FileTopic(f"{base}/topic"),
            store=KeyedTable(spark, f"{base}/tick_store", f"ingest_store_{tag}", STORE_KEY,
                             "fetch_date", "fetch_timestamp",
                             prefer=lambda: [F.col("payload_id").asc()]),
            lake=LakeTable(spark, f"{base}/lake", f"ingest_lake_{tag}"),
            run_log=f"{base}/run_log",
            quarantine=f"{base}/quarantine",
            ledger=f"{base}/stored")


def _run_record(spark, run_id: int, at: dt.datetime, sent: int, processed: int, uploaded: int,
                status: str, duplicates: int = 0) -> DataFrame:
    row = (run_id, 1, at, sent, processed, uploaded, status)
    runs = spark.createDataFrame(
        [row], "run_id bigint, try_number int, pipeline_run_timestamp timestamp, "
               "kafka_messages_sent bigint, mongodb_records_processed bigint, "
               "s3_records_uploaded bigint, s3_upload_status string")
    return run_metrics(runs).withColumn("duplicate_records", F.lit(duplicates).cast("bigint"))


def _write_run_part(df: DataFrame, path: str, run_id: int) -> None:
    """Write a run's rows as the ``run_id=<id>`` folder, replacing only it, so a
    replayed run leaves one copy."""
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def _new_to(table: LakeTable, rows: DataFrame, smaller: str | None = None) -> DataFrame:
    """Rows whose key their partition of ``table`` doesn't hold yet, so that a run repeated after a
    failure, or run again, stores nothing twice. Only partitions of ``rows`` are read.

    With ``smaller``, rows also count as new if they are below the stored ones in this column.
    """
    if not table.exists():
        return rows
    same = [*STORE_KEY, *table.partitions]
    stored = table.within([tuple(r) for r in rows.select(*table.partitions).distinct().collect()])
    stored = stored.select(*[F.col(c).alias(f"_{c}") for c in [*same, *([smaller] if smaller else [])]])
    held = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    if smaller:
        held.append(F.col(f"_{smaller}") <= F.col(smaller))
    return rows.join(stored, held, "left_anti")


def _already_done(spark: SparkSession, run_log: str, run_id: int) -> bool:
    if not files.exists(spark, run_log):
        return False
    log = spark.read.parquet(run_log)
    return not log.where((F.col("run_id") == run_id)
                         & (F.col("s3_upload_status") == "success")).isEmpty()


def ingest_run(spark: SparkSession, payloads: DataFrame, watched_ids: DataFrame,
               stores: IngestStores, run_id: int, as_of: dt.datetime | None = None) -> int:
    """One ingest run over ``payloads``; returns the number of stored ticks.

    Raises ``EmptyWatchlistSelection`` (after recording a failed run) when no
    watched tick remains. A run id whose successful record exists is skipped, so
    a micro-batch replayed after a restart is not ingested twice.
    """
    if _already_done(spark, stores.run_log, run_id):
        return 0
    started = _now()
    watched = on_watchlist(N.normalize_coin_detail(payloads), watched_ids) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if watched.isEmpty():
            _write_run_part(_run_record(spark, run_id, started, 0, 0, 0, "failed").drop("run_id"),
                            stores.run_log, run_id)
            raise EmptyWatchlistSelection("no flattened tick of a watched coin in this run")
        sent = stores.topic.publish(to_messages(stamp_publish_lineage(watched, started),
                                                symbol_key(F.col("symbol")), RAW_TOPIC)).sent
        checked = validate_ticks(watched)
        rejected = checked.where(~F.col("valid"))
        if not rejected.isEmpty():
            logs.append_log(rejected, stores.quarantine)
        # The tick store keeps caps and volumes as whole dollars (bigint).
        valid = checked.where(F.col("valid")).drop("failed_rules", "valid").withColumns({
            c: F.round(c).try_cast("bigint") for c in ["market_cap_usd", "total_volume_usd"]})
        dated = stamp_realtime_lineage(valid, started).withColumn(stores.store.date_column, F.to_date("fetch_timestamp"))
        # Of equal keys the smallest payload id counts, whichever run brings it: it joins the stored rows.
        fresh = _new_to(stores.store.table, dated, smaller="payload_id").drop(stores.store.date_column) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        inserted = fresh.select(*STORE_KEY).distinct().count()
        stores.store.append(fresh)
        fresh.unpersist()
        keys = valid.select(*STORE_KEY).distinct()
        days = sorted(r[0] for r in valid.select(F.to_date("fetch_timestamp")).distinct().collect())
        _write_run_part(stores.store.view_of(keys, days), stores.ledger, run_id)
        # The lake keeps a key's first arrival.
        filed = lake_rows(valid.withColumn("batch_timestamp", F.col("fetch_timestamp")))
        stores.lake.append(_new_to(stores.lake, filed), sort_by=["symbol", "fetch_timestamp"], allow_empty=True)
        # A tick that is there already is a success, in the store as in the lake.
        n_valid = valid.count()
        _write_run_part(_run_record(spark, run_id, started, sent, n_valid, n_valid, "success", n_valid - inserted)
                        .drop("run_id"), stores.run_log, run_id)
        cutoff = (as_of or params.as_of(spark)) - dt.timedelta(days=params.TICK_RETENTION_DAYS)
        if stores.store.exists():
            expire_rows(stores.store.table, "fetch_timestamp", cutoff, partitioned_by_day=True, count_kept=False)
        return n_valid
    finally:
        watched.unpersist()


STORED_COLUMNS = ["payload_id", "id", "symbol", "data_source", "fetch_timestamp",
                  "current_price_usd", "market_cap_usd", "price_change_percentage_24h"]


def stored_ticks(spark: SparkSession, stores: IngestStores) -> DataFrame:
    """Ticks the runs stored, one per key (the smallest payload id), filed by
    batch time; read from the runs' ledger, so later retention does not hide them."""
    ledger = spark.read.parquet(stores.ledger)
    winners = newest_per_key(ledger, STORE_KEY, [F.col("payload_id").asc()])
    ft = F.col("fetch_timestamp")
    return winners.select(*STORED_COLUMNS, F.year(ft).alias("year"), F.month(ft).alias("month"),
                          F.dayofmonth(ft).alias("day"), F.hour(ft).alias("hour"))


@job
def scheduled_ingest(spark: SparkSession, root: str, base: str | None = None,
                     list_name: str | None = None) -> DataFrame:
    """The five-minute ingest run over all landed payloads, for the coins of the
    ingest watchlist; returns the ticks it stored."""
    stores = IngestStores.under(spark, base or new_run_dir(spark, "ingest"))
    ids = watchlist_ids(tables.watchlists(spark, root), list_name or params.INGEST_WATCHLIST)
    ingest_run(spark, tables.raw_payloads(spark, root), ids, stores,
               run_id=int(uuid.uuid4().int % (1 << 62)))
    return stored_ticks(spark, stores)


SCHEDULED_INGEST_SQL = """
WITH ids AS (
  SELECT DISTINCT trim(item, ' ') AS id
  FROM (SELECT unnest(string_split(coin_ids, ',')) AS item FROM watchlists
        WHERE list_name = 'default') AS s
  WHERE trim(item, ' ') <> ''),
p AS (
  SELECT * FROM raw_payloads
  WHERE starts_with(endpoint, 'coins/') AND endpoint <> 'coins/markets' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
t AS (
  SELECT payload_id,
         CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END
           AS id,
         CASE WHEN json_type(body, '$.symbol') IS NULL OR json_type(body, '$.symbol') = 'NULL'
              THEN '' WHEN json_type(body, '$.symbol') = 'VARCHAR'
              THEN upper(json_extract_string(body, '$.symbol')) END AS symbol,
         'coingecko' AS data_source, fetched_at AS fetch_timestamp,
         CASE WHEN json_type(body, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) END
           AS current_price_usd,
         CASE WHEN json_type(body, '$.market_data.market_cap.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.market_cap.usd') AS DOUBLE) END
           AS market_cap_usd,
         CASE WHEN json_type(body, '$.market_data.total_volume.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.total_volume.usd') AS DOUBLE) END
           AS total_volume_usd,
         CASE WHEN json_type(body, '$.market_data.price_change_percentage_24h')
                   IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.price_change_percentage_24h') AS DOUBLE)
              END AS price_change_percentage_24h,
         CASE WHEN json_type(body, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(body, '$.market_cap_rank') AS INTEGER)
              WHEN json_type(body, '$.market_cap_rank') = 'DOUBLE'
                   AND CAST(json_extract(body, '$.market_cap_rank') AS DOUBLE)
                       = floor(CAST(json_extract(body, '$.market_cap_rank') AS DOUBLE))
              THEN TRY_CAST(CAST(json_extract(body, '$.market_cap_rank') AS DOUBLE) AS INTEGER)
              END AS market_cap_rank
  FROM p),
v AS (
  SELECT * FROM t
  WHERE id IN (SELECT id FROM ids) AND symbol IS NOT NULL AND symbol <> ''
    AND coalesce(current_price_usd >= 0, true) AND coalesce(market_cap_usd >= 0, true)
    AND coalesce(total_volume_usd >= 0, true) AND coalesce(market_cap_rank >= 1, true)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source
                               ORDER BY payload_id) AS rn
  FROM v)
SELECT payload_id, id, symbol, data_source, timezone('UTC', fetch_timestamp) AS fetch_timestamp,
       current_price_usd, TRY_CAST(round(market_cap_usd) AS BIGINT) AS market_cap_usd,
       price_change_percentage_24h,
       CAST(year(timezone('UTC', fetch_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', fetch_timestamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', fetch_timestamp)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', fetch_timestamp)) AS INTEGER) AS hour
FROM r WHERE rn = 1
"""
