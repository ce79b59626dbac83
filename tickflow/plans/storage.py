"""Storage jobs: the lake, the tick store, the market store, exports and retention.

Jobs that need a lake or store build it below a fresh folder of the shared
folder (``spark.checkpoint.dir``) from the stored tables, using the same writers
the scheduled ingest uses, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timeparse import parse_iso_timestamp, utc_instant
from tickflow.operators import normalize as N
from tickflow.operators import retention as R
from tickflow.operators import storage_stats as S
from tickflow.operators.validate import market_is_valid, validate_market
from tickflow.plans import params, prices, summaries
from tickflow.plans.job import job
from tickflow.plans.payloads import (
    NORMALIZE_COIN_DETAIL_SQL,
    NORMALIZE_GLOBAL_SQL,
    NORMALIZE_MARKETS_SQL,
)
from tickflow.plans.quality import iso_timestamp_sql
from tickflow.session import new_run_dir
from tickflow.sources import logs, tables
from tickflow.sources.lake import (
    LAKE_PARTITIONS,
    EmptyBatchError,
    LakeTable,
    lake_rows,
    with_hour_partition,
)
from tickflow.sources.tick_store import TickStore

log = logging.getLogger(__name__)

LAKE_COLUMNS = ["symbol", "fetch_timestamp", "data_source", "current_price_usd",
                "batch_timestamp", "last_updated_ts", "data_type", "pipeline_stage",
                "partition_date", "partition_hour", "year", "month", "day", "hour"]


def _table_name(path: str, prefix: str) -> str:
    return f"{prefix}_{os.path.basename(path.rstrip('/')).replace('-', '_')}"


def ingest_lake(spark: SparkSession, root: str) -> LakeTable:
    """Append every landed tick with a batch time to a fresh lake folder."""
    path = new_run_dir(spark, "lake")
    table = LakeTable(spark, path, _table_name(path, "crypto_ticks"))
    table.append(lake_rows(tables.ticks(spark, root)), sort_by=["symbol", "fetch_timestamp"])
    return table


@job
def lake_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append landed ticks to the hour-partitioned lake under their batch time,
    declaring the table and registering the written partitions; returns the
    lake table read back."""
    return ingest_lake(spark, root).table().select(LAKE_COLUMNS)


LAKE_INGEST_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, timezone('UTC', batch_timestamp) AS batch_timestamp,
       CASE WHEN NOT regexp_full_match(last_updated,
              '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?$')
            THEN NULL
            WHEN regexp_matches(last_updated, '(Z|[+-]\\d{2}:\\d{2})$')
            THEN timezone('UTC', try_cast(last_updated AS TIMESTAMPTZ))
            ELSE try_cast(replace(last_updated, 'T', ' ') AS TIMESTAMP) END AS last_updated_ts,
       'batch' AS data_type, 's3_storage' AS pipeline_stage,
       strftime(timezone('UTC', batch_timestamp), '%Y-%m-%d') AS partition_date,
       strftime(timezone('UTC', batch_timestamp), '%H') AS partition_hour,
       CAST(year(timezone('UTC', batch_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', batch_timestamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', batch_timestamp)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', batch_timestamp)) AS INTEGER) AS hour
FROM coin_ticks WHERE batch_timestamp IS NOT NULL
"""


def hour_filter(moment: dt.datetime):
    """Partition predicate of one lake hour; Spark prunes to that folder."""
    return ((F.col("year") == moment.year) & (F.col("month") == moment.month)
            & (F.col("day") == moment.day) & (F.col("hour") == moment.hour))


@job
def scan_lake_partition(spark: SparkSession, root: str, hour: dt.datetime | None = None) -> DataFrame:
    """Read back one hour partition of the lake whole (only that folder is read)."""
    hour = hour or params.SAMPLE_HOUR
    lake = ingest_lake(spark, root).table()
    return lake.where(hour_filter(hour)).select(
        "symbol", "fetch_timestamp", "data_source", "current_price_usd", "batch_timestamp",
        "sparkline_7d")


SCAN_LAKE_PARTITION_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, timezone('UTC', batch_timestamp) AS batch_timestamp, sparkline_7d
FROM coin_ticks
WHERE batch_timestamp >= TIMESTAMPTZ '2024-04-30 12:00:00+00'
  AND batch_timestamp < TIMESTAMPTZ '2024-04-30 13:00:00+00'
"""

# JSON text form of timestamps in exports: ISO-8601 in UTC with microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(batch: DataFrame, path: str) -> None:
    """Write ``batch`` as JSON Lines (one object per row, so the export splits),
    nulls kept, timestamps as UTC ISO text, Unicode as is. Refuses an empty batch."""
    if batch.isEmpty():
        raise EmptyBatchError("refusing to export an empty batch")
    (batch.write.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false").json(path))


def read_json_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


@job
def export_json_batch(spark: SparkSession, root: str, hour: dt.datetime | None = None) -> DataFrame:
    """Export one fetch hour's ticks as JSON records and read the export back."""
    hour = hour or params.SAMPLE_HOUR
    t = tables.ticks(spark, root)
    ft = F.col("fetch_timestamp")
    batch = t.where((ft >= utc_instant(hour)) & (ft < utc_instant(hour + dt.timedelta(hours=1))))
    path = new_run_dir(spark, "export_json")
    export_json(batch, path)
    return read_json_export(spark, path, t.schema).select(
        "symbol", "fetch_timestamp", "data_source", "current_price_usd", "market_cap_usd", "name",
        "sparkline_7d")


EXPORT_JSON_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, market_cap_usd, name, sparkline_7d
FROM coin_ticks
WHERE fetch_timestamp >= TIMESTAMPTZ '2024-04-30 12:00:00+00'
  AND fetch_timestamp < TIMESTAMPTZ '2024-04-30 13:00:00+00'
"""


def promote(raw: DataFrame, path: str, at: dt.datetime,
            partitions: list[str] | None = None) -> None:
    """Copy raw-zone rows to the processed zone at ``path``: each row records the
    file it came from, the copy time (one value per run) and the processed stage."""
    parts = partitions or LAKE_PARTITIONS
    out = raw.withColumns({
        "source_key": F.col("_metadata.file_path"),
        "processing_timestamp": utc_instant(at),
        "pipeline_stage": F.lit("processed"),
    })
    out.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path)


@job
def promote_raw(spark: SparkSession, root: str) -> DataFrame:
    """Copy the raw-zone lake written from the landed ticks to the processed zone."""
    lake = ingest_lake(spark, root)
    target = new_run_dir(spark, "processed")
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    promote(spark.read.parquet(lake.path), target, at)
    return spark.read.parquet(target).select(
        "symbol", "fetch_timestamp", "data_source", "current_price_usd", "pipeline_stage",
        "source_key", "processing_timestamp")


@job
def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every data file under the lake root (all subfolders, no cap) with size,
    modification time and row count."""
    lake = ingest_lake(spark, root)
    files = S.list_files(spark, lake.path)
    rows = S.parquet_file_rows(spark, lake.path)
    return (files.join(rows, "path", "left")
            .select("path", "size_bytes", "modified",
                    F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))


# The analytics views and the jobs whose answers they give.
VIEWS = {
    "latest_prices": prices.latest_prices,
    "daily_price_summary": summaries.daily_price_summary,
    "market_cap_distribution": summaries.market_cap_distribution,
    "top_movers": prices.top_movers,
    "top_movers_for_day": prices.top_movers_for_day,
}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the analytics jobs over the stored ticks as temporary views."""
    for name, view in VIEWS.items():
        view(spark, root).createOrReplaceTempView(name)
    return list(VIEWS)


def setup_catalog(spark: SparkSession, path: str, name: str, schema) -> LakeTable:
    """Declare the lake database and external table if absent, add columns of
    ``schema`` that it lacks and register the partitions found in the lake folder
    (idempotent). Partitions that were dropped before stay out, though their files are there."""
    table = LakeTable(spark, path, name)
    table.declare(schema)
    table.add_new_columns(schema)
    table.recover()
    return table


@job
def lake_catalog_setup(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake files, then set up the catalog twice (the second run adds
    nothing) and expose the analytics views; returns the registered partitions
    with their row counts."""
    path = new_run_dir(spark, "lake")
    rows = lake_rows(tables.ticks(spark, root))
    rows.hint("rebalance", *LAKE_PARTITIONS) \
        .sortWithinPartitions(*LAKE_PARTITIONS, "symbol", "fetch_timestamp") \
        .write.partitionBy(*LAKE_PARTITIONS).parquet(path)
    name = _table_name(path, "crypto_ticks")
    setup_catalog(spark, path, name, rows.schema)
    table = setup_catalog(spark, path, name, rows.schema)
    register_views(spark, root)
    counts = table.table().groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))
    return table.registered().join(counts, LAKE_PARTITIONS, "left").select(
        *LAKE_PARTITIONS, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


LAKE_CATALOG_SETUP_SQL = """
SELECT CAST(year(timezone('UTC', batch_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', batch_timestamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', batch_timestamp)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', batch_timestamp)) AS INTEGER) AS hour,
       count(*) AS row_count
FROM coin_ticks WHERE batch_timestamp IS NOT NULL GROUP BY 1, 2, 3, 4
"""


@job
def tick_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Insert all landed ticks into an empty tick store, once per key; rejects go
    to the store's quarantine folder. Returns the store."""
    path = new_run_dir(spark, "tick_store")
    store = TickStore(spark, f"{path}/ticks", _table_name(path, "tick_store"))
    store.upsert(tables.ticks(spark, root), quarantine_path=f"{path}/quarantine")
    return store.read().select(
        "symbol", "fetch_timestamp", "data_source", "id", "current_price_usd", "market_cap_usd",
        "total_volume_usd", "price_change_percentage_24h", "batch_timestamp")


TICK_STORE_UPSERT_SQL = """
WITH valid AS (
  SELECT * FROM coin_ticks
  WHERE symbol IS NOT NULL AND symbol <> '' AND fetch_timestamp IS NOT NULL
    AND coalesce(current_price_usd >= 0, true) AND coalesce(market_cap_usd >= 0, true)
    AND coalesce(total_volume_usd >= 0, true) AND coalesce(market_cap_rank >= 1, true)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, fetch_timestamp, data_source
    ORDER BY batch_timestamp ASC NULLS LAST, current_price_usd ASC NULLS LAST,
             id ASC NULLS LAST, market_cap_usd ASC NULLS LAST, total_volume_usd ASC NULLS LAST,
             price_change_percentage_24h ASC NULLS LAST) AS rn
  FROM valid)
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source, id,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
       timezone('UTC', batch_timestamp) AS batch_timestamp
FROM ranked WHERE rn = 1
"""


def backfill_rows(payloads: DataFrame) -> DataFrame:
    """Ticks of every landed detail and bulk market payload, filed by fetch hour."""
    detail = N.normalize_coin_detail(payloads).withColumn("entry", F.lit(0))
    markets = N.normalize_markets(payloads)
    ticks = detail.unionByName(markets, allowMissingColumns=True)
    ticks = ticks.withColumn("last_updated_ts", parse_iso_timestamp(F.col("last_updated")))
    return with_hour_partition(ticks, "fetch_timestamp")


@job
def backfill_lake(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rebuild the lake's tick history from all landed detail and market payloads.

    The rebuilt hours are written as a new version folder and exactly those
    partitions are pointed at it (registered when new); other hours and the
    previous files are left as they are.
    """
    path = path or new_run_dir(spark, "backfill")
    rows = backfill_rows(tables.raw_payloads(spark, root))
    table = LakeTable(spark, path, _table_name(path, "crypto_ticks_backfill"))
    if rows.isEmpty():
        raise EmptyBatchError("no landed detail or market payload to backfill from")
    if not table.exists():
        table.declare(rows.schema)
    table.attach(table.write_version(rows, sort_by=["symbol", "fetch_timestamp"]))
    return table.table().select(
        "payload_id", F.col("entry").cast("int").alias("entry"), "id", "symbol", "data_source",
        "fetch_timestamp", "current_price_usd", "last_updated_ts", "year", "month", "day", "hour")


BACKFILL_LAKE_SQL = f"""
WITH detail AS ({NORMALIZE_COIN_DETAIL_SQL}),
markets AS ({NORMALIZE_MARKETS_SQL}),
t AS (
  SELECT payload_id, 0 AS entry, id, symbol, data_source, fetch_timestamp, current_price_usd,
         last_updated FROM detail
  UNION ALL
  SELECT payload_id, entry, id, symbol, data_source, fetch_timestamp, current_price_usd,
         last_updated FROM markets)
SELECT payload_id, CAST(entry AS INTEGER) AS entry, id, symbol, data_source, fetch_timestamp,
       current_price_usd, {iso_timestamp_sql('last_updated')} AS last_updated_ts,
       CAST(year(fetch_timestamp) AS INTEGER) AS year,
       CAST(month(fetch_timestamp) AS INTEGER) AS month,
       CAST(day(fetch_timestamp) AS INTEGER) AS day,
       CAST(hour(fetch_timestamp) AS INTEGER) AS hour
FROM t
"""


@job
def market_overview_ingest(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Flatten global-market responses, quarantine invalid snapshots and append the
    valid ones to the market store (no deduplication, each with ``inserted_at``)."""
    path = store_path or new_run_dir(spark, "market_store")
    snapshots = N.normalize_global(tables.raw_payloads(spark, root))
    checked = validate_market(snapshots)
    invalid = checked.where(~F.col("valid"))
    if not invalid.isEmpty():
        logs.append_log(invalid, f"{path}/quarantine")
    batch = logs.append_log(checked.where(market_is_valid()).drop("failed_rules", "valid"),
                            f"{path}/snapshots")
    return logs.read_log(spark, f"{path}/snapshots", batch).select(
        "payload_id", "total_market_cap_usd", "total_volume_24h_usd", "bitcoin_dominance_percentage",
        "ethereum_dominance_percentage", "active_cryptocurrencies", "markets",
        "market_cap_change_percentage_24h", "fetch_timestamp")


MARKET_OVERVIEW_INGEST_SQL = f"""
WITH g AS ({NORMALIZE_GLOBAL_SQL})
SELECT payload_id, total_market_cap_usd, total_volume_24h_usd, bitcoin_dominance_percentage,
       ethereum_dominance_percentage, active_cryptocurrencies, markets,
       market_cap_change_percentage_24h, fetch_timestamp
FROM g
WHERE fetch_timestamp IS NOT NULL AND coalesce(data_source, '') <> ''
  AND coalesce(total_market_cap_usd >= 0, true) AND coalesce(total_volume_24h_usd >= 0, true)
  AND coalesce(active_cryptocurrencies >= 0, true)
  AND coalesce(bitcoin_dominance_percentage BETWEEN 0 AND 100, true)
  AND coalesce(ethereum_dominance_percentage BETWEEN 0 AND 100, true)
"""


def load_store(spark: SparkSession, rows: DataFrame, path: str, name: str, time_column: str,
               date_column: str) -> LakeTable:
    """Bulk-load a snapshot of a row store into a table partitioned by the UTC
    date of ``time_column``."""
    table = LakeTable(spark, path, name, partitions=[date_column])
    table.append(rows.withColumn(date_column, F.to_date(time_column)), allow_empty=True)
    return table


# The time column by which rows of each store expire.
STORE_TIMES = {"coin_ticks": "fetch_timestamp", "market_snapshots": "fetch_timestamp",
               "ingest_runs": "pipeline_run_timestamp"}


def expire_stores(stores: dict[str, LakeTable], as_of: dt.datetime,
                  retention_days: int) -> list[R.RetentionReport]:
    """Expire old rows of the day-partitioned stores, named as in ``STORE_TIMES``."""
    days = {name: params.RUN_RETENTION_DAYS if name == "ingest_runs" else retention_days
            for name in stores}
    return [R.expire_rows(table, STORE_TIMES[name], as_of - dt.timedelta(days=days[name]),
                          label=name, partitioned_by_day=True)
            for name, table in stores.items()]


def apply_retention(spark: SparkSession, stores: dict[str, LakeTable],
                    as_of: dt.datetime | None = None, retention_days: int | None = None) -> DataFrame:
    """Delete ticks and market snapshots older than the retention period and run
    records older than ninety days; report deleted and kept rows per store."""
    reports = expire_stores(stores, as_of or params.as_of(spark),
                            retention_days or params.TICK_RETENTION_DAYS)
    rows = [(r.table_name, r.deleted_rows, r.kept_rows) for r in reports]
    rows.append(("total", sum(r[1] for r in rows), sum(r[2] for r in rows)))
    return spark.createDataFrame(rows, "table_name string, deleted_rows bigint, kept_rows bigint")


@job
def expire_files(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Lake objects last modified before the cutoff, with their hour partition and
    whether the whole partition expired. Reports only; ``delete_expired`` acts on it."""
    cutoff = cutoff or params.as_of(spark) - dt.timedelta(days=params.FILE_RETENTION_DAYS)
    return R.expired_files(tables.lake_files(spark, root), cutoff)


def delete_expired(spark: SparkSession, expired: DataFrame, lake: LakeTable, lake_key: str) -> int:
    """Hand expired objects over for deletion and return their number.

    Their keys are written to a deletion manifest for the bucket's lifecycle tooling.
    Partitions of ``lake`` without any object left are dropped from the catalog;
    ``lake_key`` is the key of the table's folder, so that an emptied hour of another
    folder leaves the table's own hour alone.
    """
    manifest = new_run_dir(spark, "expired_files")
    expired.write.parquet(manifest)
    listed = spark.read.schema(expired.schema).parquet(manifest)
    hour = F.regexp_extract_all("partition", F.lit("(?:year|month|day|hour)=([0-9]+)"))
    folder = F.regexp_replace("partition", "/?year=[^/]*/month=[^/]*/day=[^/]*/hour=[^/]*$", "")
    emptied = (listed.where(F.col("partition_emptied") & (folder == lake_key.strip("/")))
               .select(hour.alias("spec")).distinct().where(F.size("spec") == len(LAKE_PARTITIONS)))
    lake.drop([tuple(int(v) for v in r.spec) for r in emptied.collect()])
    return listed.count()


EXPIRE_FILES_SQL = """
WITH listed AS (
  SELECT key, last_modified, size_bytes,
         nullif(regexp_extract(key,
           '^((?:.*/)?year=[^/]*/month=[^/]*/day=[^/]*/hour=[^/]*)(?:/|$)', 1), '') AS partition,
         last_modified < TIMESTAMPTZ '2024-04-30 23:59:59.999999+00' - INTERVAL 30 DAY AS expired
  FROM lake_files),
per_partition AS (
  SELECT partition, bool_and(expired) AS partition_emptied
  FROM listed WHERE partition IS NOT NULL GROUP BY partition)
SELECT l.key, timezone('UTC', l.last_modified) AS last_modified, l.size_bytes, l.partition,
       p.partition_emptied
FROM listed l LEFT JOIN per_partition p ON l.partition = p.partition
WHERE l.expired
"""


def retention_cleanup(spark: SparkSession, stores: dict[str, LakeTable], files: DataFrame,
                      lake: LakeTable, lake_key: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Scheduled cleanup after a run: expire old ticks, market snapshots and run
    records of ``stores``, and the objects of the listing ``files`` past their
    retention with the partitions of ``lake`` that they empty. Reports per store and
    for the files what went and what stayed, and logs the total."""
    as_of = as_of or params.as_of(spark)
    reports = expire_stores(stores, as_of, params.TICK_RETENTION_DAYS)
    expired = R.expired_files(files, as_of - dt.timedelta(days=params.FILE_RETENTION_DAYS))
    gone = delete_expired(spark, expired, lake, lake_key)
    rows = [(r.table_name, r.deleted_rows, r.kept_rows) for r in reports]
    rows.append(("lake_files", gone, files.count() - gone))
    log.info("retention deleted %d rows and files", sum(r[1] for r in rows))
    return spark.createDataFrame(rows, "table_name string, deleted bigint, kept bigint")
