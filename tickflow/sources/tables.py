"""Stored tables of the market-data store and how to read them.

Every table lives under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Readers go through ``spark.read.parquet`` so Catalyst
prunes columns and pushes filters into the scan; the explicit DDL schemas below
are used where a schema must be known up front (streaming sources, empty tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TICKS_DDL = """
id string, symbol string, name string, data_source string, fetch_method string,
producer_version string, pipeline_stage string, data_type string, current_price_usd double,
market_cap_usd bigint, total_volume_usd bigint, market_cap_rank int,
fully_diluted_valuation bigint, high_24h double, low_24h double, price_change_24h double,
price_change_percentage_1h double, price_change_percentage_24h double,
price_change_percentage_7d double, price_change_percentage_30d double,
market_cap_change_24h bigint, market_cap_change_percentage_24h double,
circulating_supply double, total_supply double, max_supply double, ath double,
ath_change_percentage double, ath_date string, atl double, atl_change_percentage double,
atl_date string, last_updated string, fetch_timestamp timestamp, producer_timestamp timestamp,
batch_timestamp timestamp, sparkline_7d array<double>
"""

RAW_PAYLOADS_DDL = """
payload_id bigint, endpoint string, source string, http_status int, fetched_at timestamp,
body string
"""

TOPIC_MESSAGES_DDL = """
key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int
"""

MARKET_SNAPSHOTS_DDL = """
snapshot_id string, fetch_timestamp timestamp, data_source string, total_market_cap_usd double,
total_volume_24h_usd double, bitcoin_dominance_percentage double,
ethereum_dominance_percentage double, market_cap_change_percentage_24h double,
active_cryptocurrencies int, markets int, inserted_at timestamp
"""

INGEST_RUNS_DDL = """
run_id bigint, try_number int, pipeline_run_timestamp timestamp, kafka_messages_sent bigint,
mongodb_records_processed bigint, s3_records_uploaded bigint, s3_upload_status string,
inserted_at timestamp
"""

LAKE_FILES_DDL = """
key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string
"""

PRODUCER_SENDS_DDL = """
attempt_id bigint, producer_id string, iteration bigint, fetch_started_at timestamp,
fetch_finished_at timestamp, topic string, message_key string, sent_at timestamp,
status string, error string
"""

WATCHLISTS_DDL = """
list_name string, coin_ids string, alert_threshold_pct double, retention_days int,
updated_at timestamp
"""

SCHEMAS = {
    "coin_ticks": TICKS_DDL,
    "raw_payloads": RAW_PAYLOADS_DDL,
    "topic_messages": TOPIC_MESSAGES_DDL,
    "market_snapshots": MARKET_SNAPSHOTS_DDL,
    "ingest_runs": INGEST_RUNS_DDL,
    "lake_files": LAKE_FILES_DDL,
    "producer_sends": PRODUCER_SENDS_DDL,
    "watchlists": WATCHLISTS_DDL,
}

TABLE_NAMES = list(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; its own Parquet schema wins so added columns show."""
    return spark.read.parquet(table_path(root, name))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coin_ticks")


def raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_payloads")


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_snapshots")


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_runs")


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_files")


def producer_sends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "producer_sends")


def watchlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlists")
