"""Per-tick jobs: price gate, enrichment, alerts, lineage, time parsing, store
rules. They are narrow (no shuffle); jobs with a rejected output write only the
rejected rows and return the marked rows as a plan over the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import enrich as E
from tickflow.operators import validate as V
from tickflow.plans.job import job
from tickflow.session import new_run_dir
from tickflow.sources import tables

ENRICHED_COLUMNS = ["symbol", "fetch_timestamp", "data_source", "current_price_usd",
                    "market_cap_usd", "total_volume_usd", "price_change_percentage_24h",
                    "volume_market_cap_ratio", "price_category", "market_cap_category",
                    "volatility_24h"]


def set_aside(spark: SparkSession, rejected: DataFrame, job_name: str) -> str:
    """Write rejected rows, with the reasons they carry, to the rejected folder of a
    new run of ``job_name`` and return its path."""
    target = f"{new_run_dir(spark, job_name)}/rejected"
    rejected.write.parquet(target)
    return target


@job
def enrich_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every priced tick with volume-to-cap ratio and price, cap and volatility
    categories."""
    return E.enrich_ticks(tables.ticks(spark, root)).select(ENRICHED_COLUMNS)


# Category rules in SQL, as the enrichment step applies them.
ENRICH_TICKS_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
       CASE WHEN market_cap_usd <> 0 AND total_volume_usd <> 0
            THEN total_volume_usd / market_cap_usd END AS volume_market_cap_ratio,
       CASE WHEN current_price_usd < 0.01 THEN 'micro' WHEN current_price_usd < 1 THEN 'low'
            WHEN current_price_usd < 100 THEN 'medium' WHEN current_price_usd < 1000 THEN 'high'
            ELSE 'ultra_high' END AS price_category,
       CASE WHEN market_cap_usd IS NULL OR market_cap_usd = 0 THEN NULL
            WHEN market_cap_usd < 1e6 THEN 'nano' WHEN market_cap_usd < 1e8 THEN 'micro'
            WHEN market_cap_usd < 1e9 THEN 'small' WHEN market_cap_usd < 1e10 THEN 'medium'
            WHEN market_cap_usd < 1e11 THEN 'large' ELSE 'mega' END AS market_cap_category,
       CASE WHEN price_change_percentage_24h IS NULL THEN NULL
            WHEN abs(price_change_percentage_24h) < 2 THEN 'low'
            WHEN abs(price_change_percentage_24h) < 5 THEN 'medium'
            WHEN abs(price_change_percentage_24h) < 10 THEN 'high'
            ELSE 'extreme' END AS volatility_24h
FROM coin_ticks WHERE current_price_usd IS NOT NULL AND current_price_usd <> 0
"""


@job
def require_price(spark: SparkSession, root: str) -> DataFrame:
    """Split ticks into priced (accepted) and rejected for a missing or zero price;
    rejected rows are also written to the run's rejected folder."""
    marked = E.require_price(tables.ticks(spark, root)).select(
        "symbol", "fetch_timestamp", "data_source", "current_price_usd", "accepted", "reason")
    set_aside(spark, marked.where(~F.col("accepted")), "require_price")
    return marked


REQUIRE_PRICE_SQL = """
SELECT coalesce(symbol, 'UNKNOWN') AS symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp,
       data_source, current_price_usd,
       coalesce(current_price_usd <> 0, false) AS accepted,
       CASE WHEN coalesce(current_price_usd <> 0, false) THEN NULL ELSE 'missing_price' END
         AS reason
FROM coin_ticks
"""


@job
def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for priced ticks whose 24h change is beyond +/-10% (strictly)."""
    return E.price_alerts(tables.ticks(spark, root)).select(
        "symbol", "fetch_timestamp", "data_source", "price_change_percentage_24h", "message")


PRICE_ALERTS_SQL = """
SELECT coalesce(symbol, 'UNKNOWN') AS symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp,
       data_source, price_change_percentage_24h,
       'ALERT: ' || coalesce(symbol, 'UNKNOWN') || ' has '
         || printf('%.2f', price_change_percentage_24h) || '% price change in 24h' AS message
FROM coin_ticks
WHERE current_price_usd <> 0 AND abs(price_change_percentage_24h) > 10
"""


@job
def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lake copies of ticks stamped with the lake stage's lineage columns."""
    lake = tables.ticks(spark, root).where(F.col("batch_timestamp").isNotNull())
    return E.stamp_lake_lineage(lake).select(
        "symbol", "fetch_timestamp", "data_source", "batch_timestamp", "data_type",
        "pipeline_stage", "partition_date", "partition_hour")


STAMP_LINEAGE_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       timezone('UTC', batch_timestamp) AS batch_timestamp, 'batch' AS data_type,
       's3_storage' AS pipeline_stage,
       strftime(timezone('UTC', batch_timestamp), '%Y-%m-%d') AS partition_date,
       strftime(timezone('UTC', batch_timestamp), '%H') AS partition_hour
FROM coin_ticks WHERE batch_timestamp IS NOT NULL
"""


@job
def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Ticks with their ISO text times parsed; unreadable text becomes null."""
    return E.coerce_timestamps(tables.ticks(spark, root)).select(
        "symbol", "fetch_timestamp", "data_source", "last_updated", "last_updated_ts",
        "ath_date_ts", "atl_date_ts")


def iso_timestamp_sql(column: str) -> str:
    """ISO-8601 text to a UTC timestamp in SQL, null for any other text."""
    shape = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
    zoned = r"(Z|[+-]\d{2}:\d{2})$"
    return (f"CASE WHEN NOT regexp_full_match({column}, '{shape}') THEN NULL "
            f"WHEN regexp_matches({column}, '{zoned}') "
            f"THEN timezone('UTC', try_cast({column} AS TIMESTAMPTZ)) "
            f"ELSE try_cast(replace({column}, 'T', ' ') AS TIMESTAMP) END")


COERCE_TIMESTAMPS_SQL = f"""
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source, last_updated,
       {iso_timestamp_sql('last_updated')} AS last_updated_ts,
       {iso_timestamp_sql('ath_date')} AS ath_date_ts,
       {iso_timestamp_sql('atl_date')} AS atl_date_ts
FROM coin_ticks
"""


@job
def validate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every tick checked against the tick-store rules; rejected ticks with their
    failed rules are also written to the run's rejected folder."""
    marked = V.validate_ticks(tables.ticks(spark, root)).select(
        "symbol", "fetch_timestamp", "data_source", "current_price_usd", "failed_rules", "valid")
    set_aside(spark, marked.where(~F.col("valid")), "validate_ticks")
    return marked


VALIDATE_TICKS_SQL = """
WITH checked AS (
  SELECT symbol, fetch_timestamp, data_source, current_price_usd,
         list_filter([
           CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol_required' END,
           CASE WHEN fetch_timestamp IS NULL THEN 'fetch_timestamp_required' END,
           CASE WHEN current_price_usd < 0 THEN 'price_negative' END,
           CASE WHEN market_cap_usd < 0 THEN 'market_cap_negative' END,
           CASE WHEN total_volume_usd < 0 THEN 'volume_negative' END,
           CASE WHEN market_cap_rank < 1 THEN 'rank_below_one' END], lambda x: x IS NOT NULL)
           AS failed_rules
  FROM coin_ticks)
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, failed_rules, len(failed_rules) = 0 AS valid
FROM checked
"""


@job
def validate_market(spark: SparkSession, root: str) -> DataFrame:
    """Every market snapshot checked against the market-store rules; rejected
    snapshots are also written to the run's rejected folder."""
    marked = V.validate_market(tables.market_snapshots(spark, root)).select(
        "snapshot_id", "failed_rules", "valid")
    set_aside(spark, marked.where(~F.col("valid")), "validate_market")
    return marked


VALIDATE_MARKET_SQL = """
WITH checked AS (
  SELECT snapshot_id,
         list_filter([
           CASE WHEN fetch_timestamp IS NULL THEN 'fetch_timestamp_required' END,
           CASE WHEN data_source IS NULL OR data_source = '' THEN 'data_source_required' END,
           CASE WHEN total_market_cap_usd < 0 THEN 'total_market_cap_negative' END,
           CASE WHEN total_volume_24h_usd < 0 THEN 'total_volume_negative' END,
           CASE WHEN active_cryptocurrencies < 0 THEN 'active_cryptocurrencies_negative' END,
           CASE WHEN bitcoin_dominance_percentage < 0 OR bitcoin_dominance_percentage > 100
                THEN 'bitcoin_dominance_range' END,
           CASE WHEN ethereum_dominance_percentage < 0 OR ethereum_dominance_percentage > 100
                THEN 'ethereum_dominance_range' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM market_snapshots)
SELECT snapshot_id, failed_rules, len(failed_rules) = 0 AS valid FROM checked
"""
