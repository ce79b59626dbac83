"""Rollups and analytical summaries over ticks and market snapshots.

Each job with a fixed answer has an SQL twin (``*_SQL``) stating it over
the stored tables; the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant
from tickflow.operators import aggregates as A
from tickflow.operators import latest as L
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.plans.prices import DAY_ROWS_CTE, NEWEST_TICK_CTE
from tickflow.session import new_run_dir
from tickflow.sources import tables
from tickflow.sources.lake import LAKE_DATABASE, point_table, with_hour_partition

ROLLUP_TABLE = f"{LAKE_DATABASE}.hourly_rollup"


def hourly_rollup_plan(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rollup as a DataFrame, before it is written."""
    return A.hourly_rollup(tables.ticks(spark, root))


@job
def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the hourly rollup per symbol and fetch hour.

    Every run writes a complete new version and then points the catalog table
    ``market_lake.hourly_rollup`` at it, so the table is replaced as a whole, every
    session of the catalog reads it and none sees a half-written state. Folders of
    older versions stay for the storage lifecycle rules to expire.
    """
    rollup = hourly_rollup_plan(spark, root)
    target = new_run_dir(spark, "hourly_rollup")
    rollup.write.mode("errorifexists").parquet(target)
    point_table(spark, ROLLUP_TABLE, target, rollup.schema)
    return spark.read.schema(rollup.schema).parquet(target).select("symbol", "hour", "avg_price", "max_price", "min_price", "avg_volume",
                        "data_points", "last_updated")


HOURLY_ROLLUP_SQL = """
SELECT symbol, date_trunc('hour', timezone('UTC', fetch_timestamp)) AS hour,
       avg(current_price_usd) AS avg_price, max(current_price_usd) AS max_price,
       min(current_price_usd) AS min_price, avg(CAST(total_volume_usd AS DOUBLE)) AS avg_volume,
       count(*) AS data_points, max(timezone('UTC', fetch_timestamp)) AS last_updated
FROM coin_ticks WHERE symbol IS NOT NULL
GROUP BY 1, 2
"""


@job
def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and lake day (UTC date of arrival): mean, min and max price,
    mean volume and rows."""
    lake = tables.ticks(spark, root).where(F.col("batch_timestamp").isNotNull())
    return A.daily_price_summary(with_hour_partition(lake, "batch_timestamp")).select(
        "symbol", "year", "month", "day", "avg_price", "min_price", "max_price", "avg_volume",
        "data_points")


DAILY_PRICE_SUMMARY_SQL = """
SELECT symbol, CAST(year(timezone('UTC', batch_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', batch_timestamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', batch_timestamp)) AS INTEGER) AS day,
       avg(current_price_usd) AS avg_price, min(current_price_usd) AS min_price,
       max(current_price_usd) AS max_price, avg(CAST(total_volume_usd AS DOUBLE)) AS avg_volume,
       count(*) AS data_points
FROM coin_ticks WHERE batch_timestamp IS NOT NULL AND symbol IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


@job
def market_cap_distribution(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The report day's newest tick per symbol counted and summed in five cap tiers."""
    day = day or params.report_day(spark)
    latest = L.latest_for_day(tables.ticks(spark, root), day)
    return A.market_cap_distribution(latest).select(
        "market_cap_tier", "coin_count", "total_market_cap", "avg_market_cap")


MARKET_CAP_DISTRIBUTION_SQL = "WITH " + DAY_ROWS_CTE + "," + NEWEST_TICK_CTE.format(
    source="day_rows") + """
SELECT CASE WHEN market_cap_usd < 1e6 THEN 'Micro (<$1M)'
            WHEN market_cap_usd < 1e8 THEN 'Small ($1M-$100M)'
            WHEN market_cap_usd < 1e9 THEN 'Medium ($100M-$1B)'
            WHEN market_cap_usd < 1e10 THEN 'Large ($1B-$10B)'
            ELSE 'Mega (>$10B)' END AS market_cap_tier,
       count(*) AS coin_count, sum(CAST(market_cap_usd AS DOUBLE)) AS total_market_cap,
       avg(CAST(market_cap_usd AS DOUBLE)) AS avg_market_cap
FROM newest WHERE market_cap_usd IS NOT NULL
GROUP BY 1 ORDER BY total_market_cap DESC
"""


@job
def market_cap_tiers(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Every snapshot of the report day counted and summed in three cap classes."""
    day = day or params.report_day(spark)
    rows = L.filed_on_day(tables.ticks(spark, root), day)
    return A.market_cap_tiers(rows).select("market_cap_category", "coin_count", "total_market_cap")


MARKET_CAP_TIERS_SQL = "WITH " + DAY_ROWS_CTE + """
SELECT CASE WHEN market_cap_usd < 1e9 THEN 'Small Cap'
            WHEN market_cap_usd < 1e10 THEN 'Mid Cap'
            ELSE 'Large Cap' END AS market_cap_category,
       count(*) AS coin_count, sum(CAST(market_cap_usd AS DOUBLE)) AS total_market_cap
FROM day_rows GROUP BY 1
"""


@job
def price_volatility(spark: SparkSession, root: str, since: dt.date | None = None) -> DataFrame:
    """Per symbol from a given lake day to the end of its month: mean price,
    sample standard deviation and deviation as percent of the mean."""
    since = since or params.VOLATILITY_FROM
    month_end = (dt.date(since.year + since.month // 12, since.month % 12 + 1, 1))
    bt = F.col("batch_timestamp")
    rows = tables.ticks(spark, root).where((bt >= utc_instant(since)) & (bt < utc_instant(month_end)))
    return A.price_volatility(rows).select("symbol", "avg_price", "price_volatility",
                                           "volatility_percent")


PRICE_VOLATILITY_SQL = """
SELECT symbol, avg(current_price_usd) AS avg_price,
       stddev_samp(current_price_usd) AS price_volatility,
       CASE WHEN avg(current_price_usd) = 0 THEN NULL
            ELSE stddev_samp(current_price_usd) / avg(current_price_usd) * 100 END
         AS volatility_percent
FROM coin_ticks
WHERE batch_timestamp >= TIMESTAMPTZ '2024-04-14 00:00:00+00'
  AND batch_timestamp < TIMESTAMPTZ '2024-05-01 00:00:00+00'
  AND symbol IS NOT NULL
GROUP BY symbol
ORDER BY volatility_percent DESC NULLS LAST, symbol
"""


@job
def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: symbols tracked, newest global market figures, and mean change and
    totals over each symbol's newest tick."""
    return A.market_summary(tables.ticks(spark, root), tables.market_snapshots(spark, root))


MARKET_SUMMARY_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """,
m AS (
  SELECT * FROM market_snapshots
  ORDER BY fetch_timestamp DESC, inserted_at DESC, snapshot_id DESC LIMIT 1),
t AS (
  SELECT count(*) AS n,
         avg(price_change_percentage_24h) FILTER (WHERE price_change_percentage_24h IS NOT NULL)
           AS avg_pct,
         coalesce(sum(coalesce(CAST(market_cap_usd AS DOUBLE), 0))
           FILTER (WHERE price_change_percentage_24h IS NOT NULL), 0) AS cap,
         coalesce(sum(coalesce(CAST(total_volume_usd AS DOUBLE), 0))
           FILTER (WHERE price_change_percentage_24h IS NOT NULL), 0) AS vol
  FROM newest)
SELECT t.n AS total_cryptocurrencies_tracked,
       timezone('UTC', m.fetch_timestamp) AS last_updated, m.data_source,
       m.total_market_cap_usd AS global_market_cap_usd,
       m.total_volume_24h_usd AS global_volume_24h_usd,
       m.bitcoin_dominance_percentage AS bitcoin_dominance,
       m.market_cap_change_percentage_24h AS market_cap_change_24h,
       t.avg_pct AS average_price_change_24h, CAST(t.cap AS DOUBLE) AS tracked_total_market_cap,
       CAST(t.vol AS DOUBLE) AS tracked_total_volume
FROM t LEFT JOIN m ON TRUE
"""


@job
def latest_market(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures from the newest stored market snapshot."""
    return L.latest_market(tables.market_snapshots(spark, root)).select(
        "snapshot_id", "fetch_timestamp", "total_market_cap_usd", "bitcoin_dominance_percentage")


LATEST_MARKET_SQL = """
SELECT snapshot_id, timezone('UTC', fetch_timestamp) AS fetch_timestamp, total_market_cap_usd,
       bitcoin_dominance_percentage
FROM market_snapshots
ORDER BY fetch_timestamp DESC, inserted_at DESC, snapshot_id DESC LIMIT 1
"""


@job
def approx_symbol_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct symbols ever seen (HyperLogLog++ sketch)."""
    return A.approx_symbol_count(tables.ticks(spark, root))


@job
def approx_daily_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per lake day: estimated distinct symbols filed and exact rows."""
    return A.approx_daily_symbols(tables.ticks(spark, root)).select("day", "symbols_estimate",
                                                                   "rows")
