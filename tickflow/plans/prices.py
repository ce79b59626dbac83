"""Price lookups and views over the tick store: latest prices, movers, ranks.

Each job has an SQL twin (``*_SQL``) that states the same answer over
the stored tables as plain SQL; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import latest as L
from tickflow.operators import movers as M
from tickflow.functions.timeparse import utc_instant
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.sources import tables

LATEST_COLUMNS = ["symbol", "id", "name", "data_source", "fetch_timestamp", "current_price_usd",
                  "market_cap_usd", "total_volume_usd", "price_change_percentage_24h",
                  "market_cap_rank"]

# Newest tick per symbol in SQL (exact symbol text, null symbols ignored).
NEWEST_TICK_CTE = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol
      ORDER BY fetch_timestamp DESC, data_source ASC NULLS LAST, id ASC NULLS LAST,
               current_price_usd DESC NULLS LAST) AS rn
    FROM {source} WHERE symbol IS NOT NULL) AS r
  WHERE rn = 1)
"""

# The report day's lake rows, by UTC arrival time.
DAY_ROWS_CTE = """
day_rows AS (
  SELECT * FROM coin_ticks
  WHERE batch_timestamp >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
    AND batch_timestamp <  TIMESTAMPTZ '2024-05-01 00:00:00+00')
"""


def _ticks(spark, root):
    return tables.ticks(spark, root)


@job
def latest_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Newest tick of the first 100 symbols in symbol order (the default lookup)."""
    return L.latest_per_symbol(_ticks(spark, root), symbols=None, limit=100).select(LATEST_COLUMNS)


LATEST_PER_SYMBOL_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """
SELECT symbol, id, name, data_source, timezone('UTC', fetch_timestamp) AS fetch_timestamp,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
       market_cap_rank
FROM newest ORDER BY symbol LIMIT 100
"""


@job
def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest-prices view: newest tick of every symbol by rank, unranked first."""
    return L.latest_prices(_ticks(spark, root)).select(LATEST_COLUMNS)


LATEST_PRICES_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """
SELECT symbol, id, name, data_source, timezone('UTC', fetch_timestamp) AS fetch_timestamp,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
       market_cap_rank
FROM newest ORDER BY market_cap_rank ASC NULLS FIRST, symbol
"""


@job
def latest_for_day(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Newest tick per symbol among the rows filed on the report day."""
    day = day or params.report_day(spark)
    return L.latest_for_day(_ticks(spark, root), day).select(
        "symbol", "id", "name", "fetch_timestamp", "current_price_usd", "market_cap_usd",
        "total_volume_usd", "price_change_percentage_24h")


LATEST_FOR_DAY_SQL = "WITH " + DAY_ROWS_CTE + "," + NEWEST_TICK_CTE.format(source="day_rows") + """
SELECT symbol, id, name, timezone('UTC', fetch_timestamp) AS fetch_timestamp, current_price_usd,
       market_cap_usd, total_volume_usd, price_change_percentage_24h
FROM newest
"""


@job
def gainers_losers(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Top gaining and losing coins by 24h change, judged on each newest tick."""
    latest = L.latest_ticks(_ticks(spark, root))
    return M.gainers_losers(latest, limit).select(
        "side", F.col("position").cast("int").alias("position"), "symbol", "name",
        "current_price_usd", "price_change_percentage_24h", "fetch_timestamp")


GAINERS_LOSERS_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """,
sided AS (
  SELECT *, CASE WHEN price_change_percentage_24h > 0 THEN 'gainer' ELSE 'loser' END AS side
  FROM newest WHERE price_change_percentage_24h <> 0),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY side
    ORDER BY CASE WHEN side = 'gainer' THEN -price_change_percentage_24h
                  ELSE price_change_percentage_24h END, symbol) AS position
  FROM sided)
SELECT side, CAST(position AS INTEGER) AS position, symbol, name, current_price_usd,
       price_change_percentage_24h, timezone('UTC', fetch_timestamp) AS fetch_timestamp
FROM ranked WHERE position <= 10
"""


@job
def top_movers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top-movers view: the symbols with the largest absolute newest 24h change."""
    latest = L.latest_ticks(_ticks(spark, root))
    return M.top_movers(latest, k).select(
        F.col("position").cast("int").alias("position"), "symbol", "name", "current_price_usd",
        "price_change_percentage_24h", "market_cap_usd", "market_cap_rank", "fetch_timestamp")


TOP_MOVERS_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY abs(price_change_percentage_24h) DESC, symbol) AS position
  FROM newest WHERE price_change_percentage_24h IS NOT NULL)
SELECT CAST(position AS INTEGER) AS position, symbol, name, current_price_usd,
       price_change_percentage_24h, market_cap_usd, market_cap_rank,
       timezone('UTC', fetch_timestamp) AS fetch_timestamp
FROM ranked WHERE position <= 20
"""


@job
def top_movers_for_day(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Which coins moved most on the report day: newest tick per symbol among the
    day's lake rows, by absolute 24h change, no limit."""
    day = day or params.report_day(spark)
    latest = L.latest_for_day(_ticks(spark, root), day)
    return M.movers_by_abs_change(latest).select(
        "symbol", "name", "current_price_usd", "price_change_percentage_24h", "market_cap_usd",
        "total_volume_usd")


TOP_MOVERS_FOR_DAY_SQL = "WITH " + DAY_ROWS_CTE + "," + NEWEST_TICK_CTE.format(source="day_rows") + """
SELECT symbol, name, current_price_usd, price_change_percentage_24h, market_cap_usd,
       total_volume_usd
FROM newest WHERE price_change_percentage_24h IS NOT NULL
ORDER BY abs(price_change_percentage_24h) DESC, symbol
"""


@job
def top_moving_snapshots(spark: SparkSession, root: str, day: dt.date | None = None,
                         k: int = 10) -> DataFrame:
    """The report day's ten single snapshots with the largest absolute change."""
    day = day or params.report_day(spark)
    rows = L.filed_on_day(_ticks(spark, root), day)
    return M.top_moving_snapshots(rows, k).select(
        F.col("position").cast("int").alias("position"), "symbol", "name", "current_price_usd",
        "price_change_percentage_24h")


TOP_MOVING_SNAPSHOTS_SQL = "WITH " + DAY_ROWS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY abs(price_change_percentage_24h) DESC NULLS LAST, symbol ASC NULLS LAST,
             fetch_timestamp ASC, data_source ASC, current_price_usd DESC NULLS LAST) AS position
  FROM day_rows)
SELECT CAST(position AS INTEGER) AS position, symbol, name, current_price_usd,
       price_change_percentage_24h
FROM ranked WHERE position <= 10
"""


@job
def top_by_rank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Dashboard table: first ten newest ticks by market-cap rank, unranked first."""
    latest = L.latest_ticks(_ticks(spark, root))
    return M.top_by_rank(latest, k).select(
        F.col("position").cast("int").alias("position"), "symbol", "name", "current_price_usd",
        "price_change_percentage_24h", "market_cap_rank")


TOP_BY_RANK_SQL = "WITH " + NEWEST_TICK_CTE.format(source="coin_ticks") + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY market_cap_rank ASC NULLS FIRST, symbol) AS position
  FROM newest)
SELECT CAST(position AS INTEGER) AS position, symbol, name, current_price_usd,
       price_change_percentage_24h, market_cap_rank
FROM ranked WHERE position <= 10
"""


@job
def watchlist_latest_prices(spark: SparkSession, root: str, list_name: str | None = None) -> DataFrame:
    """Newest tick of every coin id on a watchlist (ids without ticks are absent)."""
    from tickflow.operators.watchlist import watchlist_ids
    list_name = list_name or params.ALERT_WATCHLIST
    ids = watchlist_ids(tables.watchlists(spark, root), list_name)
    return L.latest_by_id(_ticks(spark, root), ids).select(
        "id", "symbol", "fetch_timestamp", "data_source", "current_price_usd",
        "price_change_percentage_24h", "market_cap_rank")


WATCHLIST_LATEST_PRICES_SQL = """
WITH ids AS (
  SELECT DISTINCT trim(item, ' ') AS id
  FROM (SELECT unnest(string_split(coin_ids, ',')) AS item FROM watchlists
        WHERE list_name = 'majors') AS s
  WHERE trim(item, ' ') <> ''),
ranked AS (
  SELECT t.*, row_number() OVER (
    PARTITION BY t.id
    ORDER BY fetch_timestamp DESC, data_source ASC NULLS LAST,
             current_price_usd DESC NULLS LAST) AS rn
  FROM coin_ticks t WHERE t.id IN (SELECT id FROM ids))
SELECT id, symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, price_change_percentage_24h, market_cap_rank
FROM ranked WHERE rn = 1
"""


@job
def price_history(spark: SparkSession, root: str, symbol: str | None = None,
                  hours: int | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Ticks of one symbol (upper-cased, matched exactly) at or after
    ``as_of - hours``, oldest first; there is no upper bound."""
    symbol = (symbol or params.HISTORY_SYMBOL).upper()
    hours = hours or params.HISTORY_HOURS
    since = (as_of or params.as_of(spark)) - dt.timedelta(hours=hours)
    t = _ticks(spark, root)
    return (t.where((F.col("symbol") == symbol) & (F.col("fetch_timestamp") >= utc_instant(since)))
            .orderBy("fetch_timestamp", "data_source", F.col("current_price_usd").asc_nulls_last())
            .select("symbol", "fetch_timestamp", "data_source", "current_price_usd",
                    "market_cap_usd", "total_volume_usd", "price_change_percentage_24h"))


PRICE_HISTORY_SQL = """
SELECT symbol, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h
FROM coin_ticks
WHERE symbol = 'AURM'
  AND fetch_timestamp >= TIMESTAMPTZ '2024-04-30 23:59:59.999999+00' - INTERVAL 24 HOUR
ORDER BY fetch_timestamp
"""
