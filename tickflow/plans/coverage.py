"""Gaps and disagreements in the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.percentiles import exact_percentiles
from tickflow.plans.job import job
from tickflow.sources import tables

SOURCES = {"detail": "coingecko", "bulk": "coingecko_markets", "quote": "coingecko_single"}


def _coin():
    """Ticker without surrounding spaces, upper-cased; null when blank."""
    return F.nullif(F.upper(F.trim("symbol")), F.lit(""))


@job
def coin_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and day, the fetch hours without any tick, to spot feed outages.

    A coin is followed from its first tick to the last fetch hour of the whole table. Only one
    row for each coin and covered hour is shuffled; hours are then counted off by day.
    """
    ticks = tables.ticks(spark, root)
    hour = F.date_trunc("hour", "fetch_timestamp")
    last = ticks.agg(F.max(hour)).scalar()
    covered = (ticks.select(_coin().alias("symbol"), hour.alias("hour"))
               .where(F.col("symbol").isNotNull() & F.col("hour").isNotNull())
               .groupBy("symbol", F.to_date("hour").alias("day"))
               .agg(F.collect_set(F.hour("hour")).alias("hours"), F.min("hour").alias("first")))
    spans = covered.groupBy("symbol").agg(F.min("first").alias("first")).withColumn("last", last)
    days = spans.select("symbol", "first", "last", F.explode(
        F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    start = F.when(F.col("day") == F.to_date("first"), F.hour("first")).otherwise(0)
    end = F.when(F.col("day") == F.to_date("last"), F.hour("last")).otherwise(23)
    missing = F.array_except(F.sequence(start, end), F.coalesce("hours", F.array().cast("array<int>")))
    return (days.join(covered.drop("first"), ["symbol", "day"], "left")
            .select("symbol", "day", F.sort_array(missing).alias("missing_hours"))
            .where(F.size("missing_hours") > 0)
            .withColumn("missing_count", F.size("missing_hours")))


COIN_COVERAGE_GAPS_SQL = """
WITH t AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol,
         date_trunc('hour', timezone('UTC', fetch_timestamp)) AS hour FROM coin_ticks),
expected AS (
  SELECT symbol, unnest(generate_series(min(hour), (SELECT max(hour) FROM t), INTERVAL 1 HOUR)) AS hour
  FROM t WHERE symbol IS NOT NULL GROUP BY symbol),
missing AS (SELECT symbol, hour FROM expected EXCEPT SELECT symbol, hour FROM t)
SELECT symbol, hour::DATE AS day, list(hour(hour)::INT ORDER BY hour) AS missing_hours,
       count(*)::INT AS missing_count
FROM missing GROUP BY ALL
"""


@job
def price_spread_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and hour, how far apart the last prices of the detail fetch, the bulk feed and
    the quote are, where at least two of them have one."""
    ticks = tables.ticks(spark, root).where(F.col("current_price_usd") > 0)
    newest = F.struct("fetch_timestamp", "current_price_usd")
    prices = [F.max(F.when(F.col("data_source") == source, newest)).getField("current_price_usd")
              .alias(f"{name}_price_usd") for name, source in SOURCES.items()]
    columns = [F.col(f"{name}_price_usd") for name in SOURCES]
    low, high = F.least(*columns), F.greatest(*columns)
    return (ticks.select(_coin().alias("symbol"), F.date_trunc("hour", "fetch_timestamp").alias("hour"),
                         "data_source", "fetch_timestamp", "current_price_usd")
            .where(F.col("symbol").isNotNull()).groupBy("symbol", "hour").agg(*prices)
            .where(sum(c.isNotNull().cast("int") for c in columns) >= 2)
            .select("*", (high - low).alias("spread_usd"), ((high - low) / low * 100).alias("spread_percent")))


PRICE_SPREAD_BY_SOURCE_SQL = """
WITH last AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol,
         date_trunc('hour', timezone('UTC', fetch_timestamp)) AS hour, data_source,
         current_price_usd AS price, fetch_timestamp
  FROM coin_ticks WHERE current_price_usd > 0
    AND data_source IN ('coingecko', 'coingecko_markets', 'coingecko_single')
  QUALIFY row_number() OVER (PARTITION BY ALL_KEYS ORDER BY fetch_timestamp DESC, price DESC) = 1),
wide AS (
  SELECT symbol, hour, max(price) FILTER (data_source = 'coingecko') AS detail_price_usd,
         max(price) FILTER (data_source = 'coingecko_markets') AS bulk_price_usd,
         max(price) FILTER (data_source = 'coingecko_single') AS quote_price_usd,
         max(price) - min(price) AS spread_usd, (max(price) - min(price)) / min(price) * 100 AS spread_percent
  FROM last WHERE symbol IS NOT NULL GROUP BY symbol, hour HAVING count(*) >= 2)
SELECT * FROM wide
""".replace("ALL_KEYS", "nullif(upper(trim(symbol, ' ')), ''), hour, data_source")


@job
def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late ticks reach the lake per source and fetch day, and when a day's data was complete.

    Percentiles are exact; ticks are late when filed in a later hour than they were fetched in.
    """
    seconds = (F.unix_micros("batch_timestamp") - F.unix_micros("fetch_timestamp")) / 1e6
    hour = lambda c: F.date_trunc("hour", c)
    ticks = tables.ticks(spark, root).where("batch_timestamp is not null").select(
        "data_source", F.to_date("fetch_timestamp").alias("day"), seconds.alias("delay"), "batch_timestamp",
        (hour("batch_timestamp") > hour("fetch_timestamp")).alias("late"))
    keys = ["data_source", "day"]
    counts = ticks.groupBy(*keys).agg(
        F.count("*").alias("tick_count"), F.count_if("late").alias("late_ticks"),
        F.max("delay").alias("max_delay_seconds"), F.max("batch_timestamp").alias("complete_at"))
    middle = exact_percentiles(ticks, keys, "delay", {"median_delay_seconds": 0.5, "p95_delay_seconds": 0.95}, width=1)
    return counts.join(middle, keys).select(
        *keys, "tick_count", "late_ticks", "median_delay_seconds", "p95_delay_seconds", "max_delay_seconds", "complete_at")


ARRIVAL_DELAYS_SQL = """
WITH t AS (
  SELECT data_source, CAST(timezone('UTC', fetch_timestamp) AS DATE) AS day, batch_timestamp,
         (epoch_us(batch_timestamp) - epoch_us(fetch_timestamp)) / 1e6 AS delay,
         date_trunc('hour', timezone('UTC', batch_timestamp)) > date_trunc('hour', timezone('UTC', fetch_timestamp)) AS late
  FROM coin_ticks WHERE batch_timestamp IS NOT NULL)
SELECT data_source, day, count(*) AS tick_count, count(*) FILTER (late) AS late_ticks,
       quantile_cont(delay, 0.5) AS median_delay_seconds, quantile_cont(delay, 0.95) AS p95_delay_seconds,
       max(delay) AS max_delay_seconds, timezone('UTC', max(batch_timestamp)) AS complete_at
FROM t GROUP BY data_source, day
"""
