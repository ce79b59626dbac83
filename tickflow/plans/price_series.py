"""Regular price series per coin: hourly prices without gaps, and indicators of daily closes."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.plans.job import job
from tickflow.sources import tables

RSI_CHANGES = 14


def coin() -> Column:
    """Ticker without surrounding spaces, upper-cased; null when blank."""
    return F.nullif(F.upper(F.trim("symbol")), F.lit(""))


def _newest(price: Column, *before: Column) -> Column:
    """Aggregate of the price with the greatest fetch time; ties go to the smaller source, then
    the larger price. ``before`` decides first. The price is the negated last field."""
    return F.min(F.struct(*before, (-F.unix_micros("fetch_timestamp")).alias("late"), "data_source", (-price).alias("price")))


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """One price per coin and UTC hour: the hour's newest tick, or else the newest reading of that hour
    in the seven-day sparklines of other ticks.

    A sparkline's last element belongs to the hour of its tick, each one before to an hour earlier;
    null elements and prices of 0 or less fill nothing. Both kinds meet in one aggregation.
    """
    ticks = ticks.select(coin().alias("symbol"), "data_source", "fetch_timestamp", "current_price_usd", "sparkline_7d",
                         F.date_trunc("hour", "fetch_timestamp").alias("hour")).where("symbol is not null")
    own = ticks.select("symbol", "hour", "fetch_timestamp", "data_source", F.col("current_price_usd").alias("price"), F.lit(0).alias("filled"))
    back = (F.size("sparkline_7d") - 1 - F.col("place")).cast("int")
    sparks = (ticks.where(F.size("sparkline_7d") > 0).select("*", F.posexplode("sparkline_7d").alias("place", "price"))
              .select("symbol", (F.col("hour") - F.make_interval(hours=back)).alias("hour"), "fetch_timestamp",
                      "data_source", "price", F.lit(1).alias("filled")))
    best = own.unionByName(sparks).where("price > 0").groupBy("symbol", "hour").agg(
        _newest(F.col("price"), F.col("filled")).alias("best"))
    return best.select("symbol", "hour", (-F.col("best.price")).alias("price_usd"),
                       F.when(F.col("best.filled") == 0, "tick").otherwise("sparkline").alias("origin"),
                       F.timestamp_micros(-F.col("best.late")).alias("observed_at"))


@job
def fill_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price series per coin, with hours that no tick covers filled from sparklines."""
    return hourly_prices(tables.ticks(spark, root))


FILL_PRICE_GAPS_SQL = """
WITH t AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol, timezone('UTC', fetch_timestamp) AS fetched,
         data_source, current_price_usd, sparkline_7d FROM coin_ticks),
s AS (
  SELECT *, unnest(sparkline_7d) AS price, generate_subscripts(sparkline_7d, 1) AS place FROM t WHERE len(sparkline_7d) > 0),
p AS (
  SELECT symbol, date_trunc('hour', fetched) AS hour, fetched, data_source, current_price_usd AS price, 'tick' AS origin FROM t
  UNION ALL
  SELECT symbol, date_trunc('hour', fetched) - to_hours(len(sparkline_7d) - place), fetched, data_source, price, 'sparkline' FROM s)
SELECT symbol, hour, price AS price_usd, origin, fetched AS observed_at
FROM p WHERE symbol IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY symbol, hour ORDER BY origin DESC, fetched DESC, data_source, price DESC) = 1
"""


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Last price above 0 of each coin on each UTC day."""
    ticks = ticks.where("current_price_usd > 0").select(
        coin().alias("symbol"), F.to_date("fetch_timestamp").alias("day"), "fetch_timestamp", "data_source", "current_price_usd")
    return (ticks.where("symbol is not null").groupBy("symbol", "day")
            .agg(_newest(F.col("current_price_usd")).alias("last"))
            .select("symbol", "day", (-F.col("last.price")).alias("close_usd")))


def relative_strength(closes: Iterable[float]) -> list[float | None]:
    """Relative strength index at each of successive closes, from Wilder's averages of gains and losses."""
    out, gain, loss, last = [], 0.0, 0.0, None
    for n, close in enumerate(closes):
        change = close - last if n else 0.0
        last = close
        # The first averages are plain means; until then both only add up.
        weight = 1 if n <= RSI_CHANGES else RSI_CHANGES - 1
        gain, loss = weight * gain + max(change, 0.0), weight * loss + max(-change, 0.0)
        if n >= RSI_CHANGES:
            gain, loss = gain / RSI_CHANGES, loss / RSI_CHANGES
            out.append(100 - 100 / (1 + gain / loss) if loss else 100.0)
        else:
            out.append(None)
    return out


def _with_strength(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    return days.assign(rsi_14=pd.Series(relative_strength(days["close_usd"]), index=days.index, dtype="Float64"))


def indicators(closes: DataFrame) -> DataFrame:
    """``closes`` (``symbol``, ``day``, ``close_usd``) with moving averages and relative strength.

    Each average depends on the one before, so a coin's days are worked through in order; they are
    one row a day, however many ticks there were.
    """
    def mean_of(days: int) -> Column:
        last = Window.partitionBy("symbol").orderBy("day").rowsBetween(1 - days, 0)
        return F.when(F.count("*").over(last) == days, F.avg("close_usd").over(last))
    closes = closes.withColumns({"sma_7": mean_of(7), "sma_30": mean_of(30)})
    return closes.groupBy("symbol").applyInPandas(
        _with_strength, "symbol string, day date, close_usd double, sma_7 double, sma_30 double, rsi_14 double")


@job
def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages and relative strength index per coin and day, from daily closing prices."""
    return indicators(daily_closes(tables.ticks(spark, root)))


# Wilder's average in closed form: the first 14 changes' mean and each later change, fading by 13/14 a close.
TECHNICAL_INDICATORS_SQL = """
WITH c AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol, CAST(timezone('UTC', fetch_timestamp) AS DATE) AS day,
         current_price_usd AS close
  FROM coin_ticks WHERE current_price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY nullif(upper(trim(symbol, ' ')), ''), day
                             ORDER BY fetch_timestamp DESC, data_source, current_price_usd DESC) = 1),
d AS (
  SELECT *, row_number() OVER w - 1 AS n, close - lag(close) OVER w AS change,
         avg(close) OVER (w ROWS 6 PRECEDING) AS mean_7, avg(close) OVER (w ROWS 29 PRECEDING) AS mean_30
  FROM c WHERE symbol IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY day)),
a AS (
  SELECT *, sum(greatest(change, 0) * pow(14 / 13.0, greatest(n - 14, 0))) OVER w AS gain,
         sum(greatest(-change, 0) * pow(14 / 13.0, greatest(n - 14, 0))) OVER w AS loss
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, day, close AS close_usd, CASE WHEN n >= 6 THEN mean_7 END AS sma_7,
       CASE WHEN n >= 29 THEN mean_30 END AS sma_30,
       CASE WHEN n >= 14 THEN CASE WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END END AS rsi_14
FROM a
"""


SOURCES = ["coingecko", "coingecko_markets", "coingecko_single"]
VALUES = ["current_price_usd", "market_cap_usd", "total_volume_usd", "price_change_percentage_24h", "market_cap_rank"]


@job
def consolidated_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One complete record per coin and hour with a price, merged from all price sources.

    Each value comes from the first source in ``SOURCES`` that has a usable one, and of its ticks from the
    newest: another source steps in where one fails. All values are chosen in one aggregation.
    """
    place = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("data_source"))
    ticks = tables.ticks(spark, root).where(F.col("data_source").isin(SOURCES)).select(
        coin().alias("symbol"), F.date_trunc("hour", "fetch_timestamp").alias("hour"), place.alias("place"),
        (-F.unix_micros("fetch_timestamp")).alias("late"), *VALUES).where("symbol is not null")

    def best(name: str) -> Column:
        usable = F.col(name).isNotNull() if name == "price_change_percentage_24h" else F.col(name) > 0
        return F.min(F.when(usable, F.struct("place", "late", (-F.col(name)).alias("less")))).alias(name)
    hours = ticks.groupBy("symbol", "hour").agg(*map(best, VALUES)).where("current_price_usd is not null")
    source = F.get(F.array(*map(F.lit, SOURCES)), F.col("current_price_usd.place").cast("int") - 1)
    value = {name: (-F.col(f"{name}.less")).alias(name) for name in VALUES}
    return hours.select("symbol", "hour", value["current_price_usd"], source.alias("price_source"),
                        *[value[name] for name in VALUES[1:]])


CONSOLIDATED_TICKS_SQL = """
WITH t AS (
  SELECT * REPLACE (nullif(upper(trim(symbol, ' ')), '') AS symbol), date_trunc('hour', timezone('UTC', fetch_timestamp)) AS hour,
         list_position(['coingecko', 'coingecko_markets', 'coingecko_single'], data_source) AS place
  FROM coin_ticks)
""" + "SELECT symbol, hour, " + ", ".join(
    f"first({name} ORDER BY place, fetch_timestamp DESC, {name} DESC) FILTER ({name} "
    f"{'IS NOT NULL' if name == 'price_change_percentage_24h' else '> 0'}) AS {name}"
    + (", first(data_source ORDER BY place) FILTER (current_price_usd > 0) AS price_source" if name == VALUES[0] else "")
    for name in VALUES) + """
FROM t WHERE symbol IS NOT NULL AND place IS NOT NULL GROUP BY symbol, hour HAVING max(current_price_usd) > 0
"""
