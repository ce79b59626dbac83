"""Rollups and summaries over ticks and market snapshots.

All aggregates are built-in declarative functions, so Spark aggregates partially
inside each input partition before shuffling on the group key (a hot symbol is
combined map-side). Sums of 64-bit caps are taken as double, as the views report
them, so they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.categories import cap_class, cap_tier
from tickflow.operators.latest import latest_market, latest_ticks

PRICE = "current_price_usd"
PCT = "price_change_percentage_24h"


def hourly_rollup(ticks: DataFrame) -> DataFrame:
    """Per symbol and fetch hour: mean, max and min price, mean volume, rows and
    the newest fetch time."""
    return (ticks.where(F.col("symbol").isNotNull())
            .groupBy("symbol", F.date_trunc("hour", "fetch_timestamp").alias("hour"))
            .agg(F.avg(PRICE).alias("avg_price"),
                 F.max(PRICE).alias("max_price"),
                 F.min(PRICE).alias("min_price"),
                 F.avg(F.col("total_volume_usd").cast("double")).alias("avg_volume"),
                 F.count(F.lit(1)).alias("data_points"),
                 F.max("fetch_timestamp").alias("last_updated")))


def daily_price_summary(lake: DataFrame) -> DataFrame:
    """Per symbol and lake day (``year, month, day`` partition columns): mean, min
    and max price, mean volume and row count."""
    return (lake.where(F.col("symbol").isNotNull())
            .groupBy("symbol", "year", "month", "day")
            .agg(F.avg(PRICE).alias("avg_price"),
                 F.min(PRICE).alias("min_price"),
                 F.max(PRICE).alias("max_price"),
                 F.avg(F.col("total_volume_usd").cast("double")).alias("avg_volume"),
                 F.count(F.lit(1)).alias("data_points")))


def market_cap_distribution(latest: DataFrame) -> DataFrame:
    """Newest ticks with a cap, counted and summed in five cap tiers, by total
    cap descending."""
    cap = F.col("market_cap_usd").cast("double")
    return (latest.where(F.col("market_cap_usd").isNotNull())
            .groupBy(cap_tier("market_cap_usd").alias("market_cap_tier"))
            .agg(F.count(F.lit(1)).alias("coin_count"),
                 F.sum(cap).alias("total_market_cap"),
                 F.avg(cap).alias("avg_market_cap"))
            .orderBy(F.col("total_market_cap").desc(), F.col("market_cap_tier").asc()))


def market_cap_tiers(rows: DataFrame) -> DataFrame:
    """Every snapshot counted and summed in three cap classes (null cap is Large)."""
    return (rows.groupBy(cap_class("market_cap_usd").alias("market_cap_category"))
            .agg(F.count(F.lit(1)).alias("coin_count"),
                 F.sum(F.col("market_cap_usd").cast("double")).alias("total_market_cap")))


def price_volatility(rows: DataFrame) -> DataFrame:
    """Per symbol: mean price, sample standard deviation and deviation as percent
    of the mean (null for a zero mean or fewer than two prices)."""
    out = (rows.where(F.col("symbol").isNotNull())
           .groupBy("symbol")
           .agg(F.avg(PRICE).alias("avg_price"),
                F.stddev_samp(PRICE).alias("price_volatility")))
    out = out.withColumn("volatility_percent",
                         F.try_divide(F.col("price_volatility"), F.col("avg_price")) * 100.0)
    return out.orderBy(F.col("volatility_percent").desc_nulls_last(), F.col("symbol").asc())


def market_summary(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row: symbols tracked, the newest market snapshot's figures, and mean
    change and total cap and volume over newest ticks that have a change.

    The newest-tick set already has one row per distinct symbol, so it also gives
    the tracked count; it is unioned with the single newest snapshot and reduced
    by one global aggregate (no cartesian join of partial results).
    """
    latest = latest_ticks(ticks)
    has_pct = F.col(PCT).isNotNull()
    tick_part = latest.select(
        F.lit(1).alias("is_tick"),
        F.when(has_pct, F.col(PCT)).alias("pct"),
        F.when(has_pct, F.coalesce(F.col("market_cap_usd").cast("double"), F.lit(0.0))).alias("cap"),
        F.when(has_pct, F.coalesce(F.col("total_volume_usd").cast("double"), F.lit(0.0))).alias("vol"),
        F.lit(None).cast("struct<fetch_timestamp:timestamp,data_source:string,"
                         "total_market_cap_usd:double,total_volume_24h_usd:double,"
                         "bitcoin_dominance_percentage:double,"
                         "market_cap_change_percentage_24h:double>").alias("market"))
    market_part = latest_market(snapshots).select(
        F.lit(0).alias("is_tick"), F.lit(None).cast("double").alias("pct"),
        F.lit(None).cast("double").alias("cap"), F.lit(None).cast("double").alias("vol"),
        F.struct("fetch_timestamp", "data_source", "total_market_cap_usd", "total_volume_24h_usd",
                 "bitcoin_dominance_percentage", "market_cap_change_percentage_24h")
        .alias("market"))
    agg = tick_part.unionByName(market_part).agg(
        F.sum("is_tick").cast("bigint").alias("total_cryptocurrencies_tracked"),
        F.first("market", ignorenulls=True).alias("m"),
        F.avg("pct").alias("average_price_change_24h"),
        F.coalesce(F.sum("cap"), F.lit(0.0)).alias("tracked_total_market_cap"),
        F.coalesce(F.sum("vol"), F.lit(0.0)).alias("tracked_total_volume"))
    return agg.select(
        F.coalesce("total_cryptocurrencies_tracked", F.lit(0).cast("bigint"))
        .alias("total_cryptocurrencies_tracked"),
        F.col("m.fetch_timestamp").alias("last_updated"),
        F.col("m.data_source").alias("data_source"),
        F.col("m.total_market_cap_usd").alias("global_market_cap_usd"),
        F.col("m.total_volume_24h_usd").alias("global_volume_24h_usd"),
        F.col("m.bitcoin_dominance_percentage").alias("bitcoin_dominance"),
        F.col("m.market_cap_change_percentage_24h").alias("market_cap_change_24h"),
        "average_price_change_24h", "tracked_total_market_cap", "tracked_total_volume")


# Relative standard deviation asked of the HyperLogLog++ sketch; its error bound
# stays well inside 5% at any cardinality.
APPROX_RSD = 0.01


def approx_symbol_count(ticks: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null symbols (exact text)."""
    return ticks.agg(F.approx_count_distinct("symbol", APPROX_RSD).cast("double")
                     .alias("symbols_estimate"))


def approx_daily_symbols(ticks: DataFrame) -> DataFrame:
    """Per lake day: estimated distinct symbols filed and the exact row count."""
    return (ticks.where(F.col("batch_timestamp").isNotNull())
            .groupBy(F.to_date("batch_timestamp").alias("day"))
            .agg(F.approx_count_distinct("symbol", APPROX_RSD).cast("double")
                 .alias("symbols_estimate"),
                 F.count(F.lit(1)).alias("rows")))
