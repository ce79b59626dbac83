"""Alerts for the coins of each watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.episodes import episodes
from tickflow.plans.job import job
from tickflow.sources import tables

#: Percent, for lists that set no threshold of their own.
DEFAULT_THRESHOLD = 10.0


def alert_episodes(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row per list, coin and stretch of time in which the coin's 24-hour change stays beyond the list's threshold.

    A coin has one reading per fetch time, the largest change in either direction, so repeated ticks count once.
    """
    listed = watchlists.select(
        "list_name", F.coalesce("alert_threshold_pct", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.explode(F.array_distinct(F.transform(F.split("coin_ids", ","), lambda item: F.trim(item)))).alias("id")).where("id != ''")
    change = F.col("price_change_percentage_24h")
    readings = (ticks.where(change.isNotNull() & (F.col("current_price_usd") != 0))
                .join(listed.select("id").distinct(), "id", "left_semi")
                .groupBy("id", F.col("fetch_timestamp").alias("at"))
                .agg(F.max(F.struct(F.abs(change).alias("size"), change.alias("value"))).alias("largest")))
    readings = readings.join(listed, "id").select(
        "list_name", "id", "at", "largest.value", (F.col("largest.size") > F.col("threshold")).alias("beyond"))
    return episodes(readings, ["list_name", "id"]).withColumnRenamed("peak", "peak_change_percent")


@job
def watchlist_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each stretch of large price changes of a listed coin, instead of one for every tick."""
    return alert_episodes(tables.ticks(spark, root), tables.watchlists(spark, root))


WATCHLIST_ALERT_EPISODES_SQL = """
WITH l AS (
  SELECT DISTINCT list_name, coalesce(alert_threshold_pct, 10) AS threshold, trim(item, ' ') AS id
  FROM (SELECT *, unnest(string_split(coin_ids, ',')) AS item FROM watchlists) AS w WHERE trim(item, ' ') <> ''),
r AS (
  SELECT id, timezone('UTC', fetch_timestamp) AS seen, price_change_percentage_24h AS value
  FROM coin_ticks WHERE price_change_percentage_24h IS NOT NULL AND current_price_usd <> 0
  QUALIFY row_number() OVER (PARTITION BY id, fetch_timestamp ORDER BY abs(value) DESC, value DESC) = 1),
n AS (
  SELECT list_name, id, seen, value, abs(value) > threshold AS beyond, lead(seen) OVER w IS NULL AS newest,
         row_number() OVER w - row_number() OVER (PARTITION BY list_name, id, abs(value) > threshold ORDER BY seen) AS run
  FROM l JOIN r USING (id) WINDOW w AS (PARTITION BY list_name, id ORDER BY seen))
SELECT list_name, id, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS readings,
       first(value ORDER BY abs(value) DESC, value DESC) AS peak_change_percent, bool_or(newest) AS ongoing
FROM n WHERE beyond GROUP BY list_name, id, run
"""
