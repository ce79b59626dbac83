"""Daily views of the trending-search and fear-and-greed responses, and of the
market store without its re-stored snapshots.

The price APIs return trending coins and the sentiment index with every fetch,
but nothing summarised them over time; these jobs turn the landed responses
into per-day tables next to the market totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import normalize as N
from tickflow.operators.last_known import last_known
from tickflow.plans.job import job
from tickflow.plans.payloads import (
    NORMALIZE_GLOBAL_SQL,
    NORMALIZE_SENTIMENT_SQL,
    NORMALIZE_TRENDING_SQL,
)
from tickflow.sources import tables


def trending_by_day(trending: DataFrame) -> DataFrame:
    """Per UTC day and coin id: trending responses listing it, entries, the best
    (lowest) and mean score, and the symbol it was listed under (the smallest)."""
    rows = trending.where(F.col("id").isNotNull())
    return (rows.groupBy(F.to_date("fetch_timestamp").alias("day"), "id")
            .agg(F.min("symbol").alias("symbol"),
                 F.count_distinct("payload_id").alias("responses"),
                 F.count(F.lit(1)).alias("appearances"),
                 F.min("trending_score").alias("best_score"),
                 F.avg("trending_score").alias("mean_score")))


@job
def trending_daily(spark: SparkSession, root: str) -> DataFrame:
    """How often and how high each coin trended per day."""
    return trending_by_day(N.normalize_trending(tables.raw_payloads(spark, root))).select(
        "day", "id", "symbol", "responses", "appearances", "best_score", "mean_score")


TRENDING_DAILY_SQL = f"""
WITH t AS ({NORMALIZE_TRENDING_SQL})
SELECT CAST(fetch_timestamp AS DATE) AS day, id, min(symbol) AS symbol,
       count(DISTINCT payload_id) AS responses, count(*) AS appearances,
       min(trending_score) AS best_score, avg(trending_score) AS mean_score
FROM t WHERE id IS NOT NULL GROUP BY 1, 2
"""


def price_impact(trending: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each trending entry with the coin's last price in the day before it was listed and in the day after.

    Both prices are the last one known at some time, so one lookup of two times per entry finds them.
    """
    prices = (ticks.where("current_price_usd > 0 and id is not null")
              .groupBy("id", F.col("fetch_timestamp").alias("at"))
              .agg(F.min(F.struct("data_source", (-F.col("current_price_usd")).alias("less"))).alias("first"))
              .select("id", "at", F.struct("at", (-F.col("first.less")).alias("price")).alias("known")))
    day = F.expr("interval 24 hours")
    asked = trending.select("payload_id", "entry", "id", F.col("fetch_timestamp").alias("listed_at")).withColumn(
        "at", F.explode(F.array(F.col("listed_at"), F.col("listed_at") + day)))
    fresh = F.when(F.col("known.at") > F.col("at") - day, F.col("known.price"))
    before, after = F.col("price_before_usd"), F.col("price_after_usd")
    return (last_known(asked, prices).groupBy("payload_id", "entry", "id", "listed_at")
            .agg(F.max(F.when(F.col("at") == F.col("listed_at"), fresh)).alias("price_before_usd"),
                 F.max(F.when(F.col("at") > F.col("listed_at"), fresh)).alias("price_after_usd"))
            .withColumn("change_percent", (after / before - 1) * 100))


@job
def trending_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much each coin's price moved in the day after it was listed among the trending searches."""
    return price_impact(N.normalize_trending(tables.raw_payloads(spark, root)), tables.ticks(spark, root))


def _last_price_sql(after: str, until: str) -> str:
    return f"""(SELECT current_price_usd FROM coin_ticks AS c
   WHERE c.id = t.id AND current_price_usd > 0 AND timezone('UTC', c.fetch_timestamp) > {after}
     AND timezone('UTC', c.fetch_timestamp) <= {until}
   ORDER BY c.fetch_timestamp DESC, c.data_source, current_price_usd DESC LIMIT 1)"""


TRENDING_PRICE_IMPACT_SQL = f"""
WITH t AS ({NORMALIZE_TRENDING_SQL}),
p AS (
  SELECT payload_id, entry, id, fetch_timestamp AS listed_at,
         {_last_price_sql("t.fetch_timestamp - INTERVAL 24 HOURS", "t.fetch_timestamp")} AS price_before_usd,
         {_last_price_sql("t.fetch_timestamp", "t.fetch_timestamp + INTERVAL 24 HOURS")} AS price_after_usd
  FROM t)
SELECT *, (price_after_usd / price_before_usd - 1) * 100 AS change_percent FROM p
"""


def sentiment_with_market(sentiment: DataFrame, market: DataFrame) -> DataFrame:
    """Per UTC day: readings, mean and last fear-and-greed value (last by fetch
    time, then payload id) and the day's newest global snapshot figures; days
    with only one of the two sources keep nulls for the other."""
    s = sentiment.groupBy(F.to_date("fetch_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("fear_greed_value").alias("mean_fear_greed"),
        F.max_by(F.struct("fear_greed_value", "fear_greed_classification"),
                 F.struct("fetch_timestamp", "payload_id")).alias("last"))
    m = market.groupBy(F.to_date("fetch_timestamp").alias("day")).agg(
        F.max_by(F.struct("total_market_cap_usd", "bitcoin_dominance_percentage"),
                 F.struct("fetch_timestamp", "payload_id")).alias("newest"))
    joined = s.join(m, "day", "full")
    return joined.select(
        "day", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "mean_fear_greed",
        F.col("last.fear_greed_value").alias("last_fear_greed"),
        F.col("last.fear_greed_classification").alias("last_classification"),
        F.col("newest.total_market_cap_usd").alias("total_market_cap_usd"),
        F.col("newest.bitcoin_dominance_percentage").alias("bitcoin_dominance_percentage"))


@job
def sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fear-and-greed readings next to the day's newest market totals."""
    payloads = tables.raw_payloads(spark, root)
    return sentiment_with_market(N.normalize_sentiment(payloads), N.normalize_global(payloads))


SENTIMENT_DAILY_SQL = f"""
WITH s AS ({NORMALIZE_SENTIMENT_SQL}),
g AS ({NORMALIZE_GLOBAL_SQL}),
sd AS (
  SELECT CAST(fetch_timestamp AS DATE) AS day, count(*) AS readings,
         avg(fear_greed_value) AS mean_fear_greed,
         arg_max(fear_greed_value, (fetch_timestamp, payload_id)) AS last_fear_greed,
         arg_max(fear_greed_classification, (fetch_timestamp, payload_id)) AS last_classification
  FROM s GROUP BY 1),
gd AS (
  SELECT CAST(fetch_timestamp AS DATE) AS day,
         arg_max(total_market_cap_usd, (fetch_timestamp, payload_id)) AS total_market_cap_usd,
         arg_max(bitcoin_dominance_percentage, (fetch_timestamp, payload_id))
           AS bitcoin_dominance_percentage
  FROM g GROUP BY 1)
SELECT coalesce(sd.day, gd.day) AS day, coalesce(sd.readings, 0) AS readings, sd.mean_fear_greed,
       sd.last_fear_greed, sd.last_classification, gd.total_market_cap_usd,
       gd.bitcoin_dominance_percentage
FROM sd FULL OUTER JOIN gd ON sd.day = gd.day
"""


def first_inserted(snapshots: DataFrame) -> DataFrame:
    """Market snapshots stored more than once (same fetch time and source under
    a new id and insert time) reduced to the first insert, with the copy count.
    One grouped aggregate: copies of a snapshot are combined map-side."""
    first = F.min_by(F.struct(*[c for c in snapshots.columns]),
                     F.struct("inserted_at", "snapshot_id"))
    agg = snapshots.groupBy("fetch_timestamp", "data_source").agg(
        first.alias("s"), F.count(F.lit(1)).alias("copies"))
    return agg.select("s.*", "copies")


@job
def market_snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored market reading (fetch time and source): the first
    insert, and how many copies the store holds."""
    return first_inserted(tables.market_snapshots(spark, root)).select(
        "snapshot_id", "fetch_timestamp", "data_source", "total_market_cap_usd",
        "bitcoin_dominance_percentage", "inserted_at", "copies")


MARKET_SNAPSHOT_DEDUP_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_timestamp, data_source
                               ORDER BY inserted_at, snapshot_id) AS rn,
         count(*) OVER (PARTITION BY fetch_timestamp, data_source) AS copies
  FROM market_snapshots)
SELECT snapshot_id, timezone('UTC', fetch_timestamp) AS fetch_timestamp, data_source,
       total_market_cap_usd, bitcoin_dominance_percentage,
       timezone('UTC', inserted_at) AS inserted_at, copies
FROM r WHERE rn = 1
"""
