"""Tables kept current from newly landed ticks alone: newest prices, and price candles.

Neither reads the tick history again. A micro-batch is reduced first, to one row for each coin
or candle, and then merged with the stored rows that it touches. Each table or partition
changes at once, and a batch replayed after a failure changes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.latest import newest_by_time, newest_per_key, tick_recency
from tickflow.plans.job import job
from tickflow.plans.price_series import coin
from tickflow.session import new_run_dir
from tickflow.sources.lake import LAKE_DATABASE, LakeTable, point_table
from tickflow.streaming import runner
from tickflow.streaming.sources import landed_table

PRICE_COLUMNS = ["symbol", "id", "name", "data_source", "fetch_timestamp", "current_price_usd", "market_cap_usd",
                 "total_volume_usd", "price_change_percentage_24h", "market_cap_rank"]


def _recency() -> list[Column]:
    """``tick_recency`` with its remaining ties broken, so that the order of arrival never counts."""
    larger = ["market_cap_usd", "total_volume_usd", "price_change_percentage_24h", "market_cap_rank"]
    return [*tick_recency(), *[F.col(c).desc_nulls_last() for c in larger], F.col("name").asc_nulls_last()]


class NewestPrices:
    """The newest tick of every symbol, one row each, below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base.rstrip('/')}/newest"
        self.name = f"{LAKE_DATABASE}.newest_prices_{base.rstrip('/').rsplit('-', 1)[-1]}"

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def update(self, ticks: DataFrame) -> None:
        """Take in landed ticks, in any order. Ticks without symbol are ignored."""
        rows = newest_by_time(ticks.select(PRICE_COLUMNS).where("symbol is not null"), ["symbol"], "fetch_timestamp", _recency())
        if self.spark.catalog.tableExists(self.name):
            rows = newest_per_key(rows.unionByName(self.read()), ["symbol"], _recency())
        version = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(version)
        point_table(self.spark, self.name, version, rows.schema)


@job
def latest_prices_stream(spark: SparkSession, root: str, base: str | None = None, trigger: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Keep a stored table of every symbol's newest tick current as ticks land; returns the table."""
    base = base or new_run_dir(spark, "latest_prices")
    prices = NewestPrices(spark, base)
    query = runner.for_each_batch(landed_table(spark, root, "coin_ticks", max_files),
                                  lambda batch, _: prices.update(batch), f"{base}/checkpoint", trigger)
    runner.settle(query, trigger)
    return prices.read()


LATEST_PRICES_STREAM_SQL = """
SELECT symbol, id, name, data_source, timezone('UTC', fetch_timestamp) AS fetch_timestamp, current_price_usd,
       market_cap_usd, total_volume_usd, price_change_percentage_24h, market_cap_rank
FROM coin_ticks WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, data_source, id NULLS LAST,
  current_price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST, total_volume_usd DESC NULLS LAST,
  price_change_percentage_24h DESC NULLS LAST, market_cap_rank DESC NULLS LAST, name NULLS LAST) = 1
"""

PERIODS = ["hour", "day", "week"]
CANDLE = ["symbol", "period", "starts_at"]


def _merged(rows: DataFrame, **parts: Column) -> DataFrame:
    """Candles from parts of them: everything kept is a minimum, a maximum or a sum."""
    least = ["open", "close", "low_usd"]
    return rows.groupBy(*CANDLE).agg(
        *[F.min(parts.get(c, F.col(c))).alias(c) for c in least], F.max(parts.get("high_usd", F.col("high_usd"))).alias("high_usd"),
        F.sum(parts.get("total_usd", F.col("total_usd"))).alias("total_usd"),
        F.sum(parts.get("data_points", F.col("data_points"))).alias("data_points"))


class Candles:
    """Open, high, low and close prices by coin, period and start, partitioned by the start's day.

    Every partition names the last batch merged into it. After a failure between two partitions
    the replayed batch is merged into those that lack it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.table = LakeTable(spark, f"{base.rstrip('/')}/candles", f"candles_{base.rstrip('/').rsplit('-', 1)[-1]}",
                               partitions=["start_day"])

    def update(self, ticks: DataFrame, batch_id: int) -> None:
        price = F.col("current_price_usd")
        ticks = ticks.where(price > 0).select(coin().alias("symbol"), "fetch_timestamp", "data_source", price).where("symbol is not null")
        starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "fetch_timestamp").alias("starts_at"))
                                     for p in PERIODS]))
        at = F.unix_micros("fetch_timestamp")
        first = lambda time: F.struct(time.alias("at"), F.col("data_source").alias("source"), (-price).alias("less"))
        new = _merged(ticks.select("*", starts.alias("s")).select("*", "s.*"), open=first(at), close=first(-at),
                      low_usd=price, high_usd=price, total_usd=price, data_points=F.lit(1))
        new = new.withColumn("start_day", F.to_date("starts_at"))
        if self.table.exists():
            days = [tuple(r) for r in new.select("start_day").distinct().collect()]
            stored = self.table.within(days)
            done = stored.groupBy("start_day").agg(F.max("last_batch").alias("b")).where(F.col("b") >= batch_id).select("start_day").collect()
            done = [r.start_day for r in done]
            new, stored = (x.where(~F.col("start_day").isin(done)) if done else x for x in (new, stored))
            new = _merged(new.unionByName(stored.drop("last_batch"))).withColumn("start_day", F.to_date("starts_at"))
        new = new.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        if not self.table.exists():
            self.table.declare(new.schema)
        self.table.attach(self.table.write_version(new, sort_by=CANDLE))
        self.table.spark.catalog.refreshTable(self.table.name)

    def read(self) -> DataFrame:
        return self.table.table().select(
            *CANDLE, (-F.col("open.less")).alias("open_usd"), "high_usd", "low_usd", (-F.col("close.less")).alias("close_usd"),
            (F.col("total_usd") / F.col("data_points")).alias("avg_price_usd"), "data_points")


@job
def price_candles(spark: SparkSession, root: str, base: str | None = None, trigger: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Price candles per coin for hours, days and weeks, kept current as ticks land, late ones included."""
    base = base or new_run_dir(spark, "candles")
    candles = Candles(spark, base)
    query = runner.for_each_batch(landed_table(spark, root, "coin_ticks", max_files), candles.update, f"{base}/checkpoint", trigger)
    runner.settle(query, trigger)
    return candles.read()


PRICE_CANDLES_SQL = """
WITH t AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol, timezone('UTC', fetch_timestamp) AS f, data_source, current_price_usd AS price
  FROM coin_ticks WHERE current_price_usd > 0),
p AS (SELECT *, unnest(['hour', 'day', 'week']) AS period FROM t WHERE symbol IS NOT NULL),
s AS (SELECT *, CAST(date_trunc(period, f) AS TIMESTAMP) AS starts_at FROM p)
SELECT symbol, period, starts_at, first(price ORDER BY f, data_source, price DESC) AS open_usd, max(price) AS high_usd,
       min(price) AS low_usd, first(price ORDER BY f DESC, data_source, price DESC) AS close_usd,
       avg(price) AS avg_price_usd, count(*) AS data_points
FROM s GROUP BY symbol, period, starts_at
"""
