"""Newest row per key: the latest-prices lookups and views.

Picking the newest tick per symbol is done in two steps. A hash aggregate finds
each symbol's greatest fetch time (partial aggregation, no sort, reading two
columns), and a semi-join keeps only the rows at that time; ties among those few
candidates are broken with ``row_number() == 1`` over a window, which Catalyst
runs as a ``WindowGroupLimit`` inside each input partition before the shuffle. A
symbol holding a large share of all ticks is thus collapsed map-side and never
lands whole on one task, and the full table is never sorted. The per-symbol
maximum has one row per symbol; Spark picks the join from its measured size.

Null filters are applied *after* the newest row is chosen: a symbol whose newest
value is null drops out instead of falling back to an older tick.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant

# Recency order of ticks of one symbol: newest fetch first, then the smaller
# source, the smaller coin id, and the larger price (nulls last).
def tick_recency() -> list[Column]:
    return [
        F.col("fetch_timestamp").desc_nulls_last(),
        F.col("data_source").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("current_price_usd").desc_nulls_last(),
    ]

# Recency order of market snapshots: newest fetch, then newest insert, then the
# greater snapshot id.
def snapshot_recency() -> list[Column]:
    return [
        F.col("fetch_timestamp").desc_nulls_last(),
        F.col("inserted_at").desc_nulls_last(),
        F.col("snapshot_id").desc_nulls_last(),
    ]


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_by_time(df: DataFrame, keys: list[str], time_column: str,
                   order: list[Column]) -> DataFrame:
    """One row per ``keys``: among the rows at the key's greatest ``time_column``,
    the first in ``order``. Rows without a time are never newest."""
    top = df.groupBy(*keys).agg(F.max(time_column).alias("_top_time"))
    cond = [df[k] == top[k] for k in keys] + [df[time_column] == top["_top_time"]]
    candidates = df.join(top, cond, "left_semi")
    return newest_per_key(candidates, keys, order)


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Newest tick of every symbol, symbols compared exactly as stored; null symbols ignored."""
    return newest_by_time(ticks.where(F.col("symbol").isNotNull()), ["symbol"], "fetch_timestamp",
                          tick_recency())


def latest_per_symbol(ticks: DataFrame, symbols: list[str] | None = None,
                      limit: int | None = 100) -> DataFrame:
    """Latest-prices lookup: optional symbol list (upper-cased, matched exactly;
    empty means all), then the first ``limit`` symbols in code-point order."""
    if symbols:
        wanted = sorted({s.upper() for s in symbols})
        ticks = ticks.where(F.col("symbol").isin(wanted))
    latest = latest_ticks(ticks)
    ordered = latest.orderBy(F.col("symbol").asc())
    return ordered.limit(limit) if limit is not None else ordered


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Latest-prices view: newest tick per symbol by market-cap rank, unranked first."""
    return latest_ticks(ticks).orderBy(F.col("market_cap_rank").asc_nulls_first(),
                                       F.col("symbol").asc())


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start and end (exclusive) of a calendar day."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def filed_on_day(ticks: DataFrame, day: dt.date | str, column: str = "batch_timestamp") -> DataFrame:
    """Rows filed in one UTC day of the lake (by arrival time, so late rows count
    on their arrival day). A range on the raw column pushes down to Parquet."""
    start, end = day_bounds(day)
    c = F.col(column)
    return ticks.where((c >= utc_instant(start)) & (c < utc_instant(end)))


def latest_for_day(ticks: DataFrame, day: dt.date | str) -> DataFrame:
    """Newest tick per symbol among the rows filed on ``day``."""
    return latest_ticks(filed_on_day(ticks, day))


def latest_market(snapshots: DataFrame) -> DataFrame:
    """The newest stored market snapshot (one row)."""
    return snapshots.orderBy(*snapshot_recency()).limit(1)


def latest_by_id(ticks: DataFrame, ids: DataFrame) -> DataFrame:
    """Newest tick of every coin id listed in ``ids`` (one column ``id``).

    The id list is joined as a semi-join; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    wanted = ticks.join(ids.select("id").distinct(), "id", "left_semi")
    order = [F.col("fetch_timestamp").desc_nulls_last(), F.col("data_source").asc_nulls_last(),
             F.col("current_price_usd").desc_nulls_last()]
    return newest_by_time(wanted, ["id"], "fetch_timestamp", order)
