"""Top-k lists over the newest ticks: gainers, losers, movers and rank tables.

Every list has a total order (ties fall back to the symbol and then time), so
results are reproducible. Positions are assigned with ``row_number`` filtered to
``<= k``; Catalyst applies that limit inside each input partition before the
shuffle (``WindowGroupLimit``), so only ``k`` rows per partition move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PCT = "price_change_percentage_24h"


def _top(df: DataFrame, order: list[Column], k: int | None,
         partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    return ranked


def gainers_losers(latest: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` gainers (change > 0, largest first) and losers (change < 0,
    smallest first) among the newest ticks; zero and null are in neither."""
    moved = latest.where(F.col(PCT) != 0).withColumn(
        "side", F.when(F.col(PCT) > 0, F.lit("gainer")).otherwise(F.lit("loser")))
    # One ascending key serves both sides: -change for gainers, change for losers.
    key = F.when(F.col("side") == "gainer", -F.col(PCT)).otherwise(F.col(PCT))
    order = [key.asc(), F.col("symbol").asc()]
    return _top(moved, order, limit, ["side"])


def top_movers(latest: DataFrame, k: int = 20) -> DataFrame:
    """Symbols whose newest tick has the largest absolute 24h change."""
    kept = latest.where(F.col(PCT).isNotNull())
    return _top(kept, [F.abs(F.col(PCT)).desc(), F.col("symbol").asc()], k)


def movers_by_abs_change(latest: DataFrame) -> DataFrame:
    """All symbols with a newest change, by absolute change (no limit)."""
    return latest.where(F.col(PCT).isNotNull()).orderBy(F.abs(F.col(PCT)).desc(),
                                                        F.col("symbol").asc())


def top_moving_snapshots(rows: DataFrame, k: int = 10) -> DataFrame:
    """Single snapshots with the largest absolute change; a symbol may repeat."""
    order = [F.abs(F.col(PCT)).desc_nulls_last(), F.col("symbol").asc_nulls_last(),
             F.col("fetch_timestamp").asc(), F.col("data_source").asc(),
             F.col("current_price_usd").desc_nulls_last()]
    return _top(rows, order, k)


def top_by_rank(latest: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` newest ticks by market-cap rank, unranked coins first."""
    return _top(latest, [F.col("market_cap_rank").asc_nulls_first(), F.col("symbol").asc()], k)
