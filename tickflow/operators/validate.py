"""Store rules for ticks, market snapshots and run records.

Each rule has a name; ``failed_rules`` lists the failed names in rule order and
``valid`` is true when none failed. Range rules let nulls pass, as the stores do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _failed(rules: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*(F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules))
    return F.filter(flagged, lambda x: x.isNotNull())


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def tick_rules() -> list[tuple[str, Column]]:
    return [
        ("symbol_required", _blank(F.col("symbol"))),
        ("fetch_timestamp_required", F.col("fetch_timestamp").isNull()),
        ("price_negative", F.col("current_price_usd") < 0),
        ("market_cap_negative", F.col("market_cap_usd") < 0),
        ("volume_negative", F.col("total_volume_usd") < 0),
        ("rank_below_one", F.col("market_cap_rank") < 1),
    ]


def market_rules() -> list[tuple[str, Column]]:
    def out_of_range(c):
        return (F.col(c) < 0) | (F.col(c) > 100)
    return [
        ("fetch_timestamp_required", F.col("fetch_timestamp").isNull()),
        ("data_source_required", _blank(F.col("data_source"))),
        ("total_market_cap_negative", F.col("total_market_cap_usd") < 0),
        ("total_volume_negative", F.col("total_volume_24h_usd") < 0),
        ("active_cryptocurrencies_negative", F.col("active_cryptocurrencies") < 0),
        ("bitcoin_dominance_range", out_of_range("bitcoin_dominance_percentage")),
        ("ethereum_dominance_range", out_of_range("ethereum_dominance_percentage")),
    ]


def with_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("failed_rules", _failed(rules)) \
        .withColumn("valid", F.size("failed_rules") == 0)


def validate_ticks(ticks: DataFrame) -> DataFrame:
    return with_rules(ticks, tick_rules())


def validate_market(snapshots: DataFrame) -> DataFrame:
    return with_rules(snapshots, market_rules())


def market_is_valid() -> Column:
    cond = F.lit(True)
    for _, failed in market_rules():
        cond = cond & ~F.coalesce(failed, F.lit(False))
    return cond
