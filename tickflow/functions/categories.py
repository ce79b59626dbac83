"""Derived values and buckets over price, market cap, volume and 24h change.

Each function returns a Column so it runs inside whole-stage codegen. "Truthy"
means non-null and non-zero, the test the ingest code applies before dividing or
bucketing a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(c: ColumnOrName) -> Column:
    """Non-null and non-zero (false, not null, when the value is null)."""
    c = _col(c)
    return F.coalesce(c != 0, F.lit(False))


def distance_from_ath(price: ColumnOrName, ath: ColumnOrName) -> Column:
    """Percent below the all-time high, ``(ath - price) / ath * 100``.

    Null unless both values are truthy; negative when the price is above it.
    """
    price, ath = _col(price), _col(ath)
    return F.when(truthy(price) & truthy(ath), (ath - price) / ath * 100.0)


def volume_cap_ratio(price: ColumnOrName, cap: ColumnOrName, volume: ColumnOrName) -> Column:
    """24h volume over market cap when price, cap and volume are all truthy."""
    price, cap, volume = _col(price), _col(cap), _col(volume)
    return F.when(truthy(price) & truthy(cap) & truthy(volume),
                  F.try_divide(volume.cast("double"), cap.cast("double")))


# Price buckets in USD: upper bounds (exclusive) and labels, lowest first.
PRICE_BUCKETS = [(0.01, "micro"), (1, "low"), (100, "medium"), (1000, "high")]
PRICE_TOP = "ultra_high"

# Market-cap buckets of the enrichment step in USD, lowest first.
MARKET_CAP_BUCKETS = [(1e6, "nano"), (1e8, "micro"), (1e9, "small"), (1e10, "medium"),
                      (1e11, "large")]
MARKET_CAP_TOP = "mega"

# Volatility buckets on the absolute 24h change in percent, lowest first.
VOLATILITY_BUCKETS = [(2, "low"), (5, "medium"), (10, "high")]
VOLATILITY_TOP = "extreme"

# Five-tier market-cap view in USD, lowest first.
CAP_TIERS = [(1e6, "Micro (<$1M)"), (1e8, "Small ($1M-$100M)"), (1e9, "Medium ($100M-$1B)"),
             (1e10, "Large ($1B-$10B)")]
CAP_TIER_TOP = "Mega (>$10B)"

# Three-class market-cap sample analysis in USD, lowest first.
CAP_CLASSES = [(1e9, "Small Cap"), (1e10, "Mid Cap")]
CAP_CLASS_TOP = "Large Cap"


def _buckets(value: Column, bounds, top: str, guard: Column | None = None) -> Column:
    expr = None
    for bound, label in bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(top)
    return expr if guard is None else F.when(guard, expr)


def price_category(price: ColumnOrName) -> Column:
    """Price bucket for a truthy price, else null (negative prices are micro)."""
    price = _col(price)
    return _buckets(price, PRICE_BUCKETS, PRICE_TOP, truthy(price))


def market_cap_category(cap: ColumnOrName) -> Column:
    """Market-cap bucket for a truthy cap, else null."""
    cap = _col(cap)
    return _buckets(cap, MARKET_CAP_BUCKETS, MARKET_CAP_TOP, truthy(cap))


def volatility_category(change_pct: ColumnOrName) -> Column:
    """Bucket of ``abs(24h change)``; zero is low and null stays null."""
    change = F.abs(_col(change_pct))
    return _buckets(change, VOLATILITY_BUCKETS, VOLATILITY_TOP, change.isNotNull())


def cap_tier(cap: ColumnOrName) -> Column:
    """Five-tier label of a non-null cap (a cap of 0 is Micro); null cap gives null."""
    cap = _col(cap)
    return _buckets(cap, CAP_TIERS, CAP_TIER_TOP, cap.isNotNull())


def cap_class(cap: ColumnOrName) -> Column:
    """Three-class label; a null cap fails every bound and lands in the top class."""
    cap = _col(cap)
    expr = None
    for bound, label in CAP_CLASSES:
        cond = F.coalesce(cap < F.lit(bound), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(CAP_CLASS_TOP)
