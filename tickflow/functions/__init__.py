"""Column expressions used by the operators; all are built-in Spark functions."""

from tickflow.functions.categories import (
    cap_class,
    cap_tier,
    distance_from_ath,
    market_cap_category,
    price_category,
    truthy,
    volatility_category,
    volume_cap_ratio,
)
from tickflow.functions.text import alert_message, two_decimals
from tickflow.functions.timeparse import parse_iso_timestamp

__all__ = [
    "alert_message", "cap_class", "cap_tier", "distance_from_ath", "market_cap_category",
    "parse_iso_timestamp", "price_category", "truthy", "two_decimals", "volatility_category",
    "volume_cap_ratio",
]
