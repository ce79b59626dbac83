"""Text formatting of numbers and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """Fixed two-decimal text of a double.

    ``format_number`` with an explicit pattern rounds the double's exact binary
    value half-to-even and adds no grouping separators (10.125 -> "10.12",
    10.135 -> "10.13" because 10.135 is stored just below the half).
    """
    return F.call_function("format_number", x, F.lit("0.00"))


# Symbol used in alert text when a record carries none.
UNKNOWN_SYMBOL = "UNKNOWN"

# Threshold of the 24h price change, in percent, above which a tick alerts (strictly).
ALERT_THRESHOLD_PCT = 10.0


def alert_message(symbol: Column, change_pct: Column) -> Column:
    """``ALERT: <symbol> has <change>% price change in 24h``."""
    return F.concat(F.lit("ALERT: "), F.coalesce(symbol, F.lit(UNKNOWN_SYMBOL)), F.lit(" has "),
                    two_decimals(change_pct), F.lit("% price change in 24h"))
