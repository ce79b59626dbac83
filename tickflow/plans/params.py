"""Default parameters of the scheduled jobs.

Jobs that look at "today" or "the last N hours" take an explicit reference time.
When none is passed they use the session setting ``tickflow.as_of`` (ISO text,
UTC), and otherwise ``DEFAULT_AS_OF``: the last instant of the stored two-month
price period, so reruns over the same tables give the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Last instant (UTC) of the loaded price period; the report day is its date.
DEFAULT_AS_OF = dt.datetime(2024, 4, 30, 23, 59, 59, 999999)

# Retention periods in days: ticks and market snapshots, run records, lake files.
TICK_RETENTION_DAYS = 30
RUN_RETENTION_DAYS = 90
FILE_RETENTION_DAYS = 30

# Watchlists used by the price lookups and by the scheduled ingest.
ALERT_WATCHLIST = "majors"
INGEST_WATCHLIST = "default"

# Symbol and window of the default price-history lookup.
HISTORY_SYMBOL = "aurm"
HISTORY_HOURS = 24

# First day of the volatility sample analysis (runs to the end of its month).
VOLATILITY_FROM = dt.date(2024, 4, 14)

# Hour partition read back by the single-partition scan and the JSON export.
SAMPLE_HOUR = dt.datetime(2024, 4, 30, 12)


def as_of(spark: SparkSession | None = None) -> dt.datetime:
    """The reference time of a run (naive UTC)."""
    if spark is not None:
        text = spark.conf.get("tickflow.as_of", None)
        if text:
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            if parsed.tzinfo is not None:
                parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return parsed
    return DEFAULT_AS_OF


def report_day(spark: SparkSession | None = None) -> dt.date:
    return as_of(spark).date()
