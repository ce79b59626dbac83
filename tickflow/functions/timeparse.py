"""Parsing of ISO-8601 date-time text as the price APIs send it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T' or space, time, optional fraction of up to six digits,
# optional 'Z' or +hh:mm / -hh:mm offset. Text without a zone is UTC.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(text: Column) -> Column:
    """UTC instant of ISO-8601 text; null for null, '', 'n/a' or any other text.

    The shape check keeps the result strict (no date-only or unpadded forms);
    ``try_cast`` never raises, so a well-shaped but impossible date is null too.
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def utc_instant(moment) -> Column:
    """Timestamp literal of a naive UTC ``datetime`` (or ``date``), independent of
    the Python process's and the session's time zone."""
    import datetime as dt
    if isinstance(moment, dt.date) and not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment)
