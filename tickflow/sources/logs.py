"""Append-only logs (market store, run log): every batch is stored as given.

A log is a Parquet folder written with ``mode('append')``. Each appended row gets
``inserted_at`` (the append time) and ``log_batch`` (an id of the append), so a
repeated batch is stored twice and each append can be read back on its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant


def append_log(rows: DataFrame, path: str, at: dt.datetime | None = None) -> str:
    """Append ``rows`` to the log at ``path`` without deduplication; returns the
    batch id of this append."""
    batch = uuid.uuid4().hex
    stamp = utc_instant(at) if at is not None else F.current_timestamp()
    (rows.withColumns({"inserted_at": stamp, "log_batch": F.lit(batch)})
     .write.mode("append").parquet(path))
    return batch


def read_log(spark: SparkSession, path: str, batch: str | None = None) -> DataFrame:
    """The whole log, or only the rows of one append."""
    log = spark.read.parquet(path)
    return log if batch is None else log.where(F.col("log_batch") == batch)
