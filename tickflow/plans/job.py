"""Decorator shared by the runnable jobs."""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


def job(fn):
    """Mark ``fn(spark, root, ...)`` as a job: it runs with the session clock in
    UTC, because lake partitions, report days and hour buckets are UTC."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        # JSON objects may repeat a key; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        return fn(spark, root, *args, **kwargs)
    return run
