"""Stretches of time in which successive readings stay on one side of a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Successive runs of each key that agree in ``beyond``, as one run."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    changed = ~F.col("beyond").eqNullSafe(F.lag("beyond").over(order))
    return (runs.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order))
            .groupBy(*keys, "run", "beyond")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
            .drop("run"))


def episodes(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Longest runs of successive ``readings`` that are ``beyond`` their limit.

    ``readings`` have the keys, ``at`` (once for each key), ``value`` and ``beyond``. Runs are formed within each
    day and then joined across days, so that no task orders all readings of a key. ``peak`` is the value
    farthest from 0, the positive one of two; ``ongoing`` tells that the key has no later reading.
    """
    single = readings.select(
        *keys, F.to_date("at").alias("day"), "beyond", F.col("at").alias("started_at"), F.col("at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("readings"), F.struct(F.abs("value").alias("size"), "value").alias("peak"))
    runs = _merged(_merged(single, [*keys, "day"]), keys)
    later = F.lead("started_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    return runs.withColumn("ongoing", later.isNull()).where("beyond").select(
        *keys, "started_at", "ended_at", "readings", F.col("peak.value").alias("peak"), "ongoing")
