"""As-of lookup: the last reading at or before given times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(points: DataFrame, readings: DataFrame) -> DataFrame:
    """``points`` (``id``, ``at`` and other columns) with ``known``, the newest of ``readings`` at or before ``at``.

    ``readings`` have ``id``, ``at`` and ``known``, a structure that starts with the time; one row per ``id``
    and ``at``. ``known`` is null where nothing came before, or where ``id`` is null. Times are compared within
    an hour of one id first; only one row for each hour is then followed through an id's whole history, so
    that an id with a large part of all readings is spread over tasks.
    """
    wanted = readings.join(points.select("id").distinct(), "id", "left_semi")
    both = (points.withColumn("asked", F.lit(True)).unionByName(wanted, allowMissingColumns=True)
            .withColumn("hour", F.date_trunc("hour", "at")))
    # At equal times the reading comes before the points.
    so_far = Window.partitionBy("id", "hour").orderBy("at", F.col("asked").asc_nulls_first())
    within = both.withColumn("within", F.last("known", ignorenulls=True).over(so_far)).where("asked")
    before = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (both.where("id is not null").groupBy("id", "hour").agg(F.max("known").alias("newest"))
             .select("id", "hour", F.last("newest", ignorenulls=True).over(before).alias("earlier")))
    return within.join(hours, ["id", "hour"], "left").select(
        *points.columns, F.coalesce("within", "earlier").alias("known"))
