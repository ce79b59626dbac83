"""Exact percentiles of very large groups, without holding or sorting a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float],
                      width: float) -> DataFrame:
    """Percentiles of ``value`` per ``keys``, interpolated linearly at ``1 + share * (rows - 1)``.

    ``shares`` maps the name of each result column to its share. Rows are counted in buckets of
    ``width`` first; the counts tell which buckets hold the wanted places, and only the values
    of these are then ordered. Both counts are combined before they are shuffled, so that a group
    with most of the rows costs no more than another. Null keys form a group; null values are
    ignored, and a group without values is absent.
    """
    rows = rows.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_value"), F.floor(F.col(value) / width).alias("_bucket"))
    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_count")).withColumns({
        "_to": F.sum("_count").over(in_order), "_total": F.sum("_count").over(Window.partitionBy(*keys))})
    # The places below and above each percentile, from 1.
    place = lambda share: 1 + F.lit(share) * (F.col("_total") - 1)
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), end(place(share)).cast("long").alias("place"),
                 (place(share) - F.floor(place(share))).alias("part"), F.lit(upper).alias("upper"))
        for name, share in shares.items() for upper, end in ((False, F.floor), (True, F.ceil))]))
    wanted = buckets.select(*keys, "_bucket", (F.col("_to") - F.col("_count")).alias("_before"), "_to",
                            wanted.alias("_w")).where("_w.place > _before and _w.place <= _to")
    named = [F.col(k).alias(f"_{i}") for i, k in enumerate(keys)]
    same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)] + [F.col("_bucket") == F.col("_b")]
    held = wanted.select(*named, F.col("_bucket").alias("_b")).distinct()
    values = rows.join(held, same, "left_semi").groupBy(*keys, "_bucket", "_value").agg(F.count("*").alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "_bucket").orderBy("_value"))
    values = values.withColumn("_upto", upto)
    wanted = wanted.select(*named, F.col("_bucket").alias("_b"), "_before", "_w")
    at = F.col("_w.place") - F.col("_before")
    found = values.join(wanted, same).where((at <= F.col("_upto")) & (at > F.col("_upto") - F.col("_count")))
    weight = F.when(F.col("_w.upper"), F.col("_w.part")).otherwise(1 - F.col("_w.part"))
    return found.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("_w.name") == name, F.col("_value") * weight)).alias(name) for name in shares])
