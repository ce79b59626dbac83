"""Watchlist settings: which coin ids a job looks at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_ids(watchlists: DataFrame, list_name: str) -> DataFrame:
    """Distinct coin ids of one named list: comma-split, trimmed of spaces, empty
    items dropped; ids keep their case (matching is exact)."""
    items = (watchlists.where(F.col("list_name") == list_name)
             .select(F.explode(F.split("coin_ids", ",")).alias("item")))
    return (items.select(F.trim("item").alias("id"))
            .where(F.col("id") != "")
            .distinct())


def on_watchlist(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose ``column`` is one of ``ids``; a semi-join, so each row appears at
    most once and the id list is never exploded against the data."""
    return rows.join(ids.withColumnRenamed("id", column), column, "left_semi")
