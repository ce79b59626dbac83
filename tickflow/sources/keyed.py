"""A keyed table that micro-batches append to and readers merge.

Rows are appended as they arrive (``insertInto`` the catalog table, partitioned
by a date column), so a micro-batch costs in proportion to its own size however
large the table is. The current view keeps, per key, the first row in the
table's preference order (the earliest arrival for a first-write-wins store,
the newest update for a rollup), chosen by a window that Spark limits inside
each input partition before the shuffle.

Appending is idempotent for the view: a micro-batch replayed after a restart
adds copies of rows already present, and the view is unchanged. ``compact``
rewrites chosen date partitions to their view rows into a new version folder
and repoints the partitions, without touching other partitions or removing files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.latest import newest_per_key
from tickflow.sources.lake import LakeTable


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, name: str, key: list[str],
                 date_column: str, time_column: str, prefer: Callable[[], list[Column]]):
        self.spark = spark
        self.key = key
        self.date_column = date_column
        self.time_column = time_column
        self.prefer = prefer
        self.table = LakeTable(spark, path, name, partitions=[date_column])

    def exists(self) -> bool:
        return self.table.exists()

    def stored(self) -> DataFrame:
        """Every appended row, copies included."""
        return self.table.table()

    def read(self) -> DataFrame:
        """The current view: one row per key, the first in preference order."""
        return newest_per_key(self.stored(), self.key, self.prefer()).drop(self.date_column)

    def view_of(self, keys: DataFrame, days: list) -> DataFrame:
        """View rows of the given keys, reading only the given date partitions."""
        rows = self.stored().where(F.col(self.date_column).isin(days))
        cond = [rows[k].eqNullSafe(keys[k]) for k in self.key]
        return newest_per_key(rows.join(keys, cond, "left_semi"), self.key, self.prefer()) \
            .drop(self.date_column)

    def append(self, rows: DataFrame) -> None:
        """Append rows (any number, copies allowed); new date partitions are
        registered by the insert itself."""
        dated = rows.withColumn(self.date_column, F.to_date(self.time_column))
        if not self.table.exists():
            self.table.declare(dated.schema)
        days = [tuple(r) for r in dated.select(self.date_column).distinct().collect()]
        if days:
            self.table.insert(dated, days, sort_by=list(self.key))

    def compact(self, days: list) -> None:
        """Rewrite the given date partitions to one row per key."""
        if not days:
            return
        rows = self.stored().where(F.col(self.date_column).isin(days))
        view = newest_per_key(rows, self.key, self.prefer())
        self.table.attach(self.table.write_version(view, sort_by=list(self.key)))
