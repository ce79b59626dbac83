"""The tick store: one row per key ``(symbol, fetch_timestamp, data_source)``.

Writes are insert-if-absent: incoming ticks are validated (rejects go to a
quarantine folder), reduced to one winner per key inside the batch (the first
write: earliest batch time, rows without one after, then the smaller price), and
anti-joined null-safely against the stored keys. A key already stored counts as
a successful duplicate and changes nothing, so replaying a batch adds no row.

The store is an external table partitioned by ``fetch_date``; only the stored
days the batch touches are read (partition pruning), and the anti-join includes
that column, so each incoming day is compared only with the same stored day.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.latest import newest_per_key
from tickflow.operators.validate import validate_ticks
from tickflow.session import observed
from tickflow.sources.lake import LakeTable

STORE_KEY = ["symbol", "fetch_timestamp", "data_source"]
STORE_PARTITION = "fetch_date"


def first_write_order() -> list[Column]:
    """Which of several writes of one key is the first: earliest batch time (rows
    without one come after), then the smaller price (nulls last); remaining ties
    go to the smaller coin id, cap, volume and change, so the choice is total."""
    return [F.col(c).asc_nulls_last() for c in
            ["batch_timestamp", "current_price_usd", "id", "market_cap_usd", "total_volume_usd",
             "price_change_percentage_24h"]]


@dataclass
class UpsertReport:
    incoming: int
    rejected: int
    inserted: int
    duplicates: int

    @property
    def succeeded(self) -> int:
        """Inserted plus duplicates: a repeat of a stored key is a success."""
        return self.inserted + self.duplicates


class TickStore:
    def __init__(self, spark: SparkSession, path: str, name: str = "tick_store"):
        self.spark = spark
        self.table = LakeTable(spark, path, name, partitions=[STORE_PARTITION])

    def read(self) -> DataFrame:
        return self.table.table()

    def upsert(self, incoming: DataFrame, quarantine_path: str | None = None,
               order: list[Column] | None = None) -> UpsertReport:
        # The rules are cheap column expressions; re-reading the columnar input
        # for each of the two writes is faster than caching every wide row.
        checked = validate_ticks(incoming)
        tag = uuid.uuid4().hex[:8]
        seen = Observation(f"incoming_{tag}")
        counted = checked.observe(seen, F.count(F.lit(1)).alias("n"),
                                  F.count_if(~F.col("valid")).alias("bad"))
        if quarantine_path:
            counted.where(~F.col("valid")).write.mode("append").parquet(quarantine_path)
        else:
            counted.write.format("noop").mode("overwrite").save()
        counts = observed(seen, n=0, bad=0)
        valid = checked.where(F.col("valid")).drop("failed_rules", "valid")
        winners = newest_per_key(valid, STORE_KEY, order or first_write_order())
        winners = winners.withColumn(STORE_PARTITION, F.to_date("fetch_timestamp"))
        if not self.table.exists():
            self.table.declare(winners.schema)
        # Only the stored days the batch touches can hold its keys; naming them
        # prunes the store scan to those partitions (a short column-pruned job).
        days = [r[0] for r in valid.select(F.to_date("fetch_timestamp").alias("d"))
                .distinct().collect()]
        stored = self.read().where(F.col(STORE_PARTITION).isin(days)) \
            .select(*STORE_KEY, STORE_PARTITION)
        cond = [winners[STORE_PARTITION] == stored[STORE_PARTITION]] + [
            winners[k].eqNullSafe(stored[k]) for k in STORE_KEY]
        new = winners.join(stored, cond, "left_anti")
        written = Observation(f"inserted_{tag}")
        new = new.observe(written, F.count(F.lit(1)).alias("n"))
        self.table.insert(new, [(d,) for d in days], sort_by=["symbol", "fetch_timestamp"])
        inserted = int(observed(written, n=0)["n"])
        valid_n = int(counts["n"]) - int(counts["bad"])
        return UpsertReport(incoming=int(counts["n"]), rejected=int(counts["bad"]),
                            inserted=inserted, duplicates=valid_n - inserted)
