"""Retention of stored rows and lake objects.

Row stores are external tables partitioned by a date column. Retention works at
partition level: a partition whose rows are all older than the cutoff is
unregistered, a partition holding both old and kept rows is rewritten with only
its kept rows into a new folder that the partition is then pointed at, and every
other partition is left untouched. Kept rows are never rewritten needlessly and
readers never see a half-applied state. Unregistered and superseded files are
left in place for the storage lifecycle rules to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tickflow.functions.timeparse import utc_instant
from tickflow.sources.lake import LakeTable


@dataclass
class RetentionReport:
    table_name: str
    deleted_rows: int
    kept_rows: int


def expire_rows(table: LakeTable, time_column: str, cutoff: dt.datetime,
                label: str | None = None, partitioned_by_day: bool = False,
                count_kept: bool = True) -> RetentionReport:
    """Remove rows with ``time_column`` strictly before ``cutoff`` (a row exactly
    at the cutoff, or without a time, is kept).

    ``partitioned_by_day``: the table's only partition column is the UTC date of
    ``time_column``, which lets all days but the cutoff's be decided by count. Without
    ``count_kept`` its later days are not counted either, and the report holds the cutoff's day alone.
    """
    part = table.partitions
    expired = F.col(time_column) < utc_instant(cutoff)
    if partitioned_by_day and len(part) == 1 \
            and isinstance(table.table().schema[part[0]].dataType, DateType):
        # A date-partitioned store: days before the cutoff's day are wholly
        # expired and later days wholly kept, so only the cutoff's day is read;
        # the rest needs row counts alone.
        day = F.col(part[0])
        boundary = cutoff.date()
        others = ~day.eqNullSafe(F.lit(boundary)) if count_kept else day < F.lit(boundary)
        counts = table.table().where(others).groupBy(*part).agg(
            F.count(F.lit(1)).alias("n"))
        # Rows without a time sit in the null day and are kept.
        whole = counts.select(*part, F.when(day < F.lit(boundary), F.col("n")).otherwise(0)
                              .alias("old"),
                              F.when((day > F.lit(boundary)) | day.isNull(), F.col("n"))
                              .otherwise(0).alias("keep"))
        edge = table.table().where(day == F.lit(boundary)).groupBy(*part).agg(
            F.count_if(expired).alias("old"),
            F.count_if(~F.coalesce(expired, F.lit(False))).alias("keep"))
        stats = whole.unionByName(edge).collect()
    else:
        # One row per partition: a scan of the time column only.
        stats = (table.table().groupBy(*part)
                 .agg(F.count_if(expired).alias("old"),
                      F.count_if(~F.coalesce(expired, F.lit(False))).alias("keep"))
                 .collect())
    drop = [tuple(r[c] for c in part) for r in stats if r.old and not r.keep]
    rewrite = [tuple(r[c] for c in part) for r in stats if r.old and r.keep]
    for values in rewrite:
        spec = F.lit(True)
        for c, v in zip(part, values):
            spec = spec & (F.col(c) == F.lit(v))
        kept = table.table().where(spec & ~F.coalesce(expired, F.lit(False))).drop(*part)
        target = f"{table.path}-rewrite-{uuid.uuid4().hex[:12]}"
        kept.write.parquet(target)
        table.relocate(values, target)
    table.drop(drop)
    return RetentionReport(label or table.name, sum(r.old for r in stats), sum(r.keep for r in stats))


def expired_files(files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Objects of a listing (``key, last_modified, size_bytes``) modified strictly
    before ``cutoff``, with their hour partition and whether every object of that
    partition expires.

    The per-partition check is a grouped aggregate joined back on the partition
    path, so a partition with very many objects is combined map-side and the join
    is split by adaptive skew handling rather than landing on one task.
    """
    partition = F.regexp_extract(
        F.col("key"), r"^((?:.*/)?year=[^/]*/month=[^/]*/day=[^/]*/hour=[^/]*)(?:/|$)", 1)
    listed = files.withColumns({
        "partition": F.when(partition != "", partition),
        "expired": F.col("last_modified") < utc_instant(cutoff),
    })
    per_partition = (listed.where(F.col("partition").isNotNull())
                     .groupBy("partition")
                     .agg(F.bool_and("expired").alias("partition_emptied")))
    expired = listed.where(F.col("expired"))
    return (expired.join(per_partition, "partition", "left")
            .select("key", "last_modified", "size_bytes", "partition", "partition_emptied"))
