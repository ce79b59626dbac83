"""Upkeep of the lake: merging small files, and adding ticks that never reached it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import new_run_dir
from tickflow.sources.lake import LakeTable, with_hour_partition
from tickflow.sources.tick_store import STORE_KEY

FILE_BYTES = 128 << 20
FILES_PER_TASK = 64
ROWS_PER_TASK = 200_000


def partition_files(table: LakeTable, partitions: list[tuple] | None = None) -> DataFrame:
    """Data files of each partition as the catalog has it: ``path``, ``bytes`` and ``rows``.

    Only file footers are read. ``partitions`` restricts the listing.
    """
    rows = table.table() if partitions is None else table.within(partitions)
    return rows.groupBy(*table.partitions, F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("rows"))


def _packed(crowded: dict[tuple, object], file_bytes: int) -> tuple[list[tuple], int]:
    """First task and number of tasks for each partition, and the number of all tasks.

    A task writes one file for each of its partitions: partitions of several files have a task
    for each, small ones share tasks of ``file_bytes``, ``FILES_PER_TASK`` partitions or
    ``ROWS_PER_TASK`` at most: a task sorts its rows in memory, where they take far more than in files.
    """
    plan, tasks, left, room, rows = [], 0, 0, 0, 0
    for partition, r in crowded.items():
        if r.needed == 1 and left and room >= r.bytes and rows >= r.rows:
            left, room, rows = left - 1, room - r.bytes, rows - r.rows
            plan.append((*partition, tasks - 1, 1))
            continue
        plan.append((*partition, tasks, r.needed))
        tasks += r.needed
        left, room = (FILES_PER_TASK - 1, file_bytes - r.bytes) if r.needed == 1 else (0, 0)
        rows = ROWS_PER_TASK - r.rows
    return plan, tasks


def compact(table: LakeTable, sort_by: list[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition that has more than its rows need, at ``file_bytes`` a file.

    The merged files are written to a new folder, by one task each, and counted. Only then is one
    partition after the other pointed at its new files, each at once: a run that fails midway leaves
    every partition with either its old or its new files. A partition whose files changed
    meanwhile, because of a write, keeps them for the next run. Old files stay for the storage
    lifecycle. Returns each partition with its files before and after, and the rows read back.
    """
    spark, keys = table.spark, table.partitions
    path = new_run_dir(spark, "lake_files")
    partition_files(table).write.parquet(path)
    before = spark.read.parquet(path).groupBy(*keys).agg(
        F.count("*").alias("files_before"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"),
        F.array_sort(F.collect_list("path")).alias("paths"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)).cast("int")
    crowded = before.withColumn("needed", needed).where(F.col("files_before") > F.col("needed")).collect()
    # Rows without a value for a partition column can't be addressed in the catalog.
    crowded = [r for r in crowded if None not in r[:len(keys)]]
    if crowded:
        _merge(table, {tuple(r[:len(keys)]): r for r in crowded}, sort_by, file_bytes)
    after = partition_files(table).groupBy(*keys).agg(
        F.sum("rows").alias("row_count"), F.count("*").alias("files_after"))
    same = [before[k].eqNullSafe(after[k]) for k in keys]
    return before.join(after, same).select(*[after[k] for k in keys], "row_count", "files_before", "files_after")


def _merge(table: LakeTable, crowded: dict[tuple, object], sort_by: list[str], file_bytes: int) -> None:
    spark, keys = table.spark, table.partitions
    plan, tasks = _packed(crowded, file_bytes)
    kinds = ", ".join(f"`{k}` {table.table().schema[k].dataType.simpleString()}" for k in keys)
    plan = spark.createDataFrame(plan, f"{kinds}, _task int, _tasks int")
    rows = table.table()
    data = [c for c in rows.columns if c not in keys]
    # Rows are spread over their partition's new files by all their values.
    part = F.pmod(F.xxhash64(*data), F.col("_tasks")).cast("int")
    version = f"{table.path}/v-{uuid.uuid4().hex[:12]}"
    (table.within(list(crowded)).join(plan, keys)
     .repartitionById(tasks, F.col("_task") + part).sortWithinPartitions(*keys, *sort_by)
     .select(*data, *keys).write.partitionBy(*keys).parquet(version))
    written = {tuple(r[:len(keys)]): r.rows for r in spark.read.schema(rows.schema).parquet(version)
               .groupBy(*keys).agg(F.count("*").alias("rows")).collect()}
    now = {tuple(r[:len(keys)]): r.paths for r in partition_files(table, list(crowded)).groupBy(*keys).agg(
        F.array_sort(F.collect_list("path")).alias("paths")).collect()}
    for partition, r in crowded.items():
        if now.get(partition) != r.paths:
            continue
        if written.get(partition) != r.rows:
            raise RuntimeError(f"{table.name}: {partition} has {r.rows} rows, but {written.get(partition)} were merged")
        table.relocate(partition, version + "/" + "/".join(f"{k}={v}" for k, v in zip(keys, partition)))
    spark.catalog.refreshTable(table.name)


def add_missing(store: DataFrame, lake: LakeTable, sort_by: list[str]) -> DataFrame:
    """Append to ``lake`` every tick of ``store`` whose key it lacks, filed by fetch hour; return these ticks.

    ``store`` has one row for each key. The missing ticks are written to a table of their own first, so that
    they are known after the append too. A repeated run finds those of a failed one in the lake
    and appends only the rest.
    """
    held = lake.table().select(*[F.col(k).alias(f"_{k}") for k in STORE_KEY])
    missing = store.join(held, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in STORE_KEY], "left_anti")
    path = new_run_dir(lake.spark, "missing_ticks")
    with_hour_partition(missing, "fetch_timestamp").write.parquet(path)
    missing = lake.spark.read.parquet(path)
    lake.append(missing, sort_by=sort_by, allow_empty=True)
    return missing
