"""Compacting and repairing a small hand-made lake."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.session import new_run_dir
from tickflow.sources import upkeep
from tickflow.sources.lake import LakeTable, with_hour_partition

COLUMNS = "symbol string, fetch_timestamp timestamp, data_source string, current_price_usd double, sparkline_7d array<double>"
ORDER = ["symbol", "fetch_timestamp"]


def _ticks(spark, hour, count):
    at = lambda i: dt.datetime(2024, 3, 1, hour, i % 60)
    return with_hour_partition(spark.createDataFrame(
        [(f"C{i % 3}" if i else None, at(i), "a", None if i % 4 else i / 2, [1.0, None] if i % 2 else None)
         for i in range(count)], COLUMNS), "fetch_timestamp").coalesce(1)


@pytest.fixture
def lake(spark):
    """Hours 1 and 2 with three files each, hour 3 with one."""
    path = new_run_dir(spark, "small_lake")
    table = LakeTable(spark, path, f"small_lake_{path[-12:]}")
    for hour, count in ((1, 5), (1, 5), (1, 9), (2, 2), (2, 4), (2, 1), (3, 7)):
        table.append(_ticks(spark, hour, count), sort_by=ORDER)
    return table


def _rows(table):
    return sorted(map(repr, table.table().collect()))


def _files(table):
    return {(r.hour, r.path) for r in upkeep.partition_files(table).collect()}


def test_compaction_keeps_rows_and_runs_once(lake):
    rows, files = _rows(lake), _files(lake)
    report = {r.hour: (r.row_count, r.files_before, r.files_after) for r in upkeep.compact(lake, ORDER).collect()}
    assert report == {1: (19, 3, 1), 2: (7, 3, 1), 3: (7, 1, 1)}
    merged = _files(lake)
    assert _rows(lake) == rows and {f for f in merged if f[0] == 3} == {f for f in files if f[0] == 3}
    upkeep.compact(lake, ORDER).collect()
    assert _files(lake) == merged


def test_large_partitions_get_several_files(lake):
    rows = _rows(lake)
    size = upkeep.partition_files(lake).where("hour = 1").agg(F.sum("bytes")).first()[0]
    report = {r.hour: r.files_after for r in upkeep.compact(lake, ORDER, file_bytes=size // 2 + 1).collect()}
    assert report[1] == 2 and _rows(lake) == rows


@pytest.mark.parametrize("task_rows, tasks", [(26, 1), (25, 2), (5, 2)])
def test_partitions_share_a_task_up_to_its_rows(lake, monkeypatch, task_rows, tasks):
    monkeypatch.setattr(upkeep, "ROWS_PER_TASK", task_rows, raising=False)
    rows = _rows(lake)
    report = {r.hour: r.files_after for r in upkeep.compact(lake, ORDER).collect()}
    merged = {path.rsplit("/", 1)[1][:10] for hour, path in _files(lake) if hour < 3}
    assert len(merged) == tasks and report == {1: 1, 2: 1, 3: 1} and _rows(lake) == rows


def test_failure_midway_loses_no_row(lake, monkeypatch):
    rows, switch, done = _rows(lake), LakeTable.relocate, []

    def breaks(table, partition, location):
        if done:
            raise OSError("made up: the catalog is gone")
        done.append(partition)
        switch(table, partition, location)
    monkeypatch.setattr(LakeTable, "relocate", breaks)
    with pytest.raises(OSError):
        upkeep.compact(lake, ORDER)
    assert _rows(lake) == rows
    monkeypatch.undo()
    assert {r.files_after for r in upkeep.compact(lake, ORDER).collect()} == {1} and _rows(lake) == rows


def test_rows_written_meanwhile_stay(spark, lake, monkeypatch):
    listed, calls = upkeep.partition_files, []

    def files(table, partitions=None):
        if partitions is not None:
            lake.append(_ticks(spark, 2, 3), sort_by=ORDER)
        calls.append(partitions)
        return listed(table, partitions)
    monkeypatch.setattr(upkeep, "partition_files", files)
    report = {r.hour: (r.row_count, r.files_after) for r in upkeep.compact(lake, ORDER).collect()}
    assert report[1] == (19, 1) and report[2] == (10, 4)


def test_repair_adds_what_is_missing_once(spark, lake):
    store = spark.createDataFrame(
        [("C1", dt.datetime(2024, 3, 1, 3, 1), "a", 1.0, None), ("C1", dt.datetime(2024, 3, 1, 3, 1), "b", 2.0, [1.0]),
         ("NEW", dt.datetime(2024, 3, 2, 8), "a", 3.0, None)], COLUMNS)
    before = lake.table().count()
    added = upkeep.add_missing(store, lake, ORDER)
    assert {(r.symbol, r.data_source, r.day, r.hour) for r in added.collect()} == {("C1", "b", 1, 3), ("NEW", "a", 2, 8)}
    assert lake.table().count() == before + 2 and lake.table().where("day = 2 and hour = 8").count() == 1
    assert upkeep.add_missing(store, lake, ORDER).isEmpty() and lake.table().count() == before + 2
