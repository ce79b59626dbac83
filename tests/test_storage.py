"""Lake, tick store, market store, exports and retention: round trips and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickflow.plans import prices, summaries
from tickflow.plans import storage as S
from tickflow.session import new_run_dir
from tickflow.sources import tables
from tickflow.sources.lake import EmptyBatchError, LakeTable, lake_rows
from tickflow.sources.tick_store import TickStore
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    (S.lake_ingest, S.LAKE_INGEST_SQL),
    (S.scan_lake_partition, S.SCAN_LAKE_PARTITION_SQL),
    (S.export_json_batch, S.EXPORT_JSON_SQL),
    (S.lake_catalog_setup, S.LAKE_CATALOG_SETUP_SQL),
    (S.tick_store_upsert, S.TICK_STORE_UPSERT_SQL),
    (S.expire_files, S.EXPIRE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables_):
    root = request.getfixturevalue(tables_)
    assert_same_rows(job(spark, root), sql, root)


def test_scan_reads_only_the_named_partition(spark, sf0001):
    lake = S.ingest_lake(spark, sf0001).table()
    plan = lake.where(S.hour_filter(dt.datetime(2024, 4, 30, 12)))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(hour#" in plan


def test_lake_refuses_empty_batch(spark, sf0001):
    t = tables.ticks(spark, sf0001).where(F.lit(False))
    table = LakeTable(spark, new_run_dir(spark, "lake"), "empty_probe")
    with pytest.raises(EmptyBatchError):
        table.append(lake_rows(t))


def test_lake_partition_folders_are_unpadded(spark, sf0001):
    table = S.ingest_lake(spark, sf0001)
    years = os.listdir(table.path)
    assert "year=2024" in years
    months = os.listdir(os.path.join(table.path, "year=2024"))
    assert "month=3" in months and "month=03" not in months


def test_promote_raw_keeps_rows_and_records_source(spark, sf0001):
    out = S.promote_raw(spark, sf0001)
    rows = out.collect()
    _, n = duckdb_rows("SELECT count(*) FROM coin_ticks WHERE batch_timestamp IS NOT NULL", sf0001)
    assert len(rows) == n[0][0]
    assert {r.pipeline_stage for r in rows} == {"processed"}
    assert len({r.processing_timestamp for r in rows}) == 1
    assert all("year=" in r.source_key and r.source_key.endswith(".parquet") for r in rows)


def test_file_inventory_counts_sum_to_lake_rows(spark, sf0001):
    inv = S.file_inventory(spark, sf0001).collect()
    _, n = duckdb_rows("SELECT count(*) FROM coin_ticks WHERE batch_timestamp IS NOT NULL", sf0001)
    assert sum(r.record_count for r in inv) == n[0][0]
    for r in inv:
        assert r.path.count("/hour=") == 1 and r.size_bytes > 0


def test_catalog_views_answer(spark, sf0001):
    S.lake_catalog_setup(spark, sf0001)
    for view, sql in [("latest_prices", prices.LATEST_PRICES_SQL),
                      ("daily_price_summary", summaries.DAILY_PRICE_SUMMARY_SQL),
                      ("market_cap_distribution", summaries.MARKET_CAP_DISTRIBUTION_SQL),
                      ("top_movers", prices.TOP_MOVERS_SQL),
                      ("top_movers_for_day", prices.TOP_MOVERS_FOR_DAY_SQL)]:
        assert_same_rows(spark.table(view), sql, sf0001)


def test_second_catalog_setup_adds_later_columns(spark):
    path = new_run_dir(spark, "later_columns")
    name = "later_columns_" + path[-12:]
    row = "'aurm' AS symbol, 2024 AS year, 4 AS month, {day} AS day, 5 AS hour"
    old = spark.sql("SELECT " + row.format(day=1))
    new = spark.sql("SELECT 7 AS market_cap_rank, " + row.format(day=2))
    for rows in (old, new):
        rows.write.mode("append").partitionBy("year", "month", "day", "hour").parquet(path)
        table = S.setup_catalog(spark, path, name, rows.schema)
    assert {(r.day, r.market_cap_rank) for r in table.table().collect()} == {(1, None), (2, 7)}


def test_cleanup_expires_rows_files_and_emptied_partitions(spark):
    """An emptied raw hour leaves the same hour of the table's own folder registered."""
    at = lambda day: dt.datetime(2024, day // 100, day % 100, 5)
    path = new_run_dir(spark, "cleanup")
    ticks = S.load_store(spark, spark.createDataFrame([(at(301),), (at(420),), (None,)], "fetch_timestamp timestamp"),
                         f"{path}/ticks", "ticks_" + path[-12:], "fetch_timestamp", "store_date")
    lake = LakeTable(spark, f"{path}/lake", "lake_" + path[-12:])
    lake.declare(spark.sql("SELECT '' AS symbol, 1 AS year, 1 AS month, 1 AS day, 1 AS hour").schema)
    lake.register([(2024, 3, 1, 5), (2024, 3, 2, 5), (2024, 3, 3, 5)])
    hour = "{}/ticks/year=2024/month=3/day={}/hour=5/{}.parquet"
    files = spark.createDataFrame([
        (hour.format("processed", 1, "a"), at(301), 1),
        (hour.format("raw", 2, "a"), at(302), 1), (hour.format("processed", 2, "a"), at(425), 1),
        (hour.format("processed", 3, "a"), at(303), 1), (hour.format("processed", 3, "b"), at(425), 1),
        ("exports/old.json", at(301), 1)], "key string, last_modified timestamp, size_bytes bigint")
    report = S.retention_cleanup(spark, {"coin_ticks": ticks}, files, lake, "processed/ticks/",
                                 as_of=dt.datetime(2024, 4, 30))
    assert {tuple(r) for r in report.collect()} == {("coin_ticks", 1, 2), ("lake_files", 4, 2)}
    assert {r.day for r in lake.registered().collect()} == {2, 3}
    assert ticks.table().count() == 2


def test_tick_store_replay_adds_nothing(spark, sf0001):
    path = new_run_dir(spark, "tick_store_test")
    store = TickStore(spark, f"{path}/ticks", "tick_store_replay_probe")
    ticks = tables.ticks(spark, sf0001)
    first = store.upsert(ticks, quarantine_path=f"{path}/quarantine")
    before = sorted(map(repr, store.read().collect()))
    second = store.upsert(ticks)
    after = sorted(map(repr, store.read().collect()))
    assert before == after
    assert second.inserted == 0
    assert second.duplicates == first.inserted + first.duplicates
    assert first.rejected == spark.read.parquet(f"{path}/quarantine").count()


def test_backfill_lake_rows(spark, sf001):
    out = S.backfill_lake(spark, sf001)
    detail = S.N.normalize_coin_detail(tables.raw_payloads(spark, sf001)).count()
    markets = S.N.normalize_markets(tables.raw_payloads(spark, sf001)).count()
    rows = out.collect()
    assert len(rows) == detail + markets
    for r in rows:
        t = r.fetch_timestamp
        assert (r.year, r.month, r.day, r.hour) == (t.year, t.month, t.day, t.hour)


def test_market_overview_ingest_appends_only_valid(spark, sf001):
    out = S.market_overview_ingest(spark, sf001).collect()
    snaps = S.N.normalize_global(tables.raw_payloads(spark, sf001))
    from tickflow.operators.validate import market_is_valid
    assert len(out) == snaps.where(market_is_valid()).count()


@pytest.mark.parametrize("job,sql", [(S.backfill_lake, S.BACKFILL_LAKE_SQL),
                                     (S.market_overview_ingest, S.MARKET_OVERVIEW_INGEST_SQL)],
                         ids=["backfill_lake", "market_overview_ingest"])
@pytest.mark.parametrize("tables_", ["sf001", "odd"])
def test_payload_stores_match_sql_twin(spark, request, job, sql, tables_):
    root = request.getfixturevalue(tables_)
    assert_same_rows(job(spark, root), sql, root)


def test_keyed_table_appends_and_compacts(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from tickflow.sources.keyed import KeyedTable
    path = new_run_dir(spark, "keyed_probe")
    table = KeyedTable(spark, path, "keyed_probe_" + path.rsplit("-", 1)[-1], ["k"], "d", "t",
                       prefer=lambda: [F.col("seq").asc()])
    t = dt.datetime(2024, 4, 1, 10)
    schema = "k string, t timestamp, seq int, v double"
    table.append(spark.createDataFrame([("a", t, 2, 2.0), ("b", t, 1, 1.0)], schema))
    table.append(spark.createDataFrame([("a", t, 1, 1.5), ("a", t, 3, 3.0)], schema))
    table.append(spark.createDataFrame([("a", t, 1, 1.5)], schema))  # a replayed batch
    view = {r.k: (r.seq, r.v) for r in table.read().collect()}
    assert view == {"a": (1, 1.5), "b": (1, 1.0)}
    assert table.stored().count() == 5
    table.compact([t.date()])
    assert table.stored().count() == 2
    assert {r.k: (r.seq, r.v) for r in table.read().collect()} == view


@pytest.mark.parametrize("by_day", [True, False])
def test_expire_rows_keeps_the_cutoff_and_untimed_rows(spark, by_day):
    import datetime as dt
    from pyspark.sql import functions as F
    from tickflow.operators.retention import expire_rows
    from tickflow.plans.storage import load_store
    cutoff = dt.datetime(2024, 4, 10, 12)
    times = [dt.datetime(2024, 4, 8, 1), dt.datetime(2024, 4, 10, 11, 59),
             cutoff, dt.datetime(2024, 4, 10, 18), dt.datetime(2024, 4, 12), None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "n int, t timestamp")
    path = new_run_dir(spark, "retention_probe")
    table = load_store(spark, rows, path, "retention_probe_" + path.rsplit("-", 1)[-1], "t", "d")
    report = expire_rows(table, "t", cutoff, partitioned_by_day=by_day)
    assert (report.deleted_rows, report.kept_rows) == (2, 4)
    left = sorted(r.n for r in table.table().collect())
    assert left == [2, 3, 4, 5]


def test_expired_rows_stay_away_after_late_appends(spark):
    """Late rows for an expired day and for the cut-off day show up; expired rows don't return."""
    import datetime as dt

    from pyspark.sql import functions as F

    from tickflow.operators.retention import expire_rows
    from tickflow.session import new_run_dir
    from tickflow.sources.keyed import KeyedTable

    rows = lambda *texts: spark.createDataFrame([(t,) for t in texts], "at string").select(
        F.col("at").cast("timestamp").alias("at"), F.col("at").alias("name"))
    store = KeyedTable(spark, new_run_dir(spark, "late"), f"late_{new_run_dir(spark, 'x')[-12:]}", ["name"], "day",
                       "at", prefer=lambda: [F.col("name")])
    store.append(rows("2024-03-01 05:00:00", "2024-03-02 05:00:00", "2024-03-02 15:00:00", "2024-03-03 05:00:00"))
    expire_rows(store.table, "at", dt.datetime(2024, 3, 2, 12), partitioned_by_day=True)
    store.append(rows("2024-03-01 06:00:00", "2024-03-02 06:00:00"))
    assert sorted(r.name for r in store.read().collect()) == [
        "2024-03-01 06:00:00", "2024-03-02 06:00:00", "2024-03-02 15:00:00", "2024-03-03 05:00:00"]


def test_repeated_catalog_setup_leaves_dropped_partitions_out(spark):
    from pyspark.sql import functions as F
    path = new_run_dir(spark, "catalog_probe")
    rows = spark.range(6).select(F.col("id").alias("v"), F.lit(2024).alias("year"), F.lit(3).alias("month"),
                                 F.lit(1).alias("day"), F.col("id").cast("int").alias("hour"))
    rows.write.partitionBy("year", "month", "day", "hour").parquet(path)
    table = S.setup_catalog(spark, path, "catalog_probe_" + path[-12:], rows.schema)
    table.drop([(2024, 3, 1, 4)])
    again = S.setup_catalog(spark, path, "catalog_probe_" + path[-12:], rows.schema)
    assert again.registered().count() == 5 and again.table().count() == 5
    again.append(rows.where("hour = 4"))
    assert S.setup_catalog(spark, path, "catalog_probe_" + path[-12:], rows.schema).table().count() == 6
