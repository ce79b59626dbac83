"""Newest prices and candles kept from a stream of landed ticks."""

import datetime as dt

import pytest

from tests.support import assert_same_rows
from tickflow.session import new_run_dir
from tickflow.sources import tables
from tickflow.sources.lake import LakeTable
from tickflow.streaming import live_prices as P


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(P.latest_prices_stream, P.LATEST_PRICES_STREAM_SQL), (P.price_candles, P.PRICE_CANDLES_SQL)],
                         ids=["latest_prices_stream", "price_candles"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, root), sql, root) > 0


@pytest.mark.parametrize("job,sql", [(P.latest_prices_stream, P.LATEST_PRICES_STREAM_SQL), (P.price_candles, P.PRICE_CANDLES_SQL)],
                         ids=["latest_prices_stream", "price_candles"])
def test_same_rows_however_the_ticks_land(spark, sf0001, job, sql):
    root, base = new_run_dir(spark, "landing"), new_run_dir(spark, "live")
    ticks = tables.ticks(spark, sf0001)
    for part in range(3):  # each part has ticks of all days
        ticks.where(f"pmod(xxhash64(id, fetch_timestamp), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{root}/coin_ticks.parquet")
        if part:
            rows = job(spark, root, base=base, max_files=1)
    # Means are sums in order of arrival; the last digit may differ.
    assert_same_rows(rows.drop("avg_price_usd"), f"SELECT COLUMNS(lambda c: c <> 'avg_price_usd') FROM ({sql})", sf0001)


def _tick(spark, *rows):
    at = lambda hour: dt.datetime(2024, 3, 6, hour)
    return spark.createDataFrame([(s, "a", at(h), p) for s, h, p in rows],
                                 "symbol string, data_source string, fetch_timestamp timestamp, current_price_usd double")


def test_replayed_batch_counts_once_in_every_partition(spark, monkeypatch):
    candles, switch, done = P.Candles(spark, new_run_dir(spark, "replay")), LakeTable.relocate, []
    candles.update(_tick(spark, ("a", 1, 1.0), ("a", 2, 5.0)), 0)

    def breaks(table, partition, location):
        if done:
            raise OSError("made up: the catalog is gone")
        done.append(partition)
        switch(table, partition, location)
    monkeypatch.setattr(LakeTable, "relocate", breaks)
    late = _tick(spark, (" A", 1, 3.0))
    with pytest.raises(OSError):  # the day's partition or the week's has the tick, the other not
        candles.update(late, 1)
    monkeypatch.undo()
    candles.update(late, 1)
    candles.update(late, 1)
    got = {(r.period, r.starts_at.hour): (r.open_usd, r.high_usd, r.low_usd, r.close_usd, r.data_points) for r in candles.read().collect()}
    assert got == {("hour", 1): (3.0, 3.0, 1.0, 3.0, 2), ("hour", 2): (5.0, 5.0, 5.0, 5.0, 1),
                   ("day", 0): (3.0, 5.0, 1.0, 5.0, 3), ("week", 0): (3.0, 5.0, 1.0, 5.0, 3)}
