"""Alert episodes and as-of lookups: against SQL, and on made-up ticks."""

import datetime as dt

import pytest

from tests.support import assert_same_rows
from tickflow.operators.last_known import last_known
from tickflow.plans import watchlist_alerts as W


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert assert_same_rows(W.watchlist_alert_episodes(spark, root), W.WATCHLIST_ALERT_EPISODES_SQL, root) > 0


def test_episodes_join_across_days(spark):
    changes = [(at(1, 9), 11.0, 1.0), (at(1, 23), -12.0, 1.0), (at(1, 23), 12.0, 1.0), (at(1, 23), 12.0, 1.0),
               (at(3, 1), -11.5, 1.0), (at(3, 2), 10.0, 1.0), (at(3, 3), 50.0, 0.0), (at(3, 4), -30.0, 1.0), (at(3, 5), None, 1.0)]
    ticks = spark.createDataFrame([("a", *row) for row in changes] + [("A", at(1, 1), 99.0, 1.0)],
                                  "id string, fetch_timestamp timestamp, price_change_percentage_24h double, current_price_usd double")
    lists = spark.createDataFrame([("usual", " a,,a , b", None), ("low", "a", 1.0), ("none", "", 1.0)],
                                  "list_name string, coin_ids string, alert_threshold_pct double")
    got = sorted(tuple(r) for r in W.alert_episodes(ticks, lists).collect())
    assert got == [("low", "a", at(1, 9), at(3, 4), 5, -30.0, True),
                   ("usual", "a", at(1, 9), at(3, 1), 3, 12.0, False), ("usual", "a", at(3, 4), at(3, 4), 1, -30.0, True)]
    assert W.alert_episodes(ticks.where("id = 'none'"), lists).isEmpty()


def test_last_known_reading(spark):
    readings = spark.createDataFrame([("a", t, (t, n)) for n, t in enumerate([at(1, 9), at(1, 9, 30), at(1, 14)])],
                                     "id string, at timestamp, known struct<at: timestamp, price: int>")
    times = {at(1, 8): None, at(1, 9): 0, at(1, 9, 29): 0, at(1, 9, 30): 1, at(1, 10): 1, at(1, 13, 59): 1, at(5, 0): 2}
    points = spark.createDataFrame([("a", t) for t in times] + [("b", at(2, 1)), (None, at(2, 1))], "id string, at timestamp")
    got = [(r.id, r.at, r.known and r.known.price) for r in last_known(points, readings).collect()]
    assert {t: n for key, t, n in got if key == "a"} == times and len(got) == len(times) + 2
    assert all(n is None for key, _, n in got if key != "a")
