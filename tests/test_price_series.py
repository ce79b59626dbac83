"""Hourly prices, indicators and delays: against SQL, and on hand-made ticks."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickflow.operators.percentiles import exact_percentiles
from tickflow.plans import coverage
from tickflow.plans import price_series as P

CASES = [(P.fill_price_gaps, P.FILL_PRICE_GAPS_SQL), (P.technical_indicators, P.TECHNICAL_INDICATORS_SQL),
         (P.consolidated_ticks, P.CONSOLIDATED_TICKS_SQL), (coverage.arrival_delays, coverage.ARRIVAL_DELAYS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, tables):
    root = f"{data_root}/{tables}"
    assert assert_same_rows(job(spark, root), sql, root) > 0


def test_sparkline_elements_keep_their_hour(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 2, hour, minute)
    rows = [(" ab ", "b", at(9, 30), None, [1.0, None, 3.0, 4.0]), ("AB", "a", at(9, 10), None, [9.0]),
            ("Ab", "a", at(7, 5), 2.5, None), ("AB", "a", at(10, 1), 0.0, [5.0, -1.0]), (" ", "a", at(1), 1.0, [])]
    ticks = spark.createDataFrame(rows, "symbol string, data_source string, fetch_timestamp timestamp, "
                                        "current_price_usd double, sparkline_7d array<double>")
    got = {r.hour.hour: (r.price_usd, r.origin, r.observed_at) for r in P.hourly_prices(ticks).collect()}
    assert got == {6: (1.0, "sparkline", at(9, 30)), 7: (2.5, "tick", at(7, 5)), 8: (3.0, "sparkline", at(9, 30)),
                   9: (5.0, "sparkline", at(10, 1))}


def test_relative_strength_from_the_fourteenth_change():
    up_and_down = [10.0 + (i % 2) for i in range(16)]
    got = P.relative_strength(up_and_down)
    assert got[:14] == [None] * 14 and got[14] == pytest.approx(50)
    # The averages are 0.5 each; then 13/14 of both, and one more gain.
    gain, loss = (13 * 0.5 + 1) / 14, 13 * 0.5 / 14
    assert got[15] == pytest.approx(100 - 100 / (1 + gain / loss))
    assert P.relative_strength([1.0] * 15)[14] == 100 and P.relative_strength(range(20, 0, -1))[14] == pytest.approx(0)


def test_exact_percentiles(spark):
    rng = random.Random(1)
    groups = {"one": [7.25], "ties": [3.0] * 50, None: [-1.5, 2.0], "many": [rng.expovariate(0.1) for _ in range(3000)]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k string, v double")
    got = exact_percentiles(rows.repartition(5), ["k"], "v", {"low": 0.1, "high": 0.95}, width=1)
    for r in got.collect():
        assert (r.low, r.high) == pytest.approx(tuple(np.quantile(groups[r.k], [0.1, 0.95])))
    assert got.count() == 4 and exact_percentiles(rows.where(F.lit(False)), ["k"], "v", {"low": 0.1}, 1).isEmpty()
