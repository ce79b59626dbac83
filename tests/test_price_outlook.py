"""Risk figures and forecasts: against SQL, and on made-up closes."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickflow.plans import price_outlook as P
from tickflow.plans.price_series import daily_closes
from tickflow.sources import tables

FIRST = dt.date(2024, 3, 1)


def closes(spark, series):
    rows = [(coin, FIRST + dt.timedelta(days=day), price) for coin, prices in series.items()
            for day, price in enumerate(prices) if price]
    return spark.createDataFrame(rows, "symbol string, day date, close_usd double")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_risk_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert assert_same_rows(P.coin_risk_report(spark, root), P.COIN_RISK_REPORT_SQL, root) > 0


def test_risk_figures(spark):
    got = {r.symbol: r for r in P.risk_figures(closes(spark, {
        "AURM": [100.0, 110.0, None, 99.0, 108.9], "TWICE": [10.0, 12.0, 50.0, 9.6, 11.52], "ONE": [None, 5.0], "UP": [1.0, None, 2.0]})).collect()}
    assert got["AURM"].beta == pytest.approx(1) and got["AURM"].max_drawdown_percent == pytest.approx(10)
    # The third day has no leading close: returns there are 20, -20 and 20 percent against 10, -10 and 10.
    assert got["TWICE"].beta == pytest.approx(2) and got["TWICE"].max_drawdown_percent == pytest.approx(80.8)
    assert (got["ONE"].close_days, got["ONE"].return_percent, got["ONE"].volatility_percent, got["ONE"].beta) == (1, 0, None, None)
    assert got["UP"].return_percent == pytest.approx(100) and got["UP"].max_drawdown_percent == 0 and got["UP"].beta is None


def test_forecast_follows_waves(spark):
    waves = {f"C{n}": [math.exp(0.2 * math.sin(day / 2 + n)) for day in range(40)] for n in range(12)}
    days = [FIRST + dt.timedelta(days=n) for n in range(35, 41)]
    rows = P.forecasts(closes(spark, waves), days).collect()
    assert len(rows) == 12 * 6 and sum(r.close_usd is None for r in rows) == 12
    known = [r for r in rows if r.close_usd]
    error = sum(abs(math.log(r.forecast_usd / r.close_usd)) for r in known)
    assert error < 0.2 * sum(abs(math.log(r.last_close_usd / r.close_usd)) for r in known)


def test_forecast_without_history(spark):
    day = FIRST + dt.timedelta(days=3)
    rows = P.forecasts(closes(spark, {"A": [2.0], "B": [None, None, None, 5.0]}), [day]).collect()
    assert [tuple(r) for r in rows] == [("A", day, 2.0, None, 2.0)]


def test_forecast_beats_last_close_and_ignores_later_ticks(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = P.price_forecast(spark, root).collect()
    known = [r for r in rows if r.close_usd]
    assert len(known) >= 100 and all(r.forecast_usd > 0 for r in rows)
    error = sum(abs(math.log(r.forecast_usd / r.close_usd)) for r in known)
    assert error < 0.7 * sum(abs(math.log(r.last_close_usd / r.close_usd)) for r in known)

    day = dt.date(2024, 4, 27)
    later = F.col("fetch_timestamp") >= F.lit(day)
    changed = tables.ticks(spark, root).withColumn(
        "current_price_usd", F.when(later, F.col("current_price_usd") * 7).otherwise(F.col("current_price_usd")))
    again = P.forecasts(daily_closes(changed.where(~later | (F.hour("fetch_timestamp") < 9))), [day]).collect()
    assert {r.symbol: r.forecast_usd for r in again} == {r.symbol: r.forecast_usd for r in rows if r.day == day}
