"""Physical plans keep the shape the jobs rely on at scale."""

import pytest

from tickflow.operators import latest as L
from tickflow.plans import operations, payloads, prices, quality, summaries
from tickflow.sources import tables


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_are_limited_before_the_shuffle(spark, sf001):
    # The window over the candidates keeps one row per symbol and input
    # partition before exchanging rows.
    plan = plan_text(L.newest_per_key(tables.ticks(spark, sf001), ["symbol"], L.tick_recency()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_newest_time_is_a_hash_aggregate(spark, sf001):
    plan = plan_text(prices.latest_prices(spark, sf001))
    assert "HashAggregate" in plan and "partial_max(fetch_timestamp" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(prices.top_movers_for_day(spark, sf001))
    assert "GreaterThanOrEqual(batch_timestamp" in plan and "LessThan(batch_timestamp" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(summaries.hourly_rollup_plan(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("sparkline_7d" not in line and "name:" not in line for line in read)


@pytest.mark.parametrize("job", [prices.latest_prices, prices.gainers_losers,
                                 summaries.market_summary, quality.enrich_ticks,
                                 quality.price_alerts, payloads.normalize_coin_detail,
                                 payloads.normalize_markets, operations.producer_metrics])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan
