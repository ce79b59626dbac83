"""Composite reports agree with the single queries they combine."""

import datetime as dt

from tickflow.plans import operations as O
from tickflow.plans import prices as P
from tickflow.plans import reports as Rep
from tickflow.plans import summaries as S
from tickflow.streaming import jobs as J


def test_daily_report_agrees_with_its_parts(spark, sf001):
    report = {r.symbol: r for r in Rep.daily_market_report(spark, sf001).collect()}
    newest = {r.symbol: r for r in P.latest_for_day(spark, sf001).collect()}
    assert set(report) == set(newest)
    for sym, r in newest.items():
        assert report[sym].current_price_usd == r.current_price_usd
        assert report[sym].price_change_percentage_24h == r.price_change_percentage_24h
    day = dt.date(2024, 4, 30)
    summary = {r.symbol: r for r in S.daily_price_summary(spark, sf001).collect()
               if (r.year, r.month, r.day) == (day.year, day.month, day.day)}
    for sym, r in summary.items():
        assert report[sym].data_points == r.data_points
        assert report[sym].min_price == r.min_price and report[sym].max_price == r.max_price


def test_health_report_agrees_with_its_parts(spark, sf001):
    rows = {(r.section, r.metric): r.value for r in Rep.ingest_health_report(spark, sf001).collect()}
    stats = J.consumer_stats(spark, sf001).collect()[0]
    assert rows[("consumer", "messages_processed")] == stats.messages_processed
    assert rows[("consumer", "messages_invalid")] == stats.messages_invalid
    storage = O.storage_metrics(spark, sf001).collect()[0]
    assert rows[("storage", "total_objects")] == storage.total_objects
    recent = O.recent_runs(spark, sf001).collect()
    newest = [r for r in recent if r.position == 1][0]
    assert rows[("runs", "latest_success_rate")] == newest.pipeline_success_rate
    assert rows[("topics", "topic_partitions")] == O.partition_progress(spark, sf001).count()


def test_dashboard_panels(spark, sf001):
    panels = Rep.dashboard_refresh(spark, sf001).collect()
    by_panel = {}
    for r in panels:
        by_panel.setdefault(r.panel, []).append(r)
    movers = sorted(by_panel["top_movers"], key=lambda r: r.position)
    top = P.top_movers(spark, sf001).collect()
    assert [r.symbol for r in movers] == [r.symbol for r in sorted(top, key=lambda r: r.position)][:5]
    assert len(by_panel["top_by_rank"]) == min(10, P.top_by_rank(spark, sf001).count())
    market = S.latest_market(spark, sf001).collect()[0]
    assert by_panel["total_market_cap"][0].value == market.total_market_cap_usd
    assert len(by_panel["recent_runs"]) == 10
    assert by_panel["success_rate"][0].value == [r for r in by_panel["recent_runs"]
                                                 if r.position == 1][0].value
