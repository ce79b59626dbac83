"""Rollups and summaries match their SQL twins; sketches stay within 5%."""

import pytest

from tickflow.plans import summaries as S
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    (S.hourly_rollup, S.HOURLY_ROLLUP_SQL),
    (S.daily_price_summary, S.DAILY_PRICE_SUMMARY_SQL),
    (S.market_cap_distribution, S.MARKET_CAP_DISTRIBUTION_SQL),
    (S.market_cap_tiers, S.MARKET_CAP_TIERS_SQL),
    (S.price_volatility, S.PRICE_VOLATILITY_SQL),
    (S.market_summary, S.MARKET_SUMMARY_SQL),
    (S.latest_market, S.LATEST_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def test_hourly_rollup_rerun_gives_same_table(spark, sf0001):
    first = S.hourly_rollup(spark, sf0001).collect()
    second = S.hourly_rollup(spark, sf0001).collect()
    key = lambda r: (r.symbol, r.hour)
    assert sorted(first, key=key) == sorted(second, key=key)
    assert spark.newSession().table(S.ROLLUP_TABLE).count() == len(second)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_symbol_estimate_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    est = S.approx_symbol_count(spark, root).collect()[0].symbols_estimate
    _, rows = duckdb_rows("SELECT count(DISTINCT symbol) FROM coin_ticks", root)
    exact = rows[0][0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_daily_symbol_estimates_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {r.day: (r.symbols_estimate, r.rows) for r in S.approx_daily_symbols(spark, root).collect()}
    _, rows = duckdb_rows("""
        SELECT CAST(timezone('UTC', batch_timestamp) AS DATE) AS d, count(DISTINCT symbol), count(*)
        FROM coin_ticks WHERE batch_timestamp IS NOT NULL GROUP BY 1""", root)
    assert set(got) == {r[0] for r in rows}
    for day, exact, n in rows:
        est, cnt = got[day]
        assert cnt == n
        assert abs(est - exact) <= 0.05 * exact
