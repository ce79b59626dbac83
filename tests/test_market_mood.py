"""Daily trending and sentiment views and market-store deduplication."""

import pytest

from tickflow.plans import market_mood as MM
from tests.support import assert_same_rows

CASES = [
    (MM.trending_daily, MM.TRENDING_DAILY_SQL),
    (MM.sentiment_daily, MM.SENTIMENT_DAILY_SQL),
    (MM.trending_price_impact, MM.TRENDING_PRICE_IMPACT_SQL),
    (MM.market_snapshot_dedup, MM.MARKET_SNAPSHOT_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def test_dedup_keeps_first_insert(spark):
    import datetime as dt
    t = dt.datetime(2024, 4, 1, 12)
    rows = [("b", t, "coingecko_global", 1.0, 50.0, t + dt.timedelta(minutes=2)),
            ("a", t, "coingecko_global", 1.0, 50.0, t + dt.timedelta(minutes=1)),
            ("c", t + dt.timedelta(hours=1), "coingecko_global", 2.0, None, t)]
    df = spark.createDataFrame(rows, "snapshot_id string, fetch_timestamp timestamp, "
                                     "data_source string, total_market_cap_usd double, "
                                     "bitcoin_dominance_percentage double, inserted_at timestamp")
    got = sorted((r.snapshot_id, r.copies) for r in MM.first_inserted(df).collect())
    assert got == [("a", 2), ("c", 1)]
