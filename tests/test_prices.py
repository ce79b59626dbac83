"""Price lookups and views match their SQL twins on the test tables."""

import pytest

from tickflow.plans import prices as P
from tests.support import assert_same_rows

CASES = [
    (P.latest_per_symbol, P.LATEST_PER_SYMBOL_SQL),
    (P.latest_prices, P.LATEST_PRICES_SQL),
    (P.latest_for_day, P.LATEST_FOR_DAY_SQL),
    (P.gainers_losers, P.GAINERS_LOSERS_SQL),
    (P.top_movers, P.TOP_MOVERS_SQL),
    (P.top_movers_for_day, P.TOP_MOVERS_FOR_DAY_SQL),
    (P.top_moving_snapshots, P.TOP_MOVING_SNAPSHOTS_SQL),
    (P.top_by_rank, P.TOP_BY_RANK_SQL),
    (P.watchlist_latest_prices, P.WATCHLIST_LATEST_PRICES_SQL),
    (P.price_history, P.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    n = assert_same_rows(job(spark, root), sql, root)
    assert n >= 0


def test_ordered_views_keep_their_order(spark, sf001):
    assert_same_rows(P.latest_prices(spark, sf001), P.LATEST_PRICES_SQL, sf001, ordered=True)
    assert_same_rows(P.top_movers_for_day(spark, sf001), P.TOP_MOVERS_FOR_DAY_SQL, sf001,
                     ordered=True)
