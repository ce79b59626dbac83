"""Payload flattening matches its DuckDB JSON twin; odd payloads behave as specified."""

import datetime as dt

import pytest

from tickflow.operators import normalize as N
from tickflow.plans import payloads as P
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    (P.normalize_coin_detail, P.NORMALIZE_COIN_DETAIL_SQL),
    (P.normalize_coin_quote, P.NORMALIZE_COIN_QUOTE_SQL),
    (P.normalize_markets, P.NORMALIZE_MARKETS_SQL),
    (P.normalize_markets_feed, P.NORMALIZE_MARKETS_FEED_SQL),
    (P.normalize_global, P.NORMALIZE_GLOBAL_SQL),
    (P.normalize_trending, P.NORMALIZE_TRENDING_SQL),
    (P.normalize_sentiment, P.NORMALIZE_SENTIMENT_SQL),
    (P.select_watchlist, P.SELECT_WATCHLIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def _payloads(spark, rows):
    t = dt.datetime(2024, 3, 1, 12)
    data = [(i, ep, "coingecko", status, t, body) for i, (ep, status, body) in enumerate(rows)]
    return spark.createDataFrame(
        data, "payload_id bigint, endpoint string, source string, http_status int, "
              "fetched_at timestamp, body string")


# Made-up API responses, shaped like the real ones, covering the odd cases.
ODD_PAYLOADS = [
    ("coins/x", 200, '{"id":"x","symbol":null,"market_data":null}'),
    ("coins/y", 200, '{"id":"y","market_data":{"current_price":{"usd":"12"},'
                     '"ath":{"usd":20},"sparkline_7d":{"price":[1,"a",2]}}}'),
    ("coins/z", 200, '{"id":"z","symbol":"zz","market_data":{"current_price":{"usd":10},'
                     '"ath":{"usd":20}}}'),
    ("coins/w", 429, None),
    ("coins/v", 503, "<html><body>Service Unavailable</body></html>"),
    ("coins/u", 200, '{"id":"u","symbol":"uu"'),
    ("coins/t", 200, '[1,2]'),
    ("coins/markets", 200, '[]'),
    ("coins/markets", 200, '[1, {"id":"m","symbol":"mm","current_price":5}]'),
    ("global", 200, '{"status":{"error_code":429}}'),
    ("global", 200, '{"data":{"total_market_cap":{"usd":100},"market_cap_percentage":{"aurm":50}}}'),
    ("search/trending", 200, '{"coins":[{"item":{"id":"a","symbol":"aA"}},{"nope":1}]}'),
    ("search/trending", 200, '{"coins":[]}'),
    ("fng", 200, '{"data":[]}'),
    ("fng", 200, '{"data":[{"value":" 42 ","value_classification":"Fear","timestamp":"17"}]}'),
    ("fng", 200, '{"data":[{"value":"n/a"}]}'),
    ("fng", 200, '{"data":[{"value_classification":"Neutral"}]}'),
    ("status", 200, '{}'),
]


def test_odd_payloads(spark):
    p = _payloads(spark, ODD_PAYLOADS)
    detail = {r.id: r for r in N.normalize_coin_detail(p).collect()}
    assert set(detail) == {"x", "y", "z"}
    assert detail["x"].symbol == "" and detail["x"].current_price_usd is None
    assert detail["x"].sparkline_7d == []
    assert detail["y"].current_price_usd is None and detail["y"].sparkline_7d == [1.0, None, 2.0]
    assert detail["z"].symbol == "ZZ" and detail["z"].distance_from_ath_percent == 50.0
    markets = N.normalize_markets(p).collect()
    assert [(r.entry, r.symbol, r.current_price_usd) for r in markets] == [(1, "MM", 5.0)]
    glob = N.normalize_global(p).collect()
    assert [(r.total_market_cap_usd, r.bitcoin_dominance_percentage, r.ethereum_dominance_percentage)
            for r in glob] == [(100.0, 50.0, None)]
    trending = sorted((r.entry, r.id, r.symbol, r.trending_score)
                      for r in N.normalize_trending(p).collect())
    assert trending == [(0, "a", "aA", 0), (1, None, None, 0)]
    sentiment = sorted((r.fear_greed_value, r.fear_greed_classification)
                       for r in N.normalize_sentiment(p).collect())
    assert sentiment == [(0, "Neutral"), (42, "Fear")]
    reasons = {r.payload_id: r.reason for r in N.payload_quarantine(p).collect()}
    assert reasons == {3: "http_error", 4: "http_error", 5: "not_json", 6: "wrong_shape",
                       7: "no_data", 9: "no_data", 12: "no_data", 13: "no_data", 15: "no_data",
                       17: "unknown_endpoint"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quarantine_is_the_complement(spark, request, tables):
    """A payload is quarantined exactly when no normaliser yields a row for it."""
    root = request.getfixturevalue(tables)
    produced = set()
    for job in [P.normalize_coin_detail, P.normalize_markets, P.normalize_global,
                P.normalize_trending, P.normalize_sentiment]:
        produced |= {r.payload_id for r in job(spark, root).select("payload_id").collect()}
    quarantined = {r.payload_id for r in P.payload_quarantine(spark, root).collect()}
    _, rows = duckdb_rows("SELECT payload_id FROM raw_payloads", root)
    every = {r[0] for r in rows}
    assert produced.isdisjoint(quarantined)
    assert produced | quarantined == every


def test_select_watchlist_fails_when_nothing_is_watched(spark, sf001):
    with pytest.raises(P.EmptyWatchlistSelection):
        P.select_watchlist(spark, sf001, list_name="no-such-list")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quarantine_matches_sql_twin(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(P.payload_quarantine(spark, root), P.PAYLOAD_QUARANTINE_SQL, root)


def test_detail_responses_without_a_tick_are_set_aside(spark, sf001, monkeypatch):
    kept = []
    write = P.set_aside
    monkeypatch.setattr(P, "set_aside", lambda *a: kept.append(write(*a)))
    ticks = {r.payload_id for r in P.normalize_coin_detail(spark, sf001).collect()}
    rejected = spark.read.parquet(kept[0])
    assert rejected.where("reason IS NULL OR endpoint NOT LIKE 'coins/%'").isEmpty()
    landed = spark.read.parquet(f"{sf001}/raw_payloads.parquet").where(
        "endpoint LIKE 'coins/%' AND endpoint <> 'coins/markets'")
    assert {r.payload_id for r in landed.collect()} == ticks | {r.payload_id for r in rejected.collect()}
