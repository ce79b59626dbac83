"""Per-tick jobs match their SQL twins; boundary rows behave as specified."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.operators import enrich as E
from tickflow.plans import quality as Q
from tests.support import assert_same_rows

CASES = [
    (Q.enrich_ticks, Q.ENRICH_TICKS_SQL),
    (Q.require_price, Q.REQUIRE_PRICE_SQL),
    (Q.price_alerts, Q.PRICE_ALERTS_SQL),
    (Q.stamp_lineage, Q.STAMP_LINEAGE_SQL),
    (Q.coerce_timestamps, Q.COERCE_TIMESTAMPS_SQL),
    (Q.validate_ticks, Q.VALIDATE_TICKS_SQL),
    (Q.validate_market, Q.VALIDATE_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_twin(spark, request, job, sql, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(job(spark, root), sql, root)


def _ticks(spark, rows):
    schema = ("symbol string, current_price_usd double, market_cap_usd bigint, "
              "total_volume_usd bigint, price_change_percentage_24h double")
    return spark.createDataFrame(rows, schema)


def test_enrichment_boundaries(spark):
    rows = [("BTC", 45000.0, 850_000_000_000, 15_000_000_000, 2.5),
            ("ETH", 3200.0, 380_000_000_000, 8_000_000_000, 1.8),
            ("P1", 0.01, 1_000_000, 0, 0.0), ("P2", 1.0, 100_000_000, 5, 2.0),
            ("P3", 100.0, 1_000_000_000, 5, -5.0), ("P4", 1000.0, 10_000_000_000, 5, 10.0),
            ("P5", -1.0, 100_000_000_000, 5, -10.01), ("Z", 0.0, 0, 0, None),
            ("N", None, None, None, None), ("C0", 5.0, 0, 7, None)]
    out = {r.symbol: r for r in E.enrich(_ticks(spark, rows)).collect()}
    assert round(out["BTC"].volume_market_cap_ratio, 6) == 0.017647
    assert (out["BTC"].price_category, out["BTC"].market_cap_category,
            out["BTC"].volatility_24h) == ("ultra_high", "mega", "medium")
    assert (out["ETH"].volatility_24h, round(out["ETH"].volume_market_cap_ratio, 6)) == ("low", 0.021053)
    assert [out[s].price_category for s in ["P1", "P2", "P3", "P4"]] == ["low", "medium", "high", "ultra_high"]
    assert [out[s].market_cap_category for s in ["P1", "P2", "P3", "P4", "P5"]] == \
        ["micro", "small", "medium", "large", "mega"]
    assert [out[s].volatility_24h for s in ["P1", "P2", "P3", "P4", "P5"]] == \
        ["low", "medium", "high", "extreme", "extreme"]
    assert out["P5"].price_category == "micro"
    assert out["P1"].volume_market_cap_ratio is None
    assert out["Z"].price_category is None and out["N"].price_category is None
    assert out["C0"].market_cap_category is None and out["N"].volatility_24h is None


def test_alert_threshold_and_rounding(spark):
    rows = [("A", 1.0, None, None, 10.0), ("B", 1.0, None, None, -10.0),
            ("C", 1.0, None, None, 10.125), ("D", 1.0, None, None, -10.135),
            ("E", 0.0, None, None, 50.0), (None, 2.0, None, None, 12.0),
            ("F", 1.0, None, None, None)]
    got = {r.symbol: r.message for r in E.price_alerts(_ticks(spark, rows)).collect()}
    assert got == {"C": "ALERT: C has 10.12% price change in 24h",
                   "D": "ALERT: D has -10.13% price change in 24h",
                   "UNKNOWN": "ALERT: UNKNOWN has 12.00% price change in 24h"}


def test_timestamp_parsing_forms(spark):
    texts = ["2024-03-01T00:04:31.512Z", "2024-03-01T02:04:31+02:00", "2024-03-01 00:04:31",
             "", "n/a", None, "2024-03-01", "2024-03-01T00:04:31.1234567Z"]
    df = spark.createDataFrame([(t,) for t in texts], "last_updated string") \
        .withColumns({"ath_date": F.col("last_updated"), "atl_date": F.col("last_updated")})
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = [r.last_updated_ts for r in E.coerce_timestamps(df).collect()]
    assert got[:3] == [dt.datetime(2024, 3, 1, 0, 4, 31, 512000), dt.datetime(2024, 3, 1, 0, 4, 31),
                       dt.datetime(2024, 3, 1, 0, 4, 31)]
    assert got[3:] == [None] * 5
