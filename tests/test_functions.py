"""Column functions against plain-Python statements of the same rules."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions import categories as C
from tickflow.functions import jsonvalue as J
from tickflow.functions.text import two_decimals
from tickflow.functions.timeparse import ISO_DATETIME_PATTERN, parse_iso_timestamp


def _bucket(x, bounds, top):
    for bound, label in bounds:
        if x < bound:
            return label
    return top


def py_price_category(p):
    return None if not p else _bucket(p, C.PRICE_BUCKETS, C.PRICE_TOP)


def py_cap_category(c):
    return None if not c else _bucket(c, C.MARKET_CAP_BUCKETS, C.MARKET_CAP_TOP)


def py_volatility(pct):
    return None if pct is None else _bucket(abs(pct), C.VOLATILITY_BUCKETS, C.VOLATILITY_TOP)


def py_ratio(p, c, v):
    return v / c if p and c and v else None


numbers = st.one_of(st.none(), st.just(0.0), st.floats(-1e12, 1e12, allow_nan=False),
                    st.sampled_from([0.01, 1.0, 100.0, 1000.0, 1e6, 1e8, 1e9, 1e10, 1e11,
                                     2.0, 5.0, 10.0, -10.0]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(numbers, numbers, numbers, numbers), min_size=1, max_size=200))
def test_buckets_and_ratio(spark, rows):
    df = spark.createDataFrame(rows, "p double, c double, v double, pct double")
    out = df.select("p", "c", "v", "pct",
                    C.price_category("p").alias("pc"), C.market_cap_category("c").alias("cc"),
                    C.volatility_category("pct").alias("vc"),
                    C.volume_cap_ratio("p", "c", "v").alias("r")).collect()
    for r in out:
        assert r.pc == py_price_category(r.p)
        assert r.cc == py_cap_category(r.c)
        assert r.vc == py_volatility(r.pct)
        want = py_ratio(r.p, r.c, r.v)
        assert (r.r is None and want is None) or abs(r.r - want) <= 1e-12 * abs(want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False),
                          st.integers(-100000, 100000).map(lambda i: i / 1000)),
                min_size=1, max_size=300))
def test_two_decimals_rounds_exact_binary_half_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", two_decimals(F.col("x")).alias("t")).collect():
        assert r.t == str(Decimal(r.x).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def py_parse(text):
    if text is None or not re.match(ISO_DATETIME_PATTERN, text):
        return None
    value = text.replace("Z", "+00:00").replace(" ", "T")
    try:
        parsed = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


stamps = st.builds(
    lambda d, sep, frac, zone: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + zone,
    st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30"]))
texts = st.one_of(st.none(), stamps, st.sampled_from(["", "n/a", "2024-03-01", "2024-3-1 0:4:31",
                                                      "2024-02-30T00:00:00Z", "garbage"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_iso_parsing(spark, values):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", parse_iso_timestamp(F.col("s")).alias("t")).collect():
        assert r.t == py_parse(r.s), r.s


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10, 10), st.floats(-10, 10, allow_nan=False),
              st.text(max_size=3)),
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(st.text(max_size=2), inner, max_size=3)),
    max_leaves=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=100))
def test_json_truthiness_and_strict_numbers(spark, values):
    docs = [json.dumps({"p": v}) for v in values] + ['{"q": 1}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    node = J.node(J.parse(F.col("j")), "$.p")
    out = df.select("j", J.truthy_node(node).alias("t"), J.as_double(node).alias("d"),
                    J.as_string(node).alias("s")).collect()
    for r in out:
        doc = json.loads(r.j)
        v = doc.get("p")
        assert r.t == bool(v)
        is_num = isinstance(v, (int, float)) and not isinstance(v, bool)
        assert (r.d is not None) == is_num and (not is_num or abs(r.d - v) < 1e-9)
        assert r.s == (v if isinstance(v, str) else None)


def test_json_text_is_exactly_one_value(spark):
    """The texts are deliberately malformed, but for the first three."""
    from tickflow.functions import jsonvalue

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"a":1}', ' [1, {"a": 2}] ', '{"a":1,"a":2}', '{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}',
             '{"a":1}]', '{"a":1}],"b":[2', '{"a":', "", "xyz", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = rows.select("i", jsonvalue.parse(F.col("t")).alias("v"))
    assert sorted(r.i for r in parsed.where("v is not null").collect()) == [0, 1, 2]
    assert parsed.where("i = 2").select(jsonvalue.get_int(F.col("v"), "$.a")).first()[0] == 2
