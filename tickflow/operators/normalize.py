"""Flattening of landed price-API responses into typed rows.

Input is the landed-payload table (``payload_id, endpoint, source, http_status,
fetched_at, body``), batch or stream. Each normaliser keeps the payloads of its
endpoint with status 200, parses the body once into a VARIANT and reads typed
fields from it (``tickflow.functions.jsonvalue``): a missing or null nested
object makes its fields null but keeps the row, and a value of the wrong JSON
type reads as null. Everything is a narrow projection, so payloads are flattened
where they are read, without a shuffle.

``payload_status`` gives, for every payload, the reason it yields no row (or
null), using the same predicates as the normalisers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonvalue as J
from tickflow.functions.categories import distance_from_ath

MARKETS_ENDPOINT = "coins/markets"
GLOBAL_ENDPOINT = "global"
TRENDING_ENDPOINT = "search/trending"
SENTIMENT_ENDPOINT = "fng"

# Keys of market_cap_percentage read as the first- and second-coin dominance.
DOMINANCE_KEYS = ("aurm", "vlrn")


def endpoint_kind(endpoint: Column) -> Column:
    """detail, markets, global, trending or fng; null for anything else."""
    return (F.when(endpoint == MARKETS_ENDPOINT, "markets")
            .when(endpoint.startswith("coins/"), "detail")
            .when(endpoint == GLOBAL_ENDPOINT, "global")
            .when(endpoint == TRENDING_ENDPOINT, "trending")
            .when(endpoint == SENTIMENT_ENDPOINT, "fng"))


def _landed(payloads: DataFrame, kind: str) -> DataFrame:
    """Successful payloads of one endpoint kind, with the parsed body as ``_v``."""
    rows = payloads.where((endpoint_kind(F.col("endpoint")) == kind)
                          & (F.col("http_status") == 200) & F.col("body").isNotNull())
    return rows.withColumn("_v", J.parse(F.col("body")))


def _is_object_body() -> Column:
    return J.starts_object(F.col("body")) & F.col("_v").isNotNull()


def _is_array_body() -> Column:
    return J.starts_array(F.col("body")) & F.col("_v").isNotNull()


def upper_symbol(x: Column) -> Column:
    """Upper-cased symbol text; missing or null gives '', another type gives null."""
    k = J.kind(x)
    return F.when(k.isNull() | (k == "null"), F.lit("")).when(k == "string",
                                                               F.upper(J.as_string(x)))


def _usd(v: Column, path: str) -> Column:
    return J.get_double(v, f"{path}.usd")


# Typed readers of one extracted JSON node, by field kind.
_READERS = {
    "double": J.as_double,
    "int": J.as_int,
    "string": J.as_string,
    "symbol": upper_symbol,
    "doubles": J.as_double_array,
}


def read_fields(rows: DataFrame, source: str, spec: dict[str, tuple[str, str]],
                keep: list[str]) -> DataFrame:
    """Typed fields of the JSON variant column ``source``.

    ``spec`` maps output name to (JSON path, kind). The nodes are extracted in a
    first projection and typed in a second one; each node is looked up once and
    the generated code stays small.
    """
    v = F.col(source)
    nodes = rows.select(*keep, *[J.node(v, path).alias(f"_n_{name}")
                                 for name, (path, _) in spec.items()])
    return nodes.select(*keep, *[_READERS[kind](F.col(f"_n_{name}")).alias(name)
                                 for name, (_, kind) in spec.items()])


_MD = "$.market_data"

# Fields of a coin-detail response: output name -> (JSON path, kind).
DETAIL_FIELDS = {
    "id": ("$.id", "string"),
    "symbol": ("$.symbol", "symbol"),
    "name": ("$.name", "string"),
    "current_price_usd": (f"{_MD}.current_price.usd", "double"),
    "market_cap_usd": (f"{_MD}.market_cap.usd", "double"),
    "total_volume_usd": (f"{_MD}.total_volume.usd", "double"),
    "price_change_24h": (f"{_MD}.price_change_24h", "double"),
    "price_change_percentage_24h": (f"{_MD}.price_change_percentage_24h", "double"),
    "price_change_percentage_7d": (f"{_MD}.price_change_percentage_7d", "double"),
    "price_change_percentage_30d": (f"{_MD}.price_change_percentage_30d", "double"),
    "market_cap_rank": ("$.market_cap_rank", "int"),
    "circulating_supply": (f"{_MD}.circulating_supply", "double"),
    "total_supply": (f"{_MD}.total_supply", "double"),
    "max_supply": (f"{_MD}.max_supply", "double"),
    "ath": (f"{_MD}.ath.usd", "double"),
    "ath_date": (f"{_MD}.ath_date.usd", "string"),
    "atl": (f"{_MD}.atl.usd", "double"),
    "atl_date": (f"{_MD}.atl_date.usd", "string"),
    "last_updated": ("$.last_updated", "string"),
    "sparkline_7d": (f"{_MD}.sparkline_7d.price", "doubles"),
}

QUOTE_FIELDS = {name: DETAIL_FIELDS[name] for name in
                ["id", "symbol", "name", "current_price_usd", "market_cap_usd"]}


DETAIL_COLUMNS = ["payload_id", "id", "symbol", "name", "current_price_usd", "market_cap_usd",
                  "total_volume_usd", "price_change_24h", "price_change_percentage_24h",
                  "price_change_percentage_7d", "price_change_percentage_30d", "market_cap_rank",
                  "circulating_supply", "total_supply", "max_supply", "ath", "ath_date", "atl",
                  "atl_date", "last_updated", "sparkline_7d", "distance_from_ath_percent",
                  "data_source", "fetch_timestamp"]


def normalize_coin_detail(payloads: DataFrame) -> DataFrame:
    """One typed tick per coin-detail response (JSON object body)."""
    rows = _landed(payloads, "detail").where(_is_object_body())
    out = read_fields(rows, "_v", DETAIL_FIELDS, ["payload_id", "fetched_at"])
    return out.withColumns({
        "distance_from_ath_percent": distance_from_ath("current_price_usd", "ath"),
        "data_source": F.lit("coingecko"),
        "fetch_timestamp": F.col("fetched_at"),
    }).select(DETAIL_COLUMNS)


def normalize_coin_quote(payloads: DataFrame) -> DataFrame:
    """The short quote record of the single-coin feed, from coin-detail responses."""
    rows = _landed(payloads, "detail").where(_is_object_body())
    out = read_fields(rows, "_v", QUOTE_FIELDS, ["payload_id", "fetched_at"])
    return out.select(
        "payload_id", "id", "symbol", "name", "current_price_usd", "market_cap_usd",
        F.col("fetched_at").alias("producer_timestamp"),
        F.lit("coingecko_single").alias("data_source"),
        F.lit("single_api").alias("fetch_method"))


def _market_entries(payloads: DataFrame) -> DataFrame:
    """One row per object element of a markets array body, with its position."""
    rows = _landed(payloads, "markets").where(_is_array_body())
    items = rows.select("payload_id", "fetched_at",
                        F.posexplode(F.try_variant_get(F.col("_v"), "$", "array<variant>"))
                        .alias("entry", "_e"))
    return items.where(J.kind(F.col("_e")) == "object")


def _market_spec() -> dict[str, tuple[str, str]]:
    doubles = ["fully_diluted_valuation", "high_24h", "low_24h", "price_change_24h",
               "price_change_percentage_24h", "market_cap_change_24h",
               "market_cap_change_percentage_24h", "circulating_supply", "total_supply",
               "max_supply", "ath", "ath_change_percentage", "atl", "atl_change_percentage"]
    spec = {
        "id": ("$.id", "string"),
        "symbol": ("$.symbol", "symbol"),
        "name": ("$.name", "string"),
        "current_price_usd": ("$.current_price", "double"),
        "market_cap_usd": ("$.market_cap", "double"),
        "total_volume_usd": ("$.total_volume", "double"),
        "market_cap_rank": ("$.market_cap_rank", "int"),
        "price_change_percentage_7d": ("$.price_change_percentage_7d_in_currency", "double"),
        "price_change_percentage_30d": ("$.price_change_percentage_30d_in_currency", "double"),
        "ath_date": ("$.ath_date", "string"),
        "atl_date": ("$.atl_date", "string"),
        "last_updated": ("$.last_updated", "string"),
        "sparkline_7d": ("$.sparkline_in_7d.price", "doubles"),
    }
    spec.update({name: (f"$.{name}", "double") for name in doubles})
    return spec


# Fields of one bulk-market entry: output name -> (JSON path, kind).
MARKET_FIELDS = _market_spec()
FEED_FIELDS = {**MARKET_FIELDS,
               "price_change_percentage_1h": ("$.price_change_percentage_1h_in_currency", "double")}


def normalize_markets(payloads: DataFrame) -> DataFrame:
    """One typed tick per coin entry of bulk market responses."""
    entries = _market_entries(payloads).withColumn("entry", F.col("entry").cast("int"))
    out = read_fields(entries, "_e", MARKET_FIELDS, ["payload_id", "entry", "fetched_at"])
    return out.withColumns({"data_source": F.lit("coingecko_markets"),
                            "fetch_timestamp": F.col("fetched_at")}).drop("fetched_at")


def normalize_markets_feed(payloads: DataFrame) -> DataFrame:
    """Bulk market entries as the feed producer's records: adds the 1h change,
    distance from the all-time high and producer metadata; the fetch time is the
    producer timestamp."""
    entries = _market_entries(payloads).withColumn("entry", F.col("entry").cast("int"))
    out = read_fields(entries, "_e", FEED_FIELDS, ["payload_id", "entry", "fetched_at"])
    return out.withColumns({
        "distance_from_ath_percent": distance_from_ath("current_price_usd", "ath"),
        "producer_timestamp": F.col("fetched_at"),
        "data_source": F.lit("coingecko_markets"),
        "producer_version": F.lit("1.0"),
        "fetch_method": F.lit("bulk_api"),
    }).drop("fetched_at")


def normalize_global(payloads: DataFrame, dominance_keys: tuple[str, str] = DOMINANCE_KEYS) -> DataFrame:
    """Market snapshots from global-market responses that carry a ``data`` key."""
    rows = _landed(payloads, "global").where(_is_object_body()
                                             & J.node(F.col("_v"), "$.data").isNotNull())
    first, second = dominance_keys
    spec = {
        "total_market_cap_usd": ("$.data.total_market_cap.usd", "double"),
        "total_volume_24h_usd": ("$.data.total_volume.usd", "double"),
        "bitcoin_dominance_percentage": (f"$.data.market_cap_percentage.{first}", "double"),
        "ethereum_dominance_percentage": (f"$.data.market_cap_percentage.{second}", "double"),
        "active_cryptocurrencies": ("$.data.active_cryptocurrencies", "int"),
        "markets": ("$.data.markets", "int"),
        "market_cap_change_percentage_24h": ("$.data.market_cap_change_percentage_24h_usd", "double"),
    }
    out = read_fields(rows, "_v", spec, ["payload_id", "fetched_at"])
    return out.select("payload_id", *spec, F.lit("coingecko_global").alias("data_source"),
                      F.col("fetched_at").alias("fetch_timestamp"))


def normalize_trending(payloads: DataFrame) -> DataFrame:
    """One row per element of a trending response's ``coins`` array."""
    rows = _landed(payloads, "trending").where(_is_object_body())
    coins = F.try_variant_get(F.col("_v"), "$.coins", "array<variant>")
    items = rows.select("payload_id", "fetched_at", F.posexplode(coins).alias("entry", "_e"))
    item = J.node(F.col("_e"), "$.item")
    score = J.node(item, "$.score")
    score_kind = J.kind(score)
    return items.select(
        "payload_id", F.col("entry").cast("int").alias("entry"),
        J.get_string(item, "$.id").alias("id"),
        J.get_string(item, "$.name").alias("name"),
        J.get_string(item, "$.symbol").alias("symbol"),
        J.get_int(item, "$.market_cap_rank").alias("market_cap_rank"),
        F.when(score_kind.isNull() | (score_kind == "null"), F.lit(0))
        .otherwise(J.as_int(score)).alias("trending_score"),
        F.lit("coingecko_trending").alias("data_source"),
        F.col("fetched_at").alias("fetch_timestamp"))


def _sentiment_value(x: Column) -> Column:
    """Integer reading of ``value``: a number (truncated), or integer text with
    optional surrounding blanks; missing gives 0; anything else is null."""
    k = J.kind(x)
    text = F.trim(J.as_string(x))
    return (F.when(k.isNull(), F.lit(0))
            .when(k == "number", F.try_variant_get(x, "$", "int"))
            .when((k == "string") & text.rlike(r"^\s*[+-]?\d+\s*$"),
                  F.regexp_replace(text, r"\s", "").try_cast("int")))


def _sentiment_rows(payloads: DataFrame) -> DataFrame:
    rows = _landed(payloads, "fng").where(_is_object_body())
    first = J.node(F.col("_v"), "$.data[0]")
    return rows.withColumns({"_first": first, "_value": _sentiment_value(J.node(first, "$.value"))})


def normalize_sentiment(payloads: DataFrame) -> DataFrame:
    """One fear-and-greed reading per response, from its first data element."""
    rows = _sentiment_rows(payloads).where((J.kind(F.col("_first")) == "object")
                                           & F.col("_value").isNotNull())
    first = F.col("_first")
    ts = J.node(first, "$.timestamp")
    ts_kind = J.kind(ts)
    return rows.select(
        "payload_id",
        F.col("_value").alias("fear_greed_value"),
        J.get_string(first, "$.value_classification").alias("fear_greed_classification"),
        F.when(ts_kind.isin("string", "number"), F.try_variant_get(ts, "$", "string"))
        .alias("timestamp"),
        F.lit("alternative_me").alias("data_source"),
        F.col("fetched_at").alias("fetch_timestamp"))


def payload_status(payloads: DataFrame) -> DataFrame:
    """Every payload with ``reason``: why it yields no normalized row, or null.

    Reasons, first that applies: http_error, no_body, not_json, wrong_shape
    (not the JSON type its endpoint needs), no_data (global without ``data``,
    trending without ``coins``, fear-and-greed without a usable first reading,
    markets without an object element), unknown_endpoint.
    """
    kind = endpoint_kind(F.col("endpoint"))
    v = J.parse(F.col("body"))
    is_object = J.starts_object(F.col("body"))
    is_array = J.starts_array(F.col("body"))
    items = F.try_variant_get(v, "$", "array<variant>")
    has_object_item = F.exists(items, lambda e: J.kind(e) == "object")
    coins = J.node(v, "$.coins")
    first = J.node(v, "$.data[0]")
    fng_ok = (J.kind(first) == "object") & _sentiment_value(J.node(first, "$.value")).isNotNull()
    no_data = (F.when(kind == "global", J.node(v, "$.data").isNull())
               .when(kind == "trending",
                     ~F.coalesce(F.array_size(F.try_variant_get(coins, "$", "array<variant>")) > 0,
                                 F.lit(False)))
               .when(kind == "fng", ~F.coalesce(fng_ok, F.lit(False)))
               .when(kind == "markets", ~F.coalesce(has_object_item, F.lit(False)))
               .otherwise(F.lit(False)))
    wrong_shape = F.when(kind == "markets", ~is_array).otherwise(~is_object)
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_error"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(v.isNull(), F.lit("not_json"))
              .when(kind.isNull(), F.lit("unknown_endpoint"))
              .when(wrong_shape, F.lit("wrong_shape"))
              .when(no_data, F.lit("no_data")))
    return payloads.withColumn("reason", reason)


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no normalized row, with the reason."""
    return payload_status(payloads).where(F.col("reason").isNotNull()) \
        .select("payload_id", "endpoint", "reason")
