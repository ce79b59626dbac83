"""Jobs over landed API payloads: flattening, quarantine and watchlist selection.

The SQL twins use DuckDB's JSON functions, an independent statement
of the same typing rules: numbers must be JSON numbers, text must be JSON
strings, missing or null nested objects give nulls but keep the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import normalize as N
from tickflow.operators.watchlist import on_watchlist, watchlist_ids
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.plans.quality import set_aside
from tickflow.sources import tables


class EmptyWatchlistSelection(RuntimeError):
    """Raised when no flattened tick of a watched coin remains."""


def _num(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract({src}, '{path}') AS DOUBLE) END")


def _str(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string({src}, '{path}') END")


def _int(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN TRY_CAST(json_extract({src}, '{path}') AS INTEGER) "
            f"WHEN json_type({src}, '{path}') = 'DOUBLE' "
            f"AND CAST(json_extract({src}, '{path}') AS DOUBLE) "
            f"= floor(CAST(json_extract({src}, '{path}') AS DOUBLE)) "
            f"THEN TRY_CAST(CAST(json_extract({src}, '{path}') AS DOUBLE) AS INTEGER) END")


def _symbol(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IS NULL OR json_type({src}, '{path}') = 'NULL' "
            f"THEN '' WHEN json_type({src}, '{path}') = 'VARCHAR' "
            f"THEN upper(json_extract_string({src}, '{path}')) END")


def _doubles(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IS NULL OR json_type({src}, '{path}') = 'NULL' "
            f"THEN CAST([] AS DOUBLE[]) WHEN json_type({src}, '{path}') = 'ARRAY' "
            f"THEN list_transform(CAST(json_extract({src}, '{path}') AS JSON[]), "
            f"lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(x AS DOUBLE) END) END")


def _distance(price: str, ath: str) -> str:
    return (f"CASE WHEN {price} <> 0 AND {ath} <> 0 THEN ({ath} - {price}) / {ath} * 100 END")


def _landed_sql(kind_condition: str, shape: str) -> str:
    return (f"SELECT * FROM raw_payloads WHERE {kind_condition} AND http_status = 200 "
            f"AND body IS NOT NULL AND json_valid(body) AND json_type(body) = '{shape}'")


DETAIL_CONDITION = "starts_with(endpoint, 'coins/') AND endpoint <> 'coins/markets'"
MARKETS_CONDITION = "endpoint = 'coins/markets'"


@job
def normalize_coin_detail(spark: SparkSession, root: str) -> DataFrame:
    """Coin-detail responses flattened into one typed tick each; responses that give
    none are written, with the reason, to the run's rejected folder."""
    payloads = tables.raw_payloads(spark, root)
    detail = payloads.where(N.endpoint_kind(F.col("endpoint")) == "detail")
    set_aside(spark, N.payload_quarantine(detail), "normalize_coin_detail")
    return N.normalize_coin_detail(payloads)


_MD = "$.market_data"
NORMALIZE_COIN_DETAIL_SQL = f"""
WITH p AS ({_landed_sql(DETAIL_CONDITION, 'OBJECT')}),
f AS (
  SELECT payload_id, {_str('body', '$.id')} AS id, {_symbol('body', '$.symbol')} AS symbol,
         {_str('body', '$.name')} AS name,
         {_num('body', _MD + '.current_price.usd')} AS current_price_usd,
         {_num('body', _MD + '.market_cap.usd')} AS market_cap_usd,
         {_num('body', _MD + '.total_volume.usd')} AS total_volume_usd,
         {_num('body', _MD + '.price_change_24h')} AS price_change_24h,
         {_num('body', _MD + '.price_change_percentage_24h')} AS price_change_percentage_24h,
         {_num('body', _MD + '.price_change_percentage_7d')} AS price_change_percentage_7d,
         {_num('body', _MD + '.price_change_percentage_30d')} AS price_change_percentage_30d,
         {_int('body', '$.market_cap_rank')} AS market_cap_rank,
         {_num('body', _MD + '.circulating_supply')} AS circulating_supply,
         {_num('body', _MD + '.total_supply')} AS total_supply,
         {_num('body', _MD + '.max_supply')} AS max_supply,
         {_num('body', _MD + '.ath.usd')} AS ath,
         {_str('body', _MD + '.ath_date.usd')} AS ath_date,
         {_num('body', _MD + '.atl.usd')} AS atl,
         {_str('body', _MD + '.atl_date.usd')} AS atl_date,
         {_str('body', '$.last_updated')} AS last_updated,
         {_doubles('body', _MD + '.sparkline_7d.price')} AS sparkline_7d,
         fetched_at
  FROM p)
SELECT payload_id, id, symbol, name, current_price_usd, market_cap_usd, total_volume_usd,
       price_change_24h, price_change_percentage_24h, price_change_percentage_7d,
       price_change_percentage_30d, market_cap_rank, circulating_supply, total_supply, max_supply,
       ath, ath_date, atl, atl_date, last_updated, sparkline_7d,
       {_distance('current_price_usd', 'ath')} AS distance_from_ath_percent,
       'coingecko' AS data_source, timezone('UTC', fetched_at) AS fetch_timestamp
FROM f
"""


@job
def normalize_coin_quote(spark: SparkSession, root: str) -> DataFrame:
    """Coin-detail responses as the single-coin feed's short quote records."""
    return N.normalize_coin_quote(tables.raw_payloads(spark, root))


NORMALIZE_COIN_QUOTE_SQL = f"""
WITH p AS ({_landed_sql(DETAIL_CONDITION, 'OBJECT')})
SELECT payload_id, {_str('body', '$.id')} AS id, {_symbol('body', '$.symbol')} AS symbol,
       {_str('body', '$.name')} AS name,
       {_num('body', _MD + '.current_price.usd')} AS current_price_usd,
       {_num('body', _MD + '.market_cap.usd')} AS market_cap_usd,
       timezone('UTC', fetched_at) AS producer_timestamp, 'coingecko_single' AS data_source,
       'single_api' AS fetch_method
FROM p
"""

MARKET_ENTRIES_CTE = f"""
p AS ({_landed_sql(MARKETS_CONDITION, 'ARRAY')}),
items AS (
  SELECT payload_id, fetched_at, generate_subscripts(arr, 1) - 1 AS entry, unnest(arr) AS e
  FROM (SELECT payload_id, fetched_at, CAST(json_extract(body, '$') AS JSON[]) AS arr FROM p) AS a),
entries AS (SELECT * FROM items WHERE json_type(e) = 'OBJECT')
"""


@job
def normalize_markets(spark: SparkSession, root: str) -> DataFrame:
    """Bulk market responses exploded into one typed tick per coin entry."""
    return N.normalize_markets(tables.raw_payloads(spark, root)).select(
        "payload_id", "entry", "id", "symbol", "name", "current_price_usd", "market_cap_usd",
        "total_volume_usd", "market_cap_rank", "price_change_percentage_24h",
        "price_change_percentage_7d", "price_change_percentage_30d", "ath", "ath_date",
        "last_updated", "sparkline_7d", "data_source", "fetch_timestamp")


NORMALIZE_MARKETS_SQL = "WITH " + MARKET_ENTRIES_CTE + f"""
SELECT payload_id, CAST(entry AS INTEGER) AS entry, {_str('e', '$.id')} AS id,
       {_symbol('e', '$.symbol')} AS symbol, {_str('e', '$.name')} AS name,
       {_num('e', '$.current_price')} AS current_price_usd,
       {_num('e', '$.market_cap')} AS market_cap_usd,
       {_num('e', '$.total_volume')} AS total_volume_usd,
       {_int('e', '$.market_cap_rank')} AS market_cap_rank,
       {_num('e', '$.price_change_percentage_24h')} AS price_change_percentage_24h,
       {_num('e', '$.price_change_percentage_7d_in_currency')} AS price_change_percentage_7d,
       {_num('e', '$.price_change_percentage_30d_in_currency')} AS price_change_percentage_30d,
       {_num('e', '$.ath')} AS ath, {_str('e', '$.ath_date')} AS ath_date,
       {_str('e', '$.last_updated')} AS last_updated,
       {_doubles('e', '$.sparkline_in_7d.price')} AS sparkline_7d,
       'coingecko_markets' AS data_source, timezone('UTC', fetched_at) AS fetch_timestamp
FROM entries
"""


@job
def normalize_markets_feed(spark: SparkSession, root: str) -> DataFrame:
    """Bulk market entries as the feed producer's records."""
    return N.normalize_markets_feed(tables.raw_payloads(spark, root)).select(
        "payload_id", "entry", "id", "symbol", "current_price_usd", "market_cap_usd",
        "price_change_percentage_1h", "price_change_percentage_24h", "distance_from_ath_percent",
        "producer_timestamp", "data_source", "producer_version", "fetch_method")


NORMALIZE_MARKETS_FEED_SQL = "WITH " + MARKET_ENTRIES_CTE + f""",
f AS (
  SELECT payload_id, entry, {_str('e', '$.id')} AS id, {_symbol('e', '$.symbol')} AS symbol,
         {_num('e', '$.current_price')} AS current_price_usd,
         {_num('e', '$.market_cap')} AS market_cap_usd,
         {_num('e', '$.price_change_percentage_1h_in_currency')} AS price_change_percentage_1h,
         {_num('e', '$.price_change_percentage_24h')} AS price_change_percentage_24h,
         {_num('e', '$.ath')} AS ath, fetched_at
  FROM entries)
SELECT payload_id, CAST(entry AS INTEGER) AS entry, id, symbol, current_price_usd, market_cap_usd,
       price_change_percentage_1h, price_change_percentage_24h,
       {_distance('current_price_usd', 'ath')} AS distance_from_ath_percent,
       timezone('UTC', fetched_at) AS producer_timestamp, 'coingecko_markets' AS data_source,
       '1.0' AS producer_version, 'bulk_api' AS fetch_method
FROM f
"""


@job
def normalize_global(spark: SparkSession, root: str) -> DataFrame:
    """Global-market responses flattened into market snapshots."""
    return N.normalize_global(tables.raw_payloads(spark, root))


NORMALIZE_GLOBAL_SQL = f"""
WITH p AS ({_landed_sql("endpoint = 'global'", 'OBJECT')} AND json_type(body, '$.data') IS NOT NULL)
SELECT payload_id, {_num('body', '$.data.total_market_cap.usd')} AS total_market_cap_usd,
       {_num('body', '$.data.total_volume.usd')} AS total_volume_24h_usd,
       {_num('body', '$.data.market_cap_percentage.aurm')} AS bitcoin_dominance_percentage,
       {_num('body', '$.data.market_cap_percentage.vlrn')} AS ethereum_dominance_percentage,
       {_int('body', '$.data.active_cryptocurrencies')} AS active_cryptocurrencies,
       {_int('body', '$.data.markets')} AS markets,
       {_num('body', '$.data.market_cap_change_percentage_24h_usd')}
         AS market_cap_change_percentage_24h,
       'coingecko_global' AS data_source, timezone('UTC', fetched_at) AS fetch_timestamp
FROM p
"""


@job
def normalize_trending(spark: SparkSession, root: str) -> DataFrame:
    """Trending-search responses exploded into one row per trending coin."""
    return N.normalize_trending(tables.raw_payloads(spark, root))


NORMALIZE_TRENDING_SQL = f"""
WITH p AS ({_landed_sql("endpoint = 'search/trending'", 'OBJECT')}
           AND json_type(body, '$.coins') = 'ARRAY'),
items AS (
  SELECT payload_id, fetched_at, generate_subscripts(arr, 1) - 1 AS entry, unnest(arr) AS e
  FROM (SELECT payload_id, fetched_at, CAST(json_extract(body, '$.coins') AS JSON[]) AS arr
        FROM p) AS a)
SELECT payload_id, CAST(entry AS INTEGER) AS entry, {_str('e', '$.item.id')} AS id,
       {_str('e', '$.item.name')} AS name, {_str('e', '$.item.symbol')} AS symbol,
       {_int('e', '$.item.market_cap_rank')} AS market_cap_rank,
       CASE WHEN json_type(e, '$.item.score') IS NULL OR json_type(e, '$.item.score') = 'NULL'
            THEN 0 ELSE {_int('e', '$.item.score')} END AS trending_score,
       'coingecko_trending' AS data_source, timezone('UTC', fetched_at) AS fetch_timestamp
FROM items
"""


@job
def normalize_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Fear-and-greed responses flattened into one reading each."""
    return N.normalize_sentiment(tables.raw_payloads(spark, root))


_FNG_VALUE = """CASE WHEN json_type(body, '$.data[0].value') IS NULL THEN 0
     WHEN json_type(body, '$.data[0].value') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
       THEN TRY_CAST(json_extract(body, '$.data[0].value') AS INTEGER)
     WHEN json_type(body, '$.data[0].value') = 'DOUBLE'
       THEN TRY_CAST(trunc(CAST(json_extract(body, '$.data[0].value') AS DOUBLE)) AS INTEGER)
     WHEN json_type(body, '$.data[0].value') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(body, '$.data[0].value'), '\\s*[+-]?\\d+\\s*')
       THEN TRY_CAST(trim(json_extract_string(body, '$.data[0].value')) AS INTEGER) END"""

NORMALIZE_SENTIMENT_SQL = f"""
WITH p AS ({_landed_sql("endpoint = 'fng'", 'OBJECT')}
           AND json_type(body, '$.data[0]') = 'OBJECT'),
f AS (SELECT *, {_FNG_VALUE} AS v FROM p)
SELECT payload_id, v AS fear_greed_value,
       {_str('body', '$.data[0].value_classification')} AS fear_greed_classification,
       CASE WHEN json_type(body, '$.data[0].timestamp') = 'VARCHAR'
            THEN json_extract_string(body, '$.data[0].timestamp')
            WHEN json_type(body, '$.data[0].timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.data[0].timestamp') AS VARCHAR) END AS timestamp,
       'alternative_me' AS data_source, timezone('UTC', fetched_at) AS fetch_timestamp
FROM f WHERE v IS NOT NULL
"""


@job
def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload that yields no normalized row, with the reason."""
    return N.payload_quarantine(tables.raw_payloads(spark, root))


@job
def select_watchlist(spark: SparkSession, root: str, list_name: str | None = None) -> DataFrame:
    """Flattened coin-detail ticks of the coins on a watchlist; raises
    ``EmptyWatchlistSelection`` when none remain (the run must fail, not go on
    with nothing)."""
    list_name = list_name or params.ALERT_WATCHLIST
    ids = watchlist_ids(tables.watchlists(spark, root), list_name)
    ticks = N.normalize_coin_detail(tables.raw_payloads(spark, root))
    selected = on_watchlist(ticks, ids).select("payload_id", "id", "symbol", "current_price_usd",
                                               "fetch_timestamp")
    if selected.isEmpty():
        raise EmptyWatchlistSelection(f"no flattened tick of a coin on watchlist {list_name!r}")
    return selected




def watchlist_ids_sql(list_name: str) -> str:
    """Distinct trimmed, non-empty coin ids of one watchlist, in SQL."""
    return f"""
SELECT DISTINCT trim(item, ' ') AS id
FROM (SELECT unnest(string_split(coin_ids, ',')) AS item FROM watchlists
      WHERE list_name = '{list_name}') AS s
WHERE trim(item, ' ') <> ''"""


SELECT_WATCHLIST_SQL = f"""
WITH ids AS ({watchlist_ids_sql('majors')}),
detail AS ({NORMALIZE_COIN_DETAIL_SQL})
SELECT payload_id, id, symbol, current_price_usd, fetch_timestamp
FROM detail WHERE id IN (SELECT id FROM ids)
"""


PAYLOAD_QUARANTINE_SQL = f"""
WITH k AS (
  SELECT payload_id, endpoint, http_status, body,
         CASE WHEN endpoint = 'coins/markets' THEN 'markets'
              WHEN starts_with(endpoint, 'coins/') THEN 'detail'
              WHEN endpoint = 'global' THEN 'global'
              WHEN endpoint = 'search/trending' THEN 'trending'
              WHEN endpoint = 'fng' THEN 'fng' END AS kind
  FROM raw_payloads),
r AS (
  SELECT payload_id, endpoint,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN kind IS NULL THEN 'unknown_endpoint'
              WHEN kind = 'markets' AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
              WHEN kind <> 'markets' AND json_type(body) <> 'OBJECT' THEN 'wrong_shape'
              WHEN kind = 'global' AND json_type(body, '$.data') IS NULL THEN 'no_data'
              WHEN kind = 'trending' AND coalesce(json_array_length(body, '$.coins'), 0) = 0
                THEN 'no_data'
              WHEN kind = 'fng' AND coalesce(json_type(body, '$.data[0]'), '') <> 'OBJECT'
                THEN 'no_data'
              WHEN kind = 'fng' AND ({_FNG_VALUE}) IS NULL THEN 'no_data'
              WHEN kind = 'markets'
                   AND len(list_filter(CAST(json_extract(body, '$') AS JSON[]),
                                       lambda x: json_type(x) = 'OBJECT')) = 0 THEN 'no_data'
              END AS reason
  FROM k)
SELECT payload_id, endpoint, reason FROM r WHERE reason IS NOT NULL
"""
