"""Records of the message topics: decoding, routing, enrichment, alerts, stats.

Input has the message-source columns (``key, value, topic, partition, offset,
timestamp``), from a Kafka source, a file-backed topic or a batch table; every
function here is a projection or filter, so the same code runs on streaming
and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonvalue as J
from tickflow.functions.categories import (
    market_cap_category,
    price_category,
    volatility_category,
    volume_cap_ratio,
)
from tickflow.functions.text import ALERT_THRESHOLD_PCT, UNKNOWN_SYMBOL, alert_message
from tickflow.functions.timeparse import parse_iso_timestamp

RAW_TOPIC = "crypto-raw-data"
PROCESSED_TOPIC = "crypto-processed-data"
METRICS_TOPIC = "crypto-producer-metrics"
CONSUMER_GROUP = "crypto-consumer-group"


def utf8_text(b: Column) -> Column:
    """Binary as UTF-8 text, invalid bytes replaced; null stays null."""
    return F.make_valid_utf8(b.cast("string"))


def decode(messages: DataFrame, consumer_group: str = CONSUMER_GROUP) -> DataFrame:
    """Parse every message value and attach the message metadata.

    ``valid``: the value is non-null UTF-8 text holding a JSON object.
    ``reason``: null, ``not_json`` (does not parse, including invalid UTF-8) or
    ``not_object`` (parses to another JSON type). ``_v`` is the parsed value.
    """
    text = messages["value"].cast("string")
    utf8_ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    v = F.when(utf8_ok, J.parse(text))
    out = messages.withColumns({"_text": text, "_v": v})
    is_object = J.starts_object(F.col("_text")) & F.col("_v").isNotNull()
    out = out.withColumns({
        "valid": F.coalesce(is_object, F.lit(False)),
        "reason": F.when(F.col("_v").isNull(), F.lit("not_json"))
                   .when(~is_object, F.lit("not_object")),
        "message_key": utf8_text(F.col("key")),
        "kafka_timestamp": F.col("timestamp"),
    })
    return out.withColumns({
        "symbol": F.when(F.col("valid"), J.get_string(F.col("_v"), "$.symbol")),
        "kafka_metadata": F.struct(
            F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("message_key").alias("key"), F.col("timestamp"),
            F.lit(consumer_group).alias("consumer_group"),
            F.current_timestamp().alias("processing_timestamp")),
    })


def route(decoded: DataFrame) -> DataFrame:
    """Route decodable messages: raw records to price checking and enrichment
    (``enrich``), processed records straight through (``pass``), others fail."""
    price = J.node(F.col("_v"), "$.current_price_usd")
    r = (F.when(F.col("topic") == RAW_TOPIC, F.lit("enrich"))
         .when(F.col("topic") == PROCESSED_TOPIC, F.lit("pass"))
         .otherwise(F.lit("unknown_topic")))
    ok = (F.when(F.col("topic") == RAW_TOPIC, J.truthy_node(price))
          .when(F.col("topic") == PROCESSED_TOPIC, F.lit(True))
          .otherwise(F.lit(False)))
    return decoded.where(F.col("valid")).withColumns({"route": r, "succeeded": ok})


def with_outcome(decoded: DataFrame) -> DataFrame:
    """Every message with ``outcome``: processed, failed or invalid."""
    routed_ok = (F.when(F.col("topic") == RAW_TOPIC,
                        J.truthy_node(J.node(F.col("_v"), "$.current_price_usd")))
                 .when(F.col("topic") == PROCESSED_TOPIC, F.lit(True))
                 .otherwise(F.lit(False)))
    return decoded.withColumn(
        "outcome", F.when(~F.col("valid"), F.lit("invalid"))
                    .when(routed_ok, F.lit("processed")).otherwise(F.lit("failed")))


NUMERIC_FIELDS = ["current_price_usd", "market_cap_usd", "total_volume_usd",
                  "price_change_percentage_24h"]


def priced_raw_records(decoded: DataFrame) -> DataFrame:
    """Raw-topic records whose price is truthy, with their JSON numbers typed
    (null when absent or not a number) and the record's symbol text."""
    v = F.col("_v")
    raw = decoded.where(F.col("valid") & (F.col("topic") == RAW_TOPIC)
                        & J.truthy_node(J.node(v, "$.current_price_usd")))
    return raw.withColumns({f: J.get_double(v, f"$.{f}") for f in NUMERIC_FIELDS})


def enrich_records(records: DataFrame) -> DataFrame:
    """Enrichment of priced raw records; all four derived values are null when
    the price is not a JSON number (a truthy string price passes unenriched)."""
    numeric = F.col("current_price_usd").isNotNull()
    return records.withColumns({
        "volume_market_cap_ratio": F.when(numeric, volume_cap_ratio(
            "current_price_usd", "market_cap_usd", "total_volume_usd")),
        "price_category": F.when(numeric, price_category("current_price_usd")),
        "market_cap_category": F.when(numeric, market_cap_category("market_cap_usd")),
        "volatility_24h": F.when(numeric, volatility_category("price_change_percentage_24h")),
        "enrichment_timestamp": F.current_timestamp(),
    })


def record_alerts(records: DataFrame) -> DataFrame:
    """Alerts of priced raw records whose 24h change is a JSON number beyond
    +/-10% (strictly); every resend at a new offset alerts again."""
    moved = records.where(F.abs(F.col("price_change_percentage_24h")) > ALERT_THRESHOLD_PCT)
    symbol = J.node(F.col("_v"), "$.symbol")
    kind = J.kind(symbol)
    text = (F.when(kind.isNull() | (kind == "null"), F.lit(UNKNOWN_SYMBOL))
            .otherwise(F.try_variant_get(symbol, "$", "string")))
    return moved.withColumns({
        "symbol": text,
        "message": alert_message(text, F.col("price_change_percentage_24h")),
    })


def consumer_stats(decoded: DataFrame) -> DataFrame:
    """One row of consumer health: processed, failed and invalid messages, the
    success rate and the Kafka time of the last processed message. A plain
    global aggregate, so it runs as a stateful streaming aggregation too."""
    o = with_outcome(decoded)
    return o.agg(
        F.count_if(F.col("outcome") == "processed").alias("messages_processed"),
        F.count_if(F.col("outcome") == "failed").alias("messages_failed"),
        F.count_if(F.col("outcome") == "invalid").alias("messages_invalid"),
        F.max(F.when(F.col("outcome") == "processed", F.col("timestamp"))).alias("last_message_time"))


def stats_with_rate(stats: DataFrame) -> DataFrame:
    done = F.col("messages_processed") + F.col("messages_failed")
    return stats.select(
        "messages_processed", "messages_failed", "messages_invalid",
        F.when(done > 0, F.col("messages_processed") * 100.0 / done).otherwise(F.lit(0.0))
        .alias("success_rate"),
        "last_message_time")


def feed_ticks(decoded: DataFrame) -> DataFrame:
    """Raw-topic feed records usable for the tick store: a non-empty text symbol,
    a numeric non-zero price and a parsable event time (``fetch_timestamp``, or
    ``producer_timestamp`` where that is absent or null). Others get a ``reject_reason``."""
    v = F.col("_v")
    symbol = J.get_string(v, "$.symbol")
    price = J.get_double(v, "$.current_price_usd")
    absent = F.coalesce(J.kind(J.node(v, "$.fetch_timestamp")), F.lit("null")) == "null"
    event_time = parse_iso_timestamp(F.when(absent, J.get_string(v, "$.producer_timestamp"))
                                     .otherwise(J.get_string(v, "$.fetch_timestamp")))
    raw = decoded.where(F.col("valid") & (F.col("topic") == RAW_TOPIC))
    out = raw.withColumns({
        "symbol": symbol,
        "current_price_usd": price,
        "data_source": J.get_string(v, "$.data_source"),
        "fetch_timestamp": event_time,
    })
    reason = (F.when(F.coalesce(F.col("symbol"), F.lit("")) == "", F.lit("symbol_required"))
              .when(F.coalesce(F.col("current_price_usd"), F.lit(0.0)) == 0, F.lit("missing_price"))
              .when(F.col("fetch_timestamp").isNull(), F.lit("no_event_time")))
    return out.withColumn("reject_reason", reason)


def rollup_records(decoded: DataFrame) -> DataFrame:
    """Raw-topic records for the hourly rollup: text symbol and a parsable
    producer timestamp; the price counts only when it is a JSON number."""
    v = F.col("_v")
    raw = decoded.where(F.col("valid") & (F.col("topic") == RAW_TOPIC))
    out = raw.withColumns({
        "symbol": J.get_string(v, "$.symbol"),
        "producer_ts": parse_iso_timestamp(J.get_string(v, "$.producer_timestamp")),
        "current_price_usd": J.get_double(v, "$.current_price_usd"),
    })
    return out.where(F.col("symbol").isNotNull() & F.col("producer_ts").isNotNull())


def hourly_rollup_records(records: DataFrame) -> DataFrame:
    """Per symbol and producer hour: mean, min and max numeric price, record
    count (resends included) and the newest producer time."""
    return (records.groupBy("symbol", F.date_trunc("hour", "producer_ts").alias("hour"))
            .agg(F.avg("current_price_usd").alias("avg_price"),
                 F.min("current_price_usd").alias("min_price"),
                 F.max("current_price_usd").alias("max_price"),
                 F.count(F.lit(1)).alias("data_points"),
                 F.max("producer_ts").alias("last_updated")))
