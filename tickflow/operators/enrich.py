"""Per-tick derivations: price gate, enrichment, alerts, lineage stamps and
timestamp parsing. All are narrow (no shuffle) and run inside codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.categories import (
    market_cap_category,
    price_category,
    truthy,
    volatility_category,
    volume_cap_ratio,
)
from tickflow.functions.text import ALERT_THRESHOLD_PCT, UNKNOWN_SYMBOL, alert_message
from tickflow.functions.timeparse import parse_iso_timestamp, utc_instant

PRICE = "current_price_usd"
PCT = "price_change_percentage_24h"


def has_price(price="current_price_usd"):
    """A usable price is non-null and non-zero; negative prices pass."""
    return truthy(price)


def require_price(ticks: DataFrame) -> DataFrame:
    """Mark every tick accepted (usable price) or rejected with reason
    ``missing_price``; a null symbol is reported as ``UNKNOWN``."""
    ok = has_price()
    return ticks.withColumns({
        "symbol": F.coalesce(F.col("symbol"), F.lit(UNKNOWN_SYMBOL)),
        "accepted": ok,
        "reason": F.when(~ok, F.lit("missing_price")),
    })


def enrich(df: DataFrame, price=PRICE, cap="market_cap_usd", volume="total_volume_usd",
           change=PCT) -> DataFrame:
    """Add volume-to-cap ratio and price, market-cap and volatility categories."""
    return df.withColumns({
        "volume_market_cap_ratio": volume_cap_ratio(price, cap, volume),
        "price_category": price_category(price),
        "market_cap_category": market_cap_category(cap),
        "volatility_24h": volatility_category(change),
    })


def enrich_ticks(ticks: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Enrich every priced tick; ``enrichment_timestamp`` records when."""
    stamp = utc_instant(at) if at is not None else F.current_timestamp()
    return enrich(ticks.where(has_price())).withColumn("enrichment_timestamp", stamp)


def price_alerts(ticks: DataFrame) -> DataFrame:
    """Alert rows for priced ticks whose |24h change| is strictly above 10%."""
    moved = ticks.where(has_price() & (F.abs(F.col(PCT)) > ALERT_THRESHOLD_PCT))
    return moved.withColumns({
        "symbol": F.coalesce(F.col("symbol"), F.lit(UNKNOWN_SYMBOL)),
        "message": alert_message(F.col("symbol"), F.col(PCT)),
    })


def stamp_lake_lineage(ticks: DataFrame) -> DataFrame:
    """Lineage columns of the lake stage, overwriting same-named columns:
    data type, stage and the partition date and hour text of the batch time."""
    bt = F.col("batch_timestamp")
    return ticks.withColumns({
        "data_type": F.lit("batch"),
        "pipeline_stage": F.lit("s3_storage"),
        "partition_date": F.date_format(bt, "yyyy-MM-dd"),
        "partition_hour": F.date_format(bt, "HH"),
    })


def stamp_realtime_lineage(ticks: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Lineage columns of the real-time store stage."""
    return ticks.withColumns({
        "processed_timestamp": utc_instant(at) if at is not None else F.current_timestamp(),
        "data_type": F.lit("realtime"),
        "pipeline_stage": F.lit("mongodb_storage"),
    })


def stamp_publish_lineage(ticks: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Lineage columns added when a batch is published to the message topic."""
    return ticks.withColumns({
        "pipeline_timestamp": utc_instant(at) if at is not None else F.current_timestamp(),
        "pipeline_source": F.lit("airflow_dag"),
        "pipeline_version": F.lit("1.0"),
    })


def coerce_timestamps(ticks: DataFrame) -> DataFrame:
    """Parse the ISO text of last update, all-time high and all-time low dates."""
    return ticks.withColumns({
        "last_updated_ts": parse_iso_timestamp(F.col("last_updated")),
        "ath_date_ts": parse_iso_timestamp(F.col("ath_date")),
        "atl_date_ts": parse_iso_timestamp(F.col("atl_date")),
    })
