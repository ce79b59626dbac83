"""Composite reports: the daily market report, the ingest health report and the
monitoring dashboard's panels.

Each report is one DataFrame built from the same operators as the single
queries, so Spark plans the whole report as one job and reuses shared shuffles
(both per-symbol parts of the daily report are partitioned by symbol, so their
join needs no further exchange).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.categories import cap_tier
from tickflow.operators import latest as L
from tickflow.operators import messages as Msg
from tickflow.operators import movers as M
from tickflow.operators import runs as R
from tickflow.operators import storage_stats as S
from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.session import new_run_dir
from tickflow.sources import tables
from tickflow.streaming import runner
from tickflow.streaming.live_prices import NewestPrices
from tickflow.streaming.sources import landed_table

PCT = "price_change_percentage_24h"


def daily_report(ticks: DataFrame, day: dt.date) -> DataFrame:
    """Per symbol filed on ``day``: its newest tick (price, change, cap and cap
    tier), the day's price summary and the day's price volatility; ordered by
    absolute change, the day's movers first."""
    rows = L.filed_on_day(ticks, day).where(F.col("symbol").isNotNull())
    newest = L.latest_ticks(rows).select(
        "symbol", "name", "current_price_usd", PCT, "market_cap_usd",
        cap_tier("market_cap_usd").alias("market_cap_tier"))
    stats = rows.groupBy("symbol").agg(
        F.avg("current_price_usd").alias("avg_price"),
        F.min("current_price_usd").alias("min_price"),
        F.max("current_price_usd").alias("max_price"),
        F.avg(F.col("total_volume_usd").cast("double")).alias("avg_volume"),
        F.count(F.lit(1)).alias("data_points"),
        F.stddev_samp("current_price_usd").alias("price_volatility"))
    stats = stats.withColumn("volatility_percent",
                             F.try_divide(F.col("price_volatility"), F.col("avg_price")) * 100.0)
    report = newest.join(stats, "symbol")
    return (report.withColumn("report_date", F.lit(day))
            .select("report_date", "symbol", "name", "current_price_usd", PCT, "market_cap_usd",
                    "market_cap_tier", "avg_price", "min_price", "max_price", "avg_volume",
                    "data_points", "price_volatility", "volatility_percent")
            .orderBy(F.abs(F.col(PCT)).desc_nulls_last(), F.col("symbol")))


@job
def daily_market_report(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The day's movers, market-cap tiers, price summary and volatility, one row
    per symbol filed that day."""
    return daily_report(tables.ticks(spark, root), day or params.report_day(spark))


def _metrics(section: str, one_row: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate into (section, metric, value) rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return one_row.selectExpr(f"'{section}' AS section",
                              f"stack({len(names)}, {pairs}) AS (metric, value)")


def health_report(spark: SparkSession, root: str) -> DataFrame:
    runs = R.run_metrics(tables.ingest_runs(spark, root))
    newest_rate = R.recent_runs(tables.ingest_runs(spark, root), 1).select(
        F.col("pipeline_success_rate").alias("latest_success_rate"))
    run_part = runs.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("pipeline_success_rate").alias("mean_success_rate"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
        F.count_if(F.col("s3_upload_status") != "success").alias("failed_uploads"))
    consumer = Msg.stats_with_rate(Msg.consumer_stats(Msg.decode(tables.topic_messages(spark, root))))
    progress = tables.topic_messages(spark, root).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("n"))
    topic_part = progress.agg(F.count(F.lit(1)).alias("topic_partitions"),
                              F.sum("n").alias("messages"),
                              F.sum("next_offset").alias("next_offsets_total"))
    storage = S.storage_metrics(tables.lake_files(spark, root))
    paths = {name: tables.table_path(root, name) for name in tables.TABLE_NAMES}
    sizes = S.table_stats(spark, paths).select(
        F.lit("tables").alias("section"), F.concat(F.col("table_name"), F.lit(".rows")).alias("metric"),
        F.col("row_count").cast("double").alias("value"))
    parts = [
        _metrics("runs", run_part, ["attempts", "mean_success_rate", "invalid_records",
                                    "failed_uploads"]),
        _metrics("runs", newest_rate, ["latest_success_rate"]),
        _metrics("consumer", consumer, ["messages_processed", "messages_failed",
                                        "messages_invalid", "success_rate"]),
        _metrics("topics", topic_part, ["topic_partitions", "messages", "next_offsets_total"]),
        _metrics("storage", storage, ["total_size_bytes", "total_size_mb", "total_objects",
                                      "raw_data_files", "processed_data_files"]),
        sizes,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def ingest_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Operational health of ingest as (section, metric, value): run success,
    consumer counts, topic progress, storage use and table sizes."""
    return health_report(spark, root)


PANEL_SCHEMA = ("panel string, position int, symbol string, name string, current_price_usd double, "
                "price_change_percentage_24h double, market_cap_rank int, run_id bigint, "
                "pipeline_run_timestamp timestamp, kafka_messages_sent bigint, "
                "mongodb_records_processed bigint, s3_records_uploaded bigint, value double")


def dashboard_panels(ticks: DataFrame, snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """The six data panels of the monitoring dashboard in one table: top five
    movers, top ten by rank, total market cap, bitcoin dominance, current success
    rate and the ten newest runs."""
    latest = L.latest_ticks(ticks)
    cols = {c.split()[0]: c.split()[1] for c in PANEL_SCHEMA.split(", ")}

    def shape(df: DataFrame, panel: str) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            (F.lit(panel) if name == "panel" else F.col(name) if name in present
             else F.lit(None)).cast(kind).alias(name) for name, kind in cols.items()])

    movers = M.top_movers(latest, 5)
    by_rank = M.top_by_rank(latest, 10)
    market = L.latest_market(snapshots).withColumn("position", F.lit(1))
    recent = R.recent_runs(runs, 10)
    parts = [
        shape(movers, "top_movers"),
        shape(by_rank, "top_by_rank"),
        shape(market.withColumn("value", F.col("total_market_cap_usd")), "total_market_cap"),
        shape(market.withColumn("value", F.col("bitcoin_dominance_percentage")), "btc_dominance"),
        shape(recent.where(F.col("position") == 1)
              .withColumn("value", F.col("pipeline_success_rate")), "success_rate"),
        shape(recent.withColumn("value", F.col("pipeline_success_rate")), "recent_runs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Refresh period of the dashboard when it runs continuously.
DASHBOARD_INTERVAL = "30 seconds"


def _newest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snap = spark.read.parquet(path)
    newest = snap.agg(F.max("batch_id").alias("b"))
    return snap.join(newest, snap["batch_id"] == newest["b"], "left_semi").drop("batch_id")


def start_dashboard(spark: SparkSession, root: str, base: str,
                    trigger: str = DASHBOARD_INTERVAL):
    """Keep the panels fresh: every ``trigger`` a micro-batch of newly landed ticks
    updates the table of newest prices, from which all price panels are made; the
    tick history isn't read again. The panels are written as the newest snapshot
    under ``<base>/panels``. Returns the running query."""
    prices = NewestPrices(spark, base)

    def refresh(ticks: DataFrame, batch_id: int) -> None:
        prices.update(ticks)
        panels = dashboard_panels(prices.read(), tables.market_snapshots(spark, root),
                                  tables.ingest_runs(spark, root))
        runner.write_batch(panels, f"{base}/panels", batch_id)

    stream = landed_table(spark, root, "coin_ticks")
    return runner.for_each_batch(stream, refresh, f"{base}/checkpoint", trigger)


@job
def dashboard_refresh(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One refresh of the dashboard panels (the continuous form is
    ``start_dashboard``); returns the newest panel snapshot."""
    base = base or new_run_dir(spark, "dashboard")
    q = start_dashboard(spark, root, base, trigger=None)
    runner.run_until_done(q)
    return _newest_snapshot(spark, f"{base}/panels")
