"""Streaming alerts for records whose trading volume is far above the coin's last day.

A coin's last readings are kept as state for each topic partition, in offset order, so the
baseline of a record is the same however the stream is cut into batches and across restarts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickflow.functions import jsonvalue as J
from tickflow.operators import messages as Msg
from tickflow.plans.job import job
from tickflow.session import RECOMMENDED_CONF
from tickflow.streaming import runner
from tickflow.streaming.jobs import DECODED_CTE, StreamRun
from tickflow.streaming.sources import file_topics

# A day of five-minute readings.
BASELINE_READINGS = 288
SPIKE_FACTOR = 5
SPIKE_COLUMNS = "topic string, partition int, offset bigint, symbol string, total_volume_usd double, baseline_volume_usd double"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def spikes(last: list[float], volumes: list[float]) -> tuple[list[tuple[int, float]], list[float]]:
    """Places in ``volumes`` that exceed ``SPIKE_FACTOR`` times the mean of the readings before them,
    with that mean, and the readings to keep for the next volumes. ``last`` are the kept readings."""
    readings, found = last + volumes, []
    for place, volume in enumerate(volumes, len(last)):
        before = readings[max(0, place - BASELINE_READINGS):place]
        # An exactly rounded sum: a running one would depend on where the stream was cut.
        mean = math.fsum(before) / len(before) if before else 0.0
        if mean > 0 and volume > SPIKE_FACTOR * mean:
            found.append((place - len(last), mean))
    return found, readings[-BASELINE_READINGS:]


class SpikeFinder(StatefulProcessor):
    """Alerts of one coin in one topic partition."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_volumes", "volumes array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Of a micro-batch only offsets and volumes are held; they may come in any order.
        parts = [(r["offset"].to_numpy(), r["total_volume_usd"].to_numpy()) for r in rows]
        offsets, volumes = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(offsets, kind="stable")
        last = list(self.last.get()[0]) if self.last.exists() else []
        found, last = spikes(last, volumes[order].tolist())
        self.last.update((last,))
        places = order[[place for place, _ in found]] if found else np.zeros(0, int)
        topic, partition, symbol = key
        yield pd.DataFrame({"topic": topic, "partition": partition, "offset": offsets[places], "symbol": symbol,
                            "total_volume_usd": volumes[places], "baseline_volume_usd": [mean for _, mean in found]})

    def close(self) -> None:
        pass


def volume_records(decoded: DataFrame) -> DataFrame:
    """Raw-topic records with a non-empty text symbol and a numeric trading volume."""
    raw = decoded.where(F.col("valid") & (F.col("topic") == Msg.RAW_TOPIC) & (F.col("symbol") != ""))
    return raw.select("topic", "partition", "offset", "symbol",
                      J.get_double(F.col("_v"), "$.total_volume_usd").alias("total_volume_usd")).where("total_volume_usd is not null")


@job
def volume_spike_stream(spark: SparkSession, root: str, base: str | None = None, trigger: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Alerts for raw-topic records above five times the coin's average over its preceding day of readings.

    Keyed state with typed values needs the RocksDB state store, which the query is started with.
    """
    run = StreamRun(spark, "volume_spike_stream", base)
    records = volume_records(Msg.decode(source if source is not None else file_topics(spark, root)))
    found = records.groupBy("topic", "partition", "symbol").transformWithStateInPandas(
        SpikeFinder(), SPIKE_COLUMNS, "append", "none")
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        query = runner.to_files(found, run.out("alerts"), run.checkpoint, trigger)
    finally:
        spark.conf.set(STATE_STORE, store)
    runner.settle(query, trigger)
    return run.read("alerts")


VOLUME_SPIKE_STREAM_SQL = "WITH " + DECODED_CTE + f""",
v AS (
  SELECT topic, partition, "offset", json_extract_string(txt, '$.symbol') AS symbol,
         CAST(json_extract(txt, '$.total_volume_usd') AS DOUBLE) AS total_volume_usd
  FROM d WHERE valid AND topic = 'crypto-raw-data' AND json_type(txt, '$.symbol') = 'VARCHAR'
    AND json_type(txt, '$.total_volume_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
b AS (
  SELECT *, avg(total_volume_usd) OVER (PARTITION BY partition, symbol ORDER BY "offset"
                                        ROWS BETWEEN {BASELINE_READINGS} PRECEDING AND 1 PRECEDING) AS baseline_volume_usd
  FROM v WHERE symbol <> '')
SELECT topic, partition, "offset", symbol, total_volume_usd, baseline_volume_usd
FROM b WHERE baseline_volume_usd > 0 AND total_volume_usd > {SPIKE_FACTOR} * baseline_volume_usd
"""
