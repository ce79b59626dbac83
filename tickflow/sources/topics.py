"""Publishing rows as JSON messages to a topic.

A sink is either Kafka (``KafkaTopic``; needs the connector on the classpath) or a
file-backed topic (``FileTopic``): a Parquet folder with the Kafka sink's columns
(``key, value, topic, partition``) plus the publish time, appended once per
publish. Values are JSON objects of all row columns with nulls kept and
timestamps as UTC ISO text; keys are UTF-8 text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant
from tickflow.session import observed

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Partitions of a file-backed topic. A broker picks partitions itself.
FILE_TOPIC_PARTITIONS = 3


@dataclass
class PublishReport:
    sent: int
    failed: int


def to_messages(rows: DataFrame, key: Column, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as messages: text key, JSON object value and topic, besides the columns ``keep``."""
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), JSON_OPTIONS)
    return rows.select(
        *keep, key.cast("string").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"))


def symbol_key(symbol: Column) -> Column:
    """Message key of a tick: its symbol, null when the symbol is null or ''."""
    return F.when(F.coalesce(symbol, F.lit("")) != "", symbol)


# Size above which a broker refuses a message, unless it is set otherwise.
MAX_MESSAGE_BYTES = 1 << 20


class FileTopic:
    """A topic log kept as Parquet files (the broker's stand-in).

    Like a broker it refuses messages without value and those over ``max_bytes``, and as a
    ``compacted`` topic also those without key. Refused messages don't stop the others; they are
    kept with the reason in the column ``error`` at ``refused``.
    """

    def __init__(self, path: str, compacted: bool = False, max_bytes: int = MAX_MESSAGE_BYTES):
        self.path = path.rstrip("/")
        self.refused = f"{self.path}-refused"
        self.compacted = compacted
        self.max_bytes = max_bytes

    def refusal(self) -> Column:
        """Why the topic refuses a message; null when it accepts it."""
        size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.octet_length("value")
        return (F.when(F.col("value").isNull(), "no_value").when(size > self.max_bytes, "too_large")
                .when(F.lit(self.compacted) & F.col("key").isNull(), "no_key"))

    def publish(self, messages: DataFrame, at: dt.datetime | None = None) -> PublishReport:
        """Append the accepted messages. Further columns of ``messages`` are kept with refused ones only."""
        checked = messages.withColumn("error", self.refusal())
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        # Messages with one key share a partition; those without are spread.
        stamped = checked.observe(obs, F.count(F.lit(1)).alias("n"), F.count("error").alias("failed")).where(
            "error is null").select(
            F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic",
            F.pmod(F.hash(F.coalesce("key", "value")), F.lit(FILE_TOPIC_PARTITIONS)).cast("int").alias("partition"),
            (utc_instant(at) if at is not None else F.current_timestamp()).alias("timestamp"))
        stamped.write.mode("append").parquet(self.path)
        m = observed(obs, n=0, failed=0)
        if m["failed"]:
            checked.where("error is not null").write.mode("append").parquet(self.refused)
        return PublishReport(sent=int(m["n"]) - int(m["failed"]), failed=int(m["failed"]))


class KafkaTopic:
    """A Kafka cluster reached through Spark's Kafka sink."""

    def __init__(self, bootstrap_servers: str):
        self.bootstrap = bootstrap_servers

    def publish(self, messages: DataFrame, at: dt.datetime | None = None) -> PublishReport:
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        counted = messages.observe(obs, F.count(F.lit(1)).alias("n"))
        (counted.select("key", "value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap).save())
        return PublishReport(sent=int(observed(obs, n=0)["n"]), failed=0)
