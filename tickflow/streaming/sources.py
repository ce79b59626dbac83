"""Streaming sources: message topics (Kafka or file-backed) and landed tables.

A file-backed topic is a folder of Parquet files with the Kafka source's
columns (``key, value, topic, partition, offset, timestamp, timestampType``); it
stands in for the broker wherever the Kafka connector is not deployed. Landed
tables (payloads) are read as file streams of their Parquet files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timeparse import utc_instant
from tickflow.sources import files
from tickflow.sources.tables import schema_of
from tickflow.streaming import runner

# Records per trigger asked of the consumer (the source's poll size).
MAX_RECORDS_PER_TRIGGER = 500


def _file_stream(spark: SparkSession, root: str, name: str, max_files: int | None):
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_folder(spark, path):
        return reader, path
    # A single landed file: stream the folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet"), root


def kafka_topics(spark: SparkSession, bootstrap: str, topics: list[str],
                 starting: str = "earliest",
                 max_records: int = MAX_RECORDS_PER_TRIGGER) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", max_records)
            .load())


def file_topics(spark: SparkSession, root: str, topics: list[str] | None = None,
                starting: str = "earliest", name: str = "topic_messages",
                max_files: int | None = None, started: str | None = None) -> DataFrame:
    """Subscribe to topics of a file-backed topic log under ``root``.

    ``starting='latest'`` delivers only files that land after the subscription
    starts, as a broker subscription from the latest offsets would. ``started`` is a
    path that keeps the time of the first start, so that a restarted job also gets what
    landed while it was stopped.
    """
    reader, path = _file_stream(spark, root, name, max_files)
    stream = reader.parquet(path)
    if starting == "latest":
        since = _first_start(spark, started)
        stream = stream.where(F.col("_metadata.file_modification_time") > utc_instant(since))
    if topics:
        stream = stream.where(F.col("topic").isin(topics))
    return stream


def share_of(messages: DataFrame, member: int, members: int) -> DataFrame:
    """The messages that one of several consumers gets: runs of neighbouring offsets, dealt by hash."""
    run = F.floor(F.col("offset") / MAX_RECORDS_PER_TRIGGER)
    return messages.where(F.pmod(F.xxhash64("topic", "partition", run), F.lit(members)) == member)


def in_small_batches(stream: DataFrame, base: str, trigger: str | None = None,
                     max_records: int = MAX_RECORDS_PER_TRIGGER) -> DataFrame:
    """``stream`` delivered in micro-batches of at most ``max_records`` records.

    File streams are limited by files alone, however many records a file holds. A first
    query therefore cuts what has landed into segments of at most ``max_records`` records
    below ``base``, each record once, and the returned stream takes one segment at a time.
    Segments stay, so that a reader restarted on its checkpoint resumes within a landed file.
    """
    segments = f"{base}/segments"
    cutting = runner.to_files(stream, segments, f"{base}/segments-checkpoint", trigger, max_records=max_records)
    runner.settle(cutting, trigger)
    return (stream.sparkSession.readStream.schema(stream.schema)
            .option("maxFilesPerTrigger", 1).parquet(segments))


def _first_start(spark: SparkSession, path: str | None) -> dt.datetime:
    """The time kept at ``path``, or now, which is then kept there."""
    now = dt.datetime.now(dt.timezone.utc)
    if path is None:
        return now
    if not files.exists(spark, path):
        spark.createDataFrame([(now.isoformat(),)], "started string").coalesce(1).write.parquet(path)
    return dt.datetime.fromisoformat(spark.read.parquet(path).first().started)


def landed_table(spark: SparkSession, root: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A landed table (e.g. ``raw_payloads``) read as a stream of its files."""
    reader, path = _file_stream(spark, root, name, max_files)
    return reader.parquet(path)
