"""Running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Trigger of the scheduled ingest when it runs continuously.
INGEST_INTERVAL = "5 minutes"
COLUMNS_SUFFIX = "-columns"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``<path>/batch_id=<id>``, replacing only that
    folder, so a retried batch leaves exactly one copy. The columns are kept beside it, so
    that an output without any row can be read too."""
    df.limit(0).withColumn("batch_id", F.lit(batch_id)).write.mode("ignore").parquet(f"{path}{COLUMNS_SUFFIX}")
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start(stream_writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``trigger=None`` processes what is
    available and stops, a duration string runs continuously."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def run_until_done(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to finish, however long its backlog takes, and
    surface its failure. With ``timeout_s`` the query is stopped after that time."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def settle(query: StreamingQuery, trigger: str | None) -> None:
    """Wait until the input available now is processed: an available-now query
    runs to its end; a continuous one keeps running after this returns."""
    if trigger is None:
        run_until_done(query)
    else:
        query.processAllAvailable()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str, trigger: str | None = None, name: str | None = None):
    writer = stream.writeStream.foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, trigger)


def to_files(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
             name: str | None = None, max_records: int = 0) -> StreamingQuery:
    """Append a stream to Parquet files (the file sink commits each batch once) of at most
    ``max_records`` rows each (0: any number)."""
    writer = (stream.writeStream.format("parquet").option("path", path).outputMode("append")
              .option("maxRecordsPerFile", max_records))
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, trigger)
