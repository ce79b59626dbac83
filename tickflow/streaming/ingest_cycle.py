"""The scheduled ingest as a continuous stream over newly landed payloads.

Every micro-batch (every five minutes, or all available payloads at once) is one
ingest run: flatten, keep watched coins, publish, store once per key, append to
the lake, record the run, apply retention. The micro-batch id is the run id, so a
batch replayed after a restart is recognised and not ingested twice; the tick
store's view keeps the smallest payload id per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.watchlist import watchlist_ids
from tickflow.plans import params
from tickflow.plans.ingest import SCHEDULED_INGEST_SQL, IngestStores, ingest_run, stored_ticks
from tickflow.plans.job import job
from tickflow.plans.payloads import EmptyWatchlistSelection
from tickflow.session import new_run_dir
from tickflow.sources import tables
from tickflow.streaming import runner
from tickflow.streaming.sources import landed_table


@job
def ingest_cycle_stream(spark: SparkSession, root: str, base: str | None = None,
                        trigger: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the ingest continuously over landed payloads (``trigger`` e.g.
    ``runner.INGEST_INTERVAL``; by default everything available, then stop) and
    return the ticks stored so far."""
    base = base or new_run_dir(spark, "ingest_cycle")
    stores = IngestStores.under(spark, base)
    ids = watchlist_ids(tables.watchlists(spark, root), params.INGEST_WATCHLIST)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        try:
            ingest_run(spark, batch, ids, stores, run_id=batch_id)
        except EmptyWatchlistSelection:
            # The failed run is recorded in the run log; the stream goes on.
            pass

    stream = landed_table(spark, root, "raw_payloads", max_files=max_files)
    q = runner.for_each_batch(stream, handle, f"{base}/checkpoint", trigger)
    runner.settle(q, trigger)
    return stored_ticks(spark, stores).select(
        "payload_id", "id", "symbol", "data_source", "fetch_timestamp", "current_price_usd",
        "year", "month", "day", "hour")


# The stream's final store equals the batch ingest's rows over the whole table.
INGEST_CYCLE_STREAM_SQL = SCHEDULED_INGEST_SQL.replace(
    "current_price_usd, TRY_CAST(round(market_cap_usd) AS BIGINT) AS market_cap_usd,\n"
    "       price_change_percentage_24h,\n       CAST(year",
    "current_price_usd,\n       CAST(year")
