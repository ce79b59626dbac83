"""tickflow: market-price time series on Spark.

Flattens landed price-API responses into typed ticks, validates, deduplicates and
enriches them, keeps them in an hour-partitioned Parquet lake and answers the
analytics questions asked of that data (latest prices, movers, volatility,
market-cap distribution, hourly and daily summaries, ingest health).

Layout:

* ``functions``  -- column expressions (categories, JSON access, time parsing).
* ``operators``  -- ``DataFrame -> DataFrame`` transformations shared by batch
  and Structured Streaming.
* ``sources``    -- table readers and writers (lake, tick store, logs, exports).
* ``streaming``  -- streaming jobs over the message topics and payload landing.
* ``plans``      -- runnable jobs: each reads the stored tables under a root
  folder and returns the answer as a DataFrame.
"""

__version__ = "0.1.0"
