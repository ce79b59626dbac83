"""Risk figures and forecasts from the daily closes of each coin."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickflow.plans import params
from tickflow.plans.job import job
from tickflow.plans.price_series import daily_closes
from tickflow.sources import tables

#: Ticker of the coin that the others are compared with.
LEADING_COIN = "AURM"

#: Daily changes before a day that its forecast is made from.
CHANGES = 10
#: A larger change of a price's logarithm counts as this, so that a single bad price does not decide the weights.
LARGEST_CHANGE = 0.5
#: Keeps the weights small while there are few closes to learn from.
RIDGE = 0.01
#: Products of changes are added up as whole numbers of one in so many.
UNITS = 1e12


def risk_figures(closes: DataFrame, leading: str = LEADING_COIN) -> DataFrame:
    """Return, volatility, deepest fall and beta of each coin of ``closes`` (``symbol``, ``day``, ``close_usd``).

    Beta compares the returns between successive days on which both the coin and the leading one have a close.
    """
    def change(price: str, order) -> Column:
        return F.col(price) / F.lag(price).over(order) - 1
    leader = closes.where(F.col("symbol") == leading).select("day", F.col("close_usd").alias("leading_usd"))
    days = Window.partitionBy("symbol").orderBy("day")
    shared = Window.partitionBy("symbol", F.col("leading_usd").isNull()).orderBy("day")
    figures = closes.join(leader, "day", "left").withColumns({
        "change": change("close_usd", days), "fall": 1 - F.col("close_usd") / F.max("close_usd").over(days),
        "leading_change": change("leading_usd", shared),
        "shared_change": F.when(F.col("leading_usd").isNotNull(), change("close_usd", shared))})
    return figures.groupBy("symbol").agg(
        F.count("*").alias("close_days"),
        ((F.max_by("close_usd", "day") / F.min_by("close_usd", "day") - 1) * 100).alias("return_percent"),
        (F.stddev_samp("change") * 100).alias("volatility_percent"),
        (F.max("fall") * 100).alias("max_drawdown_percent"),
        (F.covar_samp("shared_change", "leading_change") / F.nullif(F.var_samp("leading_change"), F.lit(0.0))).alias("beta"))


@job
def coin_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """How risky each coin is, and how strongly it follows the leading coin."""
    return risk_figures(daily_closes(tables.ticks(spark, root)))


COIN_RISK_REPORT_SQL = """
WITH c AS (
  SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol, CAST(timezone('UTC', fetch_timestamp) AS DATE) AS day,
         current_price_usd AS close
  FROM coin_ticks WHERE current_price_usd > 0 AND trim(symbol, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' ')), day
                             ORDER BY fetch_timestamp DESC, data_source, current_price_usd DESC) = 1),
d AS (
  SELECT symbol, day, close, close / lag(close) OVER w - 1 AS change, 1 - close / max(close) OVER w AS fall
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY day)),
b AS (
  SELECT c.symbol, c.close / lag(c.close) OVER w - 1 AS own, a.close / lag(a.close) OVER w - 1 AS market
  FROM c JOIN c AS a ON a.symbol = 'AURM' AND a.day = c.day WINDOW w AS (PARTITION BY c.symbol ORDER BY c.day)),
f AS (
  SELECT symbol, CASE WHEN count(own) > 1 AND var_samp(market) > 0 THEN covar_samp(own, market) / var_samp(market) END AS beta
  FROM b GROUP BY symbol)
SELECT symbol, count(*) AS close_days, (arg_max(close, day) / arg_min(close, day) - 1) * 100 AS return_percent,
       stddev_samp(change) * 100 AS volatility_percent, max(fall) * 100 AS max_drawdown_percent, any_value(beta) AS beta
FROM d LEFT JOIN f USING (symbol) GROUP BY symbol
"""


def _limited(change: Column) -> Column:
    return F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), F.coalesce(change, F.lit(0.0))))


@F.pandas_udf(ArrayType(DoubleType()))
def _weights(products: pd.Series) -> pd.Series:
    """Least-squares weights of the past changes, from the sums of their products."""
    def solved(sums: np.ndarray) -> np.ndarray:
        table = np.zeros((CHANGES, CHANGES + 1))
        table[np.triu_indices(CHANGES, m=CHANGES + 1)] = sums
        past = table[:, :CHANGES]
        past = past + np.triu(past, 1).T + RIDGE * np.eye(CHANGES)
        return np.linalg.solve(past, table[:, CHANGES])
    return products.map(solved)


def forecasts(closes: DataFrame, days: list[dt.date]) -> DataFrame:
    """Expected close of every coin on each of ``days``, next to its last close before and its real one.

    The next change of a price's logarithm is a weighted sum of the last ``CHANGES`` ones. The weights of a day
    are fitted by least squares to the closes of all coins before it, so nothing later has a part in its forecast.
    Their sums are whole numbers, exact in any order, so repeated runs give equal forecasts. Where nothing can be
    learned yet, the last close is the forecast.
    """
    order = Window.partitionBy("symbol").orderBy("day")
    changes = closes.withColumn("change", _limited(F.ln("close_usd") - F.ln(F.lag("close_usd").over(order))))
    known = changes.select(
        "symbol", "day", "close_usd",
        F.array(*[F.coalesce(F.lag("change", n).over(order), F.lit(0.0)) for n in range(CHANGES)]).alias("past"),
        F.struct(*[F.lead(name).over(order).alias(name) for name in ("day", "close_usd", "change")]).alias("next"))
    every = F.array(*map(F.lit, days))

    values = [*(F.col("past")[n] for n in range(CHANGES)), F.col("next.change")]
    products = [F.sum(F.round(values[i] * values[j] * UNITS).cast("bigint")) / UNITS
                for i in range(CHANGES) for j in range(i, CHANGES + 1)]
    weights = (known.withColumn("target", F.explode(F.filter(every, lambda day: day > F.col("next.day"))))
               .groupBy("target").agg(F.array(*products).alias("products"))
               .select("target", _weights("products").alias("weights")))

    due = F.filter(every, lambda day: (day > F.col("day")) & (F.col("next.day").isNull() | (day <= F.col("next.day"))))
    # One row of weights for each forecast day.
    rows = known.withColumn("target", F.explode(due)).join(F.broadcast(weights), "target", "left")
    change = F.aggregate(F.zip_with("past", "weights", lambda x, weight: x * weight), F.lit(0.0), lambda total, x: total + x)
    return rows.select(
        "symbol", F.col("target").alias("day"), F.col("close_usd").alias("last_close_usd"),
        F.when(F.col("next.day") == F.col("target"), F.col("next.close_usd")).alias("close_usd"),
        (F.col("close_usd") * F.exp(_limited(change))).alias("forecast_usd"))


@job
def price_forecast(spark: SparkSession, root: str, tested_days: int = 7) -> DataFrame:
    """Forecasts of the next daily close, and of the last ``tested_days`` ones to compare with what came."""
    today = params.report_day(spark)
    days = [today + dt.timedelta(days=n) for n in range(1 - tested_days, 2)]
    return forecasts(daily_closes(tables.ticks(spark, root)), days)
