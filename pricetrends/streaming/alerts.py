"""Alerts for corrections that move a known close, kept right while the feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricetrends.operators.upsert import update_rank
from pricetrends.schemas import PRICE_UPDATES
from pricetrends.session import replace_table
from pricetrends.streaming.reports import read_stream, run_to_end
from pricetrends.streaming.state import BatchLog

KEYS = ["ticker", "date", "received_at"]


def correction_alerts(prices: DataFrame, closes: DataFrame, min_move: float = 2.0) -> DataFrame:
    """Updates in ``closes`` whose close differs by more than ``min_move`` percent from the one known before them.

    That is the close of the update received before, or for the first one the
    day's highest delivered close.  Each key is one row of ``closes``.
    """
    days = closes.select("ticker", "date").distinct()
    delivered = prices.join(days, ["ticker", "date"], "left_semi").groupBy("ticker", "date").agg(F.max("close").alias("delivered"))
    order = Window.partitionBy("ticker", "date").orderBy("received_at")
    known = closes.join(delivered, ["ticker", "date"], "left").select(
        *KEYS, F.when(F.row_number().over(order) == 1, F.col("delivered")).otherwise(F.lag("close").over(order)).alias("previous_close"), "close")
    move = F.round(F.try_divide(100 * (F.col("close") - F.col("previous_close")), F.col("previous_close")), 6)
    return known.withColumn("move_pct", move).where(F.abs("move_pct") > min_move)


def stream_correction_alerts(spark: SparkSession, prices: DataFrame, updates_source: str, root: str, min_move: float = 2.0,
                             max_files_per_trigger: int | None = None, table: str = "correction_alerts") -> DataFrame:
    """Read the correction feed as a stream and keep ``table`` at the alerts that all updates so far give.

    The stream keeps one close per ticker, day and time of receipt.  A late
    update takes its place among them, so alerts do not depend on the order of
    arrival, and a restart goes on where the last run stopped.
    """
    updates = read_stream(spark, updates_source, PRICE_UPDATES, max_files_per_trigger)
    sent = updates.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("received_at").isNotNull())
    closes = sent.groupBy(*KEYS).agg(F.max(update_rank())["close"].alias("close"))
    log = BatchLog(spark, f"{root}/closes", KEYS)
    run_to_end(closes, root, log.append)
    log.snapshot()
    state = log.current()
    if state is None:
        state = spark.createDataFrame([], closes.schema)
    return replace_table(correction_alerts(prices, state, min_move), table)


CORRECTION_ALERTS_SQL = """
WITH u AS (SELECT ticker, date, received_at, max(close) AS close FROM price_updates
           WHERE ticker IS NOT NULL AND date IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL),
b AS (SELECT *, row_number() OVER w AS n, lag(close) OVER w AS earlier FROM u WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at)),
k AS (SELECT b.*, CASE WHEN n = 1 THEN (SELECT max(close) FROM prices p WHERE p.ticker = b.ticker AND p.date = b.date) ELSE earlier END AS previous FROM b)
SELECT ticker, date, received_at, previous, close, round(100 * (close - previous) / nullif(previous, 0), 6) AS move FROM k WHERE abs(move) > 2
"""
