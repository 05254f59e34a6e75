"""Per-ticker reports over a period (the whole-period summary and yearly changes).

All reports read only the valid daily rows (ticker, date and close present),
dated on or after ``since``.  The date bound is a literal comparison so it is
pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.changes import pct_change
from pricetrends.functions.prices import DEFAULT_SINCE, rows_since, valid_prices, with_year
from pricetrends.operators.summaries import endpoint_aggs, merge_summaries

def summary_order() -> list:
    """Best change first, NULL changes last, ties by ticker."""
    return [F.desc_nulls_last("pct_change"), F.asc("ticker")]


def _since(prices: DataFrame, since) -> DataFrame:
    return rows_since(valid_prices(prices), since)


def ticker_summary(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per ticker: % change first to last close, close range and mean volume; best first.

    First and last close are the closes of the rows with the smallest and the
    largest ``(date, close)``.  One aggregation with map-side partial
    aggregation, then a range-partitioned global sort of one row per ticker.
    """
    agg = _since(prices, since).groupBy("ticker").agg(
        *endpoint_aggs(),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("volume").alias("avg_volume"),
    )
    return agg.select(
        "ticker", pct_change("first_close", "last_close").alias("pct_change"),
        "min_close", "max_close", "avg_volume",
    ).orderBy(*summary_order())


TICKER_SUMMARY_SQL = """
SELECT ticker,
       100 * (last(close ORDER BY date, close) - first(close ORDER BY date, close))
           / nullif(first(close ORDER BY date, close), 0) AS pct_change,
       min(close) AS min_close,
       max(close) AS max_close,
       avg(volume) AS avg_volume
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND date >= DATE '2008-01-01'
GROUP BY ticker
ORDER BY pct_change DESC NULLS LAST, ticker
"""


def ticker_year_change(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Unrounded % change from the first to the last close inside each calendar year."""
    rows = with_year(_since(prices, since))
    agg = rows.groupBy("ticker", "year").agg(*endpoint_aggs())
    return agg.select("ticker", "year", pct_change("first_close", "last_close").alias("pct_change"))


TICKER_YEAR_CHANGE_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       100 * (last(close ORDER BY date, close) - first(close ORDER BY date, close))
           / nullif(first(close ORDER BY date, close), 0) AS pct_change
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND date >= DATE '2008-01-01'
GROUP BY ticker, year(date)
"""


def ticker_extremes(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per ticker: lowest and highest close, first and last trading day."""
    return _since(prices, since).groupBy("ticker").agg(
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


TICKER_EXTREMES_SQL = """
SELECT ticker, min(close) AS min_close, max(close) AS max_close,
       min(date) AS first_date, max(date) AS last_date
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND date >= DATE '2008-01-01'
GROUP BY ticker
"""


def ticker_totals(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per ticker: exact 64-bit volume total, close total and row counts."""
    return _since(prices, since).groupBy("ticker").agg(
        F.coalesce(F.sum("volume"), F.lit(0).cast("long")).alias("sum_volume"),
        F.sum("close").alias("sum_close"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("volume").alias("n_volume"),
    )


TICKER_TOTALS_SQL = """
SELECT ticker, CAST(coalesce(sum(volume), 0) AS BIGINT) AS sum_volume, sum(close) AS sum_close,
       count(*) AS n_rows, count(volume) AS n_volume
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND date >= DATE '2008-01-01'
GROUP BY ticker
"""


def _endpoint_pairs(prices: DataFrame, since, extra_aggs: list) -> DataFrame:
    rows = _since(prices, since).select("ticker", "date", "close", "volume")
    ends = rows.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                      *extra_aggs)
    carried = ends.columns
    days = ends.withColumn("date", F.explode(F.array_distinct(F.array("first_date", "last_date"))))
    closes = rows.drop("volume").join(days, ["ticker", "date"]).groupBy(*carried, "date", "close").agg(
        F.count(F.lit(1)).cast("int").alias("n"))
    on = lambda day: F.collect_list(F.when(F.col("date") == F.col(day), F.struct("close", "n")))
    pairs = (closes.groupBy(*carried).agg(on("first_date").alias("firsts"), on("last_date").alias("lasts"))
             .withColumn("first", F.explode("firsts")).withColumn("last", F.explode("lasts")).drop("firsts", "lasts"))
    # One row per copy on the first day, dealt out to all tasks before each meets the copies of the last day.
    copies = pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), "first.n"))).repartition("ticker", "first", "last", "copy")
    return (copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "last.n")))
            .select(*carried, F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close")))


def ticker_endpoint_pairs(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Every row on a ticker's first day paired with every row on its last day.

    Repeated endpoint days multiply (a rows x b rows).  One aggregate finds
    each ticker's first and last day (one row per ticker); one pass over the
    daily rows, joined by ticker and day, counts equal closes on those two
    days.  Pairs of different closes are formed first, and their copies are
    spread over all tasks, so no task holds all copies of a ticker.
    """
    pairs = _endpoint_pairs(prices, since, [])
    return pairs.select("ticker", "first_date", "first_close", "last_date", "last_close")


TICKER_ENDPOINT_PAIRS_SQL = """
WITH v AS (
  SELECT ticker, date, close FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
), e AS (SELECT ticker, min(date) AS fd, max(date) AS ld FROM v GROUP BY ticker)
SELECT e.ticker, a.date AS first_date, a.close AS first_close, b.date AS last_date, b.close AS last_close
FROM e JOIN v a ON a.ticker = e.ticker AND a.date = e.fd
       JOIN v b ON b.ticker = e.ticker AND b.date = e.ld
"""


def ticker_summary_multiplied(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """The whole-period summary under the join rule: one row per endpoint pairing.

    The close range and mean volume ride along in the same per-ticker
    aggregate that finds the endpoint days.
    """
    pairs = _endpoint_pairs(prices, since, [
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.avg("volume").alias("avg_volume")])
    return (pairs.select("ticker", pct_change("first_close", "last_close").alias("pct_change"),
                         "min_close", "max_close", "avg_volume")
            .orderBy(*summary_order()))


TICKER_SUMMARY_MULTIPLIED_SQL = """
WITH v AS (
  SELECT * FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
), e AS (SELECT ticker, min(date) AS fd, max(date) AS ld, min(close) AS min_close,
                max(close) AS max_close, avg(volume) AS avg_volume FROM v GROUP BY ticker)
SELECT e.ticker, 100 * (b.close - a.close) / nullif(a.close, 0) AS pct_change,
       e.min_close, e.max_close, e.avg_volume
FROM e JOIN v a ON a.ticker = e.ticker AND a.date = e.fd
       JOIN v b ON b.ticker = e.ticker AND b.date = e.ld
ORDER BY pct_change DESC NULLS LAST, e.ticker
"""


def yearly_top_movers(prices: DataFrame, since=DEFAULT_SINCE, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the largest within-year change in each year.

    Ranked over one row per ticker and year; the rank filter lets Spark keep
    only the top ``k`` per year in each partition before the shuffle.
    """
    changes = ticker_year_change(prices, since).where(F.col("pct_change").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("pct_change"), F.asc("ticker"))
    ranked = changes.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "ticker", "pct_change")


YEARLY_TOP_MOVERS_SQL = """
WITH c AS (""" + TICKER_YEAR_CHANGE_SQL + """),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY pct_change DESC, ticker) AS INTEGER) AS rank,
             ticker, pct_change FROM c WHERE pct_change IS NOT NULL)
SELECT year, rank, ticker, pct_change FROM r WHERE rank <= 10
"""


def ticker_summary_from_year_summaries(summaries: DataFrame, since_year: int = 2008) -> DataFrame:
    """The whole-period summary answered from stored ticker-year summaries.

    Merging the yearly rows per ticker gives the same endpoints, extremes and
    totals as the daily rows; no daily row is reread.
    """
    merged = merge_summaries(summaries.where(F.col("year") >= since_year), ("ticker",))
    return merged.select(
        "ticker", pct_change("first_close", "last_close").alias("pct_change"),
        "min_close", "max_close",
        F.try_divide(F.col("sum_volume").cast("double"), F.col("n_volume")).alias("avg_volume"),
    ).orderBy(*summary_order())


def ticker_year_drawdown(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Largest fall from a running peak close to a later close, per ticker and year.

    Each day counts once with its highest close (the last row of the day by
    ``(date, close)``).  Repeated rows are collapsed per ticker-day before the
    window, so each window partition holds at most one row per trading day
    of a year, however many copies a re-sent ticker has.  ``max_drawdown`` is
    ``(peak - trough) / peak``; 0 when the closes never fall.
    """
    days = with_year(_since(prices, since)).groupBy("ticker", "year", "date").agg(F.max("close").alias("close"))
    w = (Window.partitionBy("ticker", "year").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = days.withColumn("peak", F.max("close").over(w))
    marked = marked.withColumn("fall", F.try_divide(F.col("peak") - F.col("close"), F.col("peak")))
    worst = marked.groupBy("ticker", "year").agg(
        F.max_by(F.struct("fall", "peak", "close", "date"), F.struct(F.col("fall"), F.col("date"))).alias("w"))
    return worst.select("ticker", "year", F.col("w.fall").alias("max_drawdown"),
                        F.col("w.peak").alias("peak_close"), F.col("w.close").alias("trough_close"),
                        F.col("w.date").alias("trough_date"))


TICKER_YEAR_DRAWDOWN_SQL = """
WITH d AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, max(close) AS close FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
  GROUP BY ticker, year(date), date
), m AS (
  SELECT *, max(close) OVER (PARTITION BY ticker, year ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM d
), f AS (
  SELECT *, (peak - close) / nullif(peak, 0) AS fall,
         row_number() OVER (PARTITION BY ticker, year
                            ORDER BY (peak - close) / nullif(peak, 0) DESC NULLS LAST, date DESC) AS rn
  FROM m
)
SELECT ticker, year, fall AS max_drawdown, peak AS peak_close, close AS trough_close, date AS trough_date
FROM f WHERE rn = 1
"""


def ticker_volume_spikes(prices: DataFrame, since=DEFAULT_SINCE, factor: float = 3.0, window_days: int = 20) -> DataFrame:
    """Trading days whose volume exceeds ``factor`` times the ticker's mean over the previous ``window_days`` days.

    Each day counts once, with the volume of its last row by ``(date, close)``
    (repeated rows are collapsed per ticker-day before the window, so a
    window partition holds one row per trading day of a ticker).  Days with
    fewer than ``window_days`` earlier days with a volume are not judged.
    """
    rows = _since(prices, since).where(F.col("volume").isNotNull())
    days = rows.groupBy("ticker", "date").agg(F.max_by("volume", F.struct("close", "volume")).alias("volume"))
    trailing = Window.partitionBy("ticker").orderBy("date").rowsBetween(-window_days, -1)
    marked = days.select(
        "ticker", "date", "volume",
        F.avg("volume").over(trailing).alias("trailing_mean"),
        F.count("volume").over(trailing).alias("n_prior"),
    )
    spikes = marked.where((F.col("n_prior") == window_days) & (F.col("volume") > F.lit(factor) * F.col("trailing_mean")))
    return spikes.select("ticker", "date", "volume", "trailing_mean",
                         F.try_divide("volume", "trailing_mean").alias("ratio"))


TICKER_VOLUME_SPIKES_SQL = """
WITH v AS (
  SELECT ticker, date, arg_max(volume, (close, volume)) AS volume FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND date >= DATE '2008-01-01'
  GROUP BY ticker, date
), m AS (
  SELECT ticker, date, volume,
         avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         count(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS n_prior
  FROM v
)
SELECT ticker, date, volume, trailing_mean, volume / trailing_mean AS ratio
FROM m WHERE n_prior = 20 AND volume > 3.0 * trailing_mean
"""
