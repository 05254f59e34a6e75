"""Mergeable summaries of daily prices.

A summary row holds, for one group (normally ticker and year), the first and
last observation by ``(date, close)``, the close range, close and volume totals
and row counts.  Summaries of separate batches combine into the summary of all
rows together (:func:`merge_summaries`), so reports can be answered from the
stored summary instead of rereading daily rows.

The endpoints use ``min_by`` / ``max_by`` keyed by the struct ``(date, close)``,
which makes ties on a repeated day deterministic (lowest close first, highest
close last).  Spark plans this as a sort-based aggregate with a partial
aggregate before the exchange, so only one row per group and input split is
shuffled, however many copies a hot ticker has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.functions.prices import valid_prices, with_year
from pricetrends.schemas import TICKER_YEAR_SUMMARY


def _first(value: str, date: str = "date") -> Column:
    return F.min_by(value, F.struct(F.col(date), F.col(value)))


def _last(value: str, date: str = "date") -> Column:
    return F.max_by(value, F.struct(F.col(date), F.col(value)))


def endpoint_aggs() -> list[Column]:
    """first/last date and close of a group of daily rows, by ``(date, close)``."""
    return [
        F.min("date").alias("first_date"),
        _first("close").alias("first_close"),
        F.max("date").alias("last_date"),
        _last("close").alias("last_close"),
    ]


def volume_total(column: str) -> Column:
    """``sum_volume`` as a whole number of up to 38 digits; totals of a much-repeated ticker pass 64 bits."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("sum_volume")


def as_stored(summaries: DataFrame) -> DataFrame:
    """Summary columns in the declared order and types; raises if a volume total does not fit them."""
    return summaries.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKER_YEAR_SUMMARY.fields])


def summary_aggs() -> list[Column]:
    """All summary columns over daily rows; NULL volumes count only in ``n_rows``."""
    return endpoint_aggs() + [
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.sum("close").alias("sum_close"),
        F.count(F.lit(1)).alias("n_rows"),
        volume_total("volume"),
        F.count("volume").alias("n_volume"),
    ]


def summarize_prices(prices: DataFrame, keys=("ticker", "year")) -> DataFrame:
    """Summary per group of the valid daily rows (ticker, date and close present).

    ``year`` is derived from ``date`` when it is one of the keys.
    """
    rows = valid_prices(prices)
    if "year" in keys and "year" not in rows.columns:
        rows = with_year(rows)
    return rows.groupBy(*keys).agg(*summary_aggs())


def ticker_year_summary(prices: DataFrame) -> DataFrame:
    """The stored per-(ticker, year) summary, in the declared column order."""
    return as_stored(summarize_prices(prices, ("ticker", "year")))


def merge_aggs() -> list[Column]:
    """Aggregates that combine summary rows of the same group."""
    return [
        F.min("first_date").alias("first_date"),
        F.min_by("first_close", F.struct("first_date", "first_close")).alias("first_close"),
        F.max("last_date").alias("last_date"),
        F.max_by("last_close", F.struct("last_date", "last_close")).alias("last_close"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        F.sum("sum_close").alias("sum_close"),
        F.sum("n_rows").alias("n_rows"),
        volume_total("sum_volume"),
        F.sum("n_volume").alias("n_volume"),
    ]


def merge_summaries(summaries: DataFrame, keys=("ticker", "year")) -> DataFrame:
    """Combine summary rows (of any number of batches) group by group.

    The result equals summarising all underlying rows at once: endpoints are
    the smallest and largest ``(date, close)`` across batches, extremes,
    totals and counts combine.  Any split of the rows gives the same merge.
    """
    return summaries.groupBy(*keys).agg(*merge_aggs())


def ticker_year_endpoints(prices: DataFrame) -> DataFrame:
    """Per ticker and year, the first and last trading day with their closes."""
    rows = with_year(valid_prices(prices))
    return rows.groupBy("ticker", "year").agg(*endpoint_aggs())


def ticker_year_close_series(prices: DataFrame) -> DataFrame:
    """Each ticker's closes within a year as one list of ``(date, close)``, sorted.

    Repeated rows are first counted per ``(ticker, date, close)`` so the list
    is collected from distinct values (bounded by the days of a year times the
    versions of a day) and expanded back to one element per row afterwards.
    """
    rows = with_year(valid_prices(prices))
    distinct_values = rows.groupBy("ticker", "year", "date", "close").agg(F.count(F.lit(1)).alias("n"))
    collected = distinct_values.groupBy("ticker", "year").agg(
        F.sort_array(F.collect_list(F.struct("date", "close", "n"))).alias("values")
    )
    closes = F.flatten(F.transform(
        "values", lambda v: F.array_repeat(F.struct(v["date"].alias("date"), v["close"].alias("close")), v["n"].cast("int"))
    ))
    return collected.select("ticker", "year", closes.alias("closes"))


TICKER_YEAR_ENDPOINTS_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       min(date) AS first_date, first(close ORDER BY date, close) AS first_close,
       max(date) AS last_date, last(close ORDER BY date, close) AS last_close
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, year(date)
"""

TICKER_YEAR_CLOSE_SERIES_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       list({'date': date, 'close': close} ORDER BY date, close) AS closes
FROM prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, year(date)
"""
