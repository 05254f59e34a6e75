"""Row predicates and date helpers over price rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.schemas import PRICE_COLUMNS

# Default start of the whole-period and sector reports, and the default years
# compared by the same-trend report.
DEFAULT_SINCE = "2008-01-01"
DEFAULT_YEARS = (2016, 2017, 2018)


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def is_valid_price() -> Column:
    """A row every analysis can use: ticker, date and close are present."""
    return F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull()


def valid_prices(prices: DataFrame) -> DataFrame:
    return prices.where(is_valid_price())


def on_or_after(day) -> Column:
    """Inclusive lower bound on ``date``; a plain literal comparison reaches the Parquet scan."""
    return F.col("date") >= F.lit(as_date(day))


def after(day) -> Column:
    """Strict lower bound on ``date``."""
    return F.col("date") > F.lit(as_date(day))


def year_ranges(years) -> list[tuple[int, int]]:
    """Consecutive years merged into ``(first, last)`` ranges: 2008, 2016, 2017 -> (2008, 2008), (2016, 2017)."""
    ranges: list[tuple[int, int]] = []
    for y in sorted({int(y) for y in years}):
        if ranges and y == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], y)
        else:
            ranges.append((y, y))
    return ranges


def in_years(years) -> Column:
    """Rows dated inside the given calendar years, 1 January and 31 December included.

    Expressed as date ranges so the bounds are pushed to the scan.
    """
    parts = [F.col("date").between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))
             for first, last in year_ranges(years)]
    cond = parts[0]
    for part in parts[1:]:
        cond = cond | part
    return cond


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def rows_since(df: DataFrame, since) -> DataFrame:
    """Rows dated on or after ``since``.

    When the table carries a ``year`` column (a price table stored
    partitioned by year), the matching year bound is added too, so whole
    year folders are pruned before any file is opened.
    """
    out = df.where(on_or_after(since))
    if "year" in df.columns:
        out = out.where(F.col("year") >= as_date(since).year)
    return out


def rows_in_years(df: DataFrame, years) -> DataFrame:
    """Rows dated inside ``years``; prunes year folders of a partitioned table as well."""
    out = df.where(in_years(years))
    if "year" in df.columns:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    return out


def prices_after(prices: DataFrame, day="2016-01-01") -> DataFrame:
    """Daily rows strictly after ``day``; rows on that day and undated rows are left out."""
    out = prices.where(after(day))
    if "year" in prices.columns:
        out = out.where(F.col("year") >= as_date(day).year)
    return out.select(*PRICE_COLUMNS)


PRICES_AFTER_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date FROM prices WHERE date > DATE '2016-01-01'
"""
