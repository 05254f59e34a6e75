"""Stored tables: price rows since a date and the mergeable ticker-year summary.

Later reports read the stored summary (one row per ticker and year) instead
of the daily rows: the whole-period ticker report and the sector trends can
both be answered from it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.functions.prices import DEFAULT_SINCE, rows_since
from pricetrends.operators.summaries import as_stored, merge_summaries, ticker_year_summary
from pricetrends.schemas import PRICE_COLUMNS, SUMMARY_COLUMNS
from pricetrends.session import made_from, new_version_dir, replace_table
from pricetrends.sources.inputs import fingerprint


def store_prices_since(prices: DataFrame, table: str = "prices_since", since=DEFAULT_SINCE) -> DataFrame:
    """Replace ``table`` with the dated rows on or after ``since`` (repeats and NULLs kept)."""
    rows = rows_since(prices, since).select("ticker", "open", "close", "volume", "date")
    replace_table(rows, table)
    return prices.sparkSession.table(table)


def write_prices_by_year(prices: DataFrame, base: str, buckets: int | None = None) -> str:
    """Store daily rows partitioned by calendar year, clustered by ticker and day inside each file.

    Year folders let date-bounded reports skip whole years; clustering by
    ticker keeps Parquet row-group statistics narrow, so ticker filters skip
    row groups.  With ``buckets``, each year's tickers are also dealt into so
    many folders (see :func:`ticker_bucket`), and a few tickers can be read
    alone.  Rows are then gathered by folder, and large folders written by
    several tasks; without buckets each task writes the years of its own
    input split.  Undated rows go to the ``year=__HIVE_DEFAULT_PARTITION__``
    folder.  The table is published as a new version folder under ``base``,
    whose path is returned.
    """
    path = new_version_dir(base)
    rows, folders = prices.select(*PRICE_COLUMNS).withColumn("year", F.year("date")), ["year"]
    if buckets:
        folders = ["year", "bucket"]
        rows = rows.withColumn("bucket", ticker_bucket(buckets)).hint("rebalance", *folders)
    (rows.sortWithinPartitions(*folders, "ticker", "date")
     .write.mode("errorifexists").partitionBy(*folders).parquet(path))
    return path


def ticker_bucket(buckets: int) -> Column:
    """The folder number of a ticker's rows."""
    return F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")


def store_ticker_year_summary(prices: DataFrame, table: str = "ticker_year_summary") -> DataFrame:
    """Replace ``table`` with the per-(ticker, year) summary of the valid daily rows.

    The table is partitioned by year, so reports that read a range of years
    from it open only those years' files.
    """
    found = replace_table(ticker_year_summary(prices), table, partition_by=["year"], source=fingerprint(prices))
    return found.select(*SUMMARY_COLUMNS)


def current_ticker_year_summary(prices: DataFrame, table: str = "ticker_year_summary") -> DataFrame:
    """The stored summary of ``prices``, made anew only if their files are others than last time.

    Otherwise no daily row is read.
    """
    files = fingerprint(prices)
    if files and made_from(prices.sparkSession, table) == files:
        return prices.sparkSession.table(table).select(*SUMMARY_COLUMNS)
    return store_ticker_year_summary(prices, table)


def merge_delivery_summaries(prices: DataFrame, extra_rows: DataFrame,
                             table: str = "ticker_year_summary_merged") -> DataFrame:
    """Summarise two deliveries separately, merge the summaries and store the result.

    Equal to summarising both row sets together, without a second pass over
    the daily rows of either.
    """
    first = ticker_year_summary(prices)
    second = ticker_year_summary(extra_rows.select(*PRICE_COLUMNS))
    merged = as_stored(merge_summaries(first.unionByName(second)))
    replace_table(merged, table)
    return prices.sparkSession.table(table)


STORE_PRICES_SINCE_SQL = """
SELECT ticker, open, close, volume, date FROM prices WHERE date >= DATE '2008-01-01'
"""


def _summary_sql(source: str) -> str:
    return f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       min(date) AS first_date, first(close ORDER BY date, close) AS first_close,
       max(date) AS last_date, last(close ORDER BY date, close) AS last_close,
       min(close) AS min_close, max(close) AS max_close, sum(close) AS sum_close,
       count(*) AS n_rows, CAST(coalesce(sum(volume), 0) AS BIGINT) AS sum_volume,
       count(volume) AS n_volume
FROM ({source}) AS r
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, year(date)
"""


TICKER_YEAR_SUMMARY_SQL = _summary_sql("SELECT * FROM prices")
MERGE_TICKER_YEAR_SUMMARIES_SQL = _summary_sql(
    "SELECT ticker, open, close, adj_close, low, high, volume, date FROM prices UNION ALL "
    "SELECT ticker, open, close, adj_close, low, high, volume, date FROM price_updates")
