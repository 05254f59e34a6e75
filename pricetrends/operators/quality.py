"""Data-quality checks on the daily price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.schemas import PRICE_COLUMNS
from pricetrends.session import replace_table


def prices_distinct(prices: DataFrame) -> DataFrame:
    """One row per distinct price row (all columns, NULLs equal).

    Exact copies collapse in the map-side partial aggregate, so a re-sent
    feed does not move its copies through the shuffle.
    """
    return prices.select(*PRICE_COLUMNS).distinct()


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once, with the number of distinct versions.

    Distinct versions are counted in two steps (per full row, then per key),
    each with map-side partial aggregation, so a heavily repeated key never
    gathers its raw copies in one task.
    """
    keyed = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(*PRICE_COLUMNS)
    versions = keyed.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy("ticker", "date").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.where(F.col("n_rows") > 1).select(
        "ticker", "date", "n_rows", "n_versions", "min_close", "max_close")


def ignored_price_rows(prices: DataFrame) -> DataFrame:
    """Per ticker, rows that the analyses skip (NULL date or close) and rows with a zero close."""
    counts = prices.groupBy("ticker").agg(
        F.count_if(F.col("date").isNull()).alias("n_null_date"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
        F.count_if(F.col("close") == 0).alias("n_zero_close"),
    )
    return counts.where((F.col("n_null_date") + F.col("n_null_close") + F.col("n_zero_close")) > 0)


PRICES_DISTINCT_SQL = "SELECT DISTINCT ticker, open, close, adj_close, low, high, volume, date FROM prices"

DUPLICATE_PRICE_KEYS_SQL = """
WITH r AS (SELECT ticker, open, close, adj_close, low, high, volume, date FROM prices
           WHERE ticker IS NOT NULL AND date IS NOT NULL),
d AS (SELECT ticker, date, count(*) AS n_versions FROM (SELECT DISTINCT * FROM r) GROUP BY ticker, date),
a AS (SELECT ticker, date, count(*) AS n_rows, min(close) AS min_close, max(close) AS max_close
      FROM r GROUP BY ticker, date HAVING count(*) > 1)
SELECT a.ticker, a.date, a.n_rows, d.n_versions, a.min_close, a.max_close
FROM a JOIN d ON a.ticker = d.ticker AND a.date = d.date
"""

IGNORED_PRICE_ROWS_SQL = """
SELECT ticker, count(*) FILTER (WHERE date IS NULL) AS n_null_date,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       count(*) FILTER (WHERE close = 0) AS n_zero_close
FROM prices GROUP BY ticker
HAVING count(*) FILTER (WHERE date IS NULL OR close IS NULL OR close = 0) > 0
"""


def price_sanity_audit(prices: DataFrame, updates: DataFrame, table: str = "prices_for_review") -> DataFrame:
    """Price rows and corrections whose values contradict each other, with the rules they break, written to ``table``.

    A comparison with NULL breaks no rule; the row's other values are still checked.
    """
    rules = {
        "close_outside_range": (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
        "low_above_high": F.col("low") > F.col("high"),
        "negative_volume": F.col("volume") < 0,
        "open_outside_range": (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")),
        "price_not_positive": F.least("open", "close", "adj_close", "low", "high") <= 0,
    }
    problems = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    rows = prices.select(F.lit("prices").alias("source"), *PRICE_COLUMNS).unionByName(
        updates.select(F.lit("price_updates").alias("source"), *PRICE_COLUMNS))
    replace_table(rows.withColumn("problems", problems).where(F.size("problems") > 0), table)
    return prices.sparkSession.table(table)


PRICE_SANITY_AUDIT_SQL = """
WITH r AS (SELECT 'prices' AS source, * FROM prices
           UNION ALL SELECT 'price_updates', * EXCLUDE (received_at) FROM price_updates),
p AS (SELECT source, ticker, open, close, adj_close, low, high, volume, date, list_filter([
        CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
        CASE WHEN low > high THEN 'low_above_high' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
        CASE WHEN open <= 0 OR close <= 0 OR adj_close <= 0 OR low <= 0 OR high <= 0 THEN 'price_not_positive' END],
        lambda x: x IS NOT NULL) AS problems FROM r)
SELECT * FROM p WHERE len(problems) > 0
"""
