"""Joins of price facts to the company listing.

The listing is a small dimension, but it may repeat a ticker (exact repeats,
or the same ticker listed again under another sector).  Facts are always
joined to *distinct* ``(ticker, attribute)`` pairs, so exact repeats count
once while a ticker listed in two sectors counts in both.

No broadcast hint is forced: the planner broadcasts the listing when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks it at run time) and falls back to a shuffle join, with
skew splitting, when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def distinct_pairs(companies: DataFrame, attribute: str) -> DataFrame:
    """Distinct ``(ticker, attribute)`` pairs with both values present."""
    return (companies.select("ticker", attribute)
            .where(F.col("ticker").isNotNull() & F.col(attribute).isNotNull())
            .distinct())


def attach(facts: DataFrame, companies: DataFrame, attribute: str) -> DataFrame:
    """Inner-join facts to the listing attribute; unlisted tickers drop out."""
    return facts.join(distinct_pairs(companies, attribute), "ticker", "inner")


def price_company_lookup(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Each valid daily row with its company name, flagging unlisted tickers.

    A ticker listed under two names gives two rows; an unlisted ticker keeps
    its row with ``name`` NULL and ``matched`` false instead of failing.
    """
    rows = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()
                        & F.col("close").isNotNull()).select("ticker", "date", "close")
    names = distinct_pairs(companies, "name")
    joined = rows.join(names, "ticker", "left")
    return joined.select("ticker", "date", "close", "name", F.col("name").isNotNull().alias("matched"))


def unknown_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers with valid prices but no listing row, with their row count and date span."""
    rows = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
    per_ticker = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    listed = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def companies_without_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Listed ``(ticker, name, sector)`` whose ticker has no valid price row."""
    priced = (prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
              .select("ticker").distinct())
    listed = companies.select("ticker", "name", "sector").distinct()
    return listed.join(priced, "ticker", "left_anti")


def sector_ticker_lists(companies: DataFrame) -> DataFrame:
    """Each sector's tickers, one element per listing row (repeats kept), sorted."""
    return (companies.where(F.col("sector").isNotNull())
            .groupBy("sector")
            .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"),
                 F.count_distinct("ticker").alias("n_tickers")))


def ticker_year_sectors(changes: DataFrame, companies: DataFrame) -> DataFrame:
    """Each ticker-year change once for every sector that lists the ticker."""
    return attach(changes, companies, "sector").select("ticker", "year", "sector", "pct_change")


def listing_conflicts(companies: DataFrame) -> DataFrame:
    """Tickers listed with more than one distinct (name, sector, industry)."""
    variants = companies.select("ticker", "name", "sector", "industry").distinct()
    return (variants.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_set("sector")).alias("sectors"))
            .where(F.col("n_variants") > 1))


def multi_ticker_companies(companies: DataFrame) -> DataFrame:
    """Names that cover several distinct tickers."""
    pairs = companies.select("name", "ticker").where(F.col("ticker").isNotNull()).distinct()
    return (pairs.groupBy("name")
            .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"),
                 F.count(F.lit(1)).alias("n_tickers"))
            .where(F.col("n_tickers") > 1))


_VALID = "ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL"

PRICE_COMPANY_LOOKUP_SQL = f"""
SELECT p.ticker, p.date, p.close, n.name, n.name IS NOT NULL AS matched
FROM (SELECT ticker, date, close FROM prices WHERE {_VALID}) p
LEFT JOIN (SELECT DISTINCT ticker, name FROM companies WHERE ticker IS NOT NULL AND name IS NOT NULL) n
  ON p.ticker = n.ticker
"""

UNKNOWN_TICKERS_SQL = f"""
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM prices WHERE {_VALID} AND ticker NOT IN (SELECT ticker FROM companies WHERE ticker IS NOT NULL)
GROUP BY ticker
"""

COMPANIES_WITHOUT_PRICES_SQL = f"""
SELECT DISTINCT ticker, name, sector FROM companies
WHERE ticker NOT IN (SELECT ticker FROM prices WHERE {_VALID})
"""

SECTOR_TICKER_LISTS_SQL = """
SELECT sector, list(ticker ORDER BY ticker) AS tickers, count(DISTINCT ticker) AS n_tickers
FROM companies WHERE sector IS NOT NULL GROUP BY sector
"""

LISTING_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT ticker, name, sector, industry FROM companies)
SELECT ticker, count(*) AS n_variants, list(DISTINCT sector ORDER BY sector) AS sectors
FROM v GROUP BY ticker HAVING count(*) > 1
"""

MULTI_TICKER_COMPANIES_SQL = """
WITH v AS (SELECT DISTINCT name, ticker FROM companies WHERE ticker IS NOT NULL)
SELECT name, list(ticker ORDER BY ticker) AS tickers, count(*) AS n_tickers
FROM v GROUP BY name HAVING count(*) > 1
"""

TICKER_YEAR_SECTORS_SQL = f"""
WITH v AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM prices WHERE {_VALID} AND date >= DATE '2008-01-01'),
c AS (SELECT ticker, year,
             100 * (last(close ORDER BY date, close) - first(close ORDER BY date, close))
                 / nullif(first(close ORDER BY date, close), 0) AS pct_change
      FROM v GROUP BY ticker, year),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL)
SELECT c.ticker, c.year, d.sector, c.pct_change FROM c JOIN d ON c.ticker = d.ticker
"""
