"""One fact sheet per listed ticker, from the consolidated prices and the newest listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.plans import sectors, tickers, trends
from pricetrends.plans.consolidated import CONSOLIDATED_PRICES_SQL, consolidated_prices_job
from pricetrends.session import replace_table
from pricetrends.sources.listing_text import SCAN_COMPANIES_CSV_SQL, SCAN_COMPANIES_SEMICOLON_SQL, scan_companies_csv, scan_companies_semicolon


def company_fact_sheets(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker, name and sector: its price record, years ahead of its sector, and companies with the same trend."""
    changes = tickers.ticker_year_change(prices).where(F.col("pct_change").isNotNull()).select("ticker", "year", "pct_change")
    years = changes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_years"))
    listed = companies.select("ticker", "name", "sector").distinct()
    average = sectors.sector_year_change(prices, companies).select("sector", "year", "avg_pct_change")
    ahead = (listed.select("ticker", "sector").distinct().join(changes, "ticker").join(average, ["sector", "year"])
             .groupBy("ticker", "sector").agg(F.count_if(F.col("pct_change") - F.col("avg_pct_change") > 0.000001).alias("n_years_ahead")))
    groups = trends.same_trend_groups(prices, companies).select(F.explode("names").alias("name"), (F.col("n_companies") - 1).alias("n_same_trend"))
    return (listed.join(tickers.ticker_summary(prices), "ticker", "left").join(years, "ticker", "left")
            .join(ahead, ["ticker", "sector"], "left").join(groups, "name", "left").select(
        "ticker", "name", "sector", "pct_change", "min_close", "max_close", "avg_volume",
        F.coalesce("n_years", F.lit(0)).alias("n_years"), F.coalesce("n_years_ahead", F.lit(0)).alias("n_years_ahead"), "n_same_trend"))


def company_fact_sheet_job(prices: DataFrame, price_lines: DataFrame, updates: DataFrame, listing_lines: DataFrame,
                           table: str = "company_fact_sheets") -> DataFrame:
    """Consolidate all price feeds, read both listing files and replace ``table`` with the fact sheets."""
    daily = consolidated_prices_job(prices, price_lines, updates)
    listing = scan_companies_csv(listing_lines).unionByName(scan_companies_semicolon(listing_lines))
    return replace_table(company_fact_sheets(daily, listing), table)


COMPANY_FACT_SHEETS_SQL = f"""
WITH feeds AS MATERIALIZED ({CONSOLIDATED_PRICES_SQL}),
listing AS MATERIALIZED (({SCAN_COMPANIES_CSV_SQL}) UNION ALL ({SCAN_COMPANIES_SEMICOLON_SQL}))
SELECT * FROM (
WITH prices AS (SELECT * FROM feeds), companies AS (SELECT * FROM listing),
s AS ({tickers.TICKER_SUMMARY_SQL}), c AS ({tickers.TICKER_YEAR_CHANGE_SQL}), a AS ({sectors.SECTOR_YEAR_CHANGE_SQL}),
g AS (SELECT unnest(names) AS name, len(names) - 1 AS n FROM ({trends.SAME_TREND_GROUPS_SQL}))
SELECT l.ticker, l.name, l.sector, s.pct_change, s.min_close, s.max_close, s.avg_volume,
       (SELECT count(*) FROM c WHERE c.ticker = l.ticker AND c.pct_change IS NOT NULL),
       (SELECT count(*) FROM c JOIN a ON a.year = c.year WHERE a.sector = l.sector AND c.ticker = l.ticker AND c.pct_change - a.avg_pct_change > 0.000001), g.n
FROM (SELECT DISTINCT ticker, name, sector FROM companies) l LEFT JOIN s ON s.ticker = l.ticker LEFT JOIN g ON g.name = l.name)
"""
