"""Daily stock-price analytics on Spark.

The package turns a table of daily prices and a table of company listings
into three families of reports:

* per-ticker change, close range and mean volume over a period
  (:mod:`pricetrends.plans.tickers`);
* yearly volume, close and mean ticker change per sector or industry
  (:mod:`pricetrends.plans.sectors`);
* companies that followed the same whole-number yearly trend
  (:mod:`pricetrends.plans.trends`).

Every function takes and returns Spark DataFrames; nothing is collected to
the driver.  Raw delimited text, JSON lines and catalog tables are handled in
:mod:`pricetrends.sources`; streamed and incremental versions of the reports
live in :mod:`pricetrends.streaming`.  :mod:`pricetrends.queries` runs each
named report over a folder of tables, and ``python -m pricetrends`` does the
same from a shell.
"""

__all__ = ["schemas"]
