"""Market-wide reports: momentum, new highs and lows, risk, sector indexes and traded value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.prices import DEFAULT_SINCE, as_date, rows_since, valid_prices, with_year
from pricetrends.operators.dimensions import attach
from pricetrends.operators.ordering import with_group_position
from pricetrends.plans.tickers import TICKER_YEAR_CHANGE_SQL, ticker_year_change


def momentum_deciles(prices: DataFrame, since=DEFAULT_SINCE, groups: int = 10) -> DataFrame:
    """Do winners keep winning?  Tickers in groups by last year's change, with each group's mean change this year.

    Group 1 holds the strongest; sizes differ by at most one, larger groups
    first.  Tickers without a change in both years are left out.
    """
    changes = ticker_year_change(prices, since).where(F.col("pct_change").isNotNull())
    before = changes.select("ticker", (F.col("year") + 1).alias("year"), F.col("pct_change").alias("previous"))
    ranked = with_group_position(changes.join(before, ["ticker", "year"]), ["year"], [F.desc("previous"), F.asc("ticker")])
    at, small, larger = F.col("position") - 1, F.floor(F.col("size") / groups), F.col("size") % groups
    in_larger = larger * (small + 1)
    decile = F.when(at < in_larger, F.floor(at / (small + 1))).otherwise(larger + F.floor(F.try_divide(at - in_larger, small)))
    return ranked.groupBy("year", (decile + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("previous").alias("avg_previous_change"), F.avg("pct_change").alias("avg_pct_change"))


MOMENTUM_DECILES_SQL = f"""
WITH c AS ({TICKER_YEAR_CHANGE_SQL}),
b AS (SELECT c.year, c.ticker, p.pct_change AS previous, c.pct_change FROM c JOIN c p ON p.ticker = c.ticker AND p.year = c.year - 1
      WHERE c.pct_change IS NOT NULL AND p.pct_change IS NOT NULL),
n AS (SELECT *, CAST(ntile(10) OVER (PARTITION BY year ORDER BY previous DESC, ticker) AS INTEGER) AS decile FROM b)
SELECT year, decile, count(*), avg(previous), avg(pct_change) FROM n GROUP BY year, decile
"""


def market_new_highs_lows(prices: DataFrame, since=DEFAULT_SINCE, days: int = 364) -> DataFrame:
    """Per trading day, how many tickers closed above or below all their closes of the ``days`` days before.

    A day's highest close counts.  Tickers with a shorter history, or none in
    the window, are not counted; equal closes are neither high nor low.
    """
    rows = valid_prices(prices).where(F.col("close") > 0)
    closes = rows.groupBy("ticker", "date").agg(F.max("close").alias("close")).withColumn("day", F.unix_date("date"))
    history = Window.partitionBy("ticker").orderBy("day")
    window = history.rangeBetween(-days, -1)
    seen = closes.select(
        "date", "close", F.max("close").over(window).alias("highest"), F.min("close").over(window).alias("lowest"),
        (F.col("day") - F.min("day").over(history.rangeBetween(Window.unboundedPreceding, 0)) >= days).alias("old"))
    counted = F.col("old") & F.col("highest").isNotNull()
    return seen.where(F.col("date") >= F.lit(as_date(since))).groupBy("date").agg(
        F.count_if(counted).alias("n_tickers"),
        F.count_if(counted & (F.col("close") > F.col("highest"))).alias("n_new_highs"),
        F.count_if(counted & (F.col("close") < F.col("lowest"))).alias("n_new_lows"))


MARKET_NEW_HIGHS_LOWS_SQL = """
WITH d AS (SELECT ticker, date, max(close) AS close FROM prices
           WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 GROUP BY ticker, date),
f AS (SELECT ticker, min(date) AS first FROM d GROUP BY ticker),
w AS (SELECT a.ticker, a.date, max(b.close) AS highest, min(b.close) AS lowest
      FROM d a JOIN d b ON b.ticker = a.ticker AND b.date BETWEEN a.date - 364 AND a.date - 1 GROUP BY a.ticker, a.date)
SELECT d.date, count(*) FILTER (w.date IS NOT NULL AND d.date - f.first >= 364),
       count(*) FILTER (d.close > w.highest AND d.date - f.first >= 364),
       count(*) FILTER (d.close < w.lowest AND d.date - f.first >= 364)
FROM d JOIN f ON f.ticker = d.ticker LEFT JOIN w ON w.ticker = d.ticker AND w.date = d.date
WHERE d.date >= DATE '2008-01-01' GROUP BY d.date
"""


def monthly_changes(prices: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per ticker and month, the percent change from the last close of the month before, where there is one."""
    rows = rows_since(valid_prices(prices), since).where(F.col("close") > 0)
    ends = rows.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.max_by("close", F.struct("date", "close")).alias("close"))
    months = Window.partitionBy("ticker").orderBy("month")
    paired = ends.select("ticker", "month", "close", F.lag("close").over(months).alias("previous"), F.lag("month").over(months).alias("before"))
    return paired.where(F.col("before") == F.add_months("month", -1)).select(
        "ticker", "month", (100 * (F.col("close") - F.col("previous")) / F.col("previous")).alias("change"))


def ticker_risk_report(prices: DataFrame, since=DEFAULT_SINCE, min_months: int = 12) -> DataFrame:
    """Per ticker: volatility of monthly changes, beta against the mean of all tickers, and the worst month."""
    changes = monthly_changes(prices, since)
    market = changes.groupBy("month").agg(F.avg("change").alias("market"))
    found = changes.join(market, "month").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_months"), F.stddev_samp("change").alias("volatility"),
        F.try_divide(F.covar_samp("change", "market"), F.var_samp("market")).alias("beta"),
        F.min("change").alias("worst_change"), F.min_by("month", F.struct("change", "month")).alias("worst_month"))
    return found.where(F.col("n_months") >= min_months)


TICKER_RISK_REPORT_SQL = """
WITH e AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, (date, close)) AS close FROM prices
           WHERE ticker IS NOT NULL AND date >= DATE '2008-01-01' AND close > 0 GROUP BY ALL),
c AS (SELECT e.ticker, e.month, 100 * (e.close - p.close) / p.close AS change
      FROM e JOIN e p ON p.ticker = e.ticker AND p.month + INTERVAL 1 MONTH = e.month),
m AS (SELECT month, avg(change) AS market FROM c GROUP BY month)
SELECT ticker, count(*), stddev_samp(change),
       CASE WHEN var_samp(market) <> 0 THEN covar_samp(change, market) / var_samp(market) END,
       min(change), arg_min(month, (change, month))
FROM c JOIN m USING (month) GROUP BY ticker HAVING count(*) >= 12
"""


def sector_index_daily(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """A price index per sector: 100 on its first day, then moved by the mean daily return of its tickers.

    A ticker's return is taken from its last earlier trading day; each day
    counts once, with its highest close.
    """
    rows = rows_since(valid_prices(prices), since).where(F.col("close") > 0)
    closes = rows.groupBy("ticker", "date").agg(F.max("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    returns = closes.select("ticker", "date", (F.col("close") / before - 1).alias("return"))
    daily = attach(returns, companies, "sector").groupBy("sector", "date").agg(
        F.count("return").alias("n_returns"), F.coalesce(F.avg("return"), F.lit(0.0)).alias("mean"))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("sector", "date", "n_returns", (100 * F.product(1 + F.col("mean")).over(so_far)).alias("index_level"))


SECTOR_INDEX_DAILY_SQL = """
WITH d AS (SELECT ticker, date, max(close) AS close FROM prices
           WHERE ticker IS NOT NULL AND date >= DATE '2008-01-01' AND close > 0 GROUP BY ticker, date),
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change FROM d),
s AS (SELECT sector, date, count(change) AS n, coalesce(avg(change), 0) AS mean
      FROM r JOIN (SELECT DISTINCT ticker, sector FROM companies WHERE sector IS NOT NULL) USING (ticker) GROUP BY sector, date)
SELECT sector, date, n, 100 * product(1 + mean) OVER (PARTITION BY sector ORDER BY date ROWS UNBOUNDED PRECEDING) FROM s
"""

#: Levels of the traded-value report and the columns that part their groups.
LEVELS = {"all": [], "year": ["year"], "exchange": ["year", "exchange"], "sector": ["year", "exchange", "sector"],
          "industry": ["year", "exchange", "sector", "industry"]}


def traded_value_rollup(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Value of shares traded by year, exchange, sector and industry, with subtotals at every level.

    A ticker listed several times belongs to each of its groups but counts
    once in each.  Daily rows are reduced to ticker-years before the listing
    is joined.
    """
    keys = LEVELS["industry"]
    days = rows_since(valid_prices(prices), since).groupBy("ticker", "date").agg(F.max(F.struct("close", "volume")).alias("last"))
    value = F.col("last.close") * F.coalesce("last.volume", F.lit(0))
    yearly = with_year(days).groupBy("ticker", "year").agg(F.sum(value).alias("value"))
    listed = yearly.join(companies.select("ticker", *keys[1:]).distinct(), "ticker")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(k) if k in used else F.lit(None).cast(listed.schema[k].dataType)).alias(k) for k in keys]) for level, used in LEVELS.items()])
    groups = listed.select("ticker", F.col("year").alias("of"), "value", F.explode(levels).alias("g")).select("ticker", "of", "value", "g.*")
    once = groups.groupBy("level", *keys, "ticker", "of").agg(F.max("value").alias("value"))
    tickers = once.groupBy("level", *keys, "ticker").agg(F.sum("value").alias("value"))
    return tickers.groupBy("level", *keys).agg(F.count(F.lit(1)).alias("n_tickers"), F.sum("value").alias("traded_value"))


def _level_sql(level: str, used: list[str]) -> str:
    shown = ", ".join(k if k in used else f"NULL AS {k}" for k in LEVELS["industry"])
    inner = ", ".join(["ticker", "year AS of", "value", *used])
    return f"SELECT '{level}' AS level, {shown}, count(DISTINCT ticker), sum(value) FROM (SELECT DISTINCT {inner} FROM j) GROUP BY ALL"


TRADED_VALUE_ROLLUP_SQL = """
WITH d AS (SELECT * FROM prices WHERE ticker IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
           QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC, volume DESC NULLS LAST) = 1),
v AS (SELECT ticker, year(date) AS year, sum(close * coalesce(volume, 0)) AS value FROM d GROUP BY ALL),
j AS (SELECT * FROM v JOIN companies USING (ticker))
""" + "\nUNION ALL ".join(_level_sql(*level) for level in LEVELS.items())
