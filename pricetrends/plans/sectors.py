"""Per-sector (or per-industry) yearly trends.

Daily rows are first reduced to one summary row per ticker and year; only
those rows are joined to the listing, so the join never sees daily rows.
Means over daily rows are recovered exactly from the summary totals
(sum of sums over sum of counts), and the sector change is the unweighted
mean of the tickers' within-year changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.changes import pct_change
from pricetrends.functions.prices import DEFAULT_SINCE, rows_since, valid_prices, with_year
from pricetrends.operators.dimensions import attach
from pricetrends.operators.ordering import with_group_position, with_position
from pricetrends.operators.summaries import summarize_prices
from pricetrends.operators.upsert import PRICES_UPSERT_SQL, prices_upsert


def _joined_summaries(prices: DataFrame, companies: DataFrame, since, attribute: str) -> DataFrame:
    rows = rows_since(prices, since)
    summaries = summarize_prices(rows, ("ticker", "year"))
    return attach(summaries, companies, attribute)


def _trend_aggs():
    return {
        "avg_pct_change": F.avg(pct_change("first_close", "last_close")).alias("avg_pct_change"),
        "avg_volume": F.try_divide(F.sum(F.col("sum_volume").cast("double")), F.sum("n_volume")).alias("avg_volume"),
        "avg_close": F.try_divide(F.sum("sum_close"), F.sum("n_rows")).alias("avg_close"),
    }


def year_trends_from_summaries(summaries: DataFrame, companies: DataFrame, attribute: str = "sector",
                               since_year: int = 2008) -> DataFrame:
    """Yearly trends per listing attribute from stored ticker-year summaries."""
    joined = attach(summaries.where(F.col("year") >= since_year), companies, attribute)
    aggs = _trend_aggs()
    return joined.groupBy(attribute, "year").agg(aggs["avg_pct_change"], aggs["avg_volume"], aggs["avg_close"])


def year_trends(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE,
                attribute: str = "sector") -> DataFrame:
    """Mean ticker change, mean daily volume and mean daily close per attribute value and year."""
    joined = _joined_summaries(prices, companies, since, attribute)
    aggs = _trend_aggs()
    return joined.groupBy(attribute, "year").agg(aggs["avg_pct_change"], aggs["avg_volume"], aggs["avg_close"])


def sector_year_trends(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per sector and year: mean ticker change, mean daily volume, mean daily close."""
    return year_trends(prices, companies, since, "sector")


def industry_year_trends(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """The sector trends grouped by industry; rows with no industry are left out."""
    return year_trends(prices, companies, since, "industry")


def sector_year_volume_close(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per sector and year: mean daily volume (non-NULL volumes) and mean daily close."""
    joined = _joined_summaries(prices, companies, since, "sector")
    aggs = _trend_aggs()
    return joined.groupBy("sector", "year").agg(aggs["avg_volume"], aggs["avg_close"])


def sector_year_change(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per sector and year: unweighted mean of the tickers' within-year changes."""
    joined = _joined_summaries(prices, companies, since, "sector")
    return joined.groupBy("sector", "year").agg(_trend_aggs()["avg_pct_change"])


def sector_year_ticker_count(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """How many distinct tickers and joined daily rows feed each sector and year."""
    joined = _joined_summaries(prices, companies, since, "sector")
    return joined.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.sum("n_rows").alias("n_rows"))


def ticker_year_sketches(prices: DataFrame, since=DEFAULT_SINCE, k: int = 1000, lg_k: int = 14) -> DataFrame:
    """Per ticker and year: a KLL quantile sketch of the closes, an HLL sketch of the ticker, the row count.

    The sketches are mergeable binaries, built map-side with partial
    aggregation; they can be stored beside the ticker-year summary and
    merged into any grouping without rereading daily rows.
    """
    rows = with_year(rows_since(valid_prices(prices), since))
    return rows.groupBy("ticker", "year").agg(
        F.kll_sketch_agg_double("close", k).alias("close_sketch"),
        F.hll_sketch_agg("ticker", lg_k).alias("ticker_sketch"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_tickers(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE,
                            attribute: str = "sector", lg_k: int = 14) -> DataFrame:
    """Approximate distinct trading tickers per attribute value and year.

    HyperLogLog sketches are built per ticker and year, joined to the
    listing (one row per ticker-year, never daily rows) and unioned per
    group.  ``lg_k`` = 14 gives a relative standard error near 0.8 %.
    """
    joined = attach(ticker_year_sketches(prices, since, lg_k=lg_k), companies, attribute)
    return joined.groupBy(attribute, "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("ticker_sketch")).alias("n_tickers_approx"))


def approx_median_close(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE,
                        attribute: str = "sector", k: int = 1000) -> DataFrame:
    """Approximate median daily close per attribute value and year, plus the exact row count.

    KLL sketches of the closes are built per ticker and year and merged per
    group after the listing join.  The answer is one of the group's closes;
    with ``k`` = 1000 its normalised rank error is about 0.3 %.
    """
    joined = attach(ticker_year_sketches(prices, since, k=k), companies, attribute)
    merged = joined.groupBy(attribute, "year").agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("close_sketch", k).alias("sketch"))
    return merged.select(attribute, "year", "n_rows",
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_close"))


_VALID_SINCE = """
  SELECT *, CAST(year(date) AS INTEGER) AS year FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
"""

_TICKER_YEAR_CHANGES = """
  SELECT ticker, year,
         100 * (last(close ORDER BY date, close) - first(close ORDER BY date, close))
             / nullif(first(close ORDER BY date, close), 0) AS pct_change
  FROM v GROUP BY ticker, year
"""


def _trend_sql(attribute: str) -> str:
    return f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, {attribute} FROM companies WHERE ticker IS NOT NULL AND {attribute} IS NOT NULL),
c AS ({_TICKER_YEAR_CHANGES}),
daily AS (SELECT d.{attribute}, v.year, avg(v.volume) AS avg_volume, avg(v.close) AS avg_close
          FROM v JOIN d ON v.ticker = d.ticker GROUP BY d.{attribute}, v.year),
chg AS (SELECT d.{attribute}, c.year, avg(c.pct_change) AS avg_pct_change
        FROM c JOIN d ON c.ticker = d.ticker GROUP BY d.{attribute}, c.year)
SELECT daily.{attribute}, daily.year, chg.avg_pct_change, daily.avg_volume, daily.avg_close
FROM daily JOIN chg ON daily.{attribute} = chg.{attribute} AND daily.year = chg.year
"""


SECTOR_YEAR_TRENDS_SQL = _trend_sql("sector")
INDUSTRY_YEAR_TRENDS_SQL = _trend_sql("industry")

SECTOR_YEAR_VOLUME_CLOSE_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL)
SELECT d.sector, v.year, avg(v.volume) AS avg_volume, avg(v.close) AS avg_close
FROM v JOIN d ON v.ticker = d.ticker GROUP BY d.sector, v.year
"""

SECTOR_YEAR_CHANGE_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL),
c AS ({_TICKER_YEAR_CHANGES})
SELECT d.sector, c.year, avg(c.pct_change) AS avg_pct_change
FROM c JOIN d ON c.ticker = d.ticker GROUP BY d.sector, c.year
"""

SECTOR_YEAR_TICKER_COUNT_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL)
SELECT d.sector, v.year, count(DISTINCT v.ticker) AS n_tickers, count(*) AS n_rows
FROM v JOIN d ON v.ticker = d.ticker GROUP BY d.sector, v.year
"""


def _after_updates(query: str) -> str:
    return f"WITH prices AS ({PRICES_UPSERT_SQL}) SELECT * FROM ({query})"


SECTOR_YEAR_TRENDS_AFTER_UPDATES_SQL = _after_updates(SECTOR_YEAR_TRENDS_SQL)


def sector_year_breadth(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per sector and year: how many tickers rose within the year, and their share.

    ``n_tickers`` counts the sector's tickers with a defined change that year,
    ``n_up`` those whose change is positive, ``share_up`` their ratio.
    """
    joined = _joined_summaries(prices, companies, since, "sector")
    change = pct_change("first_close", "last_close")
    return (joined.where(change.isNotNull())
            .groupBy("sector", "year")
            .agg(F.count(F.lit(1)).alias("n_tickers"), F.count_if(change > 0).alias("n_up"))
            .withColumn("share_up", F.col("n_up") / F.col("n_tickers")))


SECTOR_YEAR_BREADTH_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL),
c AS ({_TICKER_YEAR_CHANGES})
SELECT d.sector, c.year, count(*) AS n_tickers, count(*) FILTER (WHERE c.pct_change > 0) AS n_up,
       count(*) FILTER (WHERE c.pct_change > 0) / count(*) AS share_up
FROM c JOIN d ON c.ticker = d.ticker WHERE c.pct_change IS NOT NULL GROUP BY d.sector, c.year
"""


def sector_year_dispersion(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per sector and year: how far its tickers' within-year changes lie apart.

    ``std_pct_change`` is their sample standard deviation (NULL below two
    changes), ``iqr_pct_change`` the exact third minus first quartile, each
    interpolated between its neighbours (NULL without changes).  Ranks come
    from one range sort, so a sector of any size is spread over many tasks.
    """
    joined = _joined_summaries(prices, companies, since, "sector")
    changes = with_position(
        joined.select("sector", "year", pct_change("first_close", "last_close").alias("change")), ["sector", "year", "change"])
    groups = changes.groupBy("sector", "year").agg(
        F.count("change").alias("n_tickers"), F.stddev_samp("change").alias("std_pct_change"), F.max("position").alias("last"))
    # NULL changes sort first, so the others are the last n_tickers positions of their group.
    rank = F.col("position") - F.col("last") + F.col("n_tickers")

    def share(p: float):
        """What a change adds to quantile ``p``: nothing unless it is one of the two neighbours."""
        return F.greatest(F.lit(0.0), 1 - F.abs(rank - (1 + (F.col("n_tickers") - 1) * p)))

    weight = share(0.75) - share(0.25)
    part = F.when(F.col("change").isNotNull(), F.when(weight != 0, weight * F.col("change")).otherwise(0.0))
    return (changes.join(groups, ["sector", "year"])
            .groupBy("sector", "year", "n_tickers", "std_pct_change").agg(F.sum(part).alias("iqr_pct_change")))


SECTOR_YEAR_DISPERSION_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL),
c AS ({_TICKER_YEAR_CHANGES})
SELECT d.sector, c.year, count(c.pct_change) AS n_tickers, stddev_samp(c.pct_change) AS std_pct_change,
       quantile_cont(c.pct_change, 0.75) - quantile_cont(c.pct_change, 0.25) AS iqr_pct_change
FROM c JOIN d ON c.ticker = d.ticker GROUP BY d.sector, c.year
"""


def sector_rotation(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Sectors ranked each year by mean ticker change, with the rank they held the year before.

    Ranks run 1, 2, 3, ... within a year (1 = best), ties broken by sector name;
    ``rank_change`` is last year's rank minus this year's (positive = moved
    up), NULL in a sector's first ranked year or after a year it was not
    ranked.  Both windows run over one row per sector and year.
    """
    trends = sector_year_trends(prices, companies, since).where(F.col("avg_pct_change").isNotNull())
    by_year = Window.partitionBy("year").orderBy(F.desc("avg_pct_change"), F.asc("sector"))
    ranked = trends.select("sector", "year", "avg_pct_change", F.row_number().over(by_year).alias("rank"))
    by_sector = Window.partitionBy("sector").orderBy("year")
    prev_year = F.lag("year").over(by_sector)
    prev_rank = F.lag("rank").over(by_sector)
    return ranked.select(
        "year", "rank", "sector", "avg_pct_change",
        F.when(prev_year == F.col("year") - 1, prev_rank).alias("previous_rank"),
        F.when(prev_year == F.col("year") - 1, prev_rank - F.col("rank")).alias("rank_change"),
    )


SECTOR_ROTATION_SQL = f"""
WITH t AS ({SECTOR_YEAR_TRENDS_SQL}),
r AS (SELECT sector, year, avg_pct_change,
             CAST(row_number() OVER (PARTITION BY year ORDER BY avg_pct_change DESC, sector) AS INTEGER) AS rank
      FROM t WHERE avg_pct_change IS NOT NULL),
l AS (SELECT *, lag(year) OVER (PARTITION BY sector ORDER BY year) AS py,
             lag(rank) OVER (PARTITION BY sector ORDER BY year) AS pr FROM r)
SELECT year, rank, sector, avg_pct_change,
       CASE WHEN py = year - 1 THEN pr END AS previous_rank,
       CASE WHEN py = year - 1 THEN pr - rank END AS rank_change
FROM l
"""


def ticker_relative_strength(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Each ticker's within-year change against its sector's mean change that year.

    ``relative_change`` = ticker change minus the sector mean (tickers with a
    defined change); ``rank_in_sector`` orders the sector's tickers by it,
    1 = strongest, ties by ticker.  A ticker listed in two sectors appears in
    both.  One distributed sort of ticker-years ranks all sectors.
    """
    joined = _joined_summaries(prices, companies, since, "sector")
    changes = joined.select("sector", "year", "ticker", pct_change("first_close", "last_close").alias("pct_change"))
    changes = changes.where(F.col("pct_change").isNotNull())
    group = ["sector", "year"]
    means = changes.groupBy(*group).agg(F.avg("pct_change").alias("sector_mean"))
    relative = changes.join(means, group).withColumn("relative_change", F.col("pct_change") - F.col("sector_mean"))
    ranked = with_group_position(relative, group, [F.desc("relative_change"), F.asc("ticker")])
    return ranked.select(*group, "ticker", "pct_change", "sector_mean", "relative_change",
                         F.col("position").cast("int").alias("rank_in_sector"))


TICKER_RELATIVE_STRENGTH_SQL = f"""
WITH v AS ({_VALID_SINCE}),
d AS (SELECT DISTINCT ticker, sector FROM companies WHERE ticker IS NOT NULL AND sector IS NOT NULL),
c AS ({_TICKER_YEAR_CHANGES}),
j AS (SELECT d.sector, c.year, c.ticker, c.pct_change FROM c JOIN d ON c.ticker = d.ticker
      WHERE c.pct_change IS NOT NULL),
m AS (SELECT *, avg(pct_change) OVER (PARTITION BY sector, year) AS sector_mean FROM j)
SELECT sector, year, ticker, pct_change, sector_mean, pct_change - sector_mean AS relative_change,
       CAST(row_number() OVER (PARTITION BY sector, year ORDER BY pct_change - sector_mean DESC, ticker) AS INTEGER)
           AS rank_in_sector
FROM m
"""


def sector_trend_restatement(prices: DataFrame, updates: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Sector-year trends before and after the corrections, and how many ticker-days were corrected."""
    figures = ["avg_pct_change", "avg_volume", "avg_close"]
    keys = ["sector", "year"]
    before = sector_year_trends(prices, companies, since).withColumnsRenamed({c: f"{c}_before" for c in figures})
    after = sector_year_trends(prices_upsert(prices, updates), companies, since).withColumnsRenamed({c: f"{c}_after" for c in figures})
    days = with_year(rows_since(updates, since).select("ticker", "date").distinct()).groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("n"))
    updated = attach(days, companies, "sector").groupBy(*keys).agg(F.sum("n").alias("n"))
    return before.join(after, keys, "full").join(updated, keys, "left").select(
        *keys, *[f"{c}_{side}" for c in figures for side in ("before", "after")], F.coalesce("n", F.lit(0)).alias("n_updated_days"))


SECTOR_TREND_RESTATEMENT_SQL = f"""
WITH b AS ({SECTOR_YEAR_TRENDS_SQL}), a AS ({SECTOR_YEAR_TRENDS_AFTER_UPDATES_SQL}),
u AS (SELECT c.sector, year(p.date) AS year, count(DISTINCT (p.ticker, p.date)) AS n
      FROM price_updates p JOIN companies c ON c.ticker = p.ticker WHERE p.date >= DATE '2008-01-01' GROUP BY ALL)
SELECT sector, year, b.avg_pct_change, a.avg_pct_change, b.avg_volume, a.avg_volume, b.avg_close, a.avg_close, coalesce(u.n, 0)
FROM b FULL JOIN a USING (sector, year) LEFT JOIN u USING (sector, year)
"""
