"""Companies that followed the same whole-number yearly trend.

A company is a listing ``name``; it may cover several tickers (share
classes).  Two rules give the company's first and last close of a year:

* **ordered** (default): the rows with the smallest and largest
  ``(date, ticker, close)``, so tickers on the same day resolve by ticker;
  the change is rounded half to even.
* **summed**: the closes of *all* the company's rows on its earliest and on
  its latest day are summed; the change is rounded half away from zero.

Both rules first reduce daily rows per ticker and year (per ticker and day
for the summed rule), then join the listing, so the join and everything after
it work on one row per ticker-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.functions.changes import pct_change, report_line, whole_change, year_change_label
from pricetrends.functions.prices import DEFAULT_SINCE, DEFAULT_YEARS, rows_in_years, rows_since, valid_prices, with_year
from pricetrends.operators.dimensions import attach
from pricetrends.operators.summaries import endpoint_aggs


def _year_rows(prices: DataFrame, years) -> DataFrame:
    return with_year(rows_in_years(valid_prices(prices), years))


def ticker_year_endpoints_in(prices: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Per ticker and year (only ``years``), first and last day and close by ``(date, close)``."""
    return _year_rows(prices, years).groupBy("ticker", "year").agg(*endpoint_aggs())


def company_endpoints_from_tickers(per_ticker: DataFrame, companies: DataFrame) -> DataFrame:
    """Company first and last close from per-ticker endpoints, ties on a day resolved by ticker."""
    named = attach(per_ticker, companies, "name")
    return named.groupBy("name", "year").agg(
        F.min_by("first_close", F.struct("first_date", "ticker", "first_close")).alias("first_close"),
        F.max_by("last_close", F.struct("last_date", "ticker", "last_close")).alias("last_close"),
    )


def company_year_endpoints(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Per company and year, first and last close under the ordered rule."""
    return company_endpoints_from_tickers(ticker_year_endpoints_in(prices, years), companies)


def groups_from_ticker_endpoints(per_ticker: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Same-trend groups from per-ticker endpoints (used by the streaming report)."""
    ends = company_endpoints_from_tickers(per_ticker, companies)
    changes = ends.select("name", "year", whole_change("first_close", "last_close", "half_even").alias("pct_change"))
    return group_by_signature(trend_signature(changes, years))


def company_year_change(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS,
                        rounding: str = "half_even", endpoints: str = "ordered") -> DataFrame:
    """Whole-number yearly change per company.

    ``endpoints`` is ``"ordered"`` (first and last row by date, ticker,
    close) or ``"sum"`` (closes summed over all rows on the first and last
    day); ``rounding`` is ``"half_even"`` or ``"half_up"``.
    """
    if endpoints == "sum":
        ends = company_year_endpoint_sums(prices, companies, years)
    elif endpoints == "ordered":
        ends = company_year_endpoints(prices, companies, years)
    else:
        raise ValueError(f"unknown endpoint rule {endpoints!r}")
    return ends.select("name", "year", whole_change("first_close", "last_close", rounding).alias("pct_change"))


def company_year_endpoint_sums(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Per company and year: earliest and latest day and the closes summed over all rows on them.

    Daily rows are first summed per ticker and day (collapsing repeated
    rows map-side), then reduced to each ticker's first and last day of the
    year.  After the listing join, a company's sums add the tickers whose own
    first (last) day is the company's first (last) day.
    """
    daily = _year_rows(prices, years).groupBy("ticker", "year", "date").agg(F.sum("close").alias("day_close"))
    per_ticker = daily.groupBy("ticker", "year").agg(
        F.min("date").alias("first_date"), F.min_by("day_close", "date").alias("first_sum"),
        F.max("date").alias("last_date"), F.max_by("day_close", "date").alias("last_sum"),
    )
    named = attach(per_ticker, companies, "name")
    w = Window.partitionBy("name", "year")
    named = (named.withColumn("name_first", F.min("first_date").over(w))
                  .withColumn("name_last", F.max("last_date").over(w)))
    return named.groupBy("name", "year").agg(
        F.min("name_first").alias("first_date"),
        F.sum(F.when(F.col("first_date") == F.col("name_first"), F.col("first_sum"))).alias("first_close"),
        F.max("name_last").alias("last_date"),
        F.sum(F.when(F.col("last_date") == F.col("name_last"), F.col("last_sum"))).alias("last_close"),
    )


def company_year_change_summed(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS,
                               rounding: str = "half_up") -> DataFrame:
    """Whole-number yearly change per company from closes summed on its first and last day."""
    return company_year_change(prices, companies, years, rounding, endpoints="sum")


def trend_signature(changes: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """One row per company with a non-NULL change in every year: its changes in year order.

    Each group holds at most one row per year, so collecting it is bounded.
    """
    years = [int(y) for y in years]
    kept = changes.where(F.col("pct_change").isNotNull() & F.col("year").isin(years))
    per_name = kept.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("year", "pct_change"))).alias("by_year"))
    return (per_name.where(F.size("by_year") == len(years))
            .select("name", F.transform("by_year", lambda x: x["pct_change"]).alias("signature")))


def company_trend_signature(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS,
                            rounding: str = "half_even", endpoints: str = "ordered") -> DataFrame:
    """One row per company with a change in every year, its changes in year order."""
    return trend_signature(company_year_change(prices, companies, years, rounding, endpoints), years)


def company_year_change_wide(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Complete companies with one column per year (``change_<year>``)."""
    years = [int(y) for y in years]
    sig = company_trend_signature(prices, companies, years)
    return sig.select("name", *[sig["signature"].getItem(i).alias(f"change_{y}") for i, y in enumerate(years)])


def company_trend_label(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Each complete company with a readable label such as ``2016:10%, 2017:0%, 2018:-2%``."""
    sig = company_trend_signature(prices, companies, years)
    return sig.select("name", year_change_label(years, F.col("signature"), decimals=False).alias("label"))


def group_by_signature(signatures: DataFrame) -> DataFrame:
    """Companies with equal signatures, names sorted, largest group first.

    Groups are bounded by the number of listed companies, not by daily rows.
    """
    groups = signatures.groupBy("signature").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return (groups.select("signature", "names", F.size("names").cast("long").alias("n_companies"))
            .orderBy(F.desc("n_companies"), F.asc("signature")))


def same_trend_groups(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS,
                      rounding: str = "half_even", endpoints: str = "ordered") -> DataFrame:
    """Job 3: companies whose rounded changes in every year are equal, largest group first."""
    return group_by_signature(company_trend_signature(prices, companies, years, rounding, endpoints))


def group_by_label(labelled: DataFrame) -> DataFrame:
    """Names grouped by their label, sorted, largest group first."""
    groups = labelled.groupBy("label").agg(F.sort_array(F.collect_set("name")).alias("names"))
    return groups.select("names", "label").orderBy(F.desc(F.size("names")), F.asc("label"))


def summed_trend_labels(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Complete companies under the summed rule with their ``2016:10.0%, ...`` label."""
    sig = trend_signature(company_year_change_summed(prices, companies, years), years)
    return sig.select("name", year_change_label(years, F.col("signature"), decimals=True).alias("label"))


def same_trend_groups_summed(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Job 3 under the summed rule: groups of companies with equal labels."""
    return group_by_label(summed_trend_labels(prices, companies, years))


def same_trend_report_lines(groups: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """``[names]->{2016:A%, ...}`` report lines, in the order of the groups."""
    label = year_change_label(years, F.col("signature"), decimals=False)
    return groups.select(report_line(F.col("names"), label).alias("line"))


def rounding_sensitive_changes(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Company-years whose change is an exact half, so the two rounding modes disagree."""
    ends = company_year_endpoints(prices, companies, years)
    x = pct_change("first_close", "last_close")
    out = ends.select("name", "year", x.alias("exact"),
                      whole_change("first_close", "last_close", "half_even").alias("half_even"),
                      whole_change("first_close", "last_close", "half_up").alias("half_up"))
    return out.where(F.col("exact").isNotNull() & (F.col("half_even") != F.col("half_up")))


def endpoint_rule_disagreements(prices: DataFrame, companies: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Companies whose signature differs between the ordered and the summed rule."""
    ordered = company_trend_signature(prices, companies, years).withColumnRenamed("signature", "signature_ordered")
    summed = (trend_signature(company_year_change_summed(prices, companies, years), years)
              .withColumnRenamed("signature", "signature_summed"))
    both = ordered.join(summed, "name", "full_outer")
    return both.where(~F.col("signature_ordered").eqNullSafe(F.col("signature_summed")))


_VALID_YEARS = """
  SELECT *, CAST(year(date) AS INTEGER) AS year FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
    AND date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
"""

COMPANY_YEAR_CHANGE_SQL = f"""
WITH v AS ({_VALID_YEARS}),
n AS (SELECT DISTINCT ticker, name FROM companies WHERE ticker IS NOT NULL AND name IS NOT NULL),
j AS (SELECT n.name, v.year, v.date, v.ticker, v.close FROM v JOIN n ON v.ticker = n.ticker),
e AS (SELECT name, year, first(close ORDER BY date, ticker, close) AS f,
             last(close ORDER BY date, ticker, close) AS l FROM j GROUP BY name, year)
SELECT name, year, CAST(round_even(100 * (l - f) / nullif(f, 0), 0) AS BIGINT) AS pct_change FROM e
"""

COMPANY_YEAR_ENDPOINT_SUMS_SQL = f"""
WITH v AS ({_VALID_YEARS}),
n AS (SELECT DISTINCT ticker, name FROM companies WHERE ticker IS NOT NULL AND name IS NOT NULL),
j AS (SELECT n.name, v.year, v.date, v.close FROM v JOIN n ON v.ticker = n.ticker),
b AS (SELECT name, year, min(date) AS fd, max(date) AS ld FROM j GROUP BY name, year)
SELECT b.name, b.year, b.fd AS first_date,
       (SELECT sum(close) FROM j WHERE j.name = b.name AND j.date = b.fd) AS first_close,
       b.ld AS last_date,
       (SELECT sum(close) FROM j WHERE j.name = b.name AND j.date = b.ld) AS last_close
FROM b
"""

COMPANY_YEAR_CHANGE_SUMMED_SQL = f"""
WITH s AS ({COMPANY_YEAR_ENDPOINT_SUMS_SQL})
SELECT name, year, CAST(round(100 * (last_close - first_close) / nullif(first_close, 0), 0) AS BIGINT) AS pct_change
FROM s
"""

COMPANY_TREND_SIGNATURE_SQL = f"""
WITH c AS ({COMPANY_YEAR_CHANGE_SQL})
SELECT name, list(pct_change ORDER BY year) AS signature
FROM c WHERE pct_change IS NOT NULL GROUP BY name HAVING count(*) = 3
"""

COMPANY_YEAR_CHANGE_WIDE_SQL = f"""
WITH s AS ({COMPANY_TREND_SIGNATURE_SQL})
SELECT name, signature[1] AS change_2016, signature[2] AS change_2017, signature[3] AS change_2018 FROM s
"""

COMPANY_TREND_LABEL_SQL = f"""
WITH s AS ({COMPANY_TREND_SIGNATURE_SQL})
SELECT name, '2016:' || signature[1] || '%, 2017:' || signature[2] || '%, 2018:' || signature[3] || '%' AS label
FROM s
"""

SAME_TREND_GROUPS_SQL = f"""
WITH s AS ({COMPANY_TREND_SIGNATURE_SQL})
SELECT signature, list(name ORDER BY name) AS names, count(*) AS n_companies
FROM s GROUP BY signature
ORDER BY n_companies DESC, signature
"""

_SUMMED_LABELS = f"""
WITH c AS ({COMPANY_YEAR_CHANGE_SUMMED_SQL}),
s AS (SELECT name, list(pct_change ORDER BY year) AS sig FROM c WHERE pct_change IS NOT NULL
      GROUP BY name HAVING count(*) = 3)
SELECT name, '2016:' || sig[1] || '.0%, 2017:' || sig[2] || '.0%, 2018:' || sig[3] || '.0%' AS label FROM s
"""

SAME_TREND_GROUPS_SUMMED_SQL = f"""
WITH l AS ({_SUMMED_LABELS})
SELECT list(name ORDER BY name) AS names, label FROM l GROUP BY label
ORDER BY count(*) DESC, label
"""

ROUNDING_SENSITIVE_CHANGES_SQL = f"""
WITH v AS ({_VALID_YEARS}),
n AS (SELECT DISTINCT ticker, name FROM companies WHERE ticker IS NOT NULL AND name IS NOT NULL),
j AS (SELECT n.name, v.year, v.date, v.ticker, v.close FROM v JOIN n ON v.ticker = n.ticker),
e AS (SELECT name, year, first(close ORDER BY date, ticker, close) AS f,
             last(close ORDER BY date, ticker, close) AS l FROM j GROUP BY name, year),
x AS (SELECT name, year, 100 * (l - f) / nullif(f, 0) AS exact FROM e)
SELECT name, year, exact, CAST(round_even(exact, 0) AS BIGINT) AS half_even,
       CAST(round(exact, 0) AS BIGINT) AS half_up
FROM x WHERE exact IS NOT NULL AND round_even(exact, 0) <> round(exact, 0)
"""

ENDPOINT_RULE_DISAGREEMENTS_SQL = f"""
WITH o AS ({COMPANY_TREND_SIGNATURE_SQL}),
c AS ({COMPANY_YEAR_CHANGE_SUMMED_SQL}),
s AS (SELECT name, list(pct_change ORDER BY year) AS signature FROM c WHERE pct_change IS NOT NULL
      GROUP BY name HAVING count(*) = 3)
SELECT coalesce(o.name, s.name) AS name, o.signature AS signature_ordered, s.signature AS signature_summed
FROM o FULL OUTER JOIN s ON o.name = s.name
WHERE o.signature IS DISTINCT FROM s.signature
"""


def company_trend_persistence(prices: DataFrame, companies: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per company, its longest run of consecutive years whose whole-number change kept one sign.

    Changes follow the ordered rule (half to even) for every year from
    ``since``; a zero change, a NULL change or a year without rows ends a
    run.  Runs are found with the gaps-and-islands method over one row per
    company and year; among equally long runs the earliest is reported.
    """
    rows = with_year(rows_since(valid_prices(prices), since))
    per_ticker = rows.groupBy("ticker", "year").agg(*endpoint_aggs())
    ends = company_endpoints_from_tickers(per_ticker, companies)
    signs = (ends.select("name", "year", F.signum(whole_change("first_close", "last_close")).cast("int").alias("sign"))
             .where(F.col("sign").isNotNull() & (F.col("sign") != 0)))
    w = Window.partitionBy("name", "sign").orderBy("year")
    islands = signs.withColumn("island", F.col("year") - F.row_number().over(w))
    runs = islands.groupBy("name", "sign", "island").agg(
        F.count(F.lit(1)).alias("run_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    best = runs.groupBy("name").agg(F.max_by(
        F.struct("run_years", "sign", "first_year", "last_year"),
        F.struct(F.col("run_years"), (-F.col("first_year")).alias("earliest"))).alias("b"))
    return best.select("name", F.col("b.run_years").alias("longest_run"), F.col("b.sign").alias("run_sign"),
                       F.col("b.first_year").alias("first_year"), F.col("b.last_year").alias("last_year"))


COMPANY_TREND_PERSISTENCE_SQL = """
WITH v AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year FROM prices
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND date >= DATE '2008-01-01'
), n AS (SELECT DISTINCT ticker, name FROM companies WHERE ticker IS NOT NULL AND name IS NOT NULL),
j AS (SELECT n.name, v.year, v.date, v.ticker, v.close FROM v JOIN n ON v.ticker = n.ticker),
e AS (SELECT name, year, first(close ORDER BY date, ticker, close) AS f,
             last(close ORDER BY date, ticker, close) AS l FROM j GROUP BY name, year),
s AS (SELECT name, year, CAST(sign(CAST(round_even(100 * (l - f) / nullif(f, 0), 0) AS BIGINT)) AS INTEGER) AS sgn
      FROM e),
i AS (SELECT name, sgn, year, year - row_number() OVER (PARTITION BY name, sgn ORDER BY year) AS island
      FROM s WHERE sgn IS NOT NULL AND sgn <> 0),
r AS (SELECT name, sgn, count(*) AS run_years, min(year) AS first_year, max(year) AS last_year
      FROM i GROUP BY name, sgn, island),
b AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY run_years DESC, first_year) AS rn FROM r)
SELECT name, run_years AS longest_run, sgn AS run_sign, first_year, last_year FROM b WHERE rn = 1
"""
