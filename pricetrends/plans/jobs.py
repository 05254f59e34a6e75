"""End-to-end jobs: raw text deliveries in, written report folders out.

Each job reads the raw price lines (and listing lines) with fixed schemas,
skips malformed lines, runs one of the reports, writes it to a new version of
its output folder, points a table of a fixed name at it and returns the rows
read back.  Readers use that name: it changes in one step from the earlier
output to the new one.  A run that stops half way leaves the name on the
earlier output, and a rerun publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from pricetrends.functions.prices import DEFAULT_SINCE, DEFAULT_YEARS, rows_since
from pricetrends.operators.summaries import summarize_prices
from pricetrends.plans import sectors, tickers, trends
from pricetrends.session import new_version_dir, point_table, stored
from pricetrends.sources import price_text, sinks
from pricetrends.sources.listing_text import (
    SCAN_COMPANIES_CSV_SQL, SCAN_COMPANIES_SEMICOLON_SQL, scan_companies_csv, scan_companies_semicolon,
)
from pricetrends.sources.price_text import parse_price_lines

TICKER_REPORT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("min_close", T.DoubleType()),
    T.StructField("max_close", T.DoubleType()),
    T.StructField("avg_volume", T.DoubleType()),
])

SECTOR_REPORT = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_pct_change", T.DoubleType()),
    T.StructField("avg_volume", T.DoubleType()),
    T.StructField("avg_close", T.DoubleType()),
])


#: Reports in text form, under their fixed names.
LINES = T.StructType([T.StructField("value", T.StringType())])


def ticker_report_job(price_lines: DataFrame, out_dir: str, since=DEFAULT_SINCE, table: str = "ticker_report") -> DataFrame:
    """Job 1: the whole-period ticker report from raw price lines, written best first."""
    spark = price_lines.sparkSession
    report = tickers.ticker_summary(parse_price_lines(price_lines), since)
    written = sinks.write_delimited(report, out_dir)
    point_table(spark, table, written, LINES, "text")
    return sinks.read_delimited(spark, written, TICKER_REPORT)


def sector_trends_job(price_lines: DataFrame, listing_lines: DataFrame, out_dir: str,
                      since=DEFAULT_SINCE, table: str = "sector_trends_report") -> DataFrame:
    """Job 2: sector-year trends from raw price lines and the semicolon listing."""
    spark = price_lines.sparkSession
    report = sectors.sector_year_trends(parse_price_lines(price_lines),
                                        scan_companies_semicolon(listing_lines), since)
    written = sinks.write_delimited(report.orderBy("sector", "year"), out_dir)
    point_table(spark, table, written, LINES, "text")
    return sinks.read_delimited(spark, written, SECTOR_REPORT)


def same_trend_job(price_lines: DataFrame, listing_lines: DataFrame, out_dir: str,
                   years=DEFAULT_YEARS, table: str = "same_trend_report") -> DataFrame:
    """Job 3: report lines ``[names]->{2016:A%, ...}``, largest group first.

    The groups are sorted once and written in that order; the place of a line
    in the files is its number.
    """
    spark = price_lines.sparkSession
    groups = trends.same_trend_groups(parse_price_lines(price_lines), scan_companies_csv(listing_lines), years)
    written = sinks.write_lines(trends.same_trend_report_lines(groups, years), out_dir)
    point_table(spark, table, written, LINES, "text")
    return sinks.read_numbered_lines(spark, written)


def same_trend_hive_job(price_lines: DataFrame, listing_lines: DataFrame, out_dir: str,
                        years=DEFAULT_YEARS, table: str = "same_trend_export") -> DataFrame:
    """Job 3 under the summed rule, exported as ``names<TAB>label`` with names joined by ``\\x02``."""
    spark = price_lines.sparkSession
    groups = trends.same_trend_groups_summed(parse_price_lines(price_lines),
                                             scan_companies_csv(listing_lines), years)
    path = sinks.write_tsv_with_list(groups, out_dir, "names", "label")
    point_table(spark, table, path, LINES, "text")
    return sinks.read_lines(spark, path).select(
        F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 1).alias("names_text"),
        F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 2).alias("label"),
    )


def run_three_reports(prices: DataFrame, companies: DataFrame, out_root: str) -> DataFrame:
    """Run the three reports with their defaults, each into its own folder under ``out_root``.

    Daily rows are read once, for a summary per ticker and year that answers
    all three.  Each report is written to a new version folder, and the table
    ``<report>_report`` then points there.  Returns one row per report with
    the number of rows it wrote, counted from the written folder.
    """
    spark = prices.sparkSession
    yearly = stored(summarize_prices(rows_since(prices, DEFAULT_SINCE)), "ticker-years")
    reports = {
        "ticker_summary": tickers.ticker_summary_from_year_summaries(yearly),
        "sector_year_trends": sectors.year_trends_from_summaries(yearly, companies),
        "same_trend_groups": trends.groups_from_ticker_endpoints(yearly.where(F.col("year").isin(*DEFAULT_YEARS)), companies),
    }
    counts = None
    for name, df in reports.items():
        path = new_version_dir(f"{out_root.rstrip('/')}/{name}")
        df.write.mode("errorifexists").parquet(path)
        written = point_table(spark, f"{name}_report", path, df.schema).groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        row = written.select(F.lit(name).alias("report"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


TICKER_REPORT_JOB_SQL = f"""
WITH prices AS ({price_text.PRICES_LOAD_TABLE_SQL})
SELECT * FROM ({tickers.TICKER_SUMMARY_SQL})
"""

RUN_THREE_REPORTS_SQL = f"""
SELECT 'ticker_summary' AS report, (SELECT count(*) FROM ({tickers.TICKER_SUMMARY_SQL})) AS n_rows
UNION ALL
SELECT 'sector_year_trends', (SELECT count(*) FROM ({sectors.SECTOR_YEAR_TRENDS_SQL}))
UNION ALL
SELECT 'same_trend_groups', (SELECT count(*) FROM ({trends.SAME_TREND_GROUPS_SQL}))
"""

_TEXT_INPUTS_SEMICOLON = f"""
WITH prices AS ({price_text.PRICES_LOAD_TABLE_SQL}),
companies AS ({SCAN_COMPANIES_SEMICOLON_SQL})"""

_TEXT_INPUTS_COMMA = f"""
WITH prices AS ({price_text.PRICES_LOAD_TABLE_SQL}),
companies AS ({SCAN_COMPANIES_CSV_SQL})"""

SECTOR_TRENDS_JOB_SQL = f"""{_TEXT_INPUTS_SEMICOLON}
SELECT * FROM ({sectors.SECTOR_YEAR_TRENDS_SQL})
"""

SAME_TREND_JOB_SQL = f"""{_TEXT_INPUTS_COMMA},
g AS ({trends.SAME_TREND_GROUPS_SQL})
SELECT row_number() OVER (ORDER BY n_companies DESC, signature) AS line_no,
       '[' || array_to_string(names, ', ') || ']->{{2016:' || signature[1] || '%, 2017:' || signature[2]
           || '%, 2018:' || signature[3] || '%}}' AS line
FROM g
"""

SAME_TREND_HIVE_JOB_SQL = f"""{_TEXT_INPUTS_COMMA},
g AS ({trends.SAME_TREND_GROUPS_SUMMED_SQL})
SELECT array_to_string(names, chr(2)) AS names_text, label FROM g
"""
