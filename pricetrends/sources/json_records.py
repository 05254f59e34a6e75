"""JSON-lines export and import of daily price rows with a nested company object.

Each line is ``{"ticker": ..., "name": {"name": ...}, "close": ..., "date": "yyyy-mm-dd"}``.
Text is written as is (non-ASCII characters are not escaped) and read back
with a fixed schema, so a line that is not valid JSON gives NULL fields
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pricetrends.functions.prices import DEFAULT_YEARS, rows_in_years, valid_prices
from pricetrends.operators.dimensions import attach
from pricetrends.sources import sinks

RECORD = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("close", T.DoubleType()),
    T.StructField("date", T.StringType()),
])


def encode_records(rows: DataFrame) -> DataFrame:
    """One JSON text per row of ``ticker, name, close, date`` (as ``line``)."""
    record = F.struct(
        F.col("ticker"), F.struct(F.col("name").alias("name")).alias("name"), F.col("close"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
    )
    return rows.select(F.to_json(record).alias("line"))


def decode_records(lines: DataFrame) -> DataFrame:
    """Flat typed rows from JSON lines: ``ticker, name, close, date`` (date typed)."""
    rec = F.from_json(F.col("line"), RECORD, {"mode": "PERMISSIVE"})
    parsed = lines.select(rec.alias("r"))
    return parsed.select(
        F.col("r.ticker").alias("ticker"), F.col("r.name.name").alias("name"),
        F.col("r.close").alias("close"), F.col("r.date").try_cast("date").alias("date"),
    )


def read_encoded(spark: SparkSession, path: str) -> DataFrame:
    """Read written JSON lines back as ``ticker, name, close, date`` with the date as text."""
    rec = F.from_json(F.col("line"), RECORD, {"mode": "PERMISSIVE"})
    return sinks.read_lines(spark, path).select(rec.alias("r")).select(
        F.col("r.ticker").alias("ticker"), F.col("r.name.name").alias("name"),
        F.col("r.close").alias("close"), F.col("r.date").alias("date"))


def write_records(prices: DataFrame, companies: DataFrame, out_dir: str, years=DEFAULT_YEARS) -> str:
    """Export the valid rows of listed tickers in ``years`` as JSON lines; returns the version path."""
    rows = attach(rows_in_years(valid_prices(prices), years).select("ticker", "close", "date"),
                  companies, "name")
    return sinks.write_lines(encode_records(rows), out_dir)


def json_encode_records(prices: DataFrame, companies: DataFrame, out_dir: str,
                        years=DEFAULT_YEARS) -> DataFrame:
    """The records that :func:`write_records` exports, read back from the files."""
    return read_encoded(prices.sparkSession, write_records(prices, companies, out_dir, years))


JSON_ENCODE_RECORDS_SQL = """
SELECT p.ticker, n.name, p.close, strftime(p.date, '%Y-%m-%d') AS date
FROM prices p JOIN (SELECT DISTINCT ticker, name FROM companies WHERE name IS NOT NULL) n ON p.ticker = n.ticker
WHERE p.ticker IS NOT NULL AND p.date IS NOT NULL AND p.close IS NOT NULL
  AND p.date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
"""

JSON_DECODE_RECORDS_SQL = """
SELECT p.ticker, n.name, p.close, p.date
FROM prices p JOIN (SELECT DISTINCT ticker, name FROM companies WHERE name IS NOT NULL) n ON p.ticker = n.ticker
WHERE p.ticker IS NOT NULL AND p.date IS NOT NULL AND p.close IS NOT NULL
  AND p.date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
"""
