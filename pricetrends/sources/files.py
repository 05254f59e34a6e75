"""Deliveries stored as plain text files rather than as tables of lines.

Each reader turns the files into a table of lines and applies the same
parsers as the line tables, so files and line tables give the same rows.
Line ids follow the order of the lines within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetrends.sources.listing_text import parse_listing
from pricetrends.sources.price_text import parse_price_lines


def read_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """``line_id`` and ``line`` of every text line under ``path``.

    Ids are increasing in file order within each input split (they are not
    consecutive); no step gathers the lines in one task.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_price_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed price rows from comma-delimited price files (header and malformed lines skipped)."""
    return parse_price_lines(read_lines_with_ids(spark, path))


def read_listing_file(spark: SparkSession, path: str, dialect: str = "comma") -> DataFrame:
    """Typed listing rows from listing files of one dialect (``comma`` or ``semicolon``)."""
    lines = read_lines_with_ids(spark, path).withColumn("dialect", F.lit(dialect))
    return parse_listing(lines, dialect)
