"""Re-reading exported report files.

A trend export holds one line per company: the name, a backslash, and the
company's trend label.  Names may themselves contain backslashes, so each
line is split at its *last* backslash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetrends.plans.trends import group_by_label
from pricetrends.sources import sinks

_LAST_BACKSLASH = r"(?s)^(.*)\\([^\\]*)$"


def split_trend_export(lines: DataFrame) -> DataFrame:
    """``name`` and ``label`` of each well-formed export line."""
    ok = lines.where(F.col("line").contains("\\"))
    return ok.select(F.regexp_extract("line", _LAST_BACKSLASH, 1).alias("name"),
                     F.regexp_extract("line", _LAST_BACKSLASH, 2).alias("label"))


def regroup_trend_export(lines: DataFrame) -> DataFrame:
    """Group exported names by label: names sorted and distinct, largest group first."""
    return group_by_label(split_trend_export(lines))


def read_trend_export(spark: SparkSession, path: str) -> DataFrame:
    return regroup_trend_export(sinks.read_lines(spark, path))


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited files, naming columns from the header line and inferring their types.

    Every file under ``path`` (sub-folders included) starts with the header.
    Fields may be quoted, with quotes inside doubled; ``yyyy-mm-dd`` values
    become dates.  A column with other text in it, such as ``N/A`` among
    prices, stays text.

    Inference costs an extra pass over the file; declared schemas are
    preferred for production loads.
    """
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep).option("escape", '"')
            .option("recursiveFileLookup", True).csv(path))
