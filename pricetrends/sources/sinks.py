"""Writers for reports, and readers of what they wrote.

Every writer publishes a new version folder under the output folder it is
given (see :func:`pricetrends.session.new_version_dir`) and returns its path;
nothing is deleted.  :func:`pricetrends.session.point_table` gives the current
version a fixed name.
Rows are written after a global range-partitioned sort when the order
matters, so part files follow one another in that order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pricetrends.session import new_version_dir

HIVE_FIELD_SEP = "\x01"  # Hive's default field delimiter
HIVE_NULL = "\\N"        # Hive's default text for NULL
HIVE_ITEM_SEP = "\x02"   # Hive's default delimiter between items of a list


def write_delimited(df: DataFrame, base: str, sep: str = HIVE_FIELD_SEP) -> str:
    """One text line per row, fields joined by ``sep``; returns the version path.

    Text is written as it is, outer spaces too.  NULL is written as ``\\N``
    and so differs from an empty field.
    """
    path = new_version_dir(base)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(HIVE_NULL)) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = HIVE_FIELD_SEP) -> DataFrame:
    """Rows that :func:`write_delimited` wrote; a field that does not fit its type is NULL."""
    fields = spark.read.option("lineSep", "\n").text(path).select(F.split("value", re.escape(sep), -1).alias("fields"))
    return fields.select(*[
        F.nullif(F.get("fields", F.lit(i)), F.lit(HIVE_NULL)).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema)])


def write_lines(df: DataFrame, base: str, column: str = "line") -> str:
    """Write one string column as plain text lines; returns the version path."""
    path = new_version_dir(base)
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` from 1 and ``line`` of lines written in order, one part file after the other.

    Numbers come from the place in the files: a small table of line counts
    gives each file its first number.  A part file is read as one value.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.split(F.rtrim("value", F.lit("\n")), "\n", -1).alias("lines")).where(F.col("lines") != F.array(F.lit("")))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.size("lines").alias("n")).select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return files.join(F.broadcast(starts), "file").select("start", F.posexplode("lines").alias("at", "line")).select(
        (F.col("start") + F.col("at") + 1).cast("long").alias("line_no"), "line")


def write_tsv_with_list(df: DataFrame, base: str, list_column: str, other: str) -> str:
    """Tab-separated export of ``list_column`` (joined by ``\\x02``) and ``other``; returns the version path."""
    line = F.concat(F.array_join(F.col(list_column), HIVE_ITEM_SEP), F.lit("\t"), F.col(other))
    return write_lines(df.select(line.alias("line")), base)
