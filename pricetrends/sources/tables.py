"""Typed tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pricetrends.schemas import COMPANIES, PRICE_UPDATES, PRICES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_prices_folder(spark: SparkSession, path: str) -> DataFrame:
    """Price rows from Parquet at ``path``; a ``year`` partition column is kept for pruning."""
    df = spark.read.parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICES.fields]
    if "year" in df.columns:
        cols.append(F.col("year").cast("int").alias("year"))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_prices_folder(spark, f"{folder.rstrip('/')}/prices.parquet")


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "companies"), COMPANIES)


def read_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "price_updates"), PRICE_UPDATES)


def read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw price text delivery: one row per text line (``line_id``, ``line``)."""
    return read_table(spark, folder, "price_lines").select(
        F.col("line_id").cast("long"), F.col("line").cast("string"))


def read_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing deliveries: ``line_id``, ``dialect`` (comma or semicolon), ``line``."""
    return read_table(spark, folder, "listing_lines").select(
        F.col("line_id").cast("long"), F.col("dialect").cast("string"), F.col("line").cast("string"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a ``line`` column, for deliveries stored as plain files."""
    return spark.read.text(path).withColumnRenamed("value", "line")
