"""Which files a table was read from, so that stored results know when they are out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, size and time of every file under ``paths``; no content is read."""
    return spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


def fingerprint(df: DataFrame) -> str | None:
    """A short text that changes when a file behind ``df`` is added, removed or rewritten; None without files."""
    paths = df.inputFiles()
    if not paths:
        return None
    found = list_files(df.sparkSession, paths).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}-{found[1] & (2 ** 64 - 1):016x}"
