"""Distributed 1-based positions for a globally sorted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row under the total order ``order``.

    The rows are range-sorted across partitions and stored once (so the
    partitioning is fixed), each row keeps its index inside its partition, and
    a tiny table of per-partition counts gives every partition its offset.
    No step moves all rows into one task.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)).alias("_idx"),
    )
    sorted_rows = cut_lineage(sorted_rows)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + 1).cast("long")
    return numbered.select(*df.columns, position.alias(name))


def with_group_position(df: DataFrame, group: list[str], order: list, name: str = "position", size: str = "size") -> DataFrame:
    """Add ``name`` = 1-based rank within ``group`` (columns without NULL) and ``size`` = its rows.

    One distributed sort ranks all groups, so a large group is not sorted by one task.
    """
    placed = with_position(df, [*group, *order], name)
    starts = placed.groupBy(*group).agg(F.min(name).alias("_start"), F.count(F.lit(1)).alias(size))
    return placed.join(starts, group).withColumn(name, F.col(name) - F.col("_start") + 1).drop("_start")
