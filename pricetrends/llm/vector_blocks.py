"""Whole-number vectors, packed into blocks that meet one pair at a time.

A search compares every query with every row.  Rows are dealt evenly into
shards and queries into blocks, each packed into one value, and a task gets
one shard and one block; no single vector is repeated for each pair.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.session import stored

#: Vectors in a shard and in a block of queries.
ROWS = 20_000


def usable(vector: str) -> Column:
    """Vectors without NULL, infinite or undefined parts."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole(vectors: pd.Series, scale: int) -> np.ndarray:
    """The parts of each vector times ``scale``, rounded down: one matrix of whole numbers held as doubles."""
    return np.floor(scale * np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1))


def check_exact(queries: np.ndarray, vectors: np.ndarray) -> None:
    """Doubles hold a score and the place of its row in one number up to 2^53; larger products are refused."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    if longest[0] * longest[1] * (len(vectors) + 1) >= 2.0 ** 52:
        raise ValueError("vector parts are too large for exact scores; use a smaller scale or fewer rows in a shard")


def packed(rows: DataFrame, pack: Callable[[pd.DataFrame], dict], size: int, name: str) -> DataFrame:
    """``dims``, ``part``, ``parts`` and ``body``: blocks of up to about ``size`` rows of equally long vectors.

    ``rows`` have a column ``vector``; ``pack`` turns the rows of a block into
    what tasks need of them.  Rows are dealt in turn, so that no id, label or
    repeated vector makes one block larger than others.
    """
    dealt = stored(rows.select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("turn")), name)
    counts = dealt.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": block["dims"].iloc[:1], "part": block["part"].iloc[:1], "parts": block["parts"].iloc[:1],
                             "body": [pickle.dumps(pack(block))]})

    blocks = dealt.join(counts, "dims").withColumn("part", F.pmod(F.xxhash64("turn"), F.col("parts")).cast("int"))
    return stored(blocks.groupBy("dims", "part").applyInPandas(run, "dims int, part int, parts int, body binary"), f"{name}-blocks")


def pairs(shards: DataFrame, queries: DataFrame, search: Callable[[dict, dict], pd.DataFrame], schema: str,
          first: int = 0, last: int | None = None) -> DataFrame:
    """What ``search`` finds for each block of queries in each shard of equally long vectors.

    With ``first`` and ``last``, a block meets only its shards from turn
    ``first`` up to ``last``, the turns of block b starting at shard b.
    """
    def met(own: DataFrame, other: DataFrame, shard: Column, block: Column, shards_there: Column) -> DataFrame:
        counts = other.select("dims", F.col("parts").alias("others")).distinct()
        turn = F.pmod(shard - block, shards_there)
        now = turn >= first if last is None else (turn >= first) & (turn < last)
        return (own.join(counts, "dims").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).where(now)
                .select("dims", shard.alias("shard"), block.alias("block"), "body"))

    keys = ["dims", "shard", "block"]
    left = met(shards, queries, F.col("part"), F.col("other"), F.col("parts"))
    right = met(queries, shards, F.col("other"), F.col("part"), F.col("others"))

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return search(pickle.loads(shard["body"].iloc[0]), pickle.loads(block["body"].iloc[0]))

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)
