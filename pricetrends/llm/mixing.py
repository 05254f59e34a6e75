"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source gets a target number of words.  Where the target exceeds the
source, whole copies of it are taken first; the rest comes from a random
order of its documents, cut where the target is reached.  What is taken
from a source forms equal blocks, and every output shard must draw its
blocks as if all blocks had been shuffled together: a tree halves the
shards and draws, at each node, how many blocks of each source go left
from the multivariate hypergeometric distribution.  The quotas are exact,
so the shards then draw disjoint runs of each source's permuted blocks and
only shuffle their own rows.

Random choices come from hashes and a seed: the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricetrends.llm.text import word_count
from pricetrends.session import cut_lineage, stored

#: Documents are ordered within a source by a hash of so many bits, and searched so many at a time.
ORDER_BITS, STEP_BITS = 60, 5


@dataclass(frozen=True)
class Mix:
    """``weights`` go round the sources in code-point order, NULL last."""

    weights: Sequence[float] = (3, 1, 2)
    volume: float = 1.5          # words of the mix, as a multiple of all words
    most_repeats: float = 2.0    # a source's target, as a multiple of its words, at most
    shards: int = 16
    blocks_per_shard: int = 64
    last_rows: int = 1_000       # documents among which the cut of a source is made exactly
    seed: int = 7


def targets(sizes: Sequence[int], mix: Mix) -> list[float]:
    """Words to take from each source: shares by weight, the excess over a source's limit reshared."""
    weights = [float(mix.weights[i % len(mix.weights)]) for i in range(len(sizes))]
    limits = [mix.most_repeats * s for s in sizes]
    found, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    left = min(mix.volume * sum(sizes), sum(limits))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = [i for i in open_ if unit * weights[i] > limits[i]]
        for i in above or open_:
            found[i] = limits[i] if above else unit * weights[i]
            left -= found[i]
        open_ = [i for i in open_ if i not in set(above)] if above else []
    return found


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); rows differ by one block in total at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_blocks(part, left, rng), split_blocks(quotas - part, shards - left, rng)])


def _block_shards(wanted: Sequence[float], mix: Mix) -> list[list[int]]:
    """For each source, the shard that draws each of its blocks."""
    rng = np.random.default_rng(mix.seed)
    blocks = mix.shards * mix.blocks_per_shard
    total = sum(wanted) or 1.0
    quotas = np.array([max(1, round(blocks * w / total)) for w in wanted], dtype=np.int64)
    drawn = split_blocks(quotas, mix.shards, rng) if len(quotas) else np.zeros((mix.shards, 0), np.int64)
    return [rng.permutation(np.repeat(np.arange(mix.shards), drawn[:, i])).tolist() for i in range(len(quotas))]


def _first_fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one source's last documents, those that fit into what is left, in random order."""
    key, left = rows["key"].iloc[0], float(rows["rest"].iloc[0])
    places, fitting = rows.groupby("place")["size"].sum(), []
    for place, size in zip(places.index.tolist(), places.tolist()):
        if size <= left:
            fitting.append(place)
            left -= size
    return pd.DataFrame({"key": [key], "low": [rows["low"].iloc[0]], "width": [rows["width"].iloc[0]], "fitting": [fitting]})


def _cut(units: DataFrame, sources: DataFrame, last_rows: int) -> DataFrame:
    """``key``, ``low``, ``width``, ``fitting``: what to take of a source beyond whole copies.

    Documents placed below ``low`` are taken, and of the ``width`` places
    from there on those in ``fitting``.  Each round sums the words of 32
    ranges of a source's random order and goes on inside the one that holds
    the cut, until that has few documents.  So small a step leaves dozens of
    documents there, among which some fit even where a very long one does not.

    There is one cut for each source, which the driver holds anyway, so cuts
    travel to the documents, and a large source stays spread over tasks.
    """
    cut = sources.select("key", F.lit(0).cast("long").alias("low"), F.lit(2**ORDER_BITS).alias("width"), "rest", "rows")
    inside = (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + F.col("width"))
    for bits in range(ORDER_BITS - STEP_BITS, -1, -STEP_BITS):
        if (cut.agg(F.max("rows")).first()[0] or 0) <= last_rows:
            break
        ranges = (units.join(F.broadcast(cut.where(F.col("rows") > last_rows).drop("rows")), "key").where(inside)
                  .groupBy("key", "rest", "low", F.expr(f"(place - low) div {2**bits}L").alias("range"))
                  .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
        order = Window.partitionBy("key").orderBy("range")
        running = ranges.withColumns({"after": F.sum("words").over(order), "last": F.lead("range").over(order).isNull()})
        crossing = running.where((F.col("after") > F.col("rest")) | F.col("last")).groupBy("key").agg(
            F.min_by(F.struct("low", "rest", "range", "words", "after", "rows"), "range").alias("c"))
        cut = cut_lineage(cut.where(F.col("rows") <= last_rows).unionByName(crossing.select(
            "key", (F.col("c.low") + F.col("c.range") * F.lit(2**bits)).alias("low"), F.lit(2**bits).cast("long").alias("width"),
            (F.col("c.rest") - F.col("c.after") + F.col("c.words")).alias("rest"), F.col("c.rows").alias("rows"))))
    return units.join(F.broadcast(cut.drop("rows")), "key").where(inside).groupBy("key").applyInPandas(
        _first_fit, "key string, low long, width long, fitting array<long>")


def _key(source: str) -> Column:
    """Sources as join keys: NULL is a source of its own, apart from the empty name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _place(row_id: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(row_id)), 64 - ORDER_BITS)


def planned(docs: DataFrame, size: Column, mix: Mix = Mix(), source: str = "source", row_id: str = "doc_id") -> DataFrame:
    """One row for each source: its words, its target and which documents the mix takes how often.

    ``size`` counts a document's words.  The driver handles one row for each
    source, never documents.
    """
    spark = docs.sparkSession
    units = stored(docs.select(_key(source).alias("key"), _place(row_id, mix.seed).alias("place"),
                               size.cast("long").alias("size")), "mix-sizes")
    found = units.groupBy("key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["key"] == "", r["key"]))
    wanted = targets([r["words"] for r in found], mix)
    copies = [int(t // r["words"]) if r["words"] else 0 for t, r in zip(wanted, found)]
    table = pa.table({
        "key": pa.array([r["key"] for r in found], pa.string()),
        "source_size": pa.array([r["words"] for r in found], pa.int64()),
        "rows": pa.array([r["rows"] for r in found], pa.int64()),
        "target": pa.array(wanted, pa.float64()),
        "copies": pa.array(copies, pa.int64()),
        "rest": pa.array([t - c * r["words"] for t, c, r in zip(wanted, copies, found)], pa.float64()),
        "block_shard": pa.array(_block_shards(wanted, mix), pa.list_(pa.int64())),
    })
    sources = spark.createDataFrame(table)
    return stored(sources.join(_cut(units, sources, mix.last_rows), "key").drop("rows", "rest"), "mix-plan")


def taken(docs: DataFrame, plan: DataFrame, mix: Mix = Mix(), source: str = "source", row_id: str = "doc_id") -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` and ``shards``: the output shard of each copy taken, if any.

    Result columns replace input columns of the same name.  Rows that share
    source and id are taken equally often.
    """
    results = ("source_size", "target", "shards")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in results]
    joined = docs.select(F.struct(*kept).alias("row"), _key(source).alias("key"), _place(row_id, mix.seed).alias("place")).join(F.broadcast(plan), "key")
    once_more = (F.col("place") < F.col("low")) | (
        (F.col("place") < F.col("low") + F.col("width")) & F.array_contains("fitting", F.col("place")))
    times = F.col("copies") + once_more.cast("long")
    blocks = F.size("block_shard")
    shards = F.transform(F.sequence(F.lit(1).cast("long"), times), lambda i: F.element_at(
        "block_shard", (F.pmod(F.xxhash64(F.col("place"), i), blocks) + 1).cast("int")))
    return joined.select("row.*", "source_size", "target",
                         F.when(times > 0, shards).otherwise(F.array().cast("array<long>")).alias("shards"))


def mixed(docs: DataFrame, mix: Mix = Mix(), text: str = "text", source: str = "source", row_id: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard in random order.

    Tasks get ranges of this order, as many as the session's shuffles have, so
    they are even however large the mix is.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(source).alias("source"), F.col(row_id).alias("row_id"))
    placed = taken(rows, planned(docs, word_count(text), mix, source, row_id), mix, "source", "row_id")
    copies = placed.select("row", "row_id", F.posexplode("shards").alias("copy", "shard"))
    turn = F.xxhash64(F.lit(mix.seed), "row_id", "copy")
    return copies.withColumn("turn", turn).repartitionByRange("shard", "turn").sortWithinPartitions("shard", "turn").select("row.*")
