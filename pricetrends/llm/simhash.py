"""Near-duplicate texts by SimHash, found through a segment-popcount embedding.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it.  Texts are linked when their fingerprints differ in few bits.
Each fingerprint is mapped to the bit counts of its 32 two-bit segments;
the Manhattan distance of two such vectors never exceeds the number of bits
in which the fingerprints differ.  The vectors are joined on a grid: the
segments form slabs, two vectors within distance d agree on all but d of
them, and every choice of the slabs that agree is one cell coordinate.
Candidates from one cell are kept if their Manhattan distance allows it and
then verified bit by bit.

Equal fingerprints are one point of the grid, however many texts share
them.  Cells with very many points (large groups of near copies) are not
paired up: their fingerprints meet at the values that differ from them in
half the allowed bits, which links exactly the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from pricetrends.llm.text import slices
from pricetrends.operators.components import connected_components
from pricetrends.session import stored

SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Low bit of each of the 32 two-bit segments.
LOW = 0x5555555555555555
#: Points in a cell that are still compared pair by pair.
CROWDED = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number; 0 without words."""
    words = text.encode().translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())),
                         np.uint64, len(starts))
    # How many hashes have each bit: counted through the 256 values of each byte.
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = [np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)] if len(hashes) > 256 else \
        np.unpackbits(octets, axis=1, bitorder="little").reshape(-1, 8, 8).sum(axis=0)
    bits = np.ravel(counts) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every row; NULL and empty texts have 0."""
    kind = docs.schema[row_id].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = np.array([fingerprint(t, shingle) for t in part.column(text).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(row_id), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(row_id), F.col(text)).mapInArrow(run, schema)


def _popcounts(value: Column) -> Column:
    """Bit counts (0, 1 or 2) of all two-bit segments, each in its own two bits."""
    high = F.shiftrightunsigned(value, 1)
    return value.bitwiseXOR(high).bitwiseAND(F.lit(LOW)).bitwiseOR(
        F.shiftleft(value.bitwiseAND(high).bitwiseAND(F.lit(LOW)), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Sum of the differences of all segment counts: an odd one is 1, an even one 2."""
    changed = a.bitwiseXOR(b)
    return F.bit_count(changed.bitwiseAND(F.lit(LOW))) + 2 * F.bit_count(
        F.shiftrightunsigned(changed, 1).bitwiseAND(F.bitwise_not(changed)).bitwiseAND(F.lit(LOW)))


def _cell_masks(distance: int) -> list[int]:
    """Masks of the slabs that agree: three of ``distance`` + 3, in every choice."""
    slabs = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(32), distance + 3)]
    masks = [sum(chosen) for chosen in combinations(slabs, 3)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def links(points: DataFrame, distance: int) -> DataFrame:
    """``src``, ``dst``: pairs of ids that join all fingerprints within ``distance`` bits into the right groups.

    ``points`` holds distinct values of ``fingerprint`` with an ``id`` each.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _cell_masks(distance)])
    cells = points.select("id", "fingerprint", _popcounts(F.col("fingerprint")).alias("counts"), F.posexplode(masks).alias("choice", "mask"))
    cells = cells.select("choice", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "id", "fingerprint", "counts")
    shared = cells.groupBy("choice", "cell").agg(F.count(F.lit(1)).alias("points")).where("points > 1")
    met = stored(cells.join(shared, ["choice", "cell"]), "shared-cells")
    few = met.where(F.col("points") <= CROWDED)
    other = few.select("choice", "cell", *[F.col(c).alias(f"{c}2") for c in ("id", "fingerprint", "counts")])
    pairs = few.join(other, ["choice", "cell"]).where(
        (F.col("fingerprint") < F.col("fingerprint2"))
        & (_manhattan(F.col("counts"), F.col("counts2")) <= distance)
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= distance))
    crowd = met.where(F.col("points") > CROWDED).select("id", "fingerprint").distinct()
    return pairs.select(F.col("id").alias("src"), F.col("id2").alias("dst")).unionByName(_meeting(crowd, distance))


def _meeting(points: DataFrame, distance: int) -> DataFrame:
    """Links of crowded cells: fingerprints within ``distance`` share a value half-way between them.

    Each value is met by at most 65 fingerprints (one bit around it), so no
    group grows with the data.
    """
    if distance != 2:
        raise ValueError("crowded cells are linked through values one bit away, for a distance of 2")
    flips = [0, *[1 << b for b in range(63)], -2**63]
    near = points.select("id", F.explode(F.transform(F.array(*[F.lit(f).cast("long") for f in flips]),
                                                     lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    met = near.groupBy("value").agg(F.min("id").alias("src"), F.collect_list("id").alias("all")).where(F.size("all") > 1)
    return met.select("src", F.explode("all").alias("dst")).where("src != dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The id, ``fingerprint`` (a long) and ``component_id`` of every row.

    ``component_id`` is the smallest id that links reach.  Rows without
    words share the fingerprint 0 and are linked like any others.  A row
    with a NULL id takes part through its fingerprint and never names a
    component that has an id.
    """
    prints = stored(fingerprints(docs, shingle, text, row_id), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    found = connected_components(links(points.where("id IS NOT NULL"), distance))
    groups = points.join(found, points["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(row_id), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, NULL ids last.

    Rows are told apart by id and text; rows that repeat both stay or go together.
    """
    row = F.struct(F.col(row_id).isNull().alias("unknown"), F.coalesce(F.col(row_id).cast("long"), F.lit(0)).alias("id"),
                   F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    found = near_duplicates(docs.select(row.alias("row"), F.col(text).alias("text")), shingle, distance, "text", "row")
    others = found.where("row <> component_id").select(F.col("row").alias("_other"))
    return docs.join(others, row == F.col("_other"), "left_anti")
