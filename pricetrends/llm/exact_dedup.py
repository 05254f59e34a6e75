"""Exact deduplication of texts with a Bloom filter in front of the shuffle.

The first pass counts keys per filter cell and sets the bits of the cells
that two or more rows fell into.  The second pass tests every row against
those bits: a row whose bit is clear has no equal anywhere and passes
straight through; only the others are shuffled and compared by the SHA-256
of their text.  The filter errs on one side only, so a fuller filter costs
shuffled rows and never changes the result.

Texts are equal when they are identical after replacing each run of ASCII
white space by one space.  NULL texts count as empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.llm.text import SPACES
from pricetrends.session import stored

#: Cells of the filter, as a power of two.  Its 64-cell words are broadcast:
#: at most 2**20 rows of two longs, whatever the size of the corpus.
FILTER_BITS = 26


def text_key(text: str) -> Column:
    """SHA-256 (32 bytes) of the normalised text."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(plain, 256))


def _cell(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def repeated_cells(keys: DataFrame, key: str = "key", bits: int = FILTER_BITS) -> DataFrame:
    """``word``, ``mask``: the filter's set bits, 64 cells to a row."""
    counted = keys.select(_cell(key, bits).alias("cell")).groupBy("cell").count().where("count > 1")
    return counted.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("mask"))


def split_by_filter(rows: DataFrame, filter_words: DataFrame, key: str = "key",
                    bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` that certainly have no equal, and those that may have one."""
    if bits > 26:
        raise ValueError("the filter is broadcast; 2**26 cells are the most it may have")
    cell = _cell(key, bits)
    probed = rows.withColumns({"_word": F.shiftright(cell, 6), "_bit": (cell.bitwiseAND(F.lit(63))).cast("int")}).join(
        F.broadcast(filter_words.withColumnRenamed("word", "_word").withColumnRenamed("mask", "_mask")), "_word", "left")
    hit = F.coalesce(F.expr("shiftrightunsigned(_mask, _bit) & 1L"), F.lit(0)) == 1
    extra = ("_word", "_bit", "_mask")
    return probed.where(~hit).drop(*extra), probed.where(hit).drop(*extra)


def mark_duplicates(docs: DataFrame, text: str = "text", row_id: str = "doc_id", bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text.  Rows
    with a NULL id never keep a group that has an id; a group without any id
    has a NULL ``keep_id`` and all its rows are kept, as are all rows that
    repeat the kept id itself.  An empty table gives an empty result; other
    columns are ignored.
    """
    keys = stored(docs.select(F.col(row_id).alias("id"), text_key(text).alias("key")), "text-keys")
    single, maybe = split_by_filter(keys, repeated_cells(keys, bits=bits), bits=bits)
    # Counted before the join, so that a hot text arrives there as one row for each task.  Stored, so that the join
    # shuffles both sides anew and adaptive execution can split the rows of a hot text.
    groups = stored(maybe.groupBy("key").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    marked = single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "key").unionByName(
        maybe.join(groups, "key").select("id", "keep_id", "group_size", "key"))
    return marked.select(
        F.col("id").alias(row_id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("key")).alias("text_sha256"))


def keep_first(docs: DataFrame, text: str = "text", row_id: str = "doc_id", bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each text: the one with the smallest id, NULL ids last.

    Of rows that also repeat that id, one stays.  Rows travel whole, and
    only those that the filter points at are shuffled, after each task has
    reduced its own to one row for each text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key(text).alias("key"),
                       F.struct(F.col(row_id).isNull().alias("unknown"), F.col(row_id).alias("id")).alias("rank"))
    single, maybe = split_by_filter(rows, repeated_cells(rows, bits=bits), bits=bits)
    first = maybe.groupBy("key").agg(F.min_by("row", "rank").alias("row"))
    return single.select("row").unionByName(first.select("row")).select("row.*")


#: The same marks in plain SQL over ``documents``.
MARK_DUPLICATES_SQL = r"""
WITH k AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents),
g AS (SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM k GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM k JOIN g USING (text_sha256)
"""
