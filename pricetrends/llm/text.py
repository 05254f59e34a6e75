"""Pieces of text handling that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Words are runs of anything but ASCII white space; bytes.split() cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def fold_bucket(id_col: str, buckets: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``buckets``; NULL ids count as the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % buckets


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each piece.

    Python objects made from a piece then stay small however long the texts
    of a batch are; a single longer text is a piece of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        rows_left, start = batch.num_rows, 0
        while rows_left:
            take, size = 0, 0
            while take < rows_left and (take == 0 or size < max_bytes):
                step = min(64, rows_left - take)
                size += texts.slice(start + take, step).nbytes
                take += step
            yield batch.slice(start, take)
            start, rows_left = start + take, rows_left - take


def word_count(text: str) -> Column:
    """Number of words as a long; a NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
