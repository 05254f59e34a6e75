"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Besides a weight, every feature has a short vector; the product of two
features' vectors is the weight of their pair.  All pairs are summed in
linear time, as half the difference between the square of the weighted sum
of vectors and the sum of their squares.

Features of a text are its words (hashed to ``WORD_FEATURES`` buckets, with
damped counts), shares of its character classes, lengths of words and lines,
repetition of words, and the recorded number of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pricetrends.llm.text import slices
from pricetrends.llm.words import hashed, utf8

WORD_FEATURES = 2**14
#: Byte values by class: capitals, small letters, digits, sentence marks, other ASCII marks, line ends, other white space, beyond ASCII.
_CLASS = np.select(
    [(b := np.arange(256)) >= 128, (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57),
     np.isin(b, [*b".,;:'\"!?-()"]), b == 10, np.isin(b, [9, 11, 12, 13, 32])],
    [7, 0, 1, 2, 3, 5, 6], default=4)
STRUCTURE = 16


@dataclass
class Features:
    """Sparse rows: values ``x`` of features ``at``, row by row from ``first``."""

    at: np.ndarray
    x: np.ndarray
    first: np.ndarray


def features(texts: pa.Array, recorded: pa.Array) -> Features:
    """Features of each text; ``recorded`` is its number of characters as the table has it, or NULL."""
    words, (raw, offsets) = hashed(texts), utf8(texts)
    rows, size = len(texts), np.diff(offsets)
    of = np.repeat(np.arange(rows), size)
    share = np.bincount(of * 8 + _CLASS[raw], minlength=rows * 8).reshape(rows, 8) / np.maximum(size, 1)[:, None]
    count = np.diff(words.first)
    row = np.repeat(np.arange(rows), count)
    bucket = (words.hashes >> np.uint64(50)).astype(np.int64)
    pair, times = np.unique(row * WORD_FEATURES + bucket, return_counts=True)
    row_of, at = pair // WORD_FEATURES, pair % WORD_FEATURES
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(row_of, value * value, rows))
    letters = words.ends - words.starts
    capital = np.zeros(len(raw) + 1)
    np.cumsum(_CLASS[raw] == 0, out=capital[1:])
    marks = np.zeros(len(raw) + 1)
    np.cumsum(_CLASS[raw] == 4, out=marks[1:])

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, rows) / np.maximum(count, 1)

    told = np.nan_to_num(recorded.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False))
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))[:len(row)]
    dense = np.column_stack([
        share, np.log1p(count) / 8, np.log1p(np.maximum(told, 0)) / 10, np.minimum(per_word(letters), 40) / 10,
        np.bincount(row_of, minlength=rows) / np.maximum(count, 1),
        per_word(capital[words.ends] - capital[words.starts] > 1), per_word(marks[words.ends] > marks[words.starts]),
        per_word(again), np.ones(rows)])
    all_at = np.concatenate([at, np.tile(WORD_FEATURES + np.arange(STRUCTURE), rows)])
    all_x = np.concatenate([value / np.maximum(norm, 1e-9)[row_of], dense.ravel()])
    all_row = np.concatenate([row_of, np.repeat(np.arange(rows), STRUCTURE)])
    order = np.argsort(all_row, kind="stable")
    return Features(all_at[order], all_x[order], np.searchsorted(all_row[order], np.arange(rows)))


@dataclass
class Machine:
    """``weight`` of each feature and, in the columns after it, its vector."""

    table: np.ndarray
    offset: float

    def sums(self, f: Features) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each row, and its weighted sum of vectors."""
        terms = self.table[f.at] * f.x[:, None]
        total = np.add.reduceat(terms, f.first)
        squares = np.add.reduceat(terms[:, 1:] ** 2, f.first)
        return self.offset + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1), total[:, 1:]

    def score(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(f)[0], -30, 30)))


def _part(f: Features, rows: np.ndarray) -> Features:
    ends = np.append(f.first[1:], len(f.at))
    sizes = ends[rows] - f.first[rows]
    first = np.cumsum(sizes) - sizes
    take = np.repeat(f.first[rows] - first, sizes) + np.arange(sizes.sum())
    return Features(f.at[take], f.x[take], first)


def fit(f: Features, labels: np.ndarray, factors: int = 6, steps: int = 400, batch: int = 256,
        rate: float = 0.03, decay: float = 1e-5, seed: int = 3) -> Machine:
    """Minimise the logistic loss by AdaGrad, in as many steps for few labels as for many."""
    rng = np.random.default_rng(seed)
    table = np.hstack([np.zeros((WORD_FEATURES + STRUCTURE, 1)), rng.normal(0, 0.05, (WORD_FEATURES + STRUCTURE, factors))])
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine, seen = Machine(table, float(np.log(share / (1 - share)))), np.full(table.shape, 1e-4)
    for _ in range(steps):
        rows = rng.choice(len(labels), min(batch, len(labels)), replace=False)
        part = _part(f, rows)
        margin, total = machine.sums(part)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]
        sizes = np.diff(np.append(part.first, len(part.at)))
        push = np.repeat(error, sizes) * part.x / len(rows)
        used, where = np.unique(part.at, return_inverse=True)
        v = table[part.at, 1:]
        slope = np.column_stack([push, push[:, None] * (np.repeat(total, sizes, axis=0) - v * part.x[:, None])])
        grad = np.column_stack([np.bincount(where, slope[:, i], len(used)) for i in range(slope.shape[1])]) + decay * table[used]
        seen[used] += grad**2
        table[used] -= rate * grad / np.sqrt(seen[used])
    return machine


def train(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 12_000, text: str = "text",
          recorded: str = "n_chars", row_id: str = "doc_id") -> Machine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or an id are left out; of repeated ids the smallest
    label counts.  Without any labelled document the score is 0.5 for all.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(row_id).isNotNull()).groupBy(row_id).agg(F.min(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64(row_id), row_id).limit(max_rows)
    # At most max_rows ids and labels are broadcast, and as many texts come to the driver in Arrow batches.
    rows = docs.select(row_id, text, F.col(recorded).cast("double").alias("_recorded")).join(F.broadcast(chosen), row_id)
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("at", T.ArrayType(T.IntegerType())),
                           T.StructField("x", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            f = features(part.column(text), part.column("_recorded"))
            bounds = pa.array(np.append(f.first, len(f.at)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                part.column("_label").cast(pa.float64()), pa.ListArray.from_arrays(bounds, pa.array(f.at.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(f.x.astype(np.float32)))], ["label", "at", "x"])

    got = rows.mapInArrow(run, schema).toArrow().combine_chunks()
    if not got.num_rows:
        return Machine(np.zeros((WORD_FEATURES + STRUCTURE, 2)), 0.0)
    at, x = got["at"].combine_chunks(), got["x"].combine_chunks()
    sizes = np.diff(at.offsets.to_numpy())
    return fit(Features(at.flatten().to_numpy().astype(np.int64), x.flatten().to_numpy().astype(float), np.cumsum(sizes) - sizes),
               np.clip(got["label"].to_numpy(), 0, 1))


def scored(docs: DataFrame, machine: Machine, text: str = "text", recorded: str = "n_chars", score: str = "score") -> DataFrame:
    """``docs`` plus the ``score`` of every whole text, from 0 to 1; it replaces an input column of that name.

    NULL texts count as empty and get the score of one.  A NULL number of
    characters counts as 0.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() != score.lower()]
    schema = T.StructType([*kept, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = shared.value.score(features(part.column(text), part.column(recorded)))
            yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], pa.array(found)], schema.names)

    return docs.mapInArrow(run, schema)
