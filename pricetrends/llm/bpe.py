"""Byte-pair encoding and decoding with a public vocabulary, in batched numpy merge rounds.

The symbols of many words lie in one flat array.  In each round the ranks of
all neighbouring pairs are found by binary search over the vocabulary's
sorted pair keys, and every word merges its lowest-rank pair, from left to
right, until no pair of any word is in the vocabulary.  Distinct words are
merged once for each batch; the most recent ones are remembered.

Texts are prepared as the vocabulary file asks: special tokens in a text stay
whole, the rest is put into composed form (NFC), white space and letter case
are folded, and words are cut by the file's pattern.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from pricetrends.llm.text import slices

#: Words remembered by a Python worker between batches, at most.
REMEMBERED = 100_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself where printable, else the next code point from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Tables of one tokenizer file, read once for each worker."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, steps = told["model"], told["pre_tokenizer"]["pretokenizers"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.names = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in told["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        letters = byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([ids[letters[b] + end] for b in range(256)], dtype=np.int64)
        self.size = 1 + max(self.names)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], dtype=np.int64)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        self.remembered: dict[str, np.ndarray] = {}

    def prepare(self, text: str) -> list[str]:
        # Letters are folded one by one, so a final sigma stays an ordinary one.
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(folded)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one array, and the number of ids of each word."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        spot = np.arange(len(symbols))
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        while len(symbols):
            # Ranks of the pair that begins at each symbol; the last symbol of a word begins none.
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], none), none)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            count = np.diff(np.append(first, len(symbols)))
            going = np.repeat(lowest < none, count)
            hit = (rank == np.repeat(lowest, count)) & going
            # In a run such as aaa the pairs overlap: every other one merges, from the left.
            where = np.flatnonzero(hit)
            if len(where) > 1 and (np.diff(where) == 1).any():
                start = np.append(True, np.diff(where) != 1)
                run = np.maximum.accumulate(np.where(start, np.arange(len(where)), 0))
                where = where[(np.arange(len(where)) - run) % 2 == 0]
            symbols[where] = self.merged[at[where]]
            stays = going.copy()
            stays[where + 1] = False
            if not going.all():
                finished.append((spot[~going], symbols[~going]))
            symbols, word, spot = symbols[stays], word[stays], spot[stays]
        if not finished:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        spots = np.concatenate([s for s, _ in finished])
        order = np.argsort(spots)
        counts = np.diff(np.searchsorted(spots[order], np.append(0, ends)))
        return np.concatenate([s for _, s in finished])[order].astype(np.int32), counts

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; none for NULL."""
        pieces: list[str] = []
        counts = []
        for text in texts:
            before = len(pieces)
            if text and self.special_pattern and any(s in text for s in self.special):
                for part in self.special_pattern.split(text):
                    pieces.extend([part] if part in self.special else self.prepare(part))
            elif text:
                pieces.extend(self.prepare(text))
            counts.append(len(pieces) - before)
        known = self.remembered
        fresh = [w for w in set(pieces) if w not in known and w not in self.special]
        if len(known) + len(fresh) > REMEMBERED:
            known.clear()
            fresh = [w for w in set(pieces) if w not in self.special]
        if fresh:
            ids, sizes = self.merge(fresh)
            known.update(zip(fresh, np.split(ids, np.cumsum(sizes)[:-1])))
        for name, i in self.special.items():
            known.setdefault(name, np.array([i], np.int32))
        if not pieces:
            return pa.array([[] for _ in texts], pa.list_(pa.int32()))
        found = [known[w] for w in pieces]
        flat = np.concatenate(found)
        tokens = np.cumsum(np.append(0, np.fromiter(map(len, found), np.int64, len(found))))
        offsets = tokens[np.cumsum([0, *counts])]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _appended(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*[f for f in df.schema.fields if f.name.lower() != name.lower()], T.StructField(name, kind)])


def _with_column(batch: pa.RecordBatch, schema: T.StructType, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [f.name for f in schema.fields]
    return pa.RecordBatch.from_arrays([values if n == name else batch.column(n) for n in names], names)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` plus the token ids of the whole ``text``, an empty list for NULL and empty texts.

    ``tokenizer`` is the path of a tokenizer file on the driver.  An input
    column named like the result is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = _appended(docs, ids, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for part in slices(batches, text, 1_000_000):
            yield _with_column(part, schema, ids, vocabulary.encode(part.column(text).to_pylist()))

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` plus the tokens of ``ids`` joined by spaces; NULL lists give an empty text.

    These are the vocabulary's own spellings, special tokens included, as
    the file names no decoder.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = _appended(docs, decoded, T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        names = pa.array([vocabulary.names.get(i, "") for i in range(vocabulary.size)])
        for part in slices(batches, ids, 2_000_000):
            lists = part.column(ids).fill_null([])
            counts = pc.list_value_length(lists)
            offsets = pa.array(np.append(0, np.cumsum(counts.to_numpy(zero_copy_only=False))).astype(np.int32))
            tokens = pa.ListArray.from_arrays(offsets, names.take(lists.flatten()))
            yield _with_column(part, schema, decoded, pc.binary_join(tokens, " "))

    return docs.mapInArrow(run, schema)
