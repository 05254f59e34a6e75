"""Language identification by unigram pieces, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public
vocabulary.  A word can be cut into pieces in many ways; its probability is
the sum over all of them, which a forward pass over the word gives without
listing any.  Piece probabilities are fitted by expectation-maximisation on
the words of a sample of documents of each language.

Words are runs of letters, taken as bytes: a-z after folding A-Z, and
everything beyond ASCII.  Long words count as several of at most ``LONGEST``
bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from pricetrends.llm.bpe import byte_letters
from pricetrends.llm.text import slices
from pricetrends.llm.words import hashed

#: Bytes of a piece and of a word, at most.
PIECE, LONGEST = 6, 32
UNKNOWN = "und"
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[97:123] = False
NOT_LETTER[128:] = False


@dataclass
class Pieces:
    """Sorted ``keys`` (the bytes of each piece as a number) by length, and a row of probabilities for each."""

    languages: list[str]
    keys: list[np.ndarray]
    first: list[int]           # where the rows of each length begin
    table: np.ndarray          # pieces by languages; the last row is 0, for what is no piece


def vocabulary(tokenizer: str) -> list[bytes]:
    """The letter pieces of a tokenizer file, and all single bytes of letters."""
    with open(tokenizer, encoding="utf-8") as file:
        model = json.load(file)["model"]
    octet = {letter: b for b, letter in byte_letters().items()}
    end = model["end_of_word_suffix"] or ""
    found = {bytes([b]) for b in range(256) if not NOT_LETTER[b]}
    for token in model["vocab"]:
        piece = bytes(octet[c] for c in token.removesuffix(end))
        if 0 < len(piece) <= PIECE and not any(NOT_LETTER[b] for b in piece):
            found.add(piece)
    return sorted(found)


def _empty(pieces: list[bytes], languages: list[str]) -> Pieces:
    keys = [np.array(sorted(int.from_bytes(p, "little") for p in pieces if len(p) == n), np.int64) for n in range(1, PIECE + 1)]
    first = np.cumsum([0, *map(len, keys)])
    return Pieces(languages, keys, first.tolist(), np.zeros((first[-1] + 1, len(languages))))


class Lattice:
    """All pieces at all places of many words; ``data`` holds their bytes, one word after the other."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, pieces: Pieces):
        order = np.argsort(-lengths, kind="stable")
        self.order, self.lengths, self.pieces = order, lengths[order], pieces
        self.starts = (np.cumsum(lengths) - lengths)[order]
        # A word has a node before each of its bytes and one after the last.
        self.nodes = self.starts + order
        self.total = len(data) + len(lengths)
        key, padded = np.zeros(len(data), np.int64), np.append(data, np.zeros(PIECE, np.uint8)).astype(np.int64)
        self.at = []
        for n, known in enumerate(pieces.keys, 1):
            key = key | padded[n - 1:n - 1 + len(data)] << (8 * (n - 1))
            where = np.minimum(np.searchsorted(known, key), max(0, len(known) - 1))
            hit = known[where] == key if len(known) else np.zeros(len(key), bool)
            self.at.append(np.where(hit, pieces.first[n - 1] + where, pieces.first[-1]))

    def _steps(self) -> Iterator[tuple[int, int]]:
        for place in range(1, int(self.lengths[0]) + 1 if len(self.lengths) else 1):
            yield place, int(np.searchsorted(-self.lengths, -place, side="right"))

    def forward(self) -> np.ndarray:
        """By node and language, the probability of the bytes before it."""
        table, sums = self.pieces.table, np.zeros((self.total, self.pieces.table.shape[1]))
        sums[self.nodes] = 1
        for place, live in self._steps():
            node, start = self.nodes[:live] + place, self.starts[:live] + place
            sums[node] = sum(sums[node - n] * table[self.at[n - 1][start - n]] for n in range(1, min(PIECE, place) + 1))
        return sums

    def expected(self, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that occur ``counts`` times (words by languages)."""
        table, before, after = self.pieces.table, self.forward(), np.zeros((self.total, counts.shape[1]))
        ends = self.nodes + self.lengths
        after[ends] = counts[self.order] / np.maximum(before[ends], 1e-300)
        used = np.zeros(table.shape)
        for place, live in reversed(list(self._steps())):
            node, start = self.nodes[:live] + place, self.starts[:live] + place
            for n in range(1, min(PIECE, place) + 1):
                piece = self.at[n - 1][start - n]
                flow = after[node] * table[piece]
                for k in range(used.shape[1]):
                    used[:, k] += np.bincount(piece, flow[:, k] * before[node - n, k], len(used))
                after[node - n] += flow
        return used

    def word_logs(self) -> np.ndarray:
        """Log probability of each word by language, in the words' own order."""
        out = np.empty((len(self.order), self.pieces.table.shape[1]))
        out[self.order] = np.log(np.maximum(self.forward()[self.nodes + self.lengths], 1e-300))
        return out


def _cut(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of parts of at most LONGEST bytes, and the word of each part."""
    sizes = ends - starts
    parts = -(-sizes // LONGEST)
    word = np.repeat(np.arange(len(starts)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    return starts[word] + nth * LONGEST, np.minimum(LONGEST, sizes[word] - nth * LONGEST), word


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def _folded(text: str) -> Column:
    return F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def train(docs: DataFrame, tokenizer: str, sample: int = 400, rounds: int = 4, text: str = "text",
          lang: str = "lang", row_id: str = "doc_id") -> Pieces:
    """Fit on about ``sample`` documents of each language, chosen by a hash of their id.

    Rows without a text or a language are left out.  The driver gets one row
    for each language and the sample's distinct words.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    pieces = _empty(vocabulary(tokenizer), sorted(sizes))
    if not sizes:
        return pieces
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64(row_id, F.lit("language sample")), F.lit(10**9)) / 10**9
    words = known.where(draw < share[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.explode(F.split(_folded(text), r"[\x00-\x60\x7B-\x7F]+")).alias("word"))
    got = words.where("word <> ''").groupBy("word", "lang").count().toArrow()
    raw = [w.encode() for w in got["word"].to_pylist()]
    place = {k: i for i, k in enumerate(pieces.languages)}
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    ends = np.cumsum(lengths)
    starts, sizes_, word = _cut(ends - lengths, ends)
    counts = np.zeros((len(word), len(place)))
    counts[np.arange(len(word)), np.array([place[k] for k in got["lang"].to_pylist()], int)[word]] = got["count"].to_numpy()[word]
    data = np.frombuffer(b"".join(raw), np.uint8)
    # All pieces start equal; what no word uses keeps a small share.
    pieces.table[:-1] = 1 / (len(pieces.table) - 1)
    for _ in range(rounds):
        used = Lattice(_gather(data, starts, sizes_), sizes_, pieces).expected(counts)[:-1] + 0.01
        pieces.table[:-1] = used / used.sum(axis=0)
    return pieces


def identified(docs: DataFrame, pieces: Pieces, text: str = "text", predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` plus the likeliest language of every whole text and its probability among those learned.

    Texts that are NULL or have no letter get ``und`` and 0, as do all texts
    when no language was learned.  Of equally likely languages the first by
    name counts.  Result columns replace input columns of the same name.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() not in (predicted.lower(), score.lower())]
    schema = T.StructType([*kept, T.StructField(predicted, T.StringType()), T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for part in slices(batches, text, 2_000_000):
            texts = part.column(text)
            words = hashed(texts, NOT_LETTER)
            _, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            starts, lengths, whole = _cut(words.starts[sample], words.ends[sample])
            logs = np.zeros((len(sample), len(learned.languages)))
            np.add.at(logs, whole, Lattice(_gather(words.data, starts, lengths), lengths, learned).word_logs())
            count = np.diff(words.first)
            row = np.repeat(np.arange(len(texts)), count)
            total = np.column_stack([np.bincount(row, logs[word, k], len(texts)) for k in range(logs.shape[1])]) \
                if learned.languages else np.zeros((len(texts), 1))
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            # Bytes beyond ASCII may be signs rather than letters.
            letters = [bool(n) and bool(learned.languages) and any(map(str.isalpha, texts[i].as_py())) for i, n in enumerate(count)]
            yield pa.RecordBatch.from_arrays([
                *[part.column(f.name) for f in kept],
                pa.array([learned.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], pa.string()),
                pa.array(np.where(letters, 1 / odds.sum(axis=1), 0.0))], schema.names)

    return docs.mapInArrow(run, schema)
