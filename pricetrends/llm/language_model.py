"""Scores of texts under a hierarchical Pitman-Yor language model.

Each word is the context of the word after it, and has a restaurant whose
customers are the words that followed it; the end of a text is the context
of the first word of a text.  All restaurants share one parent, the
restaurant of words without context: every table of a context is a customer
there.  The parent's own parent gives each word of the vocabulary, and one
unseen word, the same probability.

How many tables serve a word is not observed.  It is sampled by Gibbs sweeps:
given the totals of all restaurants, the pairs of context and word are
independent, so a sweep draws every pair's tables in one pass and returns new
totals.  The last sweep draws several times, and the probabilities are averaged.

Pairs and words are counted, sampled and looked up in joins: neither the
driver nor a task holds the vocabulary.  Frequent words, a bounded number,
are known to every task and stand for themselves by a short number.  Most
pairs occur once.  Such a pair always has one table, and a document that the
model learned from needs no look-up to know it: any pair of its own that is
not listed as frequent occurred once.  So these pairs are counted, but kept
only where another document may ask for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.taskcontext import TaskContext

from pricetrends.llm.seating import seated
from pricetrends.llm.text import slices
from pricetrends.llm.words import hashed, mixed_bits
from pricetrends.session import discard, stored

DISCOUNT, STRENGTH = 0.7, 10.0
#: Most frequent words, and most frequent pairs, that every task holds, at most; the others are joined.
COMMON = 1_000_000
#: Bits that hold the place of a common word.
BITS = 20
#: Rare words and pairs are looked up in so many rounds, each with its share of them, so that few are shuffled at once.
ROUNDS = 2
#: The token after the last word of a text, and before the first.
END = np.uint64(0x5BD1E995 << 6)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text's tokens begin (one entry more than texts)."""
    words = hashed(texts)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


class Places:
    """Finds numbers among a fixed set of ``keys``, by a hash of a few bits that says where to look first."""

    def __init__(self, keys: np.ndarray):
        buckets = self._buckets(keys)
        #: How the given keys were put in order.
        self.order = np.argsort(buckets, kind="stable")
        self.keys = keys[self.order]
        self.starts = np.searchsorted(buckets[self.order], np.arange((1 << BITS) + 1)).astype(np.int32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"order": None}

    @staticmethod
    def _buckets(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        buckets = self._buckets(keys)
        at, end = self.starts[buckets], self.starts[buckets + 1]
        found = np.full(len(keys), -1)
        live = np.flatnonzero(at < end)
        while len(live):
            here = at[live]
            same = self.keys[here] == keys[live]
            found[live[same]] = here[same]
            at[live] += 1
            live = live[~same & (here + 1 < end[live])]
        return found


def numbered(hashes: np.ndarray, common: Places) -> np.ndarray:
    """The place of each word among the ``common`` ones, or a negative number made of its hash."""
    at = common.find(hashes)
    return np.where(at >= 0, at, (hashes | np.uint64(1 << 63)).view(np.int64))


def _contexts(words: np.ndarray, first: np.ndarray, end: np.int64) -> np.ndarray:
    """The token directly before each token; the end of a text comes before its first word."""
    before = np.append(end, words[:-1])
    before[first[:-1]] = end
    return before


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair: both places for common words, else a negative hash."""
    keys = contexts << BITS | words
    far = np.flatnonzero((contexts < 0) | (words < 0))
    mixed = mixed_bits(mixed_bits(contexts[far].view(np.uint64) + np.uint64(1)) + words[far].view(np.uint64))
    keys[far] = (mixed | np.uint64(1 << 63)).view(np.int64)
    return keys


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words, counts = np.unique(tokens(part.column(text))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    # Each batch has a word once, so there is little left to add up before the exchange.
    return docs.select(text).mapInArrow(run, "word long, n long").repartition("word").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_counts(docs: DataFrame, text: str, shared: Broadcast, whole: bool) -> DataFrame:
    """``context``, ``word`` and ``n``, how often the rows marked ``learned`` have them together.

    Pairs of common words that occur once are left out, unless other rows have them or the model is to be ``whole``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        end = numbered(np.array([END]), common)[0]
        for part in slices(batches, text):
            found, first = tokens(part.column(text))
            words = numbered(found, common)
            before = _contexts(words, first, end)
            keys = pair_keys(before, words)
            order = np.argsort(keys)
            keys = keys[order]
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            keys, at = keys[begins], order[begins]
            learned = np.repeat(part.column("learned").to_numpy(zero_copy_only=False), np.diff(first))[order]
            counts = np.add.reduceat(learned, begins, dtype=np.int64)
            asked = counts < np.diff(np.append(begins, len(order)))
            # Two places fit one number, which leaves the other at nothing.
            near = keys >= 0
            yield pa.RecordBatch.from_arrays([pa.array(np.where(near, keys, before[at])), pa.array(np.where(near, 0, words[at])),
                                              pa.array(counts), pa.array(asked | ~near | whole)], ["a", "b", "n", "kept"])

    rows = docs.select(text, "learned").mapInArrow(run, "a long, b long, n long, kept boolean")
    sums = rows.repartition("a", "b").groupBy("a", "b").agg(F.sum("n").alias("n"), F.bool_or("kept").alias("kept"))
    near = (F.col("a") >= 0) & (F.col("b") == 0)
    return sums.where((F.col("n") > 1) | (F.col("n") == 1) & F.col("kept")).select(
        F.when(near, F.shiftright("a", BITS)).otherwise(F.col("a")).alias("context"),
        F.when(near, F.col("a") % (1 << BITS)).otherwise(F.col("b")).alias("word"), "n")


@dataclass(frozen=True)
class Model:
    """What training found.

    ``words``: each word's number, its count ``n``, its ``parent`` probability, and its ``share``: what its restaurant
    leaves to the parent, out of the strength and all customers.  ``terms``: what each pair of context and word that is kept
    adds to a score.  ``common``: the places of common words.  ``unseen``: the parent's probability of the one unseen word.
    ``pairs``: how often context and word occur together and on how many ``tables``, if the model is whole.
    """

    words: DataFrame
    terms: DataFrame
    common: Broadcast
    unseen: float
    size: int
    tokens: int
    pairs: DataFrame | None


def _least(rows: DataFrame) -> int:
    """The smallest count ``n`` that at most COMMON rows reach."""
    held = 0
    for n, count in rows.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += count
        if held > COMMON:
            return n + 1
    return 1


def _restaurants(words: DataFrame, several: DataFrame, draws: int, seed: int) -> tuple[DataFrame, DataFrame, float]:
    """``words`` with their ``parent`` and ``share``, from the tables of the pairs that occur several times.

    Also the stored part of that, and the parent's probability of the unseen
    word.  Words that occur once are all alike, and nothing is stored for them.
    """
    # The tables of a pair are customers of its word at the parent, and tables in the restaurant of its context.
    sides = "array(struct(word, n - tables AS above, 0D AS within), struct(context AS word, 0D AS above, n - tables AS within))"
    saved = several.select(F.expr(f"inline({sides})")).groupBy("word").agg(F.sum("above").alias("above"), F.sum("within").alias("within"))
    # A word would have as many tables as customers, if no pair shared any.
    fewer = lambda name: F.col("n") - F.coalesce(name, F.lit(0.0))
    sums = stored(words.where("n > 1").join(saved, "word", "left").select("word", "n", fewer("above").alias("above"), fewer("within").alias("within")), "word-totals")
    once = words.where("n = 1")
    alone = once.count()
    more, above = sums.agg(F.count(F.lit(1)), F.coalesce(F.sum("above"), F.lit(0.0))).first()
    size, above = more + alone, above + alone
    pull = (STRENGTH + DISCOUNT * size) / (size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            guests = np.maximum(1, np.rint(part.column("above").to_numpy())).astype(np.int64)
            rng = np.random.default_rng([seed, len(guests), int(guests.sum())])
            yield part.append_column("tables", pa.array(seated(guests, np.full(len(guests), pull), DISCOUNT, rng, draws)))

    roots = stored(sums.mapInArrow(run, T.StructType([*sums.schema, T.StructField("tables", T.DoubleType())])), "words")
    discard(sums)
    unseen = (STRENGTH + DISCOUNT * ((roots.agg(F.sum("tables")).first()[0] or 0.0) + alone)) / (size + 1) / (STRENGTH + above)
    every = roots.unionByName(once.select("word", "n", *[F.lit(1.0).alias(c) for c in ("above", "within", "tables")]))
    return every.select("word", "n", ((F.col("above") - DISCOUNT * F.col("tables")) / (STRENGTH + above) + unseen).alias("parent"),
                        (STRENGTH + DISCOUNT * F.col("within")).alias("share")), roots, unseen


def _columns(words: DataFrame, names: list[str]) -> Broadcast:
    """Columns of the common words, by their number."""
    rows = words.where("word >= 0").select("word", *names).toArrow()
    at = rows["word"].to_numpy()
    found = []
    for name in names:
        found.append(np.zeros(len(at)))
        found[-1][at] = rows[name].to_numpy()
    return words.sparkSession.sparkContext.broadcast(found)


def _stored_with_pull(pairs: DataFrame, words: DataFrame, work: Callable, schema: str, name: str) -> DataFrame:
    """What ``work`` makes of batches of pairs and their ``pull``: the context's share for the parent, times the word's probability there.

    Common words are looked up where the pairs stand, others in joins.
    """
    shared = _columns(words, ["share", "parent"])
    near = (F.col("context") >= 0) & (F.col("word") >= 0)
    contexts = words.select(F.col("word").alias("context"), "share")
    far = pairs.where(~near).join(contexts, "context").join(words.select("word", "parent"), "word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, parent = shared.value
        for part in batches:
            pull = part.column("pull").to_numpy(zero_copy_only=False)
            todo = np.isnan(pull)
            if todo.any():
                pull = np.where(todo, share[np.where(todo, part.column("context"), 0)] * parent[np.where(todo, part.column("word"), 0)], pull)
            yield work(part, pull)

    rows = pairs.where(near).withColumn("pull", F.lit(float("nan"))).unionByName(far.select(*pairs.columns, (F.col("share") * F.col("parent")).alias("pull")))
    found = stored(rows.mapInArrow(run, schema), name)
    shared.destroy()
    return found


def _seated(pairs: DataFrame, words: DataFrame, draws: int, seed: int) -> DataFrame:
    """``pairs`` with the mean number of ``tables`` over several draws."""
    def work(part: pa.RecordBatch, pull: np.ndarray) -> pa.RecordBatch:
        n = part.column("n").to_numpy()
        rng = np.random.default_rng([seed, len(n), int(n.sum())])
        return part.select(["context", "word", "n"]).append_column("tables", pa.array(seated(n, pull, DISCOUNT, rng, draws)))

    return _stored_with_pull(pairs.select("context", "word", "n"), words, work, "context long, word long, n long, tables double", "seated-pairs")


def train(docs: DataFrame, text: str = "text", others: DataFrame | None = None, sweeps: int = 2, samples: int = 8) -> Model:
    """Learn from all of ``docs``; NULL texts count as empty ones and have only their end.

    The model scores any document.  If only ``docs`` themselves and those in
    ``others`` are to be scored, naming these makes it much smaller.
    """
    spark = docs.sparkSession
    counts = stored(_word_counts(docs, text), "word-counts")
    size, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    hashes = counts.where(F.col("n") >= _least(counts)).select("word").toArrow()["word"].to_numpy().view(np.uint64)
    common = spark.sparkContext.broadcast(Places(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield part.set_column(0, "word", pa.array(numbered(part.column("word").to_numpy().view(np.uint64), common.value)))

    words = stored(counts.mapInArrow(run, counts.schema), "numbered-words")
    discard(counts)
    rows = docs.select(text, F.lit(True).alias("learned"))
    if others is not None:
        rows = rows.unionByName(others.select(text, F.lit(False).alias("learned")))
    pairs = stored(_pair_counts(rows, text, common, others is None), "word-pairs")
    several = pairs.where("n > 1")
    known, roots, unseen = _restaurants(words, several.withColumn("tables", F.lit(1.0)), 1, 0)
    for sweep in range(1, sweeps + 1):
        # Early sweeps only move the totals; the last one is averaged over its draws.
        drawn = _seated(several, known, samples if sweep == sweeps else 1, sweep)
        discard(roots)
        known, roots, unseen = _restaurants(words, drawn, samples, sweep)
        if sweep < sweeps:
            discard(drawn)
    seated_ = drawn.unionByName(pairs.where("n = 1").withColumn("tables", F.lit(1.0)))
    terms = _pair_terms(seated_, known)
    if others is not None:
        discard(seated_)
    return Model(known, terms, common, unseen, size, total, seated_ if others is None else None)


def _pair_terms(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """What each pair adds to a text's score: ``key``, ``n``, ``score``, and ``less``, what a pair of common words that occurs once would add."""
    def work(part: pa.RecordBatch, pull: np.ndarray) -> pa.RecordBatch:
        contexts, words, n, tables = [part.column(c).to_numpy() for c in ("context", "word", "n", "tables")]
        keys = pair_keys(contexts, words)
        score, less = np.log10(1 + (n - DISCOUNT * tables) / pull), np.where(keys >= 0, np.log10(1 + (1 - DISCOUNT) / pull), 0)
        return pa.RecordBatch.from_arrays([pa.array(keys), part.column("n"), *[pa.array(v.astype(np.float32)) for v in (score, less)]], ["key", "n", "score", "less"])

    return _stored_with_pull(pairs, words, work, "key long, n long, score float, less float", "pair-terms")


def scored(docs: DataFrame, model: Model, text: str = "text", row_id: str = "doc_id", learned: Column | None = None) -> DataFrame:
    """Each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, the last two as log10 probabilities.

    ``base_score`` is the sum over tokens of log10((n + 1) / (all + vocabulary + 1)).
    A model that was told what else it has to score needs to know which rows
    it ``learned`` from.  Repeated rows each have a result; an empty or NULL
    text has only its end.

    A word adds its parent probability over that of the unseen word, and the
    share it leaves to the parent for the token after it; a pair adds what its
    own customers make of that.  What was never seen adds nothing.  Frequent
    words and pairs are scored where they stand; the others meet the model in
    joins, one after another, of which only the sums for each row are kept.
    """
    gain, base = F.log10(F.col("parent") / model.unseen * F.col("share") / (STRENGTH + F.col("n"))), F.log10(F.col("n") + 1)
    words = model.words.withColumns({"gain": gain, "base": base})
    terms = model.terms
    least = _least(terms)
    often = terms.where(F.col("n") >= least).select("key", "score", "less").toArrow()
    places = Places(often["key"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast([places, *[often[c].to_numpy()[places.order] for c in ("score", "less")]])
    common, attributes = model.common, _columns(words, ["gain", "base", "share", "parent"])
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[row_id].dataType), T.StructField("learned", T.BooleanType()), *[
        T.StructField(n, t) for n, t in (("tokens", T.LongType()), ("known", T.LongType()), ("base", T.DoubleType()), ("score", T.DoubleType()),
                                         *[(f"keys{i}", T.ArrayType(T.LongType())) for i in range(ROUNDS)])]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, scores, lesses = shared.value
        gains, bases, shares, parents = attributes.value
        row = TaskContext.get().partitionId() << 40
        end = numbered(np.array([END]), common.value)[0]
        for part in slices(batches, "text"):
            found, first = tokens(part.column("text"))
            of, learned_ = np.repeat(np.arange(part.num_rows), np.diff(first)), part.column("learned").to_numpy(zero_copy_only=False)
            words = numbered(found, common.value)
            before = _contexts(words, first, end)
            keys = pair_keys(before, words)
            here = words >= 0
            add = lambda rows, values: np.bincount(rows, values, part.num_rows).astype(float)
            total = add(of[here], gains[words[here]])
            # Every pair of a learned row occurred once at least.
            once = (keys >= 0) & learned_[of]
            total += add(of[once], np.log10(1 + (1 - DISCOUNT) / (shares[before[once]] * parents[words[once]])))
            at = often.find(keys)
            listed = at >= 0
            total += add(of[listed], scores[at[listed]] - lesses[at[listed]] * learned_[of[listed]])
            # Each token's word and pair stand next to each other, so that a text's keys do.
            asked = np.stack([~here, ~listed], axis=1).ravel()
            rest, rows = np.stack([words, keys], axis=1).ravel()[asked], np.repeat(of, 2)[asked]
            turn = rest % ROUNDS
            lists = [pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(rows[turn == i], minlength=part.num_rows))).astype(np.int32),
                                              pa.array(rest[turn == i])) for i in range(ROUNDS)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + part.num_rows)), part.column("id"), part.column("learned"), pa.array(np.diff(first)),
                pa.array(add(of, here).astype(np.int64)), pa.array(add(of[here], bases[words[here]])), pa.array(total), *lists], schema.names)
            row += part.num_rows

    plain = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"), (F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))).alias("learned"))
    parts = stored(plain.mapInArrow(run, schema), "common-scores")
    for held in (shared, attributes):
        held.destroy()
    rare = terms.where(F.col("n") < least).select("key", "score", "less", F.lit(0.0).alias("base")).unionByName(
        words.where("word < 0").select(F.col("word").alias("key"), F.col("gain").alias("score"), F.lit(0.0).alias("less"), "base"))
    found = [stored(parts.select("row", F.explode(f"keys{i}").alias("key")).join(rare.where(F.pmod("key", F.lit(ROUNDS)) == i), "key").groupBy("row").agg(
        F.count_if(F.col("base") > 0).alias("more"), F.sum("base").alias("base2"), F.sum("score").alias("score2"), F.sum("less").alias("less2")),
        "rare-scores") for i in range(ROUNDS)]
    sums = reduce(DataFrame.unionByName, found).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "base2", "score2", "less2")])
    seen = lambda name: F.coalesce(name, F.lit(0))
    return parts.drop(*[f"keys{i}" for i in range(ROUNDS)]).join(sums, "row", "left").select(
        F.col("id").alias(row_id), F.col("tokens").alias("n_tokens"), (F.col("known") + seen("more")).alias("n_known"),
        (F.col("base") + seen("base2") - F.col("tokens") * float(np.log10(model.tokens + model.size + 1))).alias("base_score"),
        (F.col("score") + seen("score2") - F.when(F.col("learned"), seen("less2")).otherwise(0) + F.col("tokens") * float(np.log10(model.unseen))).alias("score"))
