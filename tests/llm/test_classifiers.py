"""Quality and language classifiers: parts against plain loops, results by held-out accuracy and on odd rows."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetrends.llm import language, quality, queries, words

ODD = [(1, None, None), (2, "", 0), (3, " \n\t", None), (4, "12 — 34!", 8), (5, "word " * 40_000, 5), (5, "one", 3), (None, "é", 1)]


def test_hashed_words_match_a_plain_split():
    texts = ["The the\tTHE", None, "", " a\x1cb  c ", "été Été", "x" * 5000 + " y"]
    got = words.hashed(pa.array(texts))
    plain = [w for t in texts for w in "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()]
    assert [bytes(got.data[a:b]) for a, b in zip(got.starts, got.ends)] == plain
    assert len(set(got.hashes.tolist())) == len(set(plain)) and np.diff(got.first).tolist() == [3, 0, 0, 2, 2, 2]


def test_pair_weights_match_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    f = quality.features(pa.array(["a b a c", "d"]), pa.array([7, None]))
    machine = quality.Machine(rng.normal(size=(quality.WORD_FEATURES + quality.STRUCTURE, 4)), 0.5)
    ends = [*f.first[1:], len(f.at)]
    for row, (a, b) in enumerate(zip(f.first, ends)):
        at, x, t = f.at[a:b], f.x[a:b], machine.table
        pairs = sum(t[at[i], 1:] @ t[at[j], 1:] * x[i] * x[j] for i, j in itertools.combinations(range(b - a), 2))
        assert machine.sums(f)[0][row] == pytest.approx(0.5 + t[at, 0] @ x + pairs)


def test_quality_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, n_chars long").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(5, 1), (4, 0), (4, None), (None, 1)], "doc_id long, quality int")
    machine = quality.train(docs, labels, "quality")
    rows = quality.scored(docs, machine).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert quality.scored(docs.where("doc_id = 77"), machine).collect() == []
    assert quality.train(docs, labels.where("doc_id = 77"), "quality").score(quality.features(pa.array(["a"]), pa.array([1]))) == [0.5]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_forward_pass_sums_all_segmentations():
    pieces = language._empty([b"a", b"b", b"ab", b"ba", b"aba"], ["x", "y"])
    pieces.table[:-1] = np.random.default_rng(1).uniform(0.1, 0.3, (5, 2))
    chance = {int(k).to_bytes(6, "little").rstrip(b"\0"): pieces.table[pieces.first[n] + i]
              for n, keys in enumerate(pieces.keys) for i, k in enumerate(keys)}

    def total(word):
        return sum((chance[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chance), np.zeros(2)) if word else np.ones(2)

    found = [b"abab", b"b", b"aabbaba"]
    lengths = np.array([len(w) for w in found])
    lattice = language.Lattice(np.frombuffer(b"".join(found), np.uint8), lengths, pieces)
    assert np.exp(lattice.word_logs()) == pytest.approx(np.array([total(w) for w in found]))
    # However a word is cut, its pieces cover all its bytes.
    used = lattice.expected(np.array([[1, 0], [0, 2], [3, 1]]))
    sizes = np.repeat(np.arange(1, 7), [len(k) for k in pieces.keys])
    assert sizes @ used[:-1] == pytest.approx([4 + 21, 2 + 7])


def test_language_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    told = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, folder).join(told, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_of_odd_rows(spark, tokenizer):
    docs = spark.createDataFrame([(r[0], r[1], lang) for r, lang in zip(ODD, ["a", "a", None, "b", "b", "b", "c"])],
                                 "doc_id long, text string, lang string")
    pieces = language.train(docs, tokenizer)
    rows = language.identified(docs, pieces).collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 3 and all(0 <= r.score <= 1 for r in rows)
    nothing = language.train(docs.where("lang = 'z'"), tokenizer)
    assert {r.lang_pred for r in language.identified(docs, nothing).collect()} == {"und"}
