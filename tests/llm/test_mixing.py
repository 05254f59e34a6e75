"""Mixing: targets by hand, exact block quotas, and taken words against targets."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrends.llm import mixing


def test_targets_by_hand():
    # 150 % of 1000 words; shares 3:1:2 give 750, 250, 500; the first may take 400 at most, the rest is reshared 1:2.
    assert mixing.targets([200, 400, 400], mixing.Mix()) == pytest.approx([400, 1100 / 3, 2200 / 3])
    # Here the third source passes its limit only after the first was held back.
    assert mixing.targets([100, 800, 100], mixing.Mix()) == pytest.approx([200, 1100, 200])
    assert mixing.targets([0, 10], mixing.Mix()) == pytest.approx([0, 15])
    assert mixing.targets([], mixing.Mix()) == []


def test_tree_deals_exact_quotas():
    quotas = np.array([50, 7, 300, 0, 1])
    drawn = mixing.split_blocks(quotas, 13, np.random.default_rng(1))
    assert drawn.shape == (13, 5) and (drawn.sum(axis=0) == quotas).all() and (drawn >= 0).all()
    assert drawn.sum(axis=1).max() - drawn.sum(axis=1).min() <= 1


@pytest.mark.parametrize("last_rows", [3, 1000])
def test_taken_words_meet_targets(spark, last_rows):
    mix = mixing.Mix(last_rows=last_rows)
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), source.alias("source"), (F.col("id") % 90).alias("size"))
    out = mixing.taken(docs, mixing.planned(docs, F.col("size"), mix), mix).collect()
    again = mixing.taken(docs, mixing.planned(docs, F.col("size"), mix), mix).collect()
    assert sorted(out) == sorted(again) and len(out) == 4000
    words, target = defaultdict(int), {}
    for r in out:
        words[r.source] += r["size"] * len(r.shards)
        target[r.source] = r.target
        assert len(r.shards) <= 2
    assert all(abs(words[s] - target[s]) <= 90 for s in target)
    assert len(target) == 7 and len(Counter(x for r in out for x in r.shards)) == mix.shards


def test_mix_returns_whole_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "x", 1), (2, None, "x", 2), (2, None, "x", 2), (3, "", None, 3), (None, "w " * 30_000, None, 4)],
        "doc_id long, text string, source string, target int")
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert got.count() >= 2
    assert mixing.mixed(docs.where("doc_id > 5")).collect() == []
