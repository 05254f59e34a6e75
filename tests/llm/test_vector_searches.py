"""Highest inner products and hard negatives against a comparison of all rows."""

import numpy as np
import pytest

from pricetrends.llm import hard_negatives, top_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, dims string, part string, score string"


def made_up_rows(seed=4):
    """Clustered vectors with many exact copies, and rows that take no part or stand alone."""
    rng = np.random.default_rng(seed)
    vectors = np.repeat(rng.normal(size=(30, 8)), 20, axis=0) + rng.normal(size=(600, 8)) * 0.2
    vectors[100:180] = vectors[100]
    vectors[580:] = -vectors[:20]
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1050, [float("nan")] * 8, 1), (1100, [None] * 8, 1), (1150, [0.0] * 8, 1), (1200, rows[0][1], None),
             (1250, [1.0], 1), (1300, [2.0], 2), (1350, [], 1), (None, rows[0][1], 1), (1400, [float("inf")] * 8, 1)]
    return [(*r, "x", "y", "z") for r in rows]


def fit(rows, scale):
    return [(i, [int(np.floor(scale * x)) for x in v], lab) for i, v, lab, *_ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]


def nearest(one, rows):
    found = [(-sum(a * b for a, b in zip(one[1], v)), i) for i, v, _ in rows if i != one[0] and len(v) == len(one[1])]
    return [(i, -s) for s, i in sorted(found)]


@pytest.mark.parametrize("shard_rows, block_rows", [(50, 7), (20_000, 20_000)])
def test_top_rows_match_a_full_comparison(spark, shard_rows, block_rows, monkeypatch):
    monkeypatch.setattr(top_vectors, "LEAF", 16)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    found = top_vectors.top_k(df.where("vec_id % 50 = 0"), df, k=10, shard_rows=shard_rows, block_rows=block_rows)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    good = fit(rows, 1024)
    want = {(q[0], n): hit for q in good if q[0] % 50 == 0 for n, hit in enumerate(nearest(q, good)[:10], 1)}
    assert got == want


def brute_negatives(rows, anchors):
    good = [r for r in fit(rows, 256) if r[2] is not None]
    label = {i: lab for i, _, lab in good}
    want = set()
    for a in (r for r in good if r[0] % anchors == 0):
        near = nearest(a, good)
        for positive, p in [hit for hit in near if label[hit[0]] == a[2]][:5]:
            hard = [(i, s) for i, s in near if label[i] != a[2] and 50 * p <= 100 * s <= 95 * p][:3]
            want |= {(a[0], positive, n, i, p, s) for n, (i, s) in enumerate(hard, 1)}
    return want


@pytest.mark.parametrize("shard_rows, block_rows", [(60, 5), (20_000, 20_000)])
def test_hard_negatives_match_a_full_comparison(spark, shard_rows, block_rows):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(df.where("vec_id % 25 = 0"), df, shard_rows=shard_rows, block_rows=block_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == brute_negatives(rows, 25)


def test_repeated_rows_each_count(spark):
    df = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1)], "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in top_vectors.top_k(df.where("vec_id < 3"), df, k=2, scale=2).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 2, 4), (1, 2, 2, 4), (2, 1, 1, 4), (2, 2, 3, 2)]
    mined = hard_negatives.hard_negatives(df.where("vec_id = 1"), df, scale=2)
    assert [tuple(r) for r in mined.collect()] == [(1, 2, 1, 3, 4, 2)] * 2


def test_empty_tables(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert top_vectors.top_k(df, df).collect() == []
    assert hard_negatives.hard_negatives(df, df).collect() == []


def test_scores_beyond_exact_doubles_are_refused():
    with pytest.raises(ValueError, match="too large"):
        top_vectors.check_exact(np.array([[1e9]]), np.array([[1e9]]))
