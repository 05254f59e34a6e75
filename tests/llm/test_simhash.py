"""SimHash groups against a bit-by-bit count and a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pricetrends.llm import simhash


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points, distance=2):
    """Smallest id reachable from each id, comparing all pairs."""
    ids, label = sorted(points), {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (points[i] ^ points[j]).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "of", "Ärger", "x1", "A|b", "zeta", "Omega", "q"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 9, 60, 700]))) for _ in range(60)]
    near = [t + " end" for t in texts[:30]] + [t.upper() for t in texts if t.isascii()]
    rows = list(enumerate([None, "", " \n", *texts, *near, "w " * 30_000]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    points = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == points
    assert {i: r.component_id for i, r in got.items()} == groups(points)
    assert simhash.near_duplicates(docs.where("doc_id > 1000000")).collect() == []


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_lose_no_group(spark, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(11)
    points = {}
    for centre in range(12):
        base = rng.getrandbits(64)
        for _ in range(25):
            value = base
            for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4])):
                value ^= 1 << b
            points.setdefault(value, len(points))
    by_id = {i: v for v, i in points.items()}
    df = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in by_id.items()], "id long, fingerprint long")
    found = simhash.connected_components(simhash.links(df, 2))
    got = {r.node: r.component for r in found.collect()}
    assert {i: got.get(i, i) for i in by_id} == groups(by_id)


def test_manhattan_distance_is_a_lower_bound(spark):
    pairs = spark.range(2000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
    worse = pairs.where(simhash._manhattan(simhash._popcounts(F.col("a")), simhash._popcounts(F.col("b")))
                        > F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))
    assert worse.count() == 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i % 91}x{i % 17}" for i in range(3000))
    rows = [(4, long, "a"), (2, long + " end", "b"), (2, "other words here", "c"), (None, long + " fin", "d"), (None, "alone", "e"), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.row for r in kept.collect()} == {"b", "c", "e", None}
    assert simhash.keep_one_of_each(docs.where("doc_id = 77")).collect() == []
