"""Shards by histogram sort: near-equal bytes, gapless slots, groups kept together where they fit."""

from collections import defaultdict

from pyspark.sql import functions as F

from pricetrends.llm import sharding


def place(rows, shards, **more):
    out = sharding.assign_shards(rows, "size", "same", "doc_id", shards, **more).collect()
    by = defaultdict(list)
    for r in out:
        by[r.shard].append(r)
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return out, by


def test_bytes_are_near_equal_and_groups_stay_together(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "id % 1500 as same", "100 + id % 37 as size", "'x' as shard")
    out, by = place(rows, 7, lane_rows=100)
    sums = [sum(r["size"] for r in by[k]) for k in range(7)]
    assert len(out) == 5000 and max(sums) - min(sums) < 0.05 * sum(sums) / 7
    homes = defaultdict(set)
    for r in out:
        homes[r.same].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) == 0


def test_a_group_heavier_than_a_shard_is_cut(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, -1, id) as same", "10L as size")
    _, by = place(rows, 6)
    assert all(abs(len(by[k]) - 500) <= 12 for k in range(6))


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, None), (1, None, 5), (1, None, 5), (2, 7, 10**6), (-3, 8, 1)],
                                 "doc_id long, same long, size long")
    out, _ = place(rows, 3)
    assert len(out) == 5 and {r.shard for r in out} <= {0, 1, 2}
    assert place(rows.where("doc_id > 5"), 3)[0] == []
    assert place(rows.withColumn("size", F.lit(0)), 3)[0]


def test_equal_groups_are_neighbours_at_any_size(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "id % 500 as same", "50 + id % 7 as size")
    _, by = place(rows, 3, lane_rows=200)
    for members in by.values():
        groups = [r.same for r in sorted(members, key=lambda r: r.slot)]
        assert len(set(groups)) == 1 + sum(a != b for a, b in zip(groups, groups[1:]))
