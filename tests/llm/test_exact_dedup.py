"""Exact deduplication against a plain dictionary of normalised texts, with and without a full filter."""

import hashlib
import re

import pytest

from pricetrends.llm import exact_dedup

ROWS = [(5, "a b", "x"), (3, "a \t\n b", "y"), (9, "a  b", None), (1, "single", "x"), (2, None, "x"), (4, "", None),
        (6, " ", "x"), (7, "a b", "x"), (8, "long " * 50_000, "x"), (10, "long " * 50_000, "x"), (11, "A b", "x")]
SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {d: (min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for d in ids}


@pytest.mark.parametrize("bits", [6, 26])
def test_marks_match_a_dictionary(spark, bits):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.mark_duplicates(docs, bits=bits).collect()}
    assert got == expected(ROWS)


@pytest.mark.parametrize("bits", [6, 26])
def test_first_rows_stay_whole(spark, bits):
    docs = spark.createDataFrame(ROWS + [(3, "a b", "again"), (None, "single", "x"), (None, "no id", "x")], SCHEMA)
    got = exact_dedup.keep_first(docs, bits=bits)
    assert got.columns == docs.columns
    ids = [r.doc_id for r in got.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(d for d, v in expected(ROWS).items() if v[2])
    assert ids.count(None) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(docs).collect() == []
    assert exact_dedup.keep_first(docs).collect() == []


def test_filter_lets_single_rows_pass_without_a_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "unhex(sha2(cast(id as string), 256)) as key")
    words = exact_dedup.repeated_cells(rows.union(rows.where("id < 10")))
    single, maybe = exact_dedup.split_by_filter(rows, words)
    assert maybe.count() < 20 and single.count() + maybe.count() == 1000
    assert "Exchange hashpartitioning(key" not in single._jdf.queryExecution().executedPlan().toString()
