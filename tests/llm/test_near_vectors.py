"""Links and groups of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from pricetrends.llm import near_vectors


def brute(rows, threshold=0.98):
    good = [(i, np.array(v, float), lab) for i, v, lab in rows
            if v and lab is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: set() for i, _, _ in rows}
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                near[i].add(j)
    group = {}
    for i in sorted(near):
        todo = [i] if i not in group else []
        while todo:
            k = todo.pop()
            if k not in group:
                group[k] = i
                todo.extend(near[k])
    return {i: (len(near[i]), group[i]) for i in near}


@pytest.mark.parametrize("shard_rows", [150, 20_000])
def test_links_match_all_pairs(spark, shard_rows, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(120, 16))
    # One centre has very many near copies, the others a few.
    pick = np.append(rng.integers(0, 120, 500), np.zeros(400, int))
    vectors = centres[pick] + rng.normal(size=(900, 16)) * 0.1
    rows = [(i, v.tolist(), int(p) % 2) for i, (v, p) in enumerate(zip(vectors, pick))]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1),
             (1004, rows[0][1], None), (1005, [1.0], 1), (1006, [2.0], 1), (1007, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(df, shard_rows=shard_rows).collect()}
    want = brute(rows)
    assert {i: g for i, (_, g) in got.items()} == {i: g for i, (_, g) in want.items()}
    # A graph may miss a link, and never makes one up.
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.995 * sum(n for n, _ in want.values())


@pytest.mark.parametrize("copies, pairs, single", [(1000, 300, 0), (0, 5, 1500)])
def test_audit_notices_that_small_groups_are_missed(monkeypatch, copies, pairs, single):
    def narrow(vectors, links, queries, entry, width):
        # The narrowest beam finds large groups only.
        cosines = queries @ vectors.T
        ids = np.argsort(-cosines, axis=1)[:, :width]
        near = np.take_along_axis(cosines, ids, axis=1)
        lost = (near[:, -1:] < 0.98) & (near < 0.99999) & (width == near_vectors.BEAM)
        return np.where(lost, -1, ids), np.where(lost, -np.inf, near)

    monkeypatch.setattr(near_vectors, "search", narrow)
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(1 + pairs + single, 32)), [copies, *[2] * pairs, *[1] * single], axis=0)
    vectors = centres + rng.normal(size=centres.shape) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = {"ids": np.arange(len(vectors)), "vectors": vectors, "layers": [np.zeros((len(vectors), 1), int)]}
    counts, _ = near_vectors.linked(shard, shard["ids"], vectors, 0.98)
    assert counts.tolist() == ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_duplicates(df).collect() == []


def test_a_label_without_near_duplicates_is_not_compared_exhaustively(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    seen = []
    real = near_vectors.search
    monkeypatch.setattr(near_vectors, "search", lambda *a: seen.append(len(a[2])) or real(*a))
    shard = {"ids": np.arange(3000), "vectors": vectors, "layers": near_vectors.build(vectors.astype(np.float32))}
    seen.clear()
    compared = []
    # Whole-shard comparisons show as products with all of the shard's vectors.
    shard["vectors"] = vectors.view(type("Counted", (np.ndarray,), {"T": property(lambda self: compared.append(1) or np.asarray(self).T)}))
    counts, _ = near_vectors.linked(shard, shard["ids"], vectors, 0.98)
    assert not counts.any() and sum(seen) >= 3000 and len(compared) <= 5


def test_repeated_ids_are_one_vector(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.01], 1), (2, [1.0, 0.02], 1), (3, [0.0, 1.0], 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
