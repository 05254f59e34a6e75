"""Near-duplicate embeddings through hierarchical navigable small-world graphs.

Vectors of one label are dealt into shards, and each shard gets a graph:
sparse upper layers to come close quickly, and a full bottom layer.  Every
vector then searches every shard of its label with a beam.  The beam widens
while it is full of near duplicates, and for the whole block while an audit
misses links.  The audit knows the links of some vectors from an exhaustive
search; where few have any, it asks for stored vectors by slightly shifted
copies instead.  Only vectors with more near duplicates than the widest beam
holds are compared with the whole shard.
Every link is verified by its cosine in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pricetrends.operators.components import connected_components
from pricetrends.session import stored

#: Links a node chooses itself; as many others may point back.  Each layer holds one in FAN nodes of the layer below.
LINKS, FAN = 10, 16
#: Narrowest and widest beam, vectors searched at a time, and linked vectors of a block that an audit needs.
BEAM, WIDEST, TOGETHER, AUDITED = 32, 256, 512, 100


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes nearest to each query that a beam reaches from its ``entry`` node, and their cosines."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links)), bool)
    seen[rows, entry] = True
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    fresh = np.zeros((len(queries), width), bool)
    ids[:, 0], near[:, 0], fresh[:, 0] = entry, np.einsum("qd,qd->q", queries, vectors[entry]), True
    while len(rows):
        best = np.where(fresh[rows], near[rows], -np.inf).argmax(axis=1)
        going = fresh[rows, best]
        rows, best = rows[going], best[going]
        fresh[rows, best] = False
        around = links[ids[rows, best]]
        new = (around >= 0) & ~seen[rows[:, None], around]
        seen[rows[:, None], np.where(new, around, ids[rows, best][:, None])] = True
        cosines = np.where(new, np.einsum("qd,qkd->qk", queries[rows], vectors[around]), -np.inf)
        all_near = np.hstack([near[rows], cosines])
        top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        ids[rows] = np.take_along_axis(np.hstack([ids[rows], np.where(new, around, -1)]), top, axis=1)
        near[rows] = np.take_along_axis(all_near, top, axis=1)
        fresh[rows] = np.take_along_axis(np.hstack([fresh[rows], new]), top, axis=1)
    return ids, near


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates, those nearer to it than to one another, then the nearest others, up to LINKS.

    -1 fills the rest.
    """
    order = np.argsort(-near, axis=1)
    ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
    among = np.einsum("qad,qbd->qab", vectors[ids], vectors[ids])
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        closer = (taken & (among[:, k] > near[:, k, None])).any(axis=1)
        taken[:, k] = np.isfinite(near[:, k]) & ~closer & (taken.sum(axis=1) < LINKS // 2)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
    chosen = np.where(np.isfinite(np.take_along_axis(near, order, axis=1)), np.take_along_axis(ids, order, axis=1), -1)
    return np.pad(chosen, ((0, 0), (0, LINKS - chosen.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of each layer, the sparsest first; a layer holds the first nodes, so vectors come in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * FAN:
        sizes.append(sizes[-1] // FAN)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS), -1)
        back = np.zeros(size, int)
        done = 0
        while done < size:
            end = min(size, max(2 * done, 64), done + TOGETHER)
            new = vectors[done:end]
            # Nodes that enter together see each other directly, and the earlier ones through the graph.
            cosines = new @ new.T
            np.fill_diagonal(cosines, -np.inf)
            few = np.argsort(-cosines, axis=1)[:, :BEAM]
            ids, near = few + done, np.take_along_axis(cosines, few, axis=1)
            if done:
                entry = descend(vectors, layers, new)
                found = search(vectors, links[:done], new, np.where(entry < done, entry, 0), BEAM)
                ids, near = np.hstack([ids, found[0]]), np.hstack([near, found[1]])
            links[done:end, :LINKS] = _spread(vectors, ids, near)
            for source, targets in enumerate(links[done:end, :LINKS].tolist(), done):
                for target in targets:
                    if target >= 0:
                        # When a node has its fill of links back, the newest replace the oldest.
                        links[target, LINKS + back[target] % LINKS] = source
                        back[target] += 1
            done = end
        # A node may point at another both ways; the second link is dropped.
        order = np.sort(links, axis=1)
        order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
        layers.append(order)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the next layer: the nearest node found in the ones above."""
    entry = np.zeros(len(queries), int)
    for links in layers:
        ids, near = search(vectors, links, queries, entry, 4)
        entry = ids[np.arange(len(queries)), near.argmax(axis=1)]
    return entry


def _shifted(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A unit vector at the given cosine from each one, in a random direction."""
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    moved = cosine * vectors + np.sqrt(1 - cosine * cosine) * aside / np.maximum(length, 1e-300)
    return moved / np.linalg.norm(moved, axis=1, keepdims=True)


def linked(shard: dict, ids: np.ndarray, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, list[list[int]]]:
    """For each query, how many other vectors of the shard it links to, and ids that stand for them.

    These are the linked ids themselves, or, for a query with very many, one
    id of each group that its links have joined so far.
    """
    base, layers, owner = shard["vectors"], shard["layers"], shard["ids"]
    narrow, flat = vectors.astype(np.float32), base.astype(np.float32)
    rng = np.random.default_rng(1)
    # Vectors are audited until enough have links that a beam can hold; those with more need the whole shard anyway.
    truth: dict[int, set[int]] = {}
    many: set[int] = set()
    order = rng.permutation(len(ids))
    for start in range(0, min(len(ids), 5 * AUDITED), AUDITED):
        if len(truth) >= AUDITED:
            break
        rows = order[start:start + AUDITED]
        for row, near in zip(rows.tolist(), vectors[rows] @ base.T >= threshold):
            links = near.sum() - (owner[near] == ids[row]).any()
            if links >= WIDEST:
                many.add(row)
            elif links:
                truth[row] = set(owner[near].tolist()) - {int(ids[row])}
    # What the links of the block's own vectors do not show, shifted copies of stored ones do.
    asked = rng.choice(len(base), min(len(base), max(0, AUDITED - len(truth))), replace=False)
    shifted = _shifted(base[asked], (1 + threshold) / 2, rng).astype(np.float32)
    width = BEAM
    while True:
        counts, stand = np.zeros(len(ids), np.int64), [[] for _ in ids]
        if width > WIDEST:
            # No beam finds what the audit asks for: every vector of the block meets the whole shard.
            crowded = [*range(len(ids))]
            break
        crowded = [*many]
        for start in range(0, len(ids), TOGETHER):
            rows = np.arange(start, min(len(ids), start + TOGETHER))
            beam = width
            while len(rows):
                found, near = search(flat, layers[-1], narrow[rows], descend(flat, layers[:-1], narrow[rows]), min(beam, len(base)))
                # A beam that holds only near duplicates may have left some out.
                full = (near.min(axis=1) >= threshold - 1e-4) & (beam < len(base))
                exact = np.where(found >= 0, np.einsum("qd,qkd->qk", vectors[rows], base[found]), -1)
                for row, hits in zip(rows[~full], [owner[f[e >= threshold]] for f, e in zip(found[~full], exact[~full])]):
                    stand[row] = [int(i) for i in hits if i != ids[row]]
                    counts[row] = len(stand[row])
                rows, beam = rows[full], beam * 2
                if beam > WIDEST:
                    crowded.extend(rows.tolist())
                    break
        crowded = sorted(set(crowded))
        # Each vector weighs the same, however many links it has.
        missed = [len(truth[row] - set(stand[row])) / len(truth[row]) for row in truth.keys() - set(crowded)]
        enough = sum(missed) <= 0.002 * len(missed)
        if len(asked):
            found, near = search(flat, layers[-1], shifted, descend(flat, layers[:-1], shifted), min(width, len(base)))
            # A beam full of near duplicates says nothing; such vectors get a wider one.  A copy shifted at random is
            # harder to find than a true neighbour, whose own neighbours lead there, so more of them may be missed.
            lost = ~(found == asked[:, None]).any(axis=1) & (near.min(axis=1) < threshold)
            enough &= lost.sum() <= 0.03 * len(asked)
        if enough:
            break
        width *= 2
    group = np.arange(len(base))
    for start in range(0, len(crowded), TOGETHER):
        rows = np.array(crowded[start:start + TOGETHER])
        for row, near in zip(rows, vectors[rows] @ base.T >= threshold):
            joined = np.unique(group[near])
            stand[row] = [int(owner[g]) for g in joined if owner[g] != ids[row]]
            counts[row] = near.sum() - (owner[near] == ids[row]).any()
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return counts, stand


def _unit(values: pd.Series) -> np.ndarray:
    found = np.array(values.tolist(), dtype=np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sample(frac=1, random_state=0).sort_values("turn", kind="stable")
    vectors = _unit(rows["vector"])
    shard = {"ids": rows["id"].to_numpy(), "vectors": vectors, "layers": build(vectors.astype(np.float32))}
    return pd.DataFrame({"label": [rows["label"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [pickle.dumps(shard)]})


def _usable(vector: str) -> Column:
    """Vectors without NULL, infinite or undefined parts that are not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & \
        F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(rows: DataFrame, threshold: float = 0.98, vector: str = "embedding", label: str = "label",
                    row_id: str = "vec_id", shard_rows: int = 20_000) -> DataFrame:
    """One row for each vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared when their labels are equal and not NULL and they
    have as many parts.  NULL and zero vectors and those with NULL or
    non-finite parts link with nothing.  ``component_id`` is the smallest id
    that links reach.  Rows that repeat an id are one vector, the smallest by
    label and parts, and all get its result.
    """
    fit = rows.where(_usable(vector) & F.col(label).isNotNull() & F.col(row_id).isNotNull())
    plain = fit.select(F.col(row_id).cast("long").alias("id"), F.concat_ws("/", F.size(vector), F.col(label)).alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"))
    plain = plain.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    parts = plain.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("parts"))
    dealt = stored(plain.join(parts, "label").select(
        "*", F.xxhash64("id").alias("turn"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).alias("shard")), "vectors")
    graphs = stored(dealt.groupBy("label", "shard").applyInPandas(
        _build_shard, "label string, shard long, graph binary"), "vector-graphs")
    # Each shard's own vectors are one block of queries; every block meets every shard of its label.
    tasks = graphs.join(parts, "label").select("label", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("block"), "graph")
    queries = dealt.select("label", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("target"),
                           F.col("shard").alias("block"), "id", "vector").withColumnRenamed("target", "shard")

    def run(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"id": [], "links": [], "near": []})
        counts, stand = linked(pickle.loads(graph["graph"].iloc[0]), block["id"].to_numpy(), _unit(block["vector"]), threshold)
        return pd.DataFrame({"id": block["id"], "links": counts, "near": stand})

    keys = ["label", "shard", "block"]
    found = stored(tasks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        run, "id long, links long, near array<long>"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("src"), F.explode("near").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    own = F.col(row_id).cast("long")
    return (rows.select(row_id).join(counts, own == F.col("id"), "left").join(groups, own == F.col("node"), "left")
            .select(row_id, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).alias("component_id"))
            .withColumn("kept", F.col(row_id).eqNullSafe(F.col("component_id"))))
