"""The rows with the highest inner products for each query, exactly.

Each shard of rows is a ball tree: nodes hold a centre and a radius, which
bound the inner product of a query with any row below.  Nodes are opened in
the order of their bounds, each only for those queries whose kth score so far
it can still beat.  A block of queries visits its shards in a few rounds and
takes the kth scores found so far along to the next.

Scores are whole numbers: vectors are scaled and rounded down first.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.llm.vector_blocks import ROWS, check_exact, packed, pairs, usable, whole
from pricetrends.session import stored

#: Rows in a leaf at most, and how many times more shards a block visits in each further round.
LEAF, WIDER = 256, 8


def ball_tree(vectors: np.ndarray) -> dict:
    """Row order of the leaves, and each node's rows, centre and radius; node i has the children 2i+1 and 2i+2."""
    order = np.arange(len(vectors))
    depth = max(0, int(np.ceil(np.log2(max(1, len(vectors)) / LEAF))))
    spans = [(0, len(vectors))]
    for node in range(2 ** depth - 1):
        start, end = spans[node]
        rows = vectors[order[start:end]]
        # Rows are halved along the line between two that lie far apart.
        one = rows[((rows - rows.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
        middle = (start + end) // 2
        order[start:end] = order[start:end][np.argpartition(rows @ (other - one), middle - start)]
        spans += [(start, middle), (middle, end)]
    centres = np.array([vectors[order[a:b]].mean(axis=0) for a, b in spans])
    radii = np.array([np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(spans, centres)])
    return {"order": order, "spans": spans, "centres": centres, "radii": radii}


def search(shard: dict, asked: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of up to ``k`` best rows for each query, ties to the smaller id.

    ``own`` are the ids that the queries may not find, ``floor`` scores that
    a row must reach.  A row's score and place among the sorted ids make one
    number, so that no two rows tie.
    """
    vectors, ids, tree = shard["vectors"], shard["ids"], shard["tree"]
    check_exact(asked, vectors)
    n = len(vectors)
    # A whole number below what any row with the least allowed score gets.
    fill = np.where(np.isfinite(floor), floor * n - n, -np.inf)
    best = np.repeat(fill[:, None], k, axis=1)
    lengths = np.sqrt((asked * asked).sum(axis=1))

    def bound(node: int, rows: np.ndarray) -> np.ndarray:
        # Bounds are rounded like any other sum of doubles; one part in 10^9 more keeps them above every score.
        reach = lengths[rows] * tree["radii"][node]
        return asked[rows] @ tree["centres"][node] + reach + 1e-9 * (1 + reach + lengths[rows] * np.linalg.norm(tree["centres"][node]))

    everyone = np.arange(len(asked))
    todo = [(0.0, 0, everyone, bound(0, everyone))]
    while todo:
        _, node, rows, bounds = heapq.heappop(todo)
        rows = rows[bounds * n > best[rows].min(axis=1)]
        if not len(rows):
            continue
        if 2 * node + 1 < len(tree["spans"]):
            for child in (2 * node + 1, 2 * node + 2):
                bounds = bound(child, rows)
                heapq.heappush(todo, (-bounds.max(), child, rows, bounds))
            continue
        start, end = tree["spans"][node]
        places = tree["order"][start:end]
        for few in np.array_split(rows, -(-len(rows) // 4096)):
            scores = (asked[few] @ vectors[places].T) * n - places
            scores[own[few, None] == ids[places]] = -np.inf
            best[few] = np.partition(np.hstack([best[few], scores]), -k, axis=1)[:, -k:]
    query, column = np.nonzero(best > fill[:, None])
    found = best[query, column]
    places = (-found % n).astype(int)
    return query, places, (found + places) / n


def _shard(block: pd.DataFrame, scale: int) -> dict:
    block = block.sort_values("id", kind="stable")
    vectors = whole(block["vector"], scale)
    return {"ids": block["id"].to_numpy(), "vectors": vectors, "tree": ball_tree(vectors)}


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, scale: int = 1024, vector: str = "embedding", row_id: str = "vec_id",
          shard_rows: int = ROWS, block_rows: int = ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, the row's id and its ``score``: the ``k`` best rows with another id for each query.

    Fewer rows give fewer results.  Ties go to the smaller id.  Rows and
    queries without an id or a vector, or with NULL or non-finite parts, take
    no part; vectors of different lengths are not compared.  Repeated rows
    each count; of queries with the same id, the smallest vector asks.
    """
    def fit(df: DataFrame) -> DataFrame:
        return df.where(usable(vector) & F.col(row_id).isNotNull()).select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))

    shards = packed(fit(rows), lambda block: _shard(block, scale), shard_rows, "searched-vectors")
    asking = stored(fit(queries).groupBy("id").agg(F.min("vector").alias("vector")), "query-vectors")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    most = shards.agg(F.max("parts")).first()[0] or 0
    best = queries.sparkSession.createDataFrame([], "query_id long, id long, score long")
    first, last = 0, 1
    while first < most:
        # The kth score so far is what a row of the next shards must reach.
        floors = best.groupBy("query_id").agg(F.when(F.count("id") >= k, F.min("score")).alias("floor")).withColumnRenamed("query_id", "id")
        blocks = packed(asking.join(floors, "id", "left") if first else asking.withColumn("floor", F.lit(None).cast("long")),
                        lambda block: {"ids": block["id"].to_numpy(), "vectors": whole(block["vector"], scale),
                                       "floor": block["floor"].astype("float64").fillna(-np.inf).to_numpy()}, block_rows, "queries")

        def run(shard: dict, block: dict) -> pd.DataFrame:
            query, places, scores = search(shard, block["vectors"], block["ids"], block["floor"], k)
            return pd.DataFrame({"query_id": block["ids"][query], "id": shard["ids"][places], "score": scores.astype(np.int64)})

        found = pairs(shards, blocks, run, "query_id long, id long, score long", first, last)
        best = stored(best.unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows").drop("rank")
        first, last = last, last * WIDER
    return best.select("query_id", F.row_number().over(order).alias("rank"), F.col("id").alias(row_id), "score")
