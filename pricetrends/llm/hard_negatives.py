"""Hard negatives: rows with another label that score almost as high as a positive.

Each shard keeps, for every dimension, its rows sorted by that part.  An
anchor reads these lists from the end that its own sign prefers, looks up the
full score of each new row, and stops once no unread row can change a result:
the sum of the parts read last, times the anchor's, bounds every unread
score.  Shards are searched once for the nearest rows with the anchor's label
and once for negatives in the window of scores that each of these opens.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from pricetrends.llm.vector_blocks import ROWS, check_exact, packed, pairs, usable, whole
from pricetrends.session import stored

#: Rows that are read from each list before the first look at the bound; doubled every time.
STEP = 16


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """For each dimension, the rows by rising value, and again by falling value."""
    rising = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
    return np.stack([rising, rising[:, ::-1]])


def threshold_search(shard: dict, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores from ``low`` to ``high``, places and scores of its ``k`` best allowed rows, ties to the earlier row."""
    vectors, lists = shard["vectors"], shard["lists"]
    n, dims = vectors.shape
    each, ends = np.arange(dims), (anchor > 0).astype(int)
    seen, looked_up = np.zeros(n, bool), None
    # For each window its best rows so far: the score and the place of a row in one number, so that no two tie.
    best = np.full((len(low), k), -np.inf)
    done = 0
    # A window ends with k rows above all unread ones, or when no unread row reaches it.
    open_ = np.ones(len(low), bool)
    while done < n and open_.any():
        end = min(n, max(STEP, 2 * done))
        read = lists[ends, each, done:end]
        before = seen.copy()
        seen[read] = True
        new = np.flatnonzero(seen & ~before)
        new = new[allowed[new]]
        if looked_up is None and len(new) > n // 16:
            # So many rows are picked up faster in their own order, and all at once.
            looked_up = vectors @ anchor
        scores = vectors[new] @ anchor if looked_up is None else looked_up[new]
        for w in np.flatnonzero(open_):
            inside = (scores >= low[w]) & (scores <= high[w])
            best[w] = np.partition(np.append(best[w], scores[inside] * n - new[inside]), -k)[-k:]
        # Whole numbers: the bound is exact.
        bound = vectors[read[:, -1], each] @ anchor
        open_ = (bound >= low) & (bound >= np.ceil(best.min(axis=1) / n))
        done = n if seen.all() else end
    found = [np.sort(row[np.isfinite(row)])[::-1] for row in best]
    places = [(-row % n).astype(int) for row in found]
    return [(place, (row + place) / n) for place, row in zip(places, found)]


def _shard(block: pd.DataFrame, scale: int) -> dict:
    block = block.sort_values("id", kind="stable")
    vectors = whole(block["vector"], scale)
    return {"ids": block["id"].to_numpy(), "labels": block["label"].to_numpy(), "vectors": vectors, "lists": sorted_lists(vectors)}


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: int = 256, vector: str = "embedding", label: str = "label", row_id: str = "vec_id",
                   shard_rows: int = ROWS, block_rows: int = ROWS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are its best rows with another id and the same
    label.  For each of them, the best rows with another label whose score is
    between the two percentages ``window`` of the positive's.  Scores are
    inner products of the scaled vectors, rounded down; ties go to the smaller
    id.  Rows without id, label or vector, or with NULL or non-finite parts,
    take no part; vectors of different lengths are not compared.  Repeated
    rows each count; of anchors with the same id, the smallest label and
    vector ask.
    """
    def fit(df: DataFrame) -> DataFrame:
        return df.where(usable(vector) & F.col(row_id).isNotNull() & F.col(label).isNotNull()).select(
            F.col(row_id).cast("long").alias("id"), F.xxhash64(F.col(label).cast("string")).alias("label"), F.col(vector).alias("vector"))

    shards = packed(fit(rows), lambda block: _shard(block, scale), shard_rows, "candidate-vectors")
    asking = stored(fit(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchor-vectors")

    def near(shard: dict, block: dict) -> pd.DataFrame:
        check_exact(block["vectors"], shard["vectors"])
        out = []
        for label_ in np.unique(block["labels"]):
            # The rows with the label have lists of their own.
            rows = np.flatnonzero(shard["labels"] == label_)
            ids, vectors = shard["ids"][rows], shard["vectors"][rows]
            same = {"vectors": vectors, "lists": sorted_lists(vectors)}
            for at in np.flatnonzero(block["labels"] == label_):
                own = block["ids"][at]
                [(places, scores)] = threshold_search(same, block["vectors"][at], ids != own, np.array([-np.inf]), np.array([np.inf]), positives)
                out.append(pd.DataFrame({"anchor_id": own, "id": ids[places], "score": scores.astype(np.int64)}))
        return pd.concat(out)

    blocks = packed(asking, lambda block: {"ids": block["id"].to_numpy(), "labels": block["label"].to_numpy(),
                                           "vectors": whole(block["vector"], scale)}, block_rows, "anchors")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    close = stored(pairs(shards, blocks, near, "anchor_id long, id long, score long")
                   .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    windows = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("place").alias("places"), F.collect_list("score").alias("scores"))

    def far(shard: dict, block: dict) -> pd.DataFrame:
        check_exact(block["vectors"], shard["vectors"])
        out = []
        for anchor, own, label_, places_of, scores_of in zip(block["vectors"], block["ids"], block["labels"], block["places"], block["scores"]):
            least = np.array([-(-window[0] * int(s) // 100) for s in scores_of], float)
            most = np.array([window[1] * int(s) // 100 for s in scores_of], float)
            for place, (places, scores) in zip(places_of, threshold_search(shard, anchor, shard["labels"] != label_, least, most, negatives)):
                out.append(pd.DataFrame({"anchor_id": own, "place": place, "negative_id": shard["ids"][places], "negative_score": scores.astype(np.int64)}))
        return pd.concat(out)

    blocks = packed(asking.join(windows, "id"), lambda block: {
        "ids": block["id"].to_numpy(), "labels": block["label"].to_numpy(), "vectors": whole(block["vector"], scale),
        "places": block["places"].tolist(), "scores": block["scores"].tolist()}, block_rows, "anchors-with-positives")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    best = (pairs(shards, blocks, far, "anchor_id long, place int, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives))
    return best.join(close.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
