"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key and shards are ranges of it.  The boundaries
(splitters) are found by counting, not by sorting: each round counts the
exact bytes below candidate boundaries over all partitions, keeps the
candidates that meet the tolerance and places finer ones inside the
remaining brackets.  Once every splitter is settled, each row's shard
follows from the splitters alone and the rows are exchanged once.

The key is a hash of the row's group, then its id.  Rows of one group are
therefore neighbours and share a shard, unless the group is too heavy for
that: then it is cut by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricetrends.session import stored

#: Hex digits of the key for the group's hash and for the id, and how many a round resolves.
HALF, STEP = 16, 2


def _sort_key(group: Column, row_id: Column) -> Column:
    """32 hex digits that sort as (hash of the group, id); a NULL id sorts first."""
    ordered = F.coalesce(row_id.cast("long"), F.lit(-2**63)).bitwiseXOR(F.lit(-2**63))
    return F.concat(*[F.lpad(F.hex(part), HALF, "0") for part in (F.xxhash64(group), ordered)])


def _next_prefix(prefix: str) -> str:
    """The smallest prefix of the same length above ``prefix``; after the last one, a string above every key."""
    following = f"{int(prefix, 16) + 1:0{len(prefix)}X}"
    return following if len(following) == len(prefix) else "G"


def splitters(keys: DataFrame, shards: int, tolerance: float = 0.002, cut_group: float = 0.02) -> list[str]:
    """The lower bounds of all shards but the first, as prefixes of ``key``.

    ``keys`` holds each row's ``key`` and ``size``.  A boundary is settled
    when the bytes below it are within ``tolerance`` (a share of one shard)
    of the ideal; a group of equal texts is cut only if its own edges are
    farther off than ``cut_group``.  A round brings at most 256 counts for
    each open boundary to the driver.
    """
    share = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    settled: dict[int, str] = {}
    # Bracket (prefix) -> boundaries inside it, with the bytes that belong below each within the bracket.
    brackets: dict[str, list[tuple[int, float]]] = {"": [(k, share * k) for k in range(1, shards)]} if share else {}
    for length in range(0, 2 * HALF, STEP):
        if not brackets:
            break
        rows = keys.where(F.substring("key", 1, length).isin([*brackets])) if length else keys
        counted: dict[str, list[tuple[str, int, int]]] = {}
        for prefix, size, n in rows.groupBy(F.substring("key", 1, length + STEP)).agg(F.sum("size"), F.count(F.lit(1))).collect():
            counted.setdefault(prefix[:length], []).append((prefix, size, n))
        finer: dict[str, list[tuple[int, float]]] = {}
        for bracket, boundaries in brackets.items():
            cells = sorted(counted[bracket])
            for k, wanted in boundaries:
                below = 0
                for prefix, size, n in cells:
                    if below + size >= wanted:
                        break
                    below += size
                before, after = wanted - below, below + size - wanted
                allowed = share * (cut_group if length + STEP == HALF else tolerance)
                if min(before, after) <= allowed or n == 1 or length + STEP == 2 * HALF:
                    settled[k] = prefix if before <= after else _next_prefix(prefix)
                else:
                    finer.setdefault(prefix, []).append((k, before))
        brackets = finer
    return [settled[k] for k in sorted(settled)]


def assign_shards(rows: DataFrame, size: str, group: str, row_id: str, shards: int, lane_rows: int = 1_000_000) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (its position there, without gaps from 0).

    NULL ids sort first, NULL sizes weigh nothing, and NULL groups are one
    group.  Equal rows get slots of their own, in any order.  An empty table
    gives an empty result.  Input columns named ``shard`` or ``slot`` are
    replaced.  Slots follow the order of groups, so equal groups are neighbours.
    A task sorts about ``lane_rows`` rows.  ``rows`` is read once for each
    round, so pass a stored table.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    keyed = rows.select(F.struct(*kept).alias("row"), _sort_key(F.col(group), F.col(row_id)).alias("key"),
                        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))
    shard = F.lit(0)
    for bound in splitters(keyed.select("key", "size"), shards):
        shard = shard + (F.col("key") >= bound).cast("int")
    # One exchange by ranges of shard and key; what a task gets of a shard is numbered on from the tasks before it.
    tasks = shards * (1 + rows.count() // (shards * lane_rows))
    placed = stored(keyed.select("row", "key", shard.alias("shard")).repartitionByRange(tasks, "shard", "key").sortWithinPartitions("shard", "key")
                    .select("row", "shard", F.monotonically_increasing_id().alias("place")), "shards")
    task = F.shiftright("place", 33).alias("task")
    runs = placed.groupBy("shard", task).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    # One row for each task and shard that meet: fewer than both together.
    return (placed.withColumn("task", task).join(F.broadcast(starts), ["shard", "task"])
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")))
