"""Repair of conversations: the cheapest edits after which the turns alternate.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  Turns are kept, given another role or
deleted, and empty turns may be inserted; each edit has a whole-number cost.
The edits form a lattice: one level for each turn, and in it one node for each
state of the roles so far.  An auction finds the shortest paths.  Nodes have
prices, a path grows along the arc that its end finds cheapest, and shrinks
when the end's own price proves too low.  When prices no longer change, an
arc lies on a shortest path exactly if it is tight: its cost is the
difference of its prices.  Following tight arcs, the first letter first, gives
the edits.

Turns are sorted over the cluster by conversation, so a long conversation
lies in several pieces.  Each piece is priced for every state it can begin
and end with, a few numbers for each piece are chained, and the pieces are then
traced side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricetrends.llm.text import SPACES, slices
from pricetrends.session import stored

#: Costs of the edits: delete, insert, keep and give another role; a cut-off turn that stays costs CUT_OFF more.
COSTS, CUT_OFF = {"D": 4, "I": 3, "K": 0, "R": 3}, 3
#: States of the roles so far: none, system, ending with a user turn, ending with an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Marks of turns that must go, and of the end of a conversation; other turns are marked by the initial of their role.
GONE, END = "-", "$"
#: What is counted for each conversation.
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _arcs(mark: str, state: int) -> list[tuple[str, int, int, bool]]:
    """Letter, cost, next state and whether the turn is then done, by letter; capital marks are cut-off turns."""
    after = ASSISTANT if state == USER else USER
    insert = ("I", COSTS["I"], after, False)
    if mark == END:
        return [("", 0, state, True), insert] if state in (NOTHING, ASSISTANT) else [insert]
    arcs = [("D", COSTS["D"], state, True), insert]
    if mark != GONE:
        more = CUT_OFF if mark.isupper() else 0
        own = {"s": SYSTEM if state == NOTHING else None, "u": USER, "a": ASSISTANT}.get(mark.lower())
        if own is not None and own in (SYSTEM, after):
            arcs.append(("K", COSTS["K"] + more, own, True))
        arcs.append(("R", COSTS["R"] + more, after, True))
    return arcs


@lru_cache(maxsize=100_000)
def priced(mark: str, ahead: tuple[float, ...]) -> tuple[tuple[float, ...], tuple[tuple[tuple[str, int], ...], ...]]:
    """Prices of a level's four nodes, given those of the next level, and the edits that each state's tight arcs spell.

    Edits are pairs of a letter and the state after it.
    """
    # User and assistant states never lead back to the first two; if the next level has no way on for them, this one has none.
    prices = [0, 0] + [0 if min(ahead[USER:]) < inf else inf] * 2

    def price(state: int, done: bool) -> float:
        return ahead[state] if done else prices[state]

    for origin in range(4):
        path = [origin]
        while prices[path[-1]] < inf:
            arcs = _arcs(mark, path[-1])
            best = min(cost + price(state, done) for _, cost, state, done in arcs)
            if best > prices[path[-1]]:
                prices[path[-1]] = best
                if len(path) > 1:
                    path.pop()
                continue
            state, done = next((state, done) for _, cost, state, done in arcs if cost + price(state, done) == best)
            if done:
                break
            path.append(state)
    edits = []
    for state in range(4):
        steps, done = [], prices[state] == inf
        while not done:
            letter, state, done = next((letter, to, done) for letter, cost, to, done in _arcs(mark, state) if cost + price(to, done) == prices[state])
            steps.append((letter, state))
        edits.append(tuple(steps))
    return tuple(prices), tuple(edits)


def solve(marks: str, goal: int | None = None) -> tuple[list[float], list]:
    """The least cost from each state, and each turn's edits by state.

    Without a ``goal`` the marks end a conversation; otherwise they must lead to that state.
    """
    ahead = (0.0,) * 4 if goal is None else tuple(0.0 if state == goal else inf for state in range(4))
    levels, paid = [], 0.0
    for mark in reversed(marks + END if goal is None else marks):
        # Only differences matter, so few different levels exist.
        least = min(ahead)
        paid += least
        ahead, edits = priced(mark, tuple(a - least for a in ahead))
        levels.append(edits)
    return [a + paid for a in ahead], levels[::-1]


def trace(levels: list, state: int) -> Iterator[tuple[tuple[str, int], ...]]:
    """The edits at each turn when the turns before it lead to ``state``."""
    for edits in levels:
        yield edits[state]
        if edits[state]:
            state = edits[state][-1][1]


def _piece_costs(turns: pd.DataFrame) -> pd.DataFrame:
    """For each first and last state of a piece, its least cost and the place of its letters among those with the same first state."""
    marks = "".join(turns.sort_values("place")["mark"])
    first = turns.iloc[0]
    out = []
    for goal in [None] if first["piece"] == first["last"] else range(4):
        costs, levels = solve(marks, goal)
        out += [(start, goal, costs[start], "".join(letter for edits in trace(levels, start) for letter, _ in edits))
                for start in range(4) if costs[start] < inf]
    found = pd.DataFrame(out, columns=["start", "goal", "cost", "letters"])
    found["turn"] = found.groupby("start")["letters"].rank(method="dense")
    return found.drop(columns="letters").assign(conversation=first["conversation"], piece=first["piece"])


def _chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states in which each piece of a conversation begins and ends."""
    ahead, ways = None, []
    for piece, found in pieces.sort_values("piece", ascending=False).groupby("piece", sort=False):
        total = found["cost"] if ahead is None else found["cost"] + found["goal"].map(ahead)
        best = found.assign(total=total).sort_values(["total", "turn"]).drop_duplicates("start").set_index("start")
        ahead = best["total"].reindex(range(4), fill_value=inf)
        ways.append((piece, best["goal"]))
    state, out = NOTHING, []
    for piece, goals in reversed(ways):
        goal = None if pd.isna(goals[state]) else int(goals[state])
        out.append((pieces["conversation"].iloc[0], piece, state, goal))
        state = goal
    return pd.DataFrame(out, columns=["conversation", "piece", "start", "goal"]).astype({"goal": "Int32"})


def _edit_piece(turns: pd.DataFrame) -> pd.DataFrame:
    """The edits of all conversations in one piece, at eight steps for each turn."""
    out = []
    for conversation, rows in turns.sort_values("place").groupby("conversation", sort=False):
        start, goal = rows["start"].iloc[0], rows["goal"].iloc[0]
        _, levels = solve("".join(rows["mark"]), None if pd.isna(goal) else int(goal))
        own = [*zip(rows["place"].tolist(), rows["row"].tolist())]
        for n, edits in enumerate(trace(levels, NOTHING if pd.isna(start) else int(start))):
            # What is inserted at the end comes after the last turn.
            place, row = own[n] if n < len(own) else (own[-1][0] + 1, None)
            for step, (letter, state) in enumerate(edits, 8 - len(edits)):
                if letter:
                    role = {"D": None, "K": None}.get(letter, "assistant" if state == ASSISTANT else "user")
                    position = place * 8 + step
                    # Inserted turns have numbers of their own, below those of all rows.
                    out.append((conversation, position, -1 - position if letter == "I" else row, letter, role))
    return pd.DataFrame(out, columns=["conversation", "position", "row", "edit", "given_role"])


def repaired(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All turns with their ``fault`` and ``edit``, in the order of ``position``, and the turns to insert.

    Columns: the conversation, ``position``, the turn, ``role`` and ``text``
    as they are (NULL where a turn is inserted), ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or NULL), ``edit`` (D delete, I insert, K keep,
    R give another role) and ``new_role`` (NULL where the turn goes).

    A turn is blank without any visible character, NULL text included; a
    duplicate if role and text occur earlier in its conversation; and truncated
    if its last visible character ends no sentence.  The first of these
    counts.  Turns are taken by number, NULL first, and those with the same
    number by role and text.  Rows without a conversation are left out.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    kept = stored(rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
        F.monotonically_increasing_id().alias("row"), F.md5(words).alias("digest"),
        F.when(~words.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~words.rlike(rf"[.!?]({SPACES})?\z"), "truncated").alias("fault")), "turns")
    firsts = kept.groupBy("conversation", "role", "digest").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(
        F.when(initial.isin("s", "u", "a"), F.when(F.col("fault").isNull(), initial).otherwise(F.upper(initial)))
        .otherwise(F.when(F.col("fault").isNull(), "x").otherwise("X")))
    order = ["conversation", "turn", "role", "digest", "row"]
    fault = F.when(F.col("first").isNull() & F.coalesce(F.col("fault") != "blank", F.lit(True)), "duplicate").otherwise(F.col("fault"))
    # The number of a row is that of its partition, in order, and its own within it.
    placed = stored(kept.drop("text").join(firsts, "row", "left").withColumn("fault", fault).withColumn("mark", mark)
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("row", "conversation", "fault", "mark", F.monotonically_increasing_id().alias("place")), "turns-in-order")
    pieces = placed.withColumn("piece", F.shiftright("place", 33))
    # At most one conversation goes on from a piece to the next.
    long = pieces.groupBy("conversation").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last").drop("first")
    types = dict(pieces.dtypes)["conversation"]
    costs = (pieces.join(F.broadcast(long), "conversation").groupBy("conversation", "piece")
             .applyInPandas(_piece_costs, f"conversation {types}, piece long, start int, goal int, cost double, turn double"))
    ways = stored(costs.groupBy("conversation").applyInPandas(_chain, f"conversation {types}, piece long, start int, goal int"), "long-conversations")
    edits = (pieces.select("conversation", "piece", "place", "row", "mark").join(F.broadcast(ways), ["conversation", "piece"], "left")
             .groupBy("piece").applyInPandas(_edit_piece, f"conversation {types}, position long, row long, edit string, given_role string"))
    told = kept.select("row", "turn", "role", "text").join(placed.select("row", "fault"), "row")
    return edits.join(told, "row", "left").select(
        F.col("conversation").alias(conversation), "position", F.col("turn").alias(turn), F.col("role").alias(role), F.col("text").alias(text),
        "fault", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("given_role")).alias("new_role"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; turns come sorted, and only one at a time is looked at."""
    current, told, kind = None, None, None

    def row() -> pa.RecordBatch:
        gaps = 0 if told["low"] is None else told["high"] - told["low"] + 1 - told["turns"]
        counts = [gaps, *[told[name] for name in COUNTS[1:]]]
        return pa.RecordBatch.from_arrays(
            [pa.array([current], kind), *[pa.array([n], pa.int64()) for n in counts], pa.array(["".join(told["audit"])]), pa.array([told["lines"].hexdigest()])],
            names=["conversation", *COUNTS, "audit", "repaired_sha256"])

    for batch in slices(batches, "text"):
        kind = batch.schema.field("conversation").type
        for conversation, turn, role, text, fault, edit, new_role in zip(*[column.to_pylist() for column in batch.columns]):
            if told is None or conversation != current:
                if told is not None:
                    yield row()
                current = conversation
                told = dict.fromkeys(COUNTS, 0) | {"low": None, "high": None, "turns": 0, "audit": [], "lines": hashlib.sha256(), "role": None, "any": False}
            if edit != "I":
                initial = (role or " ")[:1]
                told["illegal"] += told["role"] is not None and told["role"] + initial not in ("su", "ua", "au")
                told["role"] = initial
                if fault:
                    told[fault] += 1
                if turn is not None and turn != told["high"]:
                    told["low"] = turn if told["low"] is None else told["low"]
                    told["high"] = turn
                    told["turns"] += 1
            told["audit"].append(edit)
            told["cost"] += COSTS[edit]
            if edit != "D":
                told["cost"] += CUT_OFF if fault == "truncated" else 0
                told["lines"].update(f"{chr(10) if told['any'] else ''}{new_role}:{text or ''}".encode())
                told["any"] = True
    if told is not None:
        yield row()


def summaries(edited: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What :func:`repaired` found and did, one row for each conversation.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring turns whose roles do not follow each other),
    ``cost``, ``audit`` (the letters of all edits) and ``repaired_sha256`` of the
    remaining turns as lines ``role:text``.  A conversation's digest needs its
    turns one after another, so one task streams through them.
    """
    plain = edited.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
                          "fault", "edit", "new_role", "position")
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return (plain.repartition("conversation").sortWithinPartitions("conversation", "position").drop("position")
            .mapInArrow(_summaries, f"conversation {dict(plain.dtypes)['conversation']}, {counts}, audit string, repaired_sha256 string")
            .withColumnRenamed("conversation", conversation))
