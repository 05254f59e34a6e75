"""Cheapest edits of conversations against a plain search over all edits.

The turns are made up for these tests.
"""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from pricetrends.llm import turn_repair

CUT, GOOD = "and then", "Fine."


def cheapest(turns):
    """Cost, letters and remaining lines for turns of (role, text, fault), by trying every edit at every turn."""
    @lru_cache(None)
    def best(i, roles, inserted):
        # Only whether there is a system turn, and the last role, decide what may follow.
        found = []
        if i == len(turns):
            if roles in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text, fault = turns[i]
            found.append(add(best(i + 1, roles, 0), 4, "D"))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                for new, letter, cost in [(role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)]:
                    if follows(roles, new):
                        found.append(add(best(i + 1, new[:1], 0), cost + more, letter, f"{new}:{text}"))
        if inserted < 2:
            for new in ("user", "assistant"):
                if follows(roles, new):
                    found.append(add(best(i, new[:1], inserted + 1), 3, "I", f"{new}:"))
        return min((f for f in found if f), default=None)

    def add(rest, cost, letter, *line):
        return rest and (rest[0] + cost, letter + rest[1], (*line, *rest[2]))

    def follows(roles, new):
        return roles + (new or " ")[:1] in ("s", "u", "su", "ua", "au")

    return best(0, "", 0)


def expected(turns):
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", hashlib.md5((t[2] or "").encode()).hexdigest()))
    seen, told = set(), []
    for _, role, text in order:
        words = (text or "").split()
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))
        told.append((role, text, fault))
    cost, audit, lines = cheapest(tuple(told))
    numbers = {t[0] for t in turns} - {None}
    initials = [(t[1] or " ")[:1] for t in order]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(f == k for *_, f in told) for k in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, longest):
    return [(rng.choice([None, *range(12)]) if rng.random() < 0.1 else n, rng.choice(["user", "assistant", "system", "user", "assistant", None, "tool", ""]),
             rng.choice([GOOD, CUT, "", None, " \n", f"Number {rng.random()}.", f"Cut {rng.random()}", "Ends! \t"])) for n in range(rng.randint(1, longest))]


@pytest.mark.parametrize("partitions", [1, 40])
def test_edits_match_a_search_over_all_edits(spark, partitions):
    rng = random.Random(7)
    talks = {i: made_up_turns(rng, 7) for i in range(150)} | {1000: made_up_turns(rng, 300)}
    rows = [(i, *t, "x", "y") for i, turns in talks.items() for t in turns] + [(None, 1, "user", GOOD, "x", "y")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string, fault string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    # With many partitions the long conversation lies in several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = {r[0]: tuple(r)[1:] for r in turn_repair.summaries(turn_repair.repaired(df)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {i: expected(turns) for i, turns in talks.items()}


def test_repaired_turns_can_be_read(spark):
    df = spark.createDataFrame([("a", 1, "user", "Hello."), ("a", 2, "user", "Are you there?"), ("a", 3, "assistant", "")],
                               "conv_id string, turn int, role string, text string")
    found = turn_repair.repaired(df).orderBy("position").select("turn", "fault", "edit", "new_role", "text").collect()
    assert [tuple(r) for r in found] == [(1, None, "K", "user", "Hello."), (2, None, "R", "assistant", "Are you there?"), (3, "blank", "D", None, "")]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.summaries(turn_repair.repaired(df)).collect() == []
