"""Conversation repair against an exhaustive search. All turns here are made up for the tests, damage included."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from storelens.llm.conversations import NEXT_STATE, cheapest_repair, plan_repairs, repair_conversations, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def searched(signs: str) -> tuple[int, str]:
    """Least cost and edits by trying every edit at every turn."""

    @lru_cache(None)
    def rest(at: int, state: int, inserted: int):
        found = [(0, "")] if at == len(signs) and state in (0, 3) else []

        def then(edit: str, price: int, state: int, at: int, inserted: int = 0) -> None:
            after = rest(at, state, inserted)
            if after:
                found.append((after[0] + price, edit + after[1]))

        for role in "ua":
            if inserted < 3 and (state, role) in NEXT_STATE:
                then("I", 3, NEXT_STATE[state, role], at, inserted + 1)
        if at < len(signs):
            then("D", 4, state, at + 1)
            sign = signs[at]
            extra = 3 if sign.isupper() else 0
            for role in "ua" if sign != "-" else "":
                if (state, role) in NEXT_STATE:
                    then("R", 3 + extra, NEXT_STATE[state, role], at + 1)
            if (state, sign.lower()) in NEXT_STATE:
                then("K", extra, NEXT_STATE[state, sign.lower()], at + 1)
        return min(found, default=None)

    return rest(0, 0, 0)


def test_parse_equals_search_of_all_edits():
    draw = random.Random(5)
    for length in [*range(12)] * 60 + [40, 75]:
        signs = "".join(draw.choice("uauasxUASX-") for _ in range(length))
        assert cheapest_repair(signs) == searched(signs), signs


def test_faults_edits_and_repaired_text(spark):
    turns = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, 4, "user", " \t"),
        (3, None, "system", "Be kind."), (3, 2, "assistant", "Sure."),
        (4, 0, None, None),
    ]
    table = spark.createDataFrame(turns, TURNS).withColumns({"plan": F.lit("x"), "place": F.lit(9), "cost": F.lit(1)}).repartition(3)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 5)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(table, ids).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[2])[1:8] == (2, 1, 1, 1, 1, 11, "KDKD")
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 1, 3, "KIK")
    assert tuple(got[4])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(got[5])[1:8] == (0, 0, 0, 0, 0, 0, "")
    lines = {1: "user:Hi there.\nassistant:Hello!", 2: "user:One?\nassistant:Two", 3: "system:Be kind.\nuser:\nassistant:Sure.", 4: "", 5: ""}
    assert {k: r.repaired_sha256 for k, r in got.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in lines.items()}


def test_a_long_conversation_and_its_turns(spark):
    turns = [(7, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3001)]
    table = spark.createDataFrame(turns, TURNS).repartition(4)
    plans = plan_repairs(table)
    assert [(r.cost, r.audit) for r in plans.collect()] == [(3, "K" * 3001 + "I")]
    rows = repaired_turns(table, plans).collect()
    assert [r.text for r in rows] == [t[3] for t in turns] + [""]
    assert rows[-1].role == "assistant" and [r.place for r in rows] == list(range(3002))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_conversations(empty, empty).collect() == []
