"""The cheapest repairs against a search through all of them. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from fundspark.llm import conversation_repair as C

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def search_all(turns: str):
    """Cost and letters of the best repair, found by trying every list of edits."""
    best = [(2 * len(turns), "D" * (len(turns) // 2))]

    def visit(at, roles, cost, letters, inserted):
        if cost > best[0][0]:
            return
        if at == len(turns) and WELL_FORMED.match(roles):
            best[0] = min(best[0], (cost, letters))
        if inserted < 2:
            for role in "ua":
                visit(at, roles + role, cost + 3, letters + "I", inserted + 1)
        if at < len(turns):
            role, fault = turns[at : at + 2]
            extra = 3 if fault == "t" else 0
            visit(at + 2, roles, cost + 4, letters + "D", 0)
            if fault not in "bd":
                visit(at + 2, roles + role, cost + extra, letters + "K", 0)
                for other in "ua":
                    visit(at + 2, roles + other, cost + 3 + extra, letters + "R", 0)

    visit(0, "", 0, "", 0)
    return best[0]


def made_up_turns(rng: random.Random, most: int) -> str:
    return "".join(rng.choice("suauax") + rng.choice("---bdt") for _ in range(rng.randint(0, most)))


def test_best_edits_match_a_full_search():
    rng = random.Random(5)
    for _ in range(150):
        turns = made_up_turns(rng, 3)
        assert C.best_edits(turns) == search_all(turns), turns


def test_blocks_joined_give_the_whole():
    rng = random.Random(6)
    for _ in range(100):
        turns = made_up_turns(rng, 60)
        whole = C.join_ways(C.find_ways(turns, [""]), C.ENDINGS)["", ""]
        parts = [C.find_ways(turns[i : i + 6], list(C.GRAMMAR)) for i in range(0, len(turns), 6)] or [C.find_ways("", [""])]
        assert C.join_ways(C.join_all(parts), C.ENDINGS)["", ""] == whole, turns


def repaired(rows, spark, schema="conv_id long, turn int, role string, text string, place string"):
    turns = spark.createDataFrame(rows, schema).repartition(5)
    plans = C.plan_repairs(turns)
    fixed = C.repair(turns, plans)
    texts = {}
    for row in sorted(fixed.collect(), key=lambda r: (r["conv_id"] or 0, r["place"])):
        texts.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    digests = {r["conv_id"]: r["sha256"] for r in C.conversation_digests(fixed).collect()}
    assert digests == {key: hashlib.sha256("\n".join(lines).encode()).hexdigest() for key, lines in texts.items()}
    return {r["conv_id"]: r for r in plans.collect()}, texts


def test_odd_conversations(spark):
    plans, texts = repaired([
        (1, 1, "user", "Hi.", None), (1, 2, "assistant", "Hello!", None),
        (2, 5, "user", "Same.", None), (2, 5, "user", "Same.", None), (2, 6, None, None, None),
        (3, None, "user", "Which?", "x"), (3, 1, "robot", "That one", None), (3, 1, "assistant", " \n", None),
        (None, 1, "assistant", "Alone.", None),
    ], spark)
    assert texts == {1: ["user:Hi.", "assistant:Hello!"], 2: ["user:Same.", "assistant:"],
                     3: ["user:Which?", "assistant:That one"], None: ["user:", "assistant:Alone."]}
    assert [plans[k]["audit"] for k in (1, 2, None)] == ["KK", "KDDI", "IK"]
    assert (plans[2]["blank"], plans[2]["duplicate"], plans[2]["illegal"], plans[2]["cost"]) == (1, 1, 2, 11)
    assert (plans[3]["blank"], plans[3]["truncated"], plans[3]["cost"]) == (1, 1, 10)


def test_one_long_conversation_is_shared_by_tasks(spark):
    rng = random.Random(8)
    rows = [(1, turn, rng.choice(["user", "assistant"]), f"Line {turn}{rng.choice('..!,')}", None) for turn in range(700)]
    rows += [(2, turn, "user", "Again.", None) for turn in range(300)]
    plans, texts = repaired(rows, spark)
    turns = "".join(role[0] + ("t" if text.endswith(",") else "-") for _, _, role, text, _ in rows[:700])
    assert (plans[1]["cost"], plans[1]["audit"]) == C.best_edits(turns)
    assert texts[2] == ["user:Again.", "assistant:"] and plans[2]["duplicate"] == 299


def test_nothing_to_repair(spark):
    assert repaired([], spark) == ({}, {})
    plans, texts = repaired([(1, 1, "user", "", None)], spark)
    assert plans[1]["audit"] == "D" and texts == {}
