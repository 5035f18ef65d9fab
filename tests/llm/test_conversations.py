"""Repairs against a search over all ways to repair a conversation. All turns here are made up for the tests."""

import hashlib
import itertools
import random

from footfall.llm.conversations import repair_conversations, sum_up_repairs
from footfall.llm.queries import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, step int, edit string"
GOOD = ["", "ua", "uaua", "uauaua", "sua", "suaua", "suauaua"]


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        written = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not written else "duplicate" if (role, text) in seen else "" if written[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and turns of the best repair, found by trying every good row of roles."""
    found, marks = [], faults(rows)

    def search(i, left, cost, letters, turns):
        if i == len(rows) and not left:
            found.append((cost, letters, turns))
            return
        if left and left[0] != "s":
            role = {"u": "user", "a": "assistant"}[left[0]]
            search(i, left[1:], cost + 2, letters + "I", [*turns, (role, "")])
        if i < len(rows):
            _, role, text = rows[i]
            search(i + 1, left, cost + 3, letters + "D", turns)
            if left and marks[i] not in ("blank", "duplicate"):
                more = marks[i] == "truncated"
                if role[:1] == left[0]:
                    search(i + 1, left[1:], cost + more, letters + "K", [*turns, (role, text)])
                if left[0] != "s":
                    search(i + 1, left[1:], cost + 2 + more, letters + "R", [*turns, ({"u": "user", "a": "assistant"}[left[0]], text)])

    for roles in GOOD:
        search(0, roles, 0, "", [])
    return min(found, key=lambda f: f[:2])


def digest(turns):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


def frame(spark, conversations):
    rows = [(i, turn, role, text, "x", 1, "y") for i, c in enumerate(conversations) for turn, role, text in c]
    return spark.createDataFrame(rows, SCHEMA)


def test_repairs_equal_a_search_over_all_repairs(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "Why?", "and then", " \n", "Done. "]
    made = [[(t, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"{t}.") for t in range(draw.randint(1, 4))] for _ in range(150)]
    got = {r["conv_id"]: r for r in sum_up_repairs(repair_conversations(frame(spark, made))).collect()}
    for i, rows in enumerate(made):
        cost, letters, turns = cheapest(rows)
        marks, own = faults(rows), got[i]
        assert (own["cost"], own["audit"], own["repaired_sha256"]) == (cost, letters, digest(turns)), rows
        assert [own[k] for k in ("blank", "duplicate", "truncated")] == [marks.count(k) for k in ("blank", "duplicate", "truncated")]
        assert own["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
        assert own["gaps"] == 0


def test_a_conversation_in_many_parts_is_repaired_as_one(spark):
    roles = ["user", "assistant"]
    rows = [(t, roles[t % 2], f"{t}.") for t in range(4000) if t % 1000 != 501]
    # Small parts are otherwise put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = repair_conversations(frame(spark, [rows]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert edits.select("part").distinct().count() > 2
    report = sum_up_repairs(edits).first()
    # Four turns of the assistant are missing: a new one costs 2, as does each wrong role.
    assert (report["cost"], report["gaps"], report["illegal"]) == (8, 4, 4)
    assert report["audit"].count("I") == 4 and set(report["audit"]) == {"I", "K"}
    turns = [(r["role"], r["text"]) for r in edits.orderBy("part", "step").collect()]
    assert report["repaired_sha256"] == digest(turns) and len(turns) == 4000


def test_copies_and_nulls_have_defined_results(spark):
    copies = [(1, "user", "Hello."), *[(2, "assistant", "Hi.")] * 5000, (3, None, "lost"), (None, "user", None)]
    edits = repair_conversations(frame(spark, [copies]))
    assert edits.where("times > 1").select("edit", "times", "fault").collect() == [("D", 4999, "duplicate")]
    report = sum_up_repairs(edits).first()
    assert report["audit"] == "DKK" + "D" * 5000
    assert (report["blank"], report["duplicate"], report["truncated"], report["gaps"]) == (1, 4999, 1, 0)


def test_conversations_without_turns_are_reported(spark):
    none = frame(spark, [])
    assert repair_conversations(none).collect() == []
    report = repair_report(none, spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")).collect()
    assert sorted(map(tuple, report), key=str) == [(7, 0, 0, 0, 0, 0, 0, "", digest([])), (None, 0, 0, 0, 0, 0, 0, "", digest([]))]
