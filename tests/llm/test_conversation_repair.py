"""Repair of turn orders against a search of all edits. The turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from graphwright.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, place int, audit string"


def search(letters):
    """Cheapest edits by best-first search over every way to keep, rename, delete and insert."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, k, before = heapq.heappop(queue)
        if (k, before) in done:
            continue
        done.add((k, before))
        if k == len(letters) and before in ("", "a"):
            return cost, edits
        for role in set(follows[before]) & {"u", "a"}:
            heapq.heappush(queue, (cost + 5, edits + "I", k, role))
        if k < len(letters):
            x, extra = letters[k].lower(), 5 * letters[k].isupper()
            heapq.heappush(queue, (cost + 2, edits + "D", k + 1, before))
            for role in follows[before] if x != "x" else "":
                if role == x:
                    heapq.heappush(queue, (cost + extra, edits + "K", k + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", k + 1, role))


def test_cheapest_repair_equals_a_search_of_all_edits():
    rng = random.Random(4)
    for _ in range(3000):
        letters = "".join(rng.choice("suauauaosxSUAO") for _ in range(rng.randint(0, 24)))
        assert repair.cheapest_repair(letters) == search(letters), letters


def test_long_conversations_are_repaired_in_bounded_steps():
    cost, edits = repair.cheapest_repair("s" + "ua" * 20_000 + "u")
    assert (cost, edits) == (2, "K" * 40_001 + "D")


def test_summary_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "assistant", "More."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 3, "assistant", "cut off, "), (2, None, "user", " \n"),
        (3, None, None, None), (4, 7, "tool", "Found."), (None, 1, "user", "Lost id!"), (None, 2, "assistant", "Yes!"),
    ]
    table = spark.createDataFrame([(*t, "x", 9, "y") for t in turns], SCHEMA)
    found = {r.conv_id: r for r in repair.repair_summary(table).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert counts(found[1]) == (2, 0, 0, 0, 1, 2, "KKDK")
    assert found[1].repaired_sha256 == digest("system:Be kind.", "user:Hello?", "assistant:More.")
    assert counts(found[2]) == (2, 1, 1, 1, 2, 8, "DDDD")
    assert counts(found[3]) == (0, 1, 0, 0, 0, 2, "D") and found[3].repaired_sha256 == digest("")
    assert counts(found[4]) == (0, 0, 0, 0, 0, 2, "D") and counts(found[None]) == (0, 0, 0, 0, 0, 0, "KK")
    kept = repair.repaired_turns(table, repair.diagnose(table)).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.edit, r.role) for r in kept] == [(1, "K", "system"), (2, "K", "user"), (3, "K", "assistant")]
    assert repair.repair_summary(table.limit(0)).count() == 0


def test_inserted_turns_take_the_missing_role(spark):
    rows = [(1, k, "user", f"Question {k}.") for k in range(2)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = spark.createDataFrame([(1, "KIKI")], "conv_id long, audit string")
    kept = repair.repaired_turns(table, edits).orderBy("place").collect()
    assert [(r.role, bool(re.search(r"\d", r.text))) for r in kept] == [("user", True), ("assistant", False)] * 2
