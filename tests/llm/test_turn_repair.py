"""Cheapest repairs against trying every sequence of edits, and faults worked out by hand."""

from __future__ import annotations

import heapq
import random
import re

from shelfmark.llm.turn_repair import cheapest_edits, repair, repair_conversations


def by_search(turns: str) -> tuple[int, str]:
    """The first repair in order of cost and edits, over all sequences of edits."""
    heap, sound = [(0, "", 0, "")], re.compile("(s?(ua)+)?")
    seen = set()
    while True:
        cost, edits, used, written = heapq.heappop(heap)
        if used == len(turns) and sound.fullmatch(written):
            return cost, edits
        state = (used, written[-1:])  # a sound beginning goes on in ways that only its last role decides
        if state in seen:
            continue
        seen.add(state)
        steps = [("I", 3, used, role) for role in "ua"]
        if used < len(turns):
            turn = turns[used]
            steps.append(("D", 4, used + 1, ""))
            if turn != "-":
                extra = 3 if turn.isupper() else 0
                steps += [("K", extra, used + 1, turn.lower())] + [("R", 3 + extra, used + 1, role) for role in "ua"]
        for edit, price, then, role in steps:
            if re.fullmatch("s?(ua)*u?", written + role):
                heapq.heappush(heap, (cost + price, edits + edit, then, written + role))


def test_edits_equal_an_exhaustive_search_for_whole_and_split_conversations():
    rng = random.Random(5)
    for _ in range(1500):
        turns = "".join(rng.choice("suauauaUA-xX") for _ in range(rng.randint(0, 9)))
        want = by_search(turns)
        assert cheapest_edits(turns) == want, turns
        assert cheapest_edits(turns, rng.randint(1, 4)) == want, turns
    for _ in range(20):
        turns = "".join(rng.choice("ua" * 6 + "sUA-x") for _ in range(40))
        assert cheapest_edits(turns) == cheapest_edits(turns, 7) == by_search(turns)


def test_long_conversations_are_repaired_block_by_block():
    rng = random.Random(6)
    turns = "".join(rng.choice("ua" * 6 + "UA-") for _ in range(2000))
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0


# Invented chat turns with every fault.
DAMAGED = [(None, "system", "Be kind."), (0, "user", "Hello."), (0, "user", "Hello."), (1, "assistant", "Hi there"),
           (4, "user", " \n"), (5, "assistant", "Bye!")]


def test_faults_and_repair_of_one_conversation():
    got = repair(DAMAGED)
    assert {k: got[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 1}
    # Deleting the second greeting and the blank turn costs 8; dropping the cut-off reply costs 4, keeping it 3 and a user turn 3.
    assert (got["cost"], got["audit"]) == (12, "KKDDDK")
    assert got["turns"] == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hello."},
                            {"role": "assistant", "text": "Bye!"}]


def test_tables_with_nulls_repeated_rows_and_other_columns(spark):
    rows = [(1, n, role, text, "kept out") for n, role, text in DAMAGED[::-1]]
    rows += [(2, 1, None, "Odd."), (2, 0, "user", None), (None, 0, "user", "Hm?"), (None, None, "assistant", "Well.")]
    frame = spark.createDataFrame([(*r[:4], "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps) == ("KKDDDK", 12, 2)
    assert (got[2].blank, got[2].illegal, got[2].audit, got[2].turns) == (1, 1, "DD", [])
    assert (got[None].audit, got[None].gaps, len(got)) == ("IKKI", 0, 3)
    assert repair_conversations(frame.limit(0)).count() == 0
