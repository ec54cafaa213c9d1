"""Repair of conversations whose turns do not alternate as a chat should.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns without text and repeated turns are deleted;
beyond that the cheapest edits are looked for that leave a sound conversation:
keep a turn (K), give it another role (R), delete it (D), or insert an empty
user or assistant turn (I).

The roles of a sound conversation of a given length are known, so the turns are
aligned with those of each length by dynamic programming over (turns used, roles
written). Tables are narrow: a cell is left out when the insertions or deletions
that lead to it, or that it still needs, cost more than the best repair found so
far, and so is a length. Of the cheapest repairs, the one whose edits come first
in ASCII order is taken, by comparing the edits read back from each table.

Long conversations are aligned in blocks from the last to the first. What a
block costs depends on later ones only through the role that it ends with, so the
result is the same and the time grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENAME, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 16

# What may follow the last role written ("" before the first), and the edits that still complete it at the end.
FOLLOWS = {"": "us", "s": "u", "u": "a", "a": "u"}
AT_END = {"": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}


@dataclass(frozen=True)
class Block:
    """Turns as one letter each: the role's initial (x for other roles), upper case if the text is cut off, or -
    if the turn has to go."""

    turns: str

    def least_cost(self) -> int:
        """What any repair costs: deletions that have to be, and one surcharge for each text that is cut off."""
        return DELETE * self.turns.count("-") + CUT_OFF * sum(t.isupper() for t in self.turns)

    def simple_repair(self, last: str, after: dict[str, tuple[int, str]]) -> int:
        """The cost of a repair without choices: keep or rename every turn that may stay."""
        cost = self.least_cost()
        for turn in self.turns.lower().replace("-", ""):
            fits = turn in FOLLOWS[last]
            cost += 0 if fits else RENAME
            last = turn if fits else FOLLOWS[last][0]
        return cost + after[last][0]


def _band(shift: int, slack: int, delete: int) -> tuple[int, int]:
    """The range of (roles written - turns that may stay) in which insertions and deletions before and after
    a cell cost at most ``slack``, if they add up to ``shift`` in the end."""
    cost = lambda d: INSERT * d if d > 0 else -delete * d
    fits = [d for d in range(-(slack // delete), slack // INSERT + 1) if cost(d) + cost(shift - d) <= slack]
    return (fits[0], fits[-1]) if fits else (1, 0)


def align(block: Block, roles: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from the block's turns to ``roles`` (of equal ones, the first in ASCII order), or None
    if they cost more than ``limit``."""
    turns, size = block.turns, len(roles)
    stay = [0, *accumulate(t != "-" for t in turns)]
    delete = DELETE - CUT_OFF if any(t.isupper() for t in turns) else DELETE
    low, high = _band(size - stay[-1], limit - block.least_cost(), delete)
    if low > high:
        return None
    never = limit + 1

    def edits(i: int, j: int, rest: dict[int, int], here: dict[int, int]) -> Iterator[tuple[int, str]]:
        """(cost, edit) of each next edit with the best that can follow, in ASCII order of the edits."""
        turn = turns[i] if i < len(turns) else ""
        if turn:
            yield DELETE + rest.get(j, never), "D"
        if j < size and roles[j] != "s":
            yield INSERT + here.get(j + 1, never), "I"
        if j < size and turn not in ("", "-"):
            extra = CUT_OFF if turn.isupper() else 0
            if turn.lower() == roles[j]:
                yield extra + rest.get(j + 1, never), "K"
            elif roles[j] != "s":
                yield extra + RENAME + rest.get(j + 1, never), "R"

    costs: list[dict[int, int]] = [{} for _ in range(len(turns) + 2)]
    for i in range(len(turns), -1, -1):
        for j in range(min(size, stay[i] + high), max(0, stay[i] + low) - 1, -1):
            at_end = i == len(turns) and j == size
            cost = 0 if at_end else min((c for c, _ in edits(i, j, costs[i + 1], costs[i])), default=never)
            if cost <= limit:
                costs[i][j] = cost
    if 0 not in costs[0]:
        return None
    i, j, audit = 0, 0, []
    while i < len(turns) or j < size:
        edit = next(e for c, e in edits(i, j, costs[i + 1], costs[i]) if c == costs[i][j])
        audit.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return costs[0][0], "".join(audit)


def _repair_block(block: Block, last: str, after: dict[str, tuple[int, str]]) -> tuple[int, str]:
    """The cheapest edits from here to the end, when ``last`` was written before and ``after`` follows the block."""
    best = (block.simple_repair(last, after), "~")  # a bound on the cost; after all edits in ASCII order
    stay = len(block.turns) - block.turns.count("-")
    for first in FOLLOWS[last]:
        endless = (first if first == "s" else "") + ("au" if first == "a" else "ua") * (len(block.turns) + best[0])
        for size in sorted(range(first == "s", stay + best[0] // INSERT + 1), key=lambda n: abs(n - stay)):
            roles = endless[:size]
            cost, edits = after[roles[-1:] or last]
            found = align(block, roles, best[0] - cost)
            if found:
                best = min(best, (found[0] + cost, found[1] + edits))
    return best


@lru_cache(1 << 16)
def cheapest_edits(turns: str, block_turns: int = BLOCK) -> tuple[int, str]:
    """(cost, edits) for turns written as in Block."""
    after = AT_END
    for start in range((len(turns) - 1) // block_turns * block_turns, -1, -block_turns):
        block = Block(turns[start:start + block_turns])
        after = {last: _repair_block(block, last, after) for last in (FOLLOWS if start else [""])}
    return after[""]


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """What is wrong with a conversation, given as (number, role, text) in order, and the repaired turns."""
    letters, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        said, again = text.strip(SPACE), (role, text) in seen
        seen.add((role, text))
        fault = "blank" if not said else "duplicate" if again else "truncated" if said[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    cost, audit = cheapest_edits("".join(letters))
    rest, repaired = iter(turns), []
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            # Only the first turn can be a system turn, and it is a kept one.
            expected = ROLES[FOLLOWS[repaired[-1]["role"][:1] if repaired else ""][0]]
            repaired.append({"role": role if edit == "K" else expected, "text": text})
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": repaired}


REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role:string,text:string>>")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, its faults, the cost and edits of the cheapest repair, and its ``turns``.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` (role and text said before) and ``truncated`` (text that
    does not end a sentence) count turns by their first fault; ``illegal`` counts
    neighbours that may not follow each other. Turns go by number, those without
    one first, and equal numbers by role and text. NULL roles and texts are read
    as one space. Rows with a NULL conversation id form one conversation. An
    empty table gives no rows. Other columns are ignored. A conversation is held
    by one task, as its repaired turns are one row.
    """
    or_space = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).cast("long").alias("turn"), or_space(role_col, "role"), or_space(text_col, "text")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("rows"))
    kind = gathered.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([(t["turn"], t["role"], t["text"]) for t in said.as_py()]) for said in batch.column("rows")]
            columns = {name: [f[name] for f in found] for name in (*COUNTS, "audit", "turns")}
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(columns[c], pa.int64()) for c in COUNTS),
                 pa.array(columns["audit"], pa.string()),
                 pa.array(columns["turns"], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
                names=["conv_id", *columns])

    return gathered.mapInArrow(repaired, f"conv_id {kind}, {REPAIRED}")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
