"""Repairing conversations whose turns were lost, emptied, cut short, repeated or given to the wrong speaker.

A sound conversation is an optional system turn followed by one or more pairs of a user's and an assistant's turn, or has
no turn at all. Turns can be kept, given to another speaker, deleted, and empty ones inserted, each at a
cost; the cheapest way wins.

It is found by a depth-first search over the turns with an explicit stack. A bound on what the remaining turns must
cost at least is known for each place and speaker due, so branches that cannot beat the best repair so far
are cut, and so is any branch that comes to a place where a cheaper or earlier one has been.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.tables import GAP_CHARACTERS

DELETE, INSERT, KEEP, RENAME = "DIKR"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
#: What an unfinished turn costs if it is not deleted.
UNFINISHED = 3
SPEAKERS = {"u": "user", "a": "assistant"}
#: After nothing, a system turn, a user's and an assistant's: who may speak next and what that leads to.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DUE = ("u", "u", "a", "u")
COMPLETE = (0, 3)
FAULTS = ("blank", "duplicate", "truncated")


def faults_of(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, a repeat of an earlier turn, or without closing punctuation."""
    seen, out = set(), []
    for role, text in turns:
        written = text.rstrip(GAP_CHARACTERS)
        out.append("blank" if not written else "duplicate" if (role, text) in seen
                   else "truncated" if written[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _edits(at: int, state: int, initials: Sequence[str], faults: Sequence[str | None]) -> list[tuple[str, int, int, int]]:
    """(edit, cost, next turn, next state) of everything that can be done at a place, by the edits' letters."""
    steps = []
    if at < len(initials):
        steps.append((DELETE, COSTS[DELETE], at + 1, state))
    steps.append((INSERT, COSTS[INSERT], at, NEXT[state][DUE[state]]))
    if at < len(initials) and faults[at] not in ("blank", "duplicate"):
        extra = UNFINISHED if faults[at] == "truncated" else 0
        after = NEXT[state].get(initials[at]) if initials[at] else state
        if after is not None:
            steps.append((KEEP, extra, at + 1, after))
        steps.append((RENAME, COSTS[RENAME] + extra, at + 1, NEXT[state][DUE[state]]))
    return steps


def _bounds(initials: Sequence[str], faults: Sequence[str | None]) -> list[list[int]]:
    """What the turns from each place on cost at least, for each state."""
    n = len(initials)
    bounds = [[0] * len(NEXT) for _ in range(n + 1)]
    for at in range(n, -1, -1):
        own = [0 if at == n and s in COMPLETE else min(
            (cost + bounds[to][after] for edit, cost, to, after in _edits(at, s, initials, faults) if edit != INSERT), default=math.inf)
            for s in range(len(NEXT))]
        for _ in range(2):  # two insertions lead from any state to any that insertions can reach
            own = [min(own[s], COSTS[INSERT] + own[NEXT[s][DUE[s]]]) for s in range(len(NEXT))]
        bounds[at] = own
    return bounds


def cheapest_edits(initials: Sequence[str], faults: Sequence[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in ASCII order."""
    bounds = _bounds(initials, faults)
    best: tuple[float, tuple | None] = (math.inf, None)
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, 0, 0, None)]
    while stack:
        cost, at, state, path = stack.pop()
        # Branches of equal cost are taken in ASCII order, so a later one must be cheaper to matter.
        if cost + bounds[at][state] >= best[0] or reached.get((at, state), math.inf) <= cost:
            continue
        reached[at, state] = cost
        if at == len(initials) and state in COMPLETE:
            best = (cost, path)
            continue
        steps = sorted(((cost + c + bounds[to][after], edit, cost + c, to, after)
                        for edit, c, to, after in _edits(at, state, initials, faults)), reverse=True)
        stack += [(total, to, after, (path, edit)) for _least, edit, total, to, after in steps]
    letters, path = [], best[1]
    while path is not None:
        path, edit = path
        letters.append(edit)
    return int(best[0]), "".join(reversed(letters))


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    left, state, out = iter(turns), 0, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = SPEAKERS[DUE[state]]
        state = NEXT[state][role[0]] if role else state
        out.append((role, text))
    return out


def _repaired(turns: list[dict]) -> dict:
    rows = [(t["role"], t["text"]) for t in turns]
    faults, initials = faults_of(rows), [role[:1] for role, _text in rows]
    cost, edits = cheapest_edits(initials, faults)
    return {**{f: faults.count(f) for f in FAULTS}, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": [{"role": r, "text": t} for r, t in apply_edits(rows, edits)]}


_RESULT = pa.struct([*[(c, pa.int64()) for c in (*FAULTS, "illegal", "cost")], ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired), one row per conversation.

    ``gaps`` counts turn numbers missing between the first and the last; the next three count turns by their first
    fault, and ``illegal`` neighbours that should not follow each other. ``audit`` has the edits' letters (D, I, K,
    R) in order, and ``repaired`` the turns that they lead to. Turns are in order of their number, missing ones
    first and equal ones by role and text. NULL roles and texts count as one space, so such a turn is
    blank. Rows without a conversation id form one conversation; repeated rows are repeated turns. Other
    columns are ignored. A repaired conversation is one value of the result, so it has to fit in a task's memory.
    """
    spaced = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), spaced(role).alias("role"), spaced(text).alias("text")).alias("row"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    numbers = F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"]), lambda n: n.isNotNull()))
    repair = F.arrow_udf(lambda column: pa.array([_repaired(r) for r in column.to_pylist()], _RESULT),
                         "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
                         "repaired:array<struct<role:string,text:string>>>")
    gaps = F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers"), F.lit(0)).cast("long")
    return (gathered.withColumn("numbers", numbers).withColumn("found", repair("rows"))
            .select("conv_id", gaps.alias("gaps"), "found.*"))


def written_turns(repaired: Column) -> Column:
    """Turns as text, ``role:text`` for each and a line break between them."""
    return F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
