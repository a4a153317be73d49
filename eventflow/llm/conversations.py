"""Repair of damaged conversations by the cheapest edits, found by a bidirectional Dijkstra search.

A place in the edit lattice says how many turns are used up and which role came last. Edits lead from place to
place: keep a turn, give it another role, delete it, or insert an empty one. One search starts before the
first turn, the other after the last. They go on until no cheaper or equally cheap way can be
left undiscovered. Of all cheapest ways, the one whose edits spell the least text wins.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: Turns and conversations that a task returns at once, unless one conversation has more.
BATCH_TURNS = 5_000

#: The role that came last, by its initial ("" before the first turn), and the one that an edit can put next.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Roles that a kept turn may have after the last one.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

#: Turns used up, and the initial of the last role.
Place = tuple[int, str]


class Turn(NamedTuple):
    """What the search needs to know of a turn: its role's initial, whether it has to go, whether its end is missing."""

    initial: str
    useless: bool
    truncated: bool


class Repair(NamedTuple):
    cost: int
    audit: str


def _edits(turns: tuple[Turn, ...], place: Place) -> Iterator[tuple[str, int, Place]]:
    """Edits from a place on, by their initials: delete, insert, keep, relabel."""
    used, last = place
    yield "I", INSERT, (used, NEXT[last])
    if used < len(turns):
        turn = turns[used]
        yield "D", DELETE, (used + 1, last)
        if not turn.useless:
            extra = TRUNCATED * turn.truncated
            yield "R", RELABEL + extra, (used + 1, NEXT[last])
            if turn.initial and turn.initial in FOLLOWS[last]:
                yield "K", extra, (used + 1, turn.initial)


def _edits_to(turns: tuple[Turn, ...], place: Place) -> Iterator[tuple[int, Place]]:
    """The same edits, from their ends: costs and places where they begin."""
    used, _ = place
    for last in NEXT:
        for before in (used, used - 1) if used else (used,):
            for _, cost, end in _edits(turns, (before, last)):
                if end == place:
                    yield cost, (before, last)


class _Search:
    """One of the two searches: least costs of settled places, and a heap of those ahead."""

    def __init__(self, starts: Iterable[Place]):
        self.settled: dict[Place, int] = {}
        self.heap = [(0, place) for place in starts]
        heapq.heapify(self.heap)

    def reach(self) -> float:
        """The cost below which every place is settled."""
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[int, Place]:
        cost, place = heapq.heappop(self.heap)
        self.settled[place] = cost
        return cost, place


@lru_cache(maxsize=1 << 14)
def cheapest_repair(turns: tuple[Turn, ...]) -> Repair:
    """The least cost of legal roles, (s?(ua)+)?, and the initials of the edits that give it, least text first."""
    ahead, back = _Search([(0, "")]), _Search([(len(turns), last) for last in FINAL])
    least = float("inf")
    # A way as cheap as the best is cut by both searches once their reaches add up to more than its cost.
    while (total := ahead.reach() + back.reach()) <= least and total < float("inf"):
        if ahead.reach() <= back.reach():
            cost, place = ahead.settle()
            for _, more, end in _edits(turns, place):
                if end not in ahead.settled:
                    heapq.heappush(ahead.heap, (cost + more, end))
                least = min(least, cost + more + back.settled.get(end, float("inf")))
        else:
            cost, place = back.settle()
            for more, start in _edits_to(turns, place):
                if start not in back.settled:
                    heapq.heappush(back.heap, (cost + more, start))
                least = min(least, cost + more + ahead.settled.get(start, float("inf")))
        least = min(least, ahead.settled.get(place, float("inf")) + back.settled.get(place, float("inf")))
    return Repair(int(least), _least_audit(turns, ahead.settled, back.settled, int(least)))


def _least_audit(turns: tuple[Turn, ...], ahead: dict[Place, int], back: dict[Place, int], least: int) -> str:
    """The least text among the cheapest ways: mark the places on them, then take the first edit that stays on one."""
    on_way: set[Place] = set()

    def stays(cost: int, more: int, end: Place) -> bool:
        if end in back:
            return cost + more + back[end] == least
        return end in on_way and ahead[end] == cost + more

    # Free edits use up a turn, so of equally dear places the one with more turns used is never before the other.
    for place, cost in sorted(ahead.items(), key=lambda x: (x[1], x[0][0]), reverse=True):
        if cost + back.get(place, least + 1) == least or any(stays(cost, more, end) for _, more, end in _edits(turns, place)):
            on_way.add(place)
    place, cost, audit = (0, ""), 0, []
    while place != (len(turns), place[1]) or place[1] not in FINAL or cost != least:
        edit, more, place = min(x for x in _edits(turns, place) if stays(cost, x[1], x[2]))
        audit.append(edit)
        cost += more
    return "".join(audit)


def _apply(audit: str, rows: list[dict]) -> list[dict]:
    """The repaired turns."""
    turns, last, at = [], "", 0
    for edit in audit:
        row = {} if edit == "I" else rows[at]
        at += edit != "I"
        if edit != "D":
            role = row["role"] if edit == "K" else NAMES[NEXT[last]]
            last = role[0]
            turns.append({"role": role, "text": row.get("text") or ""})
    return turns


def _judge(rows: list[dict]) -> tuple[tuple[Turn, ...], dict[str, int]]:
    """Each turn as the search sees it, and how many turns have which fault first."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, turns = set(), []
    for row in rows:
        text = (row["text"] or "").rstrip(SPACE)
        said = (row["role"], row["text"] or "")
        fault = "blank" if not text else "duplicate" if said in seen else "truncated" if text[-1] not in SENTENCE_ENDS else None
        seen.add(said)
        if fault:
            faults[fault] += 1
        turns.append(Turn((row["role"] or "")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    return tuple(turns), faults


def _repaired(conv_id: object, rows: list[dict]) -> dict:
    turns, faults = _judge(rows)
    repair = cheapest_repair(turns)
    numbers = {row["turn"] for row in rows if row["turn"] is not None}
    pairs = zip(turns, turns[1:], strict=False)
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in pairs),
        "cost": repair.cost,
        "audit": repair.audit,
        "turns": _apply(repair.audit, rows),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation: an optional system turn, then pairs of user and assistant turns, or nothing.

    turns needs conv_id, turn, role and text; other columns are ignored. Turns are taken in the order of turn, null first,
    equal ones by role and text. A turn's first fault counts: blank (only white space), duplicate (role and
    text came before) or truncated (doesn't end with . ! or ?). Blank and duplicate turns are deleted. Deleting
    costs 3, a new role 2, an empty inserted turn 2, and a truncated turn that stays 1. Roles are told by
    their first letter. There is a row for each conv_id: gaps (missing numbers between the least and greatest
    turn), blank, duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost, audit
    (the initials of Keep, Rerole, Delete and Insert, in order) and turns, the repaired conversation.
    Rows without conv_id form one conversation. A null text is blank, and a missing role has to be replaced.

    One task repairs a whole conversation, so the longest one has to fit into its memory.
    """
    kind = turns.schema["conv_id"].dataType
    columns = ["conv_id", "turn", "role", "text"]
    ordered = (
        turns.select("conv_id", F.col("turn").cast("long"), "role", "text").repartition("conv_id").sortWithinPartitions(*columns)
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    more = [*[(name, pa.int64()) for name in counts], ("audit", pa.string()), ("turns", pa.list_(turn))]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *more])
        rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
        done, n_turns = [], 0
        for conv_id, conversation in groupby(rows, key=itemgetter("conv_id")):
            done.append(_repaired(conv_id, list(conversation)))
            n_turns += len(done[-1]["turns"])
            if len(done) + n_turns >= BATCH_TURNS:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, n_turns = [], 0
        yield pa.RecordBatch.from_pylist(done, schema)

    numbers = ", ".join(f"{name} long" for name in counts)
    result = f"conv_id {kind.simpleString()}, {numbers}, audit string, turns array<struct<role:string,text:string>>"
    return ordered.mapInArrow(repair, result)
