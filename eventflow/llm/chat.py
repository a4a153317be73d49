"""Repair of chat transcripts whose roles don't alternate, at the least cost.

A legal conversation is an optional system turn, then user and assistant turns in alternation,
with an assistant turn at the end. Each input turn keeps its role or gets another, and joins the turn
before it, follows it, or has an empty turn put in before it. Dynamic programming over the automaton of
legal turns finds the cheapest repair.

Conversations may be of any length. Turns are sorted over the whole table, and a conversation that
runs over several partitions is solved in pieces: for each piece the least cost from every state to every
state is a small matrix, these matrices compose, and then each piece is repaired between its known ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Turns that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0

#: A repair step: cost, action, empty turns put in before it.
Step = tuple[float, str, tuple[int, ...]]


def _ways(state: int, role: int) -> list[Step]:
    """How a turn of this role can come after a state."""
    ways: list[Step] = []
    if role in FOLLOWS[state]:
        ways.append((0.0, "keep", ()))
    if role == state:
        ways.append((MERGE, "merge", ()))
    ways += [(INSERT, "insert", (x,)) for x in FOLLOWS[state] if role in FOLLOWS[x]]
    return ways


def _steps(given: int) -> dict[tuple[int, int], Step]:
    """The cheapest step between two states that takes in a turn whose given role is this (START: unknown)."""
    best: dict[tuple[int, int], Step] = {}
    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            for cost, action, inserted in _ways(state, role):
                cost += RELABEL * (role != given)
                action = action if role == given else f"relabel+{action}" if action != "keep" else "relabel"
                if (state, role) not in best or cost < best[state, role][0]:
                    best[state, role] = (cost, action, inserted)
    return best


STEPS = [_steps(given) for given in range(4)]
COSTS = np.array([[[steps.get((a, b), (np.inf,))[0] for b in range(4)] for a in range(4)] for steps in STEPS])
#: Empty turns that end a conversation in each state, so that an assistant has the last word.
ENDING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
END_COSTS = np.array([INSERT * len(ENDING[state]) for state in range(4)])


def role_number(role: str | None) -> int:
    """The role's number, whatever its case and outer spaces; START if it is none of the three."""
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else START


def compose(given: list[int]) -> np.ndarray:
    """The least cost of taking in all turns from each state to each state."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in given:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repair(given: list[int], start: int, end: int | None) -> list[tuple[int, Step]]:
    """The cheapest role and step for each turn between two states; end None: the cheapest legal ending."""
    costs = np.full(4, np.inf)
    costs[start] = 0.0
    back = []
    for role in given:
        through = costs[:, None] + COSTS[role]
        back.append(through.argmin(axis=0))
        costs = through.min(axis=0)
    state = int((costs + END_COSTS).argmin()) if end is None else end
    path = []
    for role, before in zip(reversed(given), reversed(back), strict=True):
        path.append((state, STEPS[role][int(before[state]), state]))
        state = int(before[state])
    return path[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict], bool, bool]]:
    """Rows of a sorted partition by conversation, and whether it is the partition's first or last.

    A task may read several partitions in a row; a conversation that runs on from one to the next comes in two pieces.
    """
    rows: list[dict] = []
    first = True
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["conv_id"], row["part"]) != (rows[0]["conv_id"], rows[0]["part"]):
                yield rows[0]["conv_id"], rows, first, False
                first, rows = False, []
            rows.append(row)
    if rows:
        yield rows[0]["conv_id"], rows, first, True


def _cut_conversations(ordered: DataFrame) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """Entry and exit states of the pieces of conversations that lie in several partitions.

    Only a partition's first and last conversation can go on in another, so a task returns two small
    matrices at most.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows, first, last in _conversations(batches):
            if first or last:
                part = rows[0]["part"]
                costs = compose([role_number(row["role"]) for row in rows]).ravel()
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part]), "conv_id": pa.array([conv_id], pa.int64()), "costs": pa.array([costs])}
                )

    pieces: dict[int | None, list[tuple[int, np.ndarray]]] = {}
    found = ordered.select("conv_id", "role", "part").mapInArrow(edges, "part long, conv_id long, costs array<double>")
    for part, conv_id, costs in sorted(found.collect(), key=lambda row: row[0]):
        pieces.setdefault(conv_id, []).append((part, np.array(costs).reshape(4, 4)))
    states: dict[tuple[int, int | None], tuple[int, int | None]] = {}
    for conv_id, parts in pieces.items():
        if len(parts) > 1:
            costs, back = np.array([0.0, np.inf, np.inf, np.inf]), []
            for _, piece in parts:
                back.append((costs[:, None] + piece).argmin(axis=0))
                costs = (costs[:, None] + piece).min(axis=0)
            state, last = int((costs + END_COSTS).argmin()), True
            for (part, _), before in zip(reversed(parts), reversed(back), strict=True):
                states[part, conv_id] = (int(before[state]), state, last)
                state, last = int(before[state]), False
    return states


def _markup(role: int, text: str = "") -> str:
    return f"<|{ROLES[role]}|>\n{text}"


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render every conversation: (conv_id, turn, given_role, role, action, cost, rendered).

    turns needs conv_id, turn, role and text; other columns are ignored. There is a row for each input row, and a
    conversation's text is its rendered parts in the order of turn (equal turns: by role, then text; null
    first). Roles are read without regard to case; any other or missing role has to be
    relabelled. A null text is empty. action says keep, merge (into the turn before), relabel, insert (an
    empty turn comes first) or two of these. Rows without conv_id form one conversation.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartitionByRange(*columns)
        .sortWithinPartitions(*columns)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    states = _cut_conversations(ordered)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows, _, _ in _conversations(batches):
            start, end, last = states.get((rows[0]["part"], conv_id), (START, None, True))
            path = repair([role_number(row["role"]) for row in rows], start, end)
            before = start
            for row, (role, (cost, action, inserted)) in zip(rows, path, strict=True):
                merged = action.endswith("merge")
                text = row["text"] or ""
                empty = [_markup(x) for x in inserted]
                opened = f"\n{text}" if merged else "<|end|>\n".join([*([""] if before else []), *empty, _markup(role, text)])
                out.append([conv_id, row["turn"], row["role"], ROLES[role], action, cost, opened])
                before = role
            if last:
                out[-1][-1] += "".join(f"<|end|>\n{_markup(x)}" for x in ENDING[before]) + "<|end|>\n"
                out[-1][-2] += float(END_COSTS[before])
            if len(out) >= 4096:
                yield _batch(out)
                out = []
        yield _batch(out)

    return ordered.mapInArrow(render, _RENDERED)


_RENDERED = "conv_id long, turn long, given_role string, role string, action string, cost double, rendered string"
_KINDS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "given_role": pa.string(),
    "role": pa.string(),
    "action": pa.string(),
    "cost": pa.float64(),
    "rendered": pa.string(),
}


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _KINDS]
    return pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, t), c in zip(_KINDS.items(), columns, strict=True)})
