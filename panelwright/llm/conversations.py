"""Repairs conversations whose turns are missing, repeated, empty, cut off or out of role.

A sound conversation is empty, or user and assistant take turns in it, from a
user's turn to an assistant's, after at most one system turn. The cheapest edits
that make it so are found: keep a turn (K), give it the role of the other side
(R), delete it (D), or insert an empty turn (I). Of equally cheap edits the
alphabetically first are taken.

While turns are read, four states say enough: nothing yet, or the last turn was
a system's, a user's or an assistant's. The search for the edits divides and
conquers: the least costs of reaching each state from the front and of ending
well from the back meet in the middle of the conversation, the best state there
is fixed, and both halves are searched in turn. So nothing is kept per turn but
one number, however long a conversation is.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE = INSERT = CUT_OFF = 3
DELETE = 4
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
LEGAL = {"su", "ua", "au"}
# What a turn's fault means for it.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
HELD_IN_MEMORY = 16 << 20
_NEVER = 1 << 40


def _next_role(state: int) -> int:
    """Who must speak after a state, unless a system turn opens the conversation."""
    return ASSISTANT if state == USER else USER


@functools.cache
def _edits(kind: int) -> list[list[tuple[int, str, int]]]:
    """For each state, how a turn can be handled: cost, edits, next state.

    ``kind`` is 4 times the state that the turn's own role leads to (0 for an
    unknown role) plus its fault. Turns are inserted before the one they make fit.
    """
    own, fault = divmod(kind, 4)
    found = []
    for state in range(4):
        ways = [(DELETE, "D", state)]
        if fault not in (BLANK, DUPLICATE):
            extra = CUT_OFF if fault == TRUNCATED else 0
            if own == SYSTEM and state == NOTHING:
                ways.append((extra, "K", SYSTEM))
            for before, cost, at in (("", 0, state), ("I", INSERT, _next_role(state))):
                ways.append((extra + cost + REROLE, before + "R", _next_role(at)))
                if own == _next_role(at):
                    ways.append((extra + cost, before + "K", own))
        found.append(ways)
    return found


@functools.cache
def _forward(costs: tuple[int, ...], ranks: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Least cost of each state one turn later, and the alphabetical order of the edits behind them."""
    best = [(_NEVER, 0, "")] * 4
    for state, ways in enumerate(_edits(kind)):
        if costs[state] < _NEVER:
            for cost, edits, after in ways:
                best[after] = min(best[after], (costs[state] + cost, ranks[state], edits))
    order = sorted(b[1:] for b in best)
    least = min(b[0] for b in best)
    return (tuple(b[0] - least if b[0] < _NEVER else _NEVER for b in best), tuple(order.index(b[1:]) for b in best))


@functools.cache
def _backward(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Least cost of ending well from each state one turn earlier."""
    found = [min(min(cost + costs[after], _NEVER) for cost, _, after in ways) for ways in _edits(kind)]
    least = min(found)
    return tuple(c - least if c < _NEVER else _NEVER for c in found)


def _search(kinds: Sequence[int], first: int, last: int, state: int, ends: tuple[int, ...],
            out: list[str]) -> int:
    """Appends the best edits of the turns ``first`` to ``last`` and returns the state they lead to."""
    if last - first == 1:
        _, edits, after = min((cost + ends[after], edits, after) for cost, edits, after in _edits(kinds[first])[state])
        out.append(edits)
        return after
    middle = (first + last) // 2
    front = tuple(0 if s == state else _NEVER for s in range(4)), (0, 0, 0, 0)
    for i in range(first, middle):
        front = _forward(*front, kinds[i])
    back = ends
    for i in range(last - 1, middle - 1, -1):
        back = _backward(back, kinds[i])
    crossing = min(range(4), key=lambda s: (front[0][s] + back[s], front[1][s]))
    _search(kinds, first, middle, state, tuple(0 if s == crossing else _NEVER for s in range(4)), out)
    return _search(kinds, middle, last, crossing, ends, out)


def cheapest_edits(kinds: Sequence[int]) -> str:
    """The edits that repair a conversation, given the kind of each of its turns."""
    out: list[str] = []
    state = NOTHING
    if len(kinds):
        state = _search(kinds, 0, len(kinds), NOTHING, tuple(INSERT * len(ENDINGS[s]) for s in range(4)), out)
    return "".join(out) + ENDINGS[state]


class Repair(NamedTuple):
    conv_id: str | None
    gaps: int
    faults: Counter          # how many turns have each fault
    illegal: int             # neighbours whose roles may not follow each other
    cost: int
    audit: str
    turns: Iterator[tuple[str, str, str]]     # edit, role and text of every turn, deleted ones included


def _turns(audit: str, stored) -> Iterator[tuple[str, str, str]]:
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == "I" else pickle.load(stored)
        if edit != "D":
            state = SYSTEM if edit == "K" and role[:1] == "s" else _next_role(state)
        yield edit, role if edit in "DK" else ROLES[state], text


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Repair]:
    """Repairs one conversation after the other; rows must come in order.

    Texts wait in a file of the task while their conversation is read, in memory if it is small.
    """
    with tempfile.SpooledTemporaryFile(HELD_IN_MEMORY) as stored:
        held: list = []

        def finished() -> Repair:
            kinds, seen, faults, illegal = held[1], held[2], held[3], held[4]
            audit = cheapest_edits(kinds)
            stored.seek(0)
            edits = Counter(audit)
            kept = [e for e in audit if e != "I"]
            cost = (DELETE * edits["D"] + REROLE * edits["R"] + INSERT * edits["I"]
                    + CUT_OFF * sum(e != "D" and k % 4 == TRUNCATED for e, k in zip(kept, kinds)))
            gaps = seen[1] - seen[0] + 1 - seen[2] if seen else 0
            return Repair(held[0], gaps, faults, illegal, cost, audit, _turns(audit, stored))

        for frame in frames:
            for conv_id, turn, role, text, fault in zip(
                    frame["conv_id"], frame["turn"].astype(object).where(frame["turn"].notna(), None),
                    frame["role"], frame["text"], frame["fault"]):
                if not held or conv_id != held[0]:
                    if held:
                        yield finished()
                    stored.seek(0)
                    stored.truncate()
                    # Kinds, lowest and highest turn with their number, faults, illegal neighbours, last role.
                    held = [conv_id, bytearray(), None, Counter(), 0, None]
                if turn is not None:
                    low, high, n = held[2] or (turn, None, 0)
                    held[2] = low, turn, n + (turn != high)
                initial = role[:1]
                held[1].append(4 * (" sua".index(initial) if initial and initial in "sua" else 0) + fault)
                held[3][fault] += 1
                held[4] += held[5] is not None and held[5] + initial not in LEGAL
                held[5] = initial
                pickle.dump((role, text), stored)
        if held:
            yield finished()


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one piece and in order.

    Turns with equal numbers are ordered by role and text, which also puts copies side by side.
    """
    # The id as text, since pandas would round large ones beside a NULL.
    rows = (conversations.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                 *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
            .repartition("conv_id"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    bare = F.btrim("text", F.lit(WHITE))
    return (rows.withColumn("copy", copy)
            .withColumn("fault", F.when(bare == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
                            .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text`` for every turn, deleted and inserted ones too.

    Reads ``conv_id, turn, role, text``; other columns are ignored. A NULL role
    or text is one space, rows without a ``conv_id`` are one conversation, and
    turns without a number come first. An empty table gives an empty table.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _conversations(frames):
            part = []
            for place, turn in enumerate(found.turns):
                part.append((found.conv_id, place, *turn))
                if len(part) == 1000:
                    yield pd.DataFrame(part, columns=["conv_id", "place", "edit", "role", "text"])
                    part = []
            yield pd.DataFrame(part, columns=["conv_id", "place", "edit", "role", "text"])

    return (_in_order(conversations)
            .mapInPandas(rows, "conv_id string, place bigint, edit string, role string, text string")
            .withColumn("conv_id", F.col("conv_id").cast("bigint")))


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` neighbours. ``repaired_sha256`` is of ``role:text`` lines. Input
    is treated as by ``repaired_turns``.
    """
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def digest(turns: Iterator[tuple[str, str, str]]) -> str:
        found, between = hashlib.sha256(), b""
        for edit, role, text in turns:
            if edit != "D":
                found.update(between + f"{role}:{text}".encode("utf-8", "replace"))
                between = b"\n"
        return found.hexdigest()

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = []
        for r in _conversations(frames):
            part.append((r.conv_id, r.gaps, r.faults[BLANK], r.faults[DUPLICATE], r.faults[TRUNCATED], r.illegal,
                         r.cost, r.audit, digest(r.turns)))
            if len(part) == 1000:
                yield pd.DataFrame(part, columns=columns)
                part = []
        yield pd.DataFrame(part, columns=columns)

    counts = ", ".join(f"{c} bigint" for c in columns[1:-2])
    return (_in_order(conversations)
            .mapInPandas(rows, f"conv_id string, {counts}, audit string, repaired_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast("bigint")))
