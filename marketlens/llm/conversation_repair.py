"""Repair of broken conversations by the fewest edits, found in linear space.

A sound conversation may open with the system and then alternates user and
assistant, ending with the assistant.  Every turn of a damaged one is kept,
given another role or deleted, and missing turns are put in with empty text;
the cheapest such edits that give a sound conversation are taken.

Between two turns only four things matter: nothing said yet, or who spoke last.
So costs from the front and from the back are vectors of four numbers.  They
meet in the middle of the conversation (Hirschberg's method), which tells in
which of the four states cheapest repairs cross it; each half is then solved
alone.  No table of all turns and states is kept.

Costs: keep 0, another role 2, insertion 2, deletion 3; a turn that breaks off
adds 1 unless it is deleted.  Blank and repeated turns must be deleted.  Among
equally cheap repairs the one whose edits read first in the alphabet
(Delete, Insert, Keep, Rerole) is taken.

Nulls and odd input: a null role or text is empty; turns are ordered with nulls
first, then by role and text; a role other than system, user or assistant can
only be changed or deleted; other columns are ignored; no turns give no rows.
A conversation's turns pass through one task one at a time; it keeps a byte
and a letter for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing said yet, then the last speaker.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after the next turn that a role can be chosen for.
_CHOSEN = (_USER, _USER, _ASSISTANT, _USER)
#: Where keeping a system, user or assistant turn leads from each state.
_KEPT = {" ": {}, "s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: Initials of the roles that may be kept, by number; 0 is any other role.
_ROLES = " sua"
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Cost of the insertions that complete a conversation from each state.
_COMPLETED = (0, 4, 2, 0)
_DELETE, _CHANGE, _INSERT = 3, 2, 2
_FINE, _BLANK, _REPEATED, _BROKEN_OFF = range(4)

Costs = tuple[float, float, float, float]


def _code(initial: str, fault: int) -> int:
    """One number for what matters about a turn: its role and fault."""
    return 4 * max(0, _ROLES.find(initial or " ")) + fault


def _edits(code: int, state: int) -> list[tuple[str, float, int]]:
    """(letter, cost, next state) of every edit that uses up a turn."""
    role, fault = divmod(code, 4)
    edits = [("D", _DELETE, state)]
    if fault in (_FINE, _BROKEN_OFF):
        extra = int(fault == _BROKEN_OFF)
        if state in _KEPT[_ROLES[role]]:
            edits.append(("K", extra, _KEPT[_ROLES[role]][state]))
        edits.append(("R", _CHANGE + extra, _CHOSEN[state]))
    return edits


def _scaled(costs: list[float]) -> Costs:
    """Costs above the least, so that few different vectors occur."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=1 << 16)
def _back(code: int, after: Costs) -> Costs:
    """Cost to finish from each state before a turn, given that after it."""
    costs = [min(c + after[s] for _, c, s in _edits(code, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(costs[s], _INSERT + costs[_CHOSEN[s]]) for s in range(4)]
    return _scaled(costs)


@lru_cache(maxsize=1 << 16)
def _on(code: int, before: Costs) -> Costs:
    """Cost to arrive in each state after a turn, given that before it."""
    reached, costs = list(before), [inf] * 4
    for _ in range(2):
        for s in range(4):
            reached[_CHOSEN[s]] = min(reached[_CHOSEN[s]], _INSERT + reached[s])
    for state in range(4):
        for _, c, s in _edits(code, state):
            costs[s] = min(costs[s], reached[state] + c)
    return _scaled(costs)


@lru_cache(maxsize=1 << 16)
def _one_turn(code: int, state: int, after: Costs) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits of one turn, insertions before it included, and where they lead."""
    done, letters = False, ""
    before = [min(c + after[s] for _, c, s in _edits(code, state)) for state in range(4)]
    for _ in range(2):
        before = [min(before[s], _INSERT + before[_CHOSEN[s]]) for s in range(4)]
    while not done:
        options = [(letter, s, True) for letter, c, s in _edits(code, state) if c + after[s] == before[state]]
        if _INSERT + before[_CHOSEN[state]] == before[state]:
            options.append(("I", _CHOSEN[state], False))
        letter, state, done = min(options)
        letters += letter
    return letters, state


def plan_edits(codes: bytes) -> str:
    """The edits of a conversation's turns as letters, by halving it where costs from both ends meet."""
    letters: list[str] = []

    def solve(low: int, high: int, state: int, ends: Costs) -> int:
        if high - low == 1:
            some, state = _one_turn(codes[low], state, ends)
            letters.append(some)
            return state
        middle = (low + high) // 2
        front: Costs = tuple(0 if s == state else inf for s in range(4))
        for k in range(low, middle):
            front = _on(codes[k], front)
        back = ends
        for k in range(high - 1, middle - 1, -1):
            back = _back(codes[k], back)
        least = min(a + b for a, b in zip(front, back))
        # Of the cheapest crossings, the first half takes the one whose edits read first.
        state = solve(low, middle, state, tuple(b if a + b == least else inf for a, b in zip(front, back)))
        return solve(middle, high, state, ends)

    state = solve(0, len(codes), _START, _COMPLETED) if codes else _START
    return "".join(letters) + "I" * (_COMPLETED[state] // _INSERT)


class _Conversation:
    """What is known of one conversation while its turns pass by: first their faults, then their texts."""

    def __init__(self, conv_id: int):
        self.conv_id, self.codes, self.faults, self.illegal = conv_id, bytearray(), [0] * 4, 0
        self.turns, self.first, self.last, self.initial = 0, None, None, None
        self.audit, self.at, self.state, self.cost, self.position = None, 0, _START, 0, 0
        self.digest = hashlib.sha256()

    def survey(self, turn: int | None, initial: str, fault: int) -> None:
        self.codes.append(_code(initial, fault))
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn

    def _say(self, role: str, text: str, edit: str) -> tuple:
        self.position += 1
        self.digest.update(("\n" * (self.position > 1) + f"{role}:{text}").encode())
        return self.conv_id, self.position, role, text, edit

    def _insertions(self) -> Iterator[tuple]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at, self.cost, self.state = self.at + 1, self.cost + _INSERT, _CHOSEN[self.state]
            yield self._say(_ROLE[self.state], "", "I")

    def repair(self, role: str, text: str, fault: int) -> Iterator[tuple]:
        """The repaired turns up to and including the next damaged one."""
        if self.audit is None:
            self.audit = plan_edits(bytes(self.codes))
        yield from self._insertions()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "D":
            self.cost += _DELETE
            return
        self.cost += int(fault == _BROKEN_OFF)
        if edit == "K":
            self.state = _KEPT[role[:1]][self.state]
        else:
            self.cost, self.state = self.cost + _CHANGE, _CHOSEN[self.state]
            role = _ROLE[self.state]
        yield self._say(role, text, edit)

    def summary(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, self.audit, self.digest.hexdigest())


_TURNS = "conv_id long, position long, role string, text string, edit string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _repairs(batches: Iterator[pa.RecordBatch], summaries: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    now, out, size = None, [], 0

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def finish() -> list[tuple]:
        rest = list(now._insertions()) if now else []
        return rest if not summaries else [now.summary()] if now else []

    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            for conv_id, second, turn, fault, initial, role, text in zip(*(c.to_pylist() for c in part.columns)):
                if now is None or conv_id != now.conv_id:
                    out += finish()
                    now = _Conversation(conv_id)
                if not second:
                    now.survey(turn, initial, fault)
                    continue
                for row in now.repair(role, text, fault):
                    if not summaries:
                        out.append(row)
            if out:
                yield table()
                out = []
    out += finish()
    if out:
        yield table()


def _examined(turns: DataFrame) -> DataFrame:
    """Every turn twice, sorted: first all faults of a conversation, then all its texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(end == "", _BLANK).when(said, _REPEATED).when(~end.isin(*".!?"), _BROKEN_OFF).otherwise(_FINE)
    placed = rows.withColumn("fault", fault).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text")))
    return placed.withColumn("second", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "second", "turn", "fault", F.left("role", F.lit(1)).alias("initial"),
        F.when(F.col("second"), F.col("role")).alias("role"), F.when(F.col("second"), F.col("text")).alias("text"), "place",
    ).sortWithinPartitions("conv_id", "second", "place").drop("place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 1), role, text and the edit that gave the turn."""
    schema = _arrow(_TURNS)
    return _examined(turns).mapInArrow(lambda b: _repairs(b, False, schema), _TURNS)


def report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a fingerprint of the result.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns
    by their first fault; illegal counts neighbours whose roles may not follow
    each other; audit holds the edits' initials in order.  ``conversations``
    (conv_id) adds those without a single turn.
    """
    schema = _arrow(_REPORT)
    found = _examined(turns).mapInArrow(lambda b: _repairs(b, True, schema), _REPORT)
    if conversations is None:
        return found
    counts = [c for c in found.columns if c not in ("conv_id", "audit", "repaired_sha256")]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(0, counts).fillna(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(","))])
