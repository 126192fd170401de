"""Repair the structure of chat conversations at the least cost.

A sound conversation has the roles ``(system? (user assistant)+)?``.  Damaged ones miss turns,
repeat them, or give them the wrong role.  The repair is a generalised LR parse: all ways
to read the turns so far are kept at once in a graph-structured stack.  The grammar has four
stack tops (nothing yet, after system, after user, after assistant).  Each turn may be kept,
given another role or deleted, and turns may be inserted before it.  Ways that reach the same
top are merged: only the one with the least (cost, audit) can be part of the best repair.

Turns stream through a task in order, one conversation after the other.  A conversation needs
four bytes for each turn (the stack's links) while it is read; its texts are not held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COSTS = {"delete": 4, "rerole": 3, "insert": 3, "truncated": 3}
WHITE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The stack tops from which a turn of each role may follow, and the top that it leads to.
_AFTER = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_EDITS = "DKR"


def _inserts(top: int) -> Iterator[tuple[int, list[int]]]:
    """Tops reached by inserting no, one or two turns, with the turns inserted; more never pays."""
    made: list[int] = []
    yield top, []
    for _ in range(2):
        top = ASSISTANT if top == USER else USER
        made = [*made, top]
        yield top, made


def _moves(role: str, fault: str | None) -> list[list[tuple]]:
    """For each new top, the ways to reach it with one turn: old top, cost, edits, inserted turns, new role."""
    moves: list[list[tuple]] = [[] for _ in range(4)]
    late = COSTS["truncated"] if fault == "truncated" else 0
    for old in range(4):
        moves[old].append((old, COSTS["delete"], "D", [], None))
        if fault in ("blank", "duplicate"):
            continue
        for top, made in _inserts(old):
            before, cost = "I" * len(made), COSTS["insert"] * len(made) + late
            for initial, (tops, new) in _AFTER.items():
                if top not in tops:
                    continue
                if initial == role:
                    moves[new].append((old, cost, before + "K", made, None))
                elif new in _NAMES:
                    moves[new].append((old, cost + COSTS["rerole"], before + "R", made, _NAMES[new]))
    return moves


_MOVES = {(role, fault): _moves(role, fault) for role in ("s", "u", "a", "")
          for fault in (None, "blank", "duplicate", "truncated")}


class _Stack:
    """The stack tops of one conversation, each with its cost, its place among the audits and the text it leads to."""

    def __init__(self) -> None:
        self.tops = {START: (0, 0, hashlib.sha256())}
        self.links = bytearray()

    def push(self, role: str, text: str, fault: str | None) -> None:
        """Read one turn: extend all ways, and merge those that reach the same top."""
        best = {}
        for new, moves in enumerate(_MOVES[role[:1] if role[:1] in _AFTER else "", fault]):
            ways = [(self.tops[m[0]][0] + m[1], self.tops[m[0]][1], m[2], m) for m in moves if m[0] in self.tops]
            if ways:
                best[new] = min(ways, key=lambda way: way[:3])
        # Audits of different tops never begin with one another, so their order survives what is appended.
        order = {key: i for i, key in enumerate(sorted(way[1:3] for way in best.values()))}
        link, tops = bytearray(4), {}
        for new, (cost, rank, edits, (old, _, _, made, name)) in best.items():
            link[new] = old | (len(edits) - 1) << 2 | _EDITS.index(edits[-1]) << 4
            text_so_far = self.tops[old][2]
            if edits != "D":
                text_so_far = self._append(text_so_far, old, [*((_NAMES[top], "") for top in made), (name or role, text)])
            tops[new] = (cost, order[rank, edits], text_so_far)
        self.links += link
        self.tops = tops

    @staticmethod
    def _append(before, top: int, turns: list[tuple[str, str]]):
        after = before.copy()
        for i, (role, text) in enumerate(turns):
            after.update(f"{'' if top == START and i == 0 else chr(10)}{role}:{text}".encode())
        return after

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the best repair, with turns inserted at the end where needed."""
        ways = []
        for top, (cost, rank, text) in self.tops.items():
            made = next(made for end, made in _inserts(top) if end == ASSISTANT or (end == START and not made))
            ways.append((cost + COSTS["insert"] * len(made), rank, top, made, text))
        cost, _, top, made, text = min(ways, key=lambda way: way[:2])
        text = self._append(text, top, [(_NAMES[t], "") for t in made])
        audit = ["I" * len(made)]
        for at in range(len(self.links) - 4, -1, -4):
            link = self.links[at + top]
            audit.append("I" * (link >> 2 & 3) + _EDITS[link >> 4])
            top = link & 3
        return cost, "".join(reversed(audit)), text.hexdigest()


class _Report:
    """Faults of one conversation, counted while its turns pass by."""

    def __init__(self) -> None:
        self.stack, self.role, self.turn, self.low, self.turns = _Stack(), None, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def read(self, turn: int | None, role: str, text: str, first: bool) -> None:
        """One turn; ``first`` says that its role and text did not occur before."""
        seen = text.rstrip(WHITE)
        fault = "blank" if not seen else "duplicate" if not first else "truncated" if seen[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.role = role
        if turn is not None and turn != self.turn:
            self.low, self.turn, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        self.stack.push(role, text, fault)

    def row(self) -> tuple:
        gaps = 0 if self.low is None else min(self.turn - self.low + 1 - self.turns, (1 << 63) - 1)
        return gaps, *self.faults.values(), *self.stack.finish()


_NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TEXTS = ["audit", "repaired_sha256"]


def _turns(conversations: DataFrame) -> DataFrame:
    """The four columns that count; a missing role or text is one space."""
    return conversations.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c)
                                                                       for c in ("role", "text")))


def _read_in_order(turns: DataFrame, marks: DataFrame, read, columns: str) -> DataFrame:
    """Hand each task whole conversations in order, row by row as (conv_id, turn, role, text, mark).

    A mark stands before the turns whose other columns equal its own, nulls before all.  ``read`` takes
    these rows and yields rows of ``conv_id`` and the named columns.
    """
    rows = (turns.withColumn("mark", F.lit(None).cast("string")).unionByName(marks).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text", F.col("mark").asc_nulls_last()))
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def lines():
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type, *(pa.int64() if f.dataType == T.LongType() else pa.string()
                                                          for f in schema.fields[1:])]
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for done in batched(read(lines()), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)],
                                             names=schema.names)

    return rows.mapInArrow(run, schema)


def _reports(lines: Iterator[tuple]) -> Iterator[tuple]:
    for conv, rows in groupby(lines, key=itemgetter(0)):
        report, first = _Report(), None
        for _, *turn, mark in rows:
            if mark:
                first = turn
            else:
                report.read(*turn, first=first == turn)
                first = None
        yield conv, *report.row()


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of the turns ``conv_id, turn, role, text``: its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each other.
    ``blank``, ``duplicate`` (role and text as in an earlier turn) and ``truncated`` turns (no ``.``, ``!``
    or ``?`` at the end) are counted by their first fault.  ``audit`` has a letter for each edit in
    order: Keep (free), Rerole to user or assistant, Delete, Insert an empty turn.  Blank and
    duplicate turns must be deleted, truncated ones cost extra unless they are.  Of equally cheap
    repairs the first in the alphabet is taken.  ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.

    Turns stand by number, null first; those that share one, by role and text.  A null role or text is
    one space.  Null is a conversation like any other.  Other columns are ignored.  No rows give no rows.
    """
    turns = _turns(conversations)
    number = F.struct(F.col("turn").isNotNull().alias("has"), "turn")
    firsts = turns.groupBy("conv_id", "role", "text").agg(F.min(number)["turn"].alias("turn")).withColumn("mark", F.lit("first"))
    return _read_in_order(turns, firsts, _reports, ", ".join(
        [*(f"{n} long" for n in _NUMBERS), *(f"{n} string" for n in _TEXTS)]))


def _repaired(lines: Iterator[tuple]) -> Iterator[tuple]:
    for conv, rows in groupby(lines, key=itemgetter(0)):
        _, _, _, _, audit = next(rows)
        top, place = START, 0
        for edit in audit:
            _, turn, role, text, _ = (None, None, None, "", None) if edit == "I" else next(rows)
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if top == USER else "user"
            top = _AFTER[role[0]][1]
            yield conv, place, turn, role, text, edit
            place += 1


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id, place, turn, role, text, edit``.

    ``place`` counts from 0 in each conversation, ``turn`` is the number that the turn had (null for
    inserted ones), and ``edit`` is its letter in the audit of ``repair_reports``.
    """
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
    audits = repair_reports(conversations).select("conv_id", *nothing, F.col("audit").alias("mark"))
    return _read_in_order(_turns(conversations), audits, _repaired,
                          "place long, turn long, role string, text string, edit string")
