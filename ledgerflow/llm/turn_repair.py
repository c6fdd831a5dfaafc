"""Repair of conversation structure by the auction algorithm for shortest paths.

A conversation should be an optional system turn, then user and assistant turns
in pairs.  Its turns span a lattice: a node is a number of turns read and the
role written last, an arc is one edit with its cost.

======  ====================================  ====================
Edit    What it does                          Cost
======  ====================================  ====================
Keep    leaves the turn                       0, truncated text 5
Rerole  gives the turn the role due here      1, truncated text 6
Delete  drops the turn                        2
Insert  adds an empty turn of the role due    5
======  ====================================  ====================

Blank and duplicate turns can only be deleted.  The auction keeps a price per
node, never above the node's cost to the end.  It grows a path from a start
node: the last node's price rises to its cheapest arc plus the price behind it,
and the path shrinks; or that arc is tight already, and the path grows along it.
A path that meets a settled node has found exact prices for all its nodes.
Columns are settled from the last turn to the first, and few price patterns
occur, so each pattern is auctioned once.  Where several repairs are cheapest,
following the tight arc with the smallest initial gives the one whose initials
come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# The role written last: none, system, user, assistant.  DUE is the role that may follow each.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# What a repair needs to know of a turn: its role's state (START for any other
# role), plus MUST_GO for blank and duplicate turns or CUT_OFF for truncated ones.
MUST_GO, CUT_OFF, NO_TURN = 8, 4, 16

STEPS = "step long, edit string, role string, text string, cost long, turn {turn}, fault string, illegal boolean"


def arcs(state: int, symbol: int) -> list[tuple[str, int, int, bool]]:
    """Edits possible at a node: (initial, cost, state reached, whether it uses up the turn)."""
    due = DUE[state]
    found = [(INSERT, INSERT_COST, due, False)]
    if symbol == NO_TURN:
        return found
    found.append((DELETE, DELETE_COST, state, True))
    if not symbol & MUST_GO:
        extra = TRUNCATED_COST if symbol & CUT_OFF else 0
        role = symbol & 3
        if role == due or (role == SYSTEM and state == START):
            found.append((KEEP, extra, role, True))
        found.append((REROLE, REROLE_COST + extra, due, True))
    return sorted(found)


@lru_cache(maxsize=1 << 16)
def settle(symbol: int, behind: tuple[int, ...] | None) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Exact prices of one column's four nodes, and each one's first tight edit.

    ``behind`` holds the prices of the column behind the turn; None marks the
    end, where complete conversations may stop at no cost.
    """
    prices, settled = [0] * 4, [behind is None and s in COMPLETE for s in range(4)]
    options = [arcs(s, symbol) for s in range(4)]

    def price(arc: tuple[str, int, int, bool]) -> int:
        return arc[1] + (behind[arc[2]] if arc[3] else prices[arc[2]])

    for start in range(4):
        path = [start]
        while not settled[path[-1]]:
            node = path[-1]
            best = min(options[node], key=price)
            if prices[node] < price(best):
                prices[node] = price(best)
                if len(path) > 1:
                    path.pop()
            elif best[3]:
                break
            else:
                path.append(best[2])
        for node in path:
            settled[node] = True
    stops = [behind is None and s in COMPLETE for s in range(4)]
    first = [next((a for a in options[s] if price(a) == prices[s]), None) for s in range(4)]
    return tuple(prices), tuple(("", s) if stops[s] else (first[s][0], first[s][2]) for s in range(4))


def cheapest_edits(symbols: bytes | bytearray) -> Iterator[tuple[str, int]]:
    """The edits of the cheapest repair in order, each with the state it reaches."""
    patterns, numbers, columns = [], {}, array("L")
    behind = None
    for symbol in chain((NO_TURN,), reversed(symbols)):
        prices, edits = settle(symbol, behind)
        least = min(prices)
        behind = tuple(p - least for p in prices)
        if edits not in numbers:
            numbers[edits] = len(patterns)
            patterns.append(edits)
        columns.append(numbers[edits])
    state = START
    while columns:
        edit, state = patterns[columns[-1]][state]
        if edit != INSERT:
            columns.pop()
        if edit:
            yield edit, state


def examine(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault and whether their role may follow the one before.

    Rows go by turn, equal turns by role and text, null first.  Null roles and
    texts are empty.  A duplicate says what an earlier turn of the same role said.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(in_order), initial)
    rows = rows.select("*", F.row_number().over(in_order).alias("position"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("said") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED)
    )
    return rows.withColumn("said", said).withColumn("fault", fault).drop("said")


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed at the least cost.

    Takes conv_id, turn, role and text; further columns are ignored.  Returns
    conv_id and the columns of STEPS: one row per edit, with the role and text
    that stand in the repaired conversation (null for a deleted turn) and the
    turn, fault and illegal flag of the row edited.  A conversation's edits lie
    together, in order, in one partition.

    A task sees each conversation twice in a row: first one byte per turn, from
    which the repair is chosen, then the texts, which pass through.  So a
    conversation of any length takes a few bytes of memory per turn.
    """
    role = F.create_map(*[F.lit(x) for pair in INITIALS.items() for x in pair])[F.substring("role", 1, 1)]
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).otherwise(
        F.coalesce(role, F.lit(START)) + F.when(F.col("fault") == TRUNCATED, CUT_OFF).otherwise(0)
    )
    seen = examine(turns).select("*", symbol.cast("int").alias("symbol"), F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"))
    body = [F.when(F.col("whole"), F.col(c)).alias(c) for c in ("role", "text")]
    seen = seen.select("conv_id", "whole", "position", "symbol", "turn", "fault", "illegal", *body)
    ordered = seen.repartition("conv_id").sortWithinPartitions("conv_id", "whole", "position")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, symbols, edits, number = object(), bytearray(), None, 0
        for batch in batches:
            out = [[] for _ in range(9)]

            def put(*values: object) -> None:
                for column, value in zip(out, values, strict=True):
                    column.append(value)

            for conv_id, whole, position, symbol, turn, fault, illegal, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not whole:
                    if conv_id != current:
                        current, symbols, edits = conv_id, bytearray(), None
                    symbols.append(symbol)
                    continue
                if edits is None:
                    edits, number = cheapest_edits(symbols), 0
                for name, state in edits:
                    number += 1
                    if name == INSERT:
                        put(conv_id, number, name, ROLES[state], "", INSERT_COST, None, None, None)
                        continue
                    extra = TRUNCATED_COST if fault == TRUNCATED else 0
                    cost = DELETE_COST if name == DELETE else extra + (REROLE_COST if name == REROLE else 0)
                    new = (None, None) if name == DELETE else (ROLES[state] if name == REROLE else role, text)
                    put(conv_id, number, name, *new, cost, turn, fault, illegal)
                    break
                if position == len(symbols):
                    for _, state in edits:
                        number += 1
                        put(conv_id, number, INSERT, ROLES[state], "", INSERT_COST, None, None, None)
            types = [batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), batch.column(4).type, pa.string(), pa.bool_()]
            names = ["conv_id", "step", "edit", "role", "text", "cost", "turn", "fault", "illegal"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return ordered.mapInArrow(edit, f"conv_id {kinds['conv_id']}, {STEPS.format(turn=kinds['turn'])}")


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Report:
    """Reads one conversation's edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.digest, self.audit = conv_id, hashlib.sha256(), []
        self.first = self.last = None
        self.turns = self.illegal = self.cost = self.written = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}

    def add(self, edit: str, role: str | None, text: str | None, cost: int, turn: int | None, fault: str | None, illegal: bool | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        self.illegal += bool(illegal)
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(steps: DataFrame) -> DataFrame:
    """Per conversation: conv_id and the columns of REPORT.

    Takes the edits as ``repair`` returns them.  gaps counts the turn numbers
    missing between the first and the last, audit holds the edits' initials, and
    repaired_sha256 covers the repaired turns as role, colon, text, one per line.
    """
    columns = ["conv_id", "edit", "role", "text", "cost", "turn", "fault", "illegal"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, types = None, None
        names = ["conv_id", *(part.split()[0] for part in REPORT.split(", "))]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        for batch in batches:
            types, done = [batch.column(0).type, *[pa.int64()] * 6, pa.string(), pa.string()], []
            for conv_id, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*values)
            if done:
                yield rows(done)
        if current:
            yield rows([current.row()])

    kind = steps.schema["conv_id"].dataType.simpleString()
    return steps.select(*columns).mapInArrow(report, f"conv_id {kind}, {REPORT}")
