"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or one system turn at most and then user and assistant
turns in alternation, ending with the assistant. The edits are found by dynamic
programming: the cost of repairing the rest of a conversation is worked out from its end
for each state, and a walk from the start takes the first letter among the edits that keep
to the least cost. The backward costs are kept only at checkpoints, about as many as the
square root of the turns; between two of them they are worked out again while walking. So a
conversation of any length passes through a task as a stream, twice: first its
turns' kinds in reverse, then the turns themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits by the letters that name them, and what they cost.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 5

#: States: nothing written, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that user and assistant turns must have next, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Costs after the last turn: what inserting the missing turns takes.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

REPAIRED = ("conv_id long, number long, turn long, edit string, cost long, fault string, was string, role string, "
            "text string")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


@lru_cache(maxsize=None)
def edits(initial: str, fault: str | None, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits that a turn allows in a state, as (letter, cost, next state), by letter."""
    found = [(DELETE, COSTS[DELETE], state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        role, after = NEXT[state]
        if initial == role[0]:
            found.append((KEEP, COSTS[KEEP] + extra, after))
        elif initial == "s" and state == START:
            found.append((KEEP, COSTS[KEEP] + extra, SYSTEM))
        found.append((REROLE, COSTS[REROLE] + extra, after))
    return tuple(found)


@lru_cache(maxsize=1 << 16)
def costs_before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those after it, relative to the least of them."""
    here = [min(cost + after[state] for _, cost, state in edits(initial, fault, s)) for s in range(4)]
    for _ in range(2):  # an inserted turn leads to a state from which another may be inserted
        here = [min(here[s], COSTS[INSERT] + here[NEXT[s][1]]) for s in range(4)]
    low = min(here)
    return tuple(c - low for c in here)


def repair(turns: DataFrame) -> DataFrame:
    """Repair ``turns(conv_id, turn, role, text)``; one row per edit, in order.

    Returns ``conv_id, number, turn, edit, cost, fault, was, role, text``: the edit's letter and cost,
    what was wrong with the turn, its role before, and role and text after the edit. A
    deleted turn has no role and text, an inserted one no ``was``. ``fault`` is the first that
    applies: ``blank``, ``duplicate`` (role and text occurred before in the conversation)
    or ``truncated`` (the last visible character ends no sentence).

    Turns are taken in order of ``turn`` (null first), then role and text. Null roles and texts count
    as empty, and turns with a null ``conv_id`` form one conversation. A conversation's edits come in
    order within one partition. Of all cheapest sequences of edits, the one whose letters sort
    first is taken. An empty table gives no rows.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    ends_sentence = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("copy") > 1, "duplicate").when(~ends_sentence, "truncated"))
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
            .select("conv_id", "turn", "role", fault.alias("fault"), "text", "place"))
    twice = rows.withColumn("forward", F.explode(F.array(F.lit(False), F.lit(True))))
    return (twice.withColumn("text", F.when(F.col("forward"), F.col("text")))
            .sortWithinPartitions("conv_id", "forward", F.when(F.col("forward"), F.col("place")).otherwise(-F.col("place")))
            .mapInArrow(_walk, REPAIRED))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, walk = object(), None
    for batch in batches:
        out: list[tuple] = []
        for conv_id, turn, role, fault, text, place, forward in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conv:
                conv, walk = conv_id, _Conversation(conv_id, place)
            if forward:
                walk.take(turn, role, fault, text, place, out)
            else:
                walk.look_back(role[:1], fault, place)
        yield _batch(out, REPAIRED)


class _Conversation:
    """One conversation's pass: first `look_back` for every turn from the last one, then `take` from the first."""

    def __init__(self, conv_id: int | None, size: int):
        self.conv_id, self.size, self.step = conv_id, size, math.isqrt(size) + 1
        self.costs = AT_END
        self.checkpoints: dict[int, tuple[int, ...]] = {size: AT_END}
        self.block: list[tuple] = []
        self.state, self.number = START, 0

    def look_back(self, initial: str, fault: str | None, place: int) -> None:
        self.costs = costs_before(initial, fault, self.costs)
        if (place - 1) % self.step == 0:
            self.checkpoints[place - 1] = self.costs

    def take(self, turn, role, fault, text, place, out: list[tuple]) -> None:
        self.block.append((turn, role, fault, text))
        if place % self.step and place < self.size:
            return
        after = [self.checkpoints.pop(place)]
        for _, was, wrong, _ in reversed(self.block[1:]):
            after.append(costs_before(was[:1], wrong, after[-1]))
        for row in self.block:
            self._edit(*row, after.pop(), out)
        self.block = []
        if place == self.size:
            while self.state in (SYSTEM, USER):
                self._insert(out)

    def _edit(self, turn, role, fault, text, after: tuple[int, ...], out: list[tuple]) -> None:
        while True:
            choices, ahead, state = [], 0, self.state
            for inserted in range(3):
                choices += [(ahead + cost + after[s], INSERT * inserted + letter, letter, cost, s)
                            for letter, cost, s in edits(role[:1], fault, state)]
                ahead, state = ahead + COSTS[INSERT], NEXT[state][1]
            _, letters, letter, cost, state = min(choices)
            if letters[0] != INSERT:
                break
            self._insert(out)
        new = {DELETE: None, KEEP: role, REROLE: NEXT[self.state][0]}[letter]
        out.append((self.conv_id, self.number, turn, letter, cost, fault, role, new, None if new is None else text))
        self.state, self.number = state, self.number + 1

    def _insert(self, out: list[tuple]) -> None:
        role, self.state = NEXT[self.state]
        out.append((self.conv_id, self.number, None, INSERT, COSTS[INSERT], None, None, role, ""))
        self.number += 1


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in ddl.split(", ")), strict=True)
    types = [{"long": pa.int64(), "string": pa.string()}[kind] for kind in kinds]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))


def summarize(repaired: DataFrame) -> DataFrame:
    """Describe each repaired conversation in one row.

    Takes the result of `repair` as it is, with every conversation's edits in order. Returns the
    turn numbers missing between the first and the last, the turns with each fault, the
    neighbouring turns whose roles may not follow each other, the cost and letters of
    all edits, and the digest of the repaired turns as lines of role, colon and text.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, seen = None, None
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in range(batch.num_columns))
            for conv_id, number, *row in zip(*columns, strict=True):
                if number == 0:
                    if seen:
                        out.append((conv, *seen.row()))
                    conv, seen = conv_id, _Summary()
                seen.add(*row)
            yield _batch(out, SUMMARY)
        if seen:
            yield _batch([(conv, *seen.row())], SUMMARY)

    return repaired.select(*[field.split()[0] for field in REPAIRED.split(", ")]).mapInArrow(describe, SUMMARY)


class _Summary:
    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.written = hashlib.sha256(), False

    def add(self, turn, edit, cost, fault, was, role, text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if self.before is not None and self.before + was[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = was[:1]
        if role is not None:
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
