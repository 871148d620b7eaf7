"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

A sound conversation starts with an optional system message; then user and
assistant take turns, and the assistant has the last word. The cheapest edits to
that form are found by iterative-deepening A*: a depth-first search that tries
edits in alphabetical order under a growing bound on the cost, and remembers
states that failed. The first path it accepts is the cheapest, and the first by
alphabet among equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.tables import saved

#: What each edit costs. A message that is cut off costs CUT_OFF more unless deleted.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 4, 3, 0, 3, 3

#: What was said last. From each, the role that may be given to a message or
#: inserted, and where each initial leads; nothing and an assistant may be last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The cost of ending here: what must still be inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)

#: Messages searched at once. The rest of a longer conversation has a known cost.
BLOCK = 64

#: A message's mark: its role's initial (``-`` for any other role), then its fault.
SOUND, CUT, GONE = ".", "c", "x"


class _Search:
    """Cheapest edits of one conversation, given as (initial, fault) marks."""

    def __init__(self, marks: list[str]):
        self.marks = marks
        self.least = [0] * (len(marks) + 1)
        for i in range(len(marks) - 1, -1, -1):
            fault = marks[i][1]
            self.least[i] = self.least[i + 1] + (
                DELETE if fault == GONE else CUT_OFF if fault == CUT else 0)
        self.known = {len(marks): ENDING}

    def _bound(self, i: int, state: int) -> int:
        """What the edits from message ``i`` on cost at least."""
        if i in self.known:
            return self.known[i][state]
        end = min(len(self.marks), (i // BLOCK + 1) * BLOCK)
        return self.least[i] - self.least[end] + min(self.known[end])

    def _edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """The edits open at message ``i``, in alphabetical order: name, next, state, cost."""
        following = FOLLOWS[state][NEXT_ROLE[state][0]]
        if i == len(self.marks):
            yield "I", i, following, INSERT
            return
        initial, fault = self.marks[i]
        yield "D", i + 1, state, DELETE
        yield "I", i, following, INSERT
        if fault != GONE:
            extra = CUT_OFF if fault == CUT else 0
            if initial in FOLLOWS[state]:
                yield "K", i + 1, FOLLOWS[state][initial], KEEP + extra
            yield "R", i + 1, following, REROLE + extra

    def _within(self, start: int, state: int, end: int, budget: int) -> tuple[str | None, int]:
        """The first path to ``end`` that stays within the budget, or by how much all miss it."""
        failed: dict[tuple[int, int], int] = {}
        missed, path = float("inf"), []
        stack = [(start, state, budget, self._edits(start, state))]
        while stack:
            i, state, left, edits = stack[-1]
            for name, j, to, cost in edits:
                room = left - cost
                over = self._bound(j, to) - room
                if over > 0:
                    missed = min(missed, over)
                elif failed.get((j, to), -1) < room:
                    path.append(name)
                    if j == end:
                        return "".join(path) + "I" * (ENDING[to] // INSERT), 0
                    stack.append((j, to, room, self._edits(j, to)))
                    break
            else:
                failed[i, state] = left
                stack.pop()
                if path:
                    path.pop()
        return None, missed

    def _deepen(self, start: int, state: int, end: int) -> tuple[int, str]:
        budget = self._bound(start, state)
        while True:
            path, missed = self._within(start, state, end, budget)
            if path is not None:
                return budget, path
            budget += missed

    def run(self) -> tuple[int, str]:
        n = len(self.marks)
        for start in range((n - 1) // BLOCK * BLOCK, 0, -BLOCK):
            end = min(start + BLOCK, n)
            self.known[start] = tuple(self._deepen(start, s, end)[0] for s in range(4))
        return self._deepen(0, NOTHING, n) if n else (0, "")


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: Delete, Insert, Keep or Rerole.

    ``marks`` holds two characters a message: the initial of its role, then
    ``.`` (sound), ``c`` (cut off) or ``x`` (must go). Conversations of more than
    ``BLOCK`` messages are searched block by block from the end, so that time
    grows with their length.
    """
    return _Search([marks[i:i + 2] for i in range(0, len(marks), 2)]).run()


@lru_cache(maxsize=100_000)
def _short_edits(marks: str) -> tuple[int, str]:
    """As ``cheapest_edits``; most short conversations look like one seen before."""
    return cheapest_edits(marks)


def _repaired(marks: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """Each repaired message's old place (none if inserted) and new role (none if kept)."""
    at, state = 0, NOTHING
    for edit in audit:
        if edit in "IR":
            yield (None if edit == "I" else at), NEXT_ROLE[state]
            state = FOLLOWS[state][NEXT_ROLE[state][0]]
        elif edit == "K":
            yield at, None
            state = FOLLOWS[state][marks[2 * at]]
        at += edit != "I"


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summary(turns: list, faults: str, initials: str, cost: int) -> tuple[int, ...]:
    known = [t for t in turns if t is not None]
    gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
    legal = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    return (gaps, *map(faults.count, "bdt"), max(len(initials) - 1, 0) - legal, cost)


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """Conversations of sorted batches, however they are cut: id, and rows without it."""
    held, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and conv_id != held:
                yield held, rows
                rows = []
            held = conv_id
            rows.append(tuple(row))
    if rows:
        yield held, rows


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns its findings and its repaired messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Messages are
    taken by turn (NULL first; then by role and text). A message is blank if it
    has no character but ASCII white space, else a duplicate if an earlier one of
    the conversation has its role and text, else truncated if it doesn't end in
    ``.``, ``!`` or ``?``. NULL roles and texts count as empty, and rows without
    a ``conv_id`` as one conversation. Other columns are not read.

    Findings: ``conv_id``, ``gaps`` (turns missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours out of
    turn), ``cost`` and ``audit``, one letter per edit. Messages: ``conv_id``,
    ``place`` (from 1), ``role`` and ``text``; inserted ones have an empty text.

    Only marks, no texts, are gathered by conversation: some ten bytes for each
    of its messages.
    """
    kind = messages.schema["conv_id"].dataType
    rows = saved(messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row")), "conversations")
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), -1, 1)
    tie = F.struct("role", F.substring("text", 1, 100), F.md5("text"))
    # Copies are looked for by text, not by conversation, however long that is.
    seen = Window.partitionBy("conv_id", "role", "same").orderBy(F.asc_nulls_first("turn"), "row")
    marks = (rows.select("conv_id", "turn", "row", "role", F.md5("text").alias("same"),
                         last.alias("last"), tie.alias("tie"))
             .withColumn("fault", F.when(F.col("last") == "", "b")
                         .when(F.row_number().over(seen) > 1, "d")
                         .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("."))
             .select("conv_id", F.col("turn").cast("bigint").alias("turn"), "row", "fault",
                     F.substring("role", 1, 1).alias("initial"), "tie"))

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, arrow)], schema.names)

        for conv_id, found in _in_order(batches):
            turns, ids, faults, initials = zip(*found)
            faults = "".join(faults)
            initials = "".join(i if i in ("s", "u", "a") else "-" for i in initials)
            coded = "".join(i + {"b": GONE, "d": GONE, "t": CUT, ".": SOUND}[f]
                            for i, f in zip(initials, faults))
            cost, audit = (_short_edits if len(coded) <= 2 * BLOCK else cheapest_edits)(coded)
            out.append((conv_id, 0, None, None, *_summary(turns, faults, initials, cost), audit))
            for place, (at, role) in enumerate(_repaired(coded, audit), 1):
                out.append((conv_id, place, None if at is None else ids[at], role,
                            *[None] * (len(COUNTS) + 1)))
                if len(out) >= 10_000:
                    yield batch()
                    out.clear()
        yield batch()

    schema = T.StructType([
        T.StructField("conv_id", kind), T.StructField("place", T.LongType()),
        T.StructField("row", T.LongType()), T.StructField("new_role", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("audit", T.StringType())])
    arrow = [pa.string() if isinstance(kind, T.StringType) else pa.int64(), pa.int64(), pa.int64(),
             pa.string(), *[pa.int64()] * len(COUNTS), pa.string()]
    edits = saved(
        marks.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "tie", "row").drop("tie")
        .mapInArrow(edited, schema), "conversation-edits")
    findings = edits.where("place = 0").select("conv_id", *COUNTS, "audit")
    repaired = (edits.where("place > 0").select("conv_id", "place", "row", "new_role")
                .join(rows.select("row", "role", "text"), "row", "left")
                .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return findings, repaired


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, by ``place``.

    Messages stream through the hash, so a conversation's length doesn't matter.
    """
    kind = messages.schema["conv_id"].dataType
    lines = (messages.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place"))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].astype(object), batch["line"]):
                same = state is not None and (conv_id == held or (pd.isna(conv_id) and pd.isna(held)))
                if same:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((held, state.hexdigest()))
                    held, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pd.DataFrame([(held, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return lines.mapInPandas(hashed, T.StructType(
        [T.StructField("conv_id", kind), T.StructField("repaired_sha256", T.StringType())]))
