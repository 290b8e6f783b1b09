"""Repair of conversations whose turns are missing, blank, repeated, cut off or said by the wrong side.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn, or it
is empty. Its edits are a path through a lattice of rows and of what the last turn was. The cheapest path
is found by a search from both ends. Long conversations are cut into chunks, which are searched apart,
for every way to enter and to leave them, and then joined; so no task holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import stored

#: What the last turn was. A repaired conversation ends in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a turn of each role, by its initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a row that is cut off and stays.
CUT_OFF = 5
#: Rows that are searched at once.
CHUNK = 48
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL = {"su", "ua", "au"}

Found = tuple[int, str] | None


def _edges(code: str) -> list[tuple[int, int, int, str]]:
    """Steps between nodes, which are 4 * rows + state: from, to, cost and letter.

    code has a letter for each row: its role's initial, in upper case if the row is cut off; x for any
    other role, and d for a row that has to go.
    """
    out = []
    for i in range(len(code) + 1):
        out += [(4 * i + a, 4 * i + b, COSTS["I"], "I") for (a, role), b in NEXT.items() if role in ROLES]
        if i == len(code):
            break
        out += [(4 * i + x, 4 * i + 4 + x, COSTS["D"], "D") for x in STATES]
        if code[i] != "d":
            more = CUT_OFF if code[i].isupper() else 0
            out += [(4 * i + a, 4 * i + 4 + b, COSTS["R"] + more, "R") for (a, role), b in NEXT.items() if role in ROLES]
            out += [(4 * i + a, 4 * i + 4 + b, more, "K") for (a, role), b in NEXT.items() if role == code[i].lower()]
    return out


class _Side:
    """One of the two searches: its heap, and the cost and letters from its end to each node."""

    def __init__(self, steps: list[list[tuple[int, int, str]]], end: int, forward: bool):
        self.steps, self.forward = steps, forward
        self.found, self.done, self.heap = {end: (0, "")}, set(), []
        self._push(end)

    def _push(self, node: int) -> None:
        rows = node // 4 if self.forward else -(node // 4)
        heappush(self.heap, (self.found[node][0], rows, node))

    def least(self) -> float:
        """The cost of the next node. Nodes of equal cost come in the order of rows, as free steps lead on."""
        while self.heap and (self.heap[0][2] in self.done or self.heap[0][0] > self.found[self.heap[0][2]][0]):
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Side, shortest: float) -> float:
        """Finish the next node; returns the least cost of a whole path known so far."""
        node = heappop(self.heap)[2]
        self.done.add(node)
        cost, letters = self.found[node]
        for to, more, letter in self.steps[node]:
            reached = cost + more, letters + letter if self.forward else letter + letters
            if to not in self.found or reached < self.found[to]:
                self.found[to] = reached
                self._push(to)
            if to in other.found:
                shortest = min(shortest, reached[0] + other.found[to][0])
        return shortest


def _cheapest(ahead: list, back: list, start: int, goal: int) -> Found:
    """Least cost from start to goal, with the first letters in ASCII order among the paths of this cost."""
    forward, reverse = _Side(ahead, start, True), _Side(back, goal, False)
    shortest = float("inf")
    while (least := forward.least() + reverse.least()) <= shortest and least < float("inf"):
        side, other = (forward, reverse) if forward.least() <= reverse.least() else (reverse, forward)
        shortest = side.settle(other, shortest)
    if shortest == float("inf"):
        return None
    crossings = [(*forward.found[x], *reverse.found[x]) for x in forward.done if x in reverse.found]
    for x in forward.done:
        cost, letters = forward.found[x]
        crossings += [(cost + more, letters + letter, *reverse.found[y]) for y, more, letter in ahead[x] if y in reverse.found]
    crossings += [(*forward.found[x], *reverse.found[x]) for x in reverse.done if x in forward.found]
    return min((a + b, x + y) for a, x, b, y in crossings)


@lru_cache(1 << 16)
def chunk_edits(code: str) -> tuple[Found, ...]:
    """The cheapest edits of a chunk from each state before it to each state after it, or None."""
    ahead, back = ([[] for _ in range(4 * len(code) + 4)] for _ in range(2))
    for a, b, cost, letter in _edges(code):
        ahead[a].append((b, cost, letter))
        back[b].append((a, cost, letter))
    return tuple(_cheapest(ahead, back, a, 4 * len(code) + b) for a in STATES for b in STATES)


class _Path(NamedTuple):
    """Edits up to a chunk's end. Paths share what they have in common."""

    cost: int
    before: _Path | None
    letters: str

    def text(self, since: _Path | None = None) -> str:
        parts, path = [], self
        while path is not since:
            parts.append(path.letters)
            path = path.before
        return "".join(reversed(parts))

    def better(self, other: _Path | None) -> bool:
        if other is None or self.cost != other.cost:
            return other is None or self.cost < other.cost
        a, b = self, other
        while a is not b:
            a, b = a.before, b.before
        return self.text(a) < other.text(b)


def joined(paths: list[_Path | None], edits: Iterable[Found]) -> list[_Path | None]:
    """Lead the best path to each state through another chunk."""
    out: list[_Path | None] = [None] * 4
    for i, found in enumerate(edits):
        path = paths[i // 4]
        if path is not None and found is not None:
            longer = _Path(path.cost + found[0], path, found[1])
            out[i % 4] = longer if longer.better(out[i % 4]) else out[i % 4]
    return out


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows as they come, each with whether it begins another conversation."""
    before = object()
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            for row in batch.slice(start, 128).to_pylist():
                yield row["conv_id"] != before, row
                before = row["conv_id"]


PLACE = ["turn", "role", "code"]
COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns"]
CHUNKS = f"conv_id long, part int, chunk long, costs array<int>, edits array<string>, first string, last string, low long, high long, {', '.join(f'{x} long' for x in COUNTS)}"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _placed(conversations: DataFrame) -> DataFrame:
    """Rows with the columns that set their order: by turn, nulls first, then by role and a hash of the text."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.md5(text.cast("binary")).alias("code"), text.alias("text"))


def _coded(row: dict) -> str:
    if row["fault"] in (BLANK, REPEATED):
        return "d"
    initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "x"
    return initial.upper() if row["fault"] == TRUNCATED else initial


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of sorted rows, each with its edits between all states and with its counts."""
    part, number, rows, out = TaskContext.get().partitionId(), 0, [], []
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.string(), pa.string(), *[pa.int64()] * 7]

    def summary() -> tuple:
        edits = chunk_edits("".join(map(_coded, rows)))
        initials = [x["role"][:1] for x in rows]
        turns = sorted({x["turn"] for x in rows if x["turn"] is not None})
        faults = [sum(x["fault"] == kind for x in rows) for kind in (BLANK, REPEATED, TRUNCATED)]
        illegal = sum(a + b not in LEGAL for a, b in pairwise(initials))
        costs, letters = [x and x[0] for x in edits], [x and x[1] for x in edits]
        ends = (turns[0], turns[-1]) if turns else (None, None)
        return (rows[0]["conv_id"], part, number, costs, letters, initials[0], initials[-1], *ends, *faults, illegal, len(turns))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    for new, row in _rows(batches):
        if rows and (new or len(rows) == CHUNK):
            out.append(summary())
            number, rows = number + 1, []
        if len(out) == 2048:
            yield batch()
            out = []
        rows.append(row)
    if rows:
        out.append(summary())
    if out:
        yield batch()


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation from its chunks in order."""
    names = [x.split()[0] for x in REPORT.split(", ")]
    sums, paths, low, high, last, conv_id, out = {}, [], None, None, None, None, []

    def report() -> list:
        done = [x for x in (paths[START], paths[ASSISTANT]) if x is not None]
        path = done[1] if len(done) > 1 and done[1].better(done[0]) else done[0]
        gaps = 0 if low is None else high - low + 1 - sums["turns"]
        return [conv_id, gaps, *(sums[x] for x in COUNTS[:4]), path.cost, path.text()]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if name == "audit" else pa.int64()) for name, x in zip(names, zip(*out, strict=True), strict=True)], names)

    for new, row in _rows(batches):
        if new:
            if paths:
                out.append(report())
            if len(out) == 2048:
                yield batch()
                out = []
            conv_id, sums, low, high, last = row["conv_id"], dict.fromkeys(COUNTS, 0), None, None, None
            paths = [_Path(0, None, ""), None, None, None]
        for x in COUNTS:
            sums[x] += row[x]
        sums["illegal"] += last is not None and last + row["first"] not in LEGAL
        sums["turns"] -= high is not None and high == row["low"]
        low, high, last = row["low"] if low is None else low, row["high"] if row["high"] is not None else high, row["last"]
        paths = joined(paths, [None if c is None else (c, x) for c, x in zip(row["costs"], row["edits"], strict=True)])
    if paths:
        out.append(report())
    if out:
        yield batch()


def inspect(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    conversations: conv_id, turn, role and text; other columns are left aside. A null role or text is
    empty. Rows are taken by turn, nulls first; rows of one turn by role and then in a fixed order of their
    texts. A row without a visible character is blank; one whose role and text an earlier row has is a
    duplicate; both have to go. A row whose last visible character is none of . ! ? is truncated. Only the
    first of these faults counts.

    Returns for each conv_id: gaps (turns missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), and the cost and the letters of the
    cheapest edits, in order: K keeps a row, R gives it the other role, D deletes it, I inserts an empty turn.
    Among repairs of the same cost the first in ASCII order is taken.
    """
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    rows = _placed(conversations).select("conv_id", *PLACE, end.alias("end"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "code").orderBy("turn"))
    rows = rows.withColumn("copy", copy)
    fault = F.when(F.col("end") == "", BLANK).when(F.col("copy") > 1, REPEATED).when(~F.col("end").isin(".", "!", "?"), TRUNCATED)
    rows = rows.select("conv_id", *PLACE, "copy", fault.alias("fault"))
    order = ["conv_id", *PLACE, "copy"]
    chunks = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "fault").mapInArrow(_cut, CHUNKS), "chunks")
    return chunks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "chunk").mapInArrow(_join, REPORT)


def repaired(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """Apply the edits of a report to the conversations that it was made from.

    Returns conv_id, position from 0, role and text of every turn that the repaired conversations have.
    The turns of a conversation lie in order and in one partition.
    """
    edits = report.select("conv_id", "audit")
    both = _placed(conversations).withColumn("is_row", F.lit(True)).unionByName(edits.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *PLACE)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, audit, at, state, position, conv_id = [], 0, "", 0, START, 0, None

        def say(role: str, text: str) -> None:
            nonlocal size, state, position
            out.append((conv_id, position, role, text))
            size, state, position = size + len(text) + 64, NEXT[state, role[:1]], position + 1

        def inserted() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                at += 1
                say("assistant" if state == USER else "user", "")

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["conv_id", "position", "role", "text"])

        for _, row in _rows(batches):
            if not row["is_row"]:
                audit, at, state, position, conv_id = row["audit"], 0, START, 0, row["conv_id"]
                inserted()
                continue
            letter, at = audit[at], at + 1
            if letter == "K":
                say(row["role"], row["text"])
            elif letter == "R":
                say("assistant" if state == USER else "user", row["text"])
            inserted()
            if size > 4 << 20:
                yield batch()
                out, size = [], 0
        if out:
            yield batch()

    return both.mapInArrow(apply, "conv_id long, position long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that repaired() returned, as role:text lines.

    Turns are read in the order in which they lie, one by one, so long conversations take no more memory.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digest, conv_id, out = ["conv_id", "sha256"], None, None, []
        for new, row in _rows(batches):
            if new and digest is not None:
                out.append((conv_id, digest.hexdigest()))
                if len(out) == 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)
                    out = []
            if new:
                digest, conv_id = sha256(), row["conv_id"]
            digest.update(f"{'' if new else chr(10)}{row['role']}:{row['text']}".encode())
        if digest is not None:
            out.append((conv_id, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)

    return turns.mapInArrow(hashed, "conv_id long, sha256 string")
