"""Packing of tokenised documents into training sequences by cutting-stock column generation.

Full sequences are cut off the front of long documents. What is left of each document is an item;
items fall into length classes of a few tokens. A linear program over the class counts finds how
often to use each pattern, a combination of classes that fills a sequence. Column generation starts
from single-class patterns, and a knapsack program finds the next one worth adding. Ranked documents
of each class then take the places of the rounded patterns. The few items that are left over, and
those whose patterns would need much padding, are laid end to end and cut at sequence ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import documents, stored
from pulsemart.llm.tokens import token_ids, tokenizer_path
from pulsemart.llm.words import slices

END_OF_DOCUMENT = 1
#: Tokens by which the lengths of one class may differ.
CLASS_WIDTH = 8
#: Patterns that leave more of a sequence empty are not used.
MOST_PADDING = 0.01
#: The linear program ends when it is this near to its lower bound.
GAP = 2e-3
#: Full sequences are numbered from 1 << 40 for each task, above those of patterns.
FULL_SHIFT = 40

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
ITEM = "doc_id long, doc_tokens long, blocks array<long>, first_block long, length long, crc long, ids binary, task long, place long, class int, rank long"


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each class fill a sequence with the most value, by unbounded knapsack."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fits:
            totals = best[room - sizes[:fits]] + values[:fits]
            i = int(totals.argmax())
            if totals[i] > best[room] + 1e-12:
                best[room], last[room] = totals[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def solve(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns and how often to use each, so that all items have a place in few sequences."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ counts
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        column = best_pattern(prices, sizes, capacity)
        least = max(sizes @ counts / capacity, used.sum() / max(prices @ column, 1))
        if used.sum() <= (1 + GAP) * least:
            break
        change = inverse @ column
        rises = change > 1e-9
        steps = np.full(len(sizes), np.inf)
        steps[rises] = used[rises] / change[rises]
        out = int(steps.argmin())
        patterns[:, out] = column
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns.astype(int), used


class Places(NamedTuple):
    """Where ranked items go. Run i holds ranks from ranks[i] of one class, so many to each sequence."""

    classes: np.ndarray
    ranks: np.ndarray
    first: np.ndarray  # sequence of the run's first item
    each: np.ndarray  # items to a sequence; 0: the items are left over
    sequences: int

    def of(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The sequence of each item, or -1."""
        begin, end = (np.searchsorted(self.classes, classes, side) for side in ("left", "right"))
        for _ in range(int(len(self.ranks)).bit_length()):  # all items at once halve the runs of their class
            middle = (begin + end) // 2
            right = (end - begin > 1) & (self.ranks[np.minimum(middle, len(self.ranks) - 1)] <= ranks)
            begin, end = np.where(right, middle, begin), np.where(right | (end - begin <= 1), end, middle)
        return np.where(self.each[begin] > 0, self.first[begin] + (ranks - self.ranks[begin]) // np.maximum(self.each[begin], 1), -1)


def plan(counts: dict[int, int], capacity: int) -> Places:
    """Round the linear program's patterns down, add further whole ones, and give ranks their places."""
    sizes = np.array(sorted(counts), int)
    if not len(sizes):
        return Places(*(np.zeros(0, int) for _ in range(4)), 0)
    left = np.array([counts[x] for x in sizes])
    patterns, used = solve(sizes, left.astype(float), capacity)
    runs, sequence, taken = [], 0, np.zeros(len(sizes), int)
    full = sizes @ patterns >= (1 - MOST_PADDING) * capacity
    for rounded in (True, False):
        for i in np.argsort(-used, kind="stable"):
            pattern = patterns[:, i]
            some = pattern > 0
            times = int(((left - taken)[some] // pattern[some]).min())
            times = min(times, int(used[i] + 1e-6)) if rounded else times
            if full[i] and times > 0:
                runs += [(sizes[c], taken[c], sequence, pattern[c]) for c in np.flatnonzero(some)]
                taken += times * pattern
                sequence += times
    runs += [(x, n, 0, 0) for x, n in zip(sizes, taken, strict=True)]
    return Places(*np.array(sorted(runs)).T, sequence)


def _items(batches: Iterable[pa.RecordBatch], name: str, length: int) -> Iterator[pa.RecordBatch]:
    path, task = SparkFiles.get(name), TaskContext.get().partitionId()
    ranks, place, block = [0] * (length // CLASS_WIDTH + 2), 0, (task + 1) << FULL_SHIFT
    names = [x.split()[0] for x in ITEM.split(", ")]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = np.append(token_ids(path, text or ""), END_OF_DOCUMENT).astype("<u4").tobytes()
            total, whole = len(ids) // 4, len(ids) // 4 // length
            blocks = [crc32(ids[4 * length * i : 4 * length * (i + 1)]) for i in range(whole)]
            rest = ids[4 * length * whole :]
            kind = -(-len(rest) // 4 // CLASS_WIDTH)
            rows.append((doc_id, total, blocks, block, len(rest) // 4, crc32(rest), rest, task, place, kind, ranks[kind]))
            ranks[kind] += 1
            place += 1
            block += whole
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _cut(batches: Iterable[pa.RecordBatch], length: int, first: int) -> Iterator[pa.RecordBatch]:
    """Cut items that lie end to end, the first token of each at its column at, where sequences end."""
    names = [x.split()[0] for x in PIECE.split(", ")] + ["offset"]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            done, before = 0, r["doc_tokens"] - r["length"]
            while done < r["length"]:
                offset = (r["at"] + done) % length
                size = min(length - offset, r["length"] - done)
                crc = crc32(r["ids"][4 * done : 4 * (done + size)])
                rows.append((r["doc_id"], before + done, size, crc, r["doc_tokens"], first + (r["at"] + done) // length, offset))
                done += size
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)


def pack(docs: DataFrame, path: str, length: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most so many tokens.

    docs: doc_id and text; other columns are left aside. path: a byte-level BPE tokenizer.json; the
    driver ships it to the executors. A document is its tokens and then END_OF_DOCUMENT; a null text
    is empty, and rows that share an id are packed apart. Returns a row for each piece: doc_id, start
    (tokens of the document before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset within the sequence. Pieces of a sequence leave no gaps.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(path)
    name = os.path.basename(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = stored(texts.mapInArrow(lambda x: _items(x, name, length), ITEM), "items")

    whole = items.select("doc_id", "doc_tokens", "first_block", F.posexplode("blocks").alias("i", "crc"))
    whole = whole.selectExpr(
        "doc_id", f"i * {length}L AS start", f"{length}L AS length", "crc AS ids_crc32", "doc_tokens", "first_block + i AS sequence_id", "0L AS offset"
    )

    rest = items.where("length > 0")
    by_task = rest.groupBy("class", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("class").orderBy("task")) - F.col("n")
    by_task = stored(by_task.withColumn("earlier", earlier), "classes")
    places = plan({r["class"]: r.n for r in by_task.groupBy("class").agg(F.sum("n").alias("n")).collect()}, length // CLASS_WIDTH)
    ranked = rest.select("doc_id", "doc_tokens", "length", "crc", "task", "place", "class", "rank").join(by_task, ["class", "task"])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy() + batch["earlier"].to_numpy()
            sequence = pa.array(places.of(batch["class"].to_numpy(), rank)) if batch.num_rows else pa.array([], pa.int64())
            kept = ("doc_id", "doc_tokens", "length", "crc", "task", "place")
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), sequence], [*kept, "sequence_id"])

    listed = "doc_id long, doc_tokens long, length long, crc long, task long, place long, sequence_id long"
    placed_items = stored(ranked.mapInArrow(placed, listed), "places")
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "task", "place")
    patterned = placed_items.where("sequence_id >= 0").select(
        "doc_id", F.expr("doc_tokens - length AS start"), "length", F.col("crc").alias("ids_crc32"), "doc_tokens", "sequence_id",
        (F.sum("length").over(in_order) - F.col("length")).alias("offset"),
    )

    left = placed_items.where("sequence_id < 0").select("task", "place", "length")
    sums = left.groupBy("task").agg(F.sum("length").alias("n"))
    sums = sums.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))  # a row for each task
    at = F.sum("length").over(Window.partitionBy("task").orderBy("place")) - F.col("length") + F.col("before")
    left = left.join(sums, "task").select("task", "place", at.alias("at"))
    cut = items.select("doc_id", "doc_tokens", "length", "ids", "task", "place").join(left, ["task", "place"])
    cut = cut.mapInArrow(lambda x: _cut(x, length, places.sequences), PIECE + ", offset long")
    return whole.unionByName(patterned).unionByName(cut)


def run_packing(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens."""
    return pack(documents(spark, source_dir), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
