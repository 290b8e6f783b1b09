"""Benchmark items that documents repeat, found by embedding edit distance into Hamming distance.

A random walk over a text copies its letters and, by the letter and the step, either moves on or
stays. Texts a few edits apart soon walk in step again, so their copies differ in few places. Each
hash table samples some places of such a copy. A walk starts at every word of an item and at every word of
a document, so that an item-sized window is found if its walks agree from any one of its words, wherever the
edits lie. Windows whose pairs of letters differ too much for so few edits are left aside; all others are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.edits import letters, prefix_distance
from pulsemart.llm.tables import KEY, documents, keyed
from pulsemart.llm.words import SPACES, mixed, slices

#: Walks from each word, their steps, the tables of each walk and the places that a table samples.
WALKS, STEPS, TABLES, SAMPLES = 2, 32, 2, 12
#: A larger benchmark is searched in parts of about this size, each sent to every worker.
PART_BYTES = 4 << 20
#: Words walked at a time, and windows or letters looked at together, which bounds the memory of a task.
BLOCK, MOST_WINDOWS, MOST_LETTERS = 1 << 15, 1 << 20, 1 << 22

_RANDOM = np.random.default_rng(7)
_MOVES = _RANDOM.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int64)
_PLACES = np.argsort(_RANDOM.random((WALKS, TABLES, STEPS)), axis=2)[..., :SAMPLES]
_FACTORS = _RANDOM.integers(1, 1 << 63, (WALKS, TABLES, STEPS), dtype=np.uint64)


class Letters(NamedTuple):
    """Texts in small letters with one space for each gap. Text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    words: np.ndarray  # first byte of each word


def plain_letters(texts: pa.Array) -> Letters:
    """The letters that count; a null text has none. A text ends with a space."""
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()), end, space)
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    gap = np.isin(data, SPACES)
    kept = ~gap
    kept[1:] |= ~gap[:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    data = np.where(gap, np.uint8(32), data)[kept]
    starts = data != 32
    starts[1:] &= data[:-1] == 32
    return Letters(data, before[offsets - offsets[0]], np.flatnonzero(starts))


def letter_pairs(data: np.ndarray) -> np.ndarray:
    """A code below 256 for each letter with the next; different pairs may share one."""
    return data[:-1] * np.uint8(37) + data[1:]


def walk_codes(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each table, a code of its samples of the walks from these places. Data must go on for STEPS bytes."""
    for walk in range(WALKS):
        at = starts.copy()
        codes = np.zeros((TABLES, len(starts)), np.uint64)
        for step in range(STEPS):
            letter = data[at]
            wide = letter.astype(np.uint64)
            for table in range(TABLES):
                if step in _PLACES[walk, table]:
                    codes[table] += wide * _FACTORS[walk, table, step]
            at += _MOVES[walk, step][letter]
        yield from (mixed(x) for x in codes)


class Table(NamedTuple):
    """The walks of all items by their code in one table."""

    codes: np.ndarray
    entries: np.ndarray
    seen: np.ndarray  # whether any code starts with these bits

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in codes that the table holds, with the range of their entries."""
        hit = np.flatnonzero(self.seen[codes >> np.uint64(65 - len(self.seen).bit_length())])
        low, high = (np.searchsorted(self.codes, codes[hit], x) for x in ("left", "right"))
        found = high > low
        return hit[found], low[found], high[found]


class Items:
    """Benchmark items with what is needed to find them; each worker derives it from the texts."""

    def __init__(self, ids: list[int], texts: list[str], most: float):
        kept = [(i, b" ".join(t.encode().lower().split())) for i, t in zip(ids, texts, strict=True) if t and t.split()]
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.most = (self.sizes * most).astype(np.int64)

    @cached_property
    def walks(self) -> tuple[np.ndarray, np.ndarray]:
        """The item of each walk that stays in it, and its place there."""
        found = [(i, at) for i, x in enumerate(self.texts) for at in range(len(x) - STEPS + 1) if not at or x[at - 1] == 32]
        item, place = np.array(found, np.int64).reshape(-1, 2).T
        return item, place

    @cached_property
    def tables(self) -> list[Table]:
        item, place = self.walks
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        tables = []
        for codes in walk_codes(data, place + (np.cumsum(self.sizes) - self.sizes)[item]):
            order = np.argsort(codes, kind="stable")
            bits = max(len(codes).bit_length() + 5, 10)
            seen = np.zeros(1 << bits, bool)
            seen[codes >> np.uint64(64 - bits)] = True
            tables.append(Table(codes[order], order, seen))
        return tables

    @cached_property
    def short(self) -> ahocorasick.Automaton | None:
        """Finds items too short for a walk by parts, of which the edits allowed leave one whole."""
        parts: dict[str, list[tuple[int, int]]] = {}
        for i in np.flatnonzero(self.sizes < STEPS).tolist():
            text, n = self.texts[i].decode("latin-1"), int(self.most[i]) + 1
            cuts = [len(text) * x // n for x in range(n + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                parts.setdefault(text[a:b], []).append((i, b))
        if not parts:
            return None
        found = ahocorasick.Automaton()
        for part, where in parts.items():
            found.add_word(part, where)
        found.make_automaton()
        return found

    @cached_property
    def places(self) -> list[dict[int, int]]:
        return [letters(x) for x in self.texts]

    @cached_property
    def counts(self) -> np.ndarray:
        """How often each pair of letters occurs in each item."""
        return np.array([np.bincount(letter_pairs(np.frombuffer(x, np.uint8)), minlength=256) for x in self.texts], np.int32)


def _blocks(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a list into stretches whose sizes add up to most, or that are one longer entry."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")), start + 1)
        yield slice(start, end)
        start = end


def _windows(text: Letters, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where items may stand: the place that led there, the item, and the byte at which it would begin."""
    data = np.concatenate([text.data, np.zeros(STEPS, np.uint8)])
    for block in range(0, len(text.words) if len(items.walks[0]) else 0, BLOCK):
        words = text.words[block : block + BLOCK]
        for table, codes in zip(items.tables, walk_codes(data, words), strict=True):
            hit, low, high = table.matches(codes)
            for part in _blocks(high - low, MOST_WINDOWS):
                counts = (high - low)[part]
                entry = np.arange(counts.sum()) + np.repeat(low[part] - (np.cumsum(counts) - counts), counts)
                item, place = (x[table.entries[entry]] for x in items.walks)
                at = np.repeat(words[hit[part]], counts)
                yield at, item, at - place
    if items.short:
        found = []
        for last, where in items.short.iter(text.data.tobytes().decode("latin-1")):
            found += [(last, item, last + 1 - end) for item, end in where]
            if len(found) >= MOST_WINDOWS:
                yield tuple(np.array(found, np.int64).T)
                found = []
        if found:
            yield tuple(np.array(found, np.int64).T)


def _alike(pairs: np.ndarray, items: Items, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether these stretches of the text have nearly the pairs of letters of the item, in any order.

    An edit changes four counts at most, the moved end of the stretch included: no item is lost.
    """
    alike = np.empty(len(item), bool)
    for part in _blocks(np.maximum(high - low, 256), MOST_LETTERS):
        sizes = (high - low)[part] - 1
        at = np.arange(sizes.sum()) + np.repeat(low[part] - (np.cumsum(sizes) - sizes), sizes)
        cell = np.repeat(np.arange(len(sizes)) * 256, sizes) + pairs[at]
        counts = np.bincount(cell, minlength=256 * len(sizes)).reshape(-1, 256)
        alike[part] = np.abs(counts - items.counts[item[part]]).sum(axis=1) <= 4 * items.most[item[part]]
    return alike


def _search(text: Letters, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, words before the passage, and edits of each passage."""
    kept, pairs = [np.zeros((3, 0), np.int64)], letter_pairs(text.data)
    for at, item, begin in _windows(text, items):
        row = np.searchsorted(text.bounds, at, "right") - 1
        row, item, begin = np.unique(np.stack([row, item, begin]), axis=1)
        low, high = np.maximum(begin, text.bounds[row]), np.minimum(begin + items.sizes[item], text.bounds[row + 1])
        kept.append(np.stack([row, item, begin])[:, _alike(pairs, items, item, low, high)])
    row, item, begin = np.unique(np.concatenate(kept, axis=1), axis=1)
    # Windows of one passage begin a few letters apart, so they are compared as one.
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(begin, prepend=0) > items.most[item])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new))[: len(first)] - 1
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        i, start, end = int(item[a]), int(text.bounds[row[a]]), int(text.bounds[row[a] + 1])
        pattern, most = items.texts[i], int(items.most[i])
        low = max(int(begin[a]) - most, start)
        window = text.data[low : min(int(begin[b]) + len(pattern) + most, end)].tobytes()
        edits, stop = prefix_distance(pattern, window, items.places[i], anywhere=True, most=most)
        if edits <= most:
            _, size = prefix_distance(pattern[::-1], window[:stop][::-1])
            words = np.searchsorted(text.words, [start, low + stop - size + 1])
            yield int(row[a]), i, max(int(words[1] - words[0]) - 1, 0), edits


def _leaks(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, word, edits in _search(plain_letters(batch["text"]), items) if items.texts else ():
            best[row, item] = min(best.get((row, item), (edits, word)), (edits, word))
        at = pa.array([row for row, _ in best], pa.int64())
        found = [[items.ids[i] for _, i in best], [word for _, word in best.values()], [n for n, _ in best.values()]]
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"].take(at), batch["row_code"].take(at), *(pa.array(x, pa.int64()) for x in found)],
            [*KEY, "item_id", "first_word", "edits"],
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.1) -> DataFrame:
    """Find the benchmark items that each document holds, whole or slightly edited.

    docs: doc_id and text; benchmark: item_id and text; other columns are left aside. Case of A to Z and
    white space don't count; short items are found inside words too. An item is found where a passage is at most most_edits times the item's length
    away in edits of single bytes. Returns row_id (the doc_id), row_code (a hash of the text), item_id,
    first_word (the document's words before that in which the passage begins) and edits: one row, that with
    the fewest edits, for each document and item. Null or blank texts and items match nothing.

    A benchmark over PART_BYTES is searched in parts: the documents are read once for each.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    listed = "row_id long, row_code long, item_id long, first_word long, edits long"
    found = []
    for i in range(parts):
        rows = benchmark.where(part == i).orderBy("item_id", "text").collect()
        items = Items([r.item_id for r in rows], [r.text for r in rows], most_edits)
        shared = docs.sparkSession.sparkContext.broadcast(items)
        found.append(keyed(docs).mapInArrow(lambda x, shared=shared: _leaks(x, shared.value), listed))
    return reduce(DataFrame.unionAll, found)


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the edits of each."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_leaks(documents(spark, source_dir), benchmark)
    return found.select(F.col("row_id").alias("doc_id"), "item_id", "first_word", "edits")
