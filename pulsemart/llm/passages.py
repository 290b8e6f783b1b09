"""Removal of word passages that a document with a smaller id already holds.

Equal windows of words share their anchor, the five-word run inside them with the smallest code.
A first pass counts anchors in a count-min sketch of fixed size: every task sends the cells that
it touched, cut into shards, and the shards are summed apart. Estimates are never too low, so a
window whose anchor counts once cannot repeat. The second pass sends only the other windows, one
copy for each batch of documents, and groups them exactly. A fuller sketch lets more windows
through to that grouping but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import KEY, documents, gathered_marks, keyed
from pulsemart.llm.words import mixed, run_codes, slices, split_words

ANCHOR_WORDS = 5
SHARD_BITS = 16
#: Windows that a worker hands over at once.
SENT_ROWS = 1 << 16


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: its anchor, code, further code, text and first word in that text."""
    words = split_words(batch.column("text"))
    codes = words.codes()
    starts, text = words.runs(window)
    length = min(ANCHOR_WORDS, window)
    at = np.arange(max(len(codes) - length + 1, 0))
    lowest = run_codes(codes, at, at + length)
    covered, wanted = 1, window - length + 1
    while covered < wanted and len(starts):
        step = min(covered, wanted - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    code = run_codes(codes, starts, starts + window)
    check = run_codes(codes, starts, starts + window, seed=1).astype(np.uint32)
    return lowest[starts], code, check, text, starts - words.bounds[:-1][text]


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The two sketch cells of each anchor, one in either half."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([anchors & mask, (anchors >> np.uint64(64 - bits)) | np.uint64(1 << bits)])


def _touched_cells(batches: Iterable[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for part in slices([batch]):
            anchors, *_, text, _ = _windows(part, window)
            new = np.ones(len(anchors), bool)  # neighbouring windows mostly share their anchor
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            found.append(anchors[new])
        cells = np.sort(_cells(np.concatenate(found), bits).ravel())
        shards, first = np.unique(cells >> np.uint64(SHARD_BITS), return_index=True)
        parts = np.split(cells.astype(np.uint16), first[1:])
        yield pa.RecordBatch.from_arrays(
            [pa.array(shards.astype(np.int32)), pa.array([x.tobytes() for x in parts[: len(shards)]], pa.binary())],
            ["shard", "cells"],
        )


def _repeated_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the shards that this task got, and mark the cells that count two or more."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for shard, cells in zip(batch["shard"].to_pylist(), batch["cells"].to_pylist(), strict=True):
            total = counts.setdefault(shard, np.zeros(1 << SHARD_BITS, np.uint8))
            cells = np.frombuffer(cells, np.uint16)
            again = cells[1:][cells[1:] == cells[:-1]]
            once = np.unique(cells)
            total[once] = np.minimum(total[once] + 1, 2)
            total[again] = 2
    marks = [np.packbits(x > 1, bitorder="little").tobytes() for x in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(marks, pa.binary())], ["shard", "marks"])


def repeated_anchor_marks(texts: DataFrame, window: int, sketch_bits: int) -> np.ndarray:
    """A bit for each sketch cell, set if it may count an anchor that repeats: 2 ** (sketch_bits - 2) bytes."""
    touched = texts.mapInArrow(lambda x: _touched_cells(x, window, sketch_bits), "shard int, cells binary")
    summed = touched.repartition("shard").mapInArrow(_repeated_cells, "shard int, marks binary")
    return gathered_marks(summed, 2 << sketch_bits >> SHARD_BITS, (1 << SHARD_BITS) // 8)


def _suspects(batches: Iterable[pa.RecordBatch], window: int, bits: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat, for the exact grouping, and runs of windows that repeat within the batch.

    A place holds the window's first word in its lower half and, for a run, the number of windows in its upper half.
    """
    marked = marks.value
    for batch in batches:
        ids = batch["row_id"].fill_null(0).to_numpy(zero_copy_only=False)
        known = batch["row_id"].is_valid().to_numpy(zero_copy_only=False)
        text_codes = batch["row_code"].to_numpy(zero_copy_only=False)
        parts, row = [], 0
        for part in slices([batch]):
            anchors, code, check, text, at = _windows(part, window)
            cells = _cells(anchors, bits)
            hit = ((marked[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
            hit &= known[row + text]
            parts.append((code[hit], check[hit], row + text[hit], at[hit]))
            row += part.num_rows
        if not parts:
            continue
        code, check, doc, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids[doc], check, code))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(code[order]) != 0) | (np.diff(check[order]) != 0)
        smallest = np.empty(len(order), np.int64)
        smallest[order] = ids[doc[order[new]]][np.cumsum(new) - 1] if len(order) else 0
        later = ids[doc] > smallest

        repeats = np.flatnonzero(later)
        begins = np.ones(len(repeats), bool)
        begins[1:] = (np.diff(at[repeats]) != 1) | (np.diff(doc[repeats]) != 0)
        counts = np.diff(np.flatnonzero(np.append(begins, True)))
        runs = repeats[begins]
        places = at[runs] | counts << 32
        # Runs need no grouping, so their codes only spread them over the tasks.
        spread = mixed(text_codes[doc[runs]].view(np.uint64) + at[runs].astype(np.uint64))
        for rows, place, codes in ((runs, places, spread), (np.flatnonzero(~later), at[~later], code[~later])):
            for first in range(0, len(rows), SENT_ROWS):
                some = slice(first, first + SENT_ROWS)
                of = doc[rows[some]]
                arrays = [ids[of], text_codes[of], place[some], codes[some].view(np.int64), check[rows[some]].view(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], [*KEY, "place", "code", "check"])


def _without(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that the windows at the given places cover."""
    for batch in slices(batches):
        kept, words_in, removed = [], [], []
        for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist(), strict=True):
            words = (text or "").encode().split()
            words_in.append(len(words))
            if found:
                edges, places = np.zeros(len(words) + 1, np.int64), np.array(found, np.int64)
                starts = places & 0xFFFFFFFF
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + np.maximum(places >> 32, 1) - 1 + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            removed.append(words_in[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], pa.array(kept, pa.string()), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "kept_text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 13, sketch_bits: int = 27) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller id.

    docs: doc_id and text; other columns are left aside. Returns doc_id, kept_text (the words left,
    with one space between them), n_words and n_removed, a row for each input row. Windows are judged
    on the input, not on what is left of it. Repeats within one document stay, also across rows that
    share a doc_id. A null or blank text has no words, and a document without an id keeps all of its
    words and removes none elsewhere.

    sketch_bits: either half of the sketch has 2 ** sketch_bits cells. The driver and each Python
    worker hold 2 ** (sketch_bits - 2) bytes. Four or more cells for each five words of the corpus
    keep nearly all unique windows out of the shuffle.
    """
    texts = keyed(docs)
    marks = docs.sparkSession.sparkContext.broadcast(repeated_anchor_marks(texts.select("text"), window, sketch_bits))
    listed = "row_id long, row_code long, place long, code long, check int"
    windows = texts.mapInArrow(lambda x: _suspects(x, window, sketch_bits, marks), listed)
    first = F.min("row_id").over(Window.partitionBy("code", "check"))
    repeated = windows.withColumn("first", first).where((F.col("row_id") > F.col("first")) | (F.col("place") >= 1 << 32))
    marked = texts.join(repeated.groupBy(*KEY).agg(F.collect_list("place").alias("found")), KEY, "left")
    return marked.mapInArrow(
        lambda x: _without(x, window), "doc_id long, kept_text string, n_words long, n_removed long"
    )


def run_passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier documents, with a digest of the rest."""
    kept = remove_repeated_passages(documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
