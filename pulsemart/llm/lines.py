"""Removal of lines that an earlier line repeats, exactly or within a few edits.

A line is cut into one segment more than there may be edits, so that one of them survives in any line
that is near. Each line files its segments under its length, and looks at the few places where the
segments of a line of its own or a slightly smaller length could stand. A sketch of fixed size first
counts what is filed and looked up; only keys with both, or filed twice, are shuffled. Lines that meet
under a key are compared by banded bit-parallel edit distance, earliest first. Keys that very many
lines share are compared in blocks. Short lines file their whole code only, and meet equal lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.edits import within
from pulsemart.llm.tables import KEY, documents, gathered_marks, keyed, stored
from pulsemart.llm.words import SLICE_BYTES, SPACES, byte_runs, mixed, slices

#: Shorter lines repeat only lines that equal them: in so little text, a few edits make another line.
LEAST_BYTES = 48
SHARD_BITS = 16
#: Lines of a key that one group of comparisons holds.
BLOCK = 512
NEWLINE = 10
_IS_TEXT = ~np.isin(np.arange(256), SPACES)


def find_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and the first byte, the byte after the end, the text and the number of each line.

    Short lines of white space are left out: they part paragraphs.
    """
    parts = [(x or "").encode() for x in texts.to_pylist()]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    begins = np.cumsum([0, *(len(x) + 1 for x in parts)])
    text = np.searchsorted(begins, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, begins[text])
    some = (ends - starts >= LEAST_BYTES) | np.logical_or.reduceat(_IS_TEXT[data], starts)
    return data, starts[some], ends[some], text[some], number[some]


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of each line, and the keys that it files and looks up besides (a row for each line of LEAST_BYTES or more).

    Hashing takes some 40 bytes for each byte of text, so it goes by stretches of about SLICE_BYTES.
    """
    cuts = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    found = []
    for first, end in zip(np.split(starts, cuts), np.split(ends, cuts), strict=True):
        begin, stop = (first[0], end[-1]) if len(first) else (0, 0)
        found.append(_stretch_keys(data[begin:stop], first - begin, end - begin, edits))
    codes, filed, asked = (np.concatenate(x) for x in zip(*found, strict=True))
    return codes, filed, asked


def _stretch_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = byte_runs(data)
    codes, long = runs.codes(starts, ends), ends - starts >= LEAST_BYTES
    starts, lengths = starts[long], (ends - starts)[long]
    filed, asked = [], []
    for less in range(edits + 1):
        length = lengths - less
        short = length // (edits + 1)
        longer = length - short * (edits + 1)  # so many segments at the end have one byte more
        place = np.zeros(len(starts), np.int64)
        for i in range(edits + 1):
            size = short + (i >= edits + 1 - longer)
            salt = (length * 16 + i).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                first = starts + np.clip(place + shift, 0, lengths - size)
                (filed if less == shift == 0 else asked).append(mixed(runs.codes(first, first + size) ^ salt))
            place = place + size
    return codes, np.stack(filed, axis=1), np.stack(asked, axis=1)


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    mask = np.uint64((1 << bits) - 1)
    return np.stack([keys & mask, (keys >> np.uint64(64 - bits)) | np.uint64(1 << bits)])


def _touched(batches: Iterable[pa.RecordBatch], edits: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Sketch cells of the keys that lines file and ask for, by shard."""
    for batch in slices(batches, size=16 << 20):
        data, starts, ends, *_ = find_lines(batch["text"])
        codes, filed, asked = line_keys(data, starts, ends, edits)
        long = ends - starts >= LEAST_BYTES
        short, counts = np.unique(codes[~long], return_counts=True)
        codes = codes[long]
        once = np.unique(codes, return_index=True)[1]
        twice = np.setdiff1d(np.arange(len(codes)), once)
        for keys, kind in ((filed[once], 0), (filed[twice], 0), (asked[once], 1), (short, 0), (short[counts > 1], 0)):
            cells = np.sort(_cells(keys.ravel(), bits).ravel())
            shards, first = np.unique(cells >> np.uint64(SHARD_BITS), return_index=True)
            parts = np.split(cells.astype(np.uint16), first[1:])[: len(shards)]
            arrays = [pa.array(shards.astype(np.int32)), pa.array([kind] * len(shards), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["shard", "kind", "cells"])


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the cells where a filed key may meet another filed or asked one."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for shard, kind, cells in zip(*(batch[c].to_pylist() for c in ("shard", "kind", "cells")), strict=True):
            total = counts.setdefault(shard, np.zeros((2, 1 << SHARD_BITS), np.uint8))[kind]
            cells = np.frombuffer(cells, np.uint16)
            once = np.unique(cells)
            total[once] = np.minimum(total[once] + 1, 2)
            total[cells[1:][cells[1:] == cells[:-1]]] = 2
    marks = [np.packbits((f > 1) | ((f > 0) & (a > 0)), bitorder="little").tobytes() for f, a in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(marks, pa.binary())], ["shard", "marks"])


def _marked(keys: np.ndarray, bits: int, marks: np.ndarray) -> np.ndarray:
    cells = _cells(keys, bits)
    return ((marks[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _suspects(batches: Iterable[pa.RecordBatch], edits: int, bits: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Lines that may repeat, once for each batch: their first place there, and their keys that may meet others."""
    for batch in slices(batches, size=16 << 20):
        data, starts, ends, text, number = find_lines(batch["text"])
        known = batch["row_id"].is_valid().to_numpy(zero_copy_only=False)[text]
        starts, ends, text, number = (x[known] for x in (starts, ends, text, number))
        codes, filed, asked = line_keys(data, starts, ends, edits)
        ids = batch["row_id"].fill_null(0).to_numpy(zero_copy_only=False)[text]
        order = np.lexsort((number, ids, codes))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(codes[order]) != 0
        first = order[new]
        long = ends - starts >= LEAST_BYTES
        row, long = (np.cumsum(long) - 1)[first], long[first]
        keys = np.zeros((len(first), filed.shape[1] + asked.shape[1]), np.uint64)
        keys[long] = np.concatenate([filed, asked], axis=1)[row[long]]
        hit = _marked(keys, bits, marks.value) & long[:, None]
        some = np.where(long, hit.any(axis=1), _marked(codes[first], bits, marks.value))
        first, keys, hit = first[some], keys[some], hit[some]
        offsets = [np.concatenate([[0], np.cumsum(x.sum(axis=1))]).astype(np.int32) for x in (hit[:, : filed.shape[1]], hit[:, filed.shape[1] :])]
        lists = [
            pa.ListArray.from_arrays(o, pa.array(k[h].view(np.int64)))
            for o, k, h in zip(offsets, np.split(keys, [filed.shape[1]], axis=1), np.split(hit, [filed.shape[1]], axis=1), strict=True)
        ]
        raw = data.tobytes()
        lines = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes[first].view(np.int64)), pa.array(ids[first]), pa.array(number[first]), pa.array(lines, pa.binary()), *lists],
            ["line", "doc", "number", "bytes", "filed", "asked"],
        )


def _earlier(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """The earliest near line of each line in a block. Rows come by block and then by place."""
    block, held = None, []
    for batch in batches:
        found = []
        for r in batch.to_pylist():
            if block != (now := (r["key"], r["row"], r["column"])):
                block, held = now, []
            for other in held:
                if (r["asks"] and other["answers"] or r["answers"] and other["asks"]) and (r["filed"] or other["filed"]):
                    if other["line"] != r["line"] and within(other["bytes"], r["bytes"], edits):
                        found.append((r["line"], other["doc"], other["number"]))
                        break
            held.append(r)
        columns = zip(*found, strict=True) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["line", "doc", "number"])


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lines that stand after the first place of an equal or near line."""
    for batch in slices(batches):
        data, starts, ends, text, number = find_lines(batch["text"])
        codes = byte_runs(data).codes(starts, ends).view(np.int64)
        drops: dict[int, list[int]] = {}
        origins: dict[int, Counter[int]] = {}
        firsts: dict[int, dict[int, tuple[int, int]]] = {}
        for t, code, n, size in zip(text.tolist(), codes.tolist(), number.tolist(), (ends - starts).tolist(), strict=True):
            if t not in firsts:
                firsts[t] = {x["line"]: (x["doc"], x["number"]) for x in batch["repeats"][t].as_py() or ()}
            if (place := firsts[t].get(code)) and place < (own := batch["row_id"][t].as_py(), n):
                drops.setdefault(t, []).append(n)
                if place[0] != own:
                    origins.setdefault(t, Counter())[place[0]] += size
        texts, (dropped, chars) = batch["text"].to_pylist(), np.zeros((2, batch.num_rows), np.int64)
        counts = [x.count("\n") + 1 if x else 0 for x in texts]
        for t, gone in drops.items():
            gone = set(gone)
            left = "\n".join(x for n, x in enumerate(texts[t].split("\n")) if n not in gone)
            chars[t], texts[t], dropped[t] = len(texts[t]) - len(left), left, len(gone)
        origin = [max(origins[t].items(), key=lambda x: (x[1], -x[0]))[0] if t in origins else None for t in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["row_code"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped), pa.array(chars), pa.array(origin, pa.int64())],
            [*KEY, "kept_text", "n_lines", "n_dropped", "chars_dropped", "origin"],
        )


def remove_repeated_lines(docs: DataFrame, edits: int = 2, sketch_bits: int = 27) -> DataFrame:
    """Drop each line that an earlier line equals, or nearly so if both have at least LEAST_BYTES bytes.

    docs: doc_id and text; other columns are left aside. A line is near another if at most so many
    single bytes are inserted, deleted or replaced. Earlier means a smaller doc_id, or a smaller line
    number in the same document; lines are judged on the input, not on what is left. Returns row_id (the
    doc_id), row_code (a hash of the text), kept_text, n_lines, n_dropped, chars_dropped and origin, the
    other document where most of the dropped text stands first, for each row. A null text has
    no lines and stays null. Short lines of white space stay. Rows without an id keep all lines. Of rows that are equal all keep the same.

    sketch_bits: the driver and each Python worker hold 2 ** (sketch_bits - 2) bytes.
    """
    texts = keyed(docs)
    touched = texts.select("text").mapInArrow(lambda x: _touched(x, edits, sketch_bits), "shard int, kind int, cells binary")
    met = touched.repartition("shard").mapInArrow(_met, "shard int, marks binary")
    shared = docs.sparkSession.sparkContext.broadcast(gathered_marks(met, 2 << sketch_bits >> SHARD_BITS, (1 << SHARD_BITS) // 8))
    listed = "line long, doc long, number long, bytes binary, filed array<long>, asked array<long>"
    suspects = stored(texts.mapInArrow(lambda x: _suspects(x, edits, sketch_bits, shared), listed), "lines")
    shared.destroy()

    place = F.min(F.struct("doc", "number"))
    firsts = suspects.groupBy("line").agg(place.alias("first"), F.count("*").alias("batches"))
    firsts = firsts.select("line", "first.*", "batches")
    filed = suspects.select("line", F.explode("filed").alias("key"), F.lit(True).alias("filed"))
    asked = suspects.select("line", F.explode("asked").alias("key"), F.lit(False).alias("filed"))
    keys = filed.union(asked).groupBy("key", "line").agg(F.max("filed").alias("filed"))
    keys = stored(keys, "keys")
    meeting = keys.groupBy("key").agg(F.count("*").alias("lines"), F.max("filed").alias("any")).where("lines > 1 AND any")
    members = keys.join(meeting.select("key", "lines"), "key")
    blocks, own = F.ceil(F.col("lines") / BLOCK).cast("int"), F.abs(F.hash("line"))
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    asks = members.select("key", "line", "filed", (own % blocks).alias("row"), every.alias("column"), F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    answers = members.select("key", "line", "filed", every.alias("row"), (own % blocks).alias("column"), F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    placed = asks.union(answers).groupBy("key", "row", "column", "line").agg(*(F.max(x).alias(x) for x in ("filed", "asks", "answers")))
    wanted = members.select("line").distinct()
    lines = suspects.join(wanted, "line", "left_semi").select("line", "bytes").dropDuplicates(["line"]).join(firsts, "line")
    placed = placed.join(lines, "line").repartition("key", "row", "column").sortWithinPartitions("key", "row", "column", "doc", "number", "line")
    near = placed.mapInArrow(lambda x: _earlier(x, edits), "line long, doc long, number long")
    equal = firsts.select("line", "doc", "number")
    repeats = stored(near.union(equal).groupBy("line").agg(place.alias("first")).select("line", "first.*"), "repeats")

    return _without_repeats(texts, repeats)


def _without_repeats(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Bring the first places of its lines to each document, and cut the later ones."""

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts, ends, text, _ = find_lines(batch["text"])
            codes = byte_runs(data).codes(starts, ends).view(np.int64)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays([batch["row_id"].take(at), batch["row_code"].take(at), pa.array(codes)], [*KEY, "line"])

    lines = texts.mapInArrow(named, "row_id long, row_code long, line long")
    found = lines.join(repeats, "line").where("row_id >= doc").distinct()
    found = found.groupBy(*KEY).agg(F.collect_list(F.struct("line", "doc", "number")).alias("repeats"))
    listed = "row_id long, row_code long, kept_text string, n_lines long, n_dropped long, chars_dropped long, origin long"
    return texts.join(found, KEY, "left").mapInArrow(_kept, listed)


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document as repeats of earlier lines, with a digest of the rest."""
    kept = remove_repeated_lines(documents(spark, source_dir))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return kept.select(F.col("row_id").alias("doc_id"), "n_lines", "n_dropped", digest)
