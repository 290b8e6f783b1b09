"""Near-duplicate documents by HyperMinHash registers, confirmed on whole shingle sets.

A document's shingles fall into 64 buckets by their code. A register keeps the smallest rest of a
code in its bucket as a count of leading zeros and ten further bits. Bands of four registers put
similar sets into common groups; at a similarity of 0.8 two sets miss all 16 bands about once in
4,000 pairs, at 0.85 once in 140,000. Every member of a group is compared with the group's pivot, its
smallest member; members that don't match the pivot are then compared with all others of the group,
in blocks. So a group of copies costs a comparison for each member, and no link in it is lost.
Documents with equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.graph import components
from pulsemart.llm.tables import KEY, documents, keyed, stored
from pulsemart.llm.words import mixed, run_codes, slices, split_words

REGISTERS, BAND = 64, 4
MANTISSA_BITS = 10
CODE_BITS = 52  # the other 12 bits number the texts of a slice
REST_BITS = CODE_BITS - 6
#: Members of a group that one task compares with one another.
BLOCK = 1024
#: Estimates from so many registers miss by less than this in all but one of ten million pairs.
LEEWAY = 0.27


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle codes of all texts, and where those of each text begin.

    A text of fewer words has them all as its one shingle; a text without words has none.
    """
    split = split_words(texts)
    starts, text = split.runs(words)
    ends = starts + words
    counts = np.diff(split.bounds)
    short = np.flatnonzero((counts > 0) & (counts < words))
    starts = np.concatenate([starts, split.bounds[short]])
    ends = np.concatenate([ends, split.bounds[short + 1]])
    text = np.concatenate([text, short]).astype(np.uint64)
    codes = run_codes(split.codes(lower=True), starts, ends) >> np.uint64(64 - CODE_BITS)
    codes = np.sort(codes | text << np.uint64(CODE_BITS))
    codes = codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes
    bounds = np.searchsorted(codes, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(CODE_BITS))
    return codes & np.uint64((1 << CODE_BITS) - 1), bounds


def registers(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each text; zero marks an empty bucket."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bucket = text * REGISTERS + (codes >> np.uint64(REST_BITS)).astype(np.int64)
    first = np.ones(len(codes), bool)
    first[1:] = bucket[1:] != bucket[:-1]  # codes are sorted, so a bucket's first is its smallest
    part, length = np.frexp((codes[first] & np.uint64((1 << REST_BITS) - 1)).astype(np.float64))
    mantissa = ((np.maximum(part, 0.5) * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    out = np.zeros((len(bounds) - 1) * REGISTERS, np.uint16)
    out[bucket[first]] = ((REST_BITS + 1 - length) << MANTISSA_BITS).astype(np.uint16) | mantissa
    return out.reshape(-1, REGISTERS)


def bands(found: np.ndarray) -> np.ndarray:
    """A code for each band of each text. Empty registers borrow from the next that isn't."""
    filled, empty = found.copy(), found == 0
    some = ~empty.all(axis=1)
    for _ in range(REGISTERS - 1):
        if not empty[some].any():
            break
        lent = np.roll(filled, -1, axis=1) * np.uint16(31) + np.uint16(17)
        usable = empty & ~np.roll(empty, -1, axis=1)
        filled[usable] = lent[usable]
        empty &= ~usable
    number = np.arange(REGISTERS // BAND, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(np.ascontiguousarray(filled).view(np.uint64) ^ number).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity by equal registers, less those that unequal minima share by chance."""
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / used
    chance = 0.72 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2.0
    return (equal - chance) / (1 - chance)


def _signatures(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, bounds = shingle_sets(batch["text"], words)
        found = registers(codes, bounds)
        sums = []
        for seed in (1, 2):
            total = np.concatenate([[0], np.cumsum(mixed(codes * np.uint64(2 * seed + 1)))]).astype(np.uint64)
            sums.append(total[bounds[1:]] - total[bounds[:-1]])
        sets = np.stack(sums, axis=1)
        of_text = bands(found)
        ends = np.arange(len(of_text) + 1, dtype=np.int32) * of_text.shape[1]
        yield pa.RecordBatch.from_arrays(
            [
                batch["row_id"], batch["row_code"], pa.array(np.diff(bounds)),
                pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([x.tobytes() for x in found], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(of_text.ravel())),
            ],
            ["row_id", "row_code", "n_shingles", "set_code", "registers", "bands"],
        )


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, bounds = shingle_sets(batch["text"], words)
        sets = [codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch["set_code"], pa.array(sets, pa.binary())], ["set_code", "shingles"])


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _likely(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers don't rule out a link. Small sets fill few registers and always stay."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("regs_a", "regs_b"))
        sizes = [batch[x].to_numpy() for x in ("size_a", "size_b")]
        likely = estimated_similarity(a, b, *sizes) >= percent / 100 - LEEWAY
        likely |= ((a > 0) | (b > 0)).sum(axis=1) < REGISTERS // 2
        yield batch.select(["a", "b"]).filter(pa.array(likely))


def _confirmed(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True)
        keep = [_linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in sets]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_copies(pairs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The row_id and row_code of pairs whose text and other_text near_duplicates() would link."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches), "other_text"):
            (a, a_bounds), (b, b_bounds) = (shingle_sets(batch[x], words) for x in ("text", "other_text"))
            sets = zip(np.split(a, a_bounds[1:-1]), np.split(b, b_bounds[1:-1]), strict=True)
            keep = [len(x) > 0 and _linked(x, y, percent) for x, y in sets]
            yield batch.select(KEY).filter(pa.array(keep, pa.bool_()))

    return pairs.select(*KEY, "text", "other_text").mapInArrow(linked, "row_id long, row_code long")


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of a block's open members with its others, as far as they join parts not yet joined."""
    table = table.combine_chunks()
    names, asks = table["set_code"].to_pylist(), table["asks"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    others = np.flatnonzero(table["answers"].to_numpy())
    sizes = np.array([len(x) for x in sets])
    codes = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in others)])
    owner = np.repeat(others, sizes[others])[order := np.argsort(codes, kind="stable")]
    codes = codes[order]
    part = list(range(len(names)))

    def root(i: int) -> int:
        while part[i] != i:
            part[i] = i = part[part[i]]
        return i

    matched = np.flatnonzero(~table["open"].to_numpy())  # these have their links to the pivot
    for i in matched[1:]:
        part[i] = int(matched[0])
    links = []
    for i in np.flatnonzero(asks):
        low, high = np.searchsorted(codes, sets[i]), np.searchsorted(codes, sets[i], "right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(owner[at], minlength=len(names))
        for j in np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes + sizes[i] - shared))):
            if (x := root(int(i))) != (y := root(int(j))):
                part[x] = y
                links.append((names[i], names[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least percent / 100.

    docs: doc_id and text; other columns are left aside. A shingle is so many consecutive words, with
    A to Z in lower case. Returns row_id (the doc_id), row_code (a hash of the text), n_shingles and
    component_id, the smallest doc_id that links reach, for each input row. A null or blank text has
    no shingles and is alone in its component. Rows without an id take part; components in which no
    row has an id have none. The column first marks one document of each component, that with the
    smallest id and row_code, and every row that repeats it.
    """
    texts = keyed(docs)
    listed = "row_id long, row_code long, n_shingles long, set_code binary, registers binary, bands array<long>"
    signed = stored(texts.mapInArrow(lambda x: _signatures(x, words), listed), "signatures")
    one = F.min(F.struct(F.col("row_id").isNull().alias("unnamed"), *KEY)).alias("one")
    classes = signed.where("n_shingles > 0").groupBy("set_code").agg(
        one, F.first("n_shingles").alias("size"), F.first("registers").alias("regs"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "classes")
    banded = classes.select("set_code", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.min("set_code").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(groups, "band"), "groups")

    traits = classes.select("set_code", "size", "regs")
    pairs = members.where("set_code <> pivot").selectExpr("set_code AS a", "pivot AS b").distinct()
    for side in "ab":
        pairs = pairs.join(traits.toDF(side, f"size_{side}", f"regs_{side}"), side)
    likely = pairs.mapInArrow(lambda x: _likely(x, percent), "a binary, b binary")

    wanted = members.select("set_code").distinct().join(classes.select("set_code", *(F.col(f"one.{x}") for x in KEY)), "set_code")
    same = [wanted[KEY[0]].eqNullSafe(texts[KEY[0]]), wanted[KEY[1]] == texts[KEY[1]]]
    wanted = texts.join(wanted, same).select("set_code", "text").dropDuplicates(["set_code"])
    sets = stored(wanted.mapInArrow(lambda x: _sets(x, words), "set_code binary, shingles binary"), "sets")
    for side in "ab":
        likely = likely.join(sets.toDF(side, f"set_{side}"), side)
    links = stored(likely.mapInArrow(lambda x: _confirmed(x, percent), "a binary, b binary"), "links")

    matched = links.selectExpr("a AS set_code", "b AS pivot", "true AS matched")
    members = members.join(matched, ["set_code", "pivot"], "left").where("members > 2")
    members = members.withColumn("open", F.expr("matched IS NULL AND set_code <> pivot"))
    left_open = members.where("open").groupBy("band").agg(F.count("*").alias("n_open"))
    members = members.where("set_code <> pivot").join(left_open, "band")
    asking, answering = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n_open", "members"))
    own = F.abs(F.hash("set_code"))
    asks = members.where("open").select(
        "set_code", "band", "open", F.lit(True).alias("asks"), F.lit(False).alias("answers"),
        (own % asking).alias("row"), F.explode(F.sequence(F.lit(0), answering - 1)).alias("column"),
    )
    answers = members.select(
        "set_code", "band", "open", F.lit(False).alias("asks"), F.lit(True).alias("answers"),
        F.explode(F.sequence(F.lit(0), asking - 1)).alias("row"), (own % answering).alias("column"),
    )
    blocks = asks.union(answers).groupBy("band", "row", "column", "set_code").agg(
        F.max("open").alias("open"), F.max("asks").alias("asks"), F.max("answers").alias("answers")
    )
    blocks = blocks.join(sets, "set_code").groupBy("band", "row", "column")
    more = blocks.applyInArrow(lambda x: _block_links(x, percent), "a binary, b binary")

    found = components(links.union(more)).withColumnRenamed("node", "set_code")
    named = classes.select("set_code", "one").join(found, "set_code", "left")
    named = named.withColumn("component", F.coalesce("component", "set_code"))
    least = named.groupBy("component").agg(F.min("one").alias("least"))
    named = named.join(least, "component").select("set_code", "least")
    out = signed.join(named, "set_code", "left")
    alone = F.col("n_shingles") == 0
    first = alone | (F.col("row_id").eqNullSafe(F.col("least.row_id")) & (F.col("row_code") == F.col("least.row_code")))
    component = F.when(alone, F.col("row_id")).otherwise(F.col("least.row_id")).alias("component_id")
    return out.select(*KEY, "n_shingles", component, first.alias("first"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their three-word shingles."""
    found = near_duplicates(documents(spark, source_dir), words=3, percent=85)
    kept = F.col("row_id").eqNullSafe(F.col("component_id"))
    return found.select(F.col("row_id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))
