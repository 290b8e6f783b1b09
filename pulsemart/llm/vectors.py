"""Query vectors held against all rows of a table, slice by slice.

The table is dealt into slices that fit into a task's memory, and every slice meets all queries, which
stream past it. One shuffle moves each row once and each query once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a slice at most, about, and slices of a large table at least.
SLICE_ROWS, LEAST_SLICES = 1 << 15, 16
#: Rows below which a slice isn't split for more tasks.
SMALL_SLICE = 1 << 11
#: Queries that are multiplied with a slice at once.
QUERIES = 128
SCALE = 256
#: Scaled components are clipped here, so that inner products of up to 64 components fit into a long.
MOST = 1 << 28


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """vec_id, embedding and the named columns of rows whose vector holds numbers only."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & ~odd)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", *columns)


def scaled(column: pa.Array) -> np.ndarray:
    """Vectors as a matrix of whole numbers: each component times SCALE, rounded down."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).clip(-MOST, MOST).astype(np.int64)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices of vectors; shorter vectors are filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices, in floating point where all sums stay exact there."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest allowed scores of each row, ties to the smaller id, as row and column numbers."""
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, least)
    k = min(k, scores.shape[1])
    cut = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= cut[:, None]) & (scores > least))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def hold_against(
    queries: DataFrame, rows: DataFrame, prepare: Callable[[pa.Table], object],
    work: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str,
) -> DataFrame:
    """Apply work to each slice of rows, as prepare made it, and every part of queries.

    queries may have columns that rows lacks. A query meets every row exactly once.
    """
    count = rows.count()
    slices = max(-(-count // SLICE_ROWS), min(LEAST_SLICES, -(-count // SMALL_SLICE)), 1)
    dealt = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).withColumn("is_query", F.lit(False))
    asked = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("is_query", F.lit(True))
    both = dealt.unionByName(asked, allowMissingColumns=True).repartitionById(slices, "slice").sortWithinPartitions("is_query")

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ready = [], None
        for batch in batches:
            first = batch.num_rows - int(pc.sum(batch["is_query"]).as_py() or 0)
            if first:
                own.append(batch.slice(0, first))
            if first < batch.num_rows and own:
                ready = ready or prepare(pa.Table.from_batches(own).combine_chunks())
                for start in range(first, batch.num_rows, QUERIES):
                    yield work(ready, batch.slice(start, QUERIES))

    return both.mapInArrow(held, schema)
