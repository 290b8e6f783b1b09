"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Anchors are multiplied with slices of all rows by Strassen's recursion on integers, so scores are exact.
Each slice keeps the best few rows of every anchor, and the slices' lists merge into one. The first
pass finds the positives, the second the negatives in the window that each positive's score sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import stored
from pulsemart.llm.vectors import best, hold_against, product, same_width, scaled, usable

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
WINDOW = (30, 90)
#: Side of a tile at which the recursion ends.
LEAF = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices from seven products of half their size instead of eight."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return product(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    out = np.zeros((rows, columns), np.int64)
    (c11, c12), (c21, c22) = (np.hsplit(x, 2) for x in np.vsplit(out, 2))  # views of out
    for left, right, plus, minus in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = strassen(left, right)
        for x in plus:
            x += part
        for x in minus:
            x -= part
    return out


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Merge the lists of all slices: the n highest scores of each key, ties to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a window.

    Both have vec_id, embedding and label. Components are scaled and rounded down, and a score is an inner
    product of such vectors. An anchor's positives are its highest scoring other rows of its label. A
    negative scores from window[0] to window[1] percent of the positive's score; so a positive with a
    negative score has none. Ties go to the smaller vec_id. Rows with a null label or vec_id, or a null or
    non-finite component, take no part; shorter vectors are filled up with zeros. Returns anchor_id,
    positive_id, rank from 1, negative_id, positive_score and negative_score.
    """
    rows, asked = (usable(x, F.col("label").cast("long").alias("label")).where("label IS NOT NULL AND vec_id IS NOT NULL") for x in (vectors, anchors))
    low, high = window

    def prepare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), scaled(table["embedding"].combine_chunks())

    def scores(own: tuple, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right = same_width(scaled(batch["embedding"]), own[2])
        return batch["vec_id"].to_numpy(), batch["label"].to_numpy()[:, None] == own[1], strassen(left, right.T)

    def find_positives(own: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, same, score = scores(own, batch)
        row, column = best(score, own[0], same & (own[0] != anchor[:, None]), positives)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[row], own[0][column], score[row, column])], ["anchor_id", "vec_id", "score"])

    def find_negatives(own: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, same, score = scores(own, batch)
        pairs = batch["pairs"]
        counts = pc.list_value_length(pairs).to_numpy(zero_copy_only=False)
        ids, wanted = (pairs.flatten().field(x).to_numpy() for x in ("vec_id", "score"))
        found = []
        for place in range(int(counts.max(initial=0))):
            some = np.flatnonzero(counts > place)
            at = np.cumsum(counts)[some] - counts[some] + place
            goal, near = wanted[at][:, None], 100 * score[some]
            row, column = best(score[some], own[0], ~same[some] & (near >= low * goal) & (near <= high * goal), negatives)
            found.append((anchor[some][row], ids[at][row], wanted[at][row], own[0][column], score[some][row, column]))
        arrays = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    near = hold_against(asked, rows, prepare, find_positives, "anchor_id long, vec_id long, score long")
    near = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("pairs"))
    paired = stored(asked.join(near, "vec_id"), "positives")
    columns = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = _first(hold_against(paired, rows, prepare, find_negatives, columns), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
