"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

In every slice of the table each dimension has its own sorted list. The lists are read from both ends,
in rounds of growing depth. Whatever a round meets for the first time is scored in full. No other vector
can score higher than the entries at that depth together, so a query stops as soon as this bound is
below its kth score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.vectors import best, hold_against, product, same_width, scaled, usable

K = 5
#: Entries of each list that the first round reads, as a part of the slice.
FIRST_ROUND = 128


class Lists(NamedTuple):
    """A slice of vectors by the depth at which any of its lists shows them first."""

    ids: np.ndarray
    vectors: np.ndarray
    depths: np.ndarray
    ordered: np.ndarray  # each dimension's values, ascending

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Lists:
        order = np.argsort(vectors, axis=0)
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(len(ids))[:, None], axis=0)
        depths = np.minimum(ranks, len(ids) - 1 - ranks).min(axis=1, initial=len(ids))
        shown = np.argsort(depths, kind="stable")
        return cls(ids[shown], vectors[shown], depths[shown], np.take_along_axis(vectors, order, axis=0))

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """The most that a vector can score which no list shows above this depth."""
        low, high = self.ordered[depth], self.ordered[len(self.ids) - 1 - depth]
        return np.maximum(queries * low, queries * high).sum(axis=1)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, id and score of its k best vectors, without the vector of its own id."""
        asked = np.arange(len(queries))
        found = [np.zeros(0, np.int64)] * 3
        depth, seen = max(len(self.ids) // FIRST_ROUND, k), 0
        while len(asked) and seen < len(self.ids):
            upto = int(np.searchsorted(self.depths, depth))
            ids = self.ids[seen:upto]
            scores = product(queries[asked], self.vectors[seen:upto].T)
            row, column = best(scores, ids, ids != own[asked][:, None], k)
            query, ident, score = (np.concatenate(x) for x in zip(found, (asked[row], ids[column], scores[row, column]), strict=True))
            order = np.lexsort((ident, -score, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
            found = query[order], ident[order], score[order]
            seen = upto
            if 2 * depth < len(self.ids):
                ends = np.searchsorted(found[0], asked, side="right")
                full = ends - np.searchsorted(found[0], asked) == k
                lowest = np.where(full, found[2][np.maximum(ends - 1, 0)] if len(found[0]) else 0, np.iinfo(np.int64).min)
                asked = asked[self.bounds(queries[asked], depth) >= lowest]
            depth *= 2
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k rows of vectors with the highest inner product with each query, all if there are fewer.

    Both have vec_id and embedding; other columns are left aside. Components are scaled and rounded down
    first, so scores are whole numbers. A query's own row, that with its vec_id, is no candidate. Vectors
    that are null or hold a null or non-finite component take no part; shorter ones are filled up with
    zeros. Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """

    def prepare(rows: pa.Table) -> Lists:
        return Lists.of(rows["vec_id"].to_numpy(), scaled(rows["embedding"].combine_chunks()))

    def work(lists: Lists, batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch["vec_id"].to_numpy()
        wanted, vectors = same_width(scaled(batch["embedding"]), lists.vectors)
        if vectors is not lists.vectors:
            lists = Lists.of(lists.ids, vectors)
        row, ids, scores = lists.search(own, wanted, k)
        return pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    known = F.col("vec_id").isNotNull()
    found = hold_against(usable(queries).where(known), usable(vectors).where(known), prepare, work, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
