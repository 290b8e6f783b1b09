"""Steps that are written to the shared folder and read again, so that lost executors cost one step."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.session import run_dir

#: Identifies a row of documents where ids repeat: rows equal in both get equal results.
KEY = ["row_id", "row_code"]
#: Parts in which the marks of a sketch reach the driver, half a megabyte each at 2 ** 27 cells a half.
MARK_PARTS = 64


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a step as Parquet below spark.checkpoint.dir and read it back without its lineage."""
    path = os.path.join(run_dir(frame.sparkSession, label), "rows")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """The text of each document, its key and the named columns."""
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias(KEY[0]), code.alias(KEY[1]), "text", *columns)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def gathered_marks(summed: DataFrame, shards: int, shard_bytes: int) -> np.ndarray:
    """The marks of a sketch as one array of bytes, from rows of shard and marks. Missing shards have none.

    Small inputs are summed in one task, and a task's result takes several times its size on the driver.
    So the shards are dealt out once more, and the driver holds one small part at a time.
    """
    marks = np.zeros((shards, shard_bytes), np.uint8)
    for row in summed.repartition(MARK_PARTS, "shard").toLocalIterator():
        marks[row.shard] = np.frombuffer(row.marks, np.uint8)
    return marks.ravel()
