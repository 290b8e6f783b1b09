"""Streaming reads of the raw feeds and the landing of micro-batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemart.functions import utc_date
from pulsemart.schemas import RAW_TABLES
from pulsemart.sources.raw import check_columns, raw_path


def stream_source(root: str, table: str) -> str:
    """Streaming path of `<table>.parquet` under root, whether a file or a folder of files.

    A file stream needs a folder or a glob; the one-character class makes the name a glob
    that matches exactly that table.
    """
    return f"{root.rstrip('/')}/{table}.parque[t]"


def read_feed(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw feed as a stream of files in arrival order, with its declared schema.

    A feed that lacks a declared column fails here, and a column of another type fails the
    stream. By default a batch takes all files that have arrived.
    """
    check_columns(spark, raw_path(root, table), RAW_TABLES[table])
    reader = spark.readStream.schema(RAW_TABLES[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(root, table))


LANDED_KEYS = ("op_date", "batch_id")


def land_batch(batch: DataFrame, path: str, batch_id: int, event_time: str | Column) -> None:
    """Write one micro-batch under (op_date, batch_id) partitions.

    Dynamic partition overwrite replaces only this batch's partitions, so running the
    same batch again after a failure rewrites the same rows instead of adding copies.
    """
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    (
        batch.withColumn("op_date", utc_date(ts))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LANDED_KEYS)
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(
        schema.fields
        + [T.StructField("op_date", T.DateType()), T.StructField("batch_id", T.LongType())]
    )
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
