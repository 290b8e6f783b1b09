"""Land a raw feed into a table exactly once, partitioned by load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions import utc_date
from pulsemart.schemas import RAW_TABLES
from pulsemart.streaming.feeds import read_feed


def land_feed(
    spark: SparkSession,
    source_root: str,
    table: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the landing stream; returns the StreamingQuery.

    The Parquet file sink commits each micro-batch to its own metadata log together with
    the checkpointed offsets, so readers of the target see every input row exactly once,
    even across stops, restarts and retried batches. Rows are copied unchanged (NULLs,
    text and redelivered copies included) with load_date, the UTC date of loaded_at.
    """
    stream = read_feed(spark, source_root, table, max_files_per_trigger).withColumn(
        "load_date", utc_date("loaded_at")
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("load_date")
        .outputMode("append")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def read_landed_feed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The landed table, read through the sink's commit log."""
    schema = RAW_TABLES[table]
    return spark.read.parquet(target).select(*schema.names, F.col("load_date").cast("date"))
