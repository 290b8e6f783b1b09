"""One stored row per transaction from a stream that delivers some more than once.

The stream remembers only the ids that arrived in the last days. What it cannot judge from these, a row
that arrived earlier still, waits in a table of repairs; a copy that returns after that time is stored a
second time. settle() looks at all ids, merges the repairs and drops such copies, so after it each
transaction is stored once, by its first arrival, in whatever order the rows were read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions import utc_date
from pulsemart.operators.quality import first_arrival
from pulsemart.sources import MartStore
from pulsemart.streaming.feeds import read_feed

UNIQUE, REPAIRS = "unique_transactions", "transaction_repairs"
ID = "transaction_id"
MEMORY_DAYS = 7


def _stored_dates(store: MartStore, table: str) -> list[date]:
    """The arrival dates of a table's rows, oldest first, from the names of its folders."""
    version = store.version(table)
    return sorted(date.fromisoformat(x.rpartition("=")[2]) for x in version.folders) if version else []


def batch_handler(store: MartStore, memory_days: int = MEMORY_DAYS):
    """The foreachBatch function: store what is new. A batch that is run again stores nothing more."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = first_arrival(batch, ID).withColumn("load_date", utc_date("loaded_at")).checkpoint(eager=True)
        if dates := _stored_dates(store, UNIQUE):
            oldest = dates[-1] - timedelta(days=memory_days)
            store.append_new(REPAIRS, rows.where(F.col("load_date") < F.lit(oldest)))
            known = store.read_period(UNIQUE, oldest).groupBy(ID).agg(F.min("loaded_at").alias("known_at"))
            rows = rows.where(F.col("load_date") >= F.lit(oldest)).join(known, ID, "left").where("known_at IS NULL OR loaded_at < known_at")
        store.append_new(UNIQUE, rows)

    return handle


def settle(store: MartStore) -> None:
    """Merge the repairs and keep only the first arrival of every transaction.

    Ids are counted from two columns. Rewritten are the dates from the first to the last that loses or
    gains a row. Stopped at any point, it can be run again.
    """
    stored, repairs = store.read(UNIQUE), store.read(REPAIRS)
    rows = stored.withColumn("merged", F.lit(False)).unionByName(repairs.withColumn("merged", F.lit(True)))
    open_ids = (
        rows.groupBy(ID)
        .agg(F.min("loaded_at").alias("first_at"), F.count(F.lit(1)).alias("copies"), F.max("merged").alias("repaired"))
        .where("copies > 1 OR repaired").select(ID, "first_at").checkpoint(eager=True)
    )
    moves = rows.join(open_ids, ID).where(F.col("merged") == (F.col("loaded_at") == F.col("first_at")))
    first, last = moves.agg(F.min("load_date"), F.max("load_date")).first()
    if first is not None:
        span = rows.where(F.col("load_date").between(F.lit(first), F.lit(last))).drop("merged")
        kept = span.join(open_ids, ID, "left").where("first_at IS NULL OR loaded_at = first_at").select(*stored.columns)
        store.replace(UNIQUE, first_arrival(kept, ID), first, last)
    if waiting := _stored_dates(store, REPAIRS):
        store.replace(REPAIRS, repairs.limit(0), waiting[0], waiting[-1])


def start_unique_stream(
    spark: SparkSession, source_root: str, store: MartStore, checkpoint: str, max_files_per_trigger: int | None = None,
    processing_time: str | None = None, memory_days: int = MEMORY_DAYS,
):
    """Start the stream; by default it takes what has arrived and stops. Run settle() between its runs."""
    stream = read_feed(spark, source_root, "business_transactions", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_handler(store, memory_days)).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()
