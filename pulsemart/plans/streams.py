"""Runnable streaming jobs: each consumes what has arrived under source_dir and stops.

With available-now triggers, a run processes every file present at its start in
micro-batches and returns; starting it again resumes from the checkpoint. In a
long-running deployment, pass processing_time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemart.plans import jobs
from pulsemart.schemas import BUSINESS_TRANSACTIONS
from pulsemart.streaming import landing, unique
from pulsemart.streaming import marts as streamed


def run_stream_land_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the transaction feed as a stream, exactly once, partitioned by load date."""
    store = jobs.new_store(spark, "landing")
    target = store.path("landed_business_transactions")
    q = landing.land_feed(
        spark, source_dir, "business_transactions", target, store.path("_checkpoints/landing")
    )
    q.awaitTermination()
    return landing.read_landed_feed(spark, target, "business_transactions")


def _run_mart(spark, source_dir, spec, alerts=None):
    store = jobs.new_store(spark, spec.mart)
    q = streamed.start_mart_stream(
        spark, source_dir, spec, store, store.path(f"_checkpoints/{spec.mart}"), alerts=alerts
    )
    q.awaitTermination()
    return store


def run_stream_turnover_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the daily turnover mart current from the transaction stream."""
    return _run_mart(spark, source_dir, streamed.TURNOVER_STREAM).read("daily_turnover")


def run_stream_service_usage_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the daily service-usage mart current from the service event stream."""
    return _run_mart(spark, source_dir, streamed.USAGE_STREAM).read("daily_service_usage")


def run_stream_friction_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the daily friction mart current from the UX, session and ticket streams."""
    return _run_mart(spark, source_dir, streamed.FRICTION_STREAM).read("daily_friction_stats")


def run_stream_detect_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three marts streamed into one store; days are scored once complete, and again when late rows change them."""
    store = jobs.new_store(spark, "stream-alerts")
    options = streamed.AlertOptions()
    for spec in (streamed.TURNOVER_STREAM, streamed.USAGE_STREAM, streamed.FRICTION_STREAM):
        q = streamed.start_mart_stream(
            spark, source_dir, spec, store, store.path(f"_checkpoints/{spec.mart}"), alerts=options
        )
        q.awaitTermination()
    return store.read("anomaly_alerts")


def run_stream_unique_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores each streamed transaction once, by its first arrival."""
    store = jobs.new_store(spark, "unique")
    unique.start_unique_stream(spark, source_dir, store, store.path("_checkpoints/unique")).awaitTermination()
    unique.settle(store)
    return store.read(unique.UNIQUE).select(*BUSINESS_TRANSACTIONS.names)
