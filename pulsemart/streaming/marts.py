"""Streamed marts: land each micro-batch, recompute the keys it touched, upsert.

One streaming query per mart. The friction mart reads UX events, sessions and tickets
as one stream (a union of the three feeds in a common envelope), so a ticket that
arrives after the UX rows of its day recomputes that client-day's funnel rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.functions import utc_date
from pulsemart.operators import detect, marts
from pulsemart.schemas import BUSINESS_TRANSACTIONS, SERVICE_EVENTS
from pulsemart.sources import MartStore
from pulsemart.streaming.feeds import land_batch, read_feed, read_landed


@dataclass(frozen=True)
class StreamedMart:
    """How one mart is kept current from its landed rows.

    mart: the stored mart; landed: the table the micro-batches land in; schema: the
    landed rows' columns; event_time: the column whose UTC date partitions the landed rows;
    scope: with that date, the key whose rows are recomputed together when a batch
    touches it (a business, a client-service pair, or a client for the friction mart).
    """

    mart: str
    landed: str
    schema: T.StructType
    event_time: str
    scope: tuple[str, ...]


TURNOVER_STREAM = StreamedMart(
    "daily_turnover", "landed_transactions", BUSINESS_TRANSACTIONS, "operation_time",
    ("business_id",),
)
USAGE_STREAM = StreamedMart(
    "daily_service_usage", "landed_service_events", SERVICE_EVENTS, "event_time",
    ("client_id", "service_id"),
)

# The three friction feeds in one envelope: kind says which feed a row came from.
FRICTION_ENVELOPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("funnel_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("is_completed", T.IntegerType()),
        T.StructField("duration_sec", T.LongType()),
        T.StructField("is_ux_related", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
FRICTION_STREAM = StreamedMart(
    "daily_friction_stats", "landed_friction", FRICTION_ENVELOPE, "ts", ("client_id",)
)


def _build(spec: StreamedMart, rows: DataFrame) -> DataFrame:
    if spec is TURNOVER_STREAM:
        return marts.daily_turnover(rows)
    if spec is USAGE_STREAM:
        return marts.daily_service_usage(rows)
    ux = rows.where(F.col("kind") == "ux").select(
        F.col("ts").alias("event_time"), "client_id", "funnel_id", "event_type"
    )
    sessions = rows.where(F.col("kind") == "session").select(
        F.col("ts").alias("start_time"), "client_id", "funnel_id", "is_completed", "duration_sec"
    )
    tickets = rows.where(F.col("kind") == "ticket").select(
        F.col("ts").alias("created_at"), "client_id", "is_ux_related"
    )
    return marts.daily_friction_stats(ux, sessions, tickets)


def friction_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None):
    """UX events, sessions and tickets as one stream of envelope rows."""
    null = {f.name: F.lit(None).cast(f.dataType) for f in FRICTION_ENVELOPE.fields}

    def envelope(df: DataFrame, kind: str, **cols) -> DataFrame:
        chosen = {**null, "kind": F.lit(kind), **cols}
        return df.select(*[chosen[f.name].alias(f.name) for f in FRICTION_ENVELOPE.fields])

    ux = envelope(
        read_feed(spark, root, "ux_events", max_files_per_trigger), "ux",
        ts=F.col("event_time"), client_id=F.col("client_id"), funnel_id=F.col("funnel_id"),
        event_type=F.col("event_type"), loaded_at=F.col("loaded_at"),
    )
    sessions = envelope(
        read_feed(spark, root, "funnel_sessions", max_files_per_trigger), "session",
        ts=F.col("start_time"), client_id=F.col("client_id"), funnel_id=F.col("funnel_id"),
        is_completed=F.col("is_completed"), duration_sec=F.col("duration_sec"),
        loaded_at=F.col("loaded_at"),
    )
    tickets = envelope(
        read_feed(spark, root, "support_tickets", max_files_per_trigger), "ticket",
        ts=F.col("created_at"), client_id=F.col("client_id"),
        is_ux_related=F.col("is_ux_related"), loaded_at=F.col("created_at"),
    )
    return ux.unionByName(sessions).unionByName(tickets)


@dataclass
class AlertOptions:
    """Score days as the stream completes them: a day D is complete once rows arrive on a later date."""

    settings: Settings = DEFAULT_SETTINGS
    detected_after: timedelta = timedelta(minutes=5)


_DETECTORS = {
    "daily_turnover": (detect.TURNOVER, detect.turnover_days),
    "daily_service_usage": (detect.SERVICE_USAGE, detect.usage_days),
    "daily_friction_stats": (detect.FRICTION, detect.friction_days),
}


def _newest_arrival(store: MartStore, stream: str) -> date | None:
    """The newest date on which rows of a stream have arrived so far."""
    row = store.read("stream_progress").where(F.col("stream") == stream).first()
    return row["arrived_date"] if row else None


def batch_handler(spec: StreamedMart, store: MartStore, alerts: AlertOptions | None = None):
    """The foreachBatch function: land, recompute touched keys, upsert, maybe score."""
    spark = store.spark
    landed_path = store.path(spec.landed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, landed_path, batch_id, spec.event_time)
        landed = read_landed(spark, landed_path, spec.schema)
        this_batch = landed.where(F.col("batch_id") == batch_id)
        touched = this_batch.select("op_date", *spec.scope).distinct()
        rows = landed.join(touched, ["op_date", *spec.scope], "left_semi").select(*spec.schema.names)
        store.upsert(spec.mart, _build(spec, rows))
        if alerts is None:
            return
        touched_first, arrived = this_batch.agg(F.min("op_date"), F.max(utc_date("loaded_at"))).first()
        if arrived is None:
            return
        before = _newest_arrival(store, spec.mart)
        newest = max(arrived, before or arrived)
        _score_completed(store, spec, min(touched_first, before or touched_first), newest, alerts)
        store.upsert(
            "stream_progress",
            spark.createDataFrame([(spec.mart, newest)], "stream string, arrived_date date"),
        )

    return handle


def _score_completed(store, spec, first: date, arrived: date, options: AlertOptions) -> None:
    """Alerts for the complete days that a batch may have changed: first <= D < arrived.

    first is the oldest date among the batch's rows, or the newest arrival date before it
    if that is older. Completeness goes by arrival, so a row stamped in the future holds
    up nothing. Late rows change their own day and the baselines of later ones, so all of
    these are scored again; alerts append with first write wins.
    """
    last = arrived - timedelta(days=1)
    if first > last:
        return
    n = options.settings.baseline_days
    detector, days_of = _DETECTORS[spec.mart]
    mart = store.read_period(spec.mart, first - timedelta(days=n), last)
    stats = detect.range_stats(days_of(mart), detector, first, last, options.settings)
    offset = int((timedelta(days=1) + options.detected_after).total_seconds())
    stats = stats.withColumn("metric_date", F.col("date")).withColumn(
        "detected_at", F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + offset)
    )
    store.append_new("anomaly_alerts", detect.alerts_from_stats(stats, detector, options.settings))


def start_mart_stream(
    spark: SparkSession,
    source_root: str,
    spec: StreamedMart,
    store: MartStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    alerts: AlertOptions | None = None,
):
    """Start the stream that keeps one mart (and optionally its alerts) current."""
    if spec is FRICTION_STREAM:
        stream = friction_feed(spark, source_root, max_files_per_trigger)
    else:
        table = "business_transactions" if spec is TURNOVER_STREAM else "service_events"
        stream = read_feed(spark, source_root, table, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_handler(spec, store, alerts)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
