"""Checks on the raw feeds: quarantine reasons, redelivery dedupe and late arrivals.

The feeds are at-least-once: a redelivered row has the same id and a later loaded_at.
Checks that compare a row with the other rows of its id use a window partitioned by
the id, which spreads evenly because ids are (nearly) unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.config import CANCEL, INFLOW, OUTFLOW, PURCHASE, SESSION_START, SUCCESS
from pulsemart.functions import utc_date
from pulsemart.operators.dimensions import latest_by_version

# Unicode white space at either end of a value (Java regex with Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized(c: Column) -> Column:
    """A category value with edge white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def _variant_of(c: str, canon: list[str]) -> Column:
    col = F.col(c)
    exact = col.isin(*canon)
    return (~exact) & normalized(col).isin(*canon)


def with_earlier_copy(df: DataFrame, id_col: str) -> DataFrame:
    """Flag rows for which another row of the same id arrived earlier.

    The first arrival per id is a grouped min (combined map-side), joined back on the
    id; adaptive execution splits the join if one id holds a large share of the rows.
    """
    first = df.groupBy(id_col).agg(F.min("loaded_at").alias("_first_loaded"))
    return df.join(first, id_col).withColumn(
        "_redelivered", F.col("loaded_at") > F.col("_first_loaded")
    )


def _explode_reasons(df: DataFrame, checks: list[tuple[str, Column]], keep: list[str]):
    flags = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return (
        df.select(*keep, F.explode(flags).alias("reason"))
        .dropDuplicates([*keep[:2], "reason"])
        .select(*keep, "reason")
    )


def validate_transactions(tx: DataFrame) -> DataFrame:
    """One row per (transaction row, failed check); identical rows report once."""
    checks = [
        ("status_null", F.col("status").isNull()),
        ("status_variant", _variant_of("status", [SUCCESS])),
        ("direction_variant", _variant_of("direction", [INFLOW, OUTFLOW])),
        ("balance_null", F.col("balance_after").isNull()),
        ("loaded_before_operation", F.col("loaded_at") < F.col("operation_time")),
        ("redelivered", F.col("_redelivered")),
    ]
    return _explode_reasons(
        with_earlier_copy(tx, "transaction_id"), checks, ["transaction_id", "loaded_at", "business_id", "operation_time"]
    )


def validate_service_events(events: DataFrame, services: DataFrame) -> DataFrame:
    """One row per (service event row, failed check); identical rows report once.

    The catalogue lookup is a left join on service_id; the catalogue is a fixed-size
    table, so adaptive execution broadcasts it.
    """
    known = services.select("service_id").distinct().withColumn("_known", F.lit(True))
    df = events.join(known, "service_id", "left")
    checks = [
        ("event_type_null", F.col("event_type").isNull()),
        ("event_type_variant", _variant_of("event_type", [SESSION_START, PURCHASE, CANCEL])),
        (
            "purchase_without_amount",
            (F.col("event_type") == F.lit(PURCHASE)) & F.col("amount").isNull(),
        ),
        ("unknown_service", F.col("_known").isNull()),
        ("loaded_before_event", F.col("loaded_at") < F.col("event_time")),
        ("redelivered", F.col("_redelivered")),
    ]
    return _explode_reasons(with_earlier_copy(df, "event_id"), checks, ["event_id", "loaded_at", "client_id", "event_time"])


def first_arrival(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id: the earliest loaded_at, all columns unchanged."""
    return latest_by_version(df, [id_col], "loaded_at", newest=False).select(*df.columns)


def late_transactions(tx: DataFrame, window_days: int = 3) -> DataFrame:
    """Rows loaded at or after their operation date + window_days (00:00 UTC).

    A daily refresh recomputes dates T-2 through T, so such a row never reaches the
    daily mart. delay_sec is whole seconds from operation_time to loaded_at, rounded down.
    """
    op_date = utc_date("operation_time")
    cutoff_sec = (F.unix_date(op_date).cast("bigint") + window_days) * 86400
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("operation_time")
    return (
        tx.where(F.unix_micros("loaded_at") >= cutoff_sec * 1_000_000)
        .select(
            "transaction_id",
            "loaded_at",
            "business_id",
            op_date.alias("operation_date"),
            F.floor(delay_micros / 1_000_000).cast("bigint").alias("delay_sec"),
        )
        .dropDuplicates(["transaction_id", "loaded_at"])
    )


def arrived_before(df: DataFrame, cutoff_micros: Column) -> DataFrame:
    return df.where(F.unix_micros("loaded_at") < cutoff_micros)


# The feeds that carry an arrival time: (id column, event-time column).
TIMED_FEEDS = {
    "business_transactions": ("transaction_id", "operation_time"),
    "service_events": ("event_id", "event_time"),
    "ux_events": ("event_id", "event_time"),
    "funnel_sessions": ("session_id", "start_time"),
}


def feed_health(feeds: dict[str, DataFrame], window_days: int = 3) -> DataFrame:
    """Arrival report per (feed, UTC load date).

    rows: rows that arrived that day; redelivered: rows whose id had arrived earlier;
    late_for_daily: rows loaded at or after their event date + window_days, which the
    daily refreshes never pick up; loaded_before_event: rows stamped before their event;
    max_delay_sec: the longest whole-second delay from event to arrival.
    All feeds are stacked into one frame, so the report is one grouped aggregate.
    """
    stacked = None
    for name, df in feeds.items():
        id_col, ts = TIMED_FEEDS[name]
        part = df.select(
            F.lit(name).alias("feed"),
            F.col(id_col).cast("string").alias("row_id"),
            F.col(ts).alias("event_time"),
            "loaded_at",
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    first = stacked.groupBy("feed", "row_id").agg(F.min("loaded_at").alias("_first"))
    rows = stacked.join(first, ["feed", "row_id"])
    cutoff = (F.unix_date(utc_date("event_time")).cast("bigint") + window_days) * 86_400_000_000
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("event_time")) / 1_000_000)
    return rows.groupBy("feed", utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") > F.col("_first")).cast("bigint").alias("redelivered"),
        F.count_if(F.unix_micros("loaded_at") >= cutoff).cast("bigint").alias("late_for_daily"),
        F.count_if(F.col("loaded_at") < F.col("event_time")).cast("bigint").alias(
            "loaded_before_event"
        ),
        F.max(delay).cast("bigint").alias("max_delay_sec"),
    )
