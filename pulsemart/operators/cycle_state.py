"""What every five-minute cycle of a day saw, built from arrival times without replaying.

A cycle at tick t scores day D = date(t) - 1. Its inputs are the settled history
(dates up to D-2, fixed for the whole day) and the entity-day values of D-1 and D as
the rows that had arrived before t make them. Those two values change only when a row
of D-1 or D arrives, so the job turns every arriving row into increments of decomposable
state, attributes each to the first tick that sees it, sums the increments per tick and
takes running sums over the ticks. A partition of that running window is one entity and
scored day, so it holds at most one row per tick of the day, however hot the entity.

State per detector:
* turnover: inflow sum and count of successful rows;
* service usage: session starts, and a first-seen flag per service (distinct services);
* friction: UX rows, a first-seen flag per funnel, and the change in each funnel's
  rounded success rate and mean duration as its sessions arrive (the client-day means
  are the sums of the current funnel values over the number of funnels).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import INFLOW, SESSION_START
from pulsemart.functions import python_round, safe_ratio, utc_date
from pulsemart.operators.marts import funnel_or_none, successful

_DAY_MICROS = 86_400_000_000


def _increments_turnover(tx: DataFrame) -> DataFrame:
    ok = successful(tx)
    return ok.select(
        F.col("business_id").alias("entity"),
        utc_date("operation_time").alias("date"),
        "loaded_at",
        F.when(F.col("direction") == F.lit(INFLOW), F.col("amount")).otherwise(F.lit(0)).cast(
            "decimal(18,2)"
        ).alias("inc_inflow"),
        F.lit(1).cast("bigint").alias("inc_rows"),
    )


def _increments_usage(events: DataFrame) -> DataFrame:
    day = utc_date("event_time")
    first = Window.partitionBy("client_id", day, "service_id").orderBy("loaded_at", "event_id")
    return events.select(
        F.col("client_id").alias("entity"),
        day.alias("date"),
        "loaded_at",
        (F.col("event_type") == F.lit(SESSION_START)).cast("bigint").alias("inc_sessions"),
        (F.row_number().over(first) == 1).cast("bigint").alias("inc_services"),
        F.lit(1).cast("bigint").alias("inc_rows"),
    )


def _increments_friction(ux: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per arriving UX row or session: the change it makes to its funnel's state."""
    ux_rows = ux.select(
        "client_id",
        utc_date("event_time").alias("date"),
        funnel_or_none().alias("funnel_id"),
        "loaded_at",
        F.lit(1).alias("is_ux"),
        F.lit(0).alias("is_session"),
        F.lit(0).alias("completed"),
        F.lit(None).cast("bigint").alias("duration_sec"),
        F.col("event_id").cast("string").alias("row_id"),
    )
    session_rows = sessions.select(
        "client_id",
        utc_date("start_time").alias("date"),
        funnel_or_none().alias("funnel_id"),
        "loaded_at",
        F.lit(0).alias("is_ux"),
        F.lit(1).alias("is_session"),
        (F.col("is_completed") == 1).cast("int").alias("completed"),
        "duration_sec",
        F.col("session_id").alias("row_id"),
    )
    rows = ux_rows.unionByName(session_rows)
    funnel = Window.partitionBy("client_id", "date", "funnel_id").orderBy(
        "loaded_at", "is_session", "row_id"
    )
    running = funnel.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_sessions = F.sum("is_session").over(running)
    n_completed = F.sum("completed").over(running)
    dur_sum = F.sum("duration_sec").over(running)
    dur_n = F.count("duration_sec").over(running)
    state = rows.select(
        "client_id", "date", "funnel_id", "loaded_at", "is_ux", "is_session", "row_id",
        python_round(safe_ratio(n_completed, n_sessions), 4).alias("rate"),
        F.coalesce(python_round(F.try_divide(dur_sum.cast("double"), dur_n.cast("double")), 2),
                   F.lit(0.0)).alias("duration"),
        (F.row_number().over(funnel) == 1).cast("bigint").alias("inc_funnels"),
    )
    return state.select(
        F.col("client_id").alias("entity"),
        "date",
        "loaded_at",
        F.col("is_ux").cast("bigint").alias("inc_friction"),
        "inc_funnels",
        (F.col("rate") - F.lag("rate", 1, 0.0).over(funnel)).alias("inc_rate"),
        (F.col("duration") - F.lag("duration", 1, 0.0).over(funnel)).alias("inc_duration"),
    )


# For each detector: the increment columns, and the entity-day values they give.
_VALUES = {
    "turnover_anomaly": {
        "inflow_sum": lambda c: c("inc_inflow"),
        "tx_count": lambda c: c("inc_rows"),
        "_exists": lambda c: c("inc_rows") > 0,
    },
    "service_usage_drop": {
        "total_sessions": lambda c: c("inc_sessions"),
        "unique_services": lambda c: c("inc_services"),
        "_exists": lambda c: c("inc_rows") > 0,
    },
    "ux_friction_spike": {
        "total_friction": lambda c: c("inc_friction"),
        "avg_success_rate": lambda c: F.try_divide(c("inc_rate"), c("inc_funnels").cast("double")),
        "avg_duration": lambda c: F.try_divide(c("inc_duration"), c("inc_funnels").cast("double")),
        "_exists": lambda c: c("inc_funnels") > 0,
    },
}


def increments(anomaly_type: str, tx=None, events=None, ux=None, sessions=None) -> DataFrame:
    if anomaly_type == "turnover_anomaly":
        return _increments_turnover(tx)
    if anomaly_type == "service_usage_drop":
        return _increments_usage(events)
    return _increments_friction(ux, sessions)


def tick_states(
    incs: DataFrame, anomaly_type: str, first_day, last_day, interval: timedelta
) -> DataFrame:
    """Entity-day values of D-1 (prev__x) and D (x) at every tick of day D+1 that changes them.

    Returns entity, metric_date (D), tick, the values and _exists / prev___exists flags.
    """
    step = int(interval.total_seconds() * 1_000_000)
    inc_cols = [c for c in incs.columns if c.startswith("inc_")]
    # Each row serves two scored days: its own date (as the scored value) and the next
    # date (as the newest history day).
    roles = incs.select(
        "*", F.explode(F.array(F.lit("cur"), F.lit("prev"))).alias("role")
    ).withColumn(
        "metric_date", F.when(F.col("role") == "cur", F.col("date")).otherwise(F.date_add("date", 1))
    ).where((F.col("metric_date") >= F.lit(first_day)) & (F.col("metric_date") <= F.lit(last_day)))
    day_start = (F.unix_date("metric_date").cast("bigint") + 1) * _DAY_MICROS
    arrived = F.unix_micros("loaded_at")
    # First tick of day D+1 that sees the row: ticks see rows loaded strictly before them.
    after = F.floor((arrived - day_start) / step).cast("bigint") * step + step + day_start
    tick = F.when(arrived < day_start, day_start).otherwise(after)
    ticked = roles.withColumn("tick", tick).where(F.col("tick") < day_start + _DAY_MICROS)
    per_tick = ticked.groupBy("entity", "metric_date", "tick").agg(
        *[
            F.sum(F.when(F.col("role") == role, F.col(c))).alias(f"{role}__{c}")
            for role in ("cur", "prev")
            for c in inc_cols
        ]
    )
    w = Window.partitionBy("entity", "metric_date").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_tick.select(
        "entity",
        "metric_date",
        "tick",
        *[
            F.coalesce(F.sum(f"{role}__{c}").over(w), F.lit(0)).alias(f"{role}__{c}")
            for role in ("cur", "prev")
            for c in inc_cols
        ],
    )
    out = [F.col("entity"), F.col("metric_date"), F.col("tick")]
    for name, value_of in _VALUES[anomaly_type].items():
        out.append(value_of(lambda c: F.col(f"cur__{c}")).alias(name))
        out.append(value_of(lambda c: F.col(f"prev__{c}")).alias(f"prev__{name}"))
    return running.select(*out)

