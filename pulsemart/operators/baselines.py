"""Per-entity histories: client-day rollups, detector baselines and stored baselines.

A baseline covers the dates T-31 through T-2 for scored day T-1 (the scored day is
left out). Days without a row are absent, not zero, and an entity needs a minimum
number of days with rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings, as_utc, day_start


def client_day_usage(daily_usage: DataFrame) -> DataFrame:
    """Per (date, client): sessions over all services and the number of services used.

    The usage mart holds one row per (date, client, service), so counting rows counts
    distinct services, including services with events but no session.
    """
    return daily_usage.groupBy("date", "client_id").agg(
        F.sum("session_count").cast("bigint").alias("total_sessions"),
        F.count(F.lit(1)).alias("unique_services"),
    )


def client_day_friction(friction: DataFrame) -> DataFrame:
    """Per (date, client): total friction and unweighted means over the funnel rows."""
    return friction.groupBy("date", "client_id").agg(
        F.sum("friction_event_count").cast("bigint").alias("total_friction"),
        F.avg("funnel_success_rate").alias("avg_success_rate"),
        F.avg("avg_task_duration_sec").alias("avg_duration"),
    )


def history_dates(as_of: date, days: int) -> tuple[date, date]:
    """First and last date of the history for scored day as_of - 1."""
    return as_of - timedelta(days=days + 1), as_of - timedelta(days=2)


def in_history(as_of: date, days: int, col: str = "date") -> Column:
    lo, hi = history_dates(as_of, days)
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def window_baseline(
    entity_days: DataFrame,
    entity: str,
    measures: dict[str, tuple[str, str]],
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mean and population std of each measure over the history, per entity.

    measures maps a measure column to its (mean, std) output names. Entities with fewer
    than settings.min_history_days rows in the window get no row.
    """
    aggs = []
    for value, (mean_name, std_name) in measures.items():
        x = F.col(value).cast("double")
        aggs += [F.avg(x).alias(mean_name), F.stddev_pop(x).alias(std_name)]
    return (
        entity_days.where(in_history(as_of, settings.baseline_days))
        .groupBy(entity)
        .agg(*aggs, F.count(F.lit(1)).alias("days_count"))
        .where(F.col("days_count") >= settings.min_history_days)
    )


def turnover_baseline(daily_turnover: DataFrame, as_of: date, settings=DEFAULT_SETTINGS):
    return window_baseline(
        daily_turnover,
        "business_id",
        {
            "inflow_sum": ("mean_inflow", "std_inflow"),
            "tx_count": ("mean_tx", "std_tx"),
        },
        as_of,
        settings,
    )


def usage_baseline(daily_usage: DataFrame, as_of: date, settings=DEFAULT_SETTINGS):
    return window_baseline(
        client_day_usage(daily_usage),
        "client_id",
        {
            "total_sessions": ("mean_sessions", "std_sessions"),
            "unique_services": ("mean_services", "std_services"),
        },
        as_of,
        settings,
    )


def friction_baseline(friction: DataFrame, as_of: date, settings=DEFAULT_SETTINGS):
    return window_baseline(
        client_day_friction(friction),
        "client_id",
        {
            "total_friction": ("mean_friction", "std_friction"),
            "avg_success_rate": ("mean_success_rate", "std_success_rate"),
            "avg_duration": ("mean_duration", "std_duration"),
        },
        as_of,
        settings,
    )


# Stored baselines: two periods, with quartiles.


def _periods(as_of: date, settings: Settings) -> list[tuple[str, int]]:
    return [
        (f"{settings.baseline_days}d", settings.baseline_days),
        (f"{settings.long_baseline_days}d", settings.long_baseline_days),
    ]


def stored_baseline(
    entity_days: DataFrame,
    entity: str,
    metrics: dict[str, str],
    as_of: date,
    calculated_at: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Mean, population std and quartiles per (entity, period, metric).

    metrics maps the stored metric name to the entity-day column holding it. Rows are
    unpivoted to (entity, date, metric, value), each row is tagged with every period
    that contains its date, and one grouped aggregate computes all statistics. Exact
    quartiles interpolate linearly at position q(n-1); with approx_accuracy set they
    come from Spark's bounded-error percentile sketch instead.
    """
    calculated_at = as_utc(calculated_at or day_start(as_of))
    periods = _periods(as_of, settings)
    longest = max(days for _, days in periods)
    lo, hi = history_dates(as_of, longest)
    long_rows = entity_days.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    stacked = long_rows.select(
        entity,
        "date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                    for name, c in metrics.items()
                ]
            )
        ).alias("m"),
    ).select(entity, "date", "m.metric", "m.value")
    tags = F.array_compact(
        F.array(
            *[
                F.when(F.col("date") >= F.lit(history_dates(as_of, days)[0]), F.lit(label))
                for label, days in periods
            ]
        )
    )
    tagged = stacked.select(entity, "metric", "value", F.explode(tags).alias("baseline_period"))
    if approx_accuracy is None:
        quartiles = F.percentile(F.col("value"), [0.25, 0.75])
    else:
        quartiles = F.percentile_approx(F.col("value"), [0.25, 0.75], approx_accuracy).cast(
            "array<double>"
        )
    return (
        tagged.groupBy(entity, "baseline_period", "metric")
        .agg(
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_deviation"),
            quartiles.alias("_q"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= settings.min_history_days)
        .select(
            entity,
            "baseline_period",
            "metric",
            "mean_value",
            "std_deviation",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p75"),
            F.lit(calculated_at).cast("timestamp").alias("calculated_at"),
        )
    )


def business_baseline(daily_turnover: DataFrame, as_of: date, calculated_at=None,
                      settings=DEFAULT_SETTINGS, approx_accuracy=None) -> DataFrame:
    return stored_baseline(
        daily_turnover,
        "business_id",
        {"inflow_sum": "inflow_sum", "outflow_sum": "outflow_sum", "tx_count": "tx_count"},
        as_of,
        calculated_at,
        settings,
        approx_accuracy,
    )


def client_service_days(daily_usage: DataFrame) -> DataFrame:
    """Per (date, client): sessions, distinct services and purchase sum over services."""
    return daily_usage.groupBy("date", "client_id").agg(
        F.sum("session_count").cast("bigint").alias("session_count"),
        F.sum("tx_sum").alias("tx_sum"),
        F.count(F.lit(1)).alias("unique_services_used"),
    )


def client_service_baseline(daily_usage: DataFrame, as_of: date, calculated_at=None,
                            settings=DEFAULT_SETTINGS) -> DataFrame:
    return stored_baseline(
        client_service_days(daily_usage),
        "client_id",
        {
            "session_count": "session_count",
            "tx_sum": "tx_sum",
            "unique_services_used": "unique_services_used",
        },
        as_of,
        calculated_at,
        settings,
    )


def client_friction_baseline(friction: DataFrame, as_of: date, calculated_at=None,
                             settings=DEFAULT_SETTINGS) -> DataFrame:
    return stored_baseline(
        client_day_friction(friction),
        "client_id",
        {
            "friction_event_count": "total_friction",
            "funnel_success_rate": "avg_success_rate",
            "avg_task_duration_sec": "avg_duration",
        },
        as_of,
        calculated_at,
        settings,
    )
