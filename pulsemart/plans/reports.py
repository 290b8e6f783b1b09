"""Stateless reports over the raw landing zone: marts, profiles, dimensions, baselines,
data checks and enriched marts. Each `run_*` reads the tables under source_dir."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, DEFAULT_SYNCED_AT, Settings
from pulsemart.functions import ts_in_dates
from pulsemart.operators import baselines, dimensions, marts, profiles, quality, segments
from pulsemart.sources import RawTables


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# Marts over the whole history.


def run_daily_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily cash-flow and balance measures per business, over the whole history."""
    return marts.daily_turnover(_raw(spark, source_dir).transactions)


def run_monthly_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover, average balance and distinct counterparties per business."""
    return marts.monthly_turnover(_raw(spark, source_dir).transactions)


def run_daily_service_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions, events, purchases and cancels per client and service."""
    return marts.daily_service_usage(_raw(spark, source_dir).service_events)


def run_monthly_service_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active days, sessions and spend per client and service."""
    return marts.monthly_service_usage(_raw(spark, source_dir).service_events)


def run_daily_ux_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily friction-signal counts per client and funnel, by signal type."""
    return marts.daily_ux_events(_raw(spark, source_dir).ux_events)


def run_daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily funnel sessions, completions and mean duration per client and funnel."""
    return marts.daily_sessions(_raw(spark, source_dir).sessions)


def run_daily_ux_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily UX-related support tickets per client."""
    return marts.daily_ux_tickets(_raw(spark, source_dir).tickets)


def friction_mart(raw: RawTables) -> DataFrame:
    return marts.daily_friction_stats(raw.ux_events, raw.sessions, raw.tickets)


def run_daily_friction_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily friction mart per client and funnel with success rate and tickets."""
    return friction_mart(_raw(spark, source_dir))


def run_client_day_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and day: sessions over all services and services used."""
    return baselines.client_day_usage(run_daily_service_usage(spark, source_dir))


def run_client_day_friction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and day: friction total and unweighted funnel means."""
    return baselines.client_day_friction(run_daily_friction_stats(spark, source_dir))


def run_approx_daily_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct counterparties per business from a HyperLogLog++ sketch."""
    return marts.approx_daily_counterparties(_raw(spark, source_dir).transactions)


def run_segment_turnover_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover by the segment and region each business had at the time."""
    raw = _raw(spark, source_dir)
    return segments.segment_turnover(raw.transactions, raw.business_clients)


# Profiles.


def run_business_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time turnover profile per business."""
    return profiles.business_profile(_raw(spark, source_dir).transactions)


def run_service_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time event counts per client and service."""
    return profiles.service_profile(_raw(spark, source_dir).service_events)


def run_friction_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time friction-signal counts per client."""
    return profiles.friction_profile(_raw(spark, source_dir).ux_events)


def run_session_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time funnel sessions, completions and mean duration per client."""
    return profiles.session_profile(_raw(spark, source_dir).sessions)


def run_friction_session_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friction profile per client with its session profile attached."""
    raw = _raw(spark, source_dir)
    return profiles.friction_session_profile(raw.ux_events, raw.sessions)


# Dimensions.


def run_dim_businesses(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Business dimension at the sync time: newest version, defaults filled."""
    return dimensions.dim_businesses(_raw(spark, source_dir).business_clients, synced_at)


def run_dim_clients(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Retail client dimension at the sync time: newest version, defaults filled."""
    return dimensions.dim_clients(_raw(spark, source_dir).retail_clients, synced_at)


def run_dim_services(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Ecosystem service dimension at the sync time."""
    return dimensions.dim_services(_raw(spark, source_dir).services, synced_at)


def run_dim_funnels(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Funnel dimension at the sync time."""
    return dimensions.dim_funnels(_raw(spark, source_dir).funnels, synced_at)


def run_latest_client_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest stored version of every retail client, unchanged."""
    return dimensions.latest_client_version(_raw(spark, source_dir).retail_clients)


# Detector baselines for one scored day: the marts are built only over the window.


def history_range(as_of: date, days: int) -> tuple[date, date]:
    return baselines.history_dates(as_of, days)


def turnover_window(raw: RawTables, first: date, last: date) -> DataFrame:
    return marts.daily_turnover(raw.transactions.where(ts_in_dates("operation_time", first, last)))


def usage_window(raw: RawTables, first: date, last: date) -> DataFrame:
    return marts.daily_service_usage(
        raw.service_events.where(ts_in_dates("event_time", first, last))
    )


def friction_window(raw: RawTables, first: date, last: date) -> DataFrame:
    return marts.daily_friction_stats(
        raw.ux_events.where(ts_in_dates("event_time", first, last)),
        raw.sessions.where(ts_in_dates("start_time", first, last)),
        raw.tickets.where(ts_in_dates("created_at", first, last)),
    )


def run_turnover_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Thirty-day inflow and transaction-count baseline per business."""
    lo, hi = history_range(as_of, settings.baseline_days)
    return baselines.turnover_baseline(turnover_window(_raw(spark, source_dir), lo, hi), as_of, settings)


def run_usage_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Thirty-day sessions and distinct-services baseline per client."""
    lo, hi = history_range(as_of, settings.baseline_days)
    return baselines.usage_baseline(usage_window(_raw(spark, source_dir), lo, hi), as_of, settings)


def run_friction_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Thirty-day friction, success-rate and duration baseline per client."""
    lo, hi = history_range(as_of, settings.baseline_days)
    return baselines.friction_baseline(friction_window(_raw(spark, source_dir), lo, hi), as_of, settings)


# Data checks.


def run_dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction id: the first arrival."""
    return quality.first_arrival(_raw(spark, source_dir).transactions, "transaction_id")


def run_dedupe_service_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per service event id: the first arrival."""
    return quality.first_arrival(_raw(spark, source_dir).service_events, "event_id")


def run_late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that arrived too late for the three-day daily refresh."""
    return quality.late_transactions(_raw(spark, source_dir).transactions)


# Enriched marts for reporting.


def run_turnover_enriched(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Daily turnover with business name, segment and region."""
    raw = _raw(spark, source_dir)
    daily = marts.daily_turnover(raw.transactions).select(
        "date", "business_id", "inflow_sum", "outflow_sum", "tx_count"
    )
    dim = dimensions.dim_businesses(raw.business_clients, synced_at)
    return dimensions.enrich(daily, dim, "business_id", ["company_name", "segment", "region"])


def run_service_usage_enriched(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT):
    """Daily service usage with service name and type."""
    raw = _raw(spark, source_dir)
    daily = marts.daily_service_usage(raw.service_events).select(
        "date", "client_id", "service_id", "session_count", "tx_sum"
    )
    dim = dimensions.dim_services(raw.services, synced_at)
    return dimensions.enrich(daily, dim, "service_id", ["service_name", "service_type"])


def run_friction_enriched(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT):
    """Daily friction rows with funnel name, benchmark and owning service."""
    raw = _raw(spark, source_dir)
    daily = friction_mart(raw).select(
        "date", "client_id", "funnel_id", "friction_event_count", "funnel_success_rate",
        "avg_task_duration_sec",
    )
    funnels = dimensions.dim_funnels(raw.funnels, synced_at).select(
        "funnel_id", "funnel_name", "benchmark_duration_sec",
        F.col("service_id").alias("owner_service_id"),
    )
    services = dimensions.dim_services(raw.services, synced_at).select(
        F.col("service_id").alias("owner_service_id"), "service_name"
    )
    owned = funnels.join(services, "owner_service_id", "left").drop("owner_service_id")
    return dimensions.enrich(
        daily, owned, "funnel_id", ["funnel_name", "benchmark_duration_sec", "service_name"]
    )


def run_feed_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrival report per raw feed: redeliveries, late and early rows."""
    raw = _raw(spark, source_dir)
    return quality.feed_health({name: raw.table(name) for name in quality.TIMED_FEEDS})
