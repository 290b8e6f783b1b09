"""Stateful jobs: each run writes its tables to a fresh store below the shared folder
and returns what the job reports (or the stored table it maintains)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.config import (
    DEFAULT_AS_OF,
    DEFAULT_DETECTED_AT,
    DEFAULT_SETTINGS,
    DEFAULT_SYNCED_AT,
    UTC,
    Settings,
)
from pulsemart.functions import ts_in_dates
from pulsemart.operators import baselines, marts, quality
from pulsemart.plans import jobs
from pulsemart.plans.reports import friction_window, turnover_window, usage_window
from pulsemart.schemas import SERVICE_TABLES
from pulsemart.sources import RawTables


def run_turnover_job(spark, source_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled turnover refresh: recompute recent days and months, upsert."""
    store = jobs.new_store(spark, "turnover")
    return jobs.refresh_turnover(RawTables(spark, source_dir).transactions, store, as_of)


def run_service_usage_job(spark, source_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled usage refresh: recompute recent days and months, upsert."""
    store = jobs.new_store(spark, "service-usage")
    return jobs.refresh_service_usage(RawTables(spark, source_dir).service_events, store, as_of)


def run_friction_job(spark, source_dir, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled friction refresh: recompute recent days, upsert."""
    store = jobs.new_store(spark, "friction")
    return jobs.refresh_friction(RawTables(spark, source_dir), store, as_of)


def sync_report(spark: SparkSession, report: jobs.SyncReport) -> DataFrame:
    return spark.createDataFrame(report.rows, "dim_table string, rows_synced bigint")


def run_dims_sync_job(spark, source_dir, synced_at: datetime = DEFAULT_SYNCED_AT) -> DataFrame:
    """Registry sync of the four dimensions with one sync time."""
    store = jobs.new_store(spark, "dims")
    report = jobs.sync_dimensions(RawTables(spark, source_dir), store, synced_at)
    return sync_report(spark, report)


def run_service_startup(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                        synced_at: datetime | None = None) -> DataFrame:
    """Startup: create tables, backfill empty daily marts, sync dimensions."""
    store = jobs.new_store(spark, "startup")
    return jobs.startup(RawTables(spark, source_dir), store, as_of, synced_at)


def run_mart_cycle(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                   detected_at: datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """Startup then one scheduled cycle; returns the alerts it appended."""
    raw = RawTables(spark, source_dir)
    store = jobs.new_store(spark, "cycle")
    jobs.startup(raw, store, as_of)
    return jobs.run_cycle(raw, store, as_of, detected_at).appended


SCHEDULED_CALLS = tuple(
    (day, datetime(day.year, day.month, day.day, hour, 5, tzinfo=UTC))
    for day in (date(2025, 3, 18), date(2025, 3, 19), date(2025, 3, 20))
    for hour in (0, 12)
)
_COUNTED = tuple(name for name in SERVICE_TABLES if not name.endswith("_baseline"))


def run_scheduled_cycles(spark, source_dir, calls=SCHEDULED_CALLS) -> DataFrame:
    """Separate scheduled cycles on one lasting store, with the size of its tables after each."""
    store = jobs.new_store(spark, "scheduled")
    sizes = []
    for as_of, detected_at in calls:
        report = jobs.scheduled_cycle(spark, source_dir, store.root, as_of, detected_at)
        if report.failures:
            raise RuntimeError(f"cycle of {detected_at} failed: {report.failures}")
        sizes += [(detected_at, name, store.count(name)) for name in _COUNTED]
    return spark.createDataFrame(sizes, "detected_at timestamp, table_name string, row_count bigint")


REPLAY_FIRST = date(2025, 1, 1)
REPLAY_LAST = date(2025, 4, 30)


def run_refresh_late_rows(spark, source_dir, first_as_of: date = REPLAY_FIRST,
                          last_as_of: date = REPLAY_LAST) -> DataFrame:
    """Daily turnover as 120 replayed daily refreshes leave it, late rows included."""
    store = jobs.new_store(spark, "replay")
    tx = RawTables(spark, source_dir).transactions
    return jobs.replay_daily_turnover(tx, store, first_as_of, last_as_of)


UPSERT_STORED_BEFORE = datetime(2025, 3, 10, tzinfo=UTC)
UPSERT_FIRST = date(2025, 3, 8)
UPSERT_LAST = date(2025, 3, 10)


def run_upsert_daily_turnover(spark, source_dir, stored_before: datetime = UPSERT_STORED_BEFORE,
                              first: date = UPSERT_FIRST, last: date = UPSERT_LAST) -> DataFrame:
    """Store the mart as of an arrival time, then merge a refreshed slice of dates into it."""
    tx = RawTables(spark, source_dir).transactions
    store = jobs.new_store(spark, "upsert")
    store.upsert("daily_turnover", marts.daily_turnover(tx.where(F.col("loaded_at") < F.lit(stored_before))))
    store.upsert("daily_turnover", marts.daily_turnover(tx.where(ts_in_dates("operation_time", first, last))))
    return store.read("daily_turnover")


# Stored baselines: newest calculated_at per key.


def _stored_baseline(spark, table, rows) -> DataFrame:
    store = jobs.new_store(spark, table)
    store.keep_newest(table, rows, "calculated_at")
    return store.read(table)


def _long_window(as_of: date, settings: Settings) -> tuple[date, date]:
    return baselines.history_dates(as_of, settings.long_baseline_days)


def run_business_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF, calculated_at=None,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored 30/90-day baselines with quartiles per business."""
    lo, hi = _long_window(as_of, settings)
    mart = turnover_window(RawTables(spark, source_dir), lo, hi)
    rows = baselines.business_baseline(mart, as_of, calculated_at, settings)
    return _stored_baseline(spark, "business_baseline", rows)


def run_approx_business_quartiles(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                                  calculated_at=None, accuracy: int = 1000,
                                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Business baselines with sketch quartiles for very large histories."""
    lo, hi = _long_window(as_of, settings)
    mart = turnover_window(RawTables(spark, source_dir), lo, hi)
    return baselines.business_baseline(mart, as_of, calculated_at, settings, approx_accuracy=accuracy)


def run_client_service_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF, calculated_at=None,
                                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored 30/90-day usage baselines with quartiles per client."""
    lo, hi = _long_window(as_of, settings)
    mart = usage_window(RawTables(spark, source_dir), lo, hi)
    rows = baselines.client_service_baseline(mart, as_of, calculated_at, settings)
    return _stored_baseline(spark, "client_service_baseline", rows)


def run_client_friction_baseline(spark, source_dir, as_of: date = DEFAULT_AS_OF,
                                 calculated_at=None, settings: Settings = DEFAULT_SETTINGS):
    """Stored 30/90-day friction baselines with quartiles per client."""
    lo, hi = _long_window(as_of, settings)
    mart = friction_window(RawTables(spark, source_dir), lo, hi)
    rows = baselines.client_friction_baseline(mart, as_of, calculated_at, settings)
    return _stored_baseline(spark, "client_friction_baseline", rows)


# Quarantine of suspicious raw rows.


def run_validate_transactions(spark, source_dir) -> DataFrame:
    """Quarantine of suspicious transactions, one row per failed check."""
    store = jobs.new_store(spark, "quarantine")
    flagged = quality.validate_transactions(RawTables(spark, source_dir).transactions)
    store.append_new("transaction_quarantine", flagged)
    return store.read("transaction_quarantine")


def run_validate_service_events(spark, source_dir) -> DataFrame:
    """Quarantine of suspicious service events, one row per failed check."""
    raw = RawTables(spark, source_dir)
    store = jobs.new_store(spark, "quarantine")
    flagged = quality.validate_service_events(raw.service_events, raw.services)
    store.append_new("service_event_quarantine", flagged)
    return store.read("service_event_quarantine")
