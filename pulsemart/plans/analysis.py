"""Jobs that look at entities' own days beyond the seven rules, or at the rules themselves."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from pulsemart.config import DEFAULT_AS_OF, DEFAULT_DETECTED_AT, DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_SETTINGS
from pulsemart.operators import drivers, marts, metric_days
from pulsemart.plans.alerts import detection_marts, run_detect_all, window_marts
from pulsemart.sources import RawTables


def _days(spark, source_dir, first: date, last: date) -> DataFrame:
    return metric_days.metric_days(*window_marts(RawTables(spark, source_dir), first, last))


def run_flat_history_alerts(spark, source_dir, first_day: date = DEFAULT_RANGE_START, last_day: date = DEFAULT_RANGE_END,
                            settings=DEFAULT_SETTINGS) -> DataFrame:
    """Alerts for counts that never varied before, which the rules pass over."""
    days = _days(spark, source_dir, first_day - timedelta(days=settings.baseline_days), last_day)
    return metric_days.flat_history_alerts(days, first_day, last_day, settings)


def run_seasonal_alerts(spark, source_dir, as_of: date = DEFAULT_AS_OF, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Alerts of one scored day that allow for weekday rhythm and trend."""
    days = _days(spark, source_dir, as_of - timedelta(days=metric_days.SEASON_DAYS + 1), as_of - timedelta(days=1))
    return metric_days.seasonal_alerts(days, as_of, settings)


def run_level_shifts(spark, source_dir) -> DataFrame:
    """The date on which each entity's activity moved to another lasting level, over all days."""
    raw = RawTables(spark, source_dir)
    whole = (marts.daily_turnover(raw.transactions), marts.daily_service_usage(raw.service_events), marts.daily_friction_stats(raw.ux_events, raw.sessions, raw.tickets))
    return metric_days.level_shifts(metric_days.metric_days(*whole))


def run_threshold_backtest(spark, source_dir, first_day: date = DEFAULT_RANGE_START, last_day: date = DEFAULT_RANGE_END) -> DataFrame:
    """How many alerts other thresholds, windows and minimum histories would have raised."""
    return metric_days.threshold_backtest(_days(spark, source_dir, first_day - timedelta(days=90), last_day), first_day, last_day)


def run_alert_drivers(spark, source_dir, as_of: date = DEFAULT_AS_OF, settings=DEFAULT_SETTINGS) -> DataFrame:
    """The counterparties, services and funnels behind each alert of one scored day."""
    raw = RawTables(spark, source_dir)
    alerts = run_detect_all(spark, source_dir, as_of, DEFAULT_DETECTED_AT, settings)
    _, usage, friction = detection_marts(raw, as_of, settings)
    return drivers.alert_drivers(alerts, drivers.part_days(raw.transactions, usage, friction), as_of, settings)
