"""Alert jobs: single rules, the three detectors, one-day and range detection, counts,
trends, first-write-wins appends and enriched alerts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import (
    DEFAULT_AS_OF,
    DEFAULT_DETECTED_AT,
    DEFAULT_RANGE_END,
    DEFAULT_RANGE_START,
    DEFAULT_SETTINGS,
    DEFAULT_SYNCED_AT,
    UTC,
    Settings,
)
from pulsemart.functions import utc_date
from pulsemart.operators import detect, dimensions, own_rules, resolution, silence
from pulsemart.operators.detect import FRICTION, SERVICE_USAGE, TURNOVER
from pulsemart.operators.marts import successful
from pulsemart.plans import jobs
from pulsemart.plans.reports import friction_window, turnover_window, usage_window
from pulsemart.sources import MartStore, RawTables


def window_marts(raw: RawTables, first: date, last: date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three daily marts over dates [first, last], built from the raw feeds."""
    return turnover_window(raw, first, last), usage_window(raw, first, last), friction_window(raw, first, last)


def detection_marts(raw: RawTables, as_of: date, settings: Settings = DEFAULT_SETTINGS):
    lo = as_of - timedelta(days=settings.baseline_days + 1)
    return window_marts(raw, lo, as_of - timedelta(days=1))


def _rule(spark, source_dir, detector, metric, days_of, window, as_of, detected_at, settings):
    mart = window(RawTables(spark, source_dir), as_of - timedelta(days=settings.baseline_days + 1),
                  as_of - timedelta(days=1))
    return detect.detect_day(days_of(mart), detector.only(metric), as_of, detected_at, settings)


def run_rule_inflow_sum(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                        settings=DEFAULT_SETTINGS):
    """Inflow alerts (both directions) for the scored day."""
    return _rule(spark, source_dir, TURNOVER, "inflow_sum", detect.turnover_days, turnover_window,
                 as_of, detected_at, settings)


def run_rule_tx_count(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                      settings=DEFAULT_SETTINGS):
    """Transaction-count alerts (both directions) for the scored day."""
    return _rule(spark, source_dir, TURNOVER, "tx_count", detect.turnover_days, turnover_window,
                 as_of, detected_at, settings)


def run_rule_session_drop(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                          settings=DEFAULT_SETTINGS):
    """Session drop alerts for the scored day."""
    return _rule(spark, source_dir, SERVICE_USAGE, "session_count", detect.usage_days, usage_window,
                 as_of, detected_at, settings)


def run_rule_services_drop(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                           settings=DEFAULT_SETTINGS):
    """Alerts for clients using markedly fewer services on the scored day."""
    return _rule(spark, source_dir, SERVICE_USAGE, "unique_services_used", detect.usage_days,
                 usage_window, as_of, detected_at, settings)


def run_rule_friction_spike(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                            settings=DEFAULT_SETTINGS):
    """Friction spike alerts for the scored day."""
    return _rule(spark, source_dir, FRICTION, "friction_event_count", detect.friction_days,
                 friction_window, as_of, detected_at, settings)


def run_rule_success_rate_drop(spark, source_dir, as_of=DEFAULT_AS_OF,
                               detected_at=DEFAULT_DETECTED_AT, settings=DEFAULT_SETTINGS):
    """Funnel success-rate drop alerts for the scored day."""
    return _rule(spark, source_dir, FRICTION, "funnel_success_rate", detect.friction_days,
                 friction_window, as_of, detected_at, settings)


def run_rule_duration_rise(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                           settings=DEFAULT_SETTINGS):
    """Task-duration rise alerts for the scored day."""
    return _rule(spark, source_dir, FRICTION, "avg_task_duration_sec", detect.friction_days,
                 friction_window, as_of, detected_at, settings)


def run_detect_all(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                   settings=DEFAULT_SETTINGS) -> DataFrame:
    """All seven rules for one scored day, as one alert set."""
    turnover, usage, friction = detection_marts(RawTables(spark, source_dir), as_of, settings)
    return detect.detect_all(turnover, usage, friction, as_of, detected_at, settings)


def run_alert_counts_by_type(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alerts of one scored day counted by anomaly type."""
    return detect.alert_counts(run_detect_all(spark, source_dir, as_of), "anomaly_type")


def run_alert_counts_by_severity(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alerts of one scored day counted by severity."""
    return detect.alert_counts(run_detect_all(spark, source_dir, as_of), "severity")


def run_detect_own_rules(spark, source_dir, as_of=DEFAULT_AS_OF, config: Mapping | None = None) -> DataFrame:
    """Anomalies by rules and settings from outside; own_rules.json holds those used by default."""
    config = config or json.loads(Path(__file__).with_name("own_rules.json").read_text())
    rules, settings = own_rules.parse_rules(config)
    marts = dict(zip(_BACKFILLS, detection_marts(RawTables(spark, source_dir), as_of, settings)))
    return own_rules.detect_own_rules(marts, rules, as_of, settings)


def run_silent_entities(spark, source_dir, as_of=DEFAULT_AS_OF, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Businesses and clients that have been silent for unusually long by their own habits."""
    raw = RawTables(spark, source_dir)
    paid = successful(raw.transactions).select("business_id", utc_date("operation_time").alias("date")).distinct()
    used = raw.service_events.select("client_id", utc_date("event_time").alias("date")).distinct()
    return silence.silent_entities(paid, "business_id", "business", as_of, settings).unionByName(
        silence.silent_entities(used, "client_id", "client", as_of, settings)
    )


# Detectors that score the stored marts, as the scheduled cycle does.


_BACKFILLS = {
    "daily_turnover": turnover_window,
    "daily_service_usage": usage_window,
    "daily_friction_stats": friction_window,
}


def _refresh(raw: RawTables, store: MartStore, mart: str, as_of: date, settings: Settings):
    if mart == "daily_turnover":
        return jobs.refresh_turnover(raw.transactions, store, as_of, settings, monthly=False)
    if mart == "daily_service_usage":
        return jobs.refresh_service_usage(raw.service_events, store, as_of, settings, monthly=False)
    return jobs.refresh_friction(raw, store, as_of, settings)


def _stored_detection(spark, source_dir, mart, as_of, settings):
    """Backfill the stored mart for the window, run the scheduled refresh, read it back."""
    raw = RawTables(spark, source_dir)
    store = jobs.new_store(spark, mart)
    lo = as_of - timedelta(days=settings.baseline_days + 1)
    store.upsert(mart, _BACKFILLS[mart](raw, lo, as_of), period=(lo, as_of))
    _refresh(raw, store, mart, as_of, settings)
    return jobs.stored_window(store, mart, as_of, settings)


def run_detect_turnover(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                        settings=DEFAULT_SETTINGS) -> DataFrame:
    """Turnover detector scored from the stored daily turnover mart."""
    stored = _stored_detection(spark, source_dir, "daily_turnover", as_of, settings)
    return detect.detect_turnover(stored, as_of, detected_at, settings)


def run_detect_service_usage(spark, source_dir, as_of=DEFAULT_AS_OF,
                             detected_at=DEFAULT_DETECTED_AT, settings=DEFAULT_SETTINGS):
    """Service-usage detector scored from the stored usage mart."""
    stored = _stored_detection(spark, source_dir, "daily_service_usage", as_of, settings)
    return detect.detect_service_usage(stored, as_of, detected_at, settings)


def run_detect_friction(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                        settings=DEFAULT_SETTINGS) -> DataFrame:
    """Friction detector scored from the stored friction mart."""
    stored = _stored_detection(spark, source_dir, "daily_friction_stats", as_of, settings)
    return detect.detect_friction(stored, as_of, detected_at, settings)


# Ranges of scored days.


def run_detect_range(spark, source_dir, first_day: date = DEFAULT_RANGE_START,
                     last_day: date = DEFAULT_RANGE_END, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Alerts daily cycles would raise for every scored day of a range, in one job."""
    raw = RawTables(spark, source_dir)
    lo = first_day - timedelta(days=settings.baseline_days)
    turnover, usage, friction = window_marts(raw, lo, last_day)
    return detect.detect_range(turnover, usage, friction, first_day, last_day, settings=settings)


def run_alert_trend_daily(spark, source_dir, first_day: date = DEFAULT_RANGE_START,
                          last_day: date = DEFAULT_RANGE_END) -> DataFrame:
    """Daily alert and entity counts by type and severity over a range."""
    return detect.alert_trend(run_detect_range(spark, source_dir, first_day, last_day))


def resolve_alerts(store: MartStore, normal: DataFrame) -> DataFrame:
    """Close stored alerts whose metric has had a normal day since; return all with that day."""
    dates = resolution.resolved_dates(store.read("anomaly_alerts"), normal).checkpoint(eager=True)
    still_open = store.read("anomaly_alerts").where("is_resolved = 0")
    closed = still_open.join(dates, list(detect.ALERT_KEY), "left_semi").withColumn("is_resolved", F.lit(1))
    store.upsert("anomaly_alerts", closed)
    return store.read("anomaly_alerts").join(dates, list(detect.ALERT_KEY), "left").select(
        *detect.ALERT_KEY, "severity", "is_resolved", "resolved_date"
    )


def run_alert_resolution_job(spark, source_dir, first_day: date = DEFAULT_RANGE_START,
                             last_day: date = DEFAULT_RANGE_END, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Store the alerts of a range of days, then close those whose metric is back to normal."""
    raw, store = RawTables(spark, source_dir), jobs.new_store(spark, "resolution")
    lo = first_day - timedelta(days=settings.baseline_days)
    marts = [mart.checkpoint(eager=True) for mart in window_marts(raw, lo, last_day)]
    store.append_new("anomaly_alerts", detect.detect_range(*marts, first_day, last_day, settings=settings))
    days = (detect.turnover_days(marts[0]), detect.usage_days(marts[1]), detect.friction_days(marts[2]))
    normal = [
        resolution.normal_days(rows, detector, first_day, last_day, settings)
        for rows, detector in zip(days, detect.DETECTORS)
    ]
    return resolve_alerts(store, reduce(DataFrame.unionByName, normal))


# Appends and enrichment.

APPEND_RUNS = (
    (date(2025, 3, 19), datetime(2025, 3, 19, 0, 5, tzinfo=UTC)),
    (date(2025, 3, 20), datetime(2025, 3, 20, 0, 5, tzinfo=UTC)),
    (date(2025, 3, 20), datetime(2025, 3, 20, 0, 10, tzinfo=UTC)),
)


def append_runs(raw: RawTables, store: MartStore, runs, settings: Settings = DEFAULT_SETTINGS):
    """Append detect_all for each (as_of, detected_at) in order; first write wins."""
    first = min(a for a, _ in runs) - timedelta(days=settings.baseline_days + 1)
    last = max(a for a, _ in runs) - timedelta(days=1)
    turnover, usage, friction = (m.checkpoint(eager=True) for m in window_marts(raw, first, last))
    for as_of, detected_at in runs:
        alerts = detect.detect_all(turnover, usage, friction, as_of, detected_at, settings)
        store.append_new("anomaly_alerts", alerts)
    return store.read("anomaly_alerts")


def run_alert_append_once(spark, source_dir, runs=APPEND_RUNS) -> DataFrame:
    """Appends three detection runs to the alert table; each alert stored once."""
    store = jobs.new_store(spark, "alerts")
    return append_runs(RawTables(spark, source_dir), store, runs)


def entity_lookup(businesses: DataFrame, clients: DataFrame) -> DataFrame:
    """Name, segment and activity of every business and client, keyed by entity."""
    b = businesses.select(
        F.lit("business").alias("entity_type"),
        F.col("business_id").alias("entity_id"),
        F.col("company_name").alias("entity_name"),
        F.col("segment").alias("entity_segment"),
        F.col("is_active").alias("entity_is_active"),
    )
    c = clients.select(
        F.lit("client").alias("entity_type"),
        F.col("client_id").alias("entity_id"),
        F.col("full_name").alias("entity_name"),
        F.col("segment").alias("entity_segment"),
        F.col("is_active").alias("entity_is_active"),
    )
    return b.unionByName(c)


def enrich_alerts(alerts: DataFrame, businesses: DataFrame, clients: DataFrame) -> DataFrame:
    lookup = entity_lookup(businesses, clients)
    return alerts.join(lookup, ["entity_type", "entity_id"], "left").select(
        "metric_date", "anomaly_type", "entity_type", "entity_id", "metric_name", "metric_value",
        "deviation_sigma", "severity", "entity_name", "entity_segment", "entity_is_active",
    )


def run_alerts_enriched(spark, source_dir, as_of=DEFAULT_AS_OF, detected_at=DEFAULT_DETECTED_AT,
                        synced_at=DEFAULT_SYNCED_AT) -> DataFrame:
    """Alerts of one scored day with the entity's name, segment and activity."""
    raw = RawTables(spark, source_dir)
    alerts = run_detect_all(spark, source_dir, as_of, detected_at)
    return enrich_alerts(
        alerts,
        dimensions.dim_businesses(raw.business_clients, synced_at),
        dimensions.dim_clients(raw.retail_clients, synced_at),
    )
