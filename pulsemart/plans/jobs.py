"""Scheduled refreshes, dimension sync, service startup and the five-minute cycle.

A refresh for date T recomputes the daily marts over dates T-2 through T and the
monthly marts from the month containing T-32, reading only rows dated up to T, and
upserts them into the store. Repeating a refresh with the same input changes nothing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings, as_utc, day_start, month_start
from pulsemart.functions import ts_in_dates
from pulsemart.operators import baselines
from pulsemart.operators import dimensions as dims
from pulsemart.operators import marts
from pulsemart.operators.detect import (
    alert_counts,
    detect_friction,
    detect_service_usage,
    detect_turnover,
    first_write_wins,
    mart_window,
)
from pulsemart.schemas import DIMS_SYNC_LOG, SERVICE_TABLES
from pulsemart.sources import MartStore, RawTables

log = logging.getLogger(__name__)


def run_concurrently(tasks: dict) -> dict:
    """Run independent stages as concurrent Spark jobs; map each name to (result, error).

    Stages that write different tables do not interfere, and Spark schedules their jobs
    side by side, so a cycle takes as long as its slowest stage rather than their sum.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    out = {}
    for name, fut in futures.items():
        try:
            out[name] = (fut.result(), None)
        except Exception as exc:
            log.warning("stage %s failed: %s", name, exc)
            out[name] = (None, exc)
    return out


def daily_range(as_of: date, settings: Settings = DEFAULT_SETTINGS) -> tuple[date, date]:
    return as_of - timedelta(days=settings.daily_lookback_days), as_of


def monthly_range(as_of: date, settings: Settings = DEFAULT_SETTINGS) -> tuple[date, date]:
    return month_start(as_of - timedelta(days=settings.monthly_lookback_days)), as_of


def refresh_turnover(
    tx: DataFrame, store: MartStore, as_of: date, settings: Settings = DEFAULT_SETTINGS,
    monthly: bool = True, note: str | None = None,
) -> DataFrame:
    """Recompute and upsert daily (and monthly) turnover; return the stored daily rows.

    A note is kept with the version of the daily mart that the refresh makes.
    """
    lo, hi = daily_range(as_of, settings)
    store.upsert(
        "daily_turnover",
        marts.daily_turnover(tx.where(ts_in_dates("operation_time", lo, hi))),
        period=(lo, hi),
        note=note,
    )
    if monthly:
        mlo, mhi = monthly_range(as_of, settings)
        store.upsert(
            "monthly_turnover",
            marts.monthly_turnover(tx.where(ts_in_dates("operation_time", mlo, mhi))),
            period=(mlo, month_start(mhi)),
        )
    return store.read_period("daily_turnover", lo, hi)


def refresh_service_usage(
    events: DataFrame, store: MartStore, as_of: date, settings: Settings = DEFAULT_SETTINGS,
    monthly: bool = True,
) -> DataFrame:
    lo, hi = daily_range(as_of, settings)
    store.upsert(
        "daily_service_usage",
        marts.daily_service_usage(events.where(ts_in_dates("event_time", lo, hi))),
        period=(lo, hi),
    )
    if monthly:
        mlo, mhi = monthly_range(as_of, settings)
        store.upsert(
            "monthly_service_usage",
            marts.monthly_service_usage(events.where(ts_in_dates("event_time", mlo, mhi))),
            period=(mlo, month_start(mhi)),
        )
    return store.read_period("daily_service_usage", lo, hi)


def friction_for_dates(raw: RawTables, first: date, last: date) -> DataFrame:
    """The friction mart over dates [first, last], from inputs dated in that range only."""
    return marts.daily_friction_stats(
        raw.ux_events.where(ts_in_dates("event_time", first, last)),
        raw.sessions.where(ts_in_dates("start_time", first, last)),
        raw.tickets.where(ts_in_dates("created_at", first, last)),
    )


def refresh_friction(
    raw: RawTables, store: MartStore, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    lo, hi = daily_range(as_of, settings)
    store.upsert("daily_friction_stats", friction_for_dates(raw, lo, hi), period=(lo, hi))
    return store.read_period("daily_friction_stats", lo, hi)


_DIMENSIONS = (
    ("dim_businesses", "business_clients", dims.dim_businesses),
    ("dim_clients", "retail_clients", dims.dim_clients),
    ("dim_services", "ecosystem_services", dims.dim_services),
    ("dim_funnels", "funnel_definitions", dims.dim_funnels),
)


@dataclass
class SyncReport:
    rows: list[tuple[str, int | None]]
    failures: dict[str, str] = field(default_factory=dict)


def sync_dimensions(
    raw: RawTables, store: MartStore, synced_at: datetime, only: list[str] | None = None
) -> SyncReport:
    """Upsert the four dimensions, or only some, from the registry with one shared sync time.

    A synced id replaces its stored row; ids missing from the registry keep theirs. A
    registry table that cannot be read is reported and not recorded as synced.
    """
    synced_at = as_utc(synced_at)
    report = SyncReport(rows=[])
    wanted = [d for d in _DIMENSIONS if only is None or d[0] in only]

    def sync_one(dim_table, source, build):
        def run():
            rows = build(raw.table(source), synced_at).checkpoint(eager=True)
            store.upsert(dim_table, rows)
            return rows.count()

        return run

    results = run_concurrently(
        {dim_table: sync_one(dim_table, source, build) for dim_table, source, build in wanted}
    )
    done = []
    for dim_table, _, _ in wanted:
        n, error = results[dim_table]
        report.rows.append((dim_table, n))
        if error is None:
            done.append((dim_table, n, synced_at))
        else:
            report.failures[dim_table] = repr(error)
    if done:
        store.upsert("dims_sync_log", store.spark.createDataFrame(done, DIMS_SYNC_LOG))
    return report


def dims_due(store: MartStore, now: datetime, settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """The dimensions that were never synced or whose last sync is old enough.

    The sync log keeps the last successful sync per dimension, so one whose source failed
    stays due at every cycle, and the others wait for their interval.
    """
    synced = {r["dim_table"]: r["synced_at"] for r in store.read("dims_sync_log").collect()}

    def due(table: str) -> bool:
        last = synced.get(table)
        return last is None or (as_utc(now) - as_utc(last)).total_seconds() >= settings.dims_sync_interval_sec

    return [table for table, _, _ in _DIMENSIONS if due(table)]


def create_tables(store: MartStore) -> None:
    """Create the output tables that are missing, empty."""
    run_concurrently({name: (lambda name=name: store.create(name)) for name in SERVICE_TABLES})


def backfill_tasks(raw: RawTables, store: MartStore, as_of: date, settings: Settings = DEFAULT_SETTINGS) -> dict:
    """One task per daily mart that fills it with dates T-31 through T if it has no row before T."""
    lo = as_of - timedelta(days=settings.baseline_days + 1)
    before = as_of - timedelta(days=1)
    backfills = {
        "daily_turnover": lambda: marts.daily_turnover(
            raw.transactions.where(ts_in_dates("operation_time", lo, as_of))
        ),
        "daily_service_usage": lambda: marts.daily_service_usage(
            raw.service_events.where(ts_in_dates("event_time", lo, as_of))
        ),
        "daily_friction_stats": lambda: friction_for_dates(raw, lo, as_of),
    }

    def backfill(name, build):
        def run():
            if store.read_period(name, last=before).isEmpty():
                store.upsert(name, build(), period=(lo, as_of))

        return run

    return {name: backfill(name, build) for name, build in backfills.items()}


def startup(
    raw: RawTables,
    store: MartStore,
    as_of: date,
    synced_at: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create missing tables, backfill empty daily marts, sync dimensions; report counts.

    A daily mart with no row dated before T is filled with its rows dated T-31 through T
    from the raw history, so detectors have baselines from the first cycle on. A second
    startup changes nothing, because the marts then hold rows before T.
    """
    synced_at = as_utc(synced_at or day_start(as_of))
    create_tables(store)
    tasks = backfill_tasks(raw, store, as_of, settings)
    tasks["dimensions"] = lambda: sync_dimensions(raw, store, synced_at)
    results = run_concurrently(tasks)
    for _, error in results.values():
        if error is not None:
            raise error
    for name, failure in results["dimensions"][0].failures.items():
        log.warning("startup could not sync %s: %s", name, failure)
    counted = run_concurrently({name: (lambda name=name: store.count(name)) for name in SERVICE_TABLES})
    counts = [(name, counted[name][0]) for name in SERVICE_TABLES]
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


_STORED_BASELINES = (
    ("business_baseline", "daily_turnover", baselines.business_baseline),
    ("client_service_baseline", "daily_service_usage", baselines.client_service_baseline),
    ("client_friction_baseline", "daily_friction_stats", baselines.client_friction_baseline),
)


def baselines_due(store: MartStore, as_of: date) -> bool:
    """True when the stored baselines were last calculated before the day of as_of."""
    newest = store.read("business_baseline").agg(F.max("calculated_at").alias("t")).first()["t"]
    return newest is None or as_utc(newest) < day_start(as_of)


def refresh_baselines(
    raw: RawTables, store: MartStore, as_of: date, calculated_at: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict:
    """Recompute the stored 30/90-day baselines from the raw history.

    The stored marts reach back only as far as the startup filled them. Each table keeps the newest calculated_at per key. The three run as concurrent jobs;
    returns their failures by table.
    """
    lo, hi = baselines.history_dates(as_of, settings.long_baseline_days)

    history = {
        "daily_turnover": lambda: marts.daily_turnover(raw.transactions.where(ts_in_dates("operation_time", lo, hi))),
        "daily_service_usage": lambda: marts.daily_service_usage(raw.service_events.where(ts_in_dates("event_time", lo, hi))),
        "daily_friction_stats": lambda: friction_for_dates(raw, lo, hi),
    }

    def one(table, mart, build):
        def run():
            rows = build(history[mart](), as_of, calculated_at, settings=settings)
            store.keep_newest(table, rows, "calculated_at")

        return run

    results = run_concurrently({t: one(t, m, b) for t, m, b in _STORED_BASELINES})
    return {t: repr(err) for t, (_, err) in results.items() if err is not None}


def stored_window(store: MartStore, mart: str, as_of: date, settings: Settings = DEFAULT_SETTINGS):
    """The stored mart partitions and rows a detection for as_of reads (T-31 to T-1)."""
    lo = as_of - timedelta(days=settings.baseline_days + 1)
    return mart_window(store.read_period(mart, lo, as_of - timedelta(days=1)), as_of, settings)


@dataclass
class CycleReport:
    appended: DataFrame
    by_type: DataFrame
    by_severity: DataFrame
    failures: dict[str, str]


def run_cycle(
    raw: RawTables,
    store: MartStore,
    as_of: date,
    detected_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> CycleReport:
    """One scheduled cycle: due dimension sync, mart refreshes, detectors, alerts once.

    The first cycle of a day also recalculates the stored baselines.
    Every stage runs on its own; a failing stage is reported and the others go on.
    Each detector's alerts are checkpointed inside its stage, so its failure stays there.
    """
    failures: dict[str, str] = {}

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            log.warning("stage %s failed: %s", name, exc)
            failures[name] = repr(exc)
            return None

    if due := stage("dims_due", lambda: dims_due(store, detected_at, settings)):
        report = stage("dims", lambda: sync_dimensions(raw, store, detected_at, only=due))
        if report is not None:
            failures.update({f"dims:{k}": v for k, v in report.failures.items()})
    refreshed = run_concurrently(
        {
            "turnover": lambda: refresh_turnover(raw.transactions, store, as_of, settings),
            "service_usage": lambda: refresh_service_usage(raw.service_events, store, as_of, settings),
            "friction": lambda: refresh_friction(raw, store, as_of, settings),
        }
    )
    failures.update({name: repr(err) for name, (_, err) in refreshed.items() if err is not None})

    detectors = (
        ("detect_turnover", "daily_turnover", detect_turnover),
        ("detect_service_usage", "daily_service_usage", detect_service_usage),
        ("detect_friction", "daily_friction_stats", detect_friction),
    )
    tasks = {
        name: (
            lambda mart=mart, detect=detect: detect(
                stored_window(store, mart, as_of, settings), as_of, detected_at, settings
            ).checkpoint(eager=True)
        )
        for name, mart, detect in detectors
    }
    if stage("baselines_due", lambda: baselines_due(store, as_of)):
        tasks["baselines"] = lambda: refresh_baselines(raw, store, as_of, settings=settings)
    detected = run_concurrently(tasks)
    baseline_result, baseline_error = detected.pop("baselines", (None, None))
    if baseline_error is not None:
        failures["baselines"] = repr(baseline_error)
    failures.update({f"baselines:{k}": v for k, v in (baseline_result or {}).items()})
    found = []
    for name, _, _ in detectors:
        alerts, error = detected[name]
        if error is not None:
            failures[name] = repr(error)
        else:
            found.append(alerts)
    if found:
        alerts = found[0]
        for more in found[1:]:
            alerts = alerts.unionByName(more)
        appended = store.append_new("anomaly_alerts", first_write_wins(alerts))
    else:
        appended = store.read("anomaly_alerts").limit(0)
    by_type = alert_counts(appended, "anomaly_type")
    by_severity = alert_counts(appended, "severity")
    for row in by_type.collect():
        log.info("alerts %s: %d", row["anomaly_type"], row["alerts_count"])
    for row in by_severity.collect():
        log.info("alerts %s: %d", row["severity"], row["alerts_count"])
    return CycleReport(appended, by_type, by_severity, failures)


def scheduled_cycle(
    spark: SparkSession, source: str, store_dir: str, as_of: date, detected_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> CycleReport:
    """One call of an outside scheduler: a cycle on the lasting tables in store_dir.

    Nothing but the store passes from call to call. The call sees rows that arrived before
    detected_at, creates and fills tables that are missing, and syncs the dimensions that are due,
    which on a new store are all of them. Repeating a call changes no count.
    """
    raw = RawTables(spark, source, arrived_before=detected_at)
    store = MartStore(spark, store_dir)
    create_tables(store)
    for _, error in run_concurrently(backfill_tasks(raw, store, as_of, settings)).values():
        if error is not None:
            raise error
    return run_cycle(raw, store, as_of, detected_at, settings)


def replay_daily_turnover(
    tx: DataFrame,
    store: MartStore,
    first_as_of: date,
    last_as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay one daily turnover refresh per day, each seeing only rows arrived by then.

    The run for T happens at T + 1 day 00:00 UTC, sees rows with loaded_at before that
    instant, recomputes dates T-2..T and upserts them into the stored daily mart, in
    order. What every run recomputes is built first in one aggregate (a row dated d is
    seen by at most the runs d..d+2) and written once, partitioned by run date, into a
    folder of the store; each run then reads only its own folder and upserts it.
    Returns the stored mart.
    """
    from pulsemart.functions import utc_date

    lb = settings.daily_lookback_days
    day = utc_date("operation_time")
    seen = (
        tx.where(ts_in_dates("operation_time", first_as_of - timedelta(days=lb), last_as_of))
        .withColumn("run_as_of", F.explode(F.sequence(day, F.date_add(day, lb))))
        .where(
            (F.col("run_as_of") >= F.lit(first_as_of))
            & (F.col("run_as_of") <= F.lit(last_as_of))
            & (F.unix_micros("loaded_at") < (F.unix_date("run_as_of").cast("bigint") + 1) * 86_400_000_000)
        )
    )
    per_run_path = store.path("_refresh_runs_daily_turnover")
    per_run = marts.daily_turnover(seen, extra_keys=("run_as_of",))
    (
        per_run.hint("rebalance", "run_as_of")
        .write.mode("overwrite")
        .partitionBy("run_as_of")
        .parquet(per_run_path)
    )
    per_run = store.spark.read.schema(per_run.schema).parquet(per_run_path)
    t = first_as_of
    while t <= last_as_of:
        rows = per_run.where(F.col("run_as_of") == F.lit(t)).drop("run_as_of")
        store.upsert("daily_turnover", rows, period=daily_range(t, settings))
        t += timedelta(days=1)
    return store.read("daily_turnover")


def settled_daily_turnover(tx: DataFrame, window_days: int = 3) -> DataFrame:
    """The daily mart that daily refreshes converge to when rows arrive late.

    A row dated d counts only if it was loaded before d + window_days (00:00 UTC), the
    last refresh that recomputes its date. One job; equals the replay over the span.
    """
    from pulsemart.functions import utc_date

    cutoff = (F.unix_date(utc_date("operation_time")).cast("bigint") + window_days) * 86_400_000_000
    return marts.daily_turnover(tx.where(F.unix_micros("loaded_at") < cutoff))


def new_store(spark: SparkSession, label: str) -> MartStore:
    from pulsemart.session import run_dir

    return MartStore(spark, run_dir(spark, label))
