"""Replay of the five-minute cycle over a span, from arrival times, in one job.

The cycle at instant t refreshes dates T-2..T (T = date of t) from the rows that arrived
before t, then scores T-1 against dates T-31..T-2 of the stored marts; first write wins.
For scored day D the first cycle of day D+1 (at `offset` after midnight) therefore sees:

* dates d <= D-2 as their last refresh left them, on day d+2 at the last cycle tick:
  the rows that arrived before d + 3 days - interval;
* date D-1, refreshed in that same cycle: the rows that arrived before d + 2 days + offset;
* the scored day D: the rows that arrived before D + 1 day + offset.

Each mart is built once per cut-off and one range window per entity scores every day,
so the whole span is one job. The replay stores what that first cycle of each day stores;
alerts that begin to fire only in later cycles of the same day, as late rows keep
arriving, are not included.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_SETTINGS, Settings
from pulsemart.functions import ts_in_dates, utc_date
from pulsemart.operators import cycle_state, detect, marts
from pulsemart.sources import RawTables


def arrived_within(df: DataFrame, event_time: str, arrival: str, within: timedelta) -> DataFrame:
    """Rows that arrived before their event date (00:00 UTC) + within."""
    cutoff: Column = F.unix_date(utc_date(event_time)).cast("bigint") * 86_400_000_000 + int(
        within.total_seconds() * 1_000_000
    )
    return df.where(F.unix_micros(arrival) < cutoff)


def _marts_seen(raw: RawTables, first: date, last: date, within: timedelta):
    """The three entity-day tables over [first, last] from rows arrived within the cut-off."""
    tx = raw.transactions.where(ts_in_dates("operation_time", first, last))
    ev = raw.service_events.where(ts_in_dates("event_time", first, last))
    ux = raw.ux_events.where(ts_in_dates("event_time", first, last))
    se = raw.sessions.where(ts_in_dates("start_time", first, last))
    tk = raw.tickets.where(ts_in_dates("created_at", first, last))
    return (
        detect.turnover_days(marts.daily_turnover(arrived_within(tx, "operation_time", "loaded_at", within))),
        detect.usage_days(marts.daily_service_usage(arrived_within(ev, "event_time", "loaded_at", within))),
        detect.friction_days(
            marts.daily_friction_stats(
                arrived_within(ux, "event_time", "loaded_at", within),
                arrived_within(se, "start_time", "loaded_at", within),
                tk,
            )
        ),
    )


def _cutoff(days: int, shift: timedelta) -> timedelta:
    return timedelta(days=days) + shift


def replay_cycle_alerts(
    raw: RawTables,
    first_day: date,
    last_day: date,
    offset: timedelta = timedelta(0),
    interval: timedelta = timedelta(minutes=5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alerts the first cycle of each day stored, for scored days in [first_day, last_day].

    Support tickets carry no arrival time; they count from their creation time.
    """
    lo = first_day - timedelta(days=settings.baseline_days)
    settled = _marts_seen(raw, lo, last_day, _cutoff(3, -interval))
    recent = _marts_seen(raw, first_day - timedelta(days=1), last_day, _cutoff(2, offset))
    scored = _marts_seen(raw, first_day, last_day, _cutoff(1, offset))
    seconds = int(_cutoff(1, offset).total_seconds())
    out = None
    for detector, h, r, s in zip(detect.DETECTORS, settled, recent, scored):
        stats = detect.cycle_range_stats(h, r, s, detector, first_day, last_day, settings)
        stats = stats.withColumn("metric_date", F.col("date")).withColumn(
            "detected_at",
            F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + seconds),
        )
        alerts = detect.alerts_from_stats(stats, detector, settings)
        out = alerts if out is None else out.unionByName(alerts)
    return out


def replay_every_cycle(
    raw: RawTables,
    first_day: date,
    last_day: date,
    interval: timedelta = timedelta(minutes=5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alerts every cycle of the span would have stored, first write wins, in one job.

    Cycles run at every `interval` from midnight. For scored day D, each cycle of day D+1
    sees the settled history (dates up to D-2 as their last refresh left them) and the
    values of D-1 and D from the rows that had arrived before it. An alert is stored by
    the first cycle that raises it, with that cycle's figures and time.
    """
    lo = first_day - timedelta(days=settings.baseline_days)
    settled = _marts_seen(raw, lo, last_day, _cutoff(3, -interval))
    window = (first_day - timedelta(days=1), last_day)
    feeds = {
        "tx": raw.transactions.where(ts_in_dates("operation_time", *window)),
        "events": raw.service_events.where(ts_in_dates("event_time", *window)),
        "ux": raw.ux_events.where(ts_in_dates("event_time", *window)),
        "sessions": raw.sessions.where(ts_in_dates("start_time", *window)),
    }
    out = None
    for detector, settled_days in zip(detect.DETECTORS, settled):
        incs = cycle_state.increments(detector.anomaly_type, **feeds)
        states = cycle_state.tick_states(incs, detector.anomaly_type, first_day, last_day, interval)
        anchors = states.select(F.col("entity").alias(detector.entity), "metric_date").distinct()
        history = detect.settled_history(settled_days, anchors, detector, settings)
        alerts = detect.cycle_alerts(states, history, detector, settings)
        out = alerts if out is None else out.unionByName(alerts)
    return out


def run_cycle_replay_alerts(spark, source_dir, first_day: date = DEFAULT_RANGE_START,
                            last_day: date = DEFAULT_RANGE_END) -> DataFrame:
    """Alerts every five-minute cycle of the span would have stored, replayed in one job."""
    return replay_every_cycle(RawTables(spark, source_dir), first_day, last_day)
