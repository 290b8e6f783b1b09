"""Baseline scoring rules and the three detectors.

A detector scores entity-day rows: for scored day D it compares each entity's value
on D with the mean m and population std s of its rows dated D-30 through D-1. The
score z = (v - m) / s exists only when s >= 1e-9. Value, mean, std and z are rounded
to nine places before any comparison or formatting, so summation order cannot move
a score across a threshold; the stored figures are then rounded to four places.

All rules of a detector are evaluated in one pass: the scored rows are joined to
their baseline once and every rule becomes one struct of an inlined array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings, as_utc
from pulsemart.functions import fixed, key_uuid, python_round
from pulsemart.operators.baselines import (
    client_day_friction,
    client_day_usage,
    history_dates,
)
from pulsemart.schemas import ANOMALY_ALERTS

ALERT_KEY = ("metric_date", "anomaly_type", "entity_id", "metric_name")
ALERT_COLUMNS = tuple(ANOMALY_ALERTS.names)

# Alert message templates, in Python format syntax: {d} is the direction word,
# {v} the scored value, {m} the baseline mean and {s} the baseline std.
DROP_WORD = "падение"
SPIKE_WORD = "всплеск"
INFLOW_TEMPLATE = "{d} входящих оборотов: {v:.0f} руб (норма {m:.0f} ± {s:.0f})"
TX_COUNT_TEMPLATE = "{d} числа транзакций: {v} (норма {m:.1f} ± {s:.1f})"
SESSION_DROP_TEMPLATE = "Падение сессий: {v:.0f} (норма {m:.1f} ± {s:.1f})"
SERVICES_DROP_TEMPLATE = (
    "Сокращение числа используемых сервисов: {v:.0f} (норма {m:.1f} ± {s:.1f})"
)
FRICTION_SPIKE_TEMPLATE = "Всплеск friction-событий: {v:.0f} (норма {m:.1f} ± {s:.1f})"
SUCCESS_DROP_TEMPLATE = "Падение успешности воронок: {v:.2%} (норма {m:.2%} ± {s:.2%})"
DURATION_RISE_TEMPLATE = "Рост времени выполнения задач: {v:.0f}с (норма {m:.0f} ± {s:.0f})"

_PLACEHOLDER = re.compile(r"\{(\w)(?::\.(\d)([f%]))?\}")


def render(template: str, fields: dict[str, Column], plain: dict[str, Column]) -> Column:
    """Build a message column from a format template.

    `{x:.Nf}` formats fields[x] with N decimals, `{x:.N%}` formats fields[x] * 100 with
    N decimals and a percent sign, and `{x}` inserts plain[x] as text.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        name, places, kind = m.group(1), m.group(2), m.group(3)
        if places is None:
            parts.append(plain[name].cast("string"))
        elif kind == "%":
            parts.append(F.concat(fixed(fields[name] * 100.0, int(places)), F.lit("%")))
        else:
            parts.append(fixed(fields[name], int(places)))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


@dataclass(frozen=True)
class Rule:
    """One scored metric: the entity-day column, the direction that alerts, the message.

    test is 'both' (abs(z) >= sigma), 'drop' (z <= -sigma) or 'rise' (z >= sigma).
    """

    metric_name: str
    value: str
    test: str
    template: str


@dataclass(frozen=True)
class Detector:
    anomaly_type: str
    entity_type: str
    entity: str
    rules: tuple[Rule, ...]

    def only(self, metric_name: str) -> "Detector":
        rules = tuple(r for r in self.rules if r.metric_name == metric_name)
        if not rules:
            raise KeyError(metric_name)
        return Detector(self.anomaly_type, self.entity_type, self.entity, rules)

    @property
    def values(self) -> list[str]:
        return list(dict.fromkeys(r.value for r in self.rules))


TURNOVER = Detector(
    "turnover_anomaly",
    "business",
    "business_id",
    (
        Rule("inflow_sum", "inflow_sum", "both", INFLOW_TEMPLATE),
        Rule("tx_count", "tx_count", "both", TX_COUNT_TEMPLATE),
    ),
)
SERVICE_USAGE = Detector(
    "service_usage_drop",
    "client",
    "client_id",
    (
        Rule("session_count", "total_sessions", "drop", SESSION_DROP_TEMPLATE),
        Rule("unique_services_used", "unique_services", "drop", SERVICES_DROP_TEMPLATE),
    ),
)
FRICTION = Detector(
    "ux_friction_spike",
    "client",
    "client_id",
    (
        Rule("friction_event_count", "total_friction", "rise", FRICTION_SPIKE_TEMPLATE),
        Rule("funnel_success_rate", "avg_success_rate", "drop", SUCCESS_DROP_TEMPLATE),
        Rule("avg_task_duration_sec", "avg_duration", "rise", DURATION_RISE_TEMPLATE),
    ),
)
DETECTORS = (TURNOVER, SERVICE_USAGE, FRICTION)


def severity(z: Column) -> Column:
    """Severity band of a score: >= 4 critical, >= 3 high, >= 2.5 medium, else low."""
    a = F.abs(z)
    return (
        F.when(a >= 4.0, F.lit("critical"))
        .when(a >= 3.0, F.lit("high"))
        .when(a >= 2.5, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def z_score(value: Column, mean: Column, std: Column, min_std: float = 1e-9) -> Column:
    """(value - mean) / std in doubles; NULL when std is NULL or below min_std."""
    return F.when(std >= F.lit(min_std), (value.cast("double") - mean) / std)


def _breaches(z: Column, test: str, sigma: float) -> Column:
    if test == "both":
        cond = F.abs(z) >= sigma
    elif test == "drop":
        cond = z <= -sigma
    elif test == "rise":
        cond = z >= sigma
    else:
        raise ValueError(test)
    return F.coalesce(cond, F.lit(False))


def _rule_struct(rule: Rule, settings: Settings) -> Column:
    p = settings.compare_places
    raw = F.col(rule.value)
    mean = F.col(f"mean__{rule.value}")
    std = F.col(f"std__{rule.value}")
    z = python_round(z_score(raw, mean, std, settings.min_std), p)
    return F.struct(
        F.lit(rule.metric_name).alias("metric_name"),
        raw.cast("string").alias("raw"),
        python_round(raw, p).alias("v"),
        python_round(mean, p).alias("m"),
        python_round(std, p).alias("s"),
        z.alias("z"),
        _breaches(z, rule.test, settings.sigma).alias("fires"),
    )


def _details(detector: Detector) -> Column:
    fields = {"v": F.col("v"), "m": F.col("m"), "s": F.col("s")}
    plain = {
        "v": F.col("raw"),
        "d": F.when(F.col("z") < 0, F.lit(DROP_WORD)).otherwise(F.lit(SPIKE_WORD)),
    }
    out = None
    for rule in detector.rules:
        text = render(rule.template, fields, plain)
        cond = F.col("metric_name") == F.lit(rule.metric_name)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return out


def rule_scores(stats: DataFrame, detector: Detector, settings: Settings, *carried: str) -> DataFrame:
    """One row per entity, day and rule: the value v, mean m, std s, score z, and whether it fires."""
    rules = F.inline(F.array(*[_rule_struct(r, settings) for r in detector.rules]))
    return stats.select(F.col(detector.entity).cast("string").alias("entity_id"), *carried, rules)


def _may_fire(detector: Detector, settings: Settings) -> Column:
    """Whether any rule can fire, by its plain score; rounding moves a score far less than the margin."""
    out = F.lit(False)
    for rule in detector.rules:
        z = z_score(F.col(rule.value), F.col(f"mean__{rule.value}"), F.col(f"std__{rule.value}"), settings.min_std)
        out = out | F.coalesce(F.abs(z) >= settings.sigma - 1e-6, F.lit(False))
    return out


def alerts_from_stats(stats: DataFrame, detector: Detector, settings: Settings) -> DataFrame:
    """Alerts from scored rows carrying metric_date, detected_at, values and baselines.

    stats has the entity column, metric_date, detected_at and, for every rule value x,
    the columns x, mean__x and std__x.
    """
    likely = stats.where(_may_fire(detector, settings))
    scored = rule_scores(likely, detector, settings, "metric_date", "detected_at").where("fires")
    return scored.select(
        key_uuid(
            "metric_date", F.lit(detector.anomaly_type), "entity_id", "metric_name"
        ).alias("alert_id"),
        F.col("detected_at").cast("timestamp").alias("detected_at"),
        F.lit(detector.anomaly_type).alias("anomaly_type"),
        F.lit(detector.entity_type).alias("entity_type"),
        "entity_id",
        "metric_name",
        python_round("v", 4).alias("metric_value"),
        python_round("m", 4).alias("baseline_mean"),
        python_round("s", 4).alias("baseline_std"),
        python_round("z", 4).alias("deviation_sigma"),
        severity(F.col("z")).alias("severity"),
        _details(detector).alias("details"),
        F.lit(0).alias("is_resolved"),
        F.col("metric_date").cast("date").alias("metric_date"),
    )


def detector_baseline(
    entity_days: DataFrame, detector: Detector, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per entity: mean__x and std__x of every scored value x over the history window."""
    lo, hi = history_dates(as_of, settings.baseline_days)
    aggs = []
    for x in detector.values:
        v = F.col(x).cast("double")
        aggs += [F.avg(v).alias(f"mean__{x}"), F.stddev_pop(v).alias(f"std__{x}")]
    return (
        entity_days.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
        .groupBy(detector.entity)
        .agg(*aggs, F.count(F.lit(1)).alias("days_count"))
        .where(F.col("days_count") >= settings.min_history_days)
    )


def day_stats(
    entity_days: DataFrame, detector: Detector, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per entity: the scored-day values and the history mean and std, in one aggregate.

    The entity-day rows of dates T-31 through T-1 are grouped once by entity: history
    statistics aggregate the rows dated up to T-2, and the scored value is the row of
    T-1. One pass and one shuffle, no join. Entities without a row on the scored day or
    with too short a history give no row.
    """
    lo, hi = history_dates(as_of, settings.baseline_days)
    scored_day = as_of - timedelta(days=1)
    in_history = F.col("date") <= F.lit(hi)
    is_scored = F.col("date") == F.lit(scored_day)
    aggs = []
    for x in detector.values:
        h = F.when(in_history, F.col(x).cast("double"))
        aggs += [
            F.max(F.when(is_scored, F.col(x))).alias(x),
            F.avg(h).alias(f"mean__{x}"),
            F.stddev_pop(h).alias(f"std__{x}"),
        ]
    aggs += [
        F.count(F.when(in_history, F.lit(1))).alias("days_count"),
        F.max(is_scored).alias("_scored"),
    ]
    return (
        entity_days.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(scored_day)))
        .groupBy(detector.entity)
        .agg(*aggs)
        .where(F.col("_scored") & (F.col("days_count") >= settings.min_history_days))
        .drop("_scored")
    )


def detect_day(
    entity_days: DataFrame,
    detector: Detector,
    as_of: date,
    detected_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alerts of one detector for scored day as_of - 1."""
    stats = day_stats(entity_days, detector, as_of, settings)
    stats = stats.withColumn("metric_date", F.lit(as_of - timedelta(days=1))).withColumn(
        "detected_at", F.lit(as_utc(detected_at)).cast("timestamp")
    )
    return alerts_from_stats(stats, detector, settings)


def turnover_days(daily_turnover: DataFrame) -> DataFrame:
    return daily_turnover.select("date", "business_id", "inflow_sum", "tx_count")


def usage_days(daily_usage: DataFrame) -> DataFrame:
    return client_day_usage(daily_usage)


def friction_days(friction: DataFrame) -> DataFrame:
    return client_day_friction(friction)


def detect_turnover(daily_turnover, as_of, detected_at, settings=DEFAULT_SETTINGS):
    return detect_day(turnover_days(daily_turnover), TURNOVER, as_of, detected_at, settings)


def detect_service_usage(daily_usage, as_of, detected_at, settings=DEFAULT_SETTINGS):
    return detect_day(usage_days(daily_usage), SERVICE_USAGE, as_of, detected_at, settings)


def detect_friction(friction, as_of, detected_at, settings=DEFAULT_SETTINGS):
    return detect_day(friction_days(friction), FRICTION, as_of, detected_at, settings)


def mart_window(mart: DataFrame, as_of: date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The mart rows a detection for as_of reads: dates T-31 through T-1."""
    lo, _ = history_dates(as_of, settings.baseline_days)
    hi = as_of - timedelta(days=1)
    return mart.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))


def detect_all(
    daily_turnover: DataFrame,
    daily_usage: DataFrame,
    friction: DataFrame,
    as_of: date,
    detected_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Union of the three detectors for one scored day; an empty detector adds nothing."""
    return (
        detect_turnover(daily_turnover, as_of, detected_at, settings)
        .unionByName(detect_service_usage(daily_usage, as_of, detected_at, settings))
        .unionByName(detect_friction(friction, as_of, detected_at, settings))
    )


def range_stats(
    entity_days: DataFrame,
    detector: Detector,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Every entity-day in [first_day, last_day] with the baseline of its own history.

    The window slides by calendar date (a range frame over the day number), so sparse
    days stay sparse: for day D the frame holds the entity's rows dated D-30 to D-1.
    Each window partition is one entity with at most one row per day.
    """
    n = settings.baseline_days
    rows = entity_days.where(
        (F.col("date") >= F.lit(first_day - timedelta(days=n))) & (F.col("date") <= F.lit(last_day))
    )
    w = Window.partitionBy(detector.entity).orderBy(F.unix_date("date")).rangeBetween(-n, -1)
    cols = [detector.entity, "date", *detector.values]
    stats = []
    for x in detector.values:
        v = F.col(x).cast("double")
        stats += [F.avg(v).over(w).alias(f"mean__{x}"), F.stddev_pop(v).over(w).alias(f"std__{x}")]
    return (
        rows.select(*cols, *stats, F.count(F.lit(1)).over(w).alias("days_count"))
        .where(
            (F.col("date") >= F.lit(first_day))
            & (F.col("days_count") >= settings.min_history_days)
        )
    )


def detect_range(
    daily_turnover: DataFrame,
    daily_usage: DataFrame,
    friction: DataFrame,
    first_day: date,
    last_day: date,
    detected_after: timedelta = timedelta(minutes=5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alerts that daily cycles would have raised for every scored day in a range.

    The alert for scored day D carries detected_at = D + 1 day + detected_after, as a
    cycle running shortly after midnight would stamp it.
    """
    offset = timedelta(days=1) + detected_after
    parts = []
    for detector, days in (
        (TURNOVER, turnover_days(daily_turnover)),
        (SERVICE_USAGE, usage_days(daily_usage)),
        (FRICTION, friction_days(friction)),
    ):
        stats = range_stats(days, detector, first_day, last_day, settings)
        stats = stats.withColumn("metric_date", F.col("date")).withColumn(
            "detected_at",
            F.timestamp_seconds(
                F.unix_date("date").cast("bigint") * 86400 + int(offset.total_seconds())
            ),
        )
        parts.append(alerts_from_stats(stats, detector, settings))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_counts(alerts: DataFrame, by: str) -> DataFrame:
    """Alerts per value of one column (anomaly_type or severity)."""
    return alerts.groupBy(by).agg(F.count(F.lit(1)).alias("alerts_count"))


def alert_trend(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct entities per (metric_date, anomaly_type, severity)."""
    return alerts.groupBy("metric_date", "anomaly_type", "severity").agg(
        F.count(F.lit(1)).alias("alerts_count"),
        F.count_distinct("entity_id").cast("bigint").alias("entities_count"),
    )


def first_write_wins(alerts: DataFrame) -> DataFrame:
    """One alert per key within a batch: the earliest detected_at wins."""
    w = Window.partitionBy(*ALERT_KEY).orderBy(F.col("detected_at").asc(), F.col("alert_id"))
    return alerts.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def cycle_range_stats(
    settled_days: DataFrame,
    recent_days: DataFrame,
    scored_days: DataFrame,
    detector: Detector,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Baselines as a cycle on day D+1 saw them, for every scored day D in a range.

    settled_days holds each date as its last refresh left it (used for dates D-30..D-2),
    recent_days each date as refreshed during the day after next (used for D-1), and
    scored_days each date as first seen the next day (the scored value). The three are
    stacked with a kind flag; one range window per entity computes count, mean and
    population variance of the settled dates, a second frame picks the D-1 value, and the
    two are merged with the pairwise update of mean and variance.
    """
    n = settings.baseline_days
    cols = [detector.entity, "date", *detector.values]

    def bounded(df: DataFrame, first: date, kind: str) -> DataFrame:
        return df.where(
            (F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last_day))
        ).select(*cols, F.lit(kind).alias("_kind"))

    lo = first_day - timedelta(days=n)
    stacked = (
        bounded(settled_days, lo, "settled")
        .unionByName(bounded(recent_days, first_day - timedelta(days=1), "recent"))
        .unionByName(bounded(scored_days, first_day, "scored"))
    )
    order = Window.partitionBy(detector.entity).orderBy(F.unix_date("date"))
    older = order.rangeBetween(-n, -2)
    yesterday = order.rangeBetween(-1, -1)
    is_settled = F.col("_kind") == "settled"
    is_recent = F.col("_kind") == "recent"
    n1 = F.count(F.when(is_settled, F.lit(1))).over(older)
    out = [F.col(c) for c in cols] + [F.col("_kind"), n1.alias("_n1")]
    for x in detector.values:
        v = F.col(x).cast("double")
        out += [
            F.avg(F.when(is_settled, v)).over(older).alias(f"_m1__{x}"),
            F.var_pop(F.when(is_settled, v)).over(older).alias(f"_v1__{x}"),
            F.max(F.when(is_recent, v)).over(yesterday).alias(f"_x2__{x}"),
        ]
    has_recent = F.max(F.when(is_recent, F.lit(1))).over(yesterday)
    out.append(F.coalesce(has_recent, F.lit(0)).alias("_has_recent"))
    framed = stacked.select(*out).where(F.col("_kind") == "scored")
    has = F.col("_has_recent") == 1
    stats = [F.col(c) for c in cols]
    for x in detector.values:
        mean, std = merge_one(F.col("_n1"), F.col(f"_m1__{x}"), F.col(f"_v1__{x}"), F.col(f"_x2__{x}"), has)
        stats += [mean.alias(f"mean__{x}"), std.alias(f"std__{x}")]
    n_total = F.col("_n1") + F.col("_has_recent")
    return framed.select(*stats, n_total.alias("days_count")).where(
        (F.col("date") >= F.lit(first_day)) & (F.col("days_count") >= settings.min_history_days)
    )


def merge_one(n1: Column, m1: Column, v1: Column, x2: Column, has_x2: Column) -> tuple[Column, Column]:
    """Mean and population std of n1 values (mean m1, variance v1) plus, if has_x2, x2.

    The pairwise update: delta = x2 - m1, mean = m1 + delta / n, M2 = v1 n1 + delta^2 n1 / n.
    """
    n = (n1 + F.when(has_x2, F.lit(1)).otherwise(F.lit(0))).cast("double")
    m1z = F.coalesce(m1, F.lit(0.0))
    v1z = F.coalesce(v1, F.lit(0.0))
    delta = x2.cast("double") - m1z
    mean = F.when(has_x2, m1z + delta / n).otherwise(m1)
    m2 = v1z * n1 + F.when(has_x2, delta * delta * n1 / n).otherwise(F.lit(0.0))
    std = F.when(n > 0, F.sqrt(F.greatest(m2 / n, F.lit(0.0))))
    return mean, std


def settled_history(
    settled_days: DataFrame, anchors: DataFrame, detector: Detector, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, mean and variance of each value over dates D-30..D-2, per (entity, D) anchor."""
    n = settings.baseline_days
    values = detector.values
    h = settled_days.select(detector.entity, "date", *values, F.lit(True).alias("_h"))
    a = anchors.select(
        detector.entity,
        F.col("metric_date").alias("date"),
        *[F.lit(None).cast("double").alias(x) for x in values],
        F.lit(False).alias("_h"),
    )
    w = Window.partitionBy(detector.entity).orderBy(F.unix_date("date")).rangeBetween(-n, -2)
    out = [F.col(detector.entity), F.col("date").alias("metric_date"), F.col("_h")]
    out.append(F.count(F.when(F.col("_h"), F.lit(1))).over(w).alias("_n1"))
    for x in values:
        v = F.when(F.col("_h"), F.col(x).cast("double"))
        out += [F.avg(v).over(w).alias(f"_m1__{x}"), F.var_pop(v).over(w).alias(f"_v1__{x}")]
    return h.unionByName(a).select(*out).where(~F.col("_h")).drop("_h")


def cycle_alerts(
    tick_states: DataFrame, history: DataFrame, detector: Detector, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alerts each cycle tick would raise, keeping per key the first tick that raises it.

    tick_states carries entity, metric_date, tick (microseconds), the scored values x and
    the D-1 values prev__x with their _exists flags.
    """
    joined = tick_states.withColumnRenamed("entity", detector.entity).join(
        history, [detector.entity, "metric_date"], "left"
    )
    n1 = F.coalesce(F.col("_n1"), F.lit(0))
    has = F.coalesce(F.col("prev___exists"), F.lit(False))
    cols = [F.col(detector.entity), F.col("metric_date"), F.timestamp_micros(F.col("tick")).alias("detected_at")]
    for x in detector.values:
        mean, std = merge_one(n1, F.col(f"_m1__{x}"), F.col(f"_v1__{x}"), F.col(f"prev__{x}"), has)
        cols += [F.col(x), mean.alias(f"mean__{x}"), std.alias(f"std__{x}")]
    days = n1 + F.when(has, F.lit(1)).otherwise(F.lit(0))
    stats = joined.where(F.col("_exists") & (days >= settings.min_history_days)).select(*cols)
    fired = alerts_from_stats(stats, detector, settings)
    w = Window.partitionBy(*ALERT_KEY).orderBy("detected_at")
    return fired.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
