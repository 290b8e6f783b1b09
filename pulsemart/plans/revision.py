"""Correction of stored alerts after late rows have changed the days they judge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_SETTINGS, Settings
from pulsemart.operators.detect import ALERT_KEY
from pulsemart.plans import jobs
from pulsemart.plans.alerts import run_detect_range
from pulsemart.plans.replay import replay_every_cycle
from pulsemart.sources import MartStore, RawTables

FIGURES = ("metric_value", "baseline_mean", "baseline_std", "deviation_sigma", "severity")
#: What a stored alert keeps when its figures change.
KEPT = ("detected_at", "is_resolved")


def revise_alerts(store: MartStore, judged: DataFrame, first: date, last: date) -> DataFrame:
    """Bring the stored alerts of [first, last] into line with those judged now; return what differs.

    Alerts are added, changed or withdrawn. One that stays keeps the time it was detected and whether it
    is resolved. Only the span of dates that differ is written; a second call returns nothing.
    """
    key = list(ALERT_KEY)
    judged = judged.checkpoint(eager=True)
    stored = store.read_period("anomaly_alerts", first, last)
    new = judged.select(*key, F.struct(*FIGURES).alias("new"))
    old = stored.select(*key, F.struct(*FIGURES).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    differing = (
        new.join(old, key, "full")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *key, change.alias("change"), F.col("old.deviation_sigma").alias("old_sigma"), F.col("new.deviation_sigma").alias("new_sigma"),
            F.col("old.severity").alias("old_severity"), F.col("new.severity").alias("new_severity"),
        )
        .checkpoint(eager=True)
    )
    start, end = differing.agg(F.min("metric_date"), F.max("metric_date")).first()
    if start is not None:
        kept = stored.select(*key, *[F.col(x).alias(f"stored_{x}") for x in KEPT])
        revised = judged.join(kept, key, "left").withColumns({x: F.coalesce(f"stored_{x}", x) for x in KEPT})
        store.replace("anomaly_alerts", revised, start, end)
    return differing


def run_alert_revision_job(spark, source_dir, first_day: date = DEFAULT_RANGE_START, last_day: date = DEFAULT_RANGE_END,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the alerts that the five-minute cycles raised, then correct those that late rows made wrong."""
    store = jobs.new_store(spark, "revision")
    store.append_new("anomaly_alerts", replay_every_cycle(RawTables(spark, source_dir), first_day, last_day, settings=settings))
    return revise_alerts(store, run_detect_range(spark, source_dir, first_day, last_day, settings), first_day, last_day)
