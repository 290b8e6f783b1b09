"""When the metric of an alert was back to normal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.operators.detect import ALERT_KEY, Detector, range_stats, rule_scores

_SERIES = ("anomaly_type", "entity_id", "metric_name")


def normal_days(
    entity_days: DataFrame, detector: Detector, first_day: date, last_day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Days on which a metric has a score and its rule does not fire."""
    stats = range_stats(entity_days, detector, first_day, last_day, settings)
    scores = rule_scores(stats, detector, settings, "date")
    return scores.where(F.col("z").isNotNull() & ~F.col("fires")).select(
        F.lit(detector.anomaly_type).alias("anomaly_type"), "entity_id", "metric_name", "date"
    )


def resolved_dates(alerts: DataFrame, normal: DataFrame) -> DataFrame:
    """The first normal day after each alert, by alert key; alerts without one give no row.

    Alerts and normal days are stacked, so each series is read once by a window of at most two
    rows per day.
    """
    stacked = alerts.select(*_SERIES, F.col("metric_date").alias("date"), F.lit(False).alias("normal")).unionByName(
        normal.select(*_SERIES, "date", F.lit(True).alias("normal"))
    )
    later = Window.partitionBy(*_SERIES).orderBy(F.unix_date("date")).rangeBetween(1, Window.unboundedFollowing)
    first = F.min(F.when(F.col("normal"), F.col("date"))).over(later)
    return (
        stacked.select(*_SERIES, F.col("date").alias("metric_date"), "normal", first.alias("resolved_date"))
        .where(~F.col("normal") & F.col("resolved_date").isNotNull())
        .select(*ALERT_KEY, "resolved_date")
    )
