"""Entities that have been silent for longer than their own habits explain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.functions import python_round
from pulsemart.operators.detect import severity


def silent_entities(
    active_days: DataFrame, entity: str, entity_type: str, as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the days since each entity was last active against the gaps between its active days.

    active_days has one row per entity and date. Only dates before as_of count, and an entity
    needs settings.min_history_days gaps. One with equal gaps has no spread and gives no row.
    """
    before = F.lit(as_of)
    by_date = Window.partitionBy(entity).orderBy("date")
    gap = F.date_diff("date", F.lag("date").over(by_date))
    habits = (
        active_days.where(F.col("date") < before)
        .select(F.col(entity).alias("entity_id"), "date", gap.alias("gap"))
        .groupBy("entity_id")
        .agg(
            F.max("date").alias("last_active_date"),
            F.count("gap").alias("gaps"),
            F.avg("gap").alias("mean_gap"),
            F.stddev_pop("gap").alias("std_gap"),
        )
        .where((F.col("gaps") >= settings.min_history_days) & (F.col("std_gap") >= settings.min_std))
        .withColumn("silent_days", F.date_diff(before, "last_active_date").cast("bigint"))
        .withColumn("deviation_sigma", (F.col("silent_days") - F.col("mean_gap")) / F.col("std_gap"))
    )
    compared = python_round("deviation_sigma", settings.compare_places)
    return habits.where(compared >= settings.sigma).select(
        F.lit(entity_type).alias("entity_type"),
        "entity_id",
        "last_active_date",
        "silent_days",
        "mean_gap",
        "std_gap",
        "deviation_sigma",
        severity(compared).alias("severity"),
    )
