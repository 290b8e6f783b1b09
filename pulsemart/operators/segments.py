"""Turnover by the segment and region a business had when it made the payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import INFLOW, OUTFLOW
from pulsemart.functions import money_sum, utc_date
from pulsemart.operators.marts import successful


def version_periods(registry: DataFrame, columns: list[str]) -> DataFrame:
    """Registry versions with the period [valid_from, valid_to) in which each is in force.

    The earliest version of a business also covers all time before it (valid_from is NULL), and
    the newest has no end (valid_to is NULL). Copies of a version count once.
    """
    versions = registry.groupBy("business_id", "updated_at").agg(
        F.max(F.struct(*columns)).alias("_version")
    )
    by_time = Window.partitionBy("business_id").orderBy("updated_at")
    return versions.select(
        "business_id",
        "_version.*",
        F.when(F.lag("updated_at").over(by_time).isNotNull(), F.col("updated_at")).alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
    )


def segment_turnover(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Successful payments per UTC month, segment and region; '' where the registry names none.

    Every payment meets exactly one version, so the join neither drops nor repeats rows. Sums are
    taken per business first, which spreads a large segment over many tasks.
    """
    periods = version_periods(registry, ["segment", "region"]).withColumnRenamed("business_id", "_id")
    at = F.col("operation_time")
    in_force = (
        (F.col("business_id") == F.col("_id"))
        & (F.col("valid_from").isNull() | (at >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    keys = ["month", "segment", "region"]
    amount = F.col("amount")
    return (
        successful(tx)
        .join(periods, in_force, "left")
        .groupBy(
            F.trunc(utc_date("operation_time"), "month").alias("month"),
            F.coalesce("segment", F.lit("")).alias("segment"),
            F.coalesce("region", F.lit("")).alias("region"),
            "business_id",
        )
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            money_sum(F.when(F.col("direction") == INFLOW, amount)).alias("inflow_sum"),
            money_sum(F.when(F.col("direction") == OUTFLOW, amount)).alias("outflow_sum"),
        )
        .groupBy(*keys)
        .agg(
            F.count("business_id").alias("business_count"),
            F.sum("tx_count").alias("tx_count"),
            money_sum("inflow_sum").alias("inflow_sum"),
            money_sum("outflow_sum").alias("outflow_sum"),
        )
    )
