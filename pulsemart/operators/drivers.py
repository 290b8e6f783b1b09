"""Which counterparties, services or funnels account for an alert."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, INFLOW, Settings
from pulsemart.functions import python_round, utc_date
from pulsemart.operators.baselines import history_dates
from pulsemart.operators.detect import ALERT_KEY
from pulsemart.operators.marts import successful

_PART = ["entity_id", "date", "part_id"]


def part_days(transactions: DataFrame, daily_usage: DataFrame, friction: DataFrame) -> DataFrame:
    """What each part adds to an entity's day, for the metrics that add up over parts.

    Returns entity_id, date, part_id, metric_name and amount. Parts are counterparties (those without an id
    are one, ''), services and funnels.
    """
    paid = successful(transactions).groupBy(
        F.col("business_id").alias("entity_id"), utc_date("operation_time").alias("date"), F.coalesce("counterparty_id", F.lit("")).alias("part_id")
    ).agg(F.sum(F.when(F.col("direction") == INFLOW, F.col("amount")).otherwise(0)).cast("double").alias("inflow_sum"), F.count(F.lit(1)).cast("double").alias("tx_count"))
    used = daily_usage.select(
        F.col("client_id").alias("entity_id"), "date", F.col("service_id").alias("part_id"),
        F.col("session_count").cast("double").alias("session_count"), F.lit(1.0).alias("unique_services_used"),
    )
    hindered = friction.select(
        F.col("client_id").alias("entity_id"), "date", F.col("funnel_id").alias("part_id"), F.col("friction_event_count").cast("double").alias("friction_event_count")
    )
    longs = [x.unpivot(_PART, [c for c in x.columns if c not in _PART], "metric_name", "amount") for x in (paid, used, hindered)]
    return reduce(DataFrame.unionByName, longs)


def alert_drivers(alerts: DataFrame, parts: DataFrame, as_of: date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Split each alert's departure from its mean over the parts of the entity's day.

    A part's usual value is its total over the history divided by the entity's days with rows, so the
    contributions of all parts add up to the alert's value less its mean. Only parts of alerted entities
    are summed.
    """
    first, last = history_dates(as_of, settings.baseline_days)
    scored = as_of - timedelta(days=1)
    alerted = alerts.select(*ALERT_KEY)
    own = parts.where(F.col("date").between(F.lit(first), F.lit(scored))).join(alerted, ["entity_id", "metric_name"])
    past = F.col("date") <= F.lit(last)
    days = own.groupBy(*ALERT_KEY).agg(F.count_distinct(F.when(past, F.col("date"))).alias("days"))
    sums = own.groupBy(*ALERT_KEY, "part_id").agg(
        F.sum(F.when(past, 0.0).otherwise(F.col("amount"))).alias("day_value"), F.sum(F.when(past, F.col("amount")).otherwise(0.0)).alias("total")
    )
    usual = F.col("total") / F.col("days")
    found = sums.join(days, list(ALERT_KEY)).select(*ALERT_KEY, "part_id", "day_value", usual.alias("usual_value")).where("day_value <> 0 OR usual_value <> 0")
    return found.select(
        *ALERT_KEY, "part_id", *[python_round(x, 4).alias(x) for x in ("day_value", "usual_value")],
        python_round(F.col("day_value") - F.col("usual_value"), 4).alias("contribution"),
    )
