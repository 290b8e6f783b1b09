"""All-time profiles per entity, over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import (
    CANCEL,
    EXIT_WITHOUT_ACTION,
    IDLE,
    INFLOW,
    OUTFLOW,
    PURCHASE,
    RAGE_CLICK,
    SESSION_START,
    UI_ERROR,
)
from pulsemart.functions import count_where, exact_mean, money_sum
from pulsemart.operators.marts import successful


def _is(col: str, value: str):
    return F.col(col) == F.lit(value)


def business_profile(tx: DataFrame) -> DataFrame:
    """Turnover profile per business from successful transactions."""
    amount = F.col("amount")
    return (
        successful(tx)
        .groupBy("business_id")
        .agg(
            exact_mean(amount).alias("avg_amount"),
            count_where(_is("direction", INFLOW)).alias("inflow_count"),
            count_where(_is("direction", OUTFLOW)).alias("outflow_count"),
            money_sum(F.when(_is("direction", INFLOW), amount)).alias("inflow_sum"),
            money_sum(F.when(_is("direction", OUTFLOW), amount)).alias("outflow_sum"),
            F.count_distinct("counterparty_id").cast("bigint").alias("unique_counterparties"),
            money_sum(F.when(F.col("is_cash_withdrawal") == 1, amount)).alias(
                "cash_withdrawal_sum"
            ),
            exact_mean("balance_after").alias("balance_avg"),
        )
    )


def service_profile(events: DataFrame) -> DataFrame:
    """Event counts per (client, service)."""
    return events.groupBy("client_id", "service_id").agg(
        count_where(_is("event_type", SESSION_START)).alias("session_count"),
        F.count(F.lit(1)).alias("event_count"),
        count_where(_is("event_type", PURCHASE)).alias("tx_count"),
        count_where(_is("event_type", CANCEL)).alias("cancel_count"),
    )


def friction_profile(ux: DataFrame) -> DataFrame:
    """Friction-signal counts per client, by signal type."""
    return ux.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("friction_count"),
        count_where(_is("event_type", RAGE_CLICK)).alias("rage_click"),
        count_where(_is("event_type", IDLE)).alias("idle"),
        count_where(_is("event_type", UI_ERROR)).alias("ui_error"),
        count_where(_is("event_type", EXIT_WITHOUT_ACTION)).alias("exit_without"),
    )


def session_profile(sessions: DataFrame) -> DataFrame:
    """Funnel sessions, completions and mean duration per client."""
    return sessions.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        count_where(F.col("is_completed") == 1).alias("completed"),
        exact_mean("duration_sec").alias("avg_duration"),
    )


def friction_session_profile(ux: DataFrame, sessions: DataFrame) -> DataFrame:
    """The friction profile with the client's session profile attached (left join)."""
    return friction_profile(ux).join(session_profile(sessions), "client_id", "left")
