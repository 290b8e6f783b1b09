"""Daily and monthly marts over the raw feeds.

Each mart is one grouped aggregate. Spark runs it as a partial aggregate on the map
side and a final aggregate after one shuffle on the grouping keys, so a hot entity
costs one partial row per task, not a skewed partition.

Every input row counts, redelivered copies included: the marts reproduce what the
feed delivered. Use the dedupe operators first for one row per id.
"""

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
    SUCCESS,
    UI_ERROR,
    ZERO_UUID,
)
from pulsemart.functions import (
    count_where,
    exact_mean,
    money_from_double,
    money_sum,
    python_round,
    safe_ratio,
    utc_date,
)


def successful(tx: DataFrame) -> DataFrame:
    """Transactions whose status is exactly the success value (case and spaces matter)."""
    return tx.where(F.col("status") == F.lit(SUCCESS))


def ux_related(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("is_ux_related") == 1)


def funnel_or_none(c: str = "funnel_id"):
    """A missing funnel becomes the zero UUID, so NULL and zero-UUID rows group together."""
    return F.coalesce(F.col(c), F.lit(ZERO_UUID))


def _is(col: str, value: str):
    return F.col(col) == F.lit(value)


def daily_turnover(tx: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Twelve cash-flow and balance measures per (UTC date, business) of successful rows.

    extra_keys adds grouping columns in front (for example a replay run), so several
    versions of the mart come out of one aggregate.
    """
    amount = F.col("amount")
    balance = F.col("balance_after")
    return (
        successful(tx)
        .groupBy(*extra_keys, utc_date("operation_time").alias("date"), "business_id")
        .agg(
            money_sum(F.when(_is("direction", INFLOW), amount)).alias("inflow_sum"),
            money_sum(F.when(_is("direction", OUTFLOW), amount)).alias("outflow_sum"),
            count_where(_is("direction", INFLOW)).alias("inflow_count"),
            count_where(_is("direction", OUTFLOW)).alias("outflow_count"),
            F.count(F.lit(1)).alias("tx_count"),
            exact_mean(amount).alias("_avg_amount"),
            F.count_distinct("counterparty_id").alias("unique_counterparties"),
            money_sum(F.when(F.col("is_cash_withdrawal") == 1, amount)).alias(
                "cash_withdrawal_sum"
            ),
            exact_mean(balance).alias("_balance_avg"),
            F.min(balance).alias("_balance_min"),
            F.stddev_pop(balance.cast("double")).alias("_balance_std"),
        )
        .select(
            *extra_keys,
            "date",
            "business_id",
            "inflow_sum",
            "outflow_sum",
            "inflow_count",
            "outflow_count",
            "tx_count",
            F.coalesce(money_from_double("_avg_amount"), F.lit(0).cast("decimal(18,2)")).alias(
                "avg_tx_amount"
            ),
            F.col("unique_counterparties").cast("bigint"),
            F.lit(1).alias("active_day"),
            "cash_withdrawal_sum",
            F.coalesce(money_from_double("_balance_avg"), F.lit(0).cast("decimal(18,2)")).alias(
                "balance_avg"
            ),
            F.coalesce(F.col("_balance_min"), F.lit(0)).cast("decimal(18,2)").alias("balance_min"),
            F.coalesce(money_from_double("_balance_std"), F.lit(0).cast("decimal(18,2)")).alias(
                "balance_volatility"
            ),
        )
    )


def monthly_turnover(tx: DataFrame) -> DataFrame:
    """Turnover per (UTC month, business), from raw rows: distinct counterparties are monthly."""
    amount = F.col("amount")
    return (
        successful(tx)
        .groupBy(F.trunc(utc_date("operation_time"), "month").alias("month"), "business_id")
        .agg(
            money_sum(F.when(_is("direction", INFLOW), amount)).alias("inflow_sum"),
            money_sum(F.when(_is("direction", OUTFLOW), amount)).alias("outflow_sum"),
            F.count(F.lit(1)).alias("tx_count"),
            exact_mean("balance_after").alias("_avg_balance"),
            F.count_distinct("counterparty_id").alias("unique_counterparties"),
        )
        .select(
            "month",
            "business_id",
            "inflow_sum",
            "outflow_sum",
            "tx_count",
            F.coalesce(money_from_double("_avg_balance"), F.lit(0).cast("decimal(18,2)")).alias(
                "avg_balance"
            ),
            F.col("unique_counterparties").cast("bigint"),
        )
    )


def _purchase_sum():
    return F.coalesce(
        F.sum(F.when(_is("event_type", PURCHASE), F.col("amount"))), F.lit(0)
    ).cast("double")


def daily_service_usage(events: DataFrame) -> DataFrame:
    """Sessions, events, purchases and cancels per (UTC date, client, service)."""
    return events.groupBy(
        utc_date("event_time").alias("date"), "client_id", "service_id"
    ).agg(
        count_where(_is("event_type", SESSION_START)).alias("session_count"),
        F.count(F.lit(1)).alias("event_count"),
        _purchase_sum().alias("tx_sum"),
        count_where(_is("event_type", PURCHASE)).alias("tx_count"),
        count_where(_is("event_type", CANCEL)).alias("cancel_count"),
    )


def monthly_service_usage(events: DataFrame) -> DataFrame:
    """Active days, sessions and spend per (UTC month, client, service).

    unique_services_used counts services inside a group keyed by service, so it is 1;
    the meaningful per-client count is in client_day_usage.
    """
    day = utc_date("event_time")
    return events.groupBy(
        F.trunc(day, "month").alias("month"), "client_id", "service_id"
    ).agg(
        F.count_distinct(day).cast("bigint").alias("active_days"),
        count_where(_is("event_type", SESSION_START)).alias("session_count"),
        _purchase_sum().alias("tx_sum"),
        F.lit(1).cast("bigint").alias("unique_services_used"),
    )


def daily_ux_events(ux: DataFrame) -> DataFrame:
    """Friction-signal counts per (UTC date, client, funnel), by signal type."""
    return ux.groupBy(
        utc_date("event_time").alias("date"), "client_id", funnel_or_none().alias("funnel_id")
    ).agg(
        F.count(F.lit(1)).alias("friction_event_count"),
        count_where(_is("event_type", RAGE_CLICK)).alias("rage_click_count"),
        count_where(_is("event_type", IDLE)).alias("idle_count"),
        count_where(_is("event_type", UI_ERROR)).alias("ui_error_count"),
        count_where(_is("event_type", EXIT_WITHOUT_ACTION)).alias("exit_without_action_count"),
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, completions and mean duration per (UTC start date, client, funnel)."""
    return sessions.groupBy(
        utc_date("start_time").alias("date"), "client_id", funnel_or_none().alias("funnel_id")
    ).agg(
        F.count(F.lit(1)).alias("session_count"),
        count_where(F.col("is_completed") == 1).alias("completed_session_count"),
        exact_mean("duration_sec").alias("avg_task_duration_sec"),
    )


def daily_ux_tickets(tickets: DataFrame) -> DataFrame:
    """UX-related support tickets per (UTC date, client)."""
    return (
        ux_related(tickets)
        .groupBy(utc_date("created_at").alias("date"), "client_id")
        .agg(F.count(F.lit(1)).alias("ux_tickets_count"))
    )


_UX_COUNTS = (
    "friction_event_count",
    "rage_click_count",
    "idle_count",
    "ui_error_count",
    "exit_without_action_count",
)


def combine_friction(ux_daily: DataFrame, sessions_daily: DataFrame, tickets_daily: DataFrame):
    """Join the three daily friction inputs into the per-funnel friction mart.

    Keys come from UX events or sessions (full outer join); ticket-only client-days give
    no row, and the client-day ticket count repeats on every funnel row of that day.
    """
    keys = ["date", "client_id", "funnel_id"]
    joined = ux_daily.join(sessions_daily, keys, "full").join(
        tickets_daily, ["date", "client_id"], "left"
    )
    sessions = F.coalesce(F.col("session_count"), F.lit(0))
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _UX_COUNTS],
        sessions.cast("bigint").alias("session_count"),
        F.coalesce(F.col("completed_session_count"), F.lit(0)).cast("bigint").alias(
            "completed_session_count"
        ),
        python_round(safe_ratio("completed_session_count", sessions), 4).alias(
            "funnel_success_rate"
        ),
        F.coalesce(python_round("avg_task_duration_sec", 2), F.lit(0.0)).alias(
            "avg_task_duration_sec"
        ),
        F.coalesce(F.col("ux_tickets_count"), F.lit(0)).cast("bigint").alias("ux_tickets_count"),
        F.lit(1).alias("is_active_day"),
    )


def daily_friction_stats(ux: DataFrame, sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Daily friction mart per (date, client, funnel) from the three raw feeds."""
    return combine_friction(daily_ux_events(ux), daily_sessions(sessions), daily_ux_tickets(tickets))


def approx_daily_counterparties(tx: DataFrame, log2_cells: int = 12) -> DataFrame:
    """Daily distinct counterparties per business, estimated with HyperLogLog sketches.

    A sketch grows with the counterparties of its group up to a fixed size, and partial
    sketches merge across tasks, so quiet businesses cost little and a hot one never
    gathers its ids in one place. With 2**12 cells the standard error is below 2%, and
    small groups are counted exactly.
    """
    return (
        successful(tx)
        .groupBy(utc_date("operation_time").alias("date"), "business_id")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("counterparty_id", log2_cells)).alias(
                "approx_counterparties"
            ),
        )
    )
