"""Declared schemas of the raw feeds, the registry and every stored output table.

Raw feeds are read with these schemas instead of inference, so a file whose columns do
not match fails the read instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "decimal(18,2)": MONEY,
    "decimal(28,2)": T.DecimalType(28, 2),
}


def _schema(spec: str) -> T.StructType:
    """A StructType from 'name type, name type, ...' (all fields nullable)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw feeds (owned upstream).
BUSINESS_TRANSACTIONS = _schema(
    "transaction_id string, operation_time timestamp, business_id string, "
    "amount decimal(18,2), direction string, status string, counterparty_id string, "
    "is_cash_withdrawal int, balance_after decimal(18,2), payment_purpose string, "
    "loaded_at timestamp"
)
SERVICE_EVENTS = _schema(
    "event_id bigint, event_time timestamp, client_id string, service_id string, "
    "event_type string, amount decimal(18,2), platform string, loaded_at timestamp"
)
UX_EVENTS = _schema(
    "event_id bigint, event_time timestamp, client_id string, funnel_id string, "
    "event_type string, screen string, loaded_at timestamp"
)
FUNNEL_SESSIONS = _schema(
    "session_id string, start_time timestamp, client_id string, funnel_id string, "
    "is_completed int, duration_sec bigint, loaded_at timestamp"
)
SUPPORT_TICKETS = _schema(
    "ticket_id bigint, created_at timestamp, client_id string, is_ux_related int, "
    "channel string, subject string"
)
TICKET_ARRIVALS = _schema("ticket_id bigint, loaded_at timestamp")

# Registry snapshots (owned upstream), one row per version.
BUSINESS_CLIENTS = _schema(
    "business_id string, company_name string, inn string, industry string, segment string, "
    "region string, tax_regime string, current_tariff string, is_active boolean, "
    "updated_at timestamp"
)
RETAIL_CLIENTS = _schema(
    "client_id string, full_name string, segment string, region string, "
    "primary_product string, subscription_plan string, is_active boolean, updated_at timestamp"
)
ECOSYSTEM_SERVICES = _schema(
    "service_id string, service_name string, service_type string, is_active boolean, "
    "updated_at timestamp"
)
FUNNEL_DEFINITIONS = _schema(
    "funnel_id string, funnel_name string, service_id string, target_event string, "
    "benchmark_duration_sec bigint, is_active boolean, updated_at timestamp"
)

RAW_TABLES: dict[str, T.StructType] = {
    "business_transactions": BUSINESS_TRANSACTIONS,
    "service_events": SERVICE_EVENTS,
    "ux_events": UX_EVENTS,
    "funnel_sessions": FUNNEL_SESSIONS,
    "support_tickets": SUPPORT_TICKETS,
    "ticket_arrivals": TICKET_ARRIVALS,
    "business_clients": BUSINESS_CLIENTS,
    "retail_clients": RETAIL_CLIENTS,
    "ecosystem_services": ECOSYSTEM_SERVICES,
    "funnel_definitions": FUNNEL_DEFINITIONS,
}

# Output tables.
DAILY_TURNOVER = _schema(
    "date date, business_id string, inflow_sum decimal(18,2), outflow_sum decimal(18,2), "
    "inflow_count bigint, outflow_count bigint, tx_count bigint, avg_tx_amount decimal(18,2), "
    "unique_counterparties bigint, active_day int, cash_withdrawal_sum decimal(18,2), "
    "balance_avg decimal(18,2), balance_min decimal(18,2), balance_volatility decimal(18,2)"
)
MONTHLY_TURNOVER = _schema(
    "month date, business_id string, inflow_sum decimal(18,2), outflow_sum decimal(18,2), "
    "tx_count bigint, avg_balance decimal(18,2), unique_counterparties bigint"
)
DAILY_SERVICE_USAGE = _schema(
    "date date, client_id string, service_id string, session_count bigint, "
    "event_count bigint, tx_sum double, tx_count bigint, cancel_count bigint"
)
MONTHLY_SERVICE_USAGE = _schema(
    "month date, client_id string, service_id string, active_days bigint, "
    "session_count bigint, tx_sum double, unique_services_used bigint"
)
DAILY_FRICTION_STATS = _schema(
    "date date, client_id string, funnel_id string, friction_event_count bigint, "
    "rage_click_count bigint, idle_count bigint, ui_error_count bigint, "
    "exit_without_action_count bigint, session_count bigint, completed_session_count bigint, "
    "funnel_success_rate double, avg_task_duration_sec double, ux_tickets_count bigint, "
    "is_active_day int"
)


def _baseline_schema(entity: str) -> T.StructType:
    return _schema(
        f"{entity} string, baseline_period string, metric string, mean_value double, "
        "std_deviation double, p25 double, p75 double, calculated_at timestamp"
    )


BUSINESS_BASELINE = _baseline_schema("business_id")
CLIENT_SERVICE_BASELINE = _baseline_schema("client_id")
CLIENT_FRICTION_BASELINE = _baseline_schema("client_id")

ANOMALY_ALERTS = _schema(
    "alert_id string, detected_at timestamp, anomaly_type string, entity_type string, "
    "entity_id string, metric_name string, metric_value double, baseline_mean double, "
    "baseline_std double, deviation_sigma double, severity string, details string, "
    "is_resolved int, metric_date date"
)

DIM_BUSINESSES = _schema(
    "business_id string, company_name string, inn string, industry string, segment string, "
    "region string, tax_regime string, current_tariff string, is_active int, synced_at timestamp"
)
DIM_CLIENTS = _schema(
    "client_id string, full_name string, segment string, region string, "
    "primary_product string, subscription_plan string, is_active int, synced_at timestamp"
)
DIM_SERVICES = _schema(
    "service_id string, service_name string, service_type string, is_active int, "
    "synced_at timestamp"
)
DIM_FUNNELS = _schema(
    "funnel_id string, funnel_name string, service_id string, target_event string, "
    "benchmark_duration_sec bigint, is_active int, synced_at timestamp"
)

TRANSACTION_QUARANTINE = _schema(
    "transaction_id string, loaded_at timestamp, business_id string, "
    "operation_time timestamp, reason string"
)
SERVICE_EVENT_QUARANTINE = _schema(
    "event_id bigint, loaded_at timestamp, client_id string, event_time timestamp, "
    "reason string"
)
DIMS_SYNC_LOG = _schema("dim_table string, rows_synced bigint, synced_at timestamp")
STREAM_PROGRESS = _schema("stream string, arrived_date date")

# What the monthly marts add up from: sums of each run's arrivals, and which run saw a part first.
MONTHLY_TURNOVER_SUMS = _schema(
    "month date, business_id string, run_date date, inflow_sum decimal(28,2), "
    "outflow_sum decimal(28,2), tx_count bigint, balance_sum decimal(28,2), balance_count bigint, "
    "new_parts bigint"
)
MONTHLY_TURNOVER_SEEN = _schema("month date, business_id string, part string, run_date date")
MONTHLY_USAGE_SUMS = _schema(
    "month date, client_id string, service_id string, run_date date, session_count bigint, "
    "purchase_sum decimal(28,2), new_parts bigint"
)
MONTHLY_USAGE_SEEN = _schema(
    "month date, client_id string, service_id string, part string, run_date date"
)

# Daily summaries of payments, with sketches that merge over any range of dates.
DAILY_COUNTERPARTIES = _schema("date date, business_id string, tx_count bigint, counterparties binary")
DAILY_PAYMENT_SIZES = _schema(
    "date date, business_id string, direction string, tx_count bigint, sizes binary"
)

# Streamed transactions, stored once each, and those waiting to be merged.
ARRIVED_TRANSACTIONS = T.StructType([*BUSINESS_TRANSACTIONS, *_schema("load_date date")])


def _history_schema(dimension: T.StructType) -> T.StructType:
    """A dimension's columns with the period in which they held; valid_to is NULL while they do."""
    return T.StructType([*[f for f in dimension if f.name != "synced_at"], *_schema("valid_from date, valid_to date")])


@dataclass(frozen=True)
class TableSpec:
    """How an output table is stored.

    keys: the columns that identify a row; an upsert replaces rows by these.
    partition: the storage partition column, derived from `period` (a date column)
        as 'month' (yyyymm int) or 'year' (yyyy int); None for unpartitioned tables.
    by_period: also partition by the period column itself inside each month or year,
        so an upsert of a few days (or months) rewrites only those folders.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    period: str | None = None
    partition: str | None = None
    by_period: bool = False


OUTPUT_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "daily_turnover", DAILY_TURNOVER, ("date", "business_id"), "date", "month", True
        ),
        TableSpec(
            "monthly_turnover", MONTHLY_TURNOVER, ("month", "business_id"), "month", "year", True
        ),
        TableSpec(
            "daily_service_usage", DAILY_SERVICE_USAGE, ("date", "client_id", "service_id"),
            "date", "month", True,
        ),
        TableSpec(
            "monthly_service_usage", MONTHLY_SERVICE_USAGE,
            ("month", "client_id", "service_id"), "month", "year", True,
        ),
        TableSpec(
            "daily_friction_stats", DAILY_FRICTION_STATS, ("date", "client_id", "funnel_id"),
            "date", "month", True,
        ),
        TableSpec(
            "business_baseline", BUSINESS_BASELINE,
            ("business_id", "baseline_period", "metric"),
        ),
        TableSpec(
            "client_service_baseline", CLIENT_SERVICE_BASELINE,
            ("client_id", "baseline_period", "metric"),
        ),
        TableSpec(
            "client_friction_baseline", CLIENT_FRICTION_BASELINE,
            ("client_id", "baseline_period", "metric"),
        ),
        TableSpec(
            "anomaly_alerts", ANOMALY_ALERTS,
            ("metric_date", "anomaly_type", "entity_id", "metric_name"), "metric_date", "month",
        ),
        TableSpec("dim_businesses", DIM_BUSINESSES, ("business_id",)),
        TableSpec("dim_clients", DIM_CLIENTS, ("client_id",)),
        TableSpec("dim_services", DIM_SERVICES, ("service_id",)),
        TableSpec("dim_funnels", DIM_FUNNELS, ("funnel_id",)),
    ]
}

# The thirteen tables a fresh deployment creates, in reporting order.
SERVICE_TABLES: tuple[str, ...] = tuple(OUTPUT_TABLES)

AUXILIARY_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "transaction_quarantine", TRANSACTION_QUARANTINE,
            ("transaction_id", "loaded_at", "reason"),
        ),
        TableSpec(
            "service_event_quarantine", SERVICE_EVENT_QUARANTINE,
            ("event_id", "loaded_at", "reason"),
        ),
        TableSpec("dims_sync_log", DIMS_SYNC_LOG, ("dim_table",)),
        TableSpec("stream_progress", STREAM_PROGRESS, ("stream",)),
        TableSpec(
            "monthly_turnover_sums", MONTHLY_TURNOVER_SUMS, ("month", "business_id", "run_date"),
            "month", "year", True,
        ),
        TableSpec(
            "monthly_turnover_seen", MONTHLY_TURNOVER_SEEN, ("month", "business_id", "part"),
            "month", "year", True,
        ),
        TableSpec(
            "monthly_service_usage_sums", MONTHLY_USAGE_SUMS,
            ("month", "client_id", "service_id", "run_date"), "month", "year", True,
        ),
        TableSpec(
            "monthly_service_usage_seen", MONTHLY_USAGE_SEEN,
            ("month", "client_id", "service_id", "part"), "month", "year", True,
        ),
        TableSpec(
            "daily_counterparties", DAILY_COUNTERPARTIES, ("date", "business_id"), "date", "month", True
        ),
        TableSpec(
            "daily_payment_sizes", DAILY_PAYMENT_SIZES, ("date", "business_id", "direction"),
            "date", "month", True,
        ),
        *[
            TableSpec(name, ARRIVED_TRANSACTIONS, ("transaction_id", "loaded_at"), "load_date", "month", True)
            for name in ("unique_transactions", "transaction_repairs")
        ],
        TableSpec(
            "dim_businesses_history", _history_schema(DIM_BUSINESSES), ("business_id", "valid_from"),
            "valid_from", "month",
        ),
        TableSpec(
            "dim_clients_history", _history_schema(DIM_CLIENTS), ("client_id", "valid_from"),
            "valid_from", "month",
        ),
    ]
}


def table_spec(name: str) -> TableSpec:
    if name in OUTPUT_TABLES:
        return OUTPUT_TABLES[name]
    return AUXILIARY_TABLES[name]
