"""Independent DuckDB formulations of the jobs' results, used by the tests.

Each constant is plain SQL over the raw tables registered as views under their names
(business_transactions, service_events, ux_events, funnel_sessions, support_tickets,
business_clients, retail_clients, ecosystem_services, funnel_definitions), with the
jobs' default parameters. They restate what each result means — row by row, with
joins and GROUP BY — without sharing code with the Spark plans.
"""

from __future__ import annotations

from datetime import date, timedelta

AS_OF = date(2025, 3, 20)
DETECTED_AT = "TIMESTAMPTZ '2025-03-20 00:05:00+00'"
SYNCED_AT = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
ZERO = "'00000000-0000-0000-0000-000000000000'"


def _d(x: date) -> str:
    return f"DATE '{x.isoformat()}'"


def utc_date(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


def py_round(x: str, n: int) -> str:
    return f"CAST(printf('%.{n}f', {x}) AS DOUBLE)"


def fmt(x: str, n: int) -> str:
    return f"printf('%.{n}f', {x})"


def money(x: str) -> str:
    return f"CAST(regexp_extract(printf('%.6f', {x}), '^(-?[0-9]+\\.[0-9]{{2}})', 1) AS DECIMAL(18,2))"


def mean(x: str) -> str:
    return f"(sum({x})::DOUBLE / NULLIF(count({x}), 0))"


def _ts_dates(c: str, first: date | None, last: date | None) -> str:
    conds = ["TRUE"]
    if first is not None:
        conds.append(f"{utc_date(c)} >= {_d(first)}")
    if last is not None:
        conds.append(f"{utc_date(c)} <= {_d(last)}")
    return " AND ".join(conds)


# Marts.


def daily_turnover_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {utc_date('operation_time')} AS date, business_id,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'приток'), 0) AS DECIMAL(18,2)) AS inflow_sum,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'отток'), 0) AS DECIMAL(18,2)) AS outflow_sum,
  CAST(count(*) FILTER (WHERE direction = 'приток') AS BIGINT) AS inflow_count,
  CAST(count(*) FILTER (WHERE direction = 'отток') AS BIGINT) AS outflow_count,
  CAST(count(*) AS BIGINT) AS tx_count,
  coalesce({money(mean('amount'))}, 0.00::DECIMAL(18,2)) AS avg_tx_amount,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS unique_counterparties,
  1 AS active_day,
  CAST(coalesce(sum(amount) FILTER (WHERE is_cash_withdrawal = 1), 0) AS DECIMAL(18,2)) AS cash_withdrawal_sum,
  coalesce({money(mean('balance_after'))}, 0.00::DECIMAL(18,2)) AS balance_avg,
  coalesce(CAST(min(balance_after) AS DECIMAL(18,2)), 0.00::DECIMAL(18,2)) AS balance_min,
  coalesce({money('stddev_pop(balance_after::DOUBLE)')}, 0.00::DECIMAL(18,2)) AS balance_volatility
FROM business_transactions
WHERE status = 'успех' AND ({where})
GROUP BY 1, 2"""


DAILY_TURNOVER_SQL = daily_turnover_sql()

MONTHLY_TURNOVER_SQL = f"""
SELECT date_trunc('month', {utc_date('operation_time')})::DATE AS month, business_id,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'приток'), 0) AS DECIMAL(18,2)) AS inflow_sum,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'отток'), 0) AS DECIMAL(18,2)) AS outflow_sum,
  CAST(count(*) AS BIGINT) AS tx_count,
  coalesce({money(mean('balance_after'))}, 0.00::DECIMAL(18,2)) AS avg_balance,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS unique_counterparties
FROM business_transactions
WHERE status = 'успех'
GROUP BY 1, 2"""


def daily_service_usage_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {utc_date('event_time')} AS date, client_id, service_id,
  CAST(count(*) FILTER (WHERE event_type = 'session_start') AS BIGINT) AS session_count,
  CAST(count(*) AS BIGINT) AS event_count,
  CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS tx_sum,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE event_type = 'cancel') AS BIGINT) AS cancel_count
FROM service_events
WHERE {where}
GROUP BY 1, 2, 3"""


DAILY_SERVICE_USAGE_SQL = daily_service_usage_sql()

MONTHLY_SERVICE_USAGE_SQL = f"""
SELECT date_trunc('month', {utc_date('event_time')})::DATE AS month, client_id, service_id,
  CAST(count(DISTINCT {utc_date('event_time')}) AS BIGINT) AS active_days,
  CAST(count(*) FILTER (WHERE event_type = 'session_start') AS BIGINT) AS session_count,
  CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS tx_sum,
  CAST(count(DISTINCT service_id) AS BIGINT) AS unique_services_used
FROM service_events
GROUP BY 1, 2, 3"""


def daily_ux_events_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {utc_date('event_time')} AS date, client_id, coalesce(funnel_id, {ZERO}) AS funnel_id,
  CAST(count(*) AS BIGINT) AS friction_event_count,
  CAST(count(*) FILTER (WHERE event_type = 'rage_click') AS BIGINT) AS rage_click_count,
  CAST(count(*) FILTER (WHERE event_type = 'idle') AS BIGINT) AS idle_count,
  CAST(count(*) FILTER (WHERE event_type = 'ui_error') AS BIGINT) AS ui_error_count,
  CAST(count(*) FILTER (WHERE event_type = 'exit_without_action') AS BIGINT) AS exit_without_action_count
FROM ux_events
WHERE {where}
GROUP BY 1, 2, 3"""


def daily_sessions_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {utc_date('start_time')} AS date, client_id, coalesce(funnel_id, {ZERO}) AS funnel_id,
  CAST(count(*) AS BIGINT) AS session_count,
  CAST(count(*) FILTER (WHERE is_completed = 1) AS BIGINT) AS completed_session_count,
  {mean('duration_sec')} AS avg_task_duration_sec
FROM funnel_sessions
WHERE {where}
GROUP BY 1, 2, 3"""


def daily_ux_tickets_sql(where: str = "TRUE") -> str:
    return f"""
SELECT {utc_date('created_at')} AS date, client_id, CAST(count(*) AS BIGINT) AS ux_tickets_count
FROM support_tickets
WHERE is_ux_related = 1 AND ({where})
GROUP BY 1, 2"""


DAILY_UX_EVENTS_SQL = daily_ux_events_sql()
DAILY_SESSIONS_SQL = daily_sessions_sql()
DAILY_UX_TICKETS_SQL = daily_ux_tickets_sql()


def daily_friction_stats_sql(first: date | None = None, last: date | None = None) -> str:
    ux = daily_ux_events_sql(_ts_dates("event_time", first, last))
    se = daily_sessions_sql(_ts_dates("start_time", first, last))
    tk = daily_ux_tickets_sql(_ts_dates("created_at", first, last))
    return f"""
WITH ux AS ({ux}), se AS ({se}), tk AS ({tk}),
keys AS (SELECT date, client_id, funnel_id FROM ux UNION SELECT date, client_id, funnel_id FROM se)
SELECT k.date, k.client_id, k.funnel_id,
  coalesce(ux.friction_event_count, 0)::BIGINT AS friction_event_count,
  coalesce(ux.rage_click_count, 0)::BIGINT AS rage_click_count,
  coalesce(ux.idle_count, 0)::BIGINT AS idle_count,
  coalesce(ux.ui_error_count, 0)::BIGINT AS ui_error_count,
  coalesce(ux.exit_without_action_count, 0)::BIGINT AS exit_without_action_count,
  coalesce(se.session_count, 0)::BIGINT AS session_count,
  coalesce(se.completed_session_count, 0)::BIGINT AS completed_session_count,
  CASE WHEN coalesce(se.session_count, 0) > 0
       THEN {py_round('se.completed_session_count::DOUBLE / se.session_count', 4)} ELSE 0.0 END
       AS funnel_success_rate,
  coalesce({py_round('se.avg_task_duration_sec', 2)}, 0.0) AS avg_task_duration_sec,
  coalesce(tk.ux_tickets_count, 0)::BIGINT AS ux_tickets_count,
  1 AS is_active_day
FROM keys k
LEFT JOIN ux ON ux.date = k.date AND ux.client_id = k.client_id AND ux.funnel_id = k.funnel_id
LEFT JOIN se ON se.date = k.date AND se.client_id = k.client_id AND se.funnel_id = k.funnel_id
LEFT JOIN tk ON tk.date = k.date AND tk.client_id = k.client_id"""


DAILY_FRICTION_STATS_SQL = daily_friction_stats_sql()


def client_day_usage_sql(usage: str = DAILY_SERVICE_USAGE_SQL) -> str:
    return f"""
SELECT date, client_id, CAST(sum(session_count) AS BIGINT) AS total_sessions,
  CAST(count(DISTINCT service_id) AS BIGINT) AS unique_services
FROM ({usage}) u GROUP BY 1, 2"""


def client_day_friction_sql(friction: str = DAILY_FRICTION_STATS_SQL) -> str:
    return f"""
SELECT date, client_id, CAST(sum(friction_event_count) AS BIGINT) AS total_friction,
  avg(funnel_success_rate) AS avg_success_rate, avg(avg_task_duration_sec) AS avg_duration
FROM ({friction}) f GROUP BY 1, 2"""


CLIENT_DAY_USAGE_SQL = client_day_usage_sql()
CLIENT_DAY_FRICTION_SQL = client_day_friction_sql()

APPROX_DAILY_COUNTERPARTIES_SQL = f"""
SELECT {utc_date('operation_time')} AS date, business_id, CAST(count(*) AS BIGINT) AS tx_count,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS approx_counterparties
FROM business_transactions WHERE status = 'успех' GROUP BY 1, 2"""

# Profiles.

BUSINESS_PROFILE_SQL = f"""
SELECT business_id, {mean('amount')} AS avg_amount,
  CAST(count(*) FILTER (WHERE direction = 'приток') AS BIGINT) AS inflow_count,
  CAST(count(*) FILTER (WHERE direction = 'отток') AS BIGINT) AS outflow_count,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'приток'), 0) AS DECIMAL(18,2)) AS inflow_sum,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'отток'), 0) AS DECIMAL(18,2)) AS outflow_sum,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS unique_counterparties,
  CAST(coalesce(sum(amount) FILTER (WHERE is_cash_withdrawal = 1), 0) AS DECIMAL(18,2)) AS cash_withdrawal_sum,
  {mean('balance_after')} AS balance_avg
FROM business_transactions WHERE status = 'успех' GROUP BY 1"""

SERVICE_PROFILE_SQL = """
SELECT client_id, service_id,
  CAST(count(*) FILTER (WHERE event_type = 'session_start') AS BIGINT) AS session_count,
  CAST(count(*) AS BIGINT) AS event_count,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE event_type = 'cancel') AS BIGINT) AS cancel_count
FROM service_events GROUP BY 1, 2"""

FRICTION_PROFILE_SQL = """
SELECT client_id, CAST(count(*) AS BIGINT) AS friction_count,
  CAST(count(*) FILTER (WHERE event_type = 'rage_click') AS BIGINT) AS rage_click,
  CAST(count(*) FILTER (WHERE event_type = 'idle') AS BIGINT) AS idle,
  CAST(count(*) FILTER (WHERE event_type = 'ui_error') AS BIGINT) AS ui_error,
  CAST(count(*) FILTER (WHERE event_type = 'exit_without_action') AS BIGINT) AS exit_without
FROM ux_events GROUP BY 1"""

SESSION_PROFILE_SQL = f"""
SELECT client_id, CAST(count(*) AS BIGINT) AS session_count,
  CAST(count(*) FILTER (WHERE is_completed = 1) AS BIGINT) AS completed,
  {mean('duration_sec')} AS avg_duration
FROM funnel_sessions GROUP BY 1"""

FRICTION_SESSION_PROFILE_SQL = f"""
SELECT f.*, s.session_count, s.completed, s.avg_duration
FROM ({FRICTION_PROFILE_SQL}) f LEFT JOIN ({SESSION_PROFILE_SQL}) s USING (client_id)"""

# Dimensions.


def _newest(table: str, key: str, cutoff: str | None) -> str:
    where = f"WHERE updated_at <= {cutoff}" if cutoff else ""
    return f"""
SELECT DISTINCT t.* FROM {table} t
JOIN (SELECT {key}, max(updated_at) AS updated_at FROM {table} {where} GROUP BY 1) n
  USING ({key}, updated_at)"""


DIM_BUSINESSES_SQL = f"""
SELECT business_id, company_name, coalesce(inn, '') AS inn, coalesce(industry, '') AS industry,
  coalesce(segment, '') AS segment, coalesce(region, '') AS region,
  coalesce(tax_regime, '') AS tax_regime, coalesce(current_tariff, '') AS current_tariff,
  CASE WHEN is_active THEN 1 ELSE 0 END AS is_active, {SYNCED_AT} AS synced_at
FROM ({_newest('business_clients', 'business_id', SYNCED_AT)}) v"""

DIM_CLIENTS_SQL = f"""
SELECT client_id, full_name, coalesce(segment, '') AS segment, coalesce(region, '') AS region,
  coalesce(primary_product, '') AS primary_product,
  coalesce(subscription_plan, '') AS subscription_plan,
  CASE WHEN is_active THEN 1 ELSE 0 END AS is_active, {SYNCED_AT} AS synced_at
FROM ({_newest('retail_clients', 'client_id', SYNCED_AT)}) v"""

DIM_SERVICES_SQL = f"""
SELECT service_id, service_name, coalesce(service_type, '') AS service_type,
  CASE WHEN is_active THEN 1 ELSE 0 END AS is_active, {SYNCED_AT} AS synced_at
FROM ({_newest('ecosystem_services', 'service_id', SYNCED_AT)}) v"""

DIM_FUNNELS_SQL = f"""
SELECT funnel_id, funnel_name, coalesce(service_id, {ZERO}) AS service_id,
  coalesce(target_event, '') AS target_event,
  CAST(coalesce(benchmark_duration_sec, 0) AS BIGINT) AS benchmark_duration_sec,
  CASE WHEN is_active THEN 1 ELSE 0 END AS is_active, {SYNCED_AT} AS synced_at
FROM ({_newest('funnel_definitions', 'funnel_id', SYNCED_AT)}) v"""

LATEST_CLIENT_VERSION_SQL = _newest("retail_clients", "client_id", None)

# Data checks.

DEDUPE_TRANSACTIONS_SQL = """
SELECT DISTINCT t.* FROM business_transactions t
JOIN (SELECT transaction_id, min(loaded_at) AS loaded_at FROM business_transactions GROUP BY 1) f
  USING (transaction_id, loaded_at)"""

DEDUPE_SERVICE_EVENTS_SQL = """
SELECT DISTINCT t.* FROM service_events t
JOIN (SELECT event_id, min(loaded_at) AS loaded_at FROM service_events GROUP BY 1) f
  USING (event_id, loaded_at)"""

LATE_TRANSACTIONS_SQL = f"""
SELECT DISTINCT transaction_id, loaded_at, business_id, {utc_date('operation_time')} AS operation_date,
  CAST(floor((epoch_us(loaded_at) - epoch_us(operation_time)) / 1000000) AS BIGINT) AS delay_sec
FROM business_transactions
WHERE epoch_us(loaded_at) >= (CAST(floor(epoch_us(operation_time) / 86400000000) AS BIGINT) + 3) * 86400000000"""


def _norm(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


VALIDATE_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY transaction_id) AS redelivered
  FROM business_transactions),
r AS (
  SELECT transaction_id, loaded_at, business_id, operation_time, 'status_null' AS reason FROM t WHERE status IS NULL
  UNION ALL SELECT transaction_id, loaded_at, business_id, operation_time, 'status_variant' FROM t
    WHERE status <> 'успех' AND {_norm('status')} = 'успех'
  UNION ALL SELECT transaction_id, loaded_at, business_id, operation_time, 'direction_variant' FROM t
    WHERE direction NOT IN ('приток', 'отток') AND {_norm('direction')} IN ('приток', 'отток')
  UNION ALL SELECT transaction_id, loaded_at, business_id, operation_time, 'balance_null' FROM t WHERE balance_after IS NULL
  UNION ALL SELECT transaction_id, loaded_at, business_id, operation_time, 'loaded_before_operation' FROM t
    WHERE loaded_at < operation_time
  UNION ALL SELECT transaction_id, loaded_at, business_id, operation_time, 'redelivered' FROM t WHERE redelivered)
SELECT DISTINCT * FROM r"""

VALIDATE_SERVICE_EVENTS_SQL = f"""
WITH t AS (
  SELECT e.*, e.loaded_at > min(e.loaded_at) OVER (PARTITION BY e.event_id) AS redelivered,
    e.service_id NOT IN (SELECT service_id FROM ecosystem_services) AS unknown
  FROM service_events e),
r AS (
  SELECT event_id, loaded_at, client_id, event_time, 'event_type_null' AS reason FROM t WHERE event_type IS NULL
  UNION ALL SELECT event_id, loaded_at, client_id, event_time, 'event_type_variant' FROM t
    WHERE event_type NOT IN ('session_start', 'purchase', 'cancel')
      AND {_norm('event_type')} IN ('session_start', 'purchase', 'cancel')
  UNION ALL SELECT event_id, loaded_at, client_id, event_time, 'purchase_without_amount' FROM t
    WHERE event_type = 'purchase' AND amount IS NULL
  UNION ALL SELECT event_id, loaded_at, client_id, event_time, 'unknown_service' FROM t WHERE unknown
  UNION ALL SELECT event_id, loaded_at, client_id, event_time, 'loaded_before_event' FROM t
    WHERE loaded_at < event_time
  UNION ALL SELECT event_id, loaded_at, client_id, event_time, 'redelivered' FROM t WHERE redelivered)
SELECT DISTINCT * FROM r"""

# Baselines.


def _hist(as_of: date, days: int) -> tuple[date, date]:
    return as_of - timedelta(days=days + 1), as_of - timedelta(days=2)


def _baseline_sql(days_sql: str, entity: str, measures: dict[str, tuple[str, str]], as_of: date):
    lo, hi = _hist(as_of, 30)
    cols = ",\n  ".join(
        f"avg({v}::DOUBLE) AS {m}, stddev_pop({v}::DOUBLE) AS {s}" for v, (m, s) in measures.items()
    )
    return f"""
SELECT {entity}, {cols}, CAST(count(*) AS BIGINT) AS days_count
FROM ({days_sql}) d WHERE date BETWEEN {_d(lo)} AND {_d(hi)}
GROUP BY 1 HAVING count(*) >= 5"""


TURNOVER_BASELINE_SQL = _baseline_sql(
    DAILY_TURNOVER_SQL, "business_id",
    {"inflow_sum": ("mean_inflow", "std_inflow"), "tx_count": ("mean_tx", "std_tx")}, AS_OF,
)
USAGE_BASELINE_SQL = _baseline_sql(
    CLIENT_DAY_USAGE_SQL, "client_id",
    {"total_sessions": ("mean_sessions", "std_sessions"),
     "unique_services": ("mean_services", "std_services")}, AS_OF,
)
FRICTION_BASELINE_SQL = _baseline_sql(
    CLIENT_DAY_FRICTION_SQL, "client_id",
    {"total_friction": ("mean_friction", "std_friction"),
     "avg_success_rate": ("mean_success_rate", "std_success_rate"),
     "avg_duration": ("mean_duration", "std_duration")}, AS_OF,
)


def _stored_baseline_sql(days_sql: str, entity: str, metrics: dict[str, str], as_of: date,
                         approx: bool = False) -> str:
    lo30, hi = _hist(as_of, 30)
    lo90, _ = _hist(as_of, 90)
    unions = " UNION ALL ".join(
        f"SELECT {entity}, date, '{name}' AS metric, {col}::DOUBLE AS value FROM d" for name, col in metrics.items()
    )
    return f"""
WITH d AS ({days_sql}),
m AS ({unions}),
p AS (SELECT *, '30d' AS baseline_period FROM m WHERE date BETWEEN {_d(lo30)} AND {_d(hi)}
      UNION ALL SELECT *, '90d' FROM m WHERE date BETWEEN {_d(lo90)} AND {_d(hi)})
SELECT {entity}, baseline_period, metric, avg(value) AS mean_value,
  stddev_pop(value) AS std_deviation,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
  TIMESTAMPTZ '{as_of.isoformat()} 00:00:00+00' AS calculated_at
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 5"""


BUSINESS_BASELINE_SQL = _stored_baseline_sql(
    DAILY_TURNOVER_SQL, "business_id",
    {"inflow_sum": "inflow_sum", "outflow_sum": "outflow_sum", "tx_count": "tx_count"}, AS_OF,
)
CLIENT_SERVICE_BASELINE_SQL = _stored_baseline_sql(
    f"""SELECT date, client_id, sum(session_count) AS session_count, sum(tx_sum) AS tx_sum,
      count(DISTINCT service_id) AS unique_services_used FROM ({DAILY_SERVICE_USAGE_SQL}) u GROUP BY 1, 2""",
    "client_id",
    {"session_count": "session_count", "tx_sum": "tx_sum", "unique_services_used": "unique_services_used"},
    AS_OF,
)
CLIENT_FRICTION_BASELINE_SQL = _stored_baseline_sql(
    CLIENT_DAY_FRICTION_SQL, "client_id",
    {"friction_event_count": "total_friction", "funnel_success_rate": "avg_success_rate",
     "avg_task_duration_sec": "avg_duration"},
    AS_OF,
)

# Rules and detectors.


def _alert_select(anomaly_type: str, entity_type: str, metric: str, details: str,
                  metric_date: str, detected_at: str) -> str:
    key = f"concat_ws('|', CAST({metric_date} AS VARCHAR), '{anomaly_type}', entity_id, '{metric}')"
    h = f"md5({key})"
    alert_id = (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )
    sev = (
        "CASE WHEN abs(z) >= 4 THEN 'critical' WHEN abs(z) >= 3 THEN 'high' "
        "WHEN abs(z) >= 2.5 THEN 'medium' ELSE 'low' END"
    )
    return f"""
SELECT {alert_id} AS alert_id, {detected_at} AS detected_at, '{anomaly_type}' AS anomaly_type,
  '{entity_type}' AS entity_type, entity_id, '{metric}' AS metric_name,
  {py_round('v', 4)} AS metric_value, {py_round('m', 4)} AS baseline_mean,
  {py_round('s', 4)} AS baseline_std, {py_round('z', 4)} AS deviation_sigma,
  {sev} AS severity, {details} AS details, 0 AS is_resolved, {metric_date} AS metric_date"""


def _dir() -> str:
    return "CASE WHEN z < 0 THEN 'падение' ELSE 'всплеск' END"


def _pct(x: str) -> str:
    return f"{fmt(x + ' * 100.0', 2)} || '%'"


RULES = {
    "inflow_sum": ("turnover", "inflow_sum", "both",
                   f"{_dir()} || ' входящих оборотов: ' || {fmt('v', 0)} || ' руб (норма ' || {fmt('m', 0)} || ' ± ' || {fmt('s', 0)} || ')'"),
    "tx_count": ("turnover", "tx_count", "both",
                 f"{_dir()} || ' числа транзакций: ' || CAST(raw AS VARCHAR) || ' (норма ' || {fmt('m', 1)} || ' ± ' || {fmt('s', 1)} || ')'"),
    "session_count": ("usage", "total_sessions", "drop",
                      f"'Падение сессий: ' || {fmt('v', 0)} || ' (норма ' || {fmt('m', 1)} || ' ± ' || {fmt('s', 1)} || ')'"),
    "unique_services_used": ("usage", "unique_services", "drop",
                             f"'Сокращение числа используемых сервисов: ' || {fmt('v', 0)} || ' (норма ' || {fmt('m', 1)} || ' ± ' || {fmt('s', 1)} || ')'"),
    "friction_event_count": ("friction", "total_friction", "rise",
                             f"'Всплеск friction-событий: ' || {fmt('v', 0)} || ' (норма ' || {fmt('m', 1)} || ' ± ' || {fmt('s', 1)} || ')'"),
    "funnel_success_rate": ("friction", "avg_success_rate", "drop",
                            f"'Падение успешности воронок: ' || {_pct('v')} || ' (норма ' || {_pct('m')} || ' ± ' || {_pct('s')} || ')'"),
    "avg_task_duration_sec": ("friction", "avg_duration", "rise",
                              f"'Рост времени выполнения задач: ' || {fmt('v', 0)} || 'с (норма ' || {fmt('m', 0)} || ' ± ' || {fmt('s', 0)} || ')'"),
}

_FAMILIES = {
    "turnover": ("turnover_anomaly", "business", "business_id"),
    "usage": ("service_usage_drop", "client", "client_id"),
    "friction": ("ux_friction_spike", "client", "client_id"),
}

_TESTS = {"both": "abs(z) >= 2", "drop": "z <= -2", "rise": "z >= 2"}


def _family_days(family: str) -> str:
    return {
        "turnover": DAILY_TURNOVER_SQL,
        "usage": CLIENT_DAY_USAGE_SQL,
        "friction": CLIENT_DAY_FRICTION_SQL,
    }[family]


def rule_sql(metric: str, as_of: date = AS_OF, detected_at: str = DETECTED_AT) -> str:
    family, value, test, details = RULES[metric]
    anomaly_type, entity_type, entity = _FAMILIES[family]
    lo, hi = _hist(as_of, 30)
    day = as_of - timedelta(days=1)
    return f"""
WITH days AS ({_family_days(family)}),
base AS (SELECT {entity} AS entity_id, avg({value}::DOUBLE) AS m_raw, stddev_pop({value}::DOUBLE) AS s_raw
         FROM days WHERE date BETWEEN {_d(lo)} AND {_d(hi)} GROUP BY 1 HAVING count(*) >= 5),
fact AS (SELECT {entity} AS entity_id, {value} AS raw FROM days WHERE date = {_d(day)}),
scored AS (
  SELECT f.entity_id, f.raw, {py_round('f.raw::DOUBLE', 9)} AS v, {py_round('b.m_raw', 9)} AS m,
    {py_round('b.s_raw', 9)} AS s,
    CASE WHEN b.s_raw >= 1e-9 THEN {py_round('(f.raw::DOUBLE - b.m_raw) / b.s_raw', 9)} END AS z
  FROM fact f JOIN base b USING (entity_id))
{_alert_select(anomaly_type, entity_type, metric, details, _d(day), detected_at)}
FROM scored WHERE {_TESTS[test]}"""


def rules_union(metrics, as_of: date = AS_OF, detected_at: str = DETECTED_AT) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({rule_sql(m, as_of, detected_at)})" for m in metrics)


DETECT_ALL_SQL = rules_union(RULES)
DETECT_TURNOVER_SQL = rules_union(["inflow_sum", "tx_count"])
DETECT_SERVICE_USAGE_SQL = rules_union(["session_count", "unique_services_used"])
DETECT_FRICTION_SQL = rules_union(["funnel_success_rate", "friction_event_count", "avg_task_duration_sec"])

ALERT_COUNTS_BY_TYPE_SQL = f"""
SELECT anomaly_type, CAST(count(*) AS BIGINT) AS alerts_count FROM ({DETECT_ALL_SQL}) a GROUP BY 1"""
ALERT_COUNTS_BY_SEVERITY_SQL = f"""
SELECT severity, CAST(count(*) AS BIGINT) AS alerts_count FROM ({DETECT_ALL_SQL}) a GROUP BY 1"""

ALERT_APPEND_ONCE_SQL = f"""
WITH runs AS (
  SELECT * FROM ({rules_union(RULES, date(2025, 3, 19), "TIMESTAMPTZ '2025-03-19 00:05:00+00'")})
  UNION ALL SELECT * FROM ({rules_union(RULES, date(2025, 3, 20), "TIMESTAMPTZ '2025-03-20 00:05:00+00'")})
  UNION ALL SELECT * FROM ({rules_union(RULES, date(2025, 3, 20), "TIMESTAMPTZ '2025-03-20 00:10:00+00'")})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY metric_date, anomaly_type, entity_id, metric_name
                                        ORDER BY detected_at) AS rn FROM runs)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""


def range_scores_sql(metric: str, first: date, last: date) -> str:
    """CTEs up to 'scored': every scored day D in [first, last], with history D-30..D-1, by a range self-join."""
    family, value, _, _ = RULES[metric]
    _, _, entity = _FAMILIES[family]
    detected = "CAST(f.date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 5 MINUTE"
    return f"""
WITH days AS ({_family_days(family)}),
stats AS (
  SELECT f.{entity} AS entity_id, f.date AS metric_date, ({detected}) AT TIME ZONE 'UTC' AS detected_at,
    any_value(f.{value}) AS raw, avg(h.{value}::DOUBLE) AS m_raw, stddev_pop(h.{value}::DOUBLE) AS s_raw
  FROM days f JOIN days h
    ON h.{entity} = f.{entity} AND h.date BETWEEN f.date - 30 AND f.date - 1
  WHERE f.date BETWEEN {_d(first)} AND {_d(last)}
  GROUP BY 1, 2, 3 HAVING count(*) >= 5),
scored AS (
  SELECT entity_id, metric_date, detected_at, raw, {py_round('raw::DOUBLE', 9)} AS v,
    {py_round('m_raw', 9)} AS m, {py_round('s_raw', 9)} AS s,
    CASE WHEN s_raw >= 1e-9 THEN {py_round('(raw::DOUBLE - m_raw) / s_raw', 9)} END AS z
  FROM stats)"""


def range_rule_sql(metric: str, first: date, last: date) -> str:
    """The alerts of one rule for every scored day in [first, last]."""
    family, _, test, details = RULES[metric]
    anomaly_type, entity_type, _ = _FAMILIES[family]
    return f"""{range_scores_sql(metric, first, last)}
{_alert_select(anomaly_type, entity_type, metric, details, 'metric_date', 'detected_at')}
FROM scored WHERE {_TESTS[test]}"""


RANGE_FIRST = date(2025, 1, 1)
RANGE_LAST = date(2025, 3, 31)
DETECT_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({range_rule_sql(m, RANGE_FIRST, RANGE_LAST)})" for m in RULES
)
ALERT_TREND_DAILY_SQL = f"""
SELECT metric_date, anomaly_type, severity, CAST(count(*) AS BIGINT) AS alerts_count,
  CAST(count(DISTINCT entity_id) AS BIGINT) AS entities_count
FROM ({DETECT_RANGE_SQL}) a GROUP BY 1, 2, 3"""

# Enriched marts and alerts.

TURNOVER_ENRICHED_SQL = f"""
SELECT t.date, t.business_id, t.inflow_sum, t.outflow_sum, t.tx_count, b.company_name, b.segment, b.region
FROM ({DAILY_TURNOVER_SQL}) t LEFT JOIN ({DIM_BUSINESSES_SQL}) b USING (business_id)"""

SERVICE_USAGE_ENRICHED_SQL = f"""
SELECT u.date, u.client_id, u.service_id, u.session_count, u.tx_sum, s.service_name, s.service_type
FROM ({DAILY_SERVICE_USAGE_SQL}) u LEFT JOIN ({DIM_SERVICES_SQL}) s USING (service_id)"""

FRICTION_ENRICHED_SQL = f"""
SELECT f.date, f.client_id, f.funnel_id, f.friction_event_count, f.funnel_success_rate,
  f.avg_task_duration_sec, d.funnel_name, d.benchmark_duration_sec, s.service_name
FROM ({DAILY_FRICTION_STATS_SQL}) f
LEFT JOIN ({DIM_FUNNELS_SQL}) d ON d.funnel_id = f.funnel_id
LEFT JOIN ({DIM_SERVICES_SQL}) s ON s.service_id = d.service_id"""

ALERTS_ENRICHED_SQL = f"""
WITH a AS ({DETECT_ALL_SQL}),
e AS (SELECT 'business' AS entity_type, business_id AS entity_id, company_name AS entity_name,
        segment AS entity_segment, is_active AS entity_is_active FROM ({DIM_BUSINESSES_SQL}) b
      UNION ALL
      SELECT 'client', client_id, full_name, segment, is_active FROM ({DIM_CLIENTS_SQL}) c)
SELECT a.metric_date, a.anomaly_type, a.entity_type, a.entity_id, a.metric_name, a.metric_value,
  a.deviation_sigma, a.severity, e.entity_name, e.entity_segment, e.entity_is_active
FROM a LEFT JOIN e USING (entity_type, entity_id)"""

# Jobs.

TURNOVER_JOB_SQL = daily_turnover_sql(_ts_dates("operation_time", AS_OF - timedelta(days=2), AS_OF))
SERVICE_USAGE_JOB_SQL = daily_service_usage_sql(
    _ts_dates("event_time", AS_OF - timedelta(days=2), AS_OF)
)
FRICTION_JOB_SQL = daily_friction_stats_sql(AS_OF - timedelta(days=2), AS_OF)
MART_CYCLE_SQL = DETECT_ALL_SQL

UPSERT_DAILY_TURNOVER_SQL = f"""
WITH stored AS ({daily_turnover_sql("loaded_at < TIMESTAMPTZ '2025-03-10 00:00:00+00'")}),
upd AS ({daily_turnover_sql(_ts_dates('operation_time', date(2025, 3, 8), date(2025, 3, 10)))})
SELECT * FROM upd
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM upd u WHERE u.date = s.date AND u.business_id = s.business_id)"""

REFRESH_LATE_ROWS_SQL = daily_turnover_sql(
    "epoch_us(loaded_at) < (CAST(floor(epoch_us(operation_time) / 86400000000) AS BIGINT) + 3) * 86400000000"
    f" AND {_ts_dates('operation_time', date(2024, 12, 30), date(2025, 4, 30))}"
)

DIMS_SYNC_JOB_SQL = f"""
SELECT 'dim_businesses' AS dim_table, CAST(count(*) AS BIGINT) AS rows_synced FROM ({DIM_BUSINESSES_SQL})
UNION ALL SELECT 'dim_clients', CAST(count(*) AS BIGINT) FROM ({DIM_CLIENTS_SQL})
UNION ALL SELECT 'dim_services', CAST(count(*) AS BIGINT) FROM ({DIM_SERVICES_SQL})
UNION ALL SELECT 'dim_funnels', CAST(count(*) AS BIGINT) FROM ({DIM_FUNNELS_SQL})"""

_BACKFILL_FIRST = AS_OF - timedelta(days=31)

SERVICE_STARTUP_SQL = f"""
SELECT 'daily_turnover' AS table_name,
  CAST((SELECT count(*) FROM ({daily_turnover_sql(_ts_dates('operation_time', _BACKFILL_FIRST, AS_OF))})) AS BIGINT) AS row_count
UNION ALL SELECT 'monthly_turnover', 0
UNION ALL SELECT 'daily_service_usage',
  CAST((SELECT count(*) FROM ({daily_service_usage_sql(_ts_dates('event_time', _BACKFILL_FIRST, AS_OF))})) AS BIGINT)
UNION ALL SELECT 'monthly_service_usage', 0
UNION ALL SELECT 'daily_friction_stats',
  CAST((SELECT count(*) FROM ({daily_friction_stats_sql(_BACKFILL_FIRST, AS_OF)})) AS BIGINT)
UNION ALL SELECT 'business_baseline', 0
UNION ALL SELECT 'client_service_baseline', 0
UNION ALL SELECT 'client_friction_baseline', 0
UNION ALL SELECT 'anomaly_alerts', 0
UNION ALL SELECT 'dim_businesses', CAST((SELECT count(*) FROM ({DIM_BUSINESSES_SQL.replace(SYNCED_AT, "TIMESTAMPTZ '2025-03-20 00:00:00+00'")})) AS BIGINT)
UNION ALL SELECT 'dim_clients', CAST((SELECT count(*) FROM ({DIM_CLIENTS_SQL.replace(SYNCED_AT, "TIMESTAMPTZ '2025-03-20 00:00:00+00'")})) AS BIGINT)
UNION ALL SELECT 'dim_services', CAST((SELECT count(*) FROM ({DIM_SERVICES_SQL.replace(SYNCED_AT, "TIMESTAMPTZ '2025-03-20 00:00:00+00'")})) AS BIGINT)
UNION ALL SELECT 'dim_funnels', CAST((SELECT count(*) FROM ({DIM_FUNNELS_SQL.replace(SYNCED_AT, "TIMESTAMPTZ '2025-03-20 00:00:00+00'")})) AS BIGINT)"""

STREAM_LAND_TRANSACTIONS_SQL = f"""
SELECT *, {utc_date('loaded_at')} AS load_date FROM business_transactions"""


_TIMED = {
    "business_transactions": ("transaction_id", "operation_time"),
    "service_events": ("event_id", "event_time"),
    "ux_events": ("event_id", "event_time"),
    "funnel_sessions": ("session_id", "start_time"),
}
FEED_HEALTH_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{t}' AS feed, {utc_date('loaded_at')} AS load_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE loaded_at > first_loaded) AS BIGINT) AS redelivered,
  CAST(count(*) FILTER (WHERE epoch_us(loaded_at) >=
    (CAST(floor(epoch_us({ts}) / 86400000000) AS BIGINT) + 3) * 86400000000) AS BIGINT) AS late_for_daily,
  CAST(count(*) FILTER (WHERE loaded_at < {ts}) AS BIGINT) AS loaded_before_event,
  CAST(max(floor((epoch_us(loaded_at) - epoch_us({ts})) / 1000000)) AS BIGINT) AS max_delay_sec
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY {i}) AS first_loaded FROM {t}) x
GROUP BY 1, 2"""
    for t, (i, ts) in _TIMED.items()
)


_SEVERITY = """CASE WHEN abs(z) >= 4 THEN 'critical' WHEN abs(z) >= 3 THEN 'high'
  WHEN abs(z) >= 2.5 THEN 'medium' ELSE 'low' END"""


def _resolution_sql(metric: str) -> str:
    family, _, test, _ = RULES[metric]
    return f"""{range_scores_sql(metric, RANGE_FIRST, RANGE_LAST)},
dated AS (SELECT *, (SELECT min(n.metric_date) FROM scored n WHERE n.entity_id = a.entity_id
    AND n.metric_date > a.metric_date AND n.z IS NOT NULL AND NOT ({_TESTS[test].replace('z', 'n.z')})) AS r
  FROM scored a)
SELECT metric_date, '{_FAMILIES[family][0]}' AS anomaly_type, entity_id, '{metric}' AS metric_name,
  {_SEVERITY} AS severity, CAST(r IS NOT NULL AS INTEGER) AS is_resolved, r AS resolved_date
FROM dated WHERE {_TESTS[test]}"""


ALERT_RESOLUTION_JOB_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_resolution_sql(m)})" for m in RULES)


def _own_rule_sql(name: str, days: str, entity: str, measure: str, test: str) -> str:
    lo, hi = _hist(AS_OF, 90)
    day = _d(AS_OF - timedelta(days=1))
    return f"""
SELECT '{name}' AS rule_name, entity_id, {day} AS metric_date, {py_round('v', 4)} AS metric_value,
  {py_round('m', 4)} AS baseline_mean, {py_round('s', 4)} AS baseline_std, {py_round('z', 4)} AS deviation_sigma,
  {_SEVERITY} AS severity
FROM (SELECT *, round((v - m) / s, 9) AS z FROM (
  SELECT {entity} AS entity_id, max(x) FILTER (date = {day}) AS v, avg(x) FILTER (date <= {_d(hi)}) AS m,
    stddev_pop(x) FILTER (date <= {_d(hi)}) AS s
  FROM (SELECT date, {entity}, CAST(sum({measure}) AS DOUBLE) AS x FROM ({days}) GROUP BY 1, 2)
  WHERE date BETWEEN {_d(lo)} AND {day} GROUP BY 1 HAVING count(*) FILTER (date <= {_d(hi)}) >= 7)
  WHERE s >= 1e-9)
WHERE {test}"""


DETECT_OWN_RULES_SQL = "\nUNION ALL\n".join([
    _own_rule_sql("outflow_rise", DAILY_TURNOVER_SQL, "business_id", "outflow_sum", "z >= 2"),
    _own_rule_sql("cash_rise", DAILY_TURNOVER_SQL, "business_id", "cash_withdrawal_sum", "z >= 2"),
    _own_rule_sql("service_outage", DAILY_SERVICE_USAGE_SQL, "service_id", "session_count", "z <= -2"),
    _own_rule_sql("funnel_errors", DAILY_FRICTION_STATS_SQL, "funnel_id", "ui_error_count", "z >= 2"),
])

SILENT_ENTITIES_SQL = f"""
WITH days AS (SELECT 'business' AS entity_type, business_id AS entity_id, date FROM ({DAILY_TURNOVER_SQL})
  UNION SELECT 'client', client_id, date FROM ({DAILY_SERVICE_USAGE_SQL})),
gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY entity_type, entity_id ORDER BY date) AS gap
  FROM days WHERE date < {_d(AS_OF)}),
habits AS (SELECT entity_type, entity_id, max(date) AS last_active_date,
    CAST({_d(AS_OF)} - max(date) AS BIGINT) AS silent_days, avg(gap) AS mean_gap, stddev_pop(gap) AS std_gap
  FROM gaps GROUP BY 1, 2 HAVING count(gap) >= 5),
scored AS (SELECT *, (silent_days - mean_gap) / std_gap AS deviation_sigma, round(deviation_sigma, 9) AS z
  FROM habits WHERE std_gap >= 1e-9)
SELECT * EXCLUDE (z), {_SEVERITY} AS severity FROM scored WHERE z >= 2"""

SEGMENT_TURNOVER_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT business_id, updated_at, segment, region FROM business_clients),
paid AS (SELECT * FROM business_transactions WHERE status = 'успех'),
classed AS (SELECT t.*,
    coalesce((SELECT max_by({{'s': coalesce(v.segment, ''), 'r': coalesce(v.region, '')}}, v.updated_at) FROM versions v
      WHERE v.business_id = t.business_id AND v.updated_at <= t.operation_time),
     (SELECT min_by({{'s': coalesce(v.segment, ''), 'r': coalesce(v.region, '')}}, v.updated_at) FROM versions v
      WHERE v.business_id = t.business_id), {{'s': '', 'r': ''}}) AS class
  FROM paid t)
SELECT CAST(date_trunc('month', {utc_date('operation_time')}) AS DATE) AS month, class.s AS segment, class.r AS region,
  count(DISTINCT business_id) AS business_count, count(*) AS tx_count,
  CAST(coalesce(sum(amount) FILTER (direction = 'приток'), 0) AS DECIMAL(18,2)) AS inflow_sum,
  CAST(coalesce(sum(amount) FILTER (direction = 'отток'), 0) AS DECIMAL(18,2)) AS outflow_sum
FROM classed GROUP BY 1, 2, 3"""


def _repair_sql(mart: str, days: str, keys: str, times: dict[str, str]) -> str:
    """Compare a mart over all rows with the same mart over the rows that arrived within three days."""
    on_time = ", ".join(
        f"{table} AS (SELECT * FROM main.{table} r WHERE epoch_us({arrival}) < "
        f"(CAST(floor(epoch_us({event}) / 86400000000) AS BIGINT) + 3) * 86400000000)"
        for table, (event, arrival) in times.items()
    )
    return f"""
SELECT '{mart}' AS mart_name, date, count(*) FILTER (old IS NULL) AS rows_added,
  count(*) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS rows_changed
FROM (SELECT {keys}, n AS new FROM ({days}) n)
LEFT JOIN (SELECT {keys}, o AS old FROM (WITH {on_time} SELECT * FROM ({days})) o) USING ({keys})
GROUP BY 2 HAVING rows_added + rows_changed > 0"""


_TICKET_ARRIVAL = "coalesce((SELECT a.loaded_at FROM ticket_arrivals a WHERE a.ticket_id = r.ticket_id), r.created_at)"
MART_REPAIR_JOB_SQL = "\nUNION ALL\n".join([
    _repair_sql("daily_turnover", DAILY_TURNOVER_SQL, "date, business_id",
                {"business_transactions": ("operation_time", "loaded_at")}),
    _repair_sql("daily_service_usage", DAILY_SERVICE_USAGE_SQL, "date, client_id, service_id",
                {"service_events": ("event_time", "loaded_at")}),
    _repair_sql("daily_friction_stats", DAILY_FRICTION_STATS_SQL, "date, client_id, funnel_id",
                {"ux_events": ("event_time", "loaded_at"), "funnel_sessions": ("start_time", "loaded_at"),
                 "support_tickets": ("created_at", _TICKET_ARRIVAL)}),
])

ORACLE_SQL: dict[str, str] = {
    "daily_turnover": DAILY_TURNOVER_SQL,
    "monthly_turnover": MONTHLY_TURNOVER_SQL,
    "daily_service_usage": DAILY_SERVICE_USAGE_SQL,
    "monthly_service_usage": MONTHLY_SERVICE_USAGE_SQL,
    "daily_ux_events": DAILY_UX_EVENTS_SQL,
    "daily_sessions": DAILY_SESSIONS_SQL,
    "daily_ux_tickets": DAILY_UX_TICKETS_SQL,
    "daily_friction_stats": DAILY_FRICTION_STATS_SQL,
    "client_day_usage": CLIENT_DAY_USAGE_SQL,
    "client_day_friction": CLIENT_DAY_FRICTION_SQL,
    "business_profile": BUSINESS_PROFILE_SQL,
    "service_profile": SERVICE_PROFILE_SQL,
    "friction_profile": FRICTION_PROFILE_SQL,
    "session_profile": SESSION_PROFILE_SQL,
    "friction_session_profile": FRICTION_SESSION_PROFILE_SQL,
    "dim_businesses": DIM_BUSINESSES_SQL,
    "dim_clients": DIM_CLIENTS_SQL,
    "dim_services": DIM_SERVICES_SQL,
    "dim_funnels": DIM_FUNNELS_SQL,
    "latest_client_version": LATEST_CLIENT_VERSION_SQL,
    "turnover_baseline": TURNOVER_BASELINE_SQL,
    "usage_baseline": USAGE_BASELINE_SQL,
    "friction_baseline": FRICTION_BASELINE_SQL,
    "business_baseline": BUSINESS_BASELINE_SQL,
    "client_service_baseline": CLIENT_SERVICE_BASELINE_SQL,
    "client_friction_baseline": CLIENT_FRICTION_BASELINE_SQL,
    "dedupe_transactions": DEDUPE_TRANSACTIONS_SQL,
    "dedupe_service_events": DEDUPE_SERVICE_EVENTS_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "validate_transactions": VALIDATE_TRANSACTIONS_SQL,
    "validate_service_events": VALIDATE_SERVICE_EVENTS_SQL,
    "turnover_enriched": TURNOVER_ENRICHED_SQL,
    "service_usage_enriched": SERVICE_USAGE_ENRICHED_SQL,
    "friction_enriched": FRICTION_ENRICHED_SQL,
    **{f"rule_{k}": rule_sql(m) for k, m in [
        ("inflow_sum", "inflow_sum"), ("tx_count", "tx_count"), ("session_drop", "session_count"),
        ("services_drop", "unique_services_used"), ("friction_spike", "friction_event_count"),
        ("success_rate_drop", "funnel_success_rate"), ("duration_rise", "avg_task_duration_sec"),
    ]},
    "detect_all": DETECT_ALL_SQL,
    "detect_turnover": DETECT_TURNOVER_SQL,
    "detect_service_usage": DETECT_SERVICE_USAGE_SQL,
    "detect_friction": DETECT_FRICTION_SQL,
    "alert_counts_by_type": ALERT_COUNTS_BY_TYPE_SQL,
    "alert_counts_by_severity": ALERT_COUNTS_BY_SEVERITY_SQL,
    "alert_append_once": ALERT_APPEND_ONCE_SQL,
    "detect_range": DETECT_RANGE_SQL,
    "alert_trend_daily": ALERT_TREND_DAILY_SQL,
    "alerts_enriched": ALERTS_ENRICHED_SQL,
    "turnover_job": TURNOVER_JOB_SQL,
    "service_usage_job": SERVICE_USAGE_JOB_SQL,
    "friction_job": FRICTION_JOB_SQL,
    "mart_cycle": MART_CYCLE_SQL,
    "mart_repair_job": MART_REPAIR_JOB_SQL,
    "alert_resolution_job": ALERT_RESOLUTION_JOB_SQL,
    "detect_own_rules": DETECT_OWN_RULES_SQL,
    "silent_entities": SILENT_ENTITIES_SQL,
    "segment_turnover_history": SEGMENT_TURNOVER_HISTORY_SQL,
    "upsert_daily_turnover": UPSERT_DAILY_TURNOVER_SQL,
    "refresh_late_rows": REFRESH_LATE_ROWS_SQL,
    "dims_sync_job": DIMS_SYNC_JOB_SQL,
    "service_startup": SERVICE_STARTUP_SQL,
    "feed_health": FEED_HEALTH_SQL,
    "stream_land_transactions": STREAM_LAND_TRANSACTIONS_SQL,
    "stream_turnover_mart": DAILY_TURNOVER_SQL,
    "stream_service_usage_mart": DAILY_SERVICE_USAGE_SQL,
    "stream_friction_mart": DAILY_FRICTION_STATS_SQL,
}
