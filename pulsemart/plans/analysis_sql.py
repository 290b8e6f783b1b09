"""DuckDB formulations of the analyses of entities' own days and of the monthly arrivals, used by the tests."""

from __future__ import annotations

from datetime import timedelta

from pulsemart.plans.duckdb_sql import (
    _FAMILIES, AS_OF, DAILY_FRICTION_STATS_SQL, DAILY_SERVICE_USAGE_SQL, DEDUPE_TRANSACTIONS_SQL, DETECT_ALL_SQL, RANGE_FIRST, RANGE_LAST, RULES, _d, _family_days, mean, money, py_round,
    utc_date,
)

METRIC_DAYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_FAMILIES[family][1]}' AS entity_type, {_FAMILIES[family][2]} AS entity_id, '{metric}' AS metric_name, "
    f"'{test}' AS test, date, CAST({value} AS DOUBLE) AS value FROM ({_family_days(family)})"
    for metric, (family, value, test, _) in RULES.items()
)

_SCORED = f"date BETWEEN {_d(RANGE_FIRST)} AND {_d(RANGE_LAST)}"
_KEY = "entity_type, entity_id, metric_name"


def _binomial(k: str) -> str:
    """The chance of exactly k successes in v + n * m trials."""
    return (f"exp(lgamma(v + n * m + 1) - lgamma({k} + 1) - lgamma(v + n * m - {k} + 1) "
            f"- {k} * ln(n + 1) + (v + n * m - {k}) * ln(n / (n + 1)))")


FLAT_HISTORY_ALERTS_SQL = f"""
WITH days AS ({METRIC_DAYS_SQL}),
flat AS (
  SELECT d.entity_type, d.entity_id, d.metric_name, d.test, d.date, any_value(d.value)::BIGINT AS v, min(h.value)::BIGINT AS m, count(*)::DOUBLE AS n
  FROM days d JOIN days h ON h.entity_id = d.entity_id AND h.metric_name = d.metric_name AND h.date BETWEEN d.date - 30 AND d.date - 1
  WHERE d.metric_name IN ('tx_count', 'session_count', 'friction_event_count') AND d.{_SCORED}
  GROUP BY ALL HAVING count(*) >= 5 AND min(h.value) = max(h.value)),
chances AS (
  SELECT *, CASE WHEN v > m THEN list_sum(list_transform(range(v, (v + n * m)::BIGINT + 1), lambda k: {_binomial('k')}))
                 ELSE list_sum(list_transform(range(0, v + 1), lambda k: {_binomial('k')})) END AS p_value
  FROM flat WHERE (v > m AND test IN ('both', 'rise')) OR (v < m AND test IN ('both', 'drop')))
SELECT date AS metric_date, {_KEY}, v AS metric_value, m AS usual_value, n::BIGINT AS history_days, p_value,
  CASE WHEN p_value <= 0.00003167 THEN 'critical' WHEN p_value <= 0.00135 THEN 'high' WHEN p_value <= 0.00621 THEN 'medium' ELSE 'low' END AS severity
FROM chances WHERE p_value <= 0.02275"""

LEVEL_SHIFTS_SQL = f"""
WITH days AS ({METRIC_DAYS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY date) AS i, count(*) OVER w AS n, avg(value) OVER w AS mean
  FROM days WINDOW w AS (PARTITION BY {_KEY}) QUALIFY n >= 28 AND {py_round('min(value) OVER w', 9)} <> {py_round('max(value) OVER w', 9)}),
splits AS (
  SELECT s.entity_type, s.entity_id, s.metric_name, s.date AS shift_date, s.n,
    avg(x.value) FILTER (WHERE x.i < s.i) AS mean_before, avg(x.value) FILTER (WHERE x.i >= s.i) AS mean_after,
    var_pop(x.value - x.mean) FILTER (WHERE x.i < s.i) * (s.i - 1) + var_pop(x.value - x.mean) FILTER (WHERE x.i >= s.i) * (s.n - s.i + 1) AS squares,
    var_pop(x.value - x.mean) * s.n AS unsplit
  FROM numbered s JOIN numbered x USING ({_KEY})
  WHERE s.i > 14 AND s.n - s.i + 1 >= 14 GROUP BY s.entity_type, s.entity_id, s.metric_name, s.date, s.i, s.n),
best AS (SELECT *, min(squares) OVER (PARTITION BY {_KEY}) AS least FROM splits)
SELECT {_KEY}, shift_date, mean_before, mean_after, sqrt(least / n) AS spread,
  CAST(abs(mean_after - mean_before) >= 2 * sqrt(least / n) AS INTEGER) AS is_shift
FROM best WHERE squares < least + 1e-9 * unsplit
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY shift_date) = 1"""

SEASONAL_ALERTS_SQL = f"""
WITH days AS (SELECT *, dayofweek(date) AS weekday, date_diff('day', {_d(AS_OF)}, date)::DOUBLE AS x
  FROM ({METRIC_DAYS_SQL}) WHERE date BETWEEN {_d(AS_OF - timedelta(days=91))} AND {_d(AS_OF - timedelta(days=1))}),
past AS (SELECT *, avg(x) OVER w AS mean_x, avg(value) OVER w AS mean_y, count(*) OVER w AS own FROM days
  WHERE x < -1 WINDOW w AS (PARTITION BY {_KEY}, weekday)),
slopes AS (SELECT {_KEY}, count(*) AS n, max(abs(value)) AS largest, sum((x - mean_x) * (value - mean_y)) / sum((x - mean_x) ** 2) AS slope
  FROM past GROUP BY ALL HAVING min(own) >= 2 AND count(DISTINCT weekday) = 7),
fits AS (SELECT {_KEY}, any_value(slope) AS slope, sqrt(sum((value - mean_y - slope * (x - mean_x)) ** 2) / (any_value(n) - 8)) AS residual_std, any_value(largest) AS largest
  FROM past JOIN slopes USING ({_KEY}) GROUP BY ALL),
scored AS (SELECT d.*, any_value(p.mean_y + f.slope * (-1 - p.mean_x)) AS expected_value, any_value(f.residual_std) AS residual_std
  FROM days d JOIN fits f USING ({_KEY}) JOIN past p USING ({_KEY}, weekday) WHERE d.x = -1 AND f.residual_std > 1e-6 * f.largest GROUP BY ALL),
z AS (SELECT *, (value - expected_value) / residual_std AS deviation_sigma, {py_round('(value - expected_value) / residual_std', 6)} AS z FROM scored)
SELECT date AS metric_date, {_KEY}, value AS metric_value, expected_value, residual_std, deviation_sigma,
  CASE WHEN abs(z) >= 4 THEN 'critical' WHEN abs(z) >= 3 THEN 'high' WHEN abs(z) >= 2.5 THEN 'medium' ELSE 'low' END AS severity
FROM z WHERE CASE test WHEN 'both' THEN abs(z) >= 2 WHEN 'drop' THEN z <= -2 ELSE z >= 2 END"""

THRESHOLD_BACKTEST_SQL = f"""
WITH days AS ({METRIC_DAYS_SQL}),
windows AS (SELECT * FROM (VALUES (30), (90)) t(baseline_days)), least AS (SELECT * FROM (VALUES (5), (7)) t(min_days)),
sigmas AS (SELECT * FROM (VALUES (2.0::DOUBLE), (2.5), (3.0)) t(sigma)),
stats AS (
  SELECT d.metric_name, d.entity_id, d.test, d.date, w.baseline_days, count(*) AS n, any_value(d.value) AS v, avg(h.value) AS m, stddev_pop(h.value) AS s
  FROM days d CROSS JOIN windows w JOIN days h ON h.entity_id = d.entity_id AND h.metric_name = d.metric_name
    AND h.date BETWEEN d.date - w.baseline_days AND d.date - 1
  WHERE d.{_SCORED} GROUP BY ALL),
scores AS (SELECT *, {py_round('(v - m) / s', 9)} AS z FROM stats WHERE s >= 1e-9),
raised AS (SELECT * FROM scores JOIN least ON n >= min_days JOIN sigmas
  ON CASE test WHEN 'both' THEN abs(z) >= sigma WHEN 'drop' THEN z <= -sigma ELSE z >= sigma END),
metrics AS (SELECT unnest([{', '.join(f"'{x}'" for x in RULES)}]) AS metric_name)
SELECT metric_name, baseline_days, min_days, sigma, count(date) AS alerts_count,
  count(DISTINCT entity_id) AS entities_count, count(DISTINCT date) AS days_count
FROM metrics CROSS JOIN windows CROSS JOIN least CROSS JOIN sigmas LEFT JOIN raised USING (metric_name, baseline_days, min_days, sigma)
GROUP BY ALL"""

ALERT_DRIVERS_SQL = f"""
WITH alerts AS (SELECT metric_date, anomaly_type, entity_id, metric_name FROM ({DETECT_ALL_SQL})),
tx AS (SELECT business_id AS entity_id, {utc_date('operation_time')} AS date, coalesce(counterparty_id, '') AS part_id,
    CASE WHEN direction = 'приток' THEN amount ELSE 0 END AS inflow FROM business_transactions WHERE status = 'успех'),
parts AS (
  SELECT entity_id, date, part_id, 'inflow_sum' AS metric_name, inflow::DOUBLE AS amount FROM tx
  UNION ALL SELECT entity_id, date, part_id, 'tx_count', 1 FROM tx
  UNION ALL SELECT client_id, date, service_id, 'session_count', session_count FROM ({DAILY_SERVICE_USAGE_SQL})
  UNION ALL SELECT client_id, date, service_id, 'unique_services_used', 1 FROM ({DAILY_SERVICE_USAGE_SQL})
  UNION ALL SELECT client_id, date, funnel_id, 'friction_event_count', friction_event_count FROM ({DAILY_FRICTION_STATS_SQL})),
own AS (SELECT * FROM alerts JOIN parts USING (entity_id, metric_name) WHERE date BETWEEN metric_date - 30 AND metric_date),
days AS (SELECT entity_id, metric_name, count(DISTINCT date) AS n FROM own WHERE date < metric_date GROUP BY ALL),
sums AS (SELECT metric_date, anomaly_type, entity_id, metric_name, part_id, coalesce(sum(amount) FILTER (WHERE date = metric_date), 0) AS d,
    coalesce(sum(amount) FILTER (WHERE date < metric_date), 0) / any_value(n) AS u FROM own JOIN days USING (entity_id, metric_name) GROUP BY ALL)
SELECT metric_date, anomaly_type, entity_id, metric_name, part_id, {py_round('d', 4)} AS day_value, {py_round('u', 4)} AS usual_value, {py_round('d - u', 4)} AS contribution
FROM sums WHERE d <> 0 OR u <> 0"""


#: Each run's state of a key, from all rows that had arrived by then, against the state before it.
MONTHLY_ARRIVALS_SQL = f"""
WITH tx AS (SELECT *, {utc_date('loaded_at')} AS run_date, date_trunc('month', {utc_date('operation_time')})::DATE AS month
  FROM business_transactions WHERE status = 'успех'),
turnover AS (
  SELECT k.run_date, k.month, k.business_id AS key,
    [sum(amount) FILTER (WHERE direction = 'приток'), sum(amount) FILTER (WHERE direction = 'отток'), count(*), count(DISTINCT counterparty_id),
     {money(mean('balance_after'))}]::VARCHAR AS state
  FROM (SELECT DISTINCT run_date, month, business_id FROM tx) k
  JOIN tx ON tx.month = k.month AND tx.business_id = k.business_id AND tx.run_date <= k.run_date GROUP BY ALL),
ev AS (SELECT *, {utc_date('loaded_at')} AS run_date, {utc_date('event_time')} AS day, date_trunc('month', {utc_date('event_time')})::DATE AS month FROM service_events),
usage AS (
  SELECT k.run_date, k.month, k.client_id || '|' || k.service_id AS key,
    [count(DISTINCT day), count(*) FILTER (WHERE event_type = 'session_start'), coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)]::VARCHAR AS state
  FROM (SELECT DISTINCT run_date, month, client_id, service_id FROM ev) k
  JOIN ev ON ev.month = k.month AND ev.client_id = k.client_id AND ev.service_id = k.service_id AND ev.run_date <= k.run_date GROUP BY ALL),
states AS (SELECT 'monthly_turnover' AS mart_name, * FROM turnover UNION ALL SELECT 'monthly_service_usage', * FROM usage),
steps AS (SELECT *, lag(state) OVER (PARTITION BY mart_name, month, key ORDER BY run_date) AS before FROM states)
SELECT run_date, mart_name, month, count(*) FILTER (WHERE before IS NULL) AS keys_added, count(*) FILTER (WHERE before <> state) AS keys_changed
FROM steps GROUP BY ALL HAVING keys_added + keys_changed > 0"""

#: Exact counts, which the sketches give too up to their size.
COUNTERPARTY_RETENTION_SQL = f"""
WITH tx AS (SELECT business_id, counterparty_id, {utc_date('operation_time')} AS date FROM business_transactions
  WHERE status = 'успех' AND {utc_date('operation_time')} BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'),
seen AS (SELECT business_id, counterparty_id, count(*) AS n, bool_or(date < DATE '2025-03-01') AS before, bool_or(date >= DATE '2025-03-01') AS after
  FROM tx GROUP BY ALL)
SELECT business_id, sum(n)::BIGINT AS tx_count, count(counterparty_id) FILTER (WHERE before AND after) AS returning_count,
  count(counterparty_id) FILTER (WHERE NOT before) AS new_count, count(counterparty_id) FILTER (WHERE NOT after) AS lost_count
FROM seen GROUP BY ALL"""

ANALYSIS_SQL = {
    "counterparty_retention": COUNTERPARTY_RETENTION_SQL,
    "stream_unique_transactions": DEDUPE_TRANSACTIONS_SQL,
    "flat_history_alerts": FLAT_HISTORY_ALERTS_SQL,
    "seasonal_alerts": SEASONAL_ALERTS_SQL,
    "level_shifts": LEVEL_SHIFTS_SQL,
    "threshold_backtest": THRESHOLD_BACKTEST_SQL,
    "alert_drivers": ALERT_DRIVERS_SQL,
    "monthly_arrivals_job": MONTHLY_ARRIVALS_SQL,
}
