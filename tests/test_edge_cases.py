"""Hand-computed cases for the marts, baselines, rules and stored tables."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulsemart.config import Settings, ZERO_UUID
from pulsemart.operators import detect, dimensions, marts
from pulsemart.operators.baselines import client_day_friction
from pulsemart.plans import jobs
from pulsemart.sources import MartStore
from tests import rows

T = date(2025, 3, 20)
SCORED = T - timedelta(days=1)
DETECTED = datetime(2025, 3, 20, 0, 5, tzinfo=timezone.utc)
H = [8, 12, 8, 12, 8, 12]


def history(values, last=SCORED - timedelta(days=1)):
    return [(last - timedelta(days=i), float(v)) for i, v in enumerate(reversed(values))]


def turnover_days(spark, per_entity):
    return rows.entity_days(spark, "business_id", per_entity, ["inflow_sum", "tx_count"])


def alerts_of(df):
    return {(r["entity_id"], r["metric_name"]): r for r in df.collect()}


def test_severity_bands(spark):
    per = {f"b{v}": history(H) + [(SCORED, float(v))] for v in (13, 14, 15, 16, 18)}
    got = alerts_of(detect.detect_day(turnover_days(spark, per), detect.TURNOVER.only("tx_count"), T, DETECTED))
    assert ("b13", "tx_count") not in got
    assert {k[0]: r["severity"] for k, r in got.items()} == {
        "b14": "low", "b15": "medium", "b16": "high", "b18": "critical",
    }
    assert got[("b14", "tx_count")]["deviation_sigma"] == 2.0


def test_direction_of_each_rule(spark):
    per = {"e": history(H) + [(SCORED, 6.0)]}
    turnover = alerts_of(detect.detect_day(turnover_days(spark, per), detect.TURNOVER, T, DETECTED))
    assert set(turnover) == {("e", "inflow_sum"), ("e", "tx_count")}
    usage = rows.entity_days(spark, "client_id", per, ["total_sessions", "unique_services"])
    assert len(alerts_of(detect.detect_day(usage, detect.SERVICE_USAGE, T, DETECTED))) == 2
    friction = rows.entity_days(
        spark, "client_id", per, ["total_friction", "avg_success_rate", "avg_duration"]
    )
    got = alerts_of(detect.detect_day(friction, detect.FRICTION, T, DETECTED))
    assert set(got) == {("e", "funnel_success_rate")}


def test_message_and_figures(spark):
    per = {"b": history(H) + [(SCORED, 14.0)]}
    days = turnover_days(spark, per).withColumn("tx_count", F.col("tx_count").cast("bigint"))
    (alert,) = detect.detect_day(days, detect.TURNOVER.only("tx_count"), T, DETECTED).collect()
    assert alert["details"] == "всплеск числа транзакций: 14 (норма 10.0 ± 2.0)"
    assert (alert["metric_value"], alert["baseline_mean"], alert["baseline_std"]) == (14.0, 10.0, 2.0)
    assert alert["metric_date"] == SCORED and alert["is_resolved"] == 0
    assert len(alert["alert_id"]) == 36


def test_flat_history_never_alerts(spark):
    per = {"b": history([10] * 6) + [(SCORED, 1000.0)]}
    assert detect.detect_day(turnover_days(spark, per), detect.TURNOVER, T, DETECTED).count() == 0


def test_short_history_needs_five_days(spark):
    four = {"b": history([8, 12, 8, 12]) + [(SCORED, 30.0)]}
    five = {"b": history([8, 12, 8, 12, 8]) + [(SCORED, 30.0)]}
    assert detect.detector_baseline(turnover_days(spark, four), detect.TURNOVER, T).count() == 0
    assert detect.detector_baseline(turnover_days(spark, five), detect.TURNOVER, T).count() == 1


def test_window_edges(spark):
    per = {"b": [(T - timedelta(days=d), float(d)) for d in (32, 31, 2, 1)]}
    base = detect.detector_baseline(
        turnover_days(spark, per), detect.TURNOVER, T, Settings(min_history_days=1)
    ).first()
    assert base["days_count"] == 2
    assert base["mean__tx_count"] == pytest.approx((31 + 2) / 2)


def test_silent_entity_raises_nothing(spark):
    per = {"b": history(H)}
    assert detect.detect_day(turnover_days(spark, per), detect.TURNOVER, T, DETECTED).count() == 0


def test_turnover_day(spark):
    d = date(2025, 3, 1)
    tx = rows.transactions(spark, [
        {"operation_time": rows.at(d, 9), "business_id": "b", "amount": Decimal("100.00"),
         "balance_after": Decimal("100.00"), "counterparty_id": "x"},
        {"operation_time": rows.at(d, 10), "business_id": "b", "amount": Decimal("40.00"),
         "direction": "отток", "is_cash_withdrawal": 1, "balance_after": Decimal("60.00"),
         "counterparty_id": "y"},
        {"operation_time": rows.at(d, 11), "business_id": "b", "amount": Decimal("999.00"),
         "status": "отказ"},
    ])
    (r,) = marts.daily_turnover(tx).collect()
    assert (r["inflow_sum"], r["outflow_sum"], r["tx_count"]) == (Decimal("100.00"), Decimal("40.00"), 2)
    assert r["avg_tx_amount"] == Decimal("70.00")
    assert r["cash_withdrawal_sum"] == Decimal("40.00")
    assert (r["balance_avg"], r["balance_min"], r["balance_volatility"]) == (
        Decimal("80.00"), Decimal("60.00"), Decimal("20.00"))
    assert r["unique_counterparties"] == 2 and r["active_day"] == 1


def test_no_inflow_is_zero_not_null(spark):
    tx = rows.transactions(spark, [
        {"operation_time": rows.at(date(2025, 3, 1)), "business_id": "b", "direction": "отток"},
    ])
    assert marts.daily_turnover(tx).first()["inflow_sum"] == Decimal("0.00")


def test_money_means_truncate(spark):
    tx = rows.transactions(spark, [
        {"operation_time": rows.at(date(2025, 3, 1)), "business_id": "b", "amount": Decimal(a)}
        for a in ("0.01", "0.02", "0.02")
    ])
    assert marts.daily_turnover(tx).first()["avg_tx_amount"] == Decimal("0.01")


def test_status_and_direction_match_exactly(spark):
    d = date(2025, 3, 1)
    tx = rows.transactions(spark, [
        {"operation_time": rows.at(d), "business_id": "b", "status": "УСПЕХ"},
        {"operation_time": rows.at(d), "business_id": "b", "status": None},
        {"operation_time": rows.at(d), "business_id": "b", "direction": " приток"},
        {"operation_time": rows.at(d), "business_id": "b"},
    ])
    (r,) = marts.daily_turnover(tx).collect()
    assert r["tx_count"] == 2 and r["inflow_count"] == 1


def test_null_purchase_counts_without_amount(spark):
    d = date(2025, 3, 1)
    ev = rows.service_events(spark, [
        {"event_time": rows.at(d), "client_id": "c", "event_type": "purchase", "amount": Decimal("10.00")},
        {"event_time": rows.at(d), "client_id": "c", "event_type": "purchase", "amount": None},
        {"event_time": rows.at(d), "client_id": "c", "event_type": "Purchase", "amount": Decimal("5.00")},
    ])
    (r,) = marts.daily_service_usage(ev).collect()
    assert (r["tx_sum"], r["tx_count"], r["event_count"]) == (10.0, 2, 3)


def test_two_services_in_a_month(spark):
    ev = rows.service_events(spark, [
        {"event_time": rows.at(date(2025, 3, 1)), "client_id": "c", "service_id": "s1", "event_type": "view"},
        {"event_time": rows.at(date(2025, 3, 2)), "client_id": "c", "service_id": "s2", "event_type": "view"},
        {"event_time": rows.at(date(2025, 3, 2), 20), "client_id": "c", "service_id": "s2", "event_type": "view"},
    ])
    got = {r["service_id"]: r for r in marts.monthly_service_usage(ev).collect()}
    assert set(got) == {"s1", "s2"}
    assert all(r["unique_services_used"] == 1 for r in got.values())
    assert got["s2"]["active_days"] == 1


def _one_sided(spark):
    d = date(2025, 3, 1)
    ux = rows.ux_events(spark, [{"event_time": rows.at(d), "client_id": "c", "funnel_id": "f1"}])
    se = rows.sessions(spark, [
        {"start_time": rows.at(d), "client_id": "c", "funnel_id": "f2", "is_completed": 1,
         "duration_sec": 100},
    ])
    tk = rows.tickets(spark, [{"created_at": rows.at(d), "client_id": "c"} for _ in range(3)])
    return marts.daily_friction_stats(ux, se, tk)


def test_one_sided_funnels(spark):
    got = {r["funnel_id"]: r for r in _one_sided(spark).collect()}
    assert (got["f1"]["funnel_success_rate"], got["f2"]["funnel_success_rate"]) == (0.0, 1.0)
    assert got["f1"]["ux_tickets_count"] == got["f2"]["ux_tickets_count"] == 3
    assert got["f1"]["avg_task_duration_sec"] == 0.0
    (day,) = client_day_friction(_one_sided(spark)).collect()
    assert day["avg_success_rate"] == 0.5 and day["total_friction"] == 1


def test_both_funnels_survive_an_upsert(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.upsert("daily_friction_stats", _one_sided(spark))
    store.upsert("daily_friction_stats", _one_sided(spark))
    assert store.count("daily_friction_stats") == 2


def test_tickets_only_give_no_row(spark):
    d = date(2025, 3, 1)
    ux = rows.ux_events(spark, [{"event_time": rows.at(d), "client_id": "c", "funnel_id": "f"}])
    se = rows.sessions(spark, [{"start_time": rows.at(d), "client_id": "c", "funnel_id": "f"}])
    tk = rows.tickets(spark, [{"created_at": rows.at(d), "client_id": "other"}])
    out = marts.daily_friction_stats(ux.limit(0), se.limit(0), tk)
    assert out.count() == 0


def test_missing_funnel_groups_with_zero_uuid(spark):
    d = date(2025, 3, 1)
    ux = rows.ux_events(spark, [
        {"event_time": rows.at(d), "client_id": "c", "funnel_id": None, "event_type": "Rage_Click"},
        {"event_time": rows.at(d), "client_id": "c", "funnel_id": ZERO_UUID, "event_type": "rage_click"},
    ])
    (r,) = marts.daily_ux_events(ux).collect()
    assert (r["funnel_id"], r["friction_event_count"], r["rage_click_count"]) == (ZERO_UUID, 2, 1)


def test_rounding_tie_follows_python(spark):
    d = date(2025, 3, 1)
    se = rows.sessions(spark, [
        {"start_time": rows.at(d), "client_id": "c", "funnel_id": "f", "is_completed": int(i == 0)}
        for i in range(32)
    ])
    ux = rows.ux_events(spark, [{"event_time": rows.at(d), "client_id": "c", "funnel_id": "f"}])
    tk = rows.tickets(spark, [{"created_at": rows.at(d), "client_id": "z"}])
    out = marts.daily_friction_stats(ux, se, tk)
    assert out.first()["funnel_success_rate"] == 0.0312 == round(1 / 32, 4)


def test_late_rows_reach_monthly_not_daily(spark, tmp_path):
    t = date(2025, 1, 26)
    tx = rows.transactions(spark, [
        {"operation_time": rows.at(date(2025, 1, 24)), "business_id": "b"},
        {"operation_time": rows.at(date(2025, 1, 23)), "business_id": "b"},
    ])
    store = MartStore(spark, str(tmp_path))
    daily = jobs.refresh_turnover(tx, store, t)
    assert [r["date"] for r in daily.collect()] == [date(2025, 1, 24)]
    assert store.read("monthly_turnover").first()["tx_count"] == 2


def test_month_edge_of_monthly_lookback():
    assert jobs.monthly_range(date(2025, 2, 1))[0] == date(2024, 12, 1)
    assert jobs.monthly_range(date(2025, 2, 2))[0] == date(2025, 1, 1)


def test_registry_change_keeps_dropped_rows(spark, tmp_path):
    schema = "business_id string, company_name string, inn string, industry string, " \
             "segment string, region string, tax_regime string, current_tariff string, " \
             "is_active boolean, updated_at timestamp"
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    first = spark.createDataFrame([
        ("a", "Old A", None, None, None, None, None, None, True, t0),
        ("b", "B", "1", None, None, None, None, None, None, t0),
    ], schema)
    second = spark.createDataFrame([
        ("a", "Old A", None, None, None, None, None, None, True, t0),
        ("a", "New A", None, None, None, None, None, None, False, t0 + timedelta(days=5)),
    ], schema)
    store = MartStore(spark, str(tmp_path))
    store.upsert("dim_businesses", dimensions.dim_businesses(first, t0 + timedelta(days=1)))
    store.upsert("dim_businesses", dimensions.dim_businesses(second, t0 + timedelta(days=6)))
    got = {r["business_id"]: r for r in store.read("dim_businesses").collect()}
    assert got["a"]["company_name"] == "New A" and got["a"]["is_active"] == 0
    assert got["b"]["company_name"] == "B" and got["b"]["is_active"] == 0
    assert got["b"]["industry"] == ""
