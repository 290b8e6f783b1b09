"""Repair, alert resolution, own rules and scheduled cycles keep their promises."""

import json
from datetime import date, datetime, timezone

import pytest

from pulsemart.__main__ import main
from pulsemart.operators import detect, own_rules, resolution
from pulsemart.plans import repair, reports, service
from pulsemart.schemas import ANOMALY_ALERTS
from pulsemart.sources import MartStore, RawTables
from tests.oracle import data_dir
from tests.rows import entity_days


def test_repaired_marts_equal_their_queries_and_stay(spark, tmp_path):
    source = data_dir("sf0.001")
    raw, store = RawTables(spark, source), MartStore(spark, str(tmp_path))
    for mart in repair.repairable_marts(raw):
        store.upsert(mart.name, mart.settled())
    assert repair.repair_marts(raw, store).count() > 0
    for name, run in (("daily_turnover", reports.run_daily_turnover),
                      ("daily_service_usage", reports.run_daily_service_usage),
                      ("daily_friction_stats", reports.run_daily_friction_stats)):
        assert sorted(store.read(name).collect()) == sorted(run(spark, source).select(*store.spec(name).schema.names).collect())
    assert repair.repair_marts(raw, store).count() == 0


def test_alerts_resolve_on_the_first_scored_normal_day(spark):
    # Made-up history: mean 10, then two surges, a normal day, and a client without a later day.
    usual = [(date(2025, 1, d), 9.0 + 2 * (d % 2)) for d in range(1, 11)]
    surges = [(date(2025, 1, 11), 100.0), (date(2025, 1, 14), 900.0)]
    days = entity_days(spark, "business_id", {"a": [*usual, *surges, (date(2025, 1, 20), 10.0)], "b": [*usual, *surges]},
                       ["inflow_sum"]).withColumn("tx_count", detect.F.lit(1))
    stored = [(None, None, "turnover_anomaly", "business", e, "inflow_sum", *[None] * 6, 0, d)
              for e in "ab" for d, _ in surges]
    normal = resolution.normal_days(days, detect.TURNOVER, date(2025, 1, 1), date(2025, 1, 31))
    found = resolution.resolved_dates(spark.createDataFrame(stored, ANOMALY_ALERTS), normal).collect()
    assert {(r["entity_id"], r["metric_date"].day, r["resolved_date"].day) for r in found} == {("a", 11, 20), ("a", 14, 20)}


def test_rules_come_from_a_file(spark, tmp_path, capsys):
    rule = {"name": "few_sessions", "mart": "daily_service_usage", "entity": "client_id",
            "measure": "session_count", "direction": "drop"}
    rules = tmp_path / "rules.json"
    rules.write_text(json.dumps({"settings": {"sigma": 0.5}, "rules": [rule]}))
    assert main(["detect_own_rules", "--source", data_dir("sf0.01"), "--rules", str(rules), "--show", "5"]) == 0
    assert "few_sessions" in capsys.readouterr().out
    with pytest.raises(ValueError, match="direction"):
        own_rules.parse_rules({"rules": [{**rule, "direction": "sideways"}]})


def test_a_repeated_scheduled_call_changes_no_count(spark):
    call = (date(2025, 3, 18), datetime(2025, 3, 18, 0, 5, tzinfo=timezone.utc))
    rows = service.run_scheduled_cycles(spark, data_dir("sf0.001"), [call, call]).collect()
    assert len(rows) == 20 and len(set(rows)) == 10
