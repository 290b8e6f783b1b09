"""Laws that tie the jobs together: repeated runs, replays, ranges and partitioning."""

from datetime import date, datetime, timedelta, timezone

import pytest

from pulsemart.operators import marts
from pulsemart.plans import alerts, jobs, reports, service
from pulsemart.sources import MartStore, RawTables
from tests.oracle import data_dir

T = date(2025, 3, 20)
DETECTED = datetime(2025, 3, 20, 0, 5, tzinfo=timezone.utc)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_cycle_changes_nothing(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = MartStore(spark, str(tmp_path))
    jobs.startup(raw, store, T)
    first = jobs.run_cycle(raw, store, T, DETECTED)
    assert not first.failures
    assert store.count("business_baseline") > 0
    tables = ("daily_turnover", "daily_friction_stats", "anomaly_alerts", "business_baseline",
              "client_friction_baseline", "monthly_service_usage", "dim_clients")
    snapshot = {n: store.read(n).collect() for n in tables}
    second = jobs.run_cycle(raw, store, T, DETECTED + timedelta(minutes=5))
    assert second.appended.count() == 0
    for name, before in snapshot.items():
        assert sorted(map(tuple, store.read(name).collect())) == sorted(map(tuple, before))


def test_second_startup_changes_nothing(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = MartStore(spark, str(tmp_path))
    a = {r["table_name"]: r["row_count"] for r in jobs.startup(raw, store, T).collect()}
    b = {r["table_name"]: r["row_count"] for r in jobs.startup(raw, store, T).collect()}
    assert a == b and len(a) == 13


def test_failed_dimension_source_is_reported(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path / "missing"))
    report = jobs.sync_dimensions(raw, MartStore(spark, str(tmp_path / "store")), DETECTED)
    assert set(report.failures) == {"dim_businesses", "dim_clients", "dim_services", "dim_funnels"}
    assert all(n is None for _, n in report.rows)


def test_replayed_refreshes_equal_the_settled_mart(spark, tmp_path):
    tx = RawTables(spark, data_dir("sf0.001")).transactions
    store = MartStore(spark, str(tmp_path))
    first, last = date(2025, 2, 1), date(2025, 2, 14)
    replayed = jobs.replay_daily_turnover(tx, store, first, last)
    settled = jobs.settled_daily_turnover(tx).where(
        (marts.F.col("date") >= first - timedelta(days=2)) & (marts.F.col("date") <= last)
    )
    assert same_rows(replayed, settled)


def test_upsert_twice_is_the_same(spark):
    a = service.run_upsert_daily_turnover(spark, data_dir("sf0.001"))
    store = jobs.new_store(spark, "twice")
    tx = RawTables(spark, data_dir("sf0.001")).transactions
    upd = marts.daily_turnover(tx.where(tx.operation_time >= datetime(2025, 3, 8, tzinfo=timezone.utc)).where(
        tx.operation_time < datetime(2025, 3, 11, tzinfo=timezone.utc)))
    store.upsert("daily_turnover", marts.daily_turnover(
        tx.where(tx.loaded_at < datetime(2025, 3, 10, tzinfo=timezone.utc))))
    store.upsert("daily_turnover", upd)
    store.upsert("daily_turnover", upd)
    assert same_rows(a, store.read("daily_turnover"))


def test_range_detection_equals_daily_detection(spark):
    source = data_dir("sf0.01")
    ranged = alerts.run_detect_range(spark, source, date(2025, 3, 10), date(2025, 3, 12))
    for d in (date(2025, 3, 10), date(2025, 3, 11), date(2025, 3, 12)):
        as_of = d + timedelta(days=1)
        daily = alerts.run_detect_all(
            spark, source, as_of, datetime(as_of.year, as_of.month, as_of.day, 0, 5, tzinfo=timezone.utc)
        )
        assert same_rows(ranged.where(ranged.metric_date == d), daily)


def test_results_do_not_depend_on_partitioning(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    base = marts.daily_friction_stats(raw.ux_events, raw.sessions, raw.tickets)
    shuffled = marts.daily_friction_stats(
        raw.ux_events.repartition(13), raw.sessions.repartition(3), raw.tickets.repartition(7)
    )
    assert same_rows(base, shuffled)


def test_trend_sums_to_daily_alerts(spark):
    source = data_dir("sf0.01")
    trend = alerts.run_alert_trend_daily(spark, source)
    day = date(2025, 3, 19)
    total = sum(r["alerts_count"] for r in trend.where(trend.metric_date == day).collect())
    assert total == alerts.run_detect_all(spark, source).count()


def test_approx_counterparties_within_bounds(spark):
    source = data_dir("sf0.01")
    exact = {(r["date"], r["business_id"]): r["unique_counterparties"]
             for r in reports.run_daily_turnover(spark, source).collect()}
    for r in reports.run_approx_daily_counterparties(spark, source).collect():
        e = exact[(r["date"], r["business_id"])]
        assert abs(r["approx_counterparties"] - e) <= max(1, 0.05 * e)


def test_approx_quartiles_within_rank_bounds(spark):
    import math

    source = data_dir("sf0.01")
    tx = RawTables(spark, source).transactions
    daily = marts.daily_turnover(tx)
    values = {}
    for r in daily.collect():
        values.setdefault(r["business_id"], []).append((r["date"], r))
    for row in service.run_approx_business_quartiles(spark, source).collect():
        days = 30 if row["baseline_period"] == "30d" else 90
        lo, hi = T - timedelta(days=days + 1), T - timedelta(days=2)
        xs = sorted(float(r[row["metric"]]) for d, r in values[row["business_id"]] if lo <= d <= hi)
        n = len(xs)
        for q, got in ((0.25, row["p25"]), (0.75, row["p75"])):
            a = max(0, math.floor((q - 0.01) * (n - 1)))
            b = min(n - 1, math.ceil((q + 0.01) * (n - 1)))
            assert xs[a] <= got <= xs[b]


def test_replay_with_prompt_arrivals_equals_range_detection(spark, tmp_path):
    """When every row arrives at its event time, the replayed cycle sees the full marts."""
    from pulsemart.plans.replay import replay_cycle_alerts
    from pyspark.sql import functions as F

    source = data_dir("sf0.01")
    prompt = tmp_path / "prompt"
    raw = RawTables(spark, source)
    # Rewritten copies of the feeds in which each row arrives exactly at its event time.
    for table, ts in (("business_transactions", "operation_time"), ("service_events", "event_time"),
                      ("ux_events", "event_time"), ("funnel_sessions", "start_time")):
        raw.table(table).withColumn("loaded_at", F.col(ts)).write.parquet(str(prompt / f"{table}.parquet"))
    for table in ("support_tickets", "business_clients", "retail_clients", "ecosystem_services",
                  "funnel_definitions"):
        raw.table(table).write.parquet(str(prompt / f"{table}.parquet"))
    first, last = date(2025, 2, 20), date(2025, 3, 5)
    replayed = replay_cycle_alerts(RawTables(spark, str(prompt)), first, last)
    ranged = alerts.run_detect_range(spark, str(prompt), first, last)
    # The replayed first cycle of a day runs at midnight; range detection stamps 00:05.
    assert same_rows(replayed.drop("detected_at"), ranged.drop("detected_at"))
    late = replay_cycle_alerts(raw, first, last)
    assert late.count() > 0


def test_failing_stage_does_not_stop_the_cycle(spark, tmp_path):
    """A landing zone without service events: that refresh and its detector fail alone."""
    import shutil

    source = data_dir("sf0.001")
    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ("business_transactions", "ux_events", "funnel_sessions", "support_tickets",
                 "business_clients", "retail_clients", "ecosystem_services", "funnel_definitions"):
        shutil.copy(f"{source}/{name}.parquet", partial / f"{name}.parquet")
    raw = RawTables(spark, str(partial))
    store = MartStore(spark, str(tmp_path / "store"))
    report = jobs.run_cycle(raw, store, T, DETECTED)
    assert "service_usage" in report.failures
    assert "turnover" not in report.failures and "friction" not in report.failures
    assert store.count("daily_turnover") > 0 and store.count("daily_friction_stats") > 0


def test_dimension_sync_is_due_once_a_day(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = MartStore(spark, str(tmp_path))
    assert jobs.dims_due(store, DETECTED)
    jobs.sync_dimensions(raw, store, DETECTED)
    assert not jobs.dims_due(store, DETECTED + timedelta(hours=23))
    assert jobs.dims_due(store, DETECTED + timedelta(hours=24))
    jobs.sync_dimensions(raw, store, DETECTED + timedelta(hours=5), only=["dim_services"])
    due = jobs.dims_due(store, DETECTED + timedelta(hours=24))
    assert due == ["dim_businesses", "dim_clients", "dim_funnels"]


BRUTE_FORCE_TURNOVER_CYCLES = """
WITH tx AS (
  SELECT business_id, amount, direction, loaded_at,
    (DATE '1970-01-01' + CAST(floor(epoch_us(operation_time) / 86400000000) AS INTEGER)) AS d
  FROM business_transactions WHERE status = 'успех'),
days AS (SELECT DATE '{first}' + CAST(i AS INTEGER) AS day FROM range(0, {n_days}) t(i)),
ticks AS (SELECT day, (CAST(day AS TIMESTAMP) + INTERVAL 1 DAY + i * INTERVAL 5 MINUTE) AT TIME ZONE 'UTC' AS t
          FROM days, range(0, 288) s(i)),
settled AS (
  SELECT d, business_id, sum(CASE WHEN direction = 'приток' THEN amount ELSE 0 END)::DOUBLE AS inflow,
    count(*)::DOUBLE AS txc
  FROM tx WHERE loaded_at < (CAST(d AS TIMESTAMP) + INTERVAL 3 DAY - INTERVAL 5 MINUTE) AT TIME ZONE 'UTC'
  GROUP BY 1, 2),
seen AS (
  SELECT k.day, k.t, x.d, x.business_id,
    sum(CASE WHEN x.direction = 'приток' THEN x.amount ELSE 0 END)::DOUBLE AS inflow, count(*)::DOUBLE AS txc
  FROM ticks k JOIN tx x ON x.d IN (k.day - 1, k.day) AND x.loaded_at < k.t
  GROUP BY 1, 2, 3, 4),
history AS (
  SELECT k.day, k.t, s.business_id, s.inflow, s.txc FROM ticks k
  JOIN settled s ON s.d BETWEEN k.day - 30 AND k.day - 2
  UNION ALL
  SELECT day, t, business_id, inflow, txc FROM seen WHERE d = day - 1),
base AS (
  SELECT day, t, business_id, avg(inflow) AS m_in, stddev_pop(inflow) AS s_in,
    avg(txc) AS m_tx, stddev_pop(txc) AS s_tx, count(*) AS n
  FROM history GROUP BY 1, 2, 3 HAVING count(*) >= 5),
scored AS (
  SELECT b.day, b.t, b.business_id,
    CASE WHEN b.s_in >= 1e-9 THEN CAST(printf('%.9f', (c.inflow - b.m_in) / b.s_in) AS DOUBLE) END AS z_in,
    CASE WHEN b.s_tx >= 1e-9 THEN CAST(printf('%.9f', (c.txc - b.m_tx) / b.s_tx) AS DOUBLE) END AS z_tx
  FROM base b JOIN seen c ON c.day = b.day AND c.t = b.t AND c.business_id = b.business_id AND c.d = b.day),
fired AS (
  SELECT day, business_id, 'inflow_sum' AS metric_name, t, z_in AS z FROM scored WHERE abs(z_in) >= 2
  UNION ALL SELECT day, business_id, 'tx_count', t, z_tx FROM scored WHERE abs(z_tx) >= 2)
SELECT day AS metric_date, business_id AS entity_id, metric_name, min(t) AS detected_at,
  CAST(printf('%.4f', arg_min(z, t)) AS DOUBLE) AS deviation_sigma
FROM fired GROUP BY 1, 2, 3"""


def test_every_cycle_replay_matches_a_tick_by_tick_brute_force(spark):
    from pulsemart.operators.detect import TURNOVER
    from pulsemart.plans.replay import replay_every_cycle
    from tests.oracle import compare, duckdb_rows

    source = data_dir("sf0.01")
    first, days = date(2025, 2, 24), 3
    got = replay_every_cycle(RawTables(spark, source), first, first + timedelta(days=days - 1))
    got = got.where(got.anomaly_type == TURNOVER.anomaly_type).select(
        "metric_date", "entity_id", "metric_name", "detected_at", "deviation_sigma"
    )
    want = duckdb_rows(source, BRUTE_FORCE_TURNOVER_CYCLES.format(first=first.isoformat(), n_days=days))
    assert len(want) > 0
    problems = compare(got, want, ["metric_date", "entity_id", "metric_name"])
    assert not problems, "\n".join(problems[:10])


def test_cycle_stores_both_baseline_periods(spark, tmp_path):
    from tests.oracle import compare

    source = data_dir("sf0.001")
    store = MartStore(spark, str(tmp_path))
    raw = RawTables(spark, source)
    jobs.startup(raw, store, T)
    jobs.run_cycle(raw, store, T, DETECTED)
    for table, key, direct in (
        ("business_baseline", "business_id", service.run_business_baseline),
        ("client_service_baseline", "client_id", service.run_client_service_baseline),
        ("client_friction_baseline", "client_id", service.run_client_friction_baseline),
    ):
        stored = store.read(table)
        assert stored.select("baseline_period").distinct().count() == 2
        assert not compare(stored, direct(spark, source).toPandas(), [key, "baseline_period", "metric"])


def test_replayed_refreshes_without_late_rows_equal_the_daily_mart(spark, tmp_path):
    from pyspark.sql import functions as F

    tx = RawTables(spark, data_dir("sf0.001")).transactions
    # A rewritten copy of the feed in which every row arrives at its operation time.
    prompt = tx.withColumn("loaded_at", F.col("operation_time"))
    first, last = date(2025, 2, 1), date(2025, 2, 10)
    replayed = jobs.replay_daily_turnover(prompt, MartStore(spark, str(tmp_path)), first, last)
    direct = marts.daily_turnover(prompt).where(
        (F.col("date") >= first - timedelta(days=2)) & (F.col("date") <= last)
    )
    assert same_rows(replayed, direct)


def test_empty_update_leaves_the_files_alone(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    jobs.refresh_turnover(RawTables(spark, data_dir("sf0.001")).transactions, store, T)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert files
    assert not store.upsert("daily_turnover", store.read("daily_turnover").where("false"), period=(T, T))
    assert not store.upsert("daily_turnover", store.read("daily_turnover").where("false"))
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files


def test_table_without_a_declared_column_fails(spark, tmp_path):
    tx = RawTables(spark, data_dir("sf0.001")).transactions
    tx.drop("status").write.parquet(f"{tmp_path}/business_transactions.parquet")
    with pytest.raises(ValueError, match="status"):
        RawTables(spark, str(tmp_path)).transactions
