"""Tables that jobs keep over many runs: revised alerts, summaries, registry history, unique transactions."""

import math
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from pulsemart.operators import marts
from pulsemart.operators.detect import ALERT_KEY
from pulsemart.plans import alerts, registry_history, replay, revision, summaries
from pulsemart.schemas import ANOMALY_ALERTS, BUSINESS_TRANSACTIONS
from pulsemart.sources import MartStore, RawTables
from pulsemart.streaming import unique
from tests.oracle import data_dir


def test_revised_alerts_equal_those_judged_now(spark, tmp_path):
    first, last = date(2025, 3, 1), date(2025, 3, 20)
    source, store = data_dir("sf0.01"), MartStore(spark, str(tmp_path))
    store.append_new("anomaly_alerts", replay.replay_every_cycle(RawTables(spark, source), first, last))
    before = {tuple(r[k] for k in ALERT_KEY): r["detected_at"] for r in store.read("anomaly_alerts").collect()}
    judged = alerts.run_detect_range(spark, source, first, last).checkpoint()
    changes = {r["change"] for r in revision.revise_alerts(store, judged, first, last).collect()}
    assert changes == {"added", "changed", "withdrawn"}
    plain = [c for c in ANOMALY_ALERTS.names if c != "detected_at"]
    after = store.read("anomaly_alerts").checkpoint()
    assert sorted(after.select(*plain).collect()) == sorted(judged.select(*plain).collect())
    assert all(before.get(k, r["detected_at"]) == r["detected_at"] for r in after.collect() for k in [tuple(r[x] for x in ALERT_KEY)])
    assert revision.revise_alerts(store, judged, first, last).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_sizes_lie_within_one_percent_of_the_ranks(spark, scale):
    source = data_dir(scale)
    report = summaries.run_payment_size_report(spark, source).collect()
    con = duckdb.connect()
    segments = f"""SELECT business_id, coalesce(arg_max(coalesce(segment, ''), updated_at), '') AS segment
        FROM '{source}/business_clients.parquet' WHERE updated_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY 1"""
    rows = con.execute(f"""SELECT coalesce(segment, ''), direction, list(amount::DOUBLE ORDER BY amount)
        FROM '{source}/business_transactions.parquet' LEFT JOIN ({segments}) USING (business_id)
        WHERE status = 'успех' AND direction IN ('приток', 'отток') AND operation_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
          AND operation_time < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL""").fetchall()
    exact = {(s, d): x for s, d, x in rows}
    assert {(r["segment"], r["direction"]): r["tx_count"] for r in report} == {k: len(x) for k, x in exact.items()}
    for r in report:
        x = exact[r["segment"], r["direction"]]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            low, high = math.floor((q - 0.01) * (len(x) - 1)), math.ceil((q + 0.01) * (len(x) - 1))
            assert x[max(low, 0)] <= r[name] <= x[min(high, len(x) - 1)]


def _clients(spark, rows):
    # Made-up clients: date of the snapshot, id and segment.
    schema = "snapshot_date date, client_id string, full_name string, segment string, region string, primary_product string, subscription_plan string, is_active int"
    return spark.createDataFrame([(d, i, "n", s, "", "", "", 1) for d, i, s in rows], schema)


def test_registry_history_follows_deletions_and_returns(spark, tmp_path):
    d = [date(2025, 1, 1) + timedelta(days=i) for i in range(5)]
    rows = [(d[0], "a", "x"), (d[1], "a", "x"), (d[2], "a", "y"), (d[4], "a", "y"), (d[0], "b", "x"), (d[4], "c", None)]
    want = {("a", "x", d[0], d[2]), ("a", "y", d[2], d[3]), ("a", "y", d[4], None), ("b", "x", d[0], d[1]), ("c", None, d[4], None)}
    for name, calls in (("daily", [[x] for x in d]), ("backlog", [d[:2], d[1:]])):
        store = MartStore(spark, str(tmp_path / name))
        for call in [*calls, calls[-1]]:
            registry_history.record_snapshots(store, "dim_clients", _clients(spark, [r for r in rows if r[0] in call]), call)
        found = store.read("dim_clients_history").select("client_id", "segment", "valid_from", "valid_to").collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert [r["client_id"] for r in registry_history.dimension_on(store, "dim_clients", d[3]).collect()] == []


def test_each_transaction_is_stored_once_in_any_order(spark, tmp_path):
    # Made-up arrivals: copies weeks apart, a first arrival read last, and one older than the memory.
    def row(i, day):
        at = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
        return (i, at, "b", None, None, None, None, 0, None, f"{i} on {day}", at)

    batches = [[("a", 0), ("b", 30)], [("a", 29), ("b", 28), ("c", 2)], [("a", 31), ("c", 1), ("d", 31), ("d", 31)], [("e", 3), ("b", 28)]]
    store = MartStore(spark, str(tmp_path))
    handle = unique.batch_handler(store)
    for number, batch in enumerate(batches):
        for _ in range(2):  # a batch may be run again after a stop
            handle(spark.createDataFrame([row(*x) for x in batch], BUSINESS_TRANSACTIONS), number)
        if number == 1:
            unique.settle(store)
    assert store.count(unique.REPAIRS) > 0
    for _ in range(2):
        unique.settle(store)
        found = sorted(r["payment_purpose"] for r in store.read(unique.UNIQUE).collect())
        assert found == ["a on 0", "b on 28", "c on 1", "d on 31", "e on 3"]
    assert store.count(unique.REPAIRS) == 0


def test_a_stopped_write_leaves_the_table_whole(spark, tmp_path):
    # Made-up turnover; the second write fails on one of its rows.
    store = MartStore(spark, str(tmp_path))
    rows = spark.range(4).selectExpr("DATE '2025-01-01' AS date", "cast(id AS string) AS business_id", *[
        f"cast(1 AS {f.dataType.simpleString()}) AS {f.name}" for f in store.spec("daily_turnover").schema[2:]
    ])
    store.upsert("daily_turnover", rows, note="good")
    broken = rows.selectExpr("date", "IF(business_id = '3', raise_error('stopped'), business_id) AS business_id", *rows.columns[2:])
    with pytest.raises(Exception, match="stopped"):
        store.replace("daily_turnover", broken, date(2025, 1, 1), date(2025, 1, 1))
    assert store.versions("daily_turnover") == [1] and store.count("daily_turnover") == 4
    store.upsert("daily_turnover", rows.where("business_id = '0'").withColumn("business_id", rows["date"].cast("string")))
    assert store.count("daily_turnover") == 5
    assert store.restore("daily_turnover", 1) == 3 and store.count("daily_turnover") == 4 and store.version("daily_turnover").note == "good"


def test_an_upsert_collects_no_keys(spark, tmp_path, monkeypatch, capsys):
    """Stored and updated rows meet in a shuffle, however few they are."""
    store, merged = MartStore(spark, str(tmp_path)), []
    rows = marts.daily_turnover(RawTables(spark, data_dir("sf0.001")).transactions).checkpoint()
    store.upsert("daily_turnover", rows)
    monkeypatch.setattr(store, "_write", lambda spec, rows, before, note=None: merged.append(rows))
    day = rows.agg(F.max("date")).first()[0]
    store.upsert("daily_turnover", rows.where(F.col("date") == F.lit(day)), period=(day - timedelta(days=2), day))
    assert len(merged[0].collect()) == rows.where(F.col("date") >= F.lit(day - timedelta(days=2))).count()
    merged[0].explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
