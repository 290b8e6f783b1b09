"""Streams survive stops and restarts and end equal to the batch results."""

import os
import tempfile
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsemart.plans import alerts, jobs, reports, streams
from pulsemart.sources import RawTables
from pulsemart.streaming import landing
from pulsemart.streaming import marts as streamed
from tests.oracle import data_dir

FEEDS = ("business_transactions", "service_events", "ux_events", "funnel_sessions", "support_tickets")


def split_feed(source: str, target_root: str, table: str, parts: int) -> list[str]:
    """Cut a feed into arrival-ordered files: these chunks stand in for upstream deliveries."""
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    folder = os.path.join(target_root, f"{table}.parquet")
    staging = os.path.join(target_root, "_staging", table)
    os.makedirs(folder, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        paths.append((os.path.join(staging, name), os.path.join(folder, name)))
        pq.write_table(data.slice(i * step, step), paths[-1][0])
    return paths


def deliver(paths):
    """Move staged chunks into the watched folder, as an atomic upstream delivery."""
    for staged, final in paths:
        os.rename(staged, final)


def test_landing_survives_a_restart(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = split_feed(data_dir("sf0.001"), inbox, "business_transactions", 4)
    store = jobs.new_store(spark, "land-test")
    target, ck = store.path("landed"), store.path("_ck")
    deliver(paths[:2])
    landing.land_feed(spark, inbox, "business_transactions", target, ck).awaitTermination()
    deliver(paths[2:])
    landing.land_feed(spark, inbox, "business_transactions", target, ck).awaitTermination()
    landing.land_feed(spark, inbox, "business_transactions", target, ck).awaitTermination()
    landed = landing.read_landed_feed(spark, target, "business_transactions").drop("load_date")
    raw = RawTables(spark, data_dir("sf0.001")).transactions
    assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0


def test_streamed_marts_equal_batch_after_restarts(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = {t: split_feed(data_dir("sf0.001"), inbox, t, 3) for t in FEEDS}
    store = jobs.new_store(spark, "stream-test")
    specs = (streamed.TURNOVER_STREAM, streamed.USAGE_STREAM, streamed.FRICTION_STREAM)
    for step in range(3):
        for paths in chunks.values():
            deliver(paths[step:step + 1])
        for spec in specs:
            streamed.start_mart_stream(
                spark, inbox, spec, store, store.path(f"_ck/{spec.mart}")
            ).awaitTermination()
    source = data_dir("sf0.001")
    expected = {
        "daily_turnover": reports.run_daily_turnover(spark, source),
        "daily_service_usage": reports.run_daily_service_usage(spark, source),
        "daily_friction_stats": reports.run_daily_friction_stats(spark, source),
    }
    for name, want in expected.items():
        got = store.read(name)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


@pytest.mark.parametrize("fault", ["text instead of a decimal", "no status"])
def test_mismatched_files_fail_the_stream(spark, tmp_path, fault):
    """Made-up deliveries: one with amounts as text, one without a declared column."""
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "business_transactions.parquet")).slice(0, 10)
    if fault == "no status":
        rows = rows.drop_columns(["status"])
    else:
        place = rows.schema.get_field_index("amount")
        rows = rows.set_column(place, "amount", rows["amount"].cast(pa.string()))
    folder = tmp_path / "business_transactions.parquet"
    folder.mkdir()
    pq.write_table(rows, folder / "bad.parquet")
    store = jobs.new_store(spark, "bad-stream")
    with pytest.raises((ValueError, StreamingQueryException)):
        landing.land_feed(
            spark, str(tmp_path), "business_transactions", store.path("landed"), store.path("_ck")
        ).awaitTermination()


def test_streamed_alerts_equal_range_detection(spark):
    """With everything in one delivery, all streamed alerts equal those of range detection."""
    source = data_dir("sf0.01")
    got = streams.run_stream_detect_alerts(spark, source)
    last = got.agg({"metric_date": "max"}).first()[0]
    first = got.agg({"metric_date": "min"}).first()[0]
    want = alerts.run_detect_range(spark, source, first, last)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_and_future_rows_hide_no_streamed_alert(spark):
    """Deliveries in arrival order, with late rows; the first also holds a made-up row dated 2030."""
    source, inbox = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = split_feed(source, inbox, "business_transactions", 4)
    rows = pq.read_table(paths[0][0])
    odd = rows.slice(0, 1).to_pylist()[0]
    odd |= {"transaction_id": "made-up", "operation_time": odd["operation_time"].replace(year=2030)}
    pq.write_table(pa.concat_tables([rows, pa.Table.from_pylist([odd], rows.schema)]), paths[0][0])
    store = jobs.new_store(spark, "late-alerts")
    for path in paths:
        deliver([path])
        streamed.start_mart_stream(
            spark, inbox, streamed.TURNOVER_STREAM, store, store.path("_ck"), alerts=streamed.AlertOptions()
        ).awaitTermination()
    got = {r["alert_id"] for r in store.read("anomaly_alerts").collect()}
    want = alerts.run_detect_range(spark, source, date(2025, 1, 1), date(2025, 3, 31))
    want = {r["alert_id"] for r in want.where("entity_type = 'business' AND metric_name IN ('inflow_sum', 'tx_count')").collect()}
    assert want and want <= got


def test_a_retried_batch_lands_once(spark):
    from pulsemart.schemas import BUSINESS_TRANSACTIONS
    from pulsemart.streaming.feeds import land_batch, read_landed

    tx = RawTables(spark, data_dir("sf0.001")).transactions
    target = jobs.new_store(spark, "retry").path("landed")
    land_batch(tx.limit(200), target, 0, "operation_time")
    land_batch(tx, target, 1, "operation_time")
    land_batch(tx, target, 1, "operation_time")
    landed = read_landed(spark, target, BUSINESS_TRANSACTIONS)
    assert landed.where("batch_id = 1").count() == tx.count()
    assert landed.where("batch_id = 0").count() == 200
