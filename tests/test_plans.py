"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian steps."""

from datetime import date

from pulsemart.operators import marts
from pulsemart.plans import alerts, reports
from pulsemart.plans.jobs import daily_range
from pulsemart.functions import ts_in_dates
from pulsemart.sources import RawTables
from tests.oracle import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_filter_is_pushed_into_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    tx = RawTables(spark, data_dir("sf0.01")).transactions
    lo, hi = daily_range(date(2025, 3, 20))
    plan = plan_of(marts.daily_turnover(tx.where(ts_in_dates("operation_time", lo, hi))))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(operation_time" in plan
    assert "EqualTo(status" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "payment_purpose" not in read_schema and "loaded_at" not in read_schema


def test_no_python_or_cartesian_steps(spark):
    source = data_dir("sf0.01")
    for df in (
        alerts.run_detect_all(spark, source),
        alerts.run_detect_range(spark, source),
        reports.run_daily_friction_stats(spark, source),
        reports.run_friction_enriched(spark, source),
    ):
        plan = plan_of(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_stored_reads_prune_partitions(spark, tmp_path):
    from datetime import date

    from pulsemart.plans.jobs import stored_window
    from pulsemart.sources import MartStore

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    store = MartStore(spark, str(tmp_path))
    tx = RawTables(spark, data_dir("sf0.001")).transactions
    store.upsert("daily_turnover", marts.daily_turnover(tx))
    plan = plan_of(stored_window(store, "daily_turnover", date(2025, 3, 20)))
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "year_month" in filters and "date" in filters


def test_replayed_refreshes_read_one_run_folder_each(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from pulsemart.plans.jobs import replay_daily_turnover
    from pulsemart.sources import MartStore

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    store = MartStore(spark, str(tmp_path))
    tx = RawTables(spark, data_dir("sf0.001")).transactions
    replay_daily_turnover(tx, store, date(2025, 1, 1), date(2025, 1, 3))
    runs_path = store.path("_refresh_runs_daily_turnover")
    folders = sorted(f for f in os.listdir(runs_path) if f.startswith("run_as_of="))
    assert folders == ["run_as_of=2025-01-01", "run_as_of=2025-01-02", "run_as_of=2025-01-03"]
    one_run = spark.read.parquet(runs_path).where(F.col("run_as_of") == F.lit(date(2025, 1, 2)))
    filters = plan_of(one_run).split("PartitionFilters: ")[1].split("]")[0]
    assert "run_as_of" in filters
