"""Monthly marts kept current from new arrivals alone.

Exact monthly figures need every row of a month, late ones included, but not its raw rows again. Each
run stores sums of what arrived on its date, and every counterparty (or active day) that no earlier run
has seen in the month. A month's mart rows add up from these.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemart.config import INFLOW, OUTFLOW, PURCHASE, SESSION_START, day_start
from pulsemart.functions import count_where, money_from_double, money_sum, safe_ratio, ts_in_dates, utc_date
from pulsemart.operators.marts import successful
from pulsemart.plans import jobs
from pulsemart.sources import MartStore, RawTables
from pulsemart.sources.store import conform


@dataclass(frozen=True)
class MonthlyMart:
    """A monthly mart that adds up from sums and from parts that are counted once a month.

    sums: the columns of its stored sums, as aggregates of raw rows. part: what is counted once.
    columns: the mart's measures from the totals of all runs so far.
    """

    name: str
    keys: tuple[str, ...]
    event_time: str
    part: Callable[[], Column]
    sums: Callable[[], dict[str, Column]]
    columns: Callable[[], dict[str, Column]]
    kept: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _is(name: str, value: str) -> Column:
    return F.col(name) == F.lit(value)


MONTHLY_TURNOVER = MonthlyMart(
    "monthly_turnover", ("business_id",), "operation_time",
    part=lambda: F.col("counterparty_id"),
    sums=lambda: {
        "inflow_sum": money_sum(F.when(_is("direction", INFLOW), F.col("amount"))),
        "outflow_sum": money_sum(F.when(_is("direction", OUTFLOW), F.col("amount"))),
        "tx_count": F.count(F.lit(1)),
        "balance_sum": F.coalesce(F.sum("balance_after"), F.lit(0)),
        "balance_count": F.count("balance_after"),
    },
    columns=lambda: {
        "inflow_sum": F.col("inflow_sum"), "outflow_sum": F.col("outflow_sum"), "tx_count": F.col("tx_count"),
        "avg_balance": money_from_double(safe_ratio("balance_sum", "balance_count")),
        "unique_counterparties": F.col("new_parts"),
    },
    kept=successful,
)
MONTHLY_SERVICE_USAGE = MonthlyMart(
    "monthly_service_usage", ("client_id", "service_id"), "event_time",
    part=lambda: utc_date("event_time").cast("string"),
    sums=lambda: {
        "session_count": count_where(_is("event_type", SESSION_START)),
        "purchase_sum": F.coalesce(F.sum(F.when(_is("event_type", PURCHASE), F.col("amount"))), F.lit(0)),
    },
    columns=lambda: {
        "active_days": F.col("new_parts"), "session_count": F.col("session_count"),
        "tx_sum": F.col("purchase_sum").cast("double"), "unique_services_used": F.lit(1),
    },
)


def absorb_arrivals(store: MartStore, mart: MonthlyMart, arrivals: DataFrame) -> DataFrame:
    """Add newly arrived raw rows to a monthly mart; count the keys that each run added or changed.

    arrivals: raw rows with loaded_at. The rows that arrived on one UTC date are one run, and after a pause
    one call may catch up on many. Returns run_date, month, keys_added and keys_changed for the
    months that a run changed. A run that is stored already adds nothing; it only completes what a
    stopped call left undone. Give a date only when all its rows have arrived.
    """
    keys = ["month", *mart.keys]
    rows = mart.kept(arrivals).select(
        "*", F.trunc(utc_date(mart.event_time), "month").alias("month"), utc_date("loaded_at").alias("run_date"), mart.part().alias("part")
    )
    store.append_new(f"{mart.name}_seen", rows.where("part IS NOT NULL").groupBy(*keys, "part").agg(F.min("run_date").alias("run_date")))
    sums = rows.groupBy(*keys, "run_date").agg(*[x.alias(name) for name, x in mart.sums().items()]).checkpoint(eager=True)
    months = [r["month"] for r in sums.select("month").distinct().collect()]
    if not months:
        return store.spark.createDataFrame([], "run_date date, month date, keys_added bigint, keys_changed bigint")
    span = min(months), max(months)
    runs = sums.select("run_date").distinct()
    first = store.read_period(f"{mart.name}_seen", *span).join(F.broadcast(runs), "run_date", "left_semi")
    first = first.groupBy(*keys, "run_date").agg(F.count(F.lit(1)).alias("new_parts"))
    fresh = store.append_new(f"{mart.name}_sums", sums.join(first, [*keys, "run_date"], "left").fillna(0, ["new_parts"]))

    touched = store.read_period(f"{mart.name}_sums", *span).join(sums.select(*keys).distinct(), keys, "left_semi")
    so_far = Window.partitionBy(*keys).orderBy("run_date")
    totals = [F.sum(x).over(so_far).alias(x) for x in (*mart.sums(), "new_parts")]
    spec = store.spec(mart.name)
    states = touched.select(*keys, "run_date", *totals).select(*keys, "run_date", *[x.alias(name) for name, x in mart.columns().items()])
    values = F.struct(*(x for x in spec.schema.names if x not in spec.keys))
    states = conform(states, T.StructType([*spec.schema.fields, T.StructField("run_date", T.DateType())]))
    states = states.select("*", F.lag(values).over(so_far).alias("before"), F.lead("run_date").over(so_far).isNull().alias("last")).checkpoint(eager=True)
    store.upsert(mart.name, states.where("last"), period=span)
    added = F.col("before").isNull()
    return (
        states.join(fresh.select(*keys, "run_date"), [*keys, "run_date"], "left_semi")
        .groupBy("run_date", "month")
        .agg(F.count_if(added).alias("keys_added"), F.count_if(~added & ~values.eqNullSafe(F.col("before"))).alias("keys_changed"))
        .where("keys_added + keys_changed > 0")
        .checkpoint(eager=True)
    )


def run_monthly_arrivals_job(spark, source_dir, daily_runs: int = 3) -> DataFrame:
    """Monthly marts built up from arrivals: one call for the backlog, then one for each of the newest dates.

    Returns for each date of arrival the months that it changed, with the keys added and changed.
    """
    raw, store, reports = RawTables(spark, source_dir), jobs.new_store(spark, "arrivals"), []
    for mart, feed in ((MONTHLY_TURNOVER, raw.transactions), (MONTHLY_SERVICE_USAGE, raw.service_events)):
        newest = feed.agg(F.max(utc_date("loaded_at")).alias("d")).first()["d"]
        if newest is None:
            continue
        start = newest - timedelta(days=daily_runs - 1)
        calls = [feed.where(F.col("loaded_at") < F.lit(day_start(start)))]
        calls += [feed.where(ts_in_dates("loaded_at", start + timedelta(days=i), start + timedelta(days=i))) for i in range(daily_runs)]
        for rows in calls:
            reports.append(absorb_arrivals(store, mart, rows).select("run_date", F.lit(mart.name).alias("mart_name"), "month", "keys_added", "keys_changed"))
    empty = spark.createDataFrame([], "run_date date, mart_name string, month date, keys_added bigint, keys_changed bigint")
    return reduce(DataFrame.unionByName, reports, empty)
