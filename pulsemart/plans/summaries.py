"""Reports over any range of dates from stored daily summaries of payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pulsemart.config import DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_SYNCED_AT
from pulsemart.functions import ts_in_dates
from pulsemart.operators import dimensions, summaries
from pulsemart.plans import jobs
from pulsemart.sources import MartStore, RawTables

EARLIER = date(2025, 2, 1), date(2025, 2, 28)
LATER = date(2025, 3, 1), date(2025, 3, 31)

_SUMMARIES = {"daily_counterparties": summaries.daily_counterparties, "daily_payment_sizes": summaries.daily_payment_sizes}


def refresh_summary(store: MartStore, name: str, tx: DataFrame, first: date, last: date) -> None:
    """Summarise the payments of [first, last] again and put them in the place of those dates' summaries."""
    store.replace(name, _SUMMARIES[name](tx.where(ts_in_dates("operation_time", first, last))), first, last)


def run_counterparty_retention(spark, source_dir, earlier: tuple[date, date] = EARLIER, later: tuple[date, date] = LATER) -> DataFrame:
    """Returning, new and lost counterparties per business between two ranges of dates."""
    store = jobs.new_store(spark, "counterparties")
    refresh_summary(store, "daily_counterparties", RawTables(spark, source_dir).transactions, min(earlier[0], later[0]), max(earlier[1], later[1]))
    return summaries.counterparty_retention(store.read("daily_counterparties"), earlier, later)


def run_payment_size_report(spark, source_dir, first_day: date = DEFAULT_RANGE_START, last_day: date = DEFAULT_RANGE_END) -> DataFrame:
    """Typical and large payment sizes by business segment and direction."""
    raw, store = RawTables(spark, source_dir), jobs.new_store(spark, "payment-sizes")
    refresh_summary(store, "daily_payment_sizes", raw.transactions, first_day, last_day)
    businesses = dimensions.dim_businesses(raw.business_clients, DEFAULT_SYNCED_AT)
    return summaries.payment_sizes(store.read_period("daily_payment_sizes", first_day, last_day), businesses, first_day, last_day)
