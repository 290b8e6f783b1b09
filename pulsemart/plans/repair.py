"""Repair of stored daily marts on days whose rows arrived after their last refresh."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.functions import utc_date
from pulsemart.operators import marts
from pulsemart.plans import jobs
from pulsemart.sources import MartStore, RawTables
from pulsemart.sources.store import conform


@dataclass(frozen=True)
class Feed:
    """Raw rows with their event time and, in loaded_at, the time they arrived."""

    rows: DataFrame
    event_time: str

    def late(self, settings: Settings):
        """Whether a row arrived after the last daily refresh that recomputes its date."""
        end = F.date_add(utc_date(self.event_time), settings.daily_lookback_days + 1)
        return F.unix_micros("loaded_at") >= F.unix_date(end).cast("bigint") * 86_400_000_000

    def on(self, dates: DataFrame) -> DataFrame:
        return self.rows.join(dates, utc_date(self.event_time) == dates["date"], "left_semi")


@dataclass(frozen=True)
class RepairableMart:
    name: str
    feeds: tuple[Feed, ...]
    build: Callable[..., DataFrame]

    def settled(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """The mart as daily refreshes leave it, without rows that arrived too late for them."""
        return self.build(*(feed.rows.where(~feed.late(settings)) for feed in self.feeds))


def repairable_marts(raw: RawTables) -> tuple[RepairableMart, ...]:
    """The three daily marts with their feeds. A ticket without a known arrival counts as on time."""
    arrivals = raw.ticket_arrivals.groupBy("ticket_id").agg(F.min("loaded_at").alias("loaded_at"))
    tickets = raw.tickets.join(arrivals, "ticket_id", "left").withColumn(
        "loaded_at", F.coalesce("loaded_at", "created_at")
    )
    friction = (Feed(raw.ux_events, "event_time"), Feed(raw.sessions, "start_time"), Feed(tickets, "created_at"))
    return (
        RepairableMart("daily_turnover", (Feed(raw.transactions, "operation_time"),), marts.daily_turnover),
        RepairableMart("daily_service_usage", (Feed(raw.service_events, "event_time"),), marts.daily_service_usage),
        RepairableMart("daily_friction_stats", friction, marts.daily_friction_stats),
    )


def repair_mart(store: MartStore, mart: RepairableMart, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recompute the dates with late rows and replace those that differ; count what changed per date.

    Late dates come from a scan of two columns. A second repair finds no difference.
    """
    spec = store.spec(mart.name)
    late = [f.rows.where(f.late(settings)).select(utc_date(f.event_time).alias("date")) for f in mart.feeds]
    dates = reduce(DataFrame.unionByName, late).distinct().checkpoint(eager=True)
    fresh = conform(mart.build(*(feed.on(dates) for feed in mart.feeds)), spec.schema).checkpoint(eager=True)
    values = F.struct(*(c for c in spec.schema.names if c not in spec.keys))
    stored = store.read(mart.name).join(dates, "date", "left_semi").select(*spec.keys, values.alias("_stored"))
    added = F.col("_stored").isNull()
    changed = (
        fresh.join(stored, list(spec.keys), "left")
        .groupBy("date")
        .agg(
            F.count_if(added).alias("rows_added"),
            F.count_if(~added & ~values.eqNullSafe(F.col("_stored"))).alias("rows_changed"),
        )
        .where("rows_added + rows_changed > 0")
        .select(F.lit(mart.name).alias("mart_name"), "date", "rows_added", "rows_changed")
        .checkpoint(eager=True)
    )
    store.upsert(mart.name, fresh.join(changed.select("date"), "date", "left_semi"))
    return changed


def repair_marts(raw: RawTables, store: MartStore, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Repair the three stored daily marts and report the dates that changed."""
    return reduce(DataFrame.unionByName, [repair_mart(store, mart, settings) for mart in repairable_marts(raw)])


def run_mart_repair_job(spark, source_dir, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the daily marts as refreshes left them, then repair the days with late rows."""
    raw, store = RawTables(spark, source_dir), jobs.new_store(spark, "repair")
    for mart in repairable_marts(raw):
        store.upsert(mart.name, mart.settled(settings))
    return repair_marts(raw, store, settings)
