"""History of the business and client dimensions, built from daily snapshots of the registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.sources import MartStore


def record_snapshots(store: MartStore, dimension: str, snapshots: DataFrame, dates: list[date]) -> None:
    """Add whole snapshots of a dimension to its history; an id that a snapshot lacks is deleted from then on.

    snapshots: the dimension's rows, at most one for each id and snapshot_date. dates: all dates on which a
    snapshot was taken, so that an empty one counts too. After a pause one call may catch up on many. Dates up
    to the newest recorded one are passed over: the history keeps that date with its version, so a repeated
    or stopped sync changes nothing. Only periods that begin or end are written.
    """
    spec = store.spec(f"{dimension}_history")
    entity, values = spec.keys[0], F.struct(*[x for x in spec.schema.names if x not in (spec.keys[0], "valid_from", "valid_to")])
    current = store.version(spec.name)
    dates = sorted(x for x in set(dates) if not current or not current.note or x.isoformat() > current.note)
    if not dates:
        return
    taken, step = F.array(*[F.lit(x) for x in dates]), F.col("step")
    held = snapshots.select(entity, values.alias("held"), F.col("snapshot_date").alias("since"), F.array_position(taken, F.col("snapshot_date")).cast("int").alias("step"))
    before = store.read(spec.name).where("valid_to IS NULL").select(entity, values.alias("held"), F.col("valid_from").alias("since"), F.lit(0).alias("step"))
    in_order = Window.partitionBy(entity).orderBy("step")
    begins = ~F.col("held").eqNullSafe(F.lag("held").over(in_order)) | (step != F.lag("step").over(in_order) + 1)
    periods = (
        before.unionByName(held.where("step > 0"))
        .select("*", begins.cast("int").alias("begins"))
        .select("*", F.sum("begins").over(in_order).alias("period"))
        .groupBy(entity, "period")
        .agg(F.any_value("held").alias("held"), F.min("since").alias("valid_from"), F.min("step").alias("first"), F.max("step").alias("last"))
        .select(entity, "held.*", "valid_from", F.get(taken, F.col("last")).alias("valid_to"), "first")
    )
    store.upsert(spec.name, periods.where("first > 0 OR valid_to IS NOT NULL"), note=dates[-1].isoformat())


def dimension_on(store: MartStore, dimension: str, day: date) -> DataFrame:
    """The dimension as the snapshot of a day held it."""
    return store.read(f"{dimension}_history").where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
