"""Registry dimensions: newest version per id, defaults filled, activity as a 0/1 flag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.config import ZERO_UUID, as_utc


def latest_by_version(
    df: DataFrame, keys: list[str] | tuple[str, ...], version: str, newest: bool = True
) -> DataFrame:
    """One row per key: the one with the greatest (or, with newest=False, least) version.

    Written as a grouped max (min) of a struct led by the version, so Spark combines
    rows map-side before the shuffle and a key with a huge number of versions or copies
    never lands whole in one task. Ties on the version fall to the remaining columns,
    so the choice is deterministic; exact copies collapse to one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in rest])
    pick = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(
        *keys, F.col("_row._v").alias(version), *[F.col(f"_row.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def as_of_version(df: DataFrame, synced_at: datetime, version: str = "updated_at") -> DataFrame:
    """Registry versions that existed at the sync time."""
    return df.where(F.col(version) <= F.lit(as_utc(synced_at)))


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0)).alias(c)


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def _stamp(synced_at: datetime) -> Column:
    return F.lit(as_utc(synced_at)).cast("timestamp").alias("synced_at")


def business_columns() -> list[Column]:
    """The business dimension's columns, but for synced_at, from those of a registry version."""
    texts = ("inn", "industry", "segment", "region", "tax_regime", "current_tariff")
    return [F.col("business_id"), F.col("company_name"), *[_blank(c) for c in texts], _flag("is_active")]


def client_columns() -> list[Column]:
    """The client dimension's columns, but for synced_at, from those of a registry version."""
    texts = ("segment", "region", "primary_product", "subscription_plan")
    return [F.col("client_id"), F.col("full_name"), *[_blank(c) for c in texts], _flag("is_active")]


def dim_businesses(registry: DataFrame, synced_at: datetime) -> DataFrame:
    current = latest_by_version(as_of_version(registry, synced_at), ["business_id"], "updated_at")
    return current.select(*business_columns(), _stamp(synced_at))


def dim_clients(registry: DataFrame, synced_at: datetime) -> DataFrame:
    current = latest_by_version(as_of_version(registry, synced_at), ["client_id"], "updated_at")
    return current.select(*client_columns(), _stamp(synced_at))


def dim_services(catalogue: DataFrame, synced_at: datetime) -> DataFrame:
    current = latest_by_version(as_of_version(catalogue, synced_at), ["service_id"], "updated_at")
    return current.select(
        "service_id", "service_name", _blank("service_type"), _flag("is_active"), _stamp(synced_at)
    )


def dim_funnels(catalogue: DataFrame, synced_at: datetime) -> DataFrame:
    current = latest_by_version(as_of_version(catalogue, synced_at), ["funnel_id"], "updated_at")
    return current.select(
        "funnel_id",
        "funnel_name",
        F.coalesce(F.col("service_id"), F.lit(ZERO_UUID)).alias("service_id"),
        _blank("target_event"),
        F.coalesce(F.col("benchmark_duration_sec"), F.lit(0)).cast("bigint").alias(
            "benchmark_duration_sec"
        ),
        _flag("is_active"),
        _stamp(synced_at),
    )


def latest_client_version(registry: DataFrame) -> DataFrame:
    """Newest stored version of every retail client, columns unchanged."""
    return latest_by_version(registry, ["client_id"], "updated_at")


def enrich(df: DataFrame, dim: DataFrame, key: str | list[str], columns: list[str]) -> DataFrame:
    """Attach dimension columns by key with a left join; no row is added or dropped.

    The dimension has one row per key, so the join cannot multiply rows. Spark's adaptive
    execution turns it into a broadcast join when the dimension proves small at run time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(dim.select(*keys, *columns), keys, "left")
