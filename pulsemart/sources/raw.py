"""Scans of the upstream landing zone with declared schemas.

Each raw table is a Parquet file or folder named `<table>.parquet` under a root path.
Reading with the declared schema (no inference) keeps types fixed and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.config import as_utc
from pulsemart.schemas import RAW_TABLES


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one raw feed or registry table with its declared schema.

    A table that lacks a declared column fails here; it would otherwise read as NULLs.
    """
    schema = RAW_TABLES[table]
    check_columns(spark, raw_path(root, table), schema)
    return spark.read.schema(schema).parquet(raw_path(root, table)).select(*schema.names)


def check_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Compare the declared columns with those in the footer of one file of a table."""
    absent = set(schema.names) - set(spark.read.parquet(path).columns)
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(absent))}")


class RawTables:
    """The raw feeds and registry snapshots under one root, read on demand.

    With arrived_before, feeds that record arrival times show only rows loaded before that time.
    """

    def __init__(self, spark: SparkSession, root: str, arrived_before: datetime | None = None):
        self.spark = spark
        self.root = root
        self.arrived_before = arrived_before

    def table(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, name)
        if self.arrived_before is None or "loaded_at" not in rows.columns:
            return rows
        return rows.where(F.col("loaded_at") < F.lit(as_utc(self.arrived_before)))

    @property
    def transactions(self) -> DataFrame:
        return self.table("business_transactions")

    @property
    def service_events(self) -> DataFrame:
        return self.table("service_events")

    @property
    def ux_events(self) -> DataFrame:
        return self.table("ux_events")

    @property
    def sessions(self) -> DataFrame:
        return self.table("funnel_sessions")

    @property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @property
    def ticket_arrivals(self) -> DataFrame:
        return self.table("ticket_arrivals")

    @property
    def business_clients(self) -> DataFrame:
        return self.table("business_clients")

    @property
    def retail_clients(self) -> DataFrame:
        return self.table("retail_clients")

    @property
    def services(self) -> DataFrame:
        return self.table("ecosystem_services")

    @property
    def funnels(self) -> DataFrame:
        return self.table("funnel_definitions")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    source_table: str | None = None,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A raw or registry table read over JDBC, cast to its declared schema.

    For a large table pass a numeric partition column with bounds, so executors read
    ranges in parallel instead of one task pulling the whole table. `options` carries the
    driver class, user, password and fetch size.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", source_table or table)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    schema = RAW_TABLES[table]
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
