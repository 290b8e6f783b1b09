"""The store of output tables: versioned Parquet datasets under one root, one folder per table.

Dated tables are partitioned by period: daily marts by 'year_month' (yyyymm) and then
by date, monthly marts by 'year' and then by month, alerts by 'year_month'. Refreshes
and detectors read only the folders they need, and an upsert of three days rewrites
only those three date folders, however large a month grows.

Every write goes to a folder of its own. When it is finished, a small file lists the folders that
make up the table from then on: that is a version. A job that stops half-way makes no version, so
readers keep the one before. Earlier versions stay readable and can be restored; the store never
deletes any. unused() names the folders that the newest versions no longer need.

An upsert merges by key: updates replace stored rows with the same key, other stored
rows stay. The store assumes one writer at a time for each table.
"""

from __future__ import annotations

import json
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemart.functions import year_of, yyyymm
from pulsemart.schemas import TableSpec, table_spec
from pulsemart.sources.files import Folder

_PARTITION_TYPES = {"month": ("year_month", yyyymm), "year": ("year", year_of)}
_VERSIONS = "_versions"


class Version(NamedTuple):
    """A state of a table: for each partition path the writes that hold its rows."""

    number: int
    note: str | None
    folders: dict[str, list[str]]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class MartStore:
    """Output tables under `root`, read and written with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Layout.

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def spec(name: str) -> TableSpec:
        return table_spec(name)

    @staticmethod
    def partition_column(spec: TableSpec) -> tuple[str, Column] | None:
        """The derived top-level partition column (month or year) and its expression."""
        if spec.partition is None:
            return None
        name, fn = _PARTITION_TYPES[spec.partition]
        return name, fn(F.col(spec.period))

    def partition_by(self, spec: TableSpec) -> list[str]:
        """All storage partition columns, outermost first."""
        part = self.partition_column(spec)
        if part is None:
            return []
        return [part[0], spec.period] if spec.by_period else [part[0]]

    def _stored_schema(self, spec: TableSpec) -> T.StructType:
        part = self.partition_column(spec)
        if part is None:
            return spec.schema
        return T.StructType(spec.schema.fields + [T.StructField(part[0], T.IntegerType(), True)])

    # Versions.

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def versions(self, name: str) -> list[int]:
        """Numbers of the table's versions, the current one last."""
        return [int(x.removesuffix(".json")) for x in self._folder(name).names(_VERSIONS) if x.endswith(".json")]

    def version(self, name: str, number: int | None = None) -> Version | None:
        """A version of a table, by default the current one; None if there is none."""
        known = self.versions(name)
        if not known and number is None:
            return None
        number = known[-1] if number is None else number
        if number not in known:
            raise ValueError(f"{name} has no version {number}")
        return Version(number, **json.loads(self._folder(name).text(f"{_VERSIONS}/{number:09d}.json")))

    def _commit(self, name: str, before: Version | None, folders: dict[str, list[str]], note: str | None) -> int:
        number = before.number + 1 if before else 1
        text = json.dumps({"note": note, "folders": folders})
        self._folder(name).create(f"{_VERSIONS}/{number:09d}.json", text, draft=f"{_VERSIONS}/{uuid.uuid4().hex}.draft")
        return number

    def restore(self, name: str, number: int) -> int:
        """Make an earlier version current again, as a new version with its rows and note."""
        old = self.version(name, number)
        return self._commit(name, self.version(name), old.folders, old.note)

    def unused(self, name: str, keep: int = 1) -> list[str]:
        """Folders that none of the newest versions need, unfinished writes included.

        They may be deleted while no job is writing to the table.
        """
        needed = {w for n in self.versions(name)[-keep:] for writes in self.version(name, n).folders.values() for w in writes}
        written = [x for x in self._folder(name).names() if x.startswith("write=")]
        return [f"{self.path(name)}/{x}" for x in written if x.removeprefix("write=") not in needed]

    # Reads.

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _read_stored(self, name: str, number: int | None = None, first: date | None = None, last: date | None = None) -> DataFrame:
        """Rows with their partition columns, from the folders that may hold dates in [first, last]."""
        spec = self.spec(name)
        schema = self._stored_schema(spec)
        version = self.version(name, number)
        paths = [
            f"{self.path(name)}/write={write}/{part}".rstrip("/")
            for part, writes in (version.folders if version else {}).items() if _overlaps(part, spec, first, last)
            for write in writes
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths).select(*schema.names)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The stored rows, by default of the current version; a table not written yet reads as empty."""
        return self._read_stored(name, version).select(*self.spec(name).schema.names)

    def read_period(self, name: str, first: date | None = None, last: date | None = None):
        """Stored rows whose period column lies in [first, last].

        The same bounds are applied to the partition column, so only the partitions of
        those months (or years) are listed and scanned.
        """
        spec = self.spec(name)
        df = self._read_stored(name, None, first, last)
        part = self.partition_column(spec)
        cond = F.lit(True)
        for bound, op in ((first, "ge"), (last, "le")):
            if bound is None:
                continue
            b = F.lit(bound)
            cond = cond & (F.col(spec.period) >= b if op == "ge" else F.col(spec.period) <= b)
            if part is not None:
                pv = _PARTITION_TYPES[spec.partition][1](b)
                cond = cond & (F.col(part[0]) >= pv if op == "ge" else F.col(part[0]) <= pv)
        return df.where(cond).select(*spec.schema.names)

    def count(self, name: str) -> int:
        return self.read(name).count()

    # Writes.

    def create(self, name: str) -> bool:
        """Create an empty table with its fixed schema if it does not exist yet."""
        if self.exists(name):
            return False
        self._commit(name, None, {}, None)
        return True

    def _with_partition(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        part = self.partition_column(spec)
        return df if part is None else df.withColumn(part[0], part[1])

    def _laid_out(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Group rows by storage folder before a write.

        The rebalance hint lets adaptive execution cut the data into tasks of the
        advisory size per folder, so a folder gets a few right-sized files instead of
        one small file from every task, and one huge folder is still split.
        """
        parts = self.partition_by(spec)
        return df.hint("rebalance", *parts) if parts else df.hint("rebalance")

    def _write(self, spec: TableSpec, rows: DataFrame, before: Version | None, note: str | None = None,
               append: bool = False, dropped: tuple[str, ...] = ()) -> int:
        """Write rows to a new folder and make a version in which they take the place of their partitions.

        append keeps the earlier rows of those partitions too; dropped partitions leave the table.
        """
        parts, write = self.partition_by(spec), uuid.uuid4().hex[:16]
        writer = self._laid_out(spec, rows).sortWithinPartitions(*parts, *spec.keys).write
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.path(spec.name)}/write={write}")
        written = [""]
        for _ in parts:
            written = [f"{x}/{y}".lstrip("/") for x in written for y in self._folder(spec.name).names(f"write={write}/{x}".rstrip("/")) if "=" in y]
        folders = {k: v for k, v in (before.folders if before else {}).items() if k not in dropped}
        for part in written:
            folders[part] = [*(folders.get(part, []) if append else []), write]
        return self._commit(spec.name, before, folders, note)

    def _period_filter(self, spec: TableSpec, first: date, last: date) -> Column:
        part = self.partition_column(spec)
        fn = _PARTITION_TYPES[spec.partition][1]
        return (
            (F.col(part[0]) >= fn(F.lit(first)))
            & (F.col(part[0]) <= fn(F.lit(last)))
            & (F.col(spec.period) >= F.lit(first))
            & (F.col(spec.period) <= F.lit(last))
        )

    def upsert(self, name: str, updates: DataFrame, period: tuple[date, date] | None = None, note: str | None = None) -> bool:
        """Merge rows by key: updates replace stored rows with the same key, others stay.

        Only the partitions that the updates touch are read and rewritten. When the
        caller knows the period the updates cover (a refresh of dates T-2..T), the stored
        partitions are pruned while planning; otherwise a semi join with the touched
        partition values lets dynamic partition pruning skip the rest at run time.
        Returns False, and writes nothing, when there are no updates. With a note, which the
        version keeps, even an update without rows makes a version.
        """
        spec = self.spec(name)
        keys = list(spec.keys)
        before = self.version(name)
        upd = self._with_partition(spec, conform(updates, spec.schema))
        parts = self.partition_by(spec)
        if parts and period is not None:
            upd = upd.where(self._period_filter(spec, *period))
        upd = upd.checkpoint(eager=True)
        if upd.isEmpty():
            if note is not None:
                self._commit(name, before, before.folders if before else {}, note)
            return False
        merged = upd
        if before and before.folders:
            stored = self._read_stored(name, before.number, *(period or ()))
            if parts and period is not None:
                stored = stored.where(self._period_filter(spec, *period))
            if parts and not (period is not None and spec.by_period):
                stored = stored.join(upd.select(*parts).distinct(), parts, "left_semi")
            # Without the hint, Spark may collect the keys on its driver to send them to every task.
            updated = upd.select(*keys).hint("merge")
            merged = upd.unionByName(stored.join(updated, keys, "left_anti"))
        self._write(spec, merged, before, note)
        return True

    def replace(self, name: str, rows: DataFrame, first: date, last: date, note: str | None = None) -> None:
        """Put rows in the place of all stored rows dated in [first, last]; rows of other dates stay."""
        spec = self.spec(name)
        before = self.version(name)
        period = F.col(spec.period).between(F.lit(first), F.lit(last))
        touched = tuple(x for x in (before.folders if before else {}) if _overlaps(x, spec, first, last))
        merged = self._with_partition(spec, conform(rows, spec.schema)).where(period)
        if touched and not spec.by_period:
            merged = merged.unionByName(self._read_stored(name, before.number, first, last).where(~period))
        self._write(spec, merged, before, note, dropped=touched)

    def keep_newest(self, name: str, rows: DataFrame, version: str) -> bool:
        """Merge rows by key keeping, per key, the row with the newest version column."""
        from pulsemart.operators.dimensions import latest_by_version

        spec = self.spec(name)
        upd = self._with_partition(spec, conform(rows, spec.schema)).checkpoint(eager=True)
        if upd.isEmpty():
            return False
        before = self.version(name)
        stored = self._read_stored(name)
        parts = self.partition_by(spec)
        if parts:
            stored = stored.join(upd.select(*parts).distinct(), parts, "left_semi")
        self._write(spec, latest_by_version(upd.unionByName(stored), list(spec.keys), version), before)
        return True

    def append_new(self, name: str, rows: DataFrame) -> DataFrame:
        """Append the rows whose key is not stored yet; return exactly those rows.

        The returned rows are checkpointed, so they stay what this call appended even
        after the table changes.
        """
        spec = self.spec(name)
        keys = list(spec.keys)
        before = self.version(name)
        stored = self._read_stored(name)
        fresh = self._with_partition(spec, conform(rows, spec.schema))
        parts = self.partition_by(spec)
        if parts:
            stored = stored.join(fresh.select(*parts).distinct(), parts, "left_semi")
        fresh = fresh.join(stored.select(*keys), keys, "left_anti")
        fresh = fresh.checkpoint(eager=True)
        if not fresh.isEmpty():
            self._write(spec, fresh, before, append=True)
        return fresh.select(*spec.schema.names)


def _overlaps(part: str, spec: TableSpec, first: date | None, last: date | None) -> bool:
    """Whether a partition path, such as year_month=202503/date=2025-03-18, may hold dates in [first, last]."""
    if not part or (first is None and last is None):
        return True
    value = part.rpartition("=")[2]
    if spec.by_period:
        return (first is None or value >= first.isoformat()) and (last is None or value <= last.isoformat())
    digits = 4 if spec.partition == "year" else 6
    low, high = (x and x.strftime("%Y%m")[:digits] for x in (first, last))
    return (low is None or value >= low) and (high is None or value <= high)
