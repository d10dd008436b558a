"""Versioned Parquet tables with atomic commits.

Plain Parquet has no DELETE or UPDATE, and an interrupted overwrite leaves an empty table. Each
write therefore goes to a new directory and then commits a numbered manifest that lists the
table's data directories. Tables that grow over time are partitioned by month, so a write replaces
only the affected partitions and filters on the month column benefit from partition pruning. A job
can read the table it is overwriting. Each table supports only one writer at a time.

This module never deletes files; `Table.unused_folders` lists what a retention policy can remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from toolcast.functions.dates import truncate_to_month
from toolcast.operators.wide import fill_wide
from toolcast.sources.files import (
    read_latest_version,
    list_names,
    resolve_path,
    commit_version,
    get_size_bytes,
)
from toolcast.sources.schemas import MONTH_COLUMNS
from toolcast.sources.scratch import create_scratch_dir

TableProperties = Mapping[str, Any]
Part = dict[str, Any]

# Compact small data directories once a table exceeds this count, to limit scans and unmerged upserts.
MAX_FOLDERS = 32
# Table property listing a wide table's key columns. On read, other columns are sorted and nulls filled with 0.
WIDE_KEYS = "wide_keys"

_MATCH_ALL_PREDICATE = "true"
_WRITE_ID_COLUMN = "write_id"
_VIEW_WAREHOUSE_CONF_KEY = "toolcast.viewedWarehouse"


@dataclass(frozen=True)
class MergeSpec:
    """Merge keys and one SQL aggregate per value column. Each aggregate must be able to re-aggregate its own output."""

    keys: Sequence[str]
    aggregates: Mapping[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Aggregate `rows` to one row per key."""
        return rows.groupBy(*self.keys).agg(
            *(F.expr(expr).alias(name) for name, expr in self.aggregates.items())
        )


@dataclass(frozen=True)
class RetainedMonths:
    """Month partitions retained by a write: those earlier than the month start `before`, excluding any in `but`."""

    before: date = date.max
    but: Collection[date] = ()

    def __contains__(self, month: date) -> bool:
        return month < self.before and month not in self.but

    def condition(self, column: str) -> str:
        """Return a SQL predicate on `column` that matches the retained months."""
        return " AND ".join(
            [
                f"{column} < DATE '{self.before}'",
                *(f"{column} != DATE '{month}'" for month in self.but),
            ]
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but not yet committed to its table."""

    parts: list[Part]
    schema: StructType


class Table:
    """A versioned Parquet table. `notes` are small table properties, such as progress markers, committed with the data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._warehouse, _, self.name = path.rpartition("/")
        self.month_column, self._time_column = MONTH_COLUMNS.get(
            self.name, (None, None)
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._current()["schema"]["fields"])

    def notes(self) -> dict[str, Any]:
        """Return the current table properties."""
        return self._current()["notes"]

    def note(self, notes: TableProperties) -> None:
        """Update table properties in a metadata-only commit."""
        self._publish(self._current(), notes)

    def months(self) -> list[date]:
        """Return the table's months in order. Data is scanned only if some of it is not partitioned by month."""
        parts = self._current()["parts"]
        if all("month" in part for part in parts):
            return sorted({date.fromisoformat(part["month"]) for part in parts})
        return sorted(
            month
            for (month,) in self.read().select(self.month_column).distinct().collect()
        )

    def read(self, sparse: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        With `sparse`, nulls in a wide table are left unfilled, which is cheaper.
        """
        manifest = self._current()
        if not manifest["schema"]["fields"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        df = self.read_staged(
            StagedWrite(manifest["parts"], StructType.fromJson(manifest["schema"]))
        )
        if WIDE_KEYS in manifest["notes"] and not sparse:
            return fill_wide(df, manifest["notes"][WIDE_KEYS])
        return MergeSpec(**manifest["merge"]).apply(df) if "merge" in manifest else df

    def read_month(self, month: date) -> DataFrame:
        """Read one month's rows as stored, without listing the files of other month partitions."""
        manifest = self._current()
        parts = [
            part
            for part in manifest["parts"]
            if part.get("month") in (None, str(month))
        ]
        df = self.read_staged(
            StagedWrite(parts, StructType.fromJson(manifest["schema"]))
        )
        return df.filter(F.col(self.month_column) == month)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows written by `stage`."""
        paths_by_scan = defaultdict(list)
        for part in staged.parts:
            predicate = (
                " AND ".join(f"({predicate})" for predicate in part["keep"])
                or _MATCH_ALL_PREDICATE
            )
            paths_by_scan[predicate, "month" in part].append(self._location(part))
        scans = [
            self._scan(paths, staged.schema, is_partitioned).filter(predicate)
            for (predicate, is_partitioned), paths in paths_by_scan.items()
        ]
        return reduce(
            lambda acc, df: acc.union(df),
            scans or [self._scan([], staged.schema, False)],
        )

    def stage(self, rows: DataFrame, clustered: bool = False) -> StagedWrite:
        """Write `rows` to storage without committing them.

        For month-partitioned tables, rows are rebalanced by month to avoid small files, unless already `clustered`.
        Files are compressed with zstd unless the session configures a codec.
        """
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        if not self.month_column:
            part = {"folder": uuid4().hex, "keep": []}
            rows.write.parquet(self._location(part), compression=codec)
            return StagedWrite([part], rows.schema)
        rows = self._with_month(rows)
        write_dir = f"{_WRITE_ID_COLUMN}={uuid4().hex}"
        clustered_df = (
            rows if clustered else rows.hint("rebalance", F.col(self.month_column))
        )
        clustered_df.write.partitionBy(self.month_column).parquet(
            f"{self.path}/data/{write_dir}", compression=codec
        )
        month_dirs = self._month_folders(write_dir)
        return StagedWrite(
            [
                {"folder": name, "month": name.rpartition("=")[2], "keep": []}
                for name in month_dirs
            ],
            rows.schema,
        )

    def publish(
        self,
        staged: StagedWrite,
        keep: str | RetainedMonths | None = None,
        notes: TableProperties | None = None,
    ) -> None:
        """Commit a staged write, replacing all existing rows except those matching `keep` (a SQL predicate or months).

        Retained and new rows are aligned by column name; columns missing from either side read as null.
        """
        manifest = self._current()
        schema = (
            _merge_schemas(StructType.fromJson(manifest["schema"]), staged.schema)
            if keep
            else staged.schema
        )
        parts = [
            *(self._restrict(manifest["parts"], keep) if keep else []),
            *staged.parts,
        ]
        self._publish(manifest, notes, parts=parts, schema=schema.jsonValue())
        if len(parts) > MAX_FOLDERS and not self.month_column:
            self._merge_small_folders()

    def replace(
        self,
        rows: DataFrame,
        keep: str | RetainedMonths | None = None,
        notes: TableProperties | None = None,
    ) -> None:
        """Stage and commit `rows`, replacing all existing rows except those matching `keep`."""
        self.publish(self.stage(rows), keep, notes)

    def append(self, rows: DataFrame, notes: TableProperties | None = None) -> None:
        """Append `rows` to the table."""
        self.replace(rows, _MATCH_ALL_PREDICATE, notes)

    def upsert(
        self, rows: DataFrame, merge: MergeSpec, notes: TableProperties | None = None
    ) -> None:
        """Merge `rows` into existing rows with the same key, and insert those with a new key.

        Upserts are merge-on-read, so only `rows` are written. The first upsert's merge spec is
        stored with the table and applied on read and during compaction.
        """
        manifest = self._current()
        if "merge" not in manifest:
            self._publish(manifest, merge=asdict(merge))
        self.append(rows, notes)

    def trim(self, keep: str | RetainedMonths) -> None:
        """Logically delete the rows that do not match `keep`, without rewriting data files."""
        manifest = self._current()
        parts = self._restrict(manifest["parts"], keep)
        if parts != manifest["parts"]:
            self._publish(manifest, parts=parts)

    def adopt(self, parquet_path: str, schema: StructType) -> None:
        """Register external Parquet data as the table's contents. The files are never copied or modified."""
        _, hadoop_path = resolve_path(self.spark, parquet_path)
        self.publish(
            StagedWrite(
                [{"adopted": hadoop_path.toString(), "keep": []}],
                self._scan([], schema, False).schema,
            )
        )

    def register_view(self) -> None:
        """Register the current snapshot as a temporary view named after the table."""
        self.read().createOrReplaceTempView(f"`{self.name}`")

    def folders(self) -> list[str]:
        """Return the Parquet directories referenced by the current version."""
        return [self._location(part) for part in self._current()["parts"]]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by older versions or failed writes. Call only while no job is writing."""
        write_dirs = list_names(self.spark, f"{self.path}/data")
        all_dirs = {
            f"{self.path}/data/{name}"
            for write_dir in write_dirs
            for name in self._month_folders(write_dir) or [write_dir]
        }
        return sorted(all_dirs - set(self.folders()))

    def _scan(
        self, paths: list[str], schema: StructType, is_partitioned: bool
    ) -> DataFrame:
        if not is_partitioned:
            return self._with_month(self.spark.read.schema(schema).parquet(*paths))
        reader = self.spark.read.schema(
            StructType([*schema]).add(_WRITE_ID_COLUMN, "string")
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _with_month(self, rows: DataFrame) -> DataFrame:
        is_derived = self.month_column != self._time_column
        return (
            rows.withColumn(self.month_column, truncate_to_month(self._time_column))
            if is_derived
            else rows
        )

    def _month_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in list_names(self.spark, f"{self.path}/data/{write_dir}")
            if "=" in name
        ]

    def _restrict(self, parts: list[Part], keep: str | RetainedMonths) -> list[Part]:
        """Apply `keep` by pruning whole month partitions where possible, otherwise by recording a read-time predicate."""
        if isinstance(keep, RetainedMonths):
            unpartitioned = self._restrict(
                [part for part in parts if "month" not in part],
                keep.condition(self.month_column),
            )
            return [
                *unpartitioned,
                *(
                    part
                    for part in parts
                    if "month" in part and date.fromisoformat(part["month"]) in keep
                ),
            ]
        return [
            {**part, "keep": sorted({*part["keep"], keep} - {_MATCH_ALL_PREDICATE})}
            for part in parts
        ]

    def _merge_small_folders(self) -> None:
        """Compact data directories, skipping the largest while each exceeds all smaller ones combined.

        Each compaction at least doubles the size of a row's directory, which limits write amplification.
        """
        manifest = self._current()
        sizes = {
            self._location(part): get_size_bytes(self.spark, self._location(part))
            for part in manifest["parts"]
        }
        small_parts = sorted(
            manifest["parts"], key=lambda part: sizes[self._location(part)]
        )
        large_parts = []
        while small_parts and sizes.pop(self._location(small_parts[-1])) > sum(
            sizes.values()
        ):
            large_parts.append(small_parts.pop())
        if small_parts:
            df = self.read_staged(
                StagedWrite(small_parts, StructType.fromJson(manifest["schema"]))
            )
            compacted = self.stage(
                MergeSpec(**manifest["merge"]).apply(df) if "merge" in manifest else df
            )
            self._publish(manifest, parts=[*large_parts, *compacted.parts])

    def _location(self, part: Part) -> str:
        return part.get("adopted") or f"{self.path}/data/{part['folder']}"

    def _current(self) -> dict[str, Any]:
        return read_latest_version(self.spark, self.path) or {
            "parts": [],
            "notes": {},
            "schema": StructType().jsonValue(),
        }

    def _publish(
        self,
        manifest: dict[str, Any],
        notes: TableProperties | None = None,
        **changes: Any,
    ) -> None:
        new_manifest = {
            **manifest,
            **changes,
            "notes": {**manifest["notes"], **(notes or {})},
        }
        commit_version(self.spark, self.path, new_manifest, after=manifest)
        if (
            "parts" in changes
            and self.spark.conf.get(_VIEW_WAREHOUSE_CONF_KEY, None) == self._warehouse
        ):
            self.register_view()


class Warehouse:
    """A directory of managed tables. `root` defaults to a scratch directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_dir(spark, "warehouse")).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the table `name`, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def tables(self) -> list[Table]:
        """Return all existing tables in the warehouse."""
        return [
            table
            for table in map(self.table, list_names(self.spark, self.root))
            if table.exists()
        ]

    def register_views(self) -> list[str]:
        """Register every table as a temporary view and return the view names.

        Later writes from this session refresh the views and register new tables. Call this again to
        pick up writes from other sessions. A session exposes views for only one warehouse at a time.
        """
        previous_root = self.spark.conf.get(_VIEW_WAREHOUSE_CONF_KEY, None)
        for table in (
            Warehouse(self.spark, previous_root).tables() if previous_root else []
        ):
            self.spark.catalog.dropTempView(table.name)
        self.spark.conf.set(_VIEW_WAREHOUSE_CONF_KEY, self.root)
        tables = self.tables()
        for table in tables:
            table.register_view()
        return [table.name for table in tables]


def get_warehouse_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table_name: str
) -> Table:
    """Return a table shared between jobs, located in `warehouse_dir` if set and in `data_dir` otherwise."""
    return Warehouse(spark, warehouse_dir or data_dir).table(table_name)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Types of shared columns may differ only in decimal precision."""
    column_types = {field.name: field.dataType for field in existing}
    for field in incoming:
        old_type = column_types.setdefault(field.name, field.dataType)
        new_type = field.dataType
        if (
            isinstance(old_type, DecimalType)
            and isinstance(new_type, DecimalType)
            and old_type.scale == new_type.scale
        ):
            column_types[field.name] = DecimalType(
                max(old_type.precision, new_type.precision), old_type.scale
            )
        elif old_type.simpleString() != new_type.simpleString():
            raise TypeError(
                f"Column {field.name} is stored as {old_type.simpleString()}, not {new_type.simpleString()}"
            )
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )
