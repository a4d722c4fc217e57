"""A common interface to the clinic tables, backed by raw files, a published snapshot or DataFrames."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardlake.schema import (
    NESTED,
    NORMAL_TABLES,
    PLAN_TEXTS,
    RAW_TABLES,
    SIDE_TABLES,
    TABLES,
    TableSpec,
)
from wardlake.sources.folder import Folder
from wardlake.sources.stamps import (
    TableFingerprint,
    fingerprint_raw_tables,
    file_modification_time,
)
from wardlake.sources.store import Store


def file_schema(name: str) -> StructType:
    """Return the declared schema of a table's raw files, including nested array columns."""
    schema = (TABLES | SIDE_TABLES)[name].schema
    for nested, (parent, column) in NESTED.items():
        if parent == name:
            schema = schema.add(column, ArrayType(TABLES[nested].schema[1:]))
    return schema


class Tables(ABC):
    """Provides the clinic tables by name as flat DataFrames, exploding nested tables into rows.

    Accessing a table that is missing from the source raises ``KeyError``.
    """

    location: str | None = None

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._flat: dict[str, DataFrame] = {}

    @abstractmethod
    def _holds(self, name: str) -> bool:
        """Return whether the source has this as a top-level table."""

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read a table as stored, without flattening it."""

    @abstractmethod
    def _version(self, name: str) -> str:
        """Return a version string that changes whenever a top-level table's content changes."""

    def _missing(self, name: str) -> KeyError:
        return KeyError(f"{self.location or 'The source'} has no table {name}")

    def _held(self, name: str) -> DataFrame:
        if name not in self._opened:
            if not self._holds(name):
                raise self._missing(name)
            self._opened[name] = self._read(name)
        return self._opened[name]

    def is_nested(self, name: str) -> bool:
        """Return whether the table exists only as an array column of its parent table."""
        return name in NESTED and not self._holds(name)

    def __contains__(self, name: str) -> bool:
        if self.is_nested(name):
            parent, column = NESTED[name]
            return self._holds(parent) and column in self._held(parent).columns
        return self._holds(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._flat:
            if name not in self:
                raise self._missing(name)
            self._flat[name] = self._flatten(name)
        return self._flat[name]

    def _flatten(self, name: str) -> DataFrame:
        if self.is_nested(name):
            parent, column = NESTED[name]
            exploded = self._held(parent).select(
                TABLES[parent].own_id, F.explode(column).alias("element")
            )
            return exploded.select(TABLES[parent].own_id, "element.*")
        return self._held(name).drop(
            *[column for parent, column in NESTED.values() if parent == name]
        )

    def is_normalized(self) -> bool:
        """Return whether the plan text columns have been moved from the coverage table to the plan table."""
        return not set(PLAN_TEXTS) & set(self["insurance_coverage"].columns)

    def spec(self, name: str) -> TableSpec:
        """Return the table's spec, raw or normalized to match this source."""
        return (
            NORMAL_TABLES[name]
            if name == "insurance_coverage" and self.is_normalized()
            else TABLES[name]
        )

    def specs(self) -> list[TableSpec]:
        """Return the specs of the required tables: all fourteen, or all but the plan table, which raw data lacks."""
        return [
            self.spec(name) for name in TABLES if name in RAW_TABLES or name in self
        ]

    def periods_by_owner(self, name: str, *fields: str) -> DataFrame:
        """Return each parent's coverages or assignments as a nullable ``items`` array of their dates and ``fields``.

        Raw rows already contain this array. A flat table is deduplicated to the longest period per parent,
        start date and ``fields``. This covers the same days and bounds the array size by the date range.
        """
        parent, column = NESTED[name]
        parent_key = TABLES[parent].own_id
        group_columns = [*fields, "start_date"]
        if self.is_nested(name):
            items = F.arrays_zip(
                *[
                    F.col(f"{column}.{field}").alias(field)
                    for field in [*group_columns, "end_date"]
                ]
            )
            return self._held(parent).select(parent_key, items.alias("items"))
        max_end_date = F.when(F.every(F.isnotnull("end_date")), F.max("end_date"))
        longest_periods = (
            self[name]
            .groupBy(parent_key, *group_columns)
            .agg(max_end_date.alias("end_date"))
        )
        period_arrays = longest_periods.groupBy(parent_key).agg(
            F.collect_list(F.struct(*group_columns, "end_date")).alias("items")
        )
        return self.ids(parent).join(period_arrays, parent_key, "left")

    def ids(self, name: str) -> DataFrame:
        """Select the table's ID column."""
        return self[name].select(TABLES[name].own_id)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a file stream with its declared schema."""
        raise TypeError(
            f"{name} is not a raw table in a folder, so it cannot be read as a stream"
        )

    def version_of(self, name: str) -> str:
        """Return a version string that changes whenever the table's content changes."""
        if name not in self:
            raise self._missing(name)
        return self._version(NESTED[name][0] if self.is_nested(name) else name)

    def fingerprint(self, names: Iterable[str], *parameters: object) -> str:
        """Hash a step's input versions and parameters, so a restart can check whether its result is still valid."""
        versions = [
            self.version_of(name)
            for name in names
            if name != "insurance_plan" or name in self
        ]
        return hashlib.sha256(repr((versions, parameters)).encode()).hexdigest()

    def locations(self) -> list[str]:
        """Return all folders that the tables are read from."""
        return [self.location] if self.location else []

    def pin(self) -> dict | None:
        """Return the manifest metadata needed to reopen the tables at their current version."""
        return None

    def unpinned(self) -> list[str]:
        """Return the names of the tables that cannot be reopened through ``pin``."""
        return []

    def folder_of(self, name: str) -> str | None:
        """Return an immutable Parquet folder containing exactly the table's rows, if one exists."""
        return None


class FolderTables(Tables):
    """Raw tables: one Parquet file or folder ``<table>.parquet`` each, read with the declared schema.

    A table ``pinned`` to a fingerprint includes only the files present when it was pinned, and reading it
    fails if any of them has changed. Feeds and claims are not part of the database and are never pinned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        pinned: Mapping[str, TableFingerprint] | None = None,
    ):
        super().__init__(spark)
        self._folder = folder
        self._pinned = pinned or {}
        self.location = folder.uri

    @cached_property
    def _stamps(self) -> dict[str, TableFingerprint]:
        cutoffs = {name: None for name in TABLES | SIDE_TABLES if self._holds(name)}
        cutoffs |= {
            name: fingerprint.newest
            for name, fingerprint in self._pinned.items()
            if name in cutoffs
        }
        return fingerprint_raw_tables(self.spark, self.location, cutoffs)

    def _holds(self, name: str) -> bool:
        return name in self._opened or self._folder.exists(f"{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(file_schema(name)).parquet(
            f"{self.location}/{name}.parquet"
        )
        if name not in self._pinned:
            return df
        if self._stamps[name] != self._pinned[name]:
            raise RuntimeError(
                f"{self.location}/{name}.parquet has changed since a snapshot was built on it"
            )
        return df.filter(file_modification_time() <= self._pinned[name].newest)

    def _version(self, name: str) -> str:
        return f"{self.location}/{name} {self._stamps[name].digest}"

    def pin(self) -> dict:
        fingerprints = {
            name: list(fingerprint)
            for name, fingerprint in self._stamps.items()
            if name not in SIDE_TABLES
        }
        return {"location": self.location, "stamps": fingerprints}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(file_schema(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can be either a single file or a folder.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")


class FrameTables(Tables):
    """Tables backed by caller-supplied DataFrames. Changes to their content cannot be detected."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dataframes
        self._opening = uuid4().hex

    def _holds(self, name: str) -> bool:
        return name in self._frames

    def _read(self, name: str) -> DataFrame:
        return self._frames[name]

    def _version(self, name: str) -> str:
        return self._opening

    def unpinned(self) -> list[str]:
        return [name for name in TABLES | SIDE_TABLES if name in self]


class SnapshotTables(Tables):
    """The output of an upstream job. Tables that the job did not modify are read from its pinned source."""

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self._store = store
        self._files = store.files
        self._number = store.version
        self._base = _open_pinned(store.spark, store.base)
        self.location = store.folder.uri

    def _holds(self, name: str) -> bool:
        return name in self._files or name in self._base

    def _read(self, name: str) -> DataFrame:
        df = (
            self._store.read(self._files[name])
            if name in self._files
            else self._base[name]
        )
        added_files = self._files.get(f"added.{name}")
        return df.unionByName(self._store.read(added_files)) if added_files else df

    def _version(self, name: str) -> str:
        version = (
            repr(self._files[name].folders)
            if name in self._files
            else self._base.version_of(name)
        )
        added_files = self._files.get(f"added.{name}")
        return f"{version} {added_files.folders}" if added_files else version

    def locations(self) -> list[str]:
        return [self.location, *self._base.locations()]

    def pin(self) -> dict:
        return {"location": self.location, "version": self._number}

    def folder_of(self, name: str) -> str | None:
        if f"added.{name}" in self._files:
            return None
        if name not in self._files:
            return self._base.folder_of(name)
        folders = self._files[name].folders
        return f"{self.location}/{folders[0]}" if len(folders) == 1 else None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        has_snapshot_files = name in self._files or f"added.{name}" in self._files
        return (super() if has_snapshot_files else self._base).stream(
            name, files_per_batch
        )


def _open_pinned(spark: SparkSession, pin: dict | None) -> Tables:
    if pin is None:
        return FrameTables(spark, {})
    if "version" in pin:
        return SnapshotTables(Store(spark, pin["location"], pin["version"]))
    fingerprints = {
        name: TableFingerprint(*fields) for name, fields in pin["stamps"].items()
    }
    return FolderTables(spark, Folder(spark, pin["location"]), fingerprints)


Source = str | PathLike | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder of raw tables, the output folder of another job, or DataFrames keyed by table name."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Store):
        return SnapshotTables(source)
    if isinstance(source, Mapping):
        return FrameTables(spark, source)
    store = Store(spark, str(source))
    return SnapshotTables(store) if store.version else FolderTables(spark, store.folder)
