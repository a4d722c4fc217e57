"""A Parquet output store with atomic multi-table commits.

Each write goes to a new subdirectory. A small versioned manifest then lists the subdirectories
that make up each table, and readers use the latest manifest. A job that fails partway therefore
leaves the previous snapshot intact, and nothing is ever overwritten or deleted::

    <root>/<table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_snapshots/<version>.json

Only one job may write to a store at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.session import run_concurrently
from wardlake.sources.buckets import Bucketing, read_bucketed, write_bucketed
from wardlake.sources.folder import Folder
from wardlake.sources.scratch import scratch_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _manifest_name(version: int) -> str:
    return f"_snapshots/{version:010d}.json"


@dataclass(frozen=True)
class TableFiles:
    """A table's data directories: one per write, or one per partition of each write."""

    schema: StructType
    folders: tuple[str, ...]
    bucketing: Bucketing | None = None

    @classmethod
    def from_json(cls, entry: dict) -> "TableFiles":
        bucketing = Bucketing(*entry["bucketing"]) if entry["bucketing"] else None
        return cls(
            StructType.fromJson(entry["schema"]), tuple(entry["folders"]), bucketing
        )

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "bucketing": self.bucketing,
        }

    def __add__(self, other: "TableFiles") -> "TableFiles":
        return TableFiles(self.schema, self.folders + other.folders)

    def __sub__(self, other: "TableFiles") -> "TableFiles":
        excluded = set(other.folders)
        return replace(
            self,
            folders=tuple(folder for folder in self.folders if folder not in excluded),
        )

    def only(self, values: Iterable[object]) -> "TableFiles":
        """Return only the partitions with the given partition values."""
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return replace(
            self,
            folders=tuple(
                f
                for f in self.folders
                if unquote(f.rpartition("=")[2]) in partition_values
            ),
        )

    def without(self, values: Iterable[object]) -> "TableFiles":
        """Return all partitions except those with the given partition values."""
        return self - self.only(values)

    def writes(self) -> list[str]:
        """Return the table's distinct write directories, oldest first."""
        return list(
            dict.fromkeys("/".join(folder.split("/")[:2]) for folder in self.folders)
        )

    def from_writes(self, write_dirs: Iterable[str]) -> "TableFiles":
        """Return only the files under the given write directories."""
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if folder.startswith(tuple(write_dirs))
            ),
        )

    def select(self, columns: Iterable[str]) -> "TableFiles":
        """Return the same files with the schema projected to the given columns."""
        return replace(
            self, schema=StructType([self.schema[column] for column in columns])
        )


class Store(Mapping[str, DataFrame]):
    """A mapping of names to published tables, as of snapshot ``version`` (the latest by default).

    If ``root`` is omitted, a scratch directory is used.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_path(spark, "output"))
        self.version = version or self._newest_version()
        manifest = (
            json.loads(self.folder.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.files = {
            name: TableFiles.from_json(entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.progress: dict[str, object] = manifest.get("progress", {})
        self.base: dict | None = manifest.get("base")
        self._publishing = Lock()

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a large directory listing."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.files[name])

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def read(self, files: TableFiles) -> DataFrame:
        """Read ``files`` into a DataFrame, whether or not they have been published."""
        if not files.folders:
            # limit(0) tells Catalyst the relation is empty, so it eliminates joins instead of running nested loops.
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in files.schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        if files.bucketing:
            return read_bucketed(
                self.spark,
                f"{self.folder.uri}/{files.folders[0]}",
                files.schema,
                files.bucketing,
            )
        reader = self.spark.read.schema(files.schema)
        table, *_, leaf_dir = files.folders[0].split("/")
        if leaf_dir.partition("=")[0] in files.schema.names:
            reader = reader.option("basePath", f"{self.folder.uri}/{table}")
        return reader.parquet(
            *[f"{self.folder.uri}/{folder}" for folder in files.folders]
        ).select(files.schema.names)

    @staticmethod
    def new_folder(name: str) -> str:
        """Return a unique relative path for a new write to table ``name``."""
        return f"{name}/write_id=w{uuid4().hex}"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Write a DataFrame to a new subdirectory. The data is not visible to readers until it is published."""
        folder = self.new_folder(name)
        df.write.parquet(f"{self.folder.uri}/{folder}", partitionBy=partition_by)
        if partition_by is None:
            return TableFiles(df.schema, (folder,))
        partitions = [
            entry
            for entry in self.folder.names(folder)
            if entry.startswith(f"{partition_by}=")
        ]
        return TableFiles(
            df.schema, tuple(f"{folder}/{partition}" for partition in partitions)
        )

    def write_clustered(
        self, name: str, df: DataFrame, partition_by: str
    ) -> TableFiles:
        """Rebalance and write partitions as a few evenly sized files. Large partitions are split across tasks."""
        return self.write(name, df.hint("rebalance", partition_by), partition_by)

    def write_bucketed(
        self, name: str, df: DataFrame, bucketing: Bucketing
    ) -> TableFiles:
        """Write a bucketed table for shuffle-free joins on the bucket key. Appending rows discards the bucketing."""
        folder = self.new_folder(name)
        write_bucketed(df, f"{self.folder.uri}/{folder}", bucketing)
        return TableFiles(df.schema, (folder,), bucketing)

    def write_split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Write rows matching ``condition`` and all remaining rows to separate partitions in a single pass."""
        tagged_df = df.withColumn("side", F.when(condition, 1).otherwise(2))
        files = self.write(name, tagged_df, "side").select(df.columns)
        return files.only([1]), files.only([2])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write several tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def publish(
        self,
        tables: Mapping[str, TableFiles],
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically commit the tables and the job's progress metadata as a new snapshot."""
        with self._publishing:
            files = {**self.files, **tables}
            progress = {**self.progress, **(progress or {})}
            entries = {name: table.to_json() for name, table in files.items()}
            manifest = {"base": self.base, "progress": progress, "tables": entries}
            self.folder.create_text(
                _manifest_name(self.version + 1), json.dumps(manifest)
            )
            self.version, self.files, self.progress = self.version + 1, files, progress

    def run_step(
        self,
        step: str,
        input_fingerprint: str,
        build: Callable[[], Mapping[str, TableFiles]],
    ) -> None:
        """Run ``build`` and publish its output, unless the step already completed with the same input fingerprint."""
        if self.progress.get(step) != input_fingerprint:
            self.publish(build(), {step: input_fingerprint})

    def unused_folders(self) -> list[str]:
        """List write directories not referenced by the latest snapshot, for cleanup by a retention policy."""
        referenced_dirs = {
            path for files in self.files.values() for path in files.writes()
        }
        tables = [name for name in self.folder.names() if not name.startswith("_")]
        write_dirs = [
            f"{table}/{entry}" for table in tables for entry in self.folder.names(table)
        ]
        return [
            f"{self.folder.uri}/{path}"
            for path in write_dirs
            if "/write_id=" in path and path not in referenced_dirs
        ]
