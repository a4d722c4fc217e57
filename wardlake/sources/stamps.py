"""Detect changes to raw files using only their paths, sizes and modification times."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class TableFingerprint(NamedTuple):
    """A hash of a table's file metadata (``digest``) and its latest modification time in microseconds (``newest``)."""

    digest: int = 0
    newest: int = 0


def file_modification_time() -> Column:
    """Return the source file's modification time in microseconds. Filtering on it skips non-matching files."""
    return F.unix_micros("_metadata.file_modification_time")


def fingerprint_raw_tables(
    spark: SparkSession, raw_dir: str, cutoffs: Mapping[str, int | None]
) -> dict[str, TableFingerprint]:
    """Fingerprint raw tables in one job, using files modified up to each table's cutoff, or all files if None."""
    if not cutoffs:
        return {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.load([f"{raw_dir}/{name}.parquet" for name in cutoffs])
    table_name = F.regexp_extract(
        "path", rf".*/({'|'.join(cutoffs)})\.parquet(/|\z)", 1
    )
    cutoff = F.create_map([F.lit(part) for entry in cutoffs.items() for part in entry])[
        table_name
    ].cast("long")
    digest = F.bit_xor(F.xxhash64("path", "length", file_modification_time()))
    fingerprints_df = (
        files.filter(cutoff.isNull() | (file_modification_time() <= cutoff))
        .groupBy(table_name)
        .agg(digest, F.max(file_modification_time()))
    )
    return dict.fromkeys(cutoffs, TableFingerprint()) | {
        name: TableFingerprint(*values) for name, *values in fingerprints_df.collect()
    }
