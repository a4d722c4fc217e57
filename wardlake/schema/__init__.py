"""The clinic's table schemas, with the keys, foreign keys and check constraints that Parquet cannot store."""

from wardlake.schema.clinic import (
    CHANGE_REQUEST,
    FEEDS,
    NESTED,
    NORMAL_TABLES,
    PLAN_TEXTS,
    RAW_TABLES,
    SIDE_TABLES,
    STORED_TABLES,
    TABLES,
    referrers,
)
from wardlake.schema.spec import NOW, Field, ForeignKey, OnDelete, TableSpec

__all__ = [
    "CHANGE_REQUEST",
    "FEEDS",
    "NESTED",
    "NORMAL_TABLES",
    "NOW",
    "PLAN_TEXTS",
    "RAW_TABLES",
    "SIDE_TABLES",
    "STORED_TABLES",
    "TABLES",
    "Field",
    "ForeignKey",
    "OnDelete",
    "TableSpec",
    "referrers",
]
