"""Classes for declaring table schemas and constraints."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wardlake.functions import fold
from wardlake.schema.checks import Check

# Sentinel default that resolves to the timestamp of the insert statement.
NOW = "now"


class OnDelete(Enum):
    """Referential action to take when a parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is either a literal in insert payload format or ``NOW``."""

    name: str
    dtype: DataType
    max_length: int | None = None
    required: bool = True
    default: str | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the surrogate key of ``parent``; both columns have the same name."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table definition, keyed by either a surrogate key assigned on insert (``own_id``) or a ``natural_key``."""

    name: str
    fields: tuple[Field, ...]
    own_id: str | None = None
    natural_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.own_id,) if self.own_id else self.natural_key

    @property
    def supplied_keys(self) -> tuple[tuple[str, ...], ...]:
        """The natural and unique keys, whose values come from the input and can therefore conflict."""
        return self.unique if self.own_id else (self.natural_key, *self.unique)

    @property
    def value_fields(self) -> list[Field]:
        """The fields that a change request payload can set: all except surrogate and foreign keys."""
        id_columns = {self.own_id, *(fk.column for fk in self.foreign_keys)}
        return [field for field in self.fields if field.name not in id_columns]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every column is nullable, since raw rows may violate any constraint."""
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def comparable(self, key_columns: Iterable[str]) -> dict[str, Column]:
        """Return normalized ``_key_<name>`` columns for case- and accent-insensitive key comparison."""
        return {
            f"_key_{column}": fold(column) if self[column].is_text else F.col(column)
            for column in key_columns
        }
