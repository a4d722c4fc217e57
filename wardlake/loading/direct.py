"""Create an empty database and insert DataFrames into it, one statement at a time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, TimestampNTZType, TimestampType

from wardlake.functions import labels_where
from wardlake.functions.literals import get_literal_error, parse_literal
from wardlake.loading.rows import highest_id
from wardlake.loading.validation import validate_inserts
from wardlake.operators import lookup, running
from wardlake.schema import PLAN_TEXTS, TABLES, Field, TableSpec
from wardlake.sources import Store, TableFiles, open_tables
from wardlake.sources.change_feed import is_valid_request


class RejectedInsertError(ValueError):
    """An insert failed validation and nothing was written. ``rows`` contains every invalid row with its ``faults``."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def create_database(spark: SparkSession, location: str) -> None:
    """Publish the fourteen tables as empty tables at ``location``. Existing tables are left unchanged."""
    store = Store(spark, location)
    db = open_tables(spark, location)
    if missing := {
        name: TableFiles(spec.schema, ())
        for name, spec in TABLES.items()
        if name not in db
    }:
        store.publish(missing)


def _to_literal(df: DataFrame, field: Field) -> Column:
    """Format a column as a string literal. Timestamps drop fractional seconds and numbers use plain decimal notation."""
    value = F.col(field.name)
    source_type = df.schema[field.name].dataType
    if isinstance(source_type, (TimestampType, TimestampNTZType)) and not field.is_text:
        return F.substring(
            value.cast("string"), 1, 10 if isinstance(field.dtype, DateType) else 19
        )
    if isinstance(source_type, FractionalType) and not field.is_text:
        decimal_string = F.regexp_replace(
            value.try_cast("decimal(38,6)").cast("string"), r"\.?0+$", ""
        )
        return F.coalesce(decimal_string, value.cast("string"))
    return value.cast("string")


def _to_requests(
    df: DataFrame, spec: TableSpec, order_by: Sequence[str], now: datetime
) -> DataFrame:
    insert_columns = [
        name for name in spec.columns if name in df.columns and name != spec.own_id
    ]
    if unexpected := set(df.columns) - {*insert_columns, *order_by}:
        raise ValueError(
            f"An insert into {spec.name} cannot set {', '.join(sorted(unexpected))}"
        )
    literals = {name: _to_literal(df, spec[name]) for name in insert_columns}
    literals_struct = F.struct(F.lit(insert_columns), F.array(*literals.values()))
    fk_literals = {
        fk.column: literals.get(fk.column, F.lit(None).cast("string"))
        for fk in spec.foreign_keys
    }
    parse_errors = {
        f"unreadable {name}": F.isnotnull(get_literal_error(literal, spec[name].dtype))
        for name, literal in fk_literals.items()
    }
    return running(df, [], order_by, number="request_id").select(
        "request_id",
        F.lit(now.isoformat(" ", "seconds")).alias("submitted_at"),
        literals_struct.cast("struct<names:array<string>,texts:array<string>>").alias(
            "literals"
        ),
        labels_where(parse_errors).alias("known_faults"),
        *[
            parse_literal(literal, spec[name].dtype).alias(name)
            for name, literal in fk_literals.items()
        ],
    )


def insert_rows(
    location: str,
    table: str,
    rows: DataFrame,
    order_by: Sequence[str],
    now: datetime | None = None,
) -> None:
    """Atomically append ``rows`` to a table of the published database at ``location``.

    ``rows`` contains a subset of the table's columns, as typed values or string literals. Omitted columns
    use their defaults, with ``now`` as the current time, and omitted plan attributes of a coverage are
    looked up from its plan. Surrogate keys continue from the highest existing id in ``order_by`` order;
    ``order_by`` may include extra columns. Only the new rows are written. Raises ``RejectedInsertError``
    if any of them violates a constraint.
    """
    store = Store(rows.sparkSession, location)
    if not store.version:
        raise KeyError(f"{location} is no published database")
    db = open_tables(store.spark, store)
    spec = db.spec(table)
    if (
        table == "insurance_coverage"
        and not db.is_normalized()
        and not set(PLAN_TEXTS) & set(rows.columns)
    ):
        rows = lookup(rows, db["insurance_plan"], "plan_id", "left")

    validated = validate_inserts(
        db, _to_requests(rows, spec, order_by, now or datetime.now()), spec
    )
    rejected = validated.filter(~is_valid_request()).withColumnRenamed(
        "request_id", "row_number"
    )
    if first_rejected := rejected.orderBy("row_number").first():
        raise RejectedInsertError(
            f"Row {first_rejected.row_number} for {table}: {'; '.join(first_rejected.faults)}",
            rejected,
        )
    if spec.own_id:
        validated = validated.withColumn(
            spec.own_id, highest_id(db, table) + F.col("request_id")
        )
    name = table if table in store else f"added.{table}"
    new_files = store.write(name, validated.select(spec.columns))
    store.publish({name: store.files[name] + new_files if name in store else new_files})
