"""Read and parse the change feed of insert, update, delete and ID change requests."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import labels_where
from wardlake.functions.literals import (
    has_payload_key,
    get_literal_error,
    get_literal,
    parse_payload_literals,
    parse_literal,
)
from wardlake.schema import CHANGE_REQUEST, NOW, STORED_TABLES, TABLES, TableSpec
from wardlake.sources.constants import constant_table

# Tables whose rows can be targeted by ID, because the feed has a column for their surrogate key.
ADDRESSABLE_TABLES = tuple(
    name for name in STORED_TABLES if TABLES[name].own_id in CHANGE_REQUEST.columns
)

MALFORMED_PAYLOAD = "malformed payload"


def get_raw_requests(
    feed_df: DataFrame,
    change_types: Iterable[str],
    tables: Iterable[str] = STORED_TABLES,
) -> DataFrame:
    """Filter the feed by change type and target table, without deduplicating redelivered requests."""
    return feed_df.filter(
        F.col("change_type").isin(*change_types) & F.col("target_table").isin(*tables)
    )


def target_id() -> Column:
    """Return the ID of the row targeted by an update, delete or ID change, or null if there is none."""
    ids = [
        F.when(F.col("target_table") == name, F.col(TABLES[name].own_id))
        for name in ADDRESSABLE_TABLES
    ]
    return F.coalesce(*ids)


def get_target_tables(requests_df: DataFrame) -> list[str]:
    """Return the sorted names of the stored tables that the requests target."""
    filtered_df = requests_df.filter(F.col("target_table").isin(*STORED_TABLES))
    return sorted(filtered_df.agg(F.collect_set("target_table")).first()[0])


def with_parsed_payload(requests_df: DataFrame) -> DataFrame:
    """Add the parsed payload as ``literals``, which is null if the payload is malformed.

    Exploding a single-element array acts as an optimization barrier. Catalyst would inline a plain
    projection into every filter that uses it, parsing each payload many times.
    """
    return requests_df.withColumn(
        "literals", F.explode(F.array(parse_payload_literals(F.col("payload"))))
    )


def parse_requests(
    feed_df: DataFrame,
    change_types: Iterable[str],
    tables: Iterable[str] = STORED_TABLES,
    *,
    once: bool = True,
) -> DataFrame:
    """Return matching requests with parsed ``literals``. ``once`` deduplicates them, at the cost of a shuffle."""
    requests_df = get_raw_requests(feed_df, change_types, tables)
    return with_parsed_payload(requests_df.distinct() if once else requests_df)


def declared_fields(spark: SparkSession) -> DataFrame:
    """Return a broadcast lookup of each settable column's type, length and default. The schema bounds its size."""
    fields = [
        {
            "target_table": table,
            "column_name": field.name,
            "type_name": field.dtype.simpleString(),
            "max_length": field.max_length,
            "default": field.default,
        }
        for table in STORED_TABLES
        for field in TABLES[table].value_fields
    ]
    schema = "target_table string, column_name string, type_name string, max_length int, default string"
    return F.broadcast(constant_table(spark, fields, schema))


def sets_column(column: str) -> Column:
    """Return whether a parsed request sets the column, including to an explicit null."""
    return has_payload_key(F.col("literals"), column)


def is_valid_request() -> Column:
    """Return whether a request has no errors in ``faults``."""
    return F.size("faults") == 0


def with_typed_values(
    requests_df: DataFrame, spec: TableSpec, *, fill_defaults: Column | bool = False
) -> DataFrame:
    """Add a typed column for each field that a payload can set, plus a ``faults`` column.

    ``faults`` lists parse errors for the whole payload or for individual columns. A column missing from
    the payload is null, or its default where ``fill_defaults`` is true. Explicit nulls are preserved.
    """
    literals = F.col("literals")
    raw_values = {}
    for field in spec.value_fields:
        raw_values[field.name] = get_literal(literals, field.name)
        if fill_defaults is not False and field.default is not None:
            default = (
                F.col("submitted_at").cast("string")
                if field.default == NOW
                else field.default
            )
            is_present = has_payload_key(literals, field.name)
            raw_values[field.name] = F.when(
                is_present | ~F.lit(fill_defaults), raw_values[field.name]
            ).otherwise(default)

    typed_values = {}
    error_conditions = {MALFORMED_PAYLOAD: literals.isNull()}
    for field in spec.value_fields:
        raw_value = F.col(field.name)
        typed_values[field.name] = parse_literal(raw_value, field.dtype)
        error_conditions[f"unreadable {field.name}"] = get_literal_error(
            raw_value, field.dtype, field.max_length
        ).isNotNull()
    return requests_df.withColumns(raw_values).withColumns(
        {**typed_values, "faults": labels_where(error_conditions)}
    )
