"""Data quality audits for values in incoming change requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.literals import get_literal_error, get_literal
from wardlake.operators import union_all
from wardlake.schema import STORED_TABLES, TABLES
from wardlake.schema.checks import Prefix
from wardlake.sources import Source, open_tables
from wardlake.sources.change_feed import declared_fields, parse_requests


def audit_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed insert and update payloads, and literals that are invalid for their target column.

    ``fault`` is TOO_LONG, OUT_OF_RANGE or BAD_FORMAT for a column, and MALFORMED for a whole payload.
    All tables are validated in one pass. Only violations are shuffled, to deduplicate redelivered requests.
    """
    requests_df = parse_requests(
        open_tables(spark, source)["change_request"], ["INSERT", "UPDATE"], once=False
    )
    payload_keys = F.col("literals.names")
    index = F.col("index")
    is_malformed = F.isnull("literals")
    values_df = (
        requests_df.select(
            "*", F.posexplode_outer(payload_keys).alias("index", "column_name")
        )
        .filter(
            is_malformed
            | (F.array_position(payload_keys, F.col("column_name")) == index + 1)
        )
        .select(
            "request_id",
            "target_table",
            F.nvl("column_name", F.lit("payload")).alias("column_name"),
            F.when(is_malformed, F.col("payload"))
            .otherwise(F.get("literals.texts", index))
            .alias("raw_value"),
            is_malformed.alias("malformed"),
        )
        .join(declared_fields(spark), ["target_table", "column_name"], "left")
    )
    error_code = F.when(F.col("malformed"), "MALFORMED")
    for dtype in dict.fromkeys(
        field.dtype for name in STORED_TABLES for field in TABLES[name].value_fields
    ):
        literal_error = get_literal_error(
            F.col("raw_value"), dtype, F.col("max_length")
        )
        error_code = error_code.when(
            F.col("type_name") == dtype.simpleString(), literal_error
        )
    checked_df = values_df.select(
        "request_id",
        "target_table",
        "column_name",
        error_code.alias("fault"),
        "raw_value",
    )
    return checked_df.filter(F.isnotnull("fault")).distinct()


def audit_code_prefix(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes missing their required prefix in existing rows (STORED) and in inserts or updates (REQUESTED).

    ``row_id`` is the ID of the stored row or of the change request, respectively.
    """
    db = open_tables(spark, source)

    def find_violations(table: str, check: Prefix) -> DataFrame:
        stored_df = db[table].select(
            F.lit("STORED"), TABLES[table].columns[0], check.column
        )
        requested_df = parse_requests(
            db["change_request"], ["INSERT", "UPDATE"], [table]
        ).select(
            F.lit("REQUESTED"),
            "request_id",
            get_literal(F.col("literals"), check.column),
        )
        return (
            stored_df.union(requested_df)
            .toDF("origin", "row_id", check.column)
            .filter(check.broken())
            .select(
                F.lit(table).alias("table_name"),
                F.lit(check.name).alias("rule_name"),
                "*",
            )
            .withColumnRenamed(check.column, "code")
        )

    checks = [
        (table, check) for table in STORED_TABLES for check in TABLES[table].checks
    ]
    return union_all(
        find_violations(table, check)
        for table, check in checks
        if isinstance(check, Prefix)
    )
