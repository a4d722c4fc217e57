"""Validate new rows against a table's constraints and the existing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.audits.rows import broken_checks, missing_values
from wardlake.functions import labels_where
from wardlake.operators import flag_matches, lookup, narrowed, union_all
from wardlake.schema import TableSpec
from wardlake.sources import Tables, materialize
from wardlake.sources.change_feed import is_valid_request, with_typed_values


def _with_validation_errors(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return df.withColumn(
        "faults",
        F.when(is_valid_request(), labels_where(rules)).otherwise(F.col("faults")),
    )


def _with_row_errors(db: Tables, requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Return typed rows with ``faults`` listing the validation errors that do not depend on other requests."""
    df = with_typed_values(requests, spec, fill_defaults=True)
    if "known_faults" in requests.columns:
        df = df.withColumn("faults", F.concat("known_faults", "faults"))
    rules = {
        f"{column} is null": rule
        for column, rule in missing_values(spec).items()
        if column != spec.own_id
    }
    rules |= broken_checks(spec)
    for fk in spec.foreign_keys:
        df = flag_matches(
            df, db.ids(fk.parent), f"_has_{fk.parent}", keys_like=requests
        )
        rules[f"{fk.column} has no parent"] = F.isnotnull(fk.column) & ~F.col(
            f"_has_{fk.parent}"
        )
    return _with_validation_errors(df, rules)


def _with_duplicate_key_errors(
    df: DataFrame, existing: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add an error to each otherwise valid row whose key duplicates an existing row or an earlier valid request."""
    joined, duplicate_conditions = df, {}
    for index, key in enumerate(spec.supplied_keys):
        key_exprs = spec.comparable(key)
        requested_keys = (
            df.filter(is_valid_request())
            .withColumns(key_exprs)
            .select(*key_exprs, "request_id")
        )
        all_keys = union_all(
            [
                narrowed(
                    existing.withColumns(key_exprs).select(*key_exprs),
                    requested_keys,
                    list(key_exprs),
                ),
                requested_keys,
            ]
        )
        first_request_id = F.when(
            F.every(F.isnotnull("request_id")), F.min("request_id")
        )
        new_keys = (
            all_keys.groupBy(*key_exprs)
            .agg(first_request_id.alias(f"_first_{index}"))
            .dropna()
        )
        joined = lookup(
            joined.withColumns(key_exprs),
            new_keys,
            list(key_exprs),
            "left",
            keys_like=requested_keys,
        )
        duplicate_conditions[f"{', '.join(key)} is taken"] = ~F.col(
            "request_id"
        ).eqNullSafe(F.col(f"_first_{index}"))
    return _with_validation_errors(joined, duplicate_conditions).select(df.columns)


def validate_inserts(
    db: Tables, requests: DataFrame, spec: TableSpec, *passthrough_columns: str
) -> DataFrame:
    """Validate one table's insert requests and return typed rows with defaults applied and errors in ``faults``.

    ``requests`` must have a unique ``request_id``, ``submitted_at``, ``literals`` and the table's foreign key
    columns, and may include ``known_faults``. Of its other columns, only ``passthrough_columns`` are retained.
    """
    columns = [column for column in spec.columns if column != spec.own_id]
    validated = materialize(
        _with_row_errors(db, requests, spec).select(
            "request_id", *passthrough_columns, *columns, "faults"
        )
    )
    return (
        materialize(_with_duplicate_key_errors(validated, db[spec.name], spec))
        if spec.supplied_keys
        else validated
    )
