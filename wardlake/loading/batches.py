"""Append the change feed's insert batches, enforcing all constraints. One invalid row rejects its whole batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.loading.rows import number_requests
from wardlake.loading.validation import validate_inserts
from wardlake.operators import lookup, union_all
from wardlake.schema import STORED_TABLES, TABLES
from wardlake.session import run_concurrently
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    Tables,
    materialize,
    open_tables,
    publish_changes,
)
from wardlake.sources.change_feed import (
    is_valid_request,
    parse_requests,
    get_target_tables,
)

_ENVELOPE_COLUMNS = ("batch_id", "target_table", "payload")


def append_batches(db: Tables, feed: DataFrame, store: Store) -> dict[str, TableFiles]:
    """Write accepted insert batches to ``added.<table>``, along with the ``batches`` and ``quarantine`` tables.

    Foreign keys and unique keys are checked against the existing tables, so a row cannot reference
    another row inserted by the same feed. Existing rows are never rewritten.
    """
    # Materialize the feed so it is read once. Sorting by table lets each table's job skip the other tables' rows.
    inserts = materialize(
        feed.filter(F.col("change_type") == "INSERT")
        .distinct()
        .sortWithinPartitions("target_table")
    )

    def validate_table(table: str) -> DataFrame:
        requests = parse_requests(inserts, ["INSERT"], [table], once=False)
        return validate_inserts(db, requests, TABLES[table], *_ENVELOPE_COLUMNS)

    validated = run_concurrently(db.spark, validate_table, get_target_tables(inserts))
    unknown_table_rows = inserts.filter(~F.col("target_table").isin(*STORED_TABLES))
    unknown_table_rows = unknown_table_rows.withColumn(
        "faults", F.lit(["unknown table"])
    )
    validation_results = union_all(
        df.select("request_id", *_ENVELOPE_COLUMNS, "faults")
        for df in [unknown_table_rows, *validated.values()]
    )
    batches = store.write(
        "batches",
        validation_results.groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_valid_request()).alias("failed_rows"),
        )
        .withColumn("accepted", F.col("failed_rows") == 0),
    )
    rejected_batches = store.read(batches).filter("NOT accepted").select("batch_id")
    assigned_ids = materialize(
        number_requests(
            db, lookup(validation_results, rejected_batches, "batch_id", "left_anti")
        )
    )

    tables = {
        "quarantine": lookup(
            validation_results, rejected_batches, "batch_id", "left_semi"
        )
    }
    for table, df in validated.items():
        spec = TABLES[table]
        if spec.own_id:
            surrogate_keys = assigned_ids.filter(
                F.col("target_table") == table
            ).withColumnRenamed("assigned_id", spec.own_id)
            accepted = df.join(surrogate_keys, "request_id")
        else:
            accepted = lookup(df, rejected_batches, "batch_id", "left_anti")
        tables[f"added.{table}"] = accepted.select(spec.columns)
    return {"batches": batches, **store.write_all(tables)}


def insert_batches(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the feed's insert batches to the tables as a new snapshot, and return each batch's status.

    Accepted rows get consecutive ids after the highest existing id, in request order. Every row of a
    rejected batch is written to ``quarantine`` with its payload and its own validation errors, if any.
    """
    db = open_tables(spark, source)
    fingerprint = db.fingerprint(["change_request", *STORED_TABLES], "insert")
    return publish_changes(
        db, output, fingerprint, partial(append_batches, db, db["change_request"])
    )["batches"]


def inserted_invoices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append only the feed's invoice inserts, using the same rules as ``insert_batches``, and return all invoices."""
    db = open_tables(spark, source)
    feed = db["change_request"].filter(F.col("target_table") == "invoice")
    fingerprint = db.fingerprint(
        ["change_request", "invoice", "clinical_visit"], "insert invoices"
    )
    return open_tables(
        spark,
        publish_changes(db, output, fingerprint, partial(append_batches, db, feed)),
    )["invoice"]
