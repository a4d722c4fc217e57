"""Row deletion that enforces each foreign key's ON DELETE action: RESTRICT, CASCADE or SET NULL."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import any_of
from wardlake.maintenance.targets import (
    TARGET,
    children,
    count_references,
    ids_in,
    stored_targets,
)
from wardlake.operators import flag_matches, lookup
from wardlake.schema import TABLES, OnDelete
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    Tables,
    materialize,
    open_tables,
    publish_changes,
)
from wardlake.sources.change_feed import ADDRESSABLE_TABLES


def _blockers(db: Tables, targets: DataFrame, tables: Collection[str]) -> DataFrame:
    references = lookup(
        targets, count_references(db, targets, tables, [OnDelete.RESTRICT]), TARGET
    )
    return references.select(
        "batch_id", *TARGET, "child_table", F.col("n_rows").alias("blocking_rows")
    )


def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Count the references that block requested deletes, per batch, target row and child table.

    Every request is checked against the current tables, even if another request would delete the child.
    """
    db = open_tables(spark, source)
    return _blockers(
        db,
        stored_targets(db, "DELETE", ADDRESSABLE_TABLES, "batch_id"),
        ADDRESSABLE_TABLES,
    )


def tables_after_delete(
    db: Tables, delete_keys: DataFrame, affected: DataFrame
) -> dict[str, DataFrame]:
    """Delete the distinct, unblocked targets in ``delete_keys`` and return only the changed tables.

    ``affected`` has a row for each ``target_table`` and each ``table_name`` that contains or references
    one of its deleted rows. A table with a SET NULL foreign key gains a ``cleared`` column, true where
    the key was set to null.
    """
    changed: dict[str, DataFrame] = {}
    for table, name in sorted(
        affected.select("target_table", "table_name").distinct().collect()
    ):
        id_col = TABLES[table].own_id
        df = changed.get(name, db[name])
        ids = ids_in(delete_keys, table, id_col)
        if name in dict(children(table, [OnDelete.SET_NULL])):
            flagged = flag_matches(df, ids, "cleared", keys_like=db[name])
            changed[name] = flagged.withColumn(
                id_col, F.when(~F.col("cleared"), F.col(id_col))
            )
        else:
            changed[name] = lookup(
                df, ids, id_col, "left_anti", keys_like=db[name]
            ).select(df.columns)
    return changed


def apply_deletes(
    db: Tables, tables: Collection[str] = ADDRESSABLE_TABLES, output: str | None = None
) -> Store:
    """Apply the feed's deletes for ``tables`` and publish the result as one snapshot.

    A batch with any blocked delete is rejected entirely and listed in ``rejected_batches``. ``deletions``
    counts the rows removed per target and table, and ``cleared.<table>`` is the table with a flag on
    rows whose foreign key was set to null. Only tables with changed rows are written.
    """

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        targets = stored_targets(db, "DELETE", tables, "batch_id")
        blockers = store.write("rejected_batches", _blockers(db, targets, tables))
        rejected_batches = store.read(blockers).select("batch_id").distinct()
        delete_keys = materialize(
            lookup(targets, rejected_batches, "batch_id", "left_anti")
            .select(TARGET)
            .distinct()
        )

        references = count_references(
            db, delete_keys, tables, [OnDelete.CASCADE, OnDelete.SET_NULL]
        )
        affected = delete_keys.join(references, TARGET).union(
            delete_keys.select(*TARGET, "target_table", F.lit(1))
        )
        affected = materialize(affected.toDF(*TARGET, "table_name", "rows_removed"))
        is_set_null = any_of(
            (F.col("target_table") == table) & (F.col("table_name") == child)
            for table in tables
            for child, _ in children(table, [OnDelete.SET_NULL])
        )
        changed = tables_after_delete(db, delete_keys, affected)
        written = store.write_all(
            {**changed, "deletions": affected.filter(~is_set_null)}
        )
        return {
            "rejected_batches": blockers,
            "deletions": written["deletions"],
            **{name: written[name].select(db[name].columns) for name in changed},
            **{
                f"cleared.{name}": written[name]
                for name, df in changed.items()
                if "cleared" in df.columns
            },
        }

    return publish_changes(
        db,
        output,
        db.fingerprint(["change_request", *TABLES], "delete", sorted(tables)),
        build_snapshot,
    )


def delete_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cascade-delete patients, visits and invoices, and return the number of rows removed per target and table.

    A batch is rejected if it targets a patient who has a visit, or a visit that has an invoice.
    """
    return apply_deletes(
        open_tables(spark, source), ["patient", "clinical_visit", "invoice"], output
    )["deletions"]


def delete_set_null(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete ``procedure_master`` rows and return all invoice lines, flagging nulled references as ``cleared``.

    A batch is rejected if one of its procedures was ever performed. Invoice lines never block a delete.
    """
    db = open_tables(spark, source)
    unchanged_lines = db["invoice_line"].withColumn("cleared", F.lit(False))
    return apply_deletes(db, ["procedure_master"], output).get(
        "cleared.invoice_line", unchanged_lines
    )
