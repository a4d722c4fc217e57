"""Archive old, settled visits and purge them from the live tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import balance, has_code
from wardlake.operators import IdSet, count_rows
from wardlake.session import run_concurrently
from wardlake.sources import Source, Store, TableFiles, open_tables, publish_changes

PURGED_TABLES = (
    "clinical_visit",
    "visit_vitals",
    "visit_diagnosis",
    "visit_procedure",
    "invoice",
    "invoice_line",
)


def retention_purge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive visits before ``cutoff`` whose invoices are all void or paid, along with their dependent rows.

    Each table is split in one pass into its new version and ``archive.<table>``, and all twelve are
    published together. Returns each table's original, archived and retained row counts, from the written files.
    """
    db = open_tables(spark, source)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        is_settled = has_code("invoice_status", "VOID") | (balance() <= 0)
        unsettled_visits = IdSet(
            db["invoice"].filter(~is_settled.eqNullSafe(True)), "visit_id"
        )
        expired_visits = db["clinical_visit"].filter(
            F.col("visit_start") < F.lit(cutoff).cast("timestamp_ntz")
        )
        purged_visits = IdSet(
            unsettled_visits.flag(expired_visits.select("visit_id"), "is_open").filter(
                "NOT is_open"
            ),
            "visit_id",
        )
        purged_invoices = IdSet(
            purged_visits.flag(db["invoice"], "purged").filter("purged"), "invoice_id"
        )

        def split_table(name: str) -> dict[str, TableFiles]:
            flagged = (
                purged_invoices if name == "invoice_line" else purged_visits
            ).flag(db[name], "purged")
            archived, retained = store.write_split(name, flagged, F.col("purged"))
            return {
                name: retained.select(db[name].columns),
                f"archive.{name}": archived.select(db[name].columns),
            }

        splits = run_concurrently(spark, split_table, PURGED_TABLES).values()
        return {name: files for split in splits for name, files in split.items()}

    store = publish_changes(
        db, output, db.fingerprint(PURGED_TABLES, "purge", cutoff), build_snapshot
    )
    archived_counts = count_rows(
        {name: store[f"archive.{name}"] for name in PURGED_TABLES}, "table_name"
    )
    retained_counts = count_rows(
        {name: store[name] for name in PURGED_TABLES}, "table_name"
    )
    return (
        archived_counts.toDF("table_name", "rows_archived")
        .join(retained_counts.toDF("table_name", "rows_kept"), "table_name")
        .selectExpr(
            "table_name",
            "rows_archived + rows_kept AS rows_before",
            "rows_archived",
            "rows_kept",
        )
    )
