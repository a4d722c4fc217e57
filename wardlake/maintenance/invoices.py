"""Apply payments, corrections and deletions to invoices.

All requests for an invoice are reduced to one *patch*: each column's value from the highest request
id, plus a flag for whether any request deletes the invoice. Combining patches is order-independent and
idempotent, so the feed needs no sort and hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import flag_matches, lookup
from wardlake.schema import TABLES
from wardlake.sources import (
    Source,
    Store,
    TableFiles,
    materialize,
    open_tables,
    publish_changes,
)
from wardlake.sources.change_feed import (
    is_valid_request,
    sets_column,
    parse_requests,
    with_typed_values,
)

INVOICE = TABLES["invoice"]
UPDATABLE_COLUMNS = tuple(field.name for field in INVOICE.value_fields)
AMOUNT_COLUMNS = ("total_amount", "paid_amount")


def parse_invoice_requests(feed: DataFrame, *, once: bool = True) -> DataFrame:
    """Parse the feed's invoice updates and deletes into typed values and ``faults``. Deletes need no payload."""
    requests = with_typed_values(
        parse_requests(feed, ["UPDATE", "DELETE"], ["invoice"], once=once), INVOICE
    )
    return requests.withColumn(
        "faults",
        F.when(F.col("change_type") == "UPDATE", F.col("faults")).otherwise(F.array()),
    )


def build_patches(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one patch of ``columns`` per valid request."""
    set_exprs = [
        F.when(
            sets_column(column), F.struct("request_id", F.col(column).alias("value"))
        ).alias(f"set_{column}")
        for column in columns
    ]
    is_delete = F.col("change_type") == "DELETE"
    return requests.filter(is_valid_request()).select(
        "invoice_id", is_delete.alias("deleted"), *set_exprs
    )


def combine_patches(patches: DataFrame, *extra: Column) -> DataFrame:
    """Reduce ``patches`` to one per invoice, adding any ``extra`` aggregates."""
    agg_exprs = [
        F.max(name).alias(name) for name in patches.columns if name != "invoice_id"
    ]
    return patches.groupBy("invoice_id").agg(*agg_exprs, *extra)


def patched_values(columns: Sequence[str]) -> dict[str, Column]:
    """Return an expression for each column's updated value, for invoices joined to their patch."""
    return {
        column: F.nvl2(f"set_{column}", f"set_{column}.value", column)
        for column in columns
    }


def is_retained() -> Column:
    """Return a predicate that excludes deleted invoices after a left join to their patch."""
    return ~F.col("deleted").eqNullSafe(True)


def invoice_change_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the feed's updates and deletes into the invoices, and return the remaining invoices.

    An update sets only the columns in its payload, and a delete is final. ``updates_applied`` counts an
    invoice's updates. Requests that are invalid or match no existing invoice go to ``quarantine``.
    Deletes cascade to invoice lines in the same snapshot.
    """
    db = open_tables(spark, source)

    def build_snapshot(store: Store) -> dict[str, TableFiles]:
        requests = flag_matches(
            parse_invoice_requests(db["change_request"]), db.ids("invoice"), "matched"
        )
        errors = F.when(F.col("matched"), F.col("faults")).otherwise(
            F.array_append("faults", "unknown invoice")
        )
        requests = materialize(requests.withColumn("faults", errors))
        patches = combine_patches(
            build_patches(requests, UPDATABLE_COLUMNS), F.count("*").alias("updates")
        )
        merged = (
            db["invoice"]
            .join(patches, "invoice_id", "left")
            .filter(is_retained())
            .withColumns(patched_values(UPDATABLE_COLUMNS))
            .select(*INVOICE.columns, F.zeroifnull("updates").alias("updates_applied"))
        )
        quarantined = requests.filter(~is_valid_request()).select(
            "request_id", "change_type", "invoice_id", "payload", "faults"
        )
        tables = {"merged": merged, "quarantine": quarantined}
        deleted_ids = requests.filter("matched AND change_type = 'DELETE'").select(
            "invoice_id"
        )
        if not deleted_ids.isEmpty():
            lines = db["invoice_line"]
            tables["invoice_line"] = lookup(
                lines, deleted_ids.distinct(), "invoice_id", "left_anti"
            ).select(lines.columns)
        written = store.write_all(tables)
        return {**written, "invoice": written["merged"].select(INVOICE.columns)}

    fingerprint = db.fingerprint(["invoice", "invoice_line", "change_request"], "merge")
    return publish_changes(db, output, fingerprint, build_snapshot)["merged"]
