"""Streaming jobs that maintain billing tables from incoming invoices and invoice changes."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import balance, is_completed, money_sum, seconds_between
from wardlake.maintenance.invoices import (
    AMOUNT_COLUMNS,
    build_patches,
    combine_patches,
    parse_invoice_requests,
    patched_values,
    is_retained,
)
from wardlake.operators import union_all
from wardlake.reports.monthly import (
    add_summaries,
    format_billing_report,
    enrich_invoices,
    summarize_invoices,
)
from wardlake.sources import Source, TableFiles, open_tables
from wardlake.streaming.runner import (
    append,
    cached,
    id_bucket,
    merge_partitions,
    key_range_filter,
    run_stream,
    get_table_files,
    open_stream_store,
)


def stream_monthly_billing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming invoices into the stored billing totals per department and month, and return the report.

    Each batch rewrites only the month partitions of its visits, regardless of age. Invoices without a
    matching visit and department go to ``quarantine``.
    """
    db = open_tables(spark, source)
    store = open_stream_store(spark, output, "monthly billing")

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        is_matched = F.isnotnull("department_name")
        with cached(enrich_invoices(db, batch, "left")) as enriched, cached(
            summarize_invoices(enriched.filter(is_matched))
        ) as summary:
            return {
                "monthly_billing": merge_partitions(
                    store, "monthly_billing", summary, "billing_month", add_summaries
                ),
                "quarantine": append(
                    store,
                    "quarantine",
                    enriched.filter(~is_matched).select(batch.columns),
                    "invoice_id",
                ),
            }

    run_stream(db.stream("invoice", files_per_batch), store, process_batch, every)
    empty_summary = summarize_invoices(enrich_invoices(db, db["invoice"].limit(0)))
    return format_billing_report(
        store.read(get_table_files(store, "monthly_billing", empty_summary))
    )


def _aggregate_balances_by_visit(invoices: DataFrame, sign: Column) -> DataFrame:
    """Sum the outstanding balance and unpaid invoice count per visit, subtracting rows where ``sign`` is -1."""
    unpaid_count = F.sum(F.when(balance() > 0, sign).otherwise(0))
    return invoices.groupBy("visit_id").agg(
        money_sum(sign * balance()).alias("total_outstanding"),
        unpaid_count.alias("unpaid_invoices"),
    )


def _aggregate_balances_by_patient(balances: DataFrame, version: int) -> DataFrame:
    return balances.groupBy("patient_id").agg(
        money_sum("total_outstanding", or_zero=True).alias("total_outstanding"),
        F.sum("unpaid_invoices").alias("unpaid_invoices"),
        F.lit(version).cast("long").alias("version"),
    )


def _get_latest_accounts(accounts: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(column, "version").alias(column)
        for column in accounts.columns
        if column != "patient_id"
    ]
    return accounts.groupBy("patient_id").agg(*latest_values)


def stream_patient_balances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    above: int = 100,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process invoice updates and deletes, and return the patients whose resulting balance exceeds ``above``.

    ``accounts`` is initialized from the stored invoices, and ``patches`` logs the changes requested for each
    invoice. Each batch subtracts the old balances of the affected invoices and adds their new ones, so a
    patient's other invoices are never re-aggregated. An updated account is appended with a higher
    ``version``, which supersedes its earlier rows. The row is also appended to ``debtors`` if the old or new
    balance exceeds the threshold. If only the old one does, the row acts as a tombstone.
    """
    db = open_tables(spark, source)
    store = open_stream_store(
        spark, output, "patient balances", above, db.fingerprint(["invoice"])
    )
    exceeds_threshold = F.col("total_outstanding") > above

    def initialize_accounts() -> dict[str, TableFiles]:
        balances = _aggregate_balances_by_patient(
            _aggregate_balances_by_visit(db["invoice"], F.lit(1)).join(
                db["clinical_visit"], "visit_id"
            ),
            0,
        )
        account_files = store.write(
            "accounts",
            balances.join(db.ids("patient"), "patient_id").orderBy("patient_id"),
        )
        return {
            "accounts": account_files,
            "debtors": store.write(
                "debtors", store.read(account_files).filter(exceeds_threshold)
            ),
        }

    def compute_visit_deltas(patches: DataFrame) -> DataFrame:
        in_key_range = key_range_filter(patches, "invoice_id")
        prior_patches = (
            store.read(get_table_files(store, "patches", patches))
            .filter(in_key_range)
            .join(patches, "invoice_id", "left_semi")
        )
        before = combine_patches(
            union_all([prior_patches, patches.select("invoice_id")])
        ).withColumn("sign", F.lit(-1))
        after = combine_patches(union_all([prior_patches, patches])).withColumn(
            "sign", F.lit(1)
        )
        invoice_states = (
            db["invoice"]
            .filter(in_key_range)
            .join(before.unionByName(after), "invoice_id")
            .filter(is_retained())
        )
        return _aggregate_balances_by_visit(
            invoice_states.withColumns(patched_values(AMOUNT_COLUMNS)), F.col("sign")
        )

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        with ExitStack() as stack:

            def cache_for_batch(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            patches = cache_for_batch(
                combine_patches(
                    build_patches(
                        parse_invoice_requests(batch, once=False), AMOUNT_COLUMNS
                    )
                )
            )
            visit_deltas = cache_for_batch(compute_visit_deltas(patches))
            visits = db["clinical_visit"].filter(
                key_range_filter(visit_deltas, "visit_id")
            )
            patient_deltas = cache_for_batch(
                _aggregate_balances_by_patient(
                    visit_deltas.join(visits, "visit_id"), store.version
                )
            )
            stored_accounts = (
                store["accounts"]
                .filter(key_range_filter(patient_deltas, "patient_id"))
                .join(patient_deltas, "patient_id", "left_semi")
            )
            before = cache_for_batch(_get_latest_accounts(stored_accounts))
            # Initialization already created an account for every stored patient with an invoice.
            after = cache_for_batch(
                _aggregate_balances_by_patient(
                    before.union(
                        patient_deltas.join(before, "patient_id", "left_semi")
                    ),
                    store.version,
                )
            )
            debtor_updates = after.join(
                before.union(after).filter(exceeds_threshold), "patient_id", "left_semi"
            )
            return {
                "patches": append(
                    store, "patches", patches, "invoice_id", condense=combine_patches
                ),
                "accounts": append(
                    store,
                    "accounts",
                    after,
                    "patient_id",
                    condense=_get_latest_accounts,
                ),
                "debtors": append(
                    store,
                    "debtors",
                    debtor_updates,
                    "patient_id",
                    condense=_get_latest_accounts,
                ),
            }

    if "accounts" not in store:
        store.publish(initialize_accounts())
    run_stream(
        db.stream("change_request", files_per_batch), store, process_batch, every
    )
    return (
        _get_latest_accounts(store["debtors"]).filter(exceeds_threshold).drop("version")
    )


def _build_billing_events(visits: DataFrame, invoices: DataFrame) -> DataFrame:
    """Union visits and invoices into one schema. ``billable`` is true or false for visits and null for invoices."""
    is_billable = F.isnotnull("visit_start") & is_completed().eqNullSafe(True)
    visits = visits.select(
        "visit_id", "department_id", "visit_start", is_billable.alias("billable")
    )
    invoices = invoices.select(
        "visit_id", F.col("issued_at").alias("first_issued_at")
    ).dropna()
    return union_all([visits, invoices]).withColumn("bucket", id_bucket("visit_id"))


def stream_unbilled_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    within_hours: int = 168,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a worklist of completed visits that are UNBILLED or were billed LATE (after ``within_hours``).

    The two streams are unioned and merged by visit into ``open_items``, which holds the worklist and any
    invoices that arrived before their visit. A visit billed on time can never return to the worklist, so
    it is evicted immediately, and the table grows with the open items rather than with all visits.
    """
    db = open_tables(spark, source)
    store = open_stream_store(spark, output, "unbilled visits", within_hours)
    tables = ("clinical_visit", "invoice")

    def merge_open_items(items: DataFrame, events: DataFrame) -> DataFrame:
        key = ["visit_id", "bucket"]
        min_values = [
            F.min(column).alias(column) for column in items.columns if column not in key
        ]
        is_on_time = (
            seconds_between("visit_start", "first_issued_at") <= within_hours * 3600
        )
        is_closed = (is_on_time | ~F.col("billable")).eqNullSafe(True)
        return (
            items.unionByName(events).groupBy(key).agg(*min_values).filter(~is_closed)
        )

    def process_batch(batch: DataFrame) -> dict[str, TableFiles]:
        return {
            "open_items": merge_partitions(
                store, "open_items", batch, "bucket", merge_open_items
            )
        }

    events = _build_billing_events(
        *[db.stream(name, files_per_batch) for name in tables]
    )
    run_stream(events, store, process_batch, every)
    finding = F.nvl2("first_issued_at", F.lit("LATE"), F.lit("UNBILLED"))
    worklist = store.read(get_table_files(store, "open_items", events)).filter(
        "billable"
    )
    return worklist.select(
        "visit_id",
        "department_id",
        "visit_start",
        "first_issued_at",
        finding.alias("finding"),
    )
