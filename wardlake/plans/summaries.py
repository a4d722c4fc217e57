"""Derived tables partitioned by month, so that each month can be read or overwritten independently."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import any_of, charge, has_code, month_label
from wardlake.maintenance.invoices import (
    AMOUNT_COLUMNS,
    build_patches,
    combine_patches,
    parse_invoice_requests,
    patched_values,
    is_retained,
)
from wardlake.operators import lookup
from wardlake.reports.billing import visits_with_billing
from wardlake.reports.monthly import (
    SUMMARY_KEY,
    add_summaries,
    format_billing_report,
    enrich_invoices,
    reported_totals,
    summarize_invoices,
)
from wardlake.sources import Source, Store, TableFiles, Tables, materialize, open_tables


def visit_facts(db: Tables) -> DataFrame:
    """Build one denormalized row per visit. Child tables are pre-aggregated by visit to avoid join fan-out."""
    vitals = (
        db["visit_vitals"]
        .groupBy("visit_id")
        .agg(F.max("systolic_bp").alias("max_systolic_bp"))
    )
    diagnoses = (
        db["visit_diagnosis"]
        .groupBy("visit_id")
        .agg(
            F.min(
                F.when(has_code("diagnosis_role", "PRIMARY"), F.col("diagnosis_id"))
            ).alias("primary_diagnosis_id"),
            F.count_distinct("diagnosis_id").alias("diagnosis_count"),
        )
    )
    procedures = (
        db["visit_procedure"]
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("procedure_rows"),
            F.sum(charge()).alias("procedure_charges"),
        )
    )
    facts = visits_with_billing(db)
    for child_df in (vitals, diagnoses, procedures):
        facts = facts.join(child_df, "visit_id", "left")
    return facts.select(
        "visit_id",
        month_label("visit_start").alias("visit_month"),
        "patient_id",
        "department_id",
        "max_systolic_bp",
        "primary_diagnosis_id",
        F.zeroifnull("diagnosis_count").alias("diagnosis_count"),
        F.zeroifnull("procedure_rows").alias("procedure_rows"),
        "procedure_charges",
        F.zeroifnull("invoices").alias("invoice_count"),
        "billed",
        "paid",
    )


def _filter_by_months(db: Tables, months: Collection[str]) -> Tables:
    """Filter visits and their child tables to ``months``, using timestamp ranges to allow predicate pushdown."""
    visit_start = F.col("visit_start")
    month_starts = [F.lit(date.fromisoformat(f"{month}-01")) for month in months]
    ranges = [
        (start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz"))
        for start in month_starts
    ]
    visits = db["clinical_visit"].filter(
        any_of((visit_start >= start) & (visit_start < end) for start, end in ranges)
    )
    visit_ids = materialize(visits.select("visit_id"))
    child_tables = ("visit_vitals", "visit_diagnosis", "visit_procedure", "invoice")
    filtered_tables = {
        name: lookup(db[name], visit_ids, "visit_id", "left_semi")
        for name in child_tables
    }
    return open_tables(db.spark, {"clinical_visit": visits, **filtered_tables})


def visit_fact_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months: Collection[str] = (),
) -> DataFrame:
    """Publish per-visit clinical and billing totals, partitioned by month, and return the stored table.

    Each run overwrites all months, or only ``months`` (yyyy-MM) if any are given.
    """
    db = open_tables(spark, source)
    store = Store(spark, output)
    facts = visit_facts(_filter_by_months(db, months) if months else db)
    files = store.write_clustered("visit_facts", facts, "visit_month")
    if months and "visit_facts" in store:
        files += store.files["visit_facts"].without(months)
    store.publish({"visit_facts": files})
    return store["visit_facts"]


def _compute_billing_deltas(db: Tables) -> DataFrame:
    """Return a delta summary that subtracts each changed invoice's old values and adds its new ones."""
    patches = combine_patches(
        build_patches(
            parse_invoice_requests(db["change_request"], once=False), AMOUNT_COLUMNS
        )
    )
    before = F.struct(F.lit(-1).alias("sign"), *AMOUNT_COLUMNS)
    after = F.struct(
        F.lit(1).alias("sign"),
        *[value.alias(name) for name, value in patched_values(AMOUNT_COLUMNS).items()],
    )
    row_images = F.when(is_retained(), F.array(before, after)).otherwise(
        F.array(before)
    )
    change_rows = (
        db["invoice"]
        .join(patches, "invoice_id")
        .select("invoice_id", "visit_id", F.inline(row_images))
    )
    return summarize_invoices(
        enrich_invoices(db, materialize(change_rows)), F.col("sign")
    )


def monthly_billing_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly billing summary from the change feed, and return it.

    A baseline snapshot is built once from all invoices. A refresh applies the deltas of the changed
    invoices and rewrites only the affected months. It always starts from the baseline, so reruns never
    double-count a change, even after the feed has grown. ``changed`` flags rows that differ from the baseline.
    """
    db = open_tables(spark, source)
    store = Store(spark, output)

    def write_baseline() -> dict[str, TableFiles]:
        summary = summarize_invoices(enrich_invoices(db, db["invoice"])).withColumn(
            "changed", F.lit(False)
        )
        files = store.write_clustered("monthly_billing", summary, "billing_month")
        return {"first_copy": files, "monthly_billing": files}

    def apply_deltas() -> dict[str, TableFiles]:
        deltas = materialize(_compute_billing_deltas(db))
        months = [
            row.billing_month
            for row in deltas.select("billing_month").distinct().collect()
        ]
        baseline = store.read(store.files["first_copy"].only(months))
        totals = F.struct(*reported_totals())
        baseline_totals = baseline.select(
            F.struct(*SUMMARY_KEY).alias("key"), totals.alias("earlier")
        )
        updated_summary = (
            add_summaries(baseline, deltas)
            .join(baseline_totals, F.struct(*SUMMARY_KEY) == F.col("key"), "left")
            .withColumn("changed", ~totals.eqNullSafe(F.col("earlier")))
            .select(baseline.columns)
        )
        rewritten_files = store.write_clustered(
            "monthly_billing", updated_summary, "billing_month"
        )
        return {
            "monthly_billing": store.files["first_copy"].without(months)
            + rewritten_files
        }

    source_tables = ["department", "clinical_visit", "invoice"]
    store.run_step("first copy", db.fingerprint(source_tables), write_baseline)
    store.run_step(
        "refresh",
        db.fingerprint(["change_request"], store.files["first_copy"].folders),
        apply_deltas,
    )
    return format_billing_report(store["monthly_billing"], "changed")
