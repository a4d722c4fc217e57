"""Billing summary per department and month, shared by a view, a SQL function, a stored table and a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import money_sum, month_label, month_start
from wardlake.operators import lookup, union_all
from wardlake.reports.billing import department_names
from wardlake.sources import Tables

SUMMARY_KEY = ["department_name", "billing_month"]
_COUNT_COLUMNS = ("invoices", "billed_values", "paid_values")
_AMOUNT_COLUMNS = ("billed", "paid")


def enrich_invoices(db: Tables, invoices: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``visit_start`` and ``department_name`` of each invoice's visit, using an inner or a left join."""
    visits = db["clinical_visit"]
    visit_attributes = visits.select("visit_id", "visit_start", "department_id")
    visit_invoices = lookup(
        invoices, visit_attributes, "visit_id", how, spread_by="invoice_id"
    )
    return lookup(
        visit_invoices,
        department_names(db),
        "department_id",
        how,
        keys_like=visits,
        spread_by="invoice_id",
    )


def summarize_invoices(
    enriched_invoices: DataFrame, sign: Column | int = 1
) -> DataFrame:
    """Aggregate invoices into additive totals per department and month. Rows with a ``sign`` of -1 are subtracted.

    Each amount has a count of non-null values, which distinguishes an empty sum (null) from a sum of zero.
    """
    sign = F.lit(sign)
    return (
        enriched_invoices.groupBy(
            "department_name", month_start("visit_start").alias("billing_month")
        )
        .agg(
            F.sum(sign).alias("invoices"),
            F.sum(F.nvl2("total_amount", sign, F.lit(0))).alias("billed_values"),
            F.sum(F.nvl2("paid_amount", sign, F.lit(0))).alias("paid_values"),
            money_sum(
                F.when(sign > 0, F.col("total_amount")).otherwise(
                    -F.col("total_amount")
                )
            ).alias("billed"),
            money_sum(
                F.when(sign > 0, F.col("paid_amount")).otherwise(-F.col("paid_amount"))
            ).alias("paid"),
        )
        .withColumn("billing_month", month_label("billing_month"))
    )


def add_summaries(*summaries: DataFrame) -> DataFrame:
    """Sum the summaries by key, dropping rows with no remaining invoices."""
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS] + [
        money_sum(name).alias(name) for name in _AMOUNT_COLUMNS
    ]
    return union_all(summaries).groupBy(SUMMARY_KEY).agg(*totals).filter("invoices > 0")


def reported_totals() -> list[Column]:
    """Return the report columns for a summary's invoice count and billed and paid totals."""
    return [
        F.col("invoices").alias("total_invoices"),
        F.when(F.col("billed_values") > 0, F.col("billed")).alias(
            "total_billed_amount"
        ),
        F.when(F.col("paid_values") > 0, F.col("paid")).alias("total_paid_amount"),
    ]


def format_billing_report(summary: DataFrame, *extra_columns: str) -> DataFrame:
    """Project a summary to the report schema, sorted by month and then by department."""
    return summary.select(*SUMMARY_KEY, *reported_totals(), *extra_columns).orderBy(
        "billing_month", "department_name"
    )
