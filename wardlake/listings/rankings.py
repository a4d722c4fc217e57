"""Invoice listings ranked by amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import balance, month_label
from wardlake.operators import lookup, rank_within, top_within
from wardlake.sources import Source, open_tables


def monthly_invoice_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank invoices by amount within each issue month. Ties share a rank and leave gaps."""
    invoices = open_tables(spark, source)["invoice"]
    monthly_invoices = invoices.select(
        "invoice_id", month_label("issued_at").alias("issue_month"), "total_amount"
    )
    return rank_within(
        monthly_invoices, ["issue_month"], "total_amount", "rank_in_month"
    )


def top_department_invoices(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return the ``top`` largest invoices for each department, including ties."""
    db = open_tables(spark, source)
    visit_invoices = lookup(db["invoice"], db["clinical_visit"], "visit_id")
    invoices = visit_invoices.select("department_id", "invoice_id", "total_amount")
    return top_within(
        invoices, ["department_id"], "total_amount", top, "rank_in_department"
    )


def collection_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return outstanding invoices, sorted by descending balance and then oldest first."""
    balances = open_tables(spark, source)["invoice"].select(
        "invoice_id", "issued_at", balance().alias("balance")
    )
    return balances.filter("balance > 0").orderBy(
        F.desc("balance"), "issued_at", "invoice_id"
    )
