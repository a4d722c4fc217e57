"""Accounts receivable reports: aging, patient statements and time to payment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import TOTAL, balance, calendar_days, is_not_void, money_sum
from wardlake.operators import lookup, running
from wardlake.sources import Source, open_tables

# Accounting close date, used as the default ``as_of``.
BOOKS_CLOSE_DATE = date(2026, 3, 31)


def receivables_aging(
    spark: SparkSession, source: Source, *, as_of: date = BOOKS_CLOSE_DATE
) -> DataFrame:
    """Return outstanding balances per department and 30-day aging bucket, with their share of the department total.

    Void invoices and those issued after ``as_of`` are excluded. Invoices with no matching visit are
    grouped under a null department, and those without an issue date under UNDATED.
    """
    db = open_tables(spark, source)
    age_days = calendar_days("issued_at", F.lit(as_of))
    bucket = (
        F.when(age_days <= 30, "DAYS_0_30")
        .when(age_days <= 60, "DAYS_31_60")
        .when(age_days <= 90, "DAYS_61_90")
        .when(age_days > 90, "OVER_90")
        .otherwise("UNDATED")
    )
    department_total = F.sum("outstanding").over(Window.partitionBy("department_id"))
    unpaid_invoices = db["invoice"].filter(
        (balance() > 0) & is_not_void() & (F.zeroifnull(age_days) >= 0)
    )
    return (
        lookup(
            unpaid_invoices,
            db["clinical_visit"].select("visit_id", "department_id"),
            "visit_id",
            "left",
        )
        .groupBy("department_id", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("n_invoices"), money_sum(balance()).alias("outstanding")
        )
        .withColumn(
            "department_share", F.col("outstanding").cast("double") / department_total
        )
    )


def patient_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Build each patient's ledger: a CHARGE per invoice and a PAYMENT for any amount paid, with a running balance.

    Undated payments use the invoice's issue time. Long ledgers are distributed across tasks.
    """
    db = open_tables(spark, source)
    visits = lookup(
        db["clinical_visit"].select("visit_id", "patient_id"),
        db.ids("patient"),
        "patient_id",
        "left_semi",
    )
    invoices = db["invoice"].dropna(subset=["issued_at", "total_amount", "paid_amount"])
    unpivot_expr = """
        stack(2, 'CHARGE', issued_at, total_amount, 'PAYMENT', coalesce(paid_at, issued_at), -paid_amount)
        AS (entry_type, entry_at, amount)
    """
    entries = (
        lookup(invoices, visits, "visit_id")
        .selectExpr("patient_id", "invoice_id", unpivot_expr)
        .filter("entry_type = 'CHARGE' OR amount <> 0")
    )
    sort_keys = ["entry_at", "entry_type", "invoice_id"]
    ledger = running(
        entries,
        ["patient_id"],
        sort_keys,
        number="entry_no",
        sums={"running_balance": "amount"},
    )
    return ledger.select(
        "invoice_id",
        "entry_type",
        "patient_id",
        "entry_no",
        "entry_at",
        "amount",
        F.col("running_balance").cast(TOTAL),
    )


def time_to_payment_curve(
    spark: SparkSession, source: Source, *, as_of: date = BOOKS_CLOSE_DATE
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of invoices still unpaid, by department and days since issue.

    Invoices still open on ``as_of`` are right-censored at that date. Invoices are pre-aggregated by
    duration, so each department's window partition has one row per day regardless of invoice volume.
    """
    db = open_tables(spark, source)
    fully_paid = (balance() <= 0).eqNullSafe(True)
    settled = fully_paid & (F.to_date("paid_at") <= as_of)
    duration = F.greatest(
        calendar_days(
            "issued_at", F.when(settled, F.to_date("paid_at")).otherwise(as_of)
        ),
        F.lit(0),
    )
    invoices = (
        db["invoice"]
        .filter(
            (F.col("total_amount") > 0)
            & (F.to_date("issued_at") <= as_of)
            & is_not_void()
        )
        .filter(~fully_paid | F.isnotnull("paid_at"))
        .select(
            "visit_id", duration.alias("days_since_issue"), settled.alias("settled")
        )
    )
    department_window = Window.partitionBy("department_id")
    survival_factor = 1 - F.col("n_settled") / F.col("n_at_risk")
    return (
        lookup(
            invoices,
            db["clinical_visit"].select("visit_id", "department_id"),
            "visit_id",
            keys_like=db["invoice"],
        )
        .groupBy("department_id", "days_since_issue")
        .agg(F.count("*").alias("ending"), F.count_if("settled").alias("n_settled"))
        .join(db.ids("department"), "department_id", "left_semi")
        .withColumn(
            "n_at_risk",
            F.sum("ending").over(department_window.orderBy(F.desc("days_since_issue"))),
        )
        .filter("n_settled > 0")
        .withColumn(
            "unpaid_share",
            F.product(survival_factor).over(
                department_window.orderBy("days_since_issue")
            ),
        )
        .select(
            "department_id",
            "days_since_issue",
            "n_at_risk",
            "n_settled",
            "unpaid_share",
        )
    )
