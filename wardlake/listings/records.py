"""Listings from a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import (
    balance,
    has_code,
    has_prefix,
    is_high_pressure,
    month_label,
    patient_name,
    seconds_between,
)
from wardlake.schema import TABLES
from wardlake.sources import Source, open_tables
from wardlake.sources.change_feed import (
    is_valid_request,
    parse_requests,
    with_typed_values,
)


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "clinical_visit"
) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return open_tables(spark, source)[table]


def visit_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's date, reason and duration in minutes."""
    return open_tables(spark, source)["clinical_visit"].select(
        "visit_id",
        "patient_id",
        F.col("visit_start").alias("visit_date"),
        F.col("chief_complaint").alias("reason"),
        (seconds_between("visit_start", "visit_end") / 60).alias("minutes"),
    )


def patient_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's display name, or null if any part of the name is null."""
    return open_tables(spark, source)["patient"].select("patient_id", patient_name())


def visit_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting month for each visit."""
    visits = open_tables(spark, source)["clinical_visit"]
    return visits.select("visit_id", month_label("visit_start").alias("visit_month"))


def invoice_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's outstanding balance to the cent. Overpaid invoices have a negative balance."""
    return open_tables(spark, source)["invoice"].select(
        "invoice_id", balance().alias("balance")
    )


def invoice_payment_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's stored status and the payment state derived from its amounts."""
    payment_state = (
        F.when(balance() < 0, "OVERPAID")
        .when(balance() == 0, "PAID")
        .when((balance() > 0) & (F.col("paid_amount") > 0), "PARTIALLY_PAID")
        .when(balance() > 0, "OPEN")
        .otherwise("UNKNOWN")
    )
    return open_tables(spark, source)["invoice"].select(
        "invoice_id", "invoice_status", payment_state.alias("payment_state")
    )


def large_open_invoices(
    spark: SparkSession, source: Source, *, at_least: int = 500
) -> DataFrame:
    """Return invoices that total ``at_least`` or more and are not paid in full."""
    invoices = open_tables(spark, source)["invoice"].select(
        "invoice_id", "total_amount", "paid_amount"
    )
    return invoices.filter(F.col("total_amount") >= at_least).filter(
        F.col("paid_amount") < F.col("total_amount")
    )


def moderate_balances(
    spark: SparkSession, source: Source, *, low: int = 1, high: int = 200
) -> DataFrame:
    """Return invoices with a balance between ``low`` and ``high``, inclusive."""
    return invoice_balances(spark, source).filter(F.col("balance").between(low, high))


def alarming_vitals(
    spark: SparkSession, source: Source, *, fast_pulse: int = 90
) -> DataFrame:
    """Return readings with high blood pressure and a heart rate of at least ``fast_pulse``.

    A high systolic or diastolic value qualifies even if the other is null.
    """
    has_high_bp = is_high_pressure(F.struct("systolic_bp", "diastolic_bp"))
    return open_tables(spark, source)["visit_vitals"].filter(
        has_high_bp & (F.col("heart_rate_bpm") >= fast_pulse)
    )


def unattended_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancelled and no-show visits."""
    visits = open_tables(spark, source)["clinical_visit"].filter(
        has_code("visit_status", "CANCELLED", "NO_SHOW")
    )
    return visits.select("visit_id", "patient_id", "scheduled_start", "visit_status")


def unfinished_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return visits that have a start time but no end time."""
    visits = open_tables(spark, source)["clinical_visit"].filter(
        F.isnotnull("visit_start") & F.isnull("visit_end")
    )
    return visits.select("visit_id", "visit_start", "visit_status")


def patients_in_series(
    spark: SparkSession, source: Source, *, series: str = "RE-"
) -> DataFrame:
    """Return patients whose MRN starts with the ``series`` prefix, ignoring case and accents."""
    return (
        open_tables(spark, source)["patient"]
        .filter(has_prefix("mrn", series))
        .select("patient_id", "mrn")
    )


def requested_procedures(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid procedure inserts from the change feed, with time, quantity and amount literals cast to their types."""
    requests = parse_requests(
        open_tables(spark, source)["change_request"], ["INSERT"], ["visit_procedure"]
    )
    valid_requests = with_typed_values(
        requests, TABLES["visit_procedure"], fill_defaults=True
    ).filter(is_valid_request())
    return valid_requests.select("request_id", *TABLES["visit_procedure"].columns)
