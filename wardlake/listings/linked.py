"""Listings that join tables on their foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import money_sum, number_or_label
from wardlake.operators import lookup, with_children
from wardlake.reports.billing import (
    department_names,
    patient_labels,
    visits_with_billing,
)
from wardlake.reports.patients import get_latest_visits
from wardlake.sources import Source, open_tables


def billed_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices that have a matching visit, with the visit's start time."""
    db = open_tables(spark, source)
    visit_invoices = lookup(db["invoice"], db["clinical_visit"], "visit_id")
    return visit_invoices.select(
        "invoice_id", "visit_id", "visit_start", "total_amount"
    )


def invoice_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with patient and department names, dropping any without a matching visit, patient or department."""
    db = open_tables(spark, source)
    visits = db["clinical_visit"]
    register = lookup(
        db["invoice"], lookup(visits, patient_labels(db), "patient_id"), "visit_id"
    )
    register = lookup(register, department_names(db), "department_id", keys_like=visits)
    return register.select(
        "invoice_id", "patient_name", "department_name", "total_amount"
    )


def visits_and_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Left join visits to invoices. A visit with no invoices appears once, with null invoice columns."""
    db = open_tables(spark, source)
    invoices = db["invoice"].select("visit_id", "invoice_id", "total_amount")
    return with_children(db.ids("clinical_visit"), invoices, "visit_id")


def patient_charts(spark: SparkSession, source: Source) -> DataFrame:
    """Left join patients to their visits and each visit's diagnoses, with nulls where there is no match."""
    db = open_tables(spark, source)
    diagnoses = lookup(db["visit_diagnosis"], db["diagnosis"], "diagnosis_id", "left")
    visits = with_children(
        db.ids("patient"),
        db["clinical_visit"].select("patient_id", "visit_id"),
        "patient_id",
    )
    return with_children(visits, diagnoses, "visit_id").select(
        "patient_id", "visit_id", "diagnosis_id", "icd10_code"
    )


def patient_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's outstanding balance, or null if they have no invoices."""
    db = open_tables(spark, source)
    balances = (
        visits_with_billing(db)
        .groupBy("patient_id")
        .agg(money_sum("owed").alias("total_outstanding"))
    )
    return (
        db["patient"].select("patient_id", "mrn").join(balances, "patient_id", "left")
    )


def patient_billed_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's total billed amount, or null if they have no invoices."""
    db = open_tables(spark, source)
    patient_visits = visits_with_billing(db).filter(
        F.col("patient_id") == F.col("own_id").outer()
    )
    total_billed = patient_visits.select(money_sum("billed")).scalar()
    return (
        db.ids("patient")
        .toDF("own_id")
        .select("own_id", total_billed)
        .toDF("patient_id", "billed")
    )


def visit_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's outstanding balance, or 0 if it has no invoices."""
    return visits_with_billing(open_tables(spark, source)).select(
        "visit_id", F.zeroifnull("owed").alias("outstanding")
    )


def most_recent_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's most recent visit, including ties."""
    return get_latest_visits(
        open_tables(spark, source)["clinical_visit"].select(
            "patient_id", "visit_start", "visit_id"
        )
    )


def visit_pressure_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format each visit's mean systolic blood pressure for display, using 'Not recorded' if it is missing."""
    db = open_tables(spark, source)
    systolic_means = (
        db["visit_vitals"].groupBy("visit_id").agg(F.avg("systolic_bp").alias("mean"))
    )
    label = number_or_label(F.col("mean"), "Not recorded")
    return (
        db.ids("clinical_visit")
        .join(systolic_means, "visit_id", "left")
        .select("visit_id", label.alias("systolic_label"))
    )
