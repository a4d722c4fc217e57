"""Counts, sums and means. Each uses map-side partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import month_label
from wardlake.operators import lookup
from wardlake.sources import Source, open_tables


def provider_caseloads(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits by department and provider."""
    visits = open_tables(spark, source)["clinical_visit"]
    return visits.groupBy("department_id", "provider_id").agg(
        F.count("*").alias("n_visits")
    )


def monthly_visit_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits by month."""
    visits = open_tables(spark, source)["clinical_visit"]
    return visits.groupBy(month_label("visit_start").alias("visit_month")).agg(
        F.count("*").alias("n_visits")
    )


def daily_invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact billed and paid totals by invoice issue date."""
    by_day = open_tables(spark, source)["invoice"].groupBy(
        F.to_date("issued_at").alias("issue_day")
    )
    return by_day.agg(
        F.sum("total_amount").alias("billed"), F.sum("paid_amount").alias("paid")
    )


def procedures_per_visit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each visit's procedure rows with a non-null ``procedure_id``, returning 0 if there are none."""
    db = open_tables(spark, source)
    counts = (
        db["visit_procedure"]
        .groupBy("visit_id")
        .agg(F.count("procedure_id").alias("procedure_events"))
    )
    return (
        db.ids("clinical_visit")
        .join(counts, "visit_id", "left")
        .fillna(0, "procedure_events")
    )


def department_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct counts of patients and providers for each department."""
    by_department = open_tables(spark, source)["clinical_visit"].groupBy(
        "department_id"
    )
    return by_department.agg(
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_distinct("provider_id").alias("n_providers"),
    )


def mean_procedure_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean unit price of each procedure, to six decimal places."""
    by_procedure = open_tables(spark, source)["visit_procedure"].groupBy("procedure_id")
    return by_procedure.agg(F.avg("unit_price").alias("mean_price"))


def mean_visit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's mean procedure price, rounded half away from zero to cents and to a whole amount."""
    mean_price = F.avg("unit_price")
    by_visit = open_tables(spark, source)["visit_procedure"].groupBy("visit_id")
    return by_visit.agg(
        F.round(mean_price, 2).alias("mean_price"),
        F.round(mean_price, 0).alias("whole_price"),
    )


def last_visit_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start time of each patient's latest visit."""
    by_patient = open_tables(spark, source)["clinical_visit"].groupBy("patient_id")
    return by_patient.agg(F.max("visit_start").alias("last_visit_start"))


def frequent_visitors(
    spark: SparkSession, source: Source, *, min_visits: int = 3
) -> DataFrame:
    """Return patients with at least ``min_visits`` visits."""
    visits = open_tables(spark, source)["clinical_visit"].filter(
        F.isnotnull("patient_id")
    )
    return (
        visits.groupBy("patient_id")
        .agg(F.count("*").alias("n_visits"))
        .filter(F.col("n_visits") >= min_visits)
    )


def visit_count_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients by their number of visits."""
    return (
        frequent_visitors(spark, source, min_visits=1)
        .groupBy("n_visits")
        .agg(F.count("*").alias("n_patients"))
    )


def costly_departments(spark: SparkSession, source: Source) -> DataFrame:
    """Return departments whose mean invoice amount exceeds the mean across all invoices."""
    db = open_tables(spark, source)
    mean_amount = F.avg("total_amount").alias("mean_invoice")
    department_means = (
        lookup(db["invoice"], db["clinical_visit"], "visit_id")
        .groupBy("department_id")
        .agg(mean_amount)
    )
    return department_means.filter(
        F.col("mean_invoice") > db["invoice"].select(mean_amount).scalar()
    )
