"""Spark SQL views and functions, and the reports that query them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import age_in_years, money_sum, month_start
from wardlake.operators import lookup
from wardlake.reports.billing import patient_labels
from wardlake.reports.monthly import (
    format_billing_report,
    enrich_invoices,
    summarize_invoices,
)
from wardlake.reports.patients import PERIOD_END, PERIOD_START
from wardlake.sources import Source, Tables, open_tables

BILLING_VIEW = "vw_department_monthly_billing"
BLOOD_PRESSURE_VIEW = "vw_patient_bp_trend"
REVENUE_FUNCTION = "sp_monthly_department_revenue"
AGE_FUNCTION = "fn_patient_age_years"

# Table name under which a source may provide precomputed ``billing_totals`` instead of the underlying tables.
BILLING_TOTALS = "_billing_totals"

# Compare the bounds directly with visit_start so that the filter is pushed down to the Parquet scan of the visits.
_CREATE_REVENUE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {REVENUE_FUNCTION}(first_day DATE, last_day DATE)
RETURNS TABLE
RETURN
  SELECT department_name, left(string(date(visit_start)), 7) AS billing_month, sum(invoices) AS total_invoices,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_billed_amount,
         CAST(sum(paid_amount) AS DECIMAL(20,2)) AS total_paid_amount
  FROM vw_department_invoices
  WHERE visit_start >= CAST(first_day AS TIMESTAMP_NTZ) AND visit_start < CAST(last_day + 1 AS TIMESTAMP_NTZ)
  GROUP BY ALL
  ORDER BY billing_month, department_name
"""

_CREATE_AGE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {AGE_FUNCTION}(wanted_id BIGINT)
RETURNS INT
RETURN SELECT max(age_years) FROM vw_patient_age WHERE patient_id = wanted_id
"""


def _get_department_invoice_amounts(db: Tables) -> DataFrame:
    """Return amounts by ``department_name`` and ``visit_start``, with each row's invoice count in ``invoices``."""
    if BILLING_TOTALS in db:
        return db[BILLING_TOTALS]
    return enrich_invoices(db, db["invoice"]).withColumn("invoices", F.lit(1))


def billing_totals(db: Tables, start: date, end: date) -> DataFrame:
    """Pre-aggregate invoices for both the billing view and the revenue report from ``start`` through ``end``.

    Invoices are grouped by department, month and whether the visit falls in the period. The earliest
    ``visit_start`` of a group therefore has the same month and period membership as all of its rows.
    """
    in_period = F.to_date("visit_start").between(start, end)
    grouped = _get_department_invoice_amounts(db).groupBy(
        "department_name", month_start("visit_start"), in_period
    )
    agg_exprs = {
        "visit_start": F.min("visit_start"),
        "invoices": F.sum("invoices"),
        "total_amount": money_sum("total_amount"),
        "paid_amount": money_sum("paid_amount"),
    }
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()]).select(
        "department_name", *agg_exprs
    )


def create_billing_view(db: Tables) -> None:
    """Create or replace ``vw_department_monthly_billing``."""
    format_billing_report(
        summarize_invoices(_get_department_invoice_amounts(db), F.col("invoices"))
    ).createOrReplaceTempView(BILLING_VIEW)


def create_blood_pressure_view(db: Tables) -> None:
    """Create or replace ``vw_patient_bp_trend``."""
    patient_visits = lookup(
        db["clinical_visit"],
        patient_labels(db).drop("mrn"),
        "patient_id",
        spread_by="visit_id",
    )
    (
        lookup(db["visit_vitals"], patient_visits, "visit_id")
        .withColumnRenamed("visit_start", "visit_date")
        .select(
            "patient_id",
            "patient_name",
            "visit_id",
            "visit_date",
            "systolic_bp",
            "diastolic_bp",
        )
        .orderBy("patient_id", "visit_date", "visit_id", "systolic_bp", "diastolic_bp")
        .createOrReplaceTempView(BLOOD_PRESSURE_VIEW)
    )


def create_revenue_function(db: Tables) -> None:
    """Create or replace the table function ``sp_monthly_department_revenue(first_day, last_day)``."""
    _get_department_invoice_amounts(db).createOrReplaceTempView(
        "vw_department_invoices"
    )
    db.spark.sql(_CREATE_REVENUE_FUNCTION)


def create_age_function(db: Tables, as_of: date | None = None) -> None:
    """Create or replace ``fn_patient_age_years(patient_id)``. ``as_of`` defaults to the date at query time."""
    age = age_in_years("date_of_birth", as_of or F.current_date())
    db["patient"].select("patient_id", age.alias("age_years")).createOrReplaceTempView(
        "vw_patient_age"
    )
    db.spark.sql(_CREATE_AGE_FUNCTION)


def register_catalog(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> None:
    """Register all tables of ``source``, both views and both functions in the session catalog."""
    db = open_tables(spark, source)
    for spec in db.specs():
        db[spec.name].createOrReplaceTempView(spec.name)
    create_billing_view(db)
    create_blood_pressure_view(db)
    create_revenue_function(db)
    create_age_function(db, as_of)


def department_monthly_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice count and the billed and paid amounts per department and visit month."""
    create_billing_view(open_tables(spark, source))
    return spark.table(BILLING_VIEW)


def patient_bp_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return every blood pressure reading as recorded, ordered by patient and visit time."""
    create_blood_pressure_view(open_tables(spark, source))
    return spark.table(BLOOD_PRESSURE_VIEW)


def monthly_department_revenue(
    spark: SparkSession,
    source: Source,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return monthly billing per department for visits from ``start`` through ``end``, both dates inclusive."""
    create_revenue_function(open_tables(spark, source))
    query = f"SELECT * FROM {REVENUE_FUNCTION}(DATE '{start.isoformat()}', DATE '{end.isoformat()}')"
    return spark.sql(query)


def patient_age(
    spark: SparkSession,
    source: Source,
    *,
    patient_id: int = 1,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Return a single row with the patient's age, which is null if the id or the birth date is unknown."""
    create_age_function(open_tables(spark, source), as_of)
    patient = spark.table("vw_patient_age").filter(F.col("patient_id") == patient_id)
    return patient.selectExpr(f"{AGE_FUNCTION}(patient_id) AS age").select(
        F.max("age").alias("patient_age")
    )


def yearly_collection_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ratio of paid to billed amounts per department and year, queried from the billing view."""
    create_billing_view(open_tables(spark, source))
    return spark.sql(f"""
        SELECT department_name, int(left(billing_month, 4)) AS billing_year,
               CAST(sum(total_billed_amount) AS DECIMAL(20,2)) AS billed,
               CAST(sum(total_paid_amount) AS DECIMAL(20,2)) AS paid,
               try_divide(double(paid), double(billed)) AS collection_rate
        FROM {BILLING_VIEW}
        GROUP BY department_name, billing_year
    """)
