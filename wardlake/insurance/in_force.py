"""Point-in-time lookup of the insurance plan active on a visit date.

Each visit is joined to an array of its patient's coverages, and one is selected with array functions.
Overlapping coverages therefore cause no join fan-out, and no shuffle is needed to deduplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import has_code, holds_on, money_sum
from wardlake.loading.normal_form import normal_form
from wardlake.operators import lookup
from wardlake.reports.billing import visits_with_billing
from wardlake.sources import Source, Tables, materialize, open_tables


def with_active_coverage(
    db: Tables, visits: DataFrame, as_of: Column, *extra_fields: str
) -> DataFrame:
    """Add ``in_force``, the patient's coverages active on ``as_of``, and ``coverage``, the one responsible for payment.

    Primary coverage takes priority, with ties broken by latest start date and then lowest plan ID.
    Each coverage struct contains the plan ID, dates, primary flag and any ``extra_fields``.
    """

    def build_sort_key(coverage: Column) -> Column:
        is_secondary = ~coverage["is_primary"].eqNullSafe(True)
        return F.struct(
            is_secondary,
            -F.unix_date(coverage["start_date"]),
            coverage["plan_id"],
            coverage.alias("item"),
        )

    patient_coverages = db.periods_by_owner(
        "insurance_coverage", "plan_id", "is_primary", *extra_fields
    )
    return (
        lookup(
            visits,
            patient_coverages,
            "patient_id",
            "left",
            keys_like=db["clinical_visit"],
        )
        .withColumn(
            "in_force",
            F.filter(
                "items",
                lambda item: item["plan_id"].isNotNull() & holds_on(item, as_of),
            ),
        )
        .withColumn(
            "coverage", F.array_min(F.transform("in_force", build_sort_key))["item"]
        )
        .drop("items")
    )


def visit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's responsible plan, active plan count and a flag for conflicting primary plans."""
    db = open_tables(spark, source)

    def count_distinct_plans(coverages: Column) -> Column:
        return F.zeroifnull(F.array_size(F.array_distinct(coverages["plan_id"])))

    return with_active_coverage(
        db, db["clinical_visit"], F.to_date("visit_start")
    ).select(
        "visit_id",
        "coverage.plan_id",
        F.col("coverage.start_date").alias("coverage_start"),
        count_distinct_plans(F.col("in_force")).cast("bigint").alias("plans_in_force"),
        (
            count_distinct_plans(F.filter("in_force", lambda item: item["is_primary"]))
            > 1
        ).alias("primary_conflict"),
    )


def payer_revenue_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Sum billed and paid amounts by visit year and plan, splitting payments by payer type. Uninsured visits have a null plan."""
    db = open_tables(spark, source)
    dated_visits = db["clinical_visit"].filter(F.isnotnull("visit_start"))
    visit_plans = with_active_coverage(
        db, dated_visits, F.to_date("visit_start")
    ).select("visit_id", F.year("visit_start").alias("visit_year"), "coverage.plan_id")
    payer = F.when(has_code("payer_type", "INSURER"), "insurer").when(
        has_code("payer_type", "PATIENT"), "patient"
    )
    paid_totals = [
        money_sum(
            F.when(F.col("payer") == name, F.col("paid_amount")), or_zero=True
        ).alias(f"paid_by_{name}")
        for name in ("insurer", "patient", "other")
    ]
    year_total = F.sum("billed").over(Window.partitionBy("visit_year"))
    return (
        lookup(
            db["invoice"].withColumn("payer", payer.otherwise("other")),
            visit_plans,
            "visit_id",
        )
        .groupBy("visit_year", "plan_id")
        .agg(
            F.count("*").alias("n_invoices"),
            money_sum("total_amount", or_zero=True).alias("billed"),
            *paid_totals,
        )
        .withColumn(
            "billed_share", F.try_divide(F.col("billed").cast("double"), year_total)
        )
    )


def payer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize plans, patients, visits and billing by payer and plan type. Each visit counts once, under its responsible plan."""
    db = normal_form(open_tables(spark, source))
    visits = with_active_coverage(db, visits_with_billing(db), F.to_date("visit_start"))
    totals = [F.sum(column).alias(column) for column in ("invoices", "billed", "paid")]
    member_totals = visits.groupBy("coverage.plan_id", "patient_id").agg(
        F.count("*").alias("visits"), *totals
    )
    return (
        lookup(materialize(member_totals), db["insurance_plan"], "plan_id", "left")
        .groupBy("payer_name", "plan_type")
        .agg(
            F.count_distinct("plan_id").alias("n_plans"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.sum("visits").alias("n_visits"),
            F.zeroifnull(F.sum("invoices")).alias("n_invoices"),
            money_sum("billed", or_zero=True).alias("billed"),
            money_sum("paid", or_zero=True).alias("paid"),
        )
    )
