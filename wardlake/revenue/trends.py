"""Revenue rollup, growth and concentration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import (
    CHARGES,
    TOTAL,
    charge,
    money_sum,
    month_label,
    month_range,
    month_start,
    ratio_rounded_up,
)
from wardlake.operators import lookup, running
from wardlake.sources import Source, materialize, open_tables


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up procedure rows, distinct patients and charges by year, department and category, with all subtotals.

    ``rollup_level`` is the number of rolled-up dimensions, which distinguishes subtotal nulls from nulls in
    the data. Rows are pre-aggregated by patient and dimensions before the rollup expands them.
    """
    db = open_tables(spark, source)
    categories = db["procedure_master"].select(
        "procedure_id", F.upper("category").alias("category")
    )
    dimensions = ["visit_year", "department_id", "category"]
    visits = db["clinical_visit"].withColumn("visit_year", F.year("visit_start"))
    visit_procedures = lookup(db["visit_procedure"], visits, "visit_id")
    return (
        lookup(
            visit_procedures,
            categories,
            "procedure_id",
            keys_like=db["visit_procedure"],
        )
        .groupBy(*dimensions, "patient_id")
        .agg(F.count("*").alias("rows"), F.sum(charge()).alias("charge"))
        .rollup(*[F.col(name) for name in dimensions])
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("rows").alias("procedure_rows"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.sum("charge").cast(CHARGES).alias("charges"),
        )
        .select("rollup_level", *dimensions, "procedure_rows", "n_patients", "charges")
    )


def department_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return zero-filled monthly billing per department, with month-over-month change, growth and year-to-date total.

    The series spans the first to the last month in which any department billed. Growth is year over
    year, and null unless billing in the same month of the prior year was positive.
    """
    db = open_tables(spark, source)
    visits = (
        db["clinical_visit"]
        .filter(F.isnotnull("visit_start"))
        .withColumn("month", month_start("visit_start"))
    )
    monthly_totals = materialize(
        lookup(db["invoice"], visits, "visit_id")
        .groupBy("department_id", "month")
        .agg(money_sum("total_amount").alias("billed"))
        .join(db.ids("department"), "department_id", "left_semi")
    )
    months = monthly_totals.select(month_range(F.min("month"), F.max("month"))).scalar()
    date_spine = (
        db.ids("department")
        .withColumn("months", months)
        .withColumn("month", F.explode("months"))
    )

    billed = F.zeroifnull("billed")
    department_window = Window.partitionBy("department_id").orderBy("month")
    ytd_window = Window.partitionBy("department_id", F.year("month")).orderBy("month")
    prior_year = F.lag(billed, 12).over(department_window)
    return date_spine.join(monthly_totals, ["department_id", "month"], "left").select(
        "department_id",
        month_label("month").alias("billing_month"),
        billed.alias("billed"),
        (billed - F.lag(billed).over(department_window))
        .cast(TOTAL)
        .alias("month_change"),
        F.when(prior_year > 0, (billed - prior_year).cast("double") / prior_year).alias(
            "year_growth"
        ),
        F.sum(billed).over(ytd_window).cast(TOTAL).alias("year_to_date"),
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all billed patients by amount, with their decile and cumulative share of revenue.

    The ranking is global but range-partitioned, so each task sorts only its own range of amounts.
    """
    db = open_tables(spark, source)
    totals = (
        lookup(db["invoice"], db["clinical_visit"], "visit_id")
        .groupBy("patient_id")
        .agg(money_sum("total_amount").alias("billed"))
        .filter("billed > 0")
        .join(db.ids("patient"), "patient_id")
    )
    ranked = running(
        totals,
        [],
        [F.desc("billed"), "patient_id"],
        number="billing_rank",
        sums={"through": "billed"},
    )
    patient_count = ranked.select(F.count("*")).scalar()
    total_revenue = ranked.select(F.sum("billed")).scalar()
    return ranked.select(
        "patient_id",
        "billed",
        "billing_rank",
        ratio_rounded_up(10 * F.col("billing_rank"), patient_count)
        .cast("int")
        .alias("decile"),
        (F.col("through").cast("double") / total_revenue).alias("cumulative_share"),
    )
