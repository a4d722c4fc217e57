"""Reports on billed, paid and outstanding amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import (
    balance,
    money_sum,
    month_label,
    month_start,
    patient_name,
)
from wardlake.operators import lookup, top_within
from wardlake.sources import Source, Tables, materialize, open_tables


def visits_with_billing(db: Tables) -> DataFrame:
    """Return one row per visit with ``invoices``, ``billed``, ``paid`` and ``owed``, all null if it has no invoice.

    Pre-aggregating invoices by visit avoids join fan-out, so downstream steps can count rows
    instead of distinct ids. The aggregation and the join share one shuffle.
    """
    visit_totals = (
        db["invoice"]
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("invoices"),
            money_sum("total_amount").alias("billed"),
            money_sum("paid_amount").alias("paid"),
            money_sum(balance()).alias("owed"),
        )
    )
    return db["clinical_visit"].join(visit_totals, "visit_id", "left")


def department_names(db: Tables) -> DataFrame:
    """Return ``department_id`` and ``department_name``. Grouping by name merges departments with the same name."""
    return db["department"].select(
        "department_id", F.col("name").alias("department_name")
    )


def patient_labels(db: Tables) -> DataFrame:
    """Return the columns that identify a patient in reports: ``patient_id``, ``mrn`` and ``patient_name``."""
    return db["patient"].select("patient_id", "mrn", patient_name())


def department_revenue_risk(
    spark: SparkSession,
    source: Source,
    *,
    min_visits: int = 2,
    medium_from: int = 1,
    high_above: int = 200
) -> DataFrame:
    """Return revenue, outstanding balance and risk band per department, largest balance first.

    Departments with fewer than ``min_visits`` visits are excluded. Departments without invoices have
    null amounts and are classified as low risk.
    """
    db = open_tables(spark, source)
    outstanding = F.col("total_outstanding")
    risk = F.when(outstanding > high_above, "HIGH_OUTSTANDING").when(
        outstanding >= medium_from, "MEDIUM_OUTSTANDING"
    )
    return (
        lookup(
            visits_with_billing(db),
            department_names(db),
            "department_id",
            keys_like=db["clinical_visit"],
        )
        .groupBy("department_name")
        .agg(
            F.count("*").alias("total_visits"),
            F.zeroifnull(F.sum("invoices")).alias("total_invoices"),
            money_sum("billed").alias("total_billed"),
            money_sum("paid").alias("total_paid"),
            money_sum("owed").alias("total_outstanding"),
        )
        .filter(F.col("total_visits") >= min_visits)
        .withColumn("outstanding_risk", risk.otherwise("LOW_OR_NONE"))
        .orderBy(outstanding.desc(), F.desc("total_billed"), "department_name")
    )


def procedure_pricing(spark: SparkSession, source: Source) -> DataFrame:
    """Return procedures whose mean charged price exceeds the overall mean, compared with their base price.

    Means are per row, not weighted by quantity, and are compared at six decimal places. The overall mean
    is derived from the per-procedure totals, so the large table is aggregated only once.
    """
    db = open_tables(spark, source)
    procedure_totals = (
        db["visit_procedure"]
        .groupBy(F.col("procedure_id").alias("charged_id"))
        .agg(F.sum("unit_price").alias("charged"), F.count("unit_price").alias("times"))
    )
    mean_expr = F.round(F.try_divide(money_sum("charged"), F.sum("times")), 6)
    price = F.col("mean_price")
    base_price = F.col("base_price")
    position = (
        F.when(price > base_price, "ABOVE_BASE")
        .when(price < base_price, "BELOW_BASE")
        .otherwise("AT_BASE")
    )
    # Use a null-safe join: plain equality would push a not-null filter into only one of the two uses of
    # procedure_totals, preventing Spark from reusing the aggregation.
    return (
        procedure_totals.join(
            db["procedure_master"],
            F.col("charged_id").eqNullSafe(F.col("procedure_id")),
        )
        .groupBy("proc_code", F.col("name").alias("procedure_name"), "base_price")
        .agg(mean_expr.alias("mean_price"))
        .filter(price > procedure_totals.agg(mean_expr).scalar())
        .select(
            "proc_code",
            "procedure_name",
            price.cast("decimal(10,2)").alias("avg_charged_price"),
            "base_price",
            position.alias("pricing_position"),
        )
        .orderBy(F.desc("avg_charged_price"), "proc_code")
    )


def top_billed_visits(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return the largest invoices per visit month. Ties share a rank, so a month can have more than ``top`` rows."""
    db = open_tables(spark, source)
    visits = db["clinical_visit"].withColumn("month", month_start("visit_start"))
    valid_df = lookup(
        visits,
        db.ids("patient"),
        "patient_id",
        "left_semi",
        keys_like=db["clinical_visit"],
    )
    valid_df = lookup(
        valid_df,
        db.ids("department"),
        "department_id",
        "left_semi",
        keys_like=db["clinical_visit"],
    )
    invoices = lookup(db["invoice"], valid_df, "visit_id")
    invoices = invoices.select(
        "month", "visit_id", "patient_id", "department_id", "total_amount"
    )
    # Rank first so that names are joined only to the few top rows.
    top_invoices = materialize(
        top_within(invoices, ["month"], "total_amount", top, "bill_rank_in_month")
    )
    enriched_invoices = lookup(top_invoices, department_names(db), "department_id")
    return (
        lookup(
            enriched_invoices, patient_labels(db), "patient_id", keys_like=top_invoices
        )
        .withColumn("visit_month", month_label("month"))
        .select(
            "visit_month",
            "visit_id",
            "patient_name",
            "department_name",
            "total_amount",
            "bill_rank_in_month",
        )
        .orderBy("visit_month", "bill_rank_in_month", "visit_id")
    )


def _get_patients_with_balance_above(
    db: Tables, accounts: DataFrame, above: int
) -> DataFrame:
    return (
        accounts.filter(F.col("total_outstanding") > above)
        .join(patient_labels(db), "patient_id")
        .select("patient_id", "mrn", "patient_name", "total_outstanding", "visit_count")
        .orderBy(F.desc("total_outstanding"), "patient_id")
    )


def patient_outstanding(
    spark: SparkSession, source: Source, *, above: int = 100
) -> DataFrame:
    """Return patients whose outstanding balance exceeds ``above``, with visit counts, largest balance first."""
    db = open_tables(spark, source)
    accounts = (
        visits_with_billing(db)
        .groupBy("patient_id")
        .agg(
            money_sum("owed").alias("total_outstanding"),
            F.count("*").alias("visit_count"),
        )
    )
    return _get_patients_with_balance_above(db, accounts, above)


def patient_outstanding_correlated(
    spark: SparkSession, source: Source, *, above: int = 100
) -> DataFrame:
    """Return the same rows as ``patient_outstanding``, computing the balance with a correlated subquery.

    Catalyst decorrelates the subquery into an aggregate and a join, but scans the visits twice. Compare
    the two query plans to see what the explicit aggregation saves.
    """
    db = open_tables(spark, source)
    # The outer key needs an alias that is absent from the subquery's tables, or it would resolve to their column.
    patient_visits = visits_with_billing(db).filter(
        F.col("patient_id") == F.col("debtor_id").outer()
    )
    accounts = (
        db["clinical_visit"]
        .groupBy(F.col("patient_id").alias("debtor_id"))
        .agg(F.count("*").alias("visit_count"))
        .withColumn(
            "total_outstanding", patient_visits.select(money_sum("owed")).scalar()
        )
        .withColumnRenamed("debtor_id", "patient_id")
    )
    return _get_patients_with_balance_above(db, accounts, above)
