"""Provider assignment and productivity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import (
    fold,
    holds_on,
    is_completed,
    money_sum,
    month_label,
    month_start,
    seconds_between,
)
from wardlake.operators import lookup, rank_within
from wardlake.reports.billing import visits_with_billing
from wardlake.sources import Source, open_tables


def visits_outside_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Return visits whose provider was unassigned, or assigned only to other departments, on the visit date."""
    db = open_tables(spark, source)
    dated_visits = db["clinical_visit"].withColumn(
        "visit_day", F.to_date("visit_start")
    )
    visits = dated_visits.select(
        "visit_id", "provider_id", "department_id", "visit_day"
    ).dropna()
    assignments = db.periods_by_owner("staff_assignment", "department_id")
    active = F.filter(
        "items",
        lambda item: item["department_id"].isNotNull()
        & holds_on(item, F.col("visit_day")),
    )
    reason = F.when(F.size("posted_to") > 0, "OTHER_DEPARTMENT").otherwise("NO_POSTING")
    return (
        lookup(visits, assignments, "provider_id")
        .withColumn("posted_to", F.coalesce(active["department_id"], F.array()))
        .filter(~F.array_contains("posted_to", F.col("department_id")))
        .select(*visits.columns, reason.alias("reason"))
    )


def provider_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completed visits, patients, visit time, procedures and billing per provider and month.

    ``rank_in_role`` ranks monthly billing among providers with the same role; null roles are ranked as one group.
    """
    db = open_tables(spark, source)
    procedure_counts = (
        db["visit_procedure"].groupBy("visit_id").agg(F.count("*").alias("procedures"))
    )
    metrics = {
        "n_visits": F.count("*"),
        "n_patients": F.count_distinct("patient_id"),
        "visit_seconds": F.sum(
            F.greatest(seconds_between("visit_start", "visit_end"), F.lit(0))
        ),
        "procedure_rows": F.zeroifnull(F.sum("procedures")),
        "billed": money_sum("billed", or_zero=True),
    }
    roles = db["provider"].select("provider_id", fold("role").alias("role"))
    monthly_metrics = (
        visits_with_billing(db)
        .filter(F.isnotnull("visit_start") & is_completed())
        .join(procedure_counts, "visit_id", "left")
        .groupBy("provider_id", month_start("visit_start").alias("month"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(roles, "provider_id")
    )
    return rank_within(
        monthly_metrics, ["month", "role"], "billed", "rank_in_role"
    ).select(
        "provider_id",
        month_label("month").alias("visit_month"),
        *metrics,
        F.col("rank_in_role").cast("int")
    )
