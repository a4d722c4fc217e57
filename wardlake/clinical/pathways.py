"""Care pathway analytics: emergency returns, care episodes, diagnostic funnel and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import (
    calendar_months,
    has_code,
    is_completed,
    is_emergency,
    money_sum,
    month_label,
    month_start,
    seconds_between,
)
from wardlake.operators import lookup, running
from wardlake.reports.billing import visits_with_billing
from wardlake.sources import Source, materialize, open_tables

# Diagnostic funnel stages in order, mapping each output timestamp column to its procedure category.
FUNNEL = {
    "consult_at": "CONSULT",
    "ecg_at": "ECG",
    "echo_at": "ECHO",
    "stress_test_at": "STRESS_TEST",
}


def filter_completed_visits(visits_df: DataFrame) -> DataFrame:
    """Return completed visits with a non-null patient ID and start time."""
    return visits_df.filter(
        F.isnotnull("patient_id") & F.isnotnull("visit_start") & is_completed()
    )


def emergency_returns(
    spark: SparkSession, source: Source, *, within_hours: int = 720
) -> DataFrame:
    """Count emergency returns within ``within_hours`` after each completed visit ends, and identify the first.

    A single reverse-chronological sweep of each patient's events avoids a self-join. An emergency is
    added to the running count at its start time and subtracted at ``within_hours`` before that time.
    The most recently processed emergency is the first return.
    """
    visits_df = filter_completed_visits(
        open_tables(spark, source)["clinical_visit"]
    ).withColumn("emergency", is_emergency())
    window_events_expr = f"""
        stack(3,
              greatest(visit_start, visit_end), 0, NULL,
              visit_start, 1, struct(visit_id, visit_start),
              visit_start - INTERVAL {within_hours:d} HOURS, -1, NULL)
        AS (time, change, arrival)
    """
    events_df = visits_df.selectExpr(
        "patient_id", "visit_id", "emergency", window_events_expr
    ).filter("emergency OR change = 0")
    running_counts_df = running(
        events_df.drop("emergency"),
        ["patient_id"],
        [F.desc("time"), F.abs("change"), F.desc("visit_id")],
        sums={"n_returns": "change"},
        previous={"next": "arrival"},
    )
    first_return = F.when(F.col("n_returns") > 0, F.col("next"))
    return running_counts_df.filter("change = 0").select(
        "visit_id",
        "patient_id",
        F.col("time").alias("left_at"),
        "n_returns",
        first_return["visit_id"].alias("return_visit_id"),
        seconds_between("time", first_return["visit_start"]).alias("seconds_to_return"),
    )


def care_episodes(
    spark: SparkSession, source: Source, *, quiet_days: int = 30
) -> DataFrame:
    """Sessionize each patient's completed visits into episodes, splitting on gaps longer than ``quiet_days``.

    Visits are pre-aggregated by patient, day and department, so the size of a patient's window partition
    is bounded by the date range rather than the visit count.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    return (
        filter_completed_visits(visits_with_billing(open_tables(spark, source)))
        .groupBy("patient_id", F.to_date("visit_start").alias("day"), "department_id")
        .agg(
            F.min("visit_start").alias("first_start"),
            F.max("visit_start").alias("last_start"),
            F.count("*").alias("n_visits"),
            money_sum("billed").alias("billed"),
        )
        .withColumn(
            "after_pause",
            F.datediff("day", F.lag("day").over(patient_window)) > quiet_days,
        )
        .withColumn(
            "episode_no",
            (F.count_if("after_pause").over(patient_window) + 1).cast("int"),
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("n_visits").alias("n_visits"),
            F.count_distinct("department_id").alias("n_departments"),
            money_sum("billed", or_zero=True).alias("billed"),
        )
    )


def diagnostic_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each patient first reached each funnel stage in order: consultation, ECG, echo, stress test.

    Each stage takes the minimum procedure timestamp after the previous stage, which avoids a per-patient sort.
    """
    db = open_tables(spark, source)
    stage = F.coalesce(
        *[
            F.when(has_code("category", category), stage_col)
            for stage_col, category in FUNNEL.items()
        ]
    )
    stages_df = (
        db["procedure_master"].select("procedure_id", stage.alias("stage")).dropna()
    )
    procedures_df = lookup(
        db["visit_procedure"].filter(F.isnotnull("performed_at")),
        stages_df,
        "procedure_id",
    )
    procedures_df = lookup(
        procedures_df, db["clinical_visit"], "visit_id", keys_like=db["visit_procedure"]
    )
    events_df = materialize(procedures_df.select("patient_id", "stage", "performed_at"))

    def get_earliest_times(candidates_df: DataFrame, stage_col: str) -> DataFrame:
        return candidates_df.groupBy("patient_id").agg(
            F.min("performed_at").alias(stage_col)
        )

    first_col, *remaining_cols = FUNNEL
    funnel_df = get_earliest_times(
        events_df.filter(F.col("stage") == first_col), first_col
    ).join(db.ids("patient"), "patient_id")
    for prev_col, stage_col in zip(FUNNEL, remaining_cols):
        funnel_df = materialize(funnel_df)
        candidates_df = lookup(
            events_df.filter(F.col("stage") == stage_col),
            funnel_df.select("patient_id", prev_col),
            "patient_id",
        )
        subsequent_df = candidates_df.filter(F.col("performed_at") > F.col(prev_col))
        funnel_df = funnel_df.join(
            get_earliest_times(subsequent_df, stage_col), "patient_id", "left"
        )
    return funnel_df.withColumn(
        "stages_reached",
        sum(F.isnotnull(stage_col).cast("int") for stage_col in FUNNEL),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first completed visit.

    Retention is the share of the cohort with a completed visit in a given month. Each patient's visits
    are collected into a set of active months, whose size is bounded by the date range.
    """
    db = open_tables(spark, source)
    return (
        filter_completed_visits(db["clinical_visit"])
        .groupBy("patient_id")
        .agg(F.collect_set(month_start("visit_start")).alias("months"))
        .join(db.ids("patient"), "patient_id")
        .withColumn("cohort", F.array_min("months"))
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_patients"))
        .withColumn(
            "cohort_size", F.max("active_patients").over(Window.partitionBy("cohort"))
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            calendar_months("cohort", "month").alias("months_since"),
            "active_patients",
            "cohort_size",
            (F.col("active_patients") / F.col("cohort_size")).alias("retention"),
        )
    )
