"""Blood pressure trends and control rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import (
    day_number,
    has_code,
    is_high_pressure,
    is_plausible_pressure,
)
from wardlake.operators import lookup, running
from wardlake.schema.clinic import SEXES
from wardlake.sources import Source, Tables, open_tables

DAYS_PER_YEAR = 365.25
MIN_SLOPE = 1e-6
OLDEST_AGE_BAND = 90


def get_visit_readings(db: Tables) -> DataFrame:
    """Join visits that have a start time to their latest plausible ``reading``, breaking ties by highest pressure."""
    readings_df = (
        db["visit_vitals"]
        .filter(is_plausible_pressure())
        .groupBy("visit_id")
        .agg(
            F.max(F.struct("recorded_at", "systolic_bp", "diastolic_bp")).alias(
                "reading"
            )
        )
    )
    visits_df = (
        db["clinical_visit"]
        .select("visit_id", "patient_id", "visit_start")
        .filter(F.isnotnull("visit_start"))
    )
    return visits_df.join(readings_df, "visit_id")


def bp_rolling_change(
    spark: SparkSession, source: Source, *, window_days: int = 180
) -> DataFrame:
    """Return each visit's systolic pressure, its change since the previous visit and its rolling mean.

    The window includes the entire day of the visit. Each reading is added to a running count and sum at
    the start of its day and subtracted ``window_days`` later, so the cost does not depend on the number
    of readings per window.
    """
    db = open_tables(spark, source)
    readings_df = lookup(
        get_visit_readings(db),
        db.ids("patient"),
        "patient_id",
        "left_semi",
        keys_like=db["clinical_visit"],
    )
    readings_df = readings_df.withColumns(
        {"read_on": day_number("visit_start"), "systolic": F.col("reading.systolic_bp")}
    )
    window_events_expr = f"""
        stack(3,
              read_on, NULL, NULL, NULL, 1, systolic,
              read_on, visit_start, read_on, systolic, 0, 0S,
              read_on + {window_days:d}, NULL, NULL, NULL, -1, -systolic)
        AS (day, visit_start, visit_day, systolic_bp, count_change, sum_change)
    """
    events_df = running(
        readings_df.selectExpr("patient_id", "visit_id", window_events_expr),
        ["patient_id"],
        ["day", F.asc_nulls_first("visit_start"), "visit_id"],
        sums={"in_window": "count_change", "window_sum": "sum_change"},
        previous={"previous_bp": "systolic_bp", "previous_day": "visit_day"},
    )
    return events_df.filter(F.isnotnull("visit_start")).select(
        "visit_id",
        "patient_id",
        "visit_start",
        "systolic_bp",
        (F.col("systolic_bp") - F.col("previous_bp"))
        .cast("int")
        .alias("systolic_change"),
        (F.col("visit_day") - F.col("previous_day")).alias("days_since_previous"),
        F.col("in_window").alias(f"readings_{window_days}d"),
        (F.col("window_sum") / F.col("in_window")).alias(
            f"mean_systolic_{window_days}d"
        ),
    )


def patient_bp_slope(
    spark: SparkSession, source: Source, *, min_readings: int = 3, min_days: int = 30
) -> DataFrame:
    """Compute the least-squares slope of each patient's systolic pressure, in mmHg per year."""
    db = open_tables(spark, source)
    visit_date = F.to_date("visit_start")
    slope = F.col("slope_per_year")
    return (
        get_visit_readings(db)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.min(visit_date).alias("first_day"),
            F.max(visit_date).alias("last_day"),
            F.avg("reading.systolic_bp").alias("mean_systolic"),
            (
                F.regr_slope("reading.systolic_bp", day_number(visit_date))
                * DAYS_PER_YEAR
            ).alias("slope_per_year"),
        )
        .filter(
            (F.col("n_readings") >= min_readings)
            & (F.datediff("last_day", "first_day") >= min_days)
        )
        .join(db.ids("patient"), "patient_id")
        .withColumn(
            "slope_per_year", F.when(F.abs(slope) < MIN_SLOPE, 0.0).otherwise(slope)
        )
    )


def bp_control_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of patients whose last reading of each year is below 140/90, by 10-year age band and sex."""
    db = open_tables(spark, source)
    age = F.col("visit_year") - F.year("date_of_birth")
    age_band = F.when(age >= 0, F.least(age - age % 10, F.lit(OLDEST_AGE_BAND)))
    sex = F.coalesce(
        *[F.when(has_code("sex", code), code) for code in SEXES], F.lit("UNKNOWN")
    )
    return (
        get_visit_readings(db)
        .groupBy("patient_id", F.year("visit_start").alias("visit_year"))
        .agg(
            F.max_by(
                ~is_high_pressure(F.col("reading")), F.struct("visit_start", "visit_id")
            ).alias("controlled")
        )
        .join(db["patient"], "patient_id")
        .groupBy("visit_year", age_band.alias("age_band"), sex.alias("sex"))
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if("controlled").alias("n_controlled"),
        )
        .withColumn("control_rate", F.col("n_controlled") / F.col("n_patients"))
    )
