"""Scheduling reports: double bookings, department occupancy and appointment adherence."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import (
    has_code,
    is_completed,
    lacks_code,
    month_label,
    month_start,
    seconds_between,
)
from wardlake.operators import exact_quantiles
from wardlake.operators.intervals import find_overlaps
from wardlake.sources import Source, open_tables

SECONDS_PER_DAY = 86_400


def provider_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's overlapping appointments, with the overlap count and lowest overlapping visit id.

    Cancelled appointments are excluded, and back-to-back slots do not count as overlapping.
    """
    appointments = open_tables(spark, source)["clinical_visit"].filter(
        F.isnotnull("provider_id")
        & (F.col("scheduled_start") < F.col("scheduled_end"))
        & lacks_code("visit_status", "CANCELLED")
    )
    overlaps = find_overlaps(
        appointments, "provider_id", "visit_id", "scheduled_start", "scheduled_end"
    )
    return overlaps.withColumnsRenamed(
        {"n_overlaps": "n_clashes", "lowest_overlap": "first_clash_id"}
    )


def department_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent visits, the earliest peak time and total visit time per department and day.

    Visits are split at midnight, and arrivals and departures are pre-aggregated per second before the running
    sum. This bounds each window partition to one row per second of the day, regardless of visit volume.
    """
    visits = open_tables(spark, source)["clinical_visit"].filter(
        "department_id IS NOT NULL AND visit_start < visit_end"
    )
    last_day = F.to_date(F.col("visit_end") - F.expr("INTERVAL 1 MICROSECOND"))
    midnight = F.col("calendar_day").cast("timestamp_ntz")
    start_second = F.greatest(seconds_between(midnight, "visit_start"), F.lit(0))
    end_second = F.least(seconds_between(midnight, "visit_end"), F.lit(SECONDS_PER_DAY))
    keys = ["department_id", "calendar_day"]
    return (
        visits.withColumn(
            "calendar_day", F.explode(F.sequence(F.to_date("visit_start"), last_day))
        )
        .select(
            *keys,
            F.stack(F.lit(2), start_second, F.lit(1), end_second, F.lit(-1)).alias(
                "second", "change"
            ),
        )
        .groupBy(*keys, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(keys).orderBy("second")),
        )
        .groupBy(keys)
        .agg(
            F.max("under_way").alias("peak_visits"),
            F.max_by("second", F.struct("under_way", -F.col("second"))).alias(
                "peak_at"
            ),
            F.sum(-F.col("change") * F.col("second")).alias("visit_seconds"),
        )
        .withColumn("peak_at", midnight + F.make_dt_interval(secs=F.col("peak_at")))
    )


def appointment_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed, no-show and cancelled counts and exact wait time quantiles per department and month.

    Wait time runs from the scheduled to the actual start of a completed visit, and is negative for early starts.
    """
    db = open_tables(spark, source)
    keys = ["department_id", "scheduled_month"]
    visits = db["clinical_visit"].dropna(subset=["department_id", "scheduled_start"])
    appointments = visits.withColumn("scheduled_month", month_start("scheduled_start"))
    waits = appointments.filter(is_completed()).withColumn(
        "wait", seconds_between("scheduled_start", "visit_start")
    )
    quantiles = {
        "median_wait_seconds": Fraction(1, 2),
        "p90_wait_seconds": Fraction(9, 10),
    }
    return (
        appointments.groupBy(keys)
        .agg(
            F.count("*").alias("n_appointments"),
            F.count_if(is_completed()).alias("n_completed"),
            F.count_if(has_code("visit_status", "NO_SHOW")).alias("n_no_show"),
            F.count_if(has_code("visit_status", "CANCELLED")).alias("n_cancelled"),
        )
        .join(db.ids("department"), "department_id", "left_semi")
        .withColumn(
            "no_show_rate",
            F.try_divide("n_no_show", F.col("n_no_show") + F.col("n_completed")),
        )
        .join(
            exact_quantiles(waits, keys, "wait", quantiles).drop("n_values"),
            keys,
            "left",
        )
        .withColumn("scheduled_month", month_label("scheduled_month"))
    )
