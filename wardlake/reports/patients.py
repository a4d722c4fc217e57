"""Patient-level reports on utilization, diagnoses and age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import age_in_years, number_or_label
from wardlake.operators import lookup
from wardlake.reports.billing import patient_labels
from wardlake.sources import Source, open_tables

# Default reporting period.
PERIOD_START = date(2025, 6, 1)
PERIOD_END = date(2026, 2, 28)


def patient_utilization(
    spark: SparkSession,
    source: Source,
    *,
    high_visits: int = 3,
    high_procedures: int = 3,
    medium_visits: int = 2
) -> DataFrame:
    """Return visit and procedure counts, mean systolic pressure and utilization segment per patient, most visits first.

    The mean weights each reading by its visit's procedure count, with a minimum weight of 1. Procedures
    and readings are aggregated per visit and then per patient, which avoids join fan-out and lets skewed
    patient keys be partially aggregated before the shuffle.
    """
    db = open_tables(spark, source)
    procedures = (
        db["visit_procedure"]
        .groupBy("visit_id")
        .agg(F.count("procedure_id").alias("events"))
    )
    readings = (
        db["visit_vitals"]
        .groupBy("visit_id")
        .agg(
            F.sum("systolic_bp").alias("pressure"),
            F.count("systolic_bp").alias("readings"),
        )
    )
    weight = F.greatest("events", F.lit(1))
    utilization = (
        db["clinical_visit"]
        .join(procedures, "visit_id", "left")
        .join(readings, "visit_id", "left")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum("events").alias("all_events"),
            F.try_divide(
                F.sum(weight * F.col("pressure")), F.sum(weight * F.col("readings"))
            ).alias("mean_pressure"),
        )
    )
    visit_count = F.zeroifnull("visits")
    procedure_count = F.zeroifnull("all_events")
    segment = (
        F.when(
            (visit_count >= high_visits) | (procedure_count >= high_procedures),
            "HIGH_UTILIZATION",
        )
        .when(visit_count >= medium_visits, "MEDIUM_UTILIZATION")
        .otherwise("LOW_UTILIZATION")
    )
    return (
        patient_labels(db)
        .join(utilization, "patient_id", "left")
        .select(
            "patient_id",
            "mrn",
            "patient_name",
            visit_count.alias("visit_count"),
            procedure_count.alias("procedure_events"),
            number_or_label(F.col("mean_pressure"), "Not recorded").alias("avg_sys_bp"),
            segment.alias("utilization_segment"),
        )
        .orderBy(F.desc("visit_count"), F.desc("procedure_events"), "patient_id")
    )


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return each patient's latest visit by start time, including ties.

    Uses an aggregate instead of a window so that a skewed patient key does not send all its visits to one task.
    """
    latest_starts = visits.groupBy("patient_id").agg(
        F.max("visit_start").alias("visit_start")
    )
    return lookup(visits, latest_starts, ["patient_id", "visit_start"], "left_semi")


def latest_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the diagnoses from each patient's most recent visit.

    Patients whose most recent visit has no diagnosis are excluded; there is no fallback to an earlier visit.
    """
    db = open_tables(spark, source)
    visits = get_latest_visits(db["clinical_visit"]).select(
        "patient_id", "visit_start", "visit_id"
    )
    visit_diagnoses = lookup(
        db["visit_diagnosis"], visits.join(patient_labels(db), "patient_id"), "visit_id"
    )
    return (
        lookup(
            visit_diagnoses,
            db["diagnosis"],
            "diagnosis_id",
            keys_like=db["visit_diagnosis"],
        )
        .withColumnsRenamed({"name": "diagnosis_name", "visit_start": "diagnosis_date"})
        .orderBy("patient_id", "visit_id", "diagnosis_id")
        .select(
            "patient_id",
            "mrn",
            "patient_name",
            "icd10_code",
            "diagnosis_name",
            "diagnosis_date",
        )
    )


def patient_ages(
    spark: SparkSession, source: Source, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each patient's age in completed years, oldest first. Age is null for a missing or future birth date."""
    return (
        open_tables(spark, source)["patient"]
        .select(
            "patient_id", "mrn", age_in_years("date_of_birth", as_of).alias("age_years")
        )
        .orderBy(F.desc("age_years"), "patient_id")
    )
