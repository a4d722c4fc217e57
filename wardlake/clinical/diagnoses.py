"""Diagnosis prevalence and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.pathways import filter_completed_visits
from wardlake.functions import lacks_code
from wardlake.operators import lookup
from wardlake.sources import Source, Tables, materialize, open_tables


def _join_diagnoses(db: Tables, visits_df: DataFrame) -> DataFrame:
    """Join visits to their diagnoses, excluding rule-out diagnoses and those missing from the catalogue."""
    diagnoses_df = db["visit_diagnosis"].filter(
        lacks_code("diagnosis_role", "RULE_OUT")
    )
    valid_diagnoses_df = lookup(
        diagnoses_df, db.ids("diagnosis"), "diagnosis_id", "left_semi"
    )
    return lookup(
        valid_diagnoses_df, visits_df, "visit_id", keys_like=db["visit_diagnosis"]
    )


def diagnosis_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the patient count, new cases and prevalence among patients seen, per year and diagnosis."""
    db = open_tables(spark, source)
    visits_df = lookup(
        filter_completed_visits(db["clinical_visit"]),
        db.ids("patient"),
        "patient_id",
        "left_semi",
    )
    visits_df = visits_df.select(
        "visit_id", "patient_id", F.year("visit_start").alias("visit_year")
    )
    patients_per_year_df = visits_df.groupBy("visit_year").agg(
        F.count_distinct("patient_id").alias("seen")
    )
    return (
        _join_diagnoses(db, visits_df)
        .groupBy("patient_id", "diagnosis_id")
        .agg(
            F.collect_set("visit_year").alias("years"),
            F.min("visit_year").alias("first_year"),
        )
        .withColumn("visit_year", F.explode("years"))
        .groupBy("visit_year", "diagnosis_id")
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if(F.col("visit_year") == F.col("first_year")).alias("n_new"),
        )
        .join(patients_per_year_df, "visit_year")
        .join(db["diagnosis"], "diagnosis_id")
        .withColumn("prevalence", F.col("n_patients") / F.col("seen"))
        .select(
            "visit_year",
            "diagnosis_id",
            "icd10_code",
            "n_patients",
            "n_new",
            "prevalence",
        )
    )


def diagnosis_pairs(
    spark: SparkSession, source: Source, *, min_patients: int = 5
) -> DataFrame:
    """Find diagnosis pairs that co-occur in at least ``min_patients`` patients and compute their lift.

    Each patient's diagnoses are collected into a set bounded by the catalogue size, regardless of visit
    count, and identical sets are grouped into one weighted row. Pair counts are aggregated map-side,
    so the shuffle size depends on the catalogue size rather than the number of patients.
    """
    db = open_tables(spark, source)
    diagnosis_sets_df = materialize(
        _join_diagnoses(db, db["clinical_visit"])
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("diagnosis_id")).alias("ids"))
        .join(db.ids("patient"), "patient_id")
        .groupBy("ids")
        .agg(F.count("*").alias("patients"))
    )
    exploded_df = diagnosis_sets_df.select(
        "*", F.posexplode("ids").alias("index", "diagnosis_a")
    )
    diagnosis_counts_df = exploded_df.groupBy("diagnosis_a").agg(F.sum("patients"))
    expected_count = (
        F.col("patients_a").cast("double")
        * F.col("patients_b")
        / diagnosis_sets_df.select(F.sum("patients")).scalar()
    )
    return (
        exploded_df.withColumn(
            "diagnosis_b", F.explode(F.slice("ids", F.col("index") + 2, F.size("ids")))
        )
        .groupBy("diagnosis_a", "diagnosis_b")
        .agg(F.sum("patients").alias("patients_both"))
        .filter(F.col("patients_both") >= min_patients)
        .join(diagnosis_counts_df.toDF("diagnosis_a", "patients_a"), "diagnosis_a")
        .join(diagnosis_counts_df.toDF("diagnosis_b", "patients_b"), "diagnosis_b")
        .withColumn("lift", F.col("patients_both") / expected_count)
        .select(
            "diagnosis_a",
            "diagnosis_b",
            "patients_a",
            "patients_b",
            "patients_both",
            "lift",
        )
    )
