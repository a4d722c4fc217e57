"""Approximate aggregations using fixed-size sketches that are built per task and are cheap to merge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import month_label, month_start
from wardlake.operators import lookup, union_all
from wardlake.sources import Source, Store, TableFiles, open_tables

# Foreign keys most likely to be skewed by a shared placeholder record.
SKETCH_COLUMNS = (
    ("clinical_visit", "patient_id"),
    ("clinical_visit", "provider_id"),
    ("visit_diagnosis", "diagnosis_id"),
    ("visit_procedure", "procedure_id"),
)


def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    precision: int = 14
) -> DataFrame:
    """Count visits and estimate distinct patients per department and month, with null grouping keys for totals.

    One HyperLogLog sketch of 2^``precision`` registers is stored per department and month, and every
    total is a union of stored sketches. The standard error is under 1% at the default precision.
    """
    db = open_tables(spark, source)
    store = Store(spark, output)

    def write_sketches() -> dict[str, TableFiles]:
        visits_df = db["clinical_visit"].dropna(subset=["visit_start", "patient_id"])
        sketches_df = (
            lookup(visits_df, db.ids("department"), "department_id", "left_semi")
            .groupBy("department_id", month_start("visit_start").alias("visit_month"))
            .agg(
                F.count("*").alias("visits"),
                F.hll_sketch_agg("patient_id", precision).alias("patients"),
            )
            .withColumn("visit_month", month_label("visit_month"))
        )
        return {"patient_sketches": store.write("patient_sketches", sketches_df)}

    store.run_step(
        "sketch",
        db.fingerprint(["clinical_visit", "department"], precision),
        write_sketches,
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    sketch_cube = store["patient_sketches"].cube("department_id", "visit_month")
    return sketch_cube.agg(
        F.sum("visits").alias("n_visits"), estimate.alias("approx_patients")
    )


def approx_invoice_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice amounts per department and visit year.

    Each estimate is an actual amount from its group, with a relative rank error of up to about 1/``accuracy``.
    """
    db = open_tables(spark, source)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    visits_df = (
        db["clinical_visit"]
        .filter(F.isnotnull("visit_start"))
        .withColumn("visit_year", F.year("visit_start"))
    )
    estimates = F.percentile_approx("total_amount", list(quantiles.values()), accuracy)
    return (
        lookup(db["invoice"].filter(F.isnotnull("total_amount")), visits_df, "visit_id")
        .groupBy("department_id", "visit_year")
        .agg(
            F.count("*").alias("n_invoices"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
        )
        .join(db.ids("department"), "department_id", "left_semi")
    )


def approx_frequent_keys(
    spark: SparkSession, source: Source, *, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters among the patient, provider, diagnosis and procedure foreign keys.

    A heavy hitter accounts for at least 1/``one_in`` of a column's non-null values. A Misra-Gries pass
    yields at most 2 * ``one_in`` candidates per column, with no false negatives. A second pass counts
    only those candidates, so the shuffle stays small and the counts are exact.
    """
    db = open_tables(spark, source)

    def match_candidate_keys(table: str, column: str) -> DataFrame:
        values_df = db[table].select(F.col(column).alias("value")).dropna()
        candidates_df = values_df.freqItems(["value"], 0.5 / one_in).select(
            F.explode("value_freqItems").alias("key_value")
        )
        joined_df = values_df.join(
            F.broadcast(candidates_df), F.col("value") == F.col("key_value"), "left"
        )
        return joined_df.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "key_value",
        )

    return (
        union_all(
            match_candidate_keys(table, column) for table, column in SKETCH_COLUMNS
        )
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn(
            "n_values",
            F.sum("approx_count").over(Window.partitionBy("table_name", "column_name")),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_count") * one_in >= F.col("n_values"))
        )
        .select("table_name", "column_name", "key_value", "n_values", "approx_count")
    )
