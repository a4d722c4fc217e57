"""Normalize the plan attributes that are repeated on every coverage row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.loading.normal_form import derive_plans
from wardlake.schema import PLAN_TEXTS
from wardlake.sources import Source, Store, TableFiles, open_tables, publish_changes


def normalize_insurance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split coverages into a plan table and a coverage table that references it, and return per-plan statistics.

    Writes ``insurance_plan``, ``insurance_coverage`` without the plan attributes, and ``quarantine`` for
    coverages with a null plan id. ``variant_rows`` counts coverages whose plan attributes differ from the
    canonical values. The output is a snapshot of the whole database, so any report can run against it.
    """
    db = open_tables(spark, source)

    def write_tables(store: Store) -> dict[str, TableFiles]:
        coverages = db["insurance_coverage"].filter(F.isnotnull("plan_id"))
        member_counts = coverages.groupBy("plan_id").agg(
            F.count_distinct("patient_id").alias("members")
        )
        plan_usage = derive_plans(coverages).join(member_counts, "plan_id")
        table_files = store.write_all(
            {
                "plan_usage": plan_usage.select(
                    "plan_id", *PLAN_TEXTS, "coverage_rows", "members", "variant_rows"
                ),
                "insurance_coverage": coverages.drop(*PLAN_TEXTS),
                "quarantine": db["insurance_coverage"].filter(F.isnull("plan_id")),
            }
        )
        return {
            **table_files,
            "insurance_plan": table_files["plan_usage"].select(
                ["plan_id", *PLAN_TEXTS]
            ),
        }

    return publish_changes(
        db, output, db.fingerprint(["insurance_coverage"], "normalize"), write_tables
    )["plan_usage"]
