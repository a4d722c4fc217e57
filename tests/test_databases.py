"""Tests for named databases and reports over the normalized tables."""

from tests.sequential import normalize_tables
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    read_tables,
    collect_tuples,
)
from wardlake import plans
from wardlake.plans.databases import register_database
from wardlake.sources import Store

VIEWS = ("department_monthly_billing", "patient_bp_trend")


def assert_views(spark, database: str, data_dir: str) -> None:
    for view in VIEWS:
        assert_same_rows(
            spark.newSession().table(f"{database}.vw_{view}"),
            query_expected_rows(data_dir, view),
        )


def test_databases_coexist_and_views_reflect_replaced_tables(
    spark, hostile_dir, data_root, tmp_path
):
    output_dir = str(tmp_path / "the clinic's")
    catalog_df = plans.named_database(
        spark, hostile_dir, output_dir, raw_name="north", clean_name="south"
    )
    row_counts = {
        (label, name): count for label, name, _, count, _ in collect_tuples(catalog_df)
    }
    assert (
        len(row_counts) == 32 and catalog_df.filter("object_kind = 'VIEW'").count() == 4
    )
    clean_store = Store(spark, f"{output_dir}/built")
    for name, rows in normalize_tables(read_tables(hostile_dir)).items():
        assert (row_counts["raw", name], row_counts["clean", name]) == (
            len(rows),
            clean_store[name].count(),
        )
    assert_views(spark, "north", hostile_dir)

    register_database(spark, data_root / "sf0.001", "north")
    assert_views(spark, "north", str(data_root / "sf0.001"))
    assert spark.newSession().sql("SHOW TABLES IN north").count() == 16
    assert (
        spark.newSession().table("south.vw_patient_bp_trend").count()
        == row_counts["clean", "vw_patient_bp_trend"]
    )
