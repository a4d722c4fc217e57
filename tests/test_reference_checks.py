"""Tests that foreign key checks avoid shuffling rows, even when the parent key list is too large to broadcast."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.support import get_query_plan, settings, collect_tuples, written_plans
from wardlake import plans
from wardlake.loading.database import classify_rows
from wardlake.schema import TABLES
from wardlake.sources import open_tables


def test_foreign_key_checks_do_not_shuffle_visits(spark):
    spec = TABLES["clinical_visit"]
    ids = dict.fromkeys(
        [spec.own_id, *(key.column for key in spec.foreign_keys)], F.col("id")
    )
    values = ids | {
        "visit_start": "2025-01-01",
        "visit_type": "OUTPATIENT",
        "visit_status": "BOOKED",
    }
    columns = [
        F.lit(values.get(field.name)).cast(field.dtype).alias(field.name)
        for field in spec.fields
    ]
    parents = open_tables(
        spark,
        {
            key.parent: spark.range(5, 50_000).toDF(key.column)
            for key in spec.foreign_keys
        },
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        classified_df = classify_rows(
            spark.range(50_000).select(columns), spec, parents
        )
        assert "hashpartitioning" not in get_query_plan(classified_df)
        assert dict(collect_tuples(classified_df.groupBy("outcome").count())) == {
            "ORPHANED": 5,
            "LOADED": 49_995,
        }


def test_named_database_joins_on_id_blocks_instead_of_individual_ids(
    spark, hostile_dir
):
    with written_plans() as query_plans:
        objects_df = plans.named_database(
            spark, hostile_dir, raw_name="unchecked", clean_name="checked"
        )
    join_keys = re.findall(r"Right keys \[1\]: \[(\w+)", "".join(query_plans))
    assert "_block_visit_id" in join_keys and "visit_id" not in join_keys
    assert objects_df.count() == 32


def test_unique_key_rows_are_not_shuffled_when_duplicate_keys_exceed_broadcast_threshold(
    spark, tmp_path
):
    spec = TABLES["visit_vitals"]
    path = str(tmp_path / "vitals")
    values = {"visit_id": F.col("id") % 50_000, "recorded_at": "2025-01-01"}
    columns = [
        F.lit(values.get(field.name)).cast(field.dtype).alias(field.name)
        for field in spec.fields
    ]
    spark.range(55_000).select(columns).write.parquet(path)
    parents = open_tables(
        spark, {"clinical_visit": spark.range(50_000).toDF("visit_id")}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        classified_df = classify_rows(spark.read.parquet(path), spec, parents)
        rows = collect_tuples(classified_df.select("outcome", "copies"))
        plan = get_query_plan(classified_df)
    assert Counter(rows) == {("LOADED", 1): 50_000, ("DUPLICATE", 1): 5_000}
    tree, _, details = plan.partition("\n\n")
    scan_ids = re.findall(
        r"(\(\d+\)) Scan parquet.*\n.*\n.*\nLocation: .*/vitals", details
    )
    branches = re.split(r"(?<=Scan parquet) +(\(\d+\))", tree)
    scan_branches = [
        branch
        for branch, scan_id in zip(branches[::2], branches[1::2])
        if scan_id in scan_ids
    ]
    assert any(" Exchange" not in branch for branch in scan_branches)
