"""Test that IdMapping applies arbitrary mappings and compacts IDs without shuffling the tables."""

import re

import pytest

from tests.support import assert_same_rows, get_query_plan, settings
from tests.test_id_sets import BOUNDARY_IDS, ids
from wardlake.operators import IdMapping


@pytest.mark.parametrize(
    "new_ids", [range(7, 7 + len(BOUNDARY_IDS)), BOUNDARY_IDS, BOUNDARY_IDS[::-1]]
)
def test_translates_known_ids_and_returns_null_for_unknown_ids(spark, new_ids):
    old_to_new = dict(zip(BOUNDARY_IDS, new_ids))
    input_ids = [*BOUNDARY_IDS, 2, 9999, None]
    mapping = IdMapping(
        spark.createDataFrame(old_to_new.items(), "id long, new_id long"), "id"
    )
    translated_df = mapping.translate(
        ids(spark, input_ids).selectExpr("id", "id AS old")
    )
    assert_same_rows(
        translated_df,
        [{"id": old_to_new.get(old_id), "old": old_id} for old_id in input_ids],
    )


def test_id_compaction_avoids_shuffle_when_mapping_exceeds_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        mapping_df = spark.range(0, 300_000, 3).selectExpr("id", "id div 3 AS new_id")
        translated_df = IdMapping(mapping_df, "id").translate(
            mapping_df.toDF("id", "wanted")
        )
        assert "hashpartitioning" not in get_query_plan(translated_df)
        assert translated_df.filter("id = wanted").count() == 100_000


def test_translating_two_columns_stays_within_jit_method_size_limit(spark):
    df = ids(spark, [1, 700, None]).selectExpr("id AS first", "id AS second")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for column in df.columns:
            mapping_df = spark.range(1000).selectExpr(
                f"id AS {column}", "id + 5 AS new_id"
            )
            df = IdMapping(mapping_df, column).translate(df)
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    assert_same_rows(
        df, [{"first": new_id, "second": new_id} for new_id in (6, 705, None)]
    )
