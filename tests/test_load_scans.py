"""Test that loading builds each parent table's ID set once and avoids rescanning a table for a few duplicate keys."""

from collections import Counter
from unittest import mock

from tests.support import assert_same_rows, get_query_plan, settings
from wardlake import loading
from wardlake.operators import IdSet, sparse_lookup


def test_id_set_is_built_once_per_parent_table(spark, hostile_dir):
    with mock.patch("wardlake.loading.database.IdSet", wraps=IdSet) as id_set_spy:
        loading.database_build(spark, hostile_dir)
    call_counts = Counter(call.args[1] for call in id_set_spy.call_args_list)
    assert call_counts["visit_id"] == 1 and set(call_counts.values()) == {1}


def test_sparse_lookup_does_not_rescan_source_for_matched_rows(spark, tmp_path):
    path = str(tmp_path / "many_rows")
    spark.range(20_000).selectExpr(
        "id", "nullif(id % 15000, 5) AS number"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    lookup_df = spark.range(0, 15_000, 5).selectExpr("id AS number", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        matched_df = sparse_lookup(df, lookup_df, ["number"]).filter(
            "value IS NOT NULL"
        )
        assert "many_rows" not in get_query_plan(matched_df)
        assert_same_rows(matched_df, df.join(lookup_df, "number"))
