"""Test that ID bitmap lookups match the equivalent joins and avoid broadcasting large key lists."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    query_expected_rows,
    get_query_plan,
    settings,
    collect_tuples,
    written_plans,
)
from wardlake import maintenance
from wardlake.operators import IdSet, sparse_lookup

BOUNDARY_IDS = [
    -(2**63),
    -513,
    -512,
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    511,
    512,
    2**40,
    2**63 - 1,
]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id long")


@pytest.mark.parametrize("session", ["spark", "distributed"])
def test_membership_at_word_and_block_boundaries(request, session):
    spark = request.getfixturevalue(session)
    members = BOUNDARY_IDS[1::2]
    flagged_df = IdSet(ids(spark, [*members, *members, None]), "id").flag(
        ids(spark, [*BOUNDARY_IDS, None] * 3), "found"
    )
    assert_same_rows(
        flagged_df,
        [
            {"id": value, "found": value in members}
            for value in [*BOUNDARY_IDS, None] * 3
        ],
    )


@pytest.mark.parametrize(
    ("values", "is_key"),
    [(BOUNDARY_IDS, True), ([], True), ([1, 1], False), ([1, None], False)],
)
def test_is_key_requires_unique_non_null_ids(spark, values, is_key):
    assert IdSet(ids(spark, values), "id").is_key == is_key


def test_id_set_broadcast_depends_on_in_memory_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        dense_ids, sparse_ids = (
            IdSet(spark.range(0, 50_000 * step, step), "id") for step in (1, 1000)
        )
        assert "BroadcastHashJoin" in get_query_plan(
            dense_ids.flag(spark.range(10), "found")
        )
        assert "SortMergeJoin" in get_query_plan(
            flagged_df := sparse_ids.flag(spark.range(2), "found")
        )
        assert sorted(collect_tuples(flagged_df)) == [(0, True), (1, False)]


def test_retention_purge_does_not_broadcast_id_lists(spark, hostile_dir):
    with written_plans() as write_plans:
        counts_df = maintenance.retention_purge(spark, hostile_dir)
    join_keys = re.findall(
        r"BroadcastHashJoin\n.*\nRight keys(.*)", "".join(write_plans)
    )
    assert join_keys and all("_block_" in key for key in join_keys)
    assert_same_rows(counts_df, query_expected_rows(hostile_dir, "retention_purge"))


@pytest.mark.parametrize("threshold", ["-1", "100", "20k", "10m"])
def test_sparse_lookup_matches_left_join_at_any_bitmap_density(spark, threshold):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 15000, 5) AS number", "string(id % 2) AS text"
    )
    lookup_df = spark.range(0, 15_000, 5).selectExpr(
        "nullif(id, 5) AS number", "'0' AS text", "-id AS value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            sparse_lookup(df, lookup_df, ["number", "text"]),
            df.join(lookup_df, ["number", "text"], "left"),
        )
