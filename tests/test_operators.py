"""Tests that skew-safe operators match Spark's built-in equivalents and spread hot keys across partitions."""

import random
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings, collect_tuples
from wardlake.operators import (
    exact_quantiles,
    lookup,
    rank_within,
    running,
    top_within,
    with_children,
)
from wardlake.operators.intervals import find_overlaps

NUM_ROWS = 30_000


@pytest.fixture
def skewed(distributed):
    """Return a DataFrame with 40% of rows on one hot key, 30% on a null key, and many tied or null values."""
    return distributed.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 10 < 4 THEN 7 WHEN id % 10 > 6 THEN id % 997 END AS key",
        "CASE WHEN id % 3 > 0 AND id NOT BETWEEN 5000 AND 25000 THEN pmod(hash(id), 50) END AS value",
    )


def get_largest_partition_fraction(df) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(skewed, how):
    lookup_df = skewed.sparkSession.range(900).selectExpr(
        "int(id % 600) AS key", "id AS payload"
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(skewed):
    keys_df = skewed.select("key")
    lookup_df = skewed.sparkSession.range(997).selectExpr("id AS key", "-id AS payload")
    with settings(skewed.sparkSession, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_largest_partition_fraction(keys_df.join(lookup_df, "key", "left"))
            >= 0.4
        )
        assert (
            get_largest_partition_fraction(lookup(keys_df, lookup_df, "key", "left"))
            < 0.15
        )


def test_with_children_matches_left_join(skewed):
    parents_df = skewed.sparkSession.range(5, 1200).selectExpr(
        "nullif(id, 9) AS key", "-id AS payload"
    )
    assert_same_rows(
        with_children(parents_df, skewed, "key"), parents_df.join(skewed, "key", "left")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_matches_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("id")
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = skewed.withColumns(
        {
            "n": F.row_number().over(window),
            "total": F.zeroifnull(F.sum("value").over(window)),
            "before": F.last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.last("value", True).over(
                reverse_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    lag_lead_kwargs = {"previous": {"before": "value"}, "following": {"after": "value"}}
    assert_same_rows(
        running(
            skewed, keys, ["id"], number="n", sums={"total": "value"}, **lag_lead_kwargs
        ),
        expected_df,
    )


def test_rank_within_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert_same_rows(
        rank_within(skewed, ["key"], "value", "rank"), skewed.withColumn("rank", rank)
    )


@pytest.mark.parametrize("top", [1, 3, 100])
def test_top_within_matches_rank_filter(skewed, top):
    ranked_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_same_rows(
        top_within(skewed, ["key"], "value", top, "rank"),
        ranked_df.filter(F.col("rank") <= top),
    )


def test_exact_quantiles(skewed):
    df, groups = skewed.dropna(subset="key"), {}
    for key, value in sorted(collect_tuples(df.dropna(), "key", "value")):
        groups.setdefault(key, []).append(value)
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = [
        (key, len(v), *[v[ceil(q * len(v)) - 1] for q in quantiles.values()])
        for key, v in groups.items()
    ]
    assert (
        sorted(collect_tuples(exact_quantiles(df, ["key"], "value", quantiles)))
        == expected
    )


def test_find_overlaps_handles_duplicate_nested_and_adjacent_intervals(distributed):
    rng = random.Random(4)
    spans = [(500, 510)] * 150 + [(0, 900)]
    spans += [
        (start, start + rng.choice([1, 2, 5, 70]))
        for start in rng.choices(range(1500), k=400)
    ]
    ids = rng.sample(range(10_000), len(spans))
    intervals = [
        (rng.choice([1, 1, 1, 2]), row_id, *span) for row_id, span in zip(ids, spans)
    ]
    expected = []
    for key, row_id, start, end in intervals:
        overlapping_ids = [
            i
            for k, i, s, e in intervals
            if k == key and i != row_id and s < end and start < e
        ]
        if overlapping_ids:
            expected.append(
                (row_id, key, start, end, len(overlapping_ids), min(overlapping_ids))
            )
    df = distributed.createDataFrame(intervals, "k long, i long, s long, e long")
    assert sorted(collect_tuples(find_overlaps(df, "k", "i", "s", "e"))) == sorted(
        expected
    )
