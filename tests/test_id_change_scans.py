"""Test that ID remapping scans a table once for all its foreign keys and handles irregular mappings and rows."""

import json
import re
from collections import Counter

import pytest

from tests.support import get_query_plan, collect_tuples, write_tables, written_plans
from wardlake import maintenance
from wardlake.maintenance.by_keys import change_ids


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = [(1, 10, 1), (2, 30, 9), (2, 30, 9), (3, None, None), (4, 20, 9)]
    tables = {
        "procedure_master": [{"procedure_id": 1}],
        "invoice": [{"invoice_id": 10}, {"invoice_id": 20}],
        "invoice_line": [
            dict(zip(["invoice_line_id", "invoice_id", "procedure_id"], line))
            for line in lines
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd_lines"), tables)


def create_id_mapping(spark, pairs):
    return spark.createDataFrame(pairs, "old_id long, new_id long")


def count_table_scans(plan):
    return Counter(re.findall(r"Location: .*/(\w+)(?:\.parquet|/write_id=\w+)\]", plan))


def test_renumbering_scans_each_table_once_per_step_without_shuffling_mappings(
    spark, hostile_dir
):
    with written_plans() as write_plans:
        result_df = maintenance.renumber_ids(spark, hostile_dir)
    (cleared_refs_plan,) = [plan for plan in write_plans if "old_key" in plan]
    assert (
        count_table_scans(cleared_refs_plan)["clinical_visit"]
        == count_table_scans(cleared_refs_plan)["invoice_line"]
        == 1
    )
    assert set(count_table_scans(get_query_plan(result_df)).values()) == {1}
    assert not [
        plan
        for plan in write_plans
        if "hashpartitioning(old_id" in plan or "given#" in plan
    ]


@pytest.mark.parametrize(
    ("pairs", "new_ids"),
    [
        ([(10, 1), (20, 2)], {10: 1, 20: 2}),
        ([(10, 1), (10, 1), (20, 2)], {10: 1, 20: 2}),
        ([(10, 1), (20, 2), (30, 3)], {10: 1, 20: 2}),
        ([(10, 1), (30, 2)], {10: 1, 20: 20}),
        ([(10, 1), (20, 2), (None, None)], {10: 1, 20: 2}),
        ([], {10: 10, 20: 20}),
    ],
)
def test_tolerates_duplicate_unused_and_missing_mappings(spark, folder, pairs, new_ids):
    store = change_ids(spark, folder, {"invoice": create_id_mapping(spark, pairs)})
    assert sorted(collect_tuples(store["id_changes"], "old_id", "new_id")) == list(
        new_ids.items()
    )
    assert Counter(collect_tuples(store["invoice_line"], "invoice_id")) == {
        (new_ids[10],): 1,
        (new_ids[20],): 1,
        (None,): 3,
    }


@pytest.mark.parametrize("session", ["spark", "distributed"])
def test_records_every_cleared_foreign_key_per_row(request, session, folder):
    spark = request.getfixturevalue(session)
    mappings = {
        "invoice": create_id_mapping(spark, [(10, 1), (20, 2)]),
        "procedure_master": create_id_mapping(spark, [(1, 5)]),
    }
    cleared_refs = collect_tuples(
        change_ids(spark, folder, mappings)["cleared_references"]
    )
    assert Counter(
        (*reference, json.loads(row_key)["invoice_line_id"])
        for *reference, row_key in cleared_refs
    ) == {
        ("invoice_line", "invoice_id", 30, 2): 2,
        ("invoice_line", "procedure_id", 9, 2): 2,
        ("invoice_line", "procedure_id", 9, 4): 1,
    }


def test_rejects_duplicate_stored_ids_even_with_one_to_one_mapping(spark, folder):
    with pytest.raises(ValueError, match="mapping for invoice_line leads 2 row"):
        change_ids(
            spark,
            folder,
            {
                "invoice_line": create_id_mapping(
                    spark, [(old_id, old_id + 10) for old_id in (1, 2, 3, 4)]
                )
            },
        )


def test_rejects_overlapping_new_id_ranges(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"invoice": [{"invoice_id": old_id} for old_id in (1, 2, 5000)]}
    )
    with pytest.raises(ValueError, match=r"leads 2 row\(s\) to the id 8"):
        change_ids(
            spark,
            input_dir,
            {"invoice": create_id_mapping(spark, [(1, 7), (2, 8), (5000, 8)])},
        )


def test_rerun_reuses_snapshot_only_for_same_mapping(spark, folder, tmp_path):
    runs = [
        [(10, 1), (20, 2)],
        [(20, 2), (10, 1)],
        [(10, 2), (20, 3)],
        [(10, 3), (20, 2)],
    ]
    versions = [
        change_ids(
            spark, folder, {"invoice": create_id_mapping(spark, pairs)}, str(tmp_path)
        ).version
        for pairs in runs
    ]
    assert versions == [1, 1, 2, 3]
