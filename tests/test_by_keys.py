"""Tests for bulk deletes and id changes driven by key tables, covering all fifteen foreign keys."""

import random
from collections import Counter

import pytest

from tests.sequential import find_rows_by_key, normalize_tables
from tests.support import assert_same_rows, read_tables, collect_rows, collect_tuples
from wardlake import maintenance
from wardlake.maintenance.by_keys import DELETE_OUTCOMES, change_ids, delete_rows
from wardlake.schema import NORMAL_TABLES, OnDelete, referrers
from wardlake.sources import Store, open_tables

REFERENCES = [
    (name, key) for name, spec in NORMAL_TABLES.items() for key in spec.foreign_keys
]
parametrize_foreign_keys = pytest.mark.parametrize(
    ("child", "key"),
    REFERENCES,
    ids=[f"{child}.{key.column}" for child, key in REFERENCES],
)


@pytest.fixture(scope="module")
def tables(hostile_dir):
    return normalize_tables(read_tables(hostile_dir))


def compute_delete_outcomes(tables: dict, delete_keys: dict) -> dict[int, str]:
    """Return delete outcomes keyed by ``id(row)``, computed by deleting unblocked rows until a fixed point is reached."""
    outcomes = {}
    for name, spec in NORMAL_TABLES.items():
        outcomes |= {
            id(row): "blocked"
            for key in delete_keys[name]
            for row in find_rows_by_key(tables[name], key, spec.primary_key)
        }
    for name in [*NORMAL_TABLES] * 5:
        for row in [row for row in tables[name] if outcomes.get(id(row)) == "blocked"]:
            children = [
                (key.on_delete, id(child))
                for table, key in referrers(name)
                for child in find_rows_by_key(tables[table], row, (key.column,))
            ]
            remaining = [
                (action, child)
                for action, child in children
                if outcomes.get(child) not in ("deleted", "cascaded")
            ]
            if all(action is not OnDelete.RESTRICT for action, _ in remaining):
                outcomes[id(row)] = "deleted"
                untargeted = [
                    (action, child)
                    for action, child in remaining
                    if outcomes.get(child) != "blocked"
                ]
                outcomes |= {
                    child: "cascaded" if action is OnDelete.CASCADE else "cleared"
                    for action, child in untargeted
                }
    return outcomes


def summarize_delete_outcomes(tables: dict, outcomes: dict) -> list[dict]:
    counts_by_table = {
        name: Counter(outcomes.get(id(row)) for row in rows)
        for name, rows in tables.items()
    }
    return [
        {"table_name": name, "rows_before": counts.total()}
        | {"rows_after": counts.total() - counts["deleted"] - counts["cascaded"]}
        | {f"rows_{outcome}": counts[outcome] for outcome in DELETE_OUTCOMES}
        for name, counts in counts_by_table.items()
    ]


@pytest.fixture(scope="module")
def deleted(spark, hostile_dir, tables):
    """Request deletion of two thirds of every table; return the resulting snapshot and the expected row outcomes."""
    delete_keys = {
        name: random.Random(1).sample(rows, len(rows) * 2 // 3)
        for name, rows in tables.items()
    }
    key_dfs = {
        name: spark.createDataFrame(rows, NORMAL_TABLES[name].schema)
        for name, rows in delete_keys.items()
    }
    return open_tables(
        spark, delete_rows(spark, hostile_dir, key_dfs)
    ), compute_delete_outcomes(tables, delete_keys)


@parametrize_foreign_keys
def test_delete_enforces_on_delete_action(deleted, tables, child, key):
    snapshot, outcomes = deleted
    remaining = [
        row
        for row in tables[child]
        if outcomes.get(id(row)) not in ("deleted", "cascaded")
    ]
    expected = [
        row | {"procedure_id": None} if outcomes.get(id(row)) == "cleared" else row
        for row in remaining
    ]
    assert_same_rows(snapshot[child], expected)
    blocked_ids = {
        row[key.column]
        for row in tables[key.parent]
        if outcomes.get(id(row)) == "blocked"
    }
    restricting_rows = remaining if key.on_delete is OnDelete.RESTRICT else []
    blocking_counts = Counter(
        row[key.column] for row in restricting_rows if row[key.column] in blocked_ids
    )
    blocked_keys_df = snapshot["blocked_keys"].filter(
        f"table_name = '{key.parent}' AND child_table = '{child}'"
    )
    assert (
        dict(collect_tuples(blocked_keys_df, "blocked_id", "blocking_rows"))
        == blocking_counts
    )
    assert blocking_counts or key.on_delete is not OnDelete.RESTRICT


def test_feed_deletes_are_counted_per_table(spark, data_root):
    raw_tables = read_tables(data_root / "sf0.001")
    deletes = [
        request
        for request in raw_tables["followup_request"]
        if request["change_type"] == "DELETE"
    ]
    delete_keys = {
        name: [row for row in deletes if row["target_table"] == name]
        for name in NORMAL_TABLES
    }
    tables = normalize_tables(raw_tables)
    expected = summarize_delete_outcomes(
        tables, compute_delete_outcomes(tables, delete_keys)
    )
    assert_same_rows(maintenance.delete_by_keys(spark, data_root / "sf0.001"), expected)


@pytest.fixture(scope="module")
def renumbered(spark, hostile_dir, tables, tmp_path_factory):
    """Return the renumbered snapshot, the job's report rows and the expected old-to-new mapping for each id column."""
    output_dir = str(tmp_path_factory.mktemp("renumbered"))
    report_rows = collect_rows(
        maintenance.renumber_ids(spark, hostile_dir, output_dir, first_id=3)
    )
    id_mappings = {
        spec.own_id: {
            old: new
            for new, old in enumerate(
                sorted(row[spec.own_id] for row in tables[name]), 3
            )
        }
        for name, spec in NORMAL_TABLES.items()
        if spec.own_id
    }
    return open_tables(spark, output_dir), report_rows, id_mappings


@parametrize_foreign_keys
def test_new_ids_propagate_to_foreign_keys(renumbered, tables, child, key):
    snapshot, _, id_mappings = renumbered
    for name in (child, key.parent):
        id_columns = set(id_mappings) & set(NORMAL_TABLES[name].columns)
        expected = [
            row
            | {column: id_mappings[column].get(row[column]) for column in id_columns}
            for row in tables[name]
        ]
        assert_same_rows(snapshot[name], expected)
    orphan_counts = Counter(
        row[key.column]
        for row in tables[child]
        if row[key.column] not in (None, *id_mappings[key.column])
    )
    cleared_df = snapshot["cleared_references"].filter(
        f"table_name = '{child}' AND column_name = '{key.column}'"
    )
    assert (
        Counter(old_id for (old_id,) in collect_tuples(cleared_df, "old_id"))
        == orphan_counts
    )


def test_report_lists_every_id_with_reference_count(renumbered, tables):
    _, report_rows, id_mappings = renumbered
    reference_counts = Counter(
        (key.parent, row[key.column])
        for child, key in REFERENCES
        for row in tables[child]
    )
    expected = [
        {
            "table_name": name,
            "old_id": old,
            "new_id": new,
            "referring_rows": reference_counts[name, old],
        }
        for name, spec in NORMAL_TABLES.items()
        for old, new in id_mappings.get(spec.own_id, {}).items()
    ]
    assert_same_rows(report_rows, expected)


@pytest.mark.parametrize(
    "pairs", [[(1, 50), (1, 51)], [(1, 50), (2, 50)], [(1, 2)], [(1, None)]]
)
def test_rejects_ambiguous_or_colliding_mapping(spark, hostile_dir, tmp_path, pairs):
    mapping_df = spark.createDataFrame(pairs, "old_id long, new_id long")
    with pytest.raises(ValueError, match="mapping for insurance_plan"):
        change_ids(spark, hostile_dir, {"insurance_plan": mapping_df}, str(tmp_path))
    assert len(Store(spark, str(tmp_path))) == 0


def test_swapping_plan_ids_rewrites_only_plans_and_coverages(
    spark, hostile_dir, tables
):
    id_mapping = {1: 2, 2: 1}
    mapping_df = spark.createDataFrame(id_mapping.items(), ["old_id", "new_id"])
    store = change_ids(spark, hostile_dir, {"insurance_plan": mapping_df})
    assert set(store) & set(NORMAL_TABLES) == {"insurance_plan", "insurance_coverage"}
    expected = [
        row | {"plan_id": id_mapping.get(row["plan_id"], row["plan_id"])}
        for row in tables["insurance_coverage"]
    ]
    assert_same_rows(store["insurance_coverage"], expected)
