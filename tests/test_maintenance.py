"""Tests for the snapshots written by maintenance jobs."""

from collections import Counter

import pytest

from tests.brute_force import flatten_tables
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    read_tables,
    collect_rows,
    collect_tuples,
)
from wardlake import maintenance, plans
from wardlake.schema import RAW_TABLES, TABLES
from wardlake.sources import Store, open_tables


@pytest.fixture(scope="module")
def tables(hostile_dir) -> dict[str, list[dict]]:
    return flatten_tables(read_tables(hostile_dir))


def get_id_columns(table_name: str) -> dict[str, str]:
    """Map a table's own ID and foreign key columns to the tables whose IDs they hold."""
    spec = TABLES[table_name]
    return {key.column: key.parent for key in spec.foreign_keys} | (
        {spec.own_id: table_name} if spec.own_id else {}
    )


def test_id_updates_cascade_to_all_foreign_keys(spark, hostile_dir, tables, tmp_path):
    changes = collect_rows(
        maintenance.update_cascade(spark, hostile_dir, str(tmp_path))
    )
    assert {row["outcome"] for row in changes} == {
        "APPLIED",
        "NULL_ID",
        "TAKEN",
        "AMBIGUOUS",
    }
    new_ids = {
        (row["target_table"], row["old_id"]): row["new_id"]
        for row in changes
        if row["outcome"] == "APPLIED"
    }
    snapshot = open_tables(spark, tmp_path)
    for name in RAW_TABLES:
        id_columns = get_id_columns(name).items()
        expected = [
            row | {c: new_ids.get((table, row[c]), row[c]) for c, table in id_columns}
            for row in tables[name]
        ]
        assert_same_rows(snapshot[name], expected)


def test_patient_merge_reassigns_visits_and_coverages_to_survivors(
    spark, hostile_dir, tables, tmp_path
):
    merges_df = maintenance.merge_duplicate_patients(spark, hostile_dir, str(tmp_path))
    survivor_ids = dict(collect_tuples(merges_df, "patient_id", "survivor_id"))
    snapshot = open_tables(spark, tmp_path)
    assert_same_rows(
        snapshot["patient"],
        [row for row in tables["patient"] if row["patient_id"] not in survivor_ids],
    )
    for name in ("clinical_visit", "insurance_coverage"):
        expected = [
            row | {"patient_id": survivor_ids.get(row["patient_id"], row["patient_id"])}
            for row in tables[name]
        ]
        assert_same_rows(snapshot[name], expected)


def test_patient_upsert_is_idempotent(spark, hostile_dir, tmp_path):
    first_run_df = maintenance.patient_upsert(spark, hostile_dir, str(tmp_path))
    assert Counter(collect_tuples(first_run_df, "outcome")).keys() == {
        ("INSERTED",),
        ("UPDATED",),
        ("UNCHANGED",),
    }
    assert_same_rows(
        maintenance.patient_upsert(spark, str(tmp_path)).drop("outcome"),
        first_run_df.drop("outcome"),
    )


def test_invoice_change_merge_is_idempotent(spark, hostile_dir, tmp_path):
    first_run_df = maintenance.invoice_change_merge(spark, hostile_dir, str(tmp_path))
    assert_same_rows(
        maintenance.invoice_change_merge(spark, str(tmp_path)), first_run_df
    )


def test_skipped_and_unmatched_invoice_requests_are_quarantined(
    spark, hostile_dir, tables, tmp_path
):
    existing_ids = {row["invoice_id"] for row in tables["invoice"]}
    parseable_ids = {
        row["request_id"]
        for row in query_expected_rows(hostile_dir, "readable_requests")
    }
    expected = [
        (row["request_id"], row["payload"])
        for row in query_expected_rows(hostile_dir, "distinct_requests")
        if row["target_table"] == "invoice"
        and row["change_type"] in ("UPDATE", "DELETE")
        if row["invoice_id"] not in existing_ids
        or (row["change_type"] == "UPDATE" and row["request_id"] not in parseable_ids)
    ]
    maintenance.invoice_change_merge(spark, hostile_dir, str(tmp_path))
    assert sorted(
        collect_tuples(
            Store(spark, str(tmp_path))["quarantine"], "request_id", "payload"
        )
    ) == sorted(expected)


def test_snapshot_fully_replaces_previous_job_output(
    spark, hostile_dir, tables, tmp_path
):
    maintenance.invoice_change_merge(spark, hostile_dir, str(tmp_path))
    maintenance.patient_upsert(spark, hostile_dir, str(tmp_path))
    assert_same_rows(open_tables(spark, tmp_path)["invoice"], tables["invoice"])


def test_rejects_output_path_that_overlaps_input(spark, hostile_dir, tmp_path):
    maintenance.invoice_change_merge(spark, hostile_dir, str(tmp_path))
    for output_dir in (str(tmp_path), hostile_dir):
        with pytest.raises(ValueError, match="part of the input"):
            maintenance.delete_cascade(spark, str(tmp_path), output_dir)


def test_billing_refresh_overwrites_only_affected_months_and_is_idempotent(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    summary = collect_rows(plans.monthly_billing_refresh(spark, input_dir, output_dir))
    store = Store(spark, output_dir)
    unchanged_partitions = store.files["first_copy"] - (
        store.files["first_copy"] - store.files["monthly_billing"]
    )
    assert unchanged_partitions.folders
    assert not unchanged_partitions.only(
        row["billing_month"] for row in summary if row["changed"]
    ).folders
    assert_same_rows(
        plans.monthly_billing_refresh(spark, input_dir, output_dir), summary
    )
    assert Store(spark, output_dir).files == store.files


def test_visit_facts_can_be_rebuilt_fully_or_by_month(spark, hostile_dir, tmp_path):
    expected = query_expected_rows(hostile_dir, "visit_fact_table")
    output_dir = str(tmp_path)
    for _ in range(2):
        assert_same_rows(
            plans.visit_fact_table(spark, hostile_dir, output_dir), expected
        )
    original_files = Store(spark, output_dir).files["visit_facts"]
    assert_same_rows(
        plans.visit_fact_table(spark, hostile_dir, output_dir, months=["2024-02"]),
        expected,
    )
    assert (
        len((Store(spark, output_dir).files["visit_facts"] - original_files).folders)
        == 1
    )
