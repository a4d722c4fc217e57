"""Tests for building the database and appending to it."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    as_if_large,
    assert_same_rows,
    query_expected_rows,
    failing_writes,
    read_tables,
    collect_rows,
    collect_tuples,
    write_tables,
)
from wardlake import audits, loading, maintenance, plans
from wardlake.loading.direct import insert_rows
from wardlake.loading.exchange import import_csv
from wardlake.schema import RAW_TABLES, STORED_TABLES, TABLES
from wardlake.sources import Store, open_tables


@pytest.fixture(scope="module")
def built(spark, hostile_dir, tmp_path_factory):
    """Publish a database from the adversarial dataset and return its path and load counts."""
    output_dir = str(tmp_path_factory.mktemp("database"))
    with as_if_large(spark):
        return output_dir, collect_rows(
            loading.database_build(spark, hostile_dir, output_dir)
        )


def test_database_contains_exactly_the_valid_rows(spark, hostile_dir, built):
    output_dir, counts = built
    expected_tables, expected_counts = brute_force.load(read_tables(hostile_dir))
    assert_same_rows(counts, expected_counts)
    store = Store(spark, output_dir)
    assert set(TABLES) <= set(store)
    for name in RAW_TABLES:
        assert expected_tables[name]
        assert_same_rows(store[name], expected_tables[name])
        assert store[f"quarantine.{name}"].filter(F.isnull("reason")).isEmpty()
    plan_ids = {(row["plan_id"],) for row in expected_tables["insurance_coverage"]}
    assert sorted(collect_tuples(store["insurance_plan"], "plan_id")) == sorted(
        plan_ids
    )


@pytest.mark.parametrize(
    "name", sorted(set(audits.__all__) - {"audit_types", "audit_code_prefix"})
)
def test_published_database_passes_every_audit(spark, built, name):
    findings_df = getattr(audits, name)(spark, built[0])
    assert collect_rows(findings_df.filter("table_name <> 'insurance_plan'")) == []


def test_built_database_accepts_inserts_and_change_feed(spark, data_root, tmp_path):
    database_dir = str(tmp_path)
    loading.database_build(spark, data_root / "sf0.001", database_dir)
    existing_rows = collect_rows(open_tables(spark, database_dir)["diagnosis"])
    insert_rows(
        database_dir,
        "diagnosis",
        spark.sql("SELECT 'NEW' AS icd10_code, 'Finding' AS name"),
        ["name"],
    )
    new_row = {
        "diagnosis_id": max(row["diagnosis_id"] for row in existing_rows) + 1,
        "icd10_code": "NEW",
        "name": "Finding",
    }
    assert_same_rows(
        open_tables(spark, database_dir)["diagnosis"], [*existing_rows, new_row]
    )
    assert not maintenance.delete_restrict(spark, database_dir).isEmpty()


def test_interrupted_run_publishes_nothing_and_resumes_from_staged_tables(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    with failing_writes("invoice"), pytest.raises(InterruptedError):
        plans.load_and_report(spark, sample_dir, output_dir)
    interrupted_store = Store(spark, output_dir)
    assert not set(TABLES) & set(interrupted_store)

    report_df = plans.load_and_report(spark, sample_dir, output_dir)
    expected_tables, expected_counts = brute_force.load(read_tables(sample_dir))
    clean_dir = write_tables(tmp_path / "clean", expected_tables)
    assert_same_rows(
        report_df, query_expected_rows(clean_dir, "department_revenue_risk")
    )
    completed_store = Store(spark, output_dir)
    assert (
        completed_store.files["clinical_visit"]
        == interrupted_store.files["staged.clinical_visit"]
    )
    assert_same_rows(
        completed_store["patient_utilization"],
        query_expected_rows(clean_dir, "patient_utilization"),
    )
    assert_same_rows(
        spark.table("vw_patient_bp_trend"),
        query_expected_rows(clean_dir, "patient_bp_trend"),
    )

    assert_same_rows(
        loading.database_build(spark, sample_dir, output_dir), expected_counts
    )
    assert Store(spark, output_dir).version == completed_store.version


def test_batch_inserts_are_atomic_and_idempotent(distributed, hostile_dir, tmp_path):
    raw_tables = read_tables(hostile_dir)
    expected_tables, expected_results = brute_force.apply_inserts(
        raw_tables, raw_tables["change_request"]
    )
    assert {result["accepted"] for result in expected_results} == {True, False}
    for _ in range(2):
        assert_same_rows(
            loading.insert_batches(distributed, hostile_dir, str(tmp_path)),
            expected_results,
        )
    snapshot = open_tables(distributed, tmp_path)
    for name in STORED_TABLES:
        assert_same_rows(snapshot[name], expected_tables[name])
    assert snapshot["quarantine"].count() == sum(
        result["n_rows"] for result in expected_results if not result["accepted"]
    )
    assert read_tables(hostile_dir) == raw_tables


def test_insert_batches_on_sample_tables(spark, sample_dir):
    raw_tables = read_tables(sample_dir)
    assert_same_rows(
        loading.insert_batches(spark, sample_dir),
        brute_force.apply_inserts(raw_tables, raw_tables["change_request"])[1],
    )


def test_inserted_invoices_applies_only_invoice_requests(spark, sample_dir):
    raw_tables = read_tables(sample_dir)
    expected_tables, _ = brute_force.apply_inserts(
        raw_tables,
        [
            row
            for row in raw_tables["change_request"]
            if row["target_table"] == "invoice"
        ],
    )
    assert len(expected_tables["invoice"]) > len(raw_tables["invoice"])
    assert_same_rows(
        loading.inserted_invoices(spark, sample_dir), expected_tables["invoice"]
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic notes: every string of up to four CSV special characters, plus one very long string.
    texts = [""]
    for _ in range(4):
        texts = [
            "",
            *[text + character for text in texts for character in 'a ,"\\\n\r\0\ufeff'],
        ]
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    visits = [
        {
            "visit_id": index,
            "visit_start": dst_gap_time,
            "chief_complaint": text,
            "notes": text,
        }
        for index, text in enumerate([None, '"😀,\n' * 500_000, *texts])
    ]
    input_dir = write_tables(tmp_path, {"clinical_visit": visits})
    assert_same_rows(
        loading.visit_csv_exchange(spark, input_dir),
        read_tables(input_dir)["clinical_visit"],
    )


def test_malformed_csv_records_are_quarantined(spark, tmp_path):
    # Synthetic records: one valid, one with a non-numeric ID, and one truncated.
    (tmp_path / "in.csv").write_text(
        "diagnosis_id,icd10_code,name\n1,X1,Murmur\ntwo,X2,Strain\n3,X3\n"
    )
    store = Store(spark, str(tmp_path / "out"))
    assert collect_tuples(import_csv(store, "diagnosis", str(tmp_path / "in.csv"))) == [
        (1, "X1", "Murmur")
    ]
    assert sorted(
        text.strip() for (text,) in collect_tuples(store["quarantine.diagnosis"])
    ) == ["3,X3", "two,X2,Strain"]
