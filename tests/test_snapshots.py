"""Tests that snapshots reflect the latest input when created, are immutable, and store only changed data."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    RAW_TABLE_NAMES,
    append_parquet_file,
    collect_tuples,
    write_tables,
)
from wardlake import loading, maintenance
from wardlake.schema import NESTED, TABLES
from wardlake.sources import Store, open_tables

INVOICES = [
    {"invoice_id": invoice_id, "visit_id": 1, "total_amount": Decimal(300)}
    for invoice_id in (1, 2)
]
INVOICE_LINES = [
    {"invoice_line_id": invoice_id, "invoice_id": invoice_id}
    for invoice_id in (1, 2, 9)
]
DELETE = {
    "request_id": 1,
    "batch_id": 1,
    "change_type": "DELETE",
    "target_table": "invoice",
    "invoice_id": 2,
}


@pytest.fixture
def source(tmp_path):
    tables = {
        "clinical_visit": [{"visit_id": 1}],
        "invoice": INVOICES,
        "invoice_line": INVOICE_LINES,
    }
    tables["change_request"] = [DELETE]
    return write_tables(tmp_path / "in", tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def overwrite_file_in_place(source: str, table: str, rows: list[dict]) -> None:
    path = Path(source, f"{table}.parquet", "part-0.parquet")
    original_size = path.stat().st_size
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    assert path.stat().st_size == original_size


def test_detects_source_change_with_same_file_size(spark, source, output):
    assert collect_tuples(
        maintenance.invoice_change_merge(spark, source, output), "total_amount"
    ) == [(300,)]
    overwrite_file_in_place(
        source, "invoice", [row | {"total_amount": Decimal(900)} for row in INVOICES]
    )
    assert collect_tuples(
        maintenance.invoice_change_merge(spark, source, output), "total_amount"
    ) == [(900,)]


def test_source_changes_cannot_alter_published_snapshot(spark, source, output):
    maintenance.invoice_change_merge(spark, source, output)
    append_parquet_file(source, "clinical_visit", [{"visit_id": 2}])
    assert collect_tuples(open_tables(spark, output)["clinical_visit"], "visit_id") == [
        (1,)
    ]
    overwrite_file_in_place(source, "clinical_visit", [{"visit_id": 3}])
    with pytest.raises(RuntimeError, match="has changed"):
        open_tables(spark, output)["clinical_visit"]


def test_derived_snapshot_pins_base_snapshot_version(spark, source, output, tmp_path):
    maintenance.invoice_change_merge(spark, source, output)
    maintenance.patient_upsert(spark, output, str(tmp_path / "second"))
    append_parquet_file(source, "invoice", [{"invoice_id": 5}])
    assert maintenance.invoice_change_merge(spark, source, output).count() == 2
    assert collect_tuples(
        open_tables(spark, tmp_path / "second")["invoice"], "invoice_id"
    ) == [(1,)]


def test_snapshot_from_dataframes_stores_all_tables(spark, source, output):
    db = open_tables(spark, source)
    maintenance.invoice_change_merge(
        spark, {name: db[name] for name in (*RAW_TABLE_NAMES, *NESTED)}, output
    )
    assert set(Store(spark, output)) >= {*RAW_TABLE_NAMES, *NESTED}


@pytest.mark.parametrize("job", [maintenance.delete_restrict])
def test_missing_table_raises_key_error(spark, source, job):
    db = open_tables(spark, source)
    with pytest.raises(KeyError, match="no table invoice"):
        job(
            spark,
            {
                name: db[name]
                for name in (*RAW_TABLE_NAMES, *NESTED)
                if name != "invoice"
            },
        )


@pytest.mark.parametrize(
    "job", [maintenance.delete_cascade, maintenance.invoice_change_merge]
)
def test_invoice_delete_rewrites_only_invoices_and_invoice_lines(
    spark, source, output, job
):
    job(spark, source, output)
    assert set(Store(spark, output)) & set(TABLES) == {"invoice", "invoice_line"}
    assert sorted(
        collect_tuples(open_tables(spark, output)["invoice_line"], "invoice_id")
    ) == [(1,), (9,)]


def test_append_writes_only_accepted_rows(spark, data_root, output):
    batches_df = loading.insert_batches(spark, data_root / "sf0.001", output)
    store = Store(spark, output)
    assert not set(store) & set(TABLES)
    written_count = sum(
        store[name].count() for name in store if name.startswith("added.")
    )
    assert written_count == sum(
        n_rows for (n_rows,) in collect_tuples(batches_df.filter("accepted"), "n_rows")
    )
