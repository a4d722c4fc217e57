"""Streaming results match batch results regardless of arrival order or where a run fails."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    query_expected_rows,
    get_query_plan,
    read_tables,
    settings,
    collect_tuples,
    write_tables,
)
from wardlake import streaming
from wardlake.sources import Store
from wardlake.streaming.runner import MAX_WRITES, key_range_filter

STREAMED_TABLES = {
    "stream_request_intake": ["change_request"],
    "stream_monthly_billing": ["invoice"],
    "stream_patient_balances": ["change_request"],
    "stream_latest_vitals": ["visit_vitals"],
    "stream_department_arrivals": ["clinical_visit"],
    "stream_unbilled_visits": ["clinical_visit", "invoice"],
}
# For each stream, the output table that would be expensive to rewrite in every micro-batch.
MAIN_TABLES = {
    "stream_request_intake": "landed",
    "stream_patient_balances": "accounts",
    "stream_latest_vitals": "patient_vitals",
}


def simulate_crash(*, after_publishing: bool):
    """Fail the next micro-batch after writing its files, or after publishing them but before Spark commits it."""
    original_publish = Store.publish

    def failing_publish(*args):
        if after_publishing:
            original_publish(*args)
        raise InterruptedError

    return mock.patch.object(Store, "publish", failing_publish)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_micro_batching_and_crashes_do_not_change_result(
    spark, hostile_dir, tmp_path, name
):
    job = getattr(streaming, name)
    raw_tables = read_tables(hostile_dir)
    output = str(tmp_path / "out")
    shuffled_tables = {
        table: random.Random(2).sample(raw_tables[table], len(raw_tables[table]))
        for table in STREAMED_TABLES[name]
    }
    source = write_tables(
        tmp_path / "in", {**raw_tables, **dict.fromkeys(shuffled_tables, [])}
    )
    assert_same_rows(job(spark, source, output), query_expected_rows(source, name))

    for file_index in range(3):
        for table, rows in shuffled_tables.items():
            append_parquet_file(source, table, rows[file_index::3])
    for after_publishing in (True, False):
        with simulate_crash(after_publishing=after_publishing), pytest.raises(
            StreamingQueryException
        ):
            job(spark, source, output, files_per_batch=1)
    assert_same_rows(
        job(spark, source, output, files_per_batch=1),
        query_expected_rows(hostile_dir, name),
    )

    store = Store(spark, output)
    assert store.progress["batch"] == 3
    if "quarantine" in store:
        job(spark, hostile_dir, str(tmp_path / "at_once"))
        assert not store["quarantine"].isEmpty()
        assert_same_rows(
            store["quarantine"], Store(spark, str(tmp_path / "at_once"))["quarantine"]
        )


@pytest.fixture(scope="module")
def after_thirty_batches(spark, data_root, tmp_path_factory):
    """Map each stream name to its result and output directory after processing 30 single-file micro-batches."""
    raw_tables = read_tables(data_root / "sf0.001")
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in MAIN_TABLES}

    def run_stream(name: str) -> tuple:
        [table], output = STREAMED_TABLES[name], str(work_dirs[name] / "out")
        source = write_tables(
            work_dirs[name] / "in", {**raw_tables, table: raw_tables[table][::30]}
        )
        for file_index in range(1, 30):
            append_parquet_file(source, table, raw_tables[table][file_index::30])
        return (
            getattr(streaming, name)(spark, source, output, files_per_batch=1),
            output,
        )

    with settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), ThreadPoolExecutor() as pool:
        return dict(zip(MAIN_TABLES, pool.map(run_stream, MAIN_TABLES)))


@pytest.mark.parametrize("name", MAIN_TABLES)
def test_small_batches_append_and_keep_directory_count_bounded(
    spark, data_root, after_thirty_batches, name
):
    result_df, output = after_thirty_batches[name]
    assert_same_rows(result_df, query_expected_rows(str(data_root / "sf0.001"), name))
    snapshots = [
        Store(spark, output, version).files
        for version in range(1, Store(spark, output).version + 1)
    ]
    assert len(snapshots) >= 30
    assert all(
        len(files.writes()) <= MAX_WRITES
        for tables in snapshots
        for files in tables.values()
    )
    main_files = [tables[MAIN_TABLES[name]] for tables in snapshots]
    assert (
        sum(
            bool((before - after).folders)
            for before, after in zip(main_files, main_files[1:])
        )
        <= len(snapshots) / 3
    )


def test_batch_keys_are_pushed_down_as_range_filters(spark, sample_dir):
    batch_df = spark.createDataFrame([(5,), (7,), (None,), (9000,)], "visit_id long")
    visits_df = spark.read.parquet(f"{sample_dir}/clinical_visit.parquet").filter(
        key_range_filter(batch_df, "visit_id")
    )
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(visit_id,5),LessThanOrEqual(visit_id,7))"
        in get_query_plan(visits_df)
    )


def test_payment_removes_patient_from_balances_and_stale_update_is_ignored(
    spark, tmp_path
):
    invoice = {
        "invoice_id": 1,
        "visit_id": 1,
        "total_amount": Decimal(300),
        "paid_amount": Decimal(0),
    }
    tables = {
        "patient": [{"patient_id": 7}],
        "clinical_visit": [{"visit_id": 1, "patient_id": 7}],
    }
    source = write_tables(tmp_path / "in", {**tables, "invoice": [invoice]})
    output = str(tmp_path / "out")

    def apply_payment(request_id: int, paid_amount: int) -> list[tuple]:
        update = {
            "request_id": request_id,
            "change_type": "UPDATE",
            "target_table": "invoice",
            "invoice_id": 1,
        }
        append_parquet_file(
            source,
            "change_request",
            [{**update, "payload": f'{{"paid_amount": "{paid_amount}"}}'}],
        )
        return collect_tuples(streaming.stream_patient_balances(spark, source, output))

    assert apply_payment(5, 100) == [(7, 200, 1)]
    assert apply_payment(9, 200) == []
    assert apply_payment(6, 0) == []
    with pytest.raises(ValueError, match="new folder"):
        streaming.stream_patient_balances(spark, source, output, above=50)


def test_stream_raises_when_checkpoint_is_missing(spark, hostile_dir, tmp_path):
    Store(spark, str(tmp_path)).publish({}, {"batch": 5})
    with pytest.raises(ValueError, match="lost its _checkpoint"):
        streaming.stream_monthly_billing(spark, hostile_dir, str(tmp_path))


def test_late_invoice_rewrites_only_its_month_partition(spark, tmp_path):
    visits = [
        {"visit_id": month, "department_id": 1, "visit_start": datetime(2024, month, 5)}
        for month in (1, 2)
    ]
    invoices = [
        {"invoice_id": n, "visit_id": visit_id, "total_amount": Decimal(10)}
        for n, visit_id in enumerate([1, 2, 1])
    ]
    tables = {
        "department": [{"department_id": 1, "name": "Ward"}],
        "clinical_visit": visits,
        "invoice": invoices[:2],
    }
    source = write_tables(tmp_path / "in", tables)
    output = str(tmp_path / "out")
    streaming.stream_monthly_billing(spark, source, output)
    files_before = Store(spark, output).files["monthly_billing"]

    append_parquet_file(source, "invoice", invoices[2:])
    summary_df = streaming.stream_monthly_billing(spark, source, output)
    assert collect_tuples(summary_df) == [
        ("Ward", "2024-01", 2, 20, None),
        ("Ward", "2024-02", 1, 10, None),
    ]
    assert Store(spark, output).files["monthly_billing"].only(
        ["2024-02"]
    ) == files_before.only(["2024-02"])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    source = write_tables(tmp_path / "in", {})
    output = str(tmp_path / "out")
    arrival = {
        "department_id": 1,
        "visit_start": datetime(2025, 3, 30, 2, 30),
        "visit_status": "completed",
    }

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, output).progress.get("batch") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_department_arrivals,
            spark,
            source,
            output,
            every="1 second",
        )
        try:
            wait_for_batch(0)
            append_parquet_file(source, "clinical_visit", [{"visit_id": 1, **arrival}])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(collect_tuples(future.result(), "window_start"))[-1] == (
        datetime(2025, 3, 30, 2),
    )
