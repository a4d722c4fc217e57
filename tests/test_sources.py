"""Tests for snapshots, scratch storage and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_tuples,
    write_tables,
)
from wardlake import reports
from wardlake.cli import build_parser, main
from wardlake.jobs import JOBS
from wardlake.sources import Store, materialize, open_tables, release
from wardlake.sources.scratch import shared_folder


def test_writes_are_visible_only_after_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish(store.write_all({"a": spark.range(1), "b": spark.range(2)}))
    old_snapshot_df = Store(spark, str(tmp_path))["a"]
    staged_files = store.write_all({"a": spark.range(5), "b": spark.range(6)})
    assert [df.count() for df in Store(spark, str(tmp_path)).values()] == [1, 2]
    store.publish(staged_files)
    assert [df.count() for df in Store(spark, str(tmp_path)).values()] == [5, 6]
    assert old_snapshot_df.count() == 1
    assert len(store.unused_folders()) == 2


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish({})
    with pytest.raises(FileExistsError):
        second_writer.publish({})


def test_store_reads_latest_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for step in range(20):
        store.publish({}, {"step": step})
        assert Store(spark, str(tmp_path)).progress == {"step": step}


def test_null_and_special_partition_values_round_trip(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a folder"))
    df = spark.createDataFrame(
        [(1, None), (2, "a=b/c"), (3, "50%"), (4, "007")], "id int, part string"
    )
    files = store.write("t", df, "part")
    assert_same_rows(store.read(files), df)
    assert sorted(collect_tuples(store.read(files.without([None, "a=b/c"])))) == [
        (3, "50%"),
        (4, "007"),
    ]
    assert store.read(files.only(["other"])).dtypes == df.dtypes


def test_new_file_changes_fingerprint(spark, tmp_path):
    source = write_tables(tmp_path, {})
    original_fingerprint = open_tables(spark, source).fingerprint(
        ["insurance_coverage"]
    )
    assert (
        open_tables(spark, source).fingerprint(["insurance_coverage"])
        == original_fingerprint
    )
    append_parquet_file(source, "patient", [{"patient_id": 1}])
    assert (
        open_tables(spark, source).fingerprint(["insurance_coverage"])
        != original_fingerprint
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_rejects_local_paths_on_cluster():
    def make_cluster_session(
        warehouse_dir: str, checkpoint_dir: str | None = None
    ) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        shared_folder(make_cluster_session("hdfs:///warehouse")) == "hdfs:///warehouse"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session("file:/home/user/spark-warehouse"))
    with pytest.raises(RuntimeError, match="is local"):
        shared_folder(
            make_cluster_session("hdfs:///warehouse", "file:/tmp/checkpoints")
        )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    scratch_df = materialize(spark.range(3))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, input_df)]
    release(scratch_df, input_df)
    assert [file.exists() for file in files] == [False, True]


def test_every_job_has_cli_command():
    parser = build_parser()
    assert all(parser.parse_args([name, "tables"]).job == name for name in JOBS)
    assert (
        parser.parse_args(
            ["visit_fact_table", "tables", "--months", "2024-01", "2024-02"]
        ).months[1]
        == "2024-02"
    )


def test_cli_passes_parameters_and_writes_result(spark, hostile_dir, tmp_path):
    main(
        [
            "patient_ages",
            hostile_dir,
            "--as-of",
            "2030-01-01",
            "--result",
            str(tmp_path / "ages"),
        ]
    )
    expected_df = reports.patient_ages(spark, hostile_dir, as_of=date(2030, 1, 1))
    assert_same_rows(spark.read.parquet(str(tmp_path / "ages")), expected_df)
