"""Test helpers for writing small tables and comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.duckdb_sql import render_statement
from wardlake.schema import SIDE_TABLES, STORED_TABLES
from wardlake.sources import Store, TableFiles
from wardlake.sources.tables import file_schema

RAW_TABLE_NAMES = (*STORED_TABLES, *SIDE_TABLES)

NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: disable auto-broadcast and partition coalescing, and sample every row for hot keys."""
    with settings(spark, NO_OPTIMIZATIONS_CONF), mock.patch(
        "wardlake.operators.joins.HOT_KEY_SAMPLE", 1.0
    ):
        yield


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Simulate a job failure by raising InterruptedError right after the files of ``table`` are written."""
    original_write = Store.write

    def write_then_fail(store: Store, name: str, *args: object) -> TableFiles:
        files = original_write(store, name, *args)
        if name == table:
            raise InterruptedError(f"stopped after writing {name}")
        return files

    with mock.patch.object(Store, "write", write_then_fail):
        yield


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write within the context, including scratch writes."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def run_jobs_concurrently(
    request, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Concurrently run the jobs of all selected tests that use the requesting fixture.

    Return futures keyed by job name, so each test gets its own result or exception.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def append_parquet_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a raw table. Columns missing from a row are written as null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(file_schema(table)))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all raw tables to a directory, splitting larger ones into several files. Omitted tables are written empty."""
    for table in RAW_TABLE_NAMES:
        rows = tables.get(table, [])
        n_files = 3 if len(rows) > 100 else 1
        for file_index in range(n_files):
            append_parquet_file(data_dir, table, rows[file_index::n_files])
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in RAW_TABLE_NAMES
    }


def query(
    data_dir: str, sql: str, tables: tuple[str, ...] = RAW_TABLE_NAMES
) -> list[dict]:
    """Run a DuckDB query against a directory of raw tables and return its rows."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def query_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return query(data_dir, render_statement(query_name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns or df.columns)
        for row in collect_rows(df)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Only floats are compared with a tolerance."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        def sort_key(row: dict) -> list:
            values = [
                round(value, 6) if isinstance(value, float) else value
                for _, value in sorted(row.items())
            ]
            return [(value is not None, value) for value in values]

        return sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys(), (
            list(actual_row),
            list(expected_row),
        )
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
