"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY",
    "size",
    "start",
    "words",
    "member",
    "digest",
    "tree",
    "ids",
    "count",
    "_extra_0",
    "a.b `c`",
)

_SYLLABLES = "ka lo mi tre sun da vel or pi ñu ché ß ex ul ba".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return (
        "".join(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words)
        .strip()
        .capitalize()
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blank and very long text, duplicate rows, and one id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, None),
        (None, generate_text(9004, 90)),
        (9005, generate_text(9005, 200_000)),
        (9006, "x" * 70_000),
        (9007, "😀 漢字\0ÉA \r\n"),
        *[(9008, generate_text(9008, 90))] * 3,
        (9009, generate_text(9009, 90)),
        (9009, generate_text(9010, 90)),
        (-7, "a"),
    ]


def create_df_with_conflicting_columns(
    spark: SparkSession, table: pa.Table
) -> DataFrame:
    """Convert the table to a three-partition DataFrame with extra columns, each filled with its own name."""
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    renamed_table = table.rename_columns(
        [f"c{index}" for index in range(table.num_columns)]
    )
    return spark.createDataFrame(renamed_table).toDF(*table.column_names).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return create_df_with_conflicting_columns(
        spark,
        pa.Table.from_pylist([{"doc_id": i, "text": text} for i, text in rows], schema),
    )


def outcome(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that all extra columns are preserved, then return the requested columns as tuples."""
    rows = collect_rows(df)
    assert all(
        name in df.columns and all(row[name] == name for row in rows)
        for name in CONFLICTING_COLUMNS
    )
    return [tuple(row[column] for column in columns) for row in rows]


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. The diff is truncated because texts can be very large."""
    actual, expected = Counter(map(repr, actual)), Counter(map(repr, expected))
    assert actual == expected, [
        [row[:150] for row in sorted(rows)[:4]]
        for rows in (actual - expected, expected - actual)
    ]


def find_reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
