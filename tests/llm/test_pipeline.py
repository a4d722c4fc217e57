"""Tests for each corpus pipeline stage on synthetic cases, edge-case rows and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import collect_tuples
from wardlake.llm.frames import (
    restore_columns,
    alias_extra_columns,
    materialize_to_scratch,
)

PASSAGE = generate_text(900, 51)
LEAK = generate_text(901, 14)
CLEAN_DOCS = [(i, generate_text(i, 20 + 7 * i)) for i in range(40)]
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(100 + i, 80).upper().replace(" ", "$$$ "))
    for i in range(20)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[30][1]), (201, CLEAN_DOCS[31][1] + " more")]
SHARED_PASSAGE_DOCS = [
    (300, f"{generate_text(300, 90)}<{PASSAGE}>{generate_text(310, 90)}"),
    (301, f"{generate_text(301, 90)}[{PASSAGE}]"),
    (302, PASSAGE),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 90)} {LEAK}")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row[0], "quality": int(row not in LOW_QUALITY_DOCS)}
        for row in CLEAN_DOCS + LOW_QUALITY_DOCS + make_edge_case_documents()
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), corpus_dir / "benchmark.parquet"
    )
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}).empty_table(),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_cases(spark, folder):
    distinct_edge_cases = list(dict.fromkeys(make_edge_case_documents()))
    non_repetitive_edge_cases = [row for row in distinct_edge_cases if row[0] != 9006]
    trimmed_docs = [
        (doc_id, text.replace(PASSAGE, "")) for doc_id, text in SHARED_PASSAGE_DOCS[:2]
    ]
    expected_by_stage = [
        CLEAN_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_documents(),
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS + distinct_edge_cases,
        CLEAN_DOCS + trimmed_docs + CONTAMINATED_DOCS + non_repetitive_edge_cases,
        CLEAN_DOCS + trimmed_docs + non_repetitive_edge_cases,
    ]
    docs_df = create_documents_df(
        spark, expected_by_stage[0] + LOW_QUALITY_DOCS
    ).withColumn("n_chars", F.length("text").cast("long"))
    for (_, run_stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = run_stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = restore_columns(
            materialize_to_scratch(alias_extra_columns(result_df)), result_df
        )
        expected_rows = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected_docs
        ]
        assert_rows_equal(outcome(docs_df, "doc_id", "text", "n_chars"), expected_rows)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert_rows_equal(
        collect_tuples(encoded_df, "doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in expected_by_stage[-1]],
    )


def test_full_pipeline_handles_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "piece_ids", "n_pieces", "round_trip"],
        0,
    )
