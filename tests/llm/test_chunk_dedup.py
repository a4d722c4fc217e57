"""Test content-defined chunking against a byte-by-byte reference and on injected duplicate passages."""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from wardlake.llm import remove_repeated_chunks
from wardlake.llm.arrays import Texts
from wardlake.llm.chunk_dedup import GEAR_TABLE, find_chunk_offsets

PASSAGES = [generate_text(500 + i, 51) for i in range(8)]
DOCS_WITH_SHARED_PASSAGES = [
    (i, f"{generate_text(i, 30 + i)} {PASSAGES[i % 8]} {generate_text(100 + i, 40)}")
    for i in range(24)
]
ROWS = [
    *DOCS_WITH_SHARED_PASSAGES,
    (30, f"{generate_text(30, 80)} " * 2),
    (31, generate_text(31, 300)),
    (None, PASSAGES[0]),
    *make_edge_case_documents(),
]


def split_into_chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0]
    rolling_hash = 0
    last_candidate = 0
    gear_table = GEAR_TABLE.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        is_candidate = rolling_hash < 1.4 * 2**16 // 32
        if (
            (is_candidate and end - last_candidate >= 8 and end >= 24)
            or end - boundaries[-1] == 96
            or end == len(data)
        ):
            boundaries.append(end)
        last_candidate = end if is_candidate else last_candidate
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def compute_expected_deduplication() -> Iterator[tuple[int | None, bytes]]:
    seen_chunks = set()
    for doc_id, group in groupby(
        sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)),
        key=lambda row: row[0],
    ):
        chunked_texts = [split_into_chunks(text) for _, text in group]
        for chunks in chunked_texts:
            first_index = {
                chunk: index for index, chunk in reversed(list(enumerate(chunks)))
            }
            runs = groupby(
                enumerate(chunks),
                key=lambda item: item[1] in seen_chunks
                or first_index[item[1]] < item[0],
            )
            merged_runs = [
                (is_duplicate, b"".join(chunk for _, chunk in run))
                for is_duplicate, run in runs
            ]
            yield doc_id, b"".join(
                run
                for is_duplicate, run in merged_runs
                if not is_duplicate or len(run) < 128
            )
        seen_chunks.update(*chunked_texts)


@pytest.fixture(scope="module")
def result(spark):
    return outcome(
        remove_repeated_chunks(create_documents_df(spark, ROWS)),
        "doc_id",
        "kept_bytes",
        "text",
        "n_removed",
    )


def test_matches_sequential_reference(result):
    assert_rows_equal([row[:2] for row in result], compute_expected_deduplication())


def test_removes_later_duplicates_and_preserves_other_text(result):
    texts = {row[0]: row[2] for row in result}
    removed_counts = {row[0]: row[3] for row in result}
    assert all(
        texts[doc_id] == dict(ROWS)[doc_id]
        for doc_id in [*range(8), 31, 9001, 9002, 9005]
    )
    assert all(
        removed_counts[i] > len(PASSAGES[i % 8]) / 2
        and texts[i].startswith(generate_text(i, 30 + i))
        for i in range(8, 24)
    )
    assert removed_counts[30] > 400 and texts[30].startswith(generate_text(30, 80))


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    offsets = [
        find_chunk_offsets(Texts.of(pa.array([version])), 32)
        for version in (text, "shift " + text)
    ]
    assert len(set(offsets[0] + 6) - set(offsets[1])) <= 2


def test_handles_empty_input(spark):
    assert outcome(remove_repeated_chunks(create_documents_df(spark, []))) == []
