"""Test decontamination against a brute-force n-gram scan."""

import re

import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from wardlake.llm import decontaminate, find_contamination

QUESTION = "Which of the twelve ÉTATS lies north of the old river, and why"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "Two words"),
    (10, generate_text(1, 40)),
    (11, generate_text(1, 25)),
    (3, None),
    (4, "?!"),
]
ITEMS += [(None, "unnamed item text")]
ROWS = [
    (1, f"Intro. {QUESTION.upper()}? Outro, two--WORDS."),
    (2, QUESTION.lower()),
    (3, "of the twelve ÉTATS lies north of the old"),
    (
        4,
        f"{generate_text(2, 30)} {generate_text(1, 40)} {generate_text(3, 30)} {generate_text(1, 12)}",
    ),
    (5, "two words two words two"),
    *[(6, "An unnamed item text")] * 2,
    (None, "two words"),
    *make_edge_case_documents(),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(text: str | None) -> tuple[int, int, list[int]]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in ITEMS
        if split_words(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


def create_benchmark_df(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    distributed, max_broadcast_bytes
):
    docs = create_documents_df(distributed, ROWS)
    result_df = find_contamination(
        docs, create_benchmark_df(distributed), max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in ROWS
    ]
    assert [n_hit for _, _, n_hit, _ in expected[:6]] == [15, 0, 0, 52, 4, 3]
    assert_rows_equal(
        outcome(result_df, "doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_document_and_span_removal_preserve_clean_documents(spark):
    docs = create_documents_df(spark, ROWS)
    clean_rows = [row for row in ROWS if not compute_expected_contamination(row[1])[1]]
    assert_rows_equal(
        outcome(decontaminate(docs, create_benchmark_df(spark)), "doc_id", "text"),
        clean_rows,
    )
    decontaminated_rows = [
        (1, "Intro. Outro, "),
        (4, f"{generate_text(2, 30)} {generate_text(3, 30)} "),
        (5, "two"),
        *[(6, "An ")] * 2,
        (None, ""),
    ]
    assert_rows_equal(
        outcome(
            decontaminate(docs, create_benchmark_df(spark), remove="spans"),
            "doc_id",
            "text",
        ),
        clean_rows + decontaminated_rows,
    )


def test_handles_empty_inputs(spark):
    assert (
        outcome(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark)
            )
        )
        == []
    )
    assert outcome(
        find_contamination(
            create_documents_df(spark, ROWS[:1]), create_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [(0,)]
