"""Tests that incremental token counts match a full re-encode of the edited text. All edits are synthetic."""

import base64
import random

import pytest
import tiktoken

from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from wardlake.llm import apply_edits, count_tokens
from wardlake.llm.token_tree import (
    LEAF_CHARS,
    PRE_TOKEN_PATTERN,
    TokenCounter,
    TokenTree,
    read_ranks,
)

EDIT_COLUMNS = "doc_id long, sequence int, start int, length int, replacement string"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "\x1f",
    "'",
    "'s",
    "ll",
    "the",
    "é",
    "12",
    "...",
    "漢",
    "。",
    "😀",
]


@pytest.fixture(scope="module")
def afresh():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_ranks().splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 5, 40])
def test_count_matches_full_reencode_after_random_edits(afresh, leaf_chars):
    rng = random.Random(leaf_chars)
    token_counter = TokenCounter(read_ranks())
    text = ""
    tree = TokenTree.build(text, token_counter, leaf_chars)
    for _ in range(3000):
        start = rng.randint(0, len(text))
        length = rng.choice([0, 0, 1, 2, 9, 60, 900] if len(text) > 300 else [0, 1])
        replacement = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 3, 50])))
        tree.edit(start, length, replacement, token_counter, leaf_chars)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.chars[1], tree.total) == (text, len(text), afresh(text))


def test_counts_tokens_in_long_whitespace_runs(afresh):
    token_counter = TokenCounter(read_ranks())
    for text in ("a" + "\n" * 3001 + "b", " \n" * 2000, "a" + " " * 3000 + "b"):
        assert token_counter(text) == afresh(text)
    assert token_counter(" " * 1_200_000 + "b") == 1_200_000


def test_handles_edge_case_documents_and_edits(distributed, afresh):
    rows = [
        (1, "Hello world <|endoftext|>"),
        (2, "abc"),
        (3, "kept"),
        *make_edge_case_documents(),
    ]
    edits = [
        (1, 2, 0, 2, "Bye"),
        *[(1, 1, 0, 5, "Hi")] * 2,
        (9001, 1, 7, 7, "new"),
        (9005, 1, 5000, 3, "Z"),
    ]
    edits += [
        (2, 1, 99, None, "!"),
        (2, 1, -4, 1, None),
        (3, None, 0, 1, ""),
        (3, 1, None, 1, ""),
        (None, 1, 0, 1, ""),
    ]
    long_text = generate_text(9005, 200_000)
    edited_texts = {
        1: "Bye world <|endoftext|>",
        2: "bc!",
        9001: "new",
        9005: f"{long_text[:5000]}Z{long_text[5003:]}",
    }

    counts_df = count_tokens(create_documents_df(distributed, rows))
    assert_rows_equal(
        outcome(counts_df, "doc_id", "n_tokens"),
        [(doc_id, afresh(text)) for doc_id, text in rows],
    )
    edited_df = apply_edits(counts_df, distributed.createDataFrame(edits, EDIT_COLUMNS))
    actual = outcome(edited_df, "doc_id", "text", "n_tokens", "n_reencoded")
    expected_docs = [(doc_id, edited_texts.get(doc_id, text)) for doc_id, text in rows]
    assert_rows_equal(
        [row[:3] for row in actual],
        [(doc_id, text, afresh(text)) for doc_id, text in expected_docs],
    )
    assert 0 < max(row[3] for row in actual) < 3 * LEAF_CHARS


def test_handles_empty_inputs(spark):
    empty_edits_df = spark.createDataFrame([], EDIT_COLUMNS)
    assert (
        outcome(
            apply_edits(count_tokens(create_documents_df(spark, [])), empty_edits_df)
        )
        == []
    )
    assert outcome(
        apply_edits(
            count_tokens(create_documents_df(spark, [(1, "a b")])), empty_edits_df
        ),
        "n_tokens",
    ) == [(2,)]
