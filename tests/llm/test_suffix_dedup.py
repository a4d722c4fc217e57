"""Tests comparing suffix sorting with sorted(), and substring deduplication with a brute-force window count."""

import random
from collections import Counter
from itertools import compress

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Document,
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import collect_tuples
from wardlake.llm import remove_repeated_substrings
from wardlake.llm.jobs import repeated_substring_report
from wardlake.llm.suffix_sort import SuffixSorter

REPEAT_UNITS = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"aab\0"])
REPEATED_RUNS = st.lists(st.tuples(REPEAT_UNITS, st.integers(1, 150)), max_size=6)


def brute_force_repeated_windows(rows: list[Document], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[start : start + min_bytes])] > 1:
                removed_mask[start : start + min_bytes] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (
                doc_id,
                len(text),
                int(removed_mask.sum()),
                n_spans,
                bytes(compress(text, ~removed_mask)),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[Document], min_bytes: int, **options: int
) -> None:
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, rows), min_bytes=min_bytes, **options
    )
    actual = outcome(
        deduped_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    )
    assert_rows_equal(
        [(*row[:3], len(row[3]), row[4]) for row in actual],
        brute_force_repeated_windows(rows, min_bytes),
    )


@settings(deadline=None, database=None)
@given(REPEATED_RUNS, st.integers(8, 400))
def test_blocks_concatenate_to_suffix_array(runs, block_suffixes):
    data = b"".join(unit * repeats for unit, repeats in runs) * 2
    blocks = list(
        SuffixSorter(np.frombuffer(data, np.uint8)).blocks(
            np.arange(len(data)), block_suffixes
        )
    )
    assert all(len(block) <= block_suffixes for block in blocks)
    assert [start for block in blocks for start in block] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_long_repeats_and_edge_cases_match_brute_force(distributed):
    digits = "".join(random.Random(0).choices("0123456789", k=2000))
    rows = [
        (
            i,
            f"{generate_text(i, 20 + i)} {generate_text(77, 100)} {generate_text(50 + i, 20)}",
        )
        for i in range(12)
    ]
    rows += [
        (20, f"<{digits[:400]}>"),
        (21, f"[{digits[:400]}]"),
        (22, f"<{digits[400:799]}>"),
        (23, digits[400:799]),
    ]
    rows += [(24, digits[1000:1300]), (25, digits[1300:1600]), (26, digits[1000:1600])]
    rows += [
        (27, "y" * 400),
        (28, "z" * 401),
        (29, "abc" * 134 + "a"),
        (30, f"{generate_text(30, 90)} and {generate_text(30, 90)}"),
    ]
    assert_matches_brute_force(distributed, [*rows, *make_edge_case_documents()], 400)


def test_splitting_skewed_anchors_preserves_result(spark):
    rng = random.Random(1)
    fragments = ["a" * 9, "ab" * 7, "c", "é", generate_text(5, 7)]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(80)
    ]
    assert_matches_brute_force(spark, rows, 48, bucket_bytes=600)


def test_text_drops_multibyte_characters_split_by_span_boundary(spark):
    rows = [(1, "ü shared part é1"), (2, "ļ shared part è2"), (3, None)]
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, rows), min_bytes=8
    )
    expected = [(1, "1", b"\xc3\xa91"), (2, "2", b"\xc4\xa82"), (3, None, b"")]
    assert_rows_equal(outcome(deduped_df, "doc_id", "text", "kept_bytes"), expected)


def test_report_threshold_counts_bytes_not_words(spark, tmp_path):
    short_passage, long_passage = (
        " ".join(f"{size}{i:02}" for i in range(60)).ljust(size, ".")
        for size in (399, 400)
    )
    rows = [
        (1, f"<{short_passage}>"),
        (2, f"[{short_passage}]"),
        (3, f"<{long_passage}>"),
        (4, f"[{long_passage}]"),
        (5, generate_text(5, 200)),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    removed_counts = collect_tuples(
        repeated_substring_report(spark, str(tmp_path)), "doc_id", "n_removed"
    )
    assert dict(removed_counts) == {1: 0, 2: 0, 3: 400, 4: 400, 5: 0}


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
