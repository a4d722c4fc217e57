"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Document,
    assert_rows_equal,
    create_documents_df,
    find_reference_components,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from wardlake.llm import count_jaccard_links, drop_near_duplicates, jaccard_components
from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.divide_skip import SetIndex, merge_skip

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=40)


def brute_force_jaccard(
    rows: list[Document], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [extract_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(
            [i for i in range(len(rows)) if ids[i] is not None and shingle_sets[i]], 2
        )
        if (100 + threshold_pct) * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = find_reference_components(ids, [(ids[a], ids[b]) for a, b in edges])
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (doc_id, len(shingle_sets[i]), component_ids[doc_id], degrees[i])
        for i, doc_id in enumerate(ids)
    ]


def make_near_duplicate_documents() -> list[Document]:
    """Generate many incrementally mutated texts, exact duplicates, a shared passage, short texts and threshold cases."""
    rng = random.Random(3)
    variants = [generate_text(1, 120).split()]
    for _ in range(150):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(30)}"
        variants.append(words)
    texts = [" ".join(words) for words in variants] + [generate_text(2, 60)] * 40
    texts += [
        f"{generate_text(3, 100)} {generate_text(200 + i, 3 * i)}" for i in range(30)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "two one",
        "É",
        "é",
        "la " * 30,
        "la " * 5,
        "la " * 3,
    ]
    for prefix, lengths in {
        "p": (23, 20),
        "q": (23, 19),
        "r": (24, 20),
        "s": (24, 19),
    }.items():
        texts += [" ".join(f"{prefix}{i}" for i in range(length)) for length in lengths]
    return list(enumerate(rng.sample(texts, len(texts))))


@settings(deadline=None, database=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )
    assert list(merge_skip(list(map(sorted, sets)), min_count)) == expected


@settings(deadline=None, database=None)
@given(SETS, st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]))
def test_set_index_matches_brute_force(sets, threshold):
    query = sets[0]
    indexed_sets = sorted(sets[1:], key=len)
    values = np.array([value for values in indexed_sets for value in values])
    index = SetIndex(
        values,
        lengths_to_offsets(list(map(len, indexed_sets))),
        np.arange(len(indexed_sets)),
        threshold,
    )
    expected = [
        i
        for i, candidate in enumerate(indexed_sets)
        if len(query & candidate) >= threshold * len(query | candidate)
    ]
    assert index.similar(np.array(sorted(query))) == expected
    assert index.link(np.array(sorted(query)), -1) == expected


@pytest.mark.parametrize(
    ("size", "percent", "tile_shingles"), [(4, 85, 400), (5, 80, 3000)]
)
def test_components_match_brute_force(distributed, size, percent, tile_shingles):
    rows = [
        *make_near_duplicate_documents(),
        *make_edge_case_documents(),
        (None, generate_text(2, 60)),
    ]
    docs = create_documents_df(distributed, rows)
    components_df = jaccard_components(
        docs, shingle_words=size, threshold=percent / 100, tile_shingles=tile_shingles
    )
    expected = [row[:3] for row in brute_force_jaccard(rows, size, percent)]
    assert_rows_equal(
        outcome(components_df, "doc_id", "n_shingles", "component_id"), expected
    )


def test_link_counts_match_brute_force(spark):
    rows = [
        *make_near_duplicate_documents(),
        *make_edge_case_documents(),
        (None, generate_text(2, 60)),
    ]
    link_counts_df = count_jaccard_links(
        create_documents_df(spark, rows), tile_shingles=3000
    )
    assert_rows_equal(
        outcome(link_counts_df, "doc_id", "n_links"),
        [(row[0], row[3]) for row in brute_force_jaccard(rows, 5, 80)],
    )


def test_keeps_one_document_per_cluster(spark):
    expected = [
        (1, generate_text(1, 80)),
        (4, generate_text(4, 80)),
        (5, None),
        (6, None),
        (7, ""),
        (8, ""),
        (None, generate_text(1, 80)),
    ]
    rows = [
        *expected,
        expected[0],
        (2, generate_text(1, 80)),
        (3, generate_text(1, 80) + " more"),
    ]
    assert_rows_equal(
        outcome(
            drop_near_duplicates(create_documents_df(spark, rows)), "doc_id", "text"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert outcome(jaccard_components(create_documents_df(spark, []))) == []
