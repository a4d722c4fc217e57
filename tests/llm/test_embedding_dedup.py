"""Test cover-tree similarity linking against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    find_reference_components,
    outcome,
    create_df_with_conflicting_columns,
)
from wardlake.llm import link_embeddings
from wardlake.llm.cover_tree import (
    CoverTree,
    link_trees,
    find_similar_node_pairs,
    l2_normalize,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def vectors(spark, rows: list[tuple]):
    return create_df_with_conflicting_columns(
        spark,
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA),
    )


def generate_embeddings(seed: int, n_vectors: int, dimensions: int) -> np.ndarray:
    """Generate a mix of scattered points, a loose cluster, a tight cluster and scaled duplicates."""
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([1, 1, 0.15, 0.002, 0], (n_vectors, 1))
    points = np.where(noise_scale < 1, 1.0, 0.0) + noise_scale * rng.normal(
        size=(n_vectors, dimensions)
    )
    return points * rng.integers(1, 4, (n_vectors, 1))


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_similar_pair_once(dimensions):
    left = generate_embeddings(1, 400, dimensions)
    right = generate_embeddings(2, 300, dimensions)
    is_similar = l2_normalize(left) @ l2_normalize(right).T >= 0.98
    weights = np.arange(1, 301)
    weight_sums, component_ids = link_trees(
        CoverTree(left), CoverTree(right), weights, 0.98
    )
    assert np.array_equal(weight_sums, is_similar @ weights)
    assert component_ids.tolist() == list(
        find_reference_components(
            range(700), np.argwhere(is_similar) + [0, 400]
        ).values()
    )


def test_tree_levels_are_nested_and_tight_clusters_link_at_node_level():
    tree = CoverTree(generate_embeddings(3, 500, 3))
    for node in np.flatnonzero(tree.radius > 1e-3):
        children = tree.children(np.array([node]))
        assert (
            tree.centre[children[0]] == tree.centre[node]
            and tree.count[children].sum() == tree.count[node]
        )
        assert (
            tree.radius[children].max() <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        )
    n_point_pairs = (tree.points @ tree.points.T >= 0.98).sum()
    assert (
        sum(len(nodes) for nodes, _ in find_similar_node_pairs(tree, tree, 0.98))
        < n_point_pairs / 5
    )


def test_links_match_brute_force_with_small_cells_and_skewed_labels(distributed):
    points = generate_embeddings(4, 600, 4)
    labels = np.minimum(np.arange(600) % 7, 2)
    is_similar = (l2_normalize(points) @ l2_normalize(points).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = find_reference_components(
        range(600), np.argwhere(is_similar).tolist()
    )
    rows = list(zip(range(600), points.tolist(), labels.tolist()))
    expected = [
        (i, int(is_similar[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]
    assert_rows_equal(
        outcome(
            link_embeddings(vectors(distributed, rows), cell_vectors=25),
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    unmatched_rows += [(34, [3.0, -4.000001], 1)]
    rows = [
        *unmatched_rows,
        (None, [1e300, 0.0], 1),
        (1, [1e300, 0.0], 1),
        (2, [3.0, 4.0], 1),
        *[(3, [0.0, 1e-300], 1)] * 2,
    ]
    expected = [(i, 0, i, True) for i, _, _ in unmatched_rows]
    expected += [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 3, 1, False),
        *[(3, 2, 1, False)] * 2,
    ]
    assert_rows_equal(
        outcome(link_embeddings(vectors(spark, rows), threshold=0.6), *RESULT_COLUMNS),
        expected,
    )


def test_handles_empty_input(spark):
    assert outcome(link_embeddings(vectors(spark, []))) == []
