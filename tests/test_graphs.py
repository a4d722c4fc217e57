"""Test identity matching and the provider network against Python and NumPy reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np

from tests.brute_force import fold_case_and_accents
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    read_tables,
    collect_rows,
    collect_tuples,
)
from wardlake import identity, network
from wardlake.operators.chains import resolve_chains
from wardlake.operators.communities import detect_communities
from wardlake.operators.components import connected_components
from wardlake.operators.pagerank import pagerank
from wardlake.operators.similarity import find_similar_texts


def find_reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            costs.append(
                min(
                    prev_costs[j] + (char != other_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def solve_stationary_distribution(
    weights: np.ndarray, damping: float = 0.85
) -> np.ndarray:
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    degrees = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(degrees, degrees) / weights.sum()
    return modularity_matrix[labels[:, None] == labels[None, :]].sum() / weights.sum()


def build_handover_matrix(input_dir: str) -> tuple[list[int], np.ndarray]:
    provider_ids = sorted(
        row["provider_id"] for row in read_tables(input_dir)["provider"]
    )
    weights = np.zeros((len(provider_ids), len(provider_ids)))
    for row in query_expected_rows(input_dir, "handovers"):
        weights[
            provider_ids.index(row["sender"]), provider_ids.index(row["receiver"])
        ] = row["handovers"]
    return provider_ids, weights


def test_identity_clusters(clinic):
    spark, input_dir = clinic
    patients = read_tables(input_dir)["patient"]
    ids_by_match_key = defaultdict(list)
    for row in patients:
        birth_date = row["date_of_birth"]
        email = (row["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        if row["mrn"]:
            ids_by_match_key["mrn", fold_case_and_accents(row["mrn"])].append(
                row["patient_id"]
            )
        if birth_date and email and not email.startswith("none@"):
            ids_by_match_key["email", birth_date, email].append(row["patient_id"])
        if birth_date and len(phone) >= 7:
            ids_by_match_key["phone", birth_date, phone].append(row["patient_id"])
    edges = [pair for ids in ids_by_match_key.values() for pair in combinations(ids, 2)]
    master_ids = find_reference_components(
        [row["patient_id"] for row in patients], edges
    )
    cluster_sizes = Counter(master_ids.values())
    assert max(cluster_sizes.values()) > 2
    expected = sorted(
        (patient_id, master_id, cluster_sizes[master_id])
        for patient_id, master_id in master_ids.items()
    )
    assert (
        sorted(collect_tuples(identity.patient_identity_clusters(spark, input_dir)))
        == expected
    )


def test_duplicate_candidates(clinic):
    spark, input_dir = clinic
    patients_by_birth_date = defaultdict(list)
    expected = []
    for row in read_tables(input_dir)["patient"]:
        names = [
            (row[column] or "").strip(" ").lower()
            for column in ("first_name", "last_name")
        ]
        if all(names) and row["date_of_birth"] not in (None, date(1900, 1, 1)):
            patients_by_birth_date[row["date_of_birth"]].append(
                (row["patient_id"], names)
            )
    for birth_date, patients in patients_by_birth_date.items():
        for (patient_id, names), (other_id, other_names) in combinations(
            sorted(patients), 2
        ):
            distances = list(map(edit_distance, names, other_names))
            if min(distances) == 0 and max(distances) <= 2:
                expected.append((patient_id, other_id, birth_date, *distances))
    assert expected
    assert sorted(
        collect_tuples(identity.duplicate_patient_candidates(spark, input_dir))
    ) == sorted(expected)


def test_find_similar_texts_returns_all_matches_in_large_block(spark):
    rng = random.Random(3)
    texts = sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(400)}
    )
    df = spark.createDataFrame([(1, text) for text in texts], "block int, text string")
    pairs = [
        (left, right, edit_distance(left, right))
        for left, right in combinations(texts, 2)
    ]
    actual = collect_tuples(
        find_similar_texts(df, ["block"]), "text", "other", "distance"
    )
    assert sorted(actual) == [pair for pair in pairs if pair[2] <= 2]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 900)], (7, 7)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_resolve_chains_follows_long_chains_and_flags_cycles(spark):
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -5), (-5, -2), (-6, -2)]
    edges_df = spark.createDataFrame(
        [*[(n, n + 1) for n in range(200)], (500, 198), *cyclic_edges],
        "start long, end long",
    )
    expected = [(n, 200, 200 - n, False) for n in range(200)] + [(500, 200, 3, False)]
    expected += [(start, None, None, True) for start, _ in cyclic_edges]
    assert sorted(
        collect_tuples(resolve_chains(edges_df, [], "start", "end"))
    ) == sorted(expected)


def test_referral_rank_matches_stationary_distribution(clinic):
    spark, input_dir = clinic
    provider_ids, weights = build_handover_matrix(input_dir)
    actual = np.array(
        sorted(collect_tuples(network.provider_referral_rank(spark, input_dir)))
    )
    np.testing.assert_array_equal(
        actual[:, :3].T, [provider_ids, weights.sum(axis=0), weights.sum(axis=1)]
    )
    np.testing.assert_allclose(
        actual[:, 3], solve_stationary_distribution(weights), rtol=1e-7
    )


def test_pagerank_with_sharded_hub_cycle_and_dangling_nodes(spark):
    edges = [
        *[(0, n, n) for n in range(1, 20)],
        (1, 0, 2),
        (20, 21, 1),
        (21, 22, 1),
        (22, 20, 1),
        (2, 20, 1),
    ]
    weights = np.zeros((25, 25))
    for source, target, weight in edges:
        weights[source, target] = weight
    scores_df = pagerank(
        spark.range(25),
        spark.createDataFrame(edges, "a long, b long, w long"),
        edges_per_shard=4,
    )
    np.testing.assert_allclose(
        [score for _, score in sorted(collect_tuples(scores_df))],
        solve_stationary_distribution(weights),
        rtol=1e-7,
    )


def test_provider_community_modularity_meets_baseline_and_is_not_improved_by_merging(
    clinic,
):
    spark, input_dir = clinic
    provider_ids, weights = build_handover_matrix(input_dir)
    weights += weights.T
    actual = np.array(
        sorted(collect_tuples(network.provider_communities(spark, input_dir)))
    )
    np.testing.assert_array_equal(actual[:, :2].T, [provider_ids, weights.sum(axis=1)])
    labels = actual[:, 2]
    assert all(label == actual[labels == label, 0].min() for label in labels)
    assert all(
        (labels == provider_id).sum() == 1
        for provider_id, weight, _ in actual
        if weight == 0
    )

    baseline_labels = find_reference_components(
        range(len(provider_ids)),
        [(n, row.argmax()) for n, row in enumerate(weights) if row.any()],
    )
    actual_modularity = modularity(weights, labels)
    assert (
        actual_modularity
        >= modularity(weights, np.array(list(baseline_labels.values()))) - 1e-12
    )
    for source_label, target_label in combinations(set(labels), 2):
        assert (
            modularity(weights, np.where(labels == source_label, target_label, labels))
            <= actual_modularity + 0.001
        )


def test_detects_communities_in_ring_of_cliques(spark):
    # The higher-weight pairs initially split each clique into three communities, which must then be merged.
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [
        (a, b, 5 if a // 2 == b // 2 else 4)
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(clique[-1], clique.stop % 24, 1) for clique in cliques]
    actual_df = detect_communities(
        spark.createDataFrame(edges, "a long, b long, w long")
    ).select("node", "community")
    assert_same_rows(
        collect_rows(actual_df),
        [{"node": node, "community": node // 6 * 6} for node in range(24)],
    )
