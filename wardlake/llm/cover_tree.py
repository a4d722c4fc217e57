"""Cover trees over unit vectors, with dual-tree traversal to find all pairs above a cosine similarity threshold.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). A node's children are
centred on its points, starting with its own centre, and cover it with balls of half its level's radius.
"""

import math
from collections.abc import Iterator

import numpy as np

from wardlake.llm.arrays import label_components, lengths_to_offsets, concat_ranges

# Distances from dot products are accurate to about 1e-7, so bound checks within this tolerance are inconclusive.
DISTANCE_TOLERANCE = 1e-6

_ROW_BATCH_SIZE = 256


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_greedy_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Choose centres greedily and assign each point to the first centre within ``radius``."""
    assignments = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        within_radius = (
            points[uncovered[:_ROW_BATCH_SIZE]] @ points[uncovered].T
            >= 1 - radius**2 / 2
        )
        is_unassigned = np.ones(len(uncovered), bool)
        for index, is_neighbour in enumerate(within_radius):
            if is_unassigned[index]:
                is_neighbour[index] = True
                assignments[uncovered[is_neighbour & is_unassigned]] = uncovered[index]
                is_unassigned &= ~is_neighbour
    return assignments


class CoverTree:
    """A cover tree with its nodes stored in breadth-first order.

    Each node holds the points ``order[first : first + count]``, starting with its centre. ``radius`` is
    the actual distance from the centre to the farthest point. A leaf holds a single point and is stored
    as its own only child.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.points = l2_normalize(vectors)
        self.order = np.arange(len(vectors))
        spans, node_metadata = [(0, len(vectors))], []
        for node, (first, count) in enumerate(spans):
            if count == 1:
                node_metadata.append((0.0, node, 1))
            else:
                radius, sizes = self._split(self.order[first : first + count])
                node_metadata.append((radius, len(spans), len(sizes)))
                spans += zip(
                    (first + lengths_to_offsets(sizes)).tolist(), sizes.tolist()
                )
        self.first, self.count = map(np.array, zip(*spans))
        self.radius, self.first_child, self.n_children = map(
            np.array, zip(*node_metadata)
        )
        self.centre = self.order[self.first]

    def _split(self, members: np.ndarray) -> tuple[float, np.ndarray]:
        """Sort a node's points by child, in place, and return its radius and its children's sizes."""
        points = self.points[members]
        radius = float(cosine_to_chord_distance((points @ points[0]).min()))
        if radius < DISTANCE_TOLERANCE:
            return radius, np.ones(len(members), np.int64)
        assignments = _assign_greedy_centres(
            points, 2.0 ** (math.ceil(math.log2(radius * 0.99)) - 1)
        )
        members[:] = members[np.argsort(assignments, kind="stable")]
        return radius, np.unique(assignments, return_counts=True)[1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return self.order[concat_ranges(self.first[nodes], self.count[nodes])]


def _exact_cosine(left: np.ndarray, right: np.ndarray) -> float:
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned if its balls are too
    far apart, accepted if its maximum distance is within range, and otherwise expanded into its children.
    """
    max_distance = cosine_to_chord_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        parent, candidates = stack.pop()
        left_children = left.children(parent)
        right_children = right.children(candidates)
        centres = right.points[right.centre[right_children]].T
        for nodes in np.split(
            left_children, range(_ROW_BATCH_SIZE, len(left_children), _ROW_BATCH_SIZE)
        ):
            excess_distance = (
                cosine_to_chord_distance(left.points[left.centre[nodes]] @ centres)
                - max_distance
            )
            margin = (
                left.radius[nodes, None]
                + right.radius[right_children]
                + DISTANCE_TOLERANCE
            )
            is_match = excess_distance < -margin
            is_undecided = np.abs(excess_distance) <= margin
            for row in np.flatnonzero(is_undecided.any(1)):
                columns = np.flatnonzero(is_undecided[row])
                is_leaf_pair = (right.count[right_children[columns]] == 1) & (
                    left.count[nodes[row]] == 1
                )
                for column in columns[is_leaf_pair]:
                    pair = (
                        left.vectors[left.centre[nodes[row]]],
                        right.vectors[right.centre[right_children[column]]],
                    )
                    is_match[row, column] = _exact_cosine(*pair) >= threshold
                if not is_leaf_pair.all():
                    stack.append(
                        (nodes[row : row + 1], right_children[columns[~is_leaf_pair]])
                    )
            rows, columns = np.nonzero(is_match)
            yield nodes[rows], right_children[columns]


def link_trees(
    left: CoverTree, right: CoverTree, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of the right points matching each left point, and connected component labels.

    Left points are indexed first, followed by right points. Each component is labelled with its lowest index.
    """
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_similar_node_pairs(left, right, threshold))
    )
    prefix_sums = lengths_to_offsets(weights[right.order])
    node_weights = prefix_sums[right.first + right.count] - prefix_sums[right.first]
    node_totals = np.bincount(left_nodes, node_weights[right_nodes], len(left.first))
    matched_left = np.flatnonzero(node_totals)
    matched_right = np.flatnonzero(np.bincount(right_nodes))
    n_left = len(left.order)
    totals = np.bincount(
        left.members(matched_left),
        np.repeat(node_totals[matched_left], left.count[matched_left]),
        n_left,
    )

    # All points in a matched node pair are connected, so one edge from each point to its centre is enough.
    edges = (
        (left.centre[left_nodes], n_left + right.centre[right_nodes]),
        (
            left.members(matched_left),
            np.repeat(left.centre[matched_left], left.count[matched_left]),
        ),
        (
            n_left + right.members(matched_right),
            n_left + np.repeat(right.centre[matched_right], right.count[matched_right]),
        ),
    )
    return totals.astype(np.int64), label_components(
        n_left + len(right.order), *map(np.concatenate, zip(*edges))
    )
