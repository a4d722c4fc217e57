"""T-occurrence search over an inverted index of sets, using DivideSkip.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
A set that appears in T of a query's posting lists appears in at least T - L of them after excluding the
L longest. Only those short lists are merged, using a heap. The resulting candidates are then looked up
in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

from wardlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Cost of a binary search relative to merging, as measured in the paper. Determines the number of long lists.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 4096


def min_candidate_size(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum size of a set similar to one of ``size``, which is also their minimum overlap."""
    return -(-size * threshold.numerator // threshold.denominator)


def required_overlap(
    size: int, other_size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the minimum overlap for sets of the given sizes to reach the Jaccard similarity threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def merge_skip(
    posting_lists: list[list[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` in ascending order for values in at least ``min_count`` of the sorted lists."""
    heap = [
        (values[0], list_index, 0)
        for list_index, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_index, position in popped:
            values = posting_lists[list_index]
            position = bisect_left(values, target, position)
            if position < len(values):
                heappush(heap, (values[position], list_index, position))


class SetIndex:
    """An inverted index over sets, each with a group label and an id assigned in ascending order of size.

    ``link`` merges groups. It skips sets that are already in the query's group, which avoids quadratic
    cost on large clusters of near-duplicates.
    """

    def __init__(
        self,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
    ):
        self.labels = labels.copy()
        self._threshold = threshold
        self._sizes = np.diff(offsets)
        self._elements, list_indices = np.unique(values, return_inverse=True)
        # All posting lists share one sorted array: each posting is encoded as its list's base plus the set id.
        self._postings = np.sort(
            list_indices * len(labels) + offsets_to_parent_indices(offsets)
        )

    def _probe(
        self,
        size: int,
        candidates: np.ndarray,
        counts: np.ndarray,
        long_list_bases: np.ndarray,
    ) -> np.ndarray:
        """Probe the long posting lists and return the candidates that reach their required overlap."""
        missing = (
            required_overlap(size, self._sizes[candidates], self._threshold) - counts
        )
        while True:
            can_match = missing <= len(long_list_bases)
            candidates = candidates[can_match]
            missing = missing[can_match]
            if not (missing > 0).any():
                return candidates
            batch_size = _PROBE_BATCH_SIZE // len(candidates)
            probe_keys = long_list_bases[:batch_size, None] + candidates
            long_list_bases = long_list_bases[batch_size:]
            missing -= (
                self._postings.take(
                    np.searchsorted(self._postings, probe_keys), mode="clip"
                )
                == probe_keys
            ).sum(0)

    def _matches(
        self, size: int, list_bases: np.ndarray, low: int, high: int, label: int | None
    ) -> Iterator[np.ndarray]:
        """Yield batches of set ids in ``[low, high)`` that match the query, excluding sets with ``label``."""
        if low >= high:
            return
        starts = np.searchsorted(self._postings, list_bases + low)
        lengths = np.searchsorted(self._postings, list_bases + high) - starts
        by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        min_overlap = required_overlap(size, int(self._sizes[low]), self._threshold)
        if len(by_length) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        short_lists, long_lists = np.split(by_length, [len(by_length) - n_long])

        set_ids = self._postings[
            concat_ranges(starts[short_lists], lengths[short_lists])
        ] % len(self.labels)
        in_other_group = self.labels[set_ids] != label
        offsets, set_ids = (
            lengths_to_offsets(in_other_group)[
                lengths_to_offsets(lengths[short_lists])
            ].tolist(),
            set_ids[in_other_group].tolist(),
        )
        merged = merge_skip(
            [set_ids[start:end] for start, end in zip(offsets, offsets[1:])],
            min_overlap - n_long,
        )
        batch_size = 4
        while candidates := list(islice(merged, batch_size)):
            matches = self._probe(size, *np.array(candidates).T, list_bases[long_lists])
            if len(matches):
                yield matches
            batch_size = min(2 * batch_size, 256)

    def _scope(
        self, query: np.ndarray, below: int | None
    ) -> tuple[np.ndarray, int, int]:
        """Return the bases of the query's posting lists and the range of set ids that pass the size filter."""
        size, threshold = len(query), self._threshold
        low = np.searchsorted(self._sizes, min_candidate_size(size, threshold))
        high = np.searchsorted(
            self._sizes[:below],
            size * threshold.denominator // threshold.numerator,
            "right",
        )
        list_indices = np.searchsorted(self._elements, query)
        return (
            list_indices[self._elements.take(list_indices, mode="clip") == query]
            * len(self.labels),
            low,
            high,
        )

    def similar(self, query: np.ndarray) -> list[int]:
        """Return the ids of all sets similar to ``query``."""
        list_bases, low, high = self._scope(query, None)
        return [
            set_id
            for batch in self._matches(len(query), list_bases, low, high, None)
            for set_id in batch.tolist()
        ]

    def link(
        self, query: np.ndarray, label: int, below: int | None = None
    ) -> list[int]:
        """Assign ``label`` to every group containing a set similar to ``query``, and return their previous labels.

        If ``below`` is given, only sets with a lower id are searched.
        """
        list_bases, low, high = self._scope(query, below)
        merged_labels = []
        while len(
            matches := next(self._matches(len(query), list_bases, low, high, label), ())
        ):
            matched_labels = np.unique(self.labels[matches])
            self.labels[np.isin(self.labels, matched_labels)] = label
            merged_labels += matched_labels.tolist()
            low = matches[-1] + 1
        return merged_labels
