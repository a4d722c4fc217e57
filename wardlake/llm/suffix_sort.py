"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the suffixes at
positions in a difference cover are ranked in advance. For any two suffixes, some shift of less than one
period moves both to sampled positions, so a comparison needs one period of bytes and one pair of ranks
regardless of the length of their common prefix. The suffix array can therefore be built one block at a
time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import mark_run_starts, offsets_to_parent_indices, run_offsets

PERIOD = 57
# A perfect difference set: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)
SUFFIXES_PER_BLOCK = 1 << 16

# Maps the difference between two positions to a residue of the first at which both positions are sampled.
_COVER_RESIDUE_BY_DIFFERENCE = np.array(
    [
        next(a for a in DIFFERENCE_COVER if (a + diff) % PERIOD in DIFFERENCE_COVER)
        for diff in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def _find_tied_positions(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to a group with more than one member."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


class SuffixSorter:
    """Sorts the suffixes of a byte array. A suffix sorts before any longer suffix that it is a prefix of."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate((data, np.zeros(3 * PERIOD, np.uint8)))
        self._heads = sliding_window_view(padded, PERIOD).view(f"S{PERIOD}")[:, 0]
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            np.add.outer(
                np.arange(0, len(data) + PERIOD, PERIOD), DIFFERENCE_COVER
            ).ravel()
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then resolve ties by prefix doubling."""
        prefixes, size = self._heads[sample], len(sample)
        order = np.argsort(prefixes, kind="stable")
        is_group_start = mark_run_starts(prefixes[order])
        ranks = np.empty(size, np.int64)
        stride = len(DIFFERENCE_COVER)
        while True:
            ranks[order] = np.cumsum(is_group_start)
            tied_indices = _find_tied_positions(is_group_start)
            if not len(tied_indices):
                return ranks
            tied = order[tied_indices]
            next_ranks = np.where(
                tied + stride < size, ranks[np.minimum(tied + stride, size - 1)], -tied
            )
            keys = ranks[tied] * (2 * size + 1) + next_ranks
            key_order = np.argsort(keys)
            order[tied_indices], is_group_start[tied_indices] = tied[
                key_order
            ], mark_run_starts(keys[key_order])
            stride *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def _break_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        shift = (_COVER_RESIDUE_BY_DIFFERENCE[(right - left) % PERIOD] - left) % PERIOD
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _before(self, positions: np.ndarray, splitter: int) -> np.ndarray:
        prefixes = self._heads[positions]
        splitter_prefix = self._heads[splitter : splitter + 1]
        is_before = prefixes < splitter_prefix
        is_tied = prefixes == splitter_prefix
        is_before[is_tied] = self._break_tie(positions[is_tied], splitter) < 0
        return is_before

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then resolve ties with a vectorized quicksort on the sample ranks."""
        prefixes = self._heads[positions]
        order = np.argsort(prefixes, kind="stable")
        positions = positions[order]
        is_group_start = mark_run_starts(prefixes[order])
        while len(tied_indices := _find_tied_positions(is_group_start)):
            tied = positions[tied_indices]
            offsets = run_offsets(np.cumsum(is_group_start[tied_indices]))
            group_ids = offsets_to_parent_indices(offsets)
            pivots = tied[self._random.integers(offsets[:-1], offsets[1:])]
            keys = 3 * group_ids + self._break_tie(tied, pivots[group_ids])
            key_order = np.argsort(keys, kind="stable")
            positions[tied_indices], is_group_start[tied_indices] = tied[
                key_order
            ], mark_run_starts(keys[key_order])
        return positions

    def blocks(
        self, positions: np.ndarray, block_size: int = SUFFIXES_PER_BLOCK
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive blocks, partitioning oversized ones on random splitters."""
        pending = [positions]
        while pending:
            block = pending.pop()
            if len(block) > block_size:
                splitter = self._random.choice(block)
                chunks = np.array_split(block, len(block) // block_size)
                is_before = np.concatenate(
                    [self._before(chunk, splitter) for chunk in chunks]
                )
                pending += [block[~is_before], block[is_before]]
            elif len(block):
                yield self._sort(block)


def mark_repeated_windows(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte window also occurs at another of the positions.

    Equal windows are adjacent in the suffix array, so only neighbours need to be compared.
    """
    windows = sliding_window_view(data, length).view(f"S{length}")[:, 0]
    is_repeated = np.zeros(len(data), bool)
    previous_suffix = positions[:0]
    for block in SuffixSorter(data).blocks(positions):
        sorted_positions = np.concatenate((previous_suffix, block))
        sorted_windows = windows[sorted_positions]
        is_equal = sorted_windows[1:] == sorted_windows[:-1]
        is_repeated[sorted_positions[1:][is_equal]] = is_repeated[
            sorted_positions[:-1][is_equal]
        ] = True
        previous_suffix = block[-1:]
    return is_repeated[positions]
