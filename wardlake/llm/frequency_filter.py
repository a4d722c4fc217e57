"""A log-frequency Bloom filter that stores approximate counts in a few bits each.

See Talbot and Osborne, "Randomised Language Modelling for Statistical Machine Translation" (2007). Each
count is quantised to a level equal to its bit length. A key is inserted once for every level up to its
own, and a lookup probes successive levels until one is missing. A level may be overestimated, with
geometrically decreasing probability, but is never underestimated.

The filter consists of independently built shards. A key's address holds its shard id in the upper 32 bits
and a fingerprint in the lower 32.
"""

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import mix64, concat_ranges

# With five bits set within one 64-bit word, 12 bits per entry give a false positive rate of about 1%.
BITS_PER_ENTRY, _BITS_SET = 12, 5
_MAX_LEVEL = 63


def compute_addresses(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the filter addresses of well-mixed 64-bit keys."""
    return (
        (keys >> 32) * np.uint64(n_shards) >> 32 << 32 | keys & np.uint64(0xFFFFFFFF)
    ).view(np.int64)


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _compute_bit_positions(
    fingerprints: np.ndarray, level: np.ndarray | int, n_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return each entry's word index within its shard and its bit mask within that word."""
    hashes = mix64((fingerprints | (level + 1) << 32).view(np.uint64))
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * bit & np.uint64(63))
    return (hashes >> 32).view(np.int64) * n_words >> 32, masks


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, sized to fit its entries. Counts for duplicate fingerprints are summed."""
    unique_fingerprints, inverse = np.unique(
        fingerprints.astype(np.uint32), return_inverse=True
    )
    levels = np.frexp(np.bincount(inverse, counts))[1]
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(
        words,
        *_compute_bit_positions(
            np.repeat(unique_fingerprints, levels).astype(np.int64),
            concat_ranges(0, levels),
            len(words),
        )
    )
    return words


class FrequencyFilter(NamedTuple):
    """Concatenated shard bit arrays and their offsets. Every shard has at least one 64-bit word."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, addresses: np.ndarray) -> np.ndarray:
        """Return the level of each address, or 0 if it is not in the filter."""
        levels = np.zeros(len(addresses), np.int8)
        shard_sizes = np.diff(self.offsets)
        active_indices = np.arange(len(addresses))
        for level in range(_MAX_LEVEL):
            shard_ids = addresses >> 32
            word_indices, masks = _compute_bit_positions(
                addresses & 0xFFFFFFFF, level, shard_sizes[shard_ids]
            )
            is_present = (
                self.words[self.offsets[shard_ids] + word_indices] & masks == masks
            )
            active_indices = active_indices[is_present]
            addresses = addresses[is_present]
            if not len(active_indices):
                break
            levels[active_indices] = level + 1
        return levels
