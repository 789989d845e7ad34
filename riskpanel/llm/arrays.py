"""NumPy helpers for ragged arrays and 64-bit keys.

A ragged array is a flat array with ``offsets``: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(sorted_values))
    run_starts = indices.copy()
    run_starts[1:][sorted_values[1:] == sorted_values[:-1]] = 0
    return indices - np.maximum.accumulate(run_starts)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys with the bijective SplitMix64 mixing function."""
    keys = keys + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        keys ^= keys >> shift
        keys *= multiplier
    keys ^= keys >> 31
    return keys


class HashKeyIndex:
    """An index over unique, ascending hash keys, optimized for lookups that mostly miss.

    A bitmap of key prefixes filters out most misses before the binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 5, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in ``query_keys`` and in ``self.keys``."""
        candidates = np.flatnonzero(
            self._occupied.take((query_keys >> self._shift).view(np.int64))
        )
        key_indices = np.searchsorted(self.keys, query_keys[candidates])
        is_match = self.keys.take(key_indices, mode="clip") == query_keys[candidates]
        return candidates[is_match], key_indices[is_match]
