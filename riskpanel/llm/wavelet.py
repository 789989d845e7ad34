"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard of token ids.

There is one bit plane per id bit, most significant first. Between planes the ids are stably
partitioned, zero bits first. Rank queries traverse the planes top-down, select queries bottom-up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from riskpanel.llm.arrays import lengths_to_offsets

# Full planes are processed in blocks of this many bits so that each block fits in the CPU cache.
_BLOCK = 2**16


class BitPlane:
    """Bits packed into little-endian 64-bit words, with a lazily built rank directory."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        self.zeros = length - int(np.bitwise_count(self._words).sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack bits, padding so that the position one past the end is addressable."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    def bits(self, start: int, end: int) -> np.ndarray:
        """Unpack the bits in ``[start, end)``. ``start`` must be byte-aligned."""
        data = self._words.view(np.uint8)[start // 8 : (end + 7) // 8]
        return np.unpackbits(data, count=end - start, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        ones = self._ones_before
        prefix_counts = ones if bit else 64 * np.arange(len(ones)) - ones
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        positions = 64 * word_indices
        ranks = ranks - prefix_counts[word_indices]
        for half in (32, 16, 8, 4, 2, 1):
            lower_counts = np.bitwise_count(words & np.uint64(2**half - 1))
            in_upper_half = ranks >= lower_counts
            positions = positions + half * in_upper_half
            ranks = ranks - lower_counts * in_upper_half
            words = np.where(in_upper_half, words >> half, words)
        return positions

    def follow(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ids that supports access, count and locate queries without decoding."""

    def __init__(self, planes: Sequence[BitPlane], length: int):
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        planes = []
        for level in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = ids & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            blocks = [
                slice(start, start + _BLOCK) for start in range(0, len(ids) + 1, _BLOCK)
            ]
            ids = np.concatenate(
                [
                    ids[block].compress(mask[block])
                    for mask in (~bits, bits)
                    for block in blocks
                ]
            )
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting each plane's partitioning, bottom-up."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            zero_ids = ids[: plane.zeros]
            one_ids = ids[plane.zeros :] | (1 << level)
            ids = np.empty_like(ids)
            for start in range(0, self.length, _BLOCK):
                block = ids[start : start + _BLOCK]
                bits = plane.bits(start, start + len(block))
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                block[zeros], zero_ids = zero_ids[: len(zeros)], zero_ids[len(zeros) :]
                block[ones], one_ids = one_ids[: len(ones)], one_ids[len(ones) :]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token id."""
        return len(self._final_range(token_id))

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        final_range = self._final_range(token_id)
        positions = np.arange(final_range.start, final_range.stop)
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool(token_id >> level & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _final_range(self, token_id: int) -> range:
        """Return the contiguous range that a token id occupies after the last plane."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.follow(bool(token_id >> level & 1), bounds)
        return range(*bounds)
