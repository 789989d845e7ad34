"""Vectorised filtering of hash collisions by the edit distance of the surrounding 64 bytes.

Short LSH keys find near-duplicates with few walks, but also collide wherever a text shares two or
three words with an item. Comparing the full item at every collision would take far longer than the
hashing. The bit vector for a 64-byte piece fits in one machine word, so Myers's bit-parallel
algorithm can advance thousands of comparisons per array operation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from riskpanel.llm.arrays import ragged_indices

PIECE_WIDTH = 64

# Bytes are compared modulo this, which keeps the lookup tables small and can only lower a distance.
_CLASSES = 64

# Edits are unevenly distributed, so each piece's proportional edit budget is scaled by this factor.
_SLACK = 1.6

_COMPARISON_BATCH_SIZE = 8_192


class ItemPieces:
    """An index of each item's distinct pieces, taken with a sliding window at 50% overlap.

    Attributes:
        item: the item index of each piece.
        around: the index of the piece centred closest to each position in the concatenated items,
            where each item is followed by one extra byte.
    """

    def __init__(self, items: Sequence[bytes], edit_rate: float):
        piece_to_id: dict[tuple[int, bytes], int] = {}
        nearest_pieces = [np.zeros(0, np.uint32)]
        for item_id, item in enumerate(items):
            last_start = max(len(item) - PIECE_WIDTH, 0)
            starts = np.append(np.arange(0, last_start, PIECE_WIDTH // 2), last_start)
            contents = (item[start : start + PIECE_WIDTH] for start in starts)
            item_piece_ids = [
                piece_to_id.setdefault((item_id, content), len(piece_to_id))
                for content in contents
            ]
            midpoints = (starts[:-1] + starts[1:] + PIECE_WIDTH) // 2
            nearest_pieces.append(
                np.array(item_piece_ids, np.uint32)[
                    midpoints.searchsorted(np.arange(len(item) + 1))
                ]
            )
        self.around = np.concatenate(nearest_pieces)
        self.item = np.array([item_id for item_id, _ in piece_to_id], np.int64)
        self._lengths = np.array([len(content) for _, content in piece_to_id], np.int64)
        self._allowed = np.floor(_SLACK * edit_rate * self._lengths)

        # A piece's last byte always maps to the top bit. Unused low bits match any byte.
        piece_ids, positions = ragged_indices(self._lengths)
        padding = (PIECE_WIDTH - self._lengths).astype(np.uint64)
        self._rows_of = np.repeat((np.uint64(1) << padding) - 1, _CLASSES)
        byte_classes = (
            np.frombuffer(b"".join(content for _, content in piece_to_id), np.uint8)
            % _CLASSES
        )
        bits = np.uint64(1) << padding[piece_ids] + positions.astype(np.uint64)
        np.bitwise_or.at(self._rows_of, piece_ids * _CLASSES + byte_classes, bits)

    def resemble(
        self, piece_ids: np.ndarray, data: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether each piece has a match in ``data`` within its edit budget.

        The search covers ``PIECE_WIDTH`` bytes on either side of the corresponding position.
        """
        distances = np.empty(len(piece_ids), np.int64)
        for start in range(0, len(piece_ids), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            distances[batch] = self.distances(
                piece_ids[batch], data, positions[batch] - PIECE_WIDTH, 2 * PIECE_WIDTH
            )
        return distances <= self._allowed[piece_ids]

    def distances(
        self, piece_ids: np.ndarray, data: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return each piece's minimum edit distance to any substring of its search window.

        Each window covers ``length`` bytes of ``data`` from the corresponding start.
        """
        min_distance = self._lengths[piece_ids].astype(np.uint64)
        table_offsets = piece_ids * _CLASSES
        distance = min_distance.copy()
        vert_pos = ~np.uint64(0) << PIECE_WIDTH - min_distance
        vert_neg = np.zeros_like(min_distance)
        for step in range(length):
            byte_classes = data.take(starts + step, mode="clip") % _CLASSES
            match_or_neg = self._rows_of.take(table_offsets + byte_classes) | vert_neg
            diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            distance += (horiz_pos >> PIECE_WIDTH - 1) - (horiz_neg >> PIECE_WIDTH - 1)
            np.minimum(min_distance, distance, out=min_distance)
            horiz_pos <<= 1
            vert_pos = horiz_neg << 1 | ~(diag_zero | horiz_pos)
            vert_neg = horiz_pos & diag_zero
        return min_distance
