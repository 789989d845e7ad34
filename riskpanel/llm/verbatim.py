"""Exact multi-pattern matching of many short items in a single pass over texts.

Items are stored in a byte trie. All candidate start positions traverse it together, one level at a
time, and are discarded when there is no matching edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from riskpanel.llm.arrays import GOLDEN_GAMMA, HashKeyIndex, lengths_to_offsets

# This byte never occurs in UTF-8, so a match cannot span two texts.
_TEXT_TERMINATOR = b"\xfe"

_IS_ALNUM_BYTE = np.array([bytes([byte]).isalnum() for byte in range(256)])


class ItemTrie:
    """Finds all exact item matches that do not split a run of ASCII letters and digits.

    For example, "cat" does not match in "catalogue", while scripts written without spaces match
    anywhere. Empty items never match.
    """

    def __init__(self, items: Sequence[bytes]):
        self._levels: list[tuple[HashKeyIndex, dict[int, list[int]]]] = []
        data = np.frombuffer(b"".join(items), np.uint8)
        lengths = np.fromiter(map(len, items), np.int64)
        offsets = lengths_to_offsets(lengths)
        nodes = np.zeros(len(items), np.int64)
        for depth in range(lengths.max(initial=0)):
            active_items = np.flatnonzero(lengths > depth)
            edges = _edge_keys(nodes[active_items], data[offsets[active_items] + depth])
            edges, nodes[active_items] = np.unique(edges, return_inverse=True)
            terminals: dict[int, list[int]] = {}
            for item_index in np.flatnonzero(lengths == depth + 1).tolist():
                terminals.setdefault(int(nodes[item_index]), []).append(item_index)
            self._levels.append((HashKeyIndex(edges), terminals))

    def copies(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield each matching (text index, item index) pair once."""
        if not self._levels:
            return
        data = np.frombuffer(_TEXT_TERMINATOR.join([*texts, b""]), np.uint8)
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        is_alnum = _IS_ALNUM_BYTE[data]
        is_boundary = ~(is_alnum & np.roll(is_alnum, 1))
        positions = np.flatnonzero(is_boundary)
        nodes = np.zeros(len(positions), np.int64)
        for edges, terminals in self._levels:
            matched, nodes = edges.find(_edge_keys(nodes, data[positions]))
            positions = positions[matched] + 1
            is_full_match = is_boundary[positions] & np.isin(nodes, list(terminals))
            text_indices = offsets.searchsorted(positions[is_full_match], "right") - 1
            for pair in np.unique(text_indices << 32 | nodes[is_full_match]).tolist():
                yield from (
                    (pair >> 32, item_index)
                    for item_index in terminals[pair & 0xFFFFFFFF]
                )


def _edge_keys(nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hash each (node, byte) pair. The multiplier is odd, so distinct edges never collide."""
    return (nodes << 8 | data).astype(np.uint64) * GOLDEN_GAMMA
