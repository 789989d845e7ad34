"""Approximate substring matching with the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step
emits the current byte, and a random bit indexed by the step and that byte decides whether the walk
advances. After an edit, the walks over two copies diverge until they resynchronise, so a small edit
distance becomes a small Hamming distance. An LSH key samples some coordinates of the embedding.
Mismatches come in bursts, so each key draws its coordinates from one contiguous segment.

Items are grouped into power-of-two size classes. For each class, texts are split into overlapping
windows of about that size, while items are embedded from every offset, so that one offset aligns
with each window inside a copy. Every verbatim copy is therefore found. A collision is kept only if
the text is similar to the surrounding 64 bytes of the item. For edited copies, independent
embeddings are added until calibration trials on the class's own items, filtered in the same way,
reach the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from string import ascii_lowercase

import numpy as np

from riskpanel.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ragged_indices
from riskpanel.llm.item_pieces import ItemPieces

# Longer items are covered by several windows of this size.
_MAX_SIZE_CLASS = 256
_WINDOWS_PER_SIZE = 3
_SEGMENT_STEPS = 24
_SAMPLED_STEPS = 16
_WINDOWS_PER_BATCH = 16_384
_COLLISIONS_PER_BATCH = 2**18
_CALIBRATION_TRIALS = 1_000
_MAX_EMBEDDINGS = 200

# Log2 of the minimum number of bits per key in a table's bitmap filter.
_FILTER_BITS_LOG = 5
_PIECE_BITS = 28
_KEY_FACTOR, _PART_FACTOR = np.uint32(divmod(GOLDEN_GAMMA, 2**32))

# Terminator bytes that never occur in UTF-8. A walk never advances past either, which pads its
# embedding; they differ so that text padding never matches item padding.
_TEXT_END, _ITEM_END = b"\xfe", b"\xff"


class _PackedStrings:
    """Byte strings concatenated into one buffer, each followed by a terminator."""

    def __init__(self, strings: Sequence[bytes], terminator: bytes):
        self.data = np.frombuffer(terminator.join([*strings, b""]), np.uint8)
        self.bounds = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)

    def windows(self, stride: int) -> np.ndarray:
        """Return window start offsets, spaced ``stride`` bytes apart within each string."""
        string_idx, window_idx = ragged_indices(
            -(-(np.diff(self.bounds) - 1) // stride)
        )
        return self.bounds[string_idx] + window_idx * stride

    def string_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each buffer position."""
        return self.bounds.searchsorted(positions, "right") - 1


class CgkEmbedding:
    """A random CGK embedding of ``width``-byte windows, with its sampled coordinates."""

    def __init__(self, width: int, rng: np.random.Generator):
        # A walk advances on every other step, on average.
        advance_bits = rng.integers(0, 2, (2 * width, 256), np.uint8)
        advance_bits[:, [ord(_TEXT_END), ord(_ITEM_END)]] = 0
        self._coins = [row.tobytes() for row in advance_bits]
        # Steps are sampled in blocks, and each pair of adjacent blocks forms a segment.
        self._part = max(min(_SEGMENT_STEPS, width) // 2, 1)
        blocks = range(2 * width // self._part)
        self._samples = [
            rng.permutation(self._part)[: _SAMPLED_STEPS // 2] for _ in blocks
        ]

    def embed(
        self, strings: _PackedStrings, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's window embeddings (one row per step) and the positions reached."""
        embedded = np.empty((self._part, len(starts)), np.uint8)
        positions = starts.copy()
        advance_tables = iter(self._coins)
        for _ in self._samples:
            for row, advance_table in zip(embedded, advance_tables):
                strings.data.take(positions, out=row, mode="clip")
                positions += np.frombuffer(
                    row.tobytes().translate(advance_table), np.uint8
                )
            yield embedded, positions

    def keys(
        self, strings: _PackedStrings, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the LSH key and midpoint position of every segment, per batch of windows."""
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            starts = windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            hashes = np.empty((len(self._samples), len(starts)), np.uint32)
            positions = np.empty(hashes.shape, np.int64)
            for block, (embedded, end_positions) in enumerate(
                self.embed(strings, starts)
            ):
                row, positions[block] = hashes[block], end_positions
                row[:] = block << 8
                for step in self._samples[block]:
                    row += embedded[step]
                    row *= _KEY_FACTOR
            yield (hashes[:-1] * _PART_FACTOR + hashes[1:]).ravel(), positions[
                :-1
            ].ravel()


class _LshTable:
    """A lookup table from one embedding's LSH keys to the item pieces that produced them.

    A bitmap over the keys' leading bits rejects most misses before the binary search.
    """

    def __init__(
        self, embedding: CgkEmbedding, items: _PackedStrings, pieces: ItemPieces
    ):
        self._walk = embedding
        key_batches = embedding.keys(items, items.windows(1))
        packed = (
            keys.astype(np.uint64) << 32 | pieces.around[positions]
            for keys, positions in key_batches
        )
        entries = _sorted_unique(np.concatenate([*map(_sorted_unique, packed)]))
        self._keys = (entries >> 32).astype(np.uint32)
        self._pieces = entries.astype(np.int32)
        self._shift = max(32 - len(entries).bit_length() - _FILTER_BITS_LOG, 0)
        slots = self._keys >> self._shift
        self._occupied = np.zeros(2 ** (32 - self._shift) // 8, np.uint8)
        np.bitwise_or.at(self._occupied, slots >> 3, 1 << (slots & 7).astype(np.uint8))

    def collisions(
        self, texts: _PackedStrings, windows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of bit-packed (text position, item piece) pairs that share an LSH key."""
        for keys, positions in self._walk.keys(texts, windows):
            slots = keys >> self._shift
            bits = self._occupied.take(slots >> 3) >> (slots.astype(np.uint8) & 7)
            candidates = np.flatnonzero((bits & 1).view(bool))
            starts = self._keys.searchsorted(keys[candidates])
            present = self._keys.take(starts, mode="clip") == keys[candidates]
            matched = candidates[present]
            starts = starts[present]
            match_idx, entry_idx = ragged_indices(
                self._keys.searchsorted(keys[matched], "right") - starts
            )
            yield positions[matched[match_idx]] << _PIECE_BITS | self._pieces[
                starts[match_idx] + entry_idx
            ]


class _SizeGroup:
    """The items of one size class, with enough LSH tables to reach the target recall."""

    def __init__(
        self, items: list[bytes], size: int, edit_rate: float, target: float, seed: int
    ):
        rng = np.random.default_rng([seed, size])
        self.stride = max(size // _WINDOWS_PER_SIZE, 1)
        self.tables: list[_LshTable] = []
        self._pieces = ItemPieces(items, edit_rate)
        packed_items = _PackedStrings(items, _ITEM_END)
        source_idx = rng.integers(len(items), size=_CALIBRATION_TRIALS)
        copies = [
            _apply_random_edits(items[i].decode()[: 2 * size], edit_rate, rng)
            for i in source_idx
        ]
        shifted = [b" " * rng.integers(self.stride) + copy for copy in copies]
        trials = _PackedStrings(shifted, _TEXT_END)
        detected = np.zeros(_CALIBRATION_TRIALS, bool)
        while not self.tables or detected.mean() < target:
            if len(self.tables) == _MAX_EMBEDDINGS:
                raise ValueError(
                    f"a recall of {target} is out of reach at {edit_rate:.0%} edits"
                )
            embedding = CgkEmbedding(max(size - self.stride, 1), rng)
            self.tables.append(_LshTable(embedding, packed_items, self._pieces))
            for trial_idx, item_idx, _ in self.hits(trials, self.tables[-1:]):
                detected[trial_idx[source_idx[trial_idx] == item_idx]] = True
        self.recall = detected.mean()

    def hits(
        self, texts: _PackedStrings, tables: list[_LshTable]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, item indices and offsets of collisions passing the similarity filter."""
        windows = texts.windows(self.stride)
        pending = []
        count = 0
        for collisions in chain(
            *(table.collisions(texts, windows) for table in tables)
        ):
            pending.append(collisions)
            count += len(collisions)
            if count >= _COLLISIONS_PER_BATCH:
                yield self._screened(texts, pending)
                pending, count = [], 0
        if pending:
            yield self._screened(texts, pending)

    def _screened(
        self, texts: _PackedStrings, collisions: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        positions, pieces = np.divmod(
            _sorted_unique(np.concatenate(collisions)), 2**_PIECE_BITS
        )
        is_similar = self._pieces.resemble(pieces, texts.data, positions)
        text_idx = texts.string_at(positions[is_similar])
        return (
            text_idx,
            self._pieces.item[pieces[is_similar]],
            positions[is_similar] - texts.bounds[text_idx],
        )


class ItemIndex:
    """An LSH index calibrated to ``target`` recall on copies randomly edited at ``edit_rate``."""

    def __init__(
        self, items: Sequence[bytes], edit_rate: float, target: float, seed: int = 0
    ):
        sizes = np.array(
            [min(1 << len(item).bit_length() - 1, _MAX_SIZE_CLASS) for item in items]
        )
        self._groups = []
        for size in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == size)
            group = _SizeGroup(
                [items[i] for i in members], size, edit_rate, target, seed
            )
            self._groups.append((members, group))

    def candidates(self, texts: Sequence[bytes]) -> dict[tuple[int, int], list[int]]:
        """Map each colliding (text index, item index) pair to its text offsets in ascending order."""
        hits = [np.empty((0, 3), np.int64)]
        packed_texts = _PackedStrings(texts, _TEXT_END)
        for members, group in self._groups:
            group_hits = group.hits(packed_texts, group.tables)
            hits += [
                np.c_[text_idx, members[item_idx], offset]
                for text_idx, item_idx, offset in group_hits
            ]
        offsets: dict[tuple[int, int], list[int]] = {}
        for text_idx, item_idx, offset in np.unique(
            np.concatenate(hits), axis=0
        ).tolist():
            offsets.setdefault((text_idx, item_idx), []).append(offset)
        return offsets


def _sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster here than hash-based ``np.unique``."""
    return np.unique_counts(numbers).values


def _apply_random_edits(item: str, edit_rate: float, rng: np.random.Generator) -> bytes:
    """Return a copy of ``item`` with random character insertions, deletions and substitutions.

    Edits use distinct positions and are never no-ops; otherwise the effective rate would fall
    below ``edit_rate``.
    """
    chars = list(item)
    alphabet = sorted({*item, *ascii_lowercase})
    for position in rng.permutation(len(item))[: int(edit_rate * len(item))]:
        old_char = item[position]
        new_char = alphabet[alphabet.index(old_char) - rng.integers(1, len(alphabet))]
        chars[position] = (new_char + old_char, "", new_char)[rng.integers(3)]
    return "".join(chars).encode()


def substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum edit distance between ``item`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999), which stores one column of the distance matrix
    as two bit vectors: its positive and negative vertical deltas.
    """
    if item in text:
        return 0
    char_masks: dict[str, int] = {}
    for row, char in enumerate(item):
        char_masks[char] = char_masks.get(char, 0) | 1 << row
    full_mask = (1 << len(item)) - 1
    last_row_bit = 1 << len(item) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(item)
    for char in text:
        match_or_neg = char_masks.get(char, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_row_bit:
            distance += 1
        elif h_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return min_distance
