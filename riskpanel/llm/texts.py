"""Word splitting and dictionary encoding for Arrow text batches.

Dictionary encoding lets callers process each distinct word once. Inputs must not contain nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from riskpanel.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, ragged_indices

_MAX_CACHED_WORD_LENGTH = 48

# Possible second-to-last bytes of a UTF-8 encoded non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged array of ``(bytes, offsets)``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_list(texts.cast(pa.binary()))), np.uint64
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts: a ragged array of word ``codes`` that index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, with ``offsets`` marking text boundaries."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    def expand(self, packed: list[bytes], dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its packed values and return a ragged array, one row per text."""
        data, word_offsets = to_ragged_bytes(
            pa.array(packed, pa.large_binary()).take(self.codes)
        )
        return data.view(dtype), word_offsets[self.bounds] // np.dtype(dtype).itemsize

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash every ``width``-word shingle. Shorter texts yield one shingle, empty texts none."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        # Zero-pad each text so that shingles of short texts do not extend into the next text.
        pad_indices = np.repeat(self.bounds[1:], width)
        padded = np.insert(hash_texts(self.distinct)[self.codes], pad_indices, 0)
        hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)]
        text_idx, pos = ragged_indices(counts)
        return mix64(
            hashes[self.bounds[text_idx] + width * text_idx + pos]
        ), lengths_to_offsets(counts)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, discarding the whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    n_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return EncodedWords.of(words.filter(non_empty), offsets - n_empty_before)


def split_at_word_starts(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> EncodedWords:
    """Split texts before each byte flagged in ``is_word_start``, preserving all bytes."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def split_pretokens(texts: pa.Array) -> EncodedWords:
    """Split texts into short chunks of whole pre-tokens, which BPE encodes independently.

    Splits occur at the start of whitespace, and between a letter and a period or comma. Standard
    byte-level and word-level BPE split patterns never match across either boundary.
    """
    data, offsets = to_ragged_bytes(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    multibyte_idx = np.flatnonzero(is_word_start[2:] & (data[1:-1] >= 0x80))
    is_word_start[
        multibyte_idx[np.isin(data[multibyte_idx], _UNICODE_SPACE_BYTES)] + 2
    ] = False
    return split_at_word_starts(data, offsets, is_word_start)


class WordCache:
    """Caches the results of an expensive per-word function for up to ``capacity`` short words."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, object] = {}

    def __call__(self, distinct_words: pa.Array) -> list:
        words = as_list(distinct_words)
        cache = self._known
        results = list(map(cache.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(misses, self._compute([words[i] for i in misses])):
            results[i] = result
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(min(len(cache), len(cache) + len(misses) - self._capacity)):
            cache.popitem()
        for i in misses[: self._capacity]:
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                cache[words[i]] = results[i]
        return results
