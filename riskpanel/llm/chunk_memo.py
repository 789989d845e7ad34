"""Count tokens and locate token boundaries using cached summaries of content-defined chunks.

A token is a word with its leading ASCII whitespace, or the trailing whitespace of a text. A rolling
hash splits texts at boundaries that depend only on the immediately preceding bytes, so a passage
produces the same chunks wherever it appears. Each distinct chunk is summarised once. Prefix sums
over the summaries locate a given token, and only the chunk containing it is rescanned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskpanel.llm.arrays import lengths_to_offsets, mix64, ragged_indices
from riskpanel.llm.texts import as_list, to_binary_array, to_ragged_bytes

SHORTEST_CHUNK = 64
USUAL_CHUNK = 512
LONGEST_CHUNK = 8_192

# The Gear hash (Xia et al., 2014) shifts left by one bit per byte and adds a random value for that
# byte, so its 32 bits depend only on the last 32 bytes.
_GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_WINDOW = 32
_HASHED_AT_ONCE = 2**16

# Per-chunk summary. A chunk's last byte may also end a token, depending on the next chunk.
_SUMMARY = np.dtype(
    [
        ("inner_ends", "i4"),
        ("chars", "i2"),
        ("opens_with_space", "?"),
        ("closes_in_word", "?"),
    ]
)

# Approximate memory overhead of a Python dict entry, excluding the bytes of its key.
_ENTRY_BYTES = 128


def compute_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split a ragged array of texts into chunks of 1 to ``LONGEST_CHUNK`` bytes."""
    candidate_batches = [np.zeros(1, np.int64)]
    for start in range(0, len(data), _HASHED_AT_ONCE):
        overlap = min(start, _WINDOW)
        hashes = _GEAR.take(data[start - overlap : start + _HASHED_AT_ONCE])
        for span in (1, 2, 4, 8, 16):
            hashes[span:] += hashes[:-span] << span
        candidate_batches.append(
            start + 1 + np.flatnonzero(hashes[overlap:] < 2**32 // USUAL_CHUNK)
        )
    candidates = np.concatenate(candidate_batches)
    boundaries = np.union1d(
        candidates[1:][np.diff(candidates) >= SHORTEST_CHUNK], text_offsets
    )
    chunk_idx, split_idx = ragged_indices(-(-np.diff(boundaries) // LONGEST_CHUNK))
    return np.append(boundaries[chunk_idx] + split_idx * LONGEST_CHUNK, len(data))


class ChunkCache:
    """A two-generation cache of chunk summaries, limited to about ``capacity`` bytes.

    Entries are keyed by chunk content, so a summary is reused only on an exact byte match. Once the
    new generation exceeds half the capacity, it replaces the old generation, which is evicted. A
    hit in the old generation promotes the entry to the new one, so shared chunks stay cached.
    """

    def __init__(self, capacity: int):
        self.hits = self.misses = 0
        self._capacity, self._used = capacity, 0
        self._newer: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def summaries(self, chunks: pa.Array) -> np.ndarray:
        """Return one summary per chunk, scanning only the chunks that are not cached."""
        keys = as_list(chunks)
        newer = self._newer
        older = self._older
        new_keys = [key for key in dict.fromkeys(keys) if key not in newer]
        uncached = [key for key in new_keys if key not in older]
        newer.update((key, older[key]) for key in new_keys if key in older)
        newer.update(
            zip(
                uncached,
                _summarise_chunks(pa.array(uncached, pa.binary()))
                .view(np.int64)
                .tolist(),
            )
        )
        result = np.fromiter(map(newer.get, keys), np.int64, len(keys)).view(_SUMMARY)
        self.hits, self.misses = self.hits + len(keys) - len(
            uncached
        ), self.misses + len(uncached)
        self._used += sum(map(len, new_keys)) + _ENTRY_BYTES * len(new_keys)
        if 2 * self._used > self._capacity:
            self._older = newer if self._used <= self._capacity else {}
            self._newer, self._used = {}, 0
        return result


class ChunkedTexts:
    """Non-null texts split into chunks, with cumulative token and character counts."""

    def __init__(self, texts: pa.Array, cache: ChunkCache):
        data, offsets = to_ragged_bytes(texts)
        chunk_offsets = compute_chunk_offsets(data, offsets)
        self._chunks = to_binary_array(data, chunk_offsets)
        self._first_chunks = chunk_offsets.searchsorted(offsets)
        summaries = cache.summaries(self._chunks)
        ends_token = summaries["closes_in_word"] & np.roll(
            summaries["opens_with_space"], -1
        )
        ends_token[self._first_chunks[self._first_chunks > 0] - 1] = True
        self._tokens_before = lengths_to_offsets(summaries["inner_ends"] + ends_token)
        self._chars_before = lengths_to_offsets(summaries["chars"].astype(np.int64))

    def token_counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self._tokens_before[self._first_chunks])

    def chars_of_first(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``tokens[i]`` tokens of each text ``i``."""
        first_chunk = self._first_chunks[:-1][tokens > 0]
        target_token = self._tokens_before[first_chunk] + tokens[tokens > 0]
        target_chunk = self._tokens_before.searchsorted(target_token) - 1
        data, offsets = to_ragged_bytes(self._chunks.take(target_chunk))
        ends = np.union1d(_find_inner_word_ends(_is_space(data), offsets), offsets)
        end = ends[
            ends.searchsorted(offsets[:-1])
            + target_token
            - self._tokens_before[target_chunk]
        ]
        char_counts = np.zeros(len(tokens), np.int64)
        full_chunk_chars = (
            self._chars_before[target_chunk] - self._chars_before[first_chunk]
        )
        char_counts[tokens > 0] = full_chunk_chars + _count_chars_between(
            data, offsets[:-1], end
        )
        return char_counts


def _summarise_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = to_ragged_bytes(chunks)
    is_space = _is_space(data)
    summaries = np.empty(len(chunks), _SUMMARY)
    summaries["inner_ends"] = np.diff(
        _find_inner_word_ends(is_space, offsets).searchsorted(offsets)
    )
    summaries["chars"] = _count_chars_between(data, offsets[:-1], offsets[1:])
    summaries["opens_with_space"] = is_space[offsets[:-1]]
    summaries["closes_in_word"] = ~is_space[offsets[1:] - 1]
    return summaries


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") < 5)


def _find_inner_word_ends(is_space: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions where whitespace follows a word, excluding chunk boundaries."""
    follows_word = np.zeros(len(is_space) + 1, bool)
    follows_word[1:-1] = is_space[1:] & ~is_space[:-1]
    follows_word[offsets] = False
    return np.flatnonzero(follows_word)


def _count_chars_between(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count code points per byte range by their leading bytes, so a chunk may end mid-character."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        ends
        - starts
        - (continuations.searchsorted(ends) - continuations.searchsorted(starts))
    )
