"""Feature selection for the words and character n-grams that a text classifier embeds.

A label applies to a whole text, though only a few of its words may explain it. A network that
embeds every word tends to overfit by memorizing the texts. Features are therefore kept only if they
are frequent, or have a significant positive association with the label after correcting for
multiple testing.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.arrays import (
    GOLDEN_GAMMA,
    HashKeyIndex,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from riskpanel.llm.texts import EncodedWords, hash_texts, split_words, to_ragged_bytes

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# N-gram lengths are in bytes. Longer n-grams are extracted only as word prefixes and suffixes.
_SHORTEST_GRAM = 3
_LONGEST_INNER_GRAM = 5
_LONGEST_AFFIX = 10

_NUM_COMMON_WORDS = 200
_CONFIDENCE_Z_SCORE = 3.0


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _PUNCTUATION
    ).dictionary_encode()
    return EncodedWords(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.bounds
    )


def hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for the n-grams of the space-padded words, once per length."""
    data, offsets = to_ragged_bytes(pc.binary_join_element_wise("", words, "", " "))
    lengths = np.diff(offsets)
    word_ids = offsets_to_row_indices(offsets).astype(np.int32)
    rolling_hashes = np.zeros(len(data) + 1, np.uint64)
    for size in range(1, _LONGEST_AFFIX + 1):
        rolling_hashes = rolling_hashes[:-1]
        rolling_hashes += data[size - 1 :]
        rolling_hashes *= GOLDEN_GAMMA
        if size > _LONGEST_INNER_GRAM:
            starts = np.r_[
                offsets[:-1][lengths >= size], offsets[1:][lengths > size] - size
            ]
            yield word_ids[starts], rolling_hashes[starts]
        elif size >= _SHORTEST_GRAM:
            within_word = word_ids[: len(rolling_hashes)] == word_ids[size - 1 :]
            yield word_ids[size - 1 :][within_word], rolling_hashes[within_word]


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed features, each with a conservative estimate of its log odds ratio for the label."""

    table: HashKeyIndex
    evidence: np.ndarray


def select_features(
    words: EncodedWords, labels: np.ndarray, limit: int
) -> tuple[HashedFeatures, HashedFeatures]:
    """Select up to ``limit`` words and up to ``limit`` character n-grams from labelled texts."""
    vocab_size = max(len(words.distinct), 1)
    text_ids, word_ids = np.divmod(
        np.unique_counts(
            offsets_to_row_indices(words.bounds) * vocab_size + words.codes
        ).values,
        vocab_size,
    )
    doc_freq, positive_freq = (
        np.bincount(word_ids, weights, len(words.distinct))
        for weights in (None, labels[text_ids])
    )
    base_rate = (positive_freq.sum() + 1) / (doc_freq.sum() + 2)

    def select_candidates(
        word_indices: np.ndarray, keys: np.ndarray, num_common: int
    ) -> tuple[np.ndarray, ...]:
        word_indices = word_indices[np.argsort(keys)]
        keys, key_counts = np.unique_counts(keys)
        totals, positives = (
            row_sums(freq[word_indices], lengths_to_offsets(key_counts))
            for freq in (doc_freq, positive_freq)
        )
        log_odds = _significant_log_odds(positives, totals, base_rate)
        is_selected = log_odds > 0
        is_selected[
            np.argsort(-totals, kind="stable")[:num_common] if num_common else []
        ] = True
        return keys[is_selected], log_odds[is_selected]

    word_candidates = [
        select_candidates(
            np.arange(len(doc_freq)), hash_texts(words.distinct), _NUM_COMMON_WORDS
        )
    ]
    ngram_candidates = [
        select_candidates(*ngrams, 0) for ngrams in hash_char_ngrams(words.distinct)
    ]
    return _select_top_features(word_candidates, limit), _select_top_features(
        ngram_candidates, limit
    )


def _significant_log_odds(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return Wilson lower-bound log odds ratios, or 0 unless a Bonferroni-corrected G-test passes."""
    rate = np.clip(positives / totals, 1e-9, 1 - 1e-9)
    kl_divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    z2_over_n = _CONFIDENCE_Z_SCORE**2 / totals
    lower_bound = (
        rate + z2_over_n / 2 - np.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    odds_ratio = np.maximum(
        lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate, 1
    )
    return np.log(odds_ratio) * (totals * kl_divergence > math.log(len(totals) + 1))


def _select_top_features(
    candidates: list[tuple[np.ndarray, ...]], limit: int
) -> HashedFeatures:
    keys, log_odds = map(np.concatenate, zip(*candidates))
    top_indices = np.argsort(-log_odds, kind="stable")[:limit]
    keys, first_indices = np.unique(keys[top_indices], return_index=True)
    return HashedFeatures(HashKeyIndex(keys), log_odds[top_indices][first_indices])
