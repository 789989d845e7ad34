"""Text scoring with a log-bilinear language model trained on a full corpus.

Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. The network
predicts symbols: the end token, each of the most frequent words, and classes into which all other
words are hashed by prefix. A word's probability within its class comes from add-one smoothed corpus
counts, and each class reserves mass for an unseen word. Word probabilities therefore sum to one,
even though the vocabulary is a table of unbounded size.

Every token is used for training once. The corpus is hash-partitioned into shards (cells) of bounded
size. Each of a few passes trains on a subset of the shards in parallel and averages the resulting
weights. The result depends only on the data and the settings, not on the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm import log_bilinear
from riskpanel.llm.adam import Weights
from riskpanel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    mix64,
    ragged_indices,
)
from riskpanel.llm.documents import DOC_ID, TEXT, deduplicate_by_id
from riskpanel.llm.log_bilinear import CONTEXT_SIZE
from riskpanel.llm.tasks import map_slices
from riskpanel.llm.texts import (
    EncodedWords,
    to_list_array,
    split_words,
    to_ragged_bytes,
)
from riskpanel.operators.skew import disable_broadcast
from riskpanel.sources.scratch import materialize, scratch_scope

# Words are never empty, so the empty string can be the end token. Its symbol also pads contexts.
_END, _END_SYMBOL = "", 0

_MAX_FREQUENT_WORD_LENGTH = 64
_CLASS_BYTES = 3
_BLOCK_TOKENS = 4_096
_SLICE_BYTES = 4 * 2**20

# Weights are averaged as fixed-point integers in these units, so summation order does not matter.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training schedule.

    The counts of the ``broadcast_words`` most frequent words are broadcast, and the rest are looked
    up with a shuffle join. This setting affects only the query plan, not the results.
    """

    word_symbols: int = 767
    class_symbols: int = 256
    embedding: int = 16
    passes: int = 4
    cell_tokens: int = 2**20
    steps_per_cell: int = 200
    learning_rate: float = 0.02
    broadcast_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class _Lexicon:
    """The end token followed by the most frequent words, with their counts."""

    settings: LanguageModelConfig
    words: pa.Array
    counts: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def symbols(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        has_word_symbol = (indices >= 0) & (indices <= self.settings.word_symbols)
        return np.where(
            has_word_symbol, indices, _hash_to_class_symbols(words, self.settings)
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized word counts (``word``, ``n``), corpus totals and weights.

    ``mass`` holds, for each symbol, the sum of the add-one smoothed counts of its words.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    lexicon: _Lexicon
    mass: np.ndarray
    weights: Weights


def train(
    docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count and train on all tokens. Null text is treated as empty; duplicate rows each count."""
    texts = docs.select(F.col(DOC_ID).cast("long"), TEXT)
    count_words = partial(_count_words, settings=settings)
    schema = "word string, symbol int, n long"
    partial_counts = map_slices(texts.select(TEXT), count_words, schema, _SLICE_BYTES)
    vocabulary = materialize(
        partial_counts.groupBy("word", "symbol").agg(F.sum("n").alias("n"))
    )
    lexicon = _build_lexicon(vocabulary, settings)

    token_counts, distinct_counts = np.zeros(
        (2, 1 + settings.word_symbols + settings.class_symbols), np.int64
    )
    for symbol, n, num_words in (
        vocabulary.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    ):
        token_counts[symbol], distinct_counts[symbol] = n, num_words
    mass = token_counts + distinct_counts + 1
    top_counts = lexicon.counts[: 1 + settings.word_symbols]
    np.subtract.at(
        mass,
        _hash_to_class_symbols(lexicon.words[: len(top_counts)], settings),
        top_counts + (top_counts > 0),
    )
    mass[: len(top_counts)] += top_counts

    num_tokens = int(token_counts.sum())
    weights = _fit(texts, lexicon, mass / mass.sum(), num_tokens)
    return LanguageModel(
        vocabulary, num_tokens, int(distinct_counts.sum()), lexicon, mass, weights
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and two log10 probabilities per ``doc_id``.

    ``n_known`` counts the tokens seen in training. ``score`` comes from the model, and
    ``base_score`` from an add-one smoothed unigram baseline. Texts are never truncated; a null or
    empty text is scored as just the end token. Rows are deduplicated by id, including null ids,
    keeping the text that sorts last. Other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_id(docs.select(F.col(DOC_ID).cast("long"), TEXT))
    sc = docs.sparkSession.sparkContext
    lexicon = sc.broadcast(model.lexicon)
    scorer = sc.broadcast(log_bilinear.Scorer(model.weights))
    log_mass = np.log(model.mass)

    def score_symbols(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokens(batch[TEXT])
        indices = lexicon.value.places(words.distinct)
        stream, targets = _pad_symbols(
            lexicon.value.symbols(words.distinct, indices), words
        )
        prev2, prev1, current = (stream[targets - lag] for lag in (2, 1, 0))
        log_per_count = (
            scorer.value.log_probabilities(prev2, prev1, current) - log_mass[current]
        )
        counts = np.where(indices >= 0, lexicon.value.counts[indices], 0)
        sums = {
            "n_tokens": np.diff(words.bounds),
            "n_known": row_sums(np.sign(counts)[words.codes], words.bounds),
            "log_counts": row_sums(np.log10(counts + 1)[words.codes], words.bounds),
            "log_per_count": row_sums(log_per_count, words.bounds) / math.log(10),
        }
        return pa.record_batch({DOC_ID: batch[DOC_ID], **sums})

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_per_count double"
    symbol_scores = map_slices(texts, score_symbols, schema, _SLICE_BYTES)
    partial_scores = symbol_scores.unionByName(
        _join_rare_word_counts(texts, lexicon, model), allowMissingColumns=True
    )
    totals = partial_scores.groupBy(DOC_ID).agg(
        *(F.sum(name).alias(name) for name in symbol_scores.columns[1:])
    )
    log_total_mass = math.log10(model.tokens + model.distinct + 1)
    return totals.select(
        DOC_ID,
        "n_tokens",
        "n_known",
        (F.col("log_counts") - F.col("n_tokens") * log_total_mass).alias("base_score"),
        (F.col("log_counts") + F.col("log_per_count")).alias("score"),
    )


def _join_rare_word_counts(
    texts: DataFrame, lexicon: Broadcast, model: LanguageModel
) -> DataFrame:
    """Return one row per token that is in the vocabulary but not in the broadcast lexicon.

    Each slice of texts emits a word only once, so no word becomes a hot join key.
    """

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokens(batch[TEXT])
        is_rare = lexicon.value.places(words.distinct) < 0
        positions = np.flatnonzero(is_rare[words.codes])
        occurrences = np.sort(
            words.codes[positions].astype(np.int64) << 32
            | offsets_to_row_indices(words.bounds)[positions]
        )
        offsets = lengths_to_offsets(
            np.bincount(occurrences >> 32, minlength=len(is_rare))[is_rare]
        )
        doc_ids = to_list_array(
            batch[DOC_ID].take(occurrences.astype(np.int32)), offsets
        )
        return pa.record_batch(
            {"word": words.distinct.filter(is_rare), "users": doc_ids}
        )

    postings = map_slices(
        texts, build_postings, "word string, users array<long>", _SLICE_BYTES
    )
    return postings.join(disable_broadcast(model.vocabulary), "word").selectExpr(
        f"explode(users) AS {DOC_ID}", "1L AS n_known", "log10(n + 1) AS log_counts"
    )


def _tokens(texts: pa.Array) -> EncodedWords:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    offsets = words.bounds + np.arange(len(words.bounds))
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([_END])]), codes, offsets
    )


def _pad_symbols(
    symbols: np.ndarray, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol stream with each text left-padded, and the token positions within it."""
    stream = np.insert(
        symbols[words.codes], np.repeat(words.bounds[:-1], CONTEXT_SIZE), _END_SYMBOL
    )
    return stream, np.arange(len(words.codes)) + CONTEXT_SIZE * (
        offsets_to_row_indices(words.bounds) + 1
    )


def _hash_to_class_symbols(
    words: pa.Array, settings: LanguageModelConfig
) -> np.ndarray:
    data, offsets = to_ragged_bytes(words)
    key = np.zeros(len(words), np.uint64)
    for byte_index in range(_CLASS_BYTES):
        word_indices = np.flatnonzero(np.diff(offsets) > byte_index)
        key[word_indices] = (
            key[word_indices] << 8 | data[offsets[word_indices] + byte_index]
        )
    return (
        1
        + settings.word_symbols
        + (mix64(key) % settings.class_symbols).astype(np.int32)
    )


def _count_words(
    batch: pa.RecordBatch, settings: LanguageModelConfig
) -> pa.RecordBatch:
    words = _tokens(batch[TEXT])
    symbols = _hash_to_class_symbols(words.distinct, settings)
    counts = np.bincount(words.codes)
    return pa.record_batch({"word": words.distinct, "symbol": symbols, "n": counts})


def _build_lexicon(vocabulary: DataFrame, settings: LanguageModelConfig) -> _Lexicon:
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    lexicon_size = 1 + max(settings.broadcast_words, settings.word_symbols)
    # Pre-filter on an approximate count cutoff so that partitions do not each emit a full top-N.
    histogram = sorted(
        short_words.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
    )
    cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
    min_bits = next(
        (bits for (bits, _), num_words in cumulative if num_words >= lexicon_size), 1
    )
    candidates = short_words.filter(
        (F.col("n") >= 2 ** (min_bits - 1)) | (F.col("word") == _END)
    )
    top_words = (
        candidates.orderBy(F.col("word") != _END, F.desc("n"), "word")
        .limit(lexicon_size)
        .toArrow()
    )
    if not len(top_words):
        return _Lexicon(settings, pa.array([_END]), np.zeros(1, np.int64))
    return _Lexicon(
        settings, top_words["word"].combine_chunks(), top_words["n"].to_numpy()
    )


def _fit(
    texts: DataFrame, lexicon: _Lexicon, unigram: np.ndarray, num_tokens: int
) -> Weights:
    settings = lexicon.settings
    sc = texts.sparkSession.sparkContext
    rng = np.random.default_rng(settings.seed)
    weights = log_bilinear.init_weights(unigram, settings.embedding, rng)
    if not num_tokens:
        return weights
    num_shards = settings.passes * math.ceil(
        num_tokens / (settings.passes * settings.cell_tokens)
    )
    shard_id = F.pmod(F.xxhash64(DOC_ID, "part", "symbols"), F.lit(num_shards))
    num_steps = settings.passes * settings.steps_per_cell
    schedule = np.split(
        np.linspace(settings.learning_rate, 0, num_steps, False), settings.passes
    )
    split_batch = partial(_split_into_blocks, lexicon=sc.broadcast(lexicon))
    with scratch_scope():
        blocks = map_slices(
            texts, split_batch, "doc_id long, part long, symbols binary", _SLICE_BYTES
        )
        blocks = materialize(blocks.select(shard_id.alias("cell"), "symbols"))
        for pass_index, learning_rates in enumerate(schedule):
            pass_blocks = blocks.filter(F.col("cell") % settings.passes == pass_index)
            weights = _train_round(
                pass_blocks, weights, unigram, learning_rates, settings.seed
            )
    return weights


def _split_into_blocks(batch: pa.RecordBatch, lexicon: Broadcast) -> pa.RecordBatch:
    """Split each text's symbols into blocks, each prefixed with its preceding context."""
    words = _tokens(batch[TEXT])
    symbols = lexicon.value.symbols(
        words.distinct, lexicon.value.places(words.distinct)
    )
    stream, targets = _pad_symbols(symbols, words)
    text_indices, block_indices = ragged_indices(
        -(-np.diff(words.bounds) // _BLOCK_TOKENS)
    )
    first = words.bounds[text_indices] + block_indices * _BLOCK_TOKENS
    last = np.minimum(first + _BLOCK_TOKENS, words.bounds[text_indices + 1]) - 1
    blocks = [
        stream[start - CONTEXT_SIZE : end + 1].tobytes()
        for start, end in zip(targets[first], targets[last])
    ]
    return pa.record_batch(
        {
            DOC_ID: batch[DOC_ID].take(text_indices),
            "part": block_indices,
            "symbols": blocks,
        }
    )


def _train_round(
    blocks: DataFrame,
    weights: Weights,
    unigram: np.ndarray,
    learning_rates: np.ndarray,
    seed: int,
) -> Weights:
    """Train on each shard from the same initial weights, and average the results."""

    def train_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        data, offsets = to_ragged_bytes(rows["symbols"].combine_chunks().sort())
        stream = data.view(np.uint16)
        context_positions = offsets[:-1, None] // stream.itemsize + np.arange(
            CONTEXT_SIZE
        )
        targets = np.delete(np.arange(len(stream)), context_positions.ravel())
        rng = np.random.default_rng([seed, key[0].as_py()])
        trained = log_bilinear.run_gradient_descent(
            weights, stream, targets, unigram, learning_rates, rng
        )
        flat_weights = np.concatenate([value.ravel() for value in trained.values()])
        return pa.table({"units": [(flat_weights / _WEIGHT_UNIT).astype(np.int64)]})

    shard_weights = blocks.groupBy("cell").applyInArrow(
        train_shard, "units array<long>"
    )
    by_weight = shard_weights.select(
        F.posexplode("units").alias("place", "units")
    ).groupBy("place")
    mean = F.sum("units") / F.count("*") * _WEIGHT_UNIT
    mean_weights = (
        by_weight.agg(mean.alias("mean")).toArrow().sort_by("place")["mean"].to_numpy()
    )
    if not len(mean_weights):
        return weights
    parts = np.split(
        mean_weights.astype(np.float32),
        np.cumsum([value.size for value in weights.values()]),
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(weights.items(), parts)
    }
