"""Toxicity scoring with a bidirectional GRU and attention pooling, trained in NumPy.

Each input vector concatenates a word embedding with the word's max-pooled character n-gram
embeddings, which handle inflections and spelling variants. Texts are split into overlapping
windows, and a text's score is the maximum over its windows. Training mirrors this by alternating
between selecting each text's highest-scoring window and fitting the network to those windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm import gru
from riskpanel.llm.adam import Adam, Weights, sigmoid, scatter_add_rows
from riskpanel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
    ragged_indices,
)
from riskpanel.llm.documents import DOC_ID, TEXT, deterministic_sample, hash_uniform
from riskpanel.llm.tasks import apply_text_udf, slice_by_bytes
from riskpanel.llm.texts import EncodedWords, hash_texts, split_words
from riskpanel.llm.word_features import (
    HashedFeatures,
    hash_char_ngrams,
    select_features,
    tokenize_words,
)
from riskpanel.operators.ordering import first_row_per_group
from riskpanel.sources.scratch import materialize, scratch_scope

_INFERENCE_BATCH_WINDOWS = 512
_TRAIN_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.002
_INPUT_NOISE = 0.3


@dataclass(frozen=True)
class ToxicityConfig:
    """Model hyperparameters and training sample limits.

    At most ``sample_documents`` full texts and ``sample_bytes`` bytes are collected per class.
    Texts larger than ``long_text_bytes`` are taken last so that a few cannot exhaust the budget.
    """

    sample_documents: int = 2_500
    sample_bytes: int = 8 * 2**20
    long_text_bytes: int = 2**20
    window: int = 48
    stride: int = 40
    features: int = 20_000
    embedding: int = 8
    hidden: int = 12
    rounds: int = 3
    steps_per_round: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and leave no gap between windows"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Selected word and character n-gram features, with the embedding and network weights."""

    settings: ToxicityConfig
    words: HashedFeatures
    grams: HashedFeatures
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over windows, or 0 if it has no words."""
        windows = _Windows(self, tokenize_words(texts))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.text, windows.logits())
        return sigmoid(max_logits)


class _Windows:
    """Sliding windows over a batch of texts, with feature lookups for each distinct word."""

    def __init__(self, model: ToxicityModel, words: EncodedWords):
        self._model, self._words = model, words
        width = model.settings.window
        stride = model.settings.stride
        lengths = np.diff(words.bounds)
        last_start = np.maximum(lengths - width, 0)
        self.text, pos = ragged_indices(-(-last_start // stride) + (lengths > 0))
        self._starts = words.bounds[self.text] + np.minimum(
            pos * stride, last_start[self.text]
        )
        self._ends = words.bounds[self.text + 1]

        self._known, self._word_rows = model.words.table.find(
            hash_texts(words.distinct)
        )
        matches = []
        for word_idx, hashes in hash_char_ngrams(words.distinct):
            match_idx, ngram_rows = model.grams.table.find(hashes)
            matches.append((word_idx[match_idx], ngram_rows))
        word_idx, ngram_rows = map(np.concatenate, zip(*matches))
        self._gram_rows = ngram_rows[np.argsort(word_idx, kind="stable")]
        self._gram_bounds = lengths_to_offsets(
            np.bincount(word_idx, minlength=len(words.distinct) + 1)
        )

    def logits(self) -> np.ndarray:
        """Compute the logit for every window."""
        vectors = self._embed(np.arange(len(self._words.distinct) + 1))[0]
        logits = np.empty(len(self.text))
        for start in range(0, len(logits), _INFERENCE_BATCH_WINDOWS):
            batch_idx = slice(start, start + _INFERENCE_BATCH_WINDOWS)
            codes, mask = self._codes(batch_idx)
            inputs = vectors.take(codes, axis=0)
            logits[batch_idx] = gru.ForwardPass(
                self._model.weights, inputs, mask, tape=False
            ).logits
        return logits

    def gradients(
        self, batch_idx: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> Weights:
        """Compute mean log loss gradients for a batch of windows, adding Gaussian input noise."""
        weights = self._model.weights
        codes, mask = self._codes(batch_idx)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        vectors, (in_vocab_idx, word_rows), (ngram_word_idx, ngram_rows) = self._embed(
            unique_codes
        )
        inputs = vectors[inverse]
        inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        forward = gru.ForwardPass(weights, inputs, mask, tape=True)
        grads, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - labels) / len(labels)
        )
        d_word, d_pooled = np.hsplit(
            scatter_add_rows(inverse, d_inputs, len(unique_codes)), 2
        )
        is_max = (
            weights["grams"][ngram_rows] == np.hsplit(vectors, 2)[1][ngram_word_idx]
        )
        d_ngram = d_pooled[ngram_word_idx] * is_max
        grads["words"] = scatter_add_rows(
            word_rows, d_word[in_vocab_idx], len(weights["words"])
        )
        grads["grams"] = scatter_add_rows(ngram_rows, d_ngram, len(weights["grams"]))
        return grads

    def _codes(self, batch_idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes and a non-padding mask, both of shape ``(steps, windows)``.

        The padding code is one past the last distinct word.
        """
        positions = (
            self._starts[batch_idx] + np.arange(self._model.settings.window)[:, None]
        )
        mask = positions < self._ends[batch_idx]
        codes = self._words.codes.take(positions, mode="clip")
        return np.where(mask, codes, len(self._words.distinct)), mask

    def _embed(self, codes: np.ndarray) -> tuple[np.ndarray, tuple, tuple]:
        """Return input vectors for ascending ``codes``, and the embedding rows used for each."""
        weights = self._model.weights
        dim = self._model.settings.embedding
        _, in_vocab_idx, match_idx = np.intersect1d(
            codes, self._known, assume_unique=True, return_indices=True
        )
        ngram_word_idx, pos = ragged_indices(
            self._gram_bounds[codes + 1] - self._gram_bounds[codes]
        )
        word_rows = self._word_rows[match_idx]
        ngram_rows = self._gram_rows[self._gram_bounds[codes[ngram_word_idx]] + pos]
        starts = np.flatnonzero(pos == 0)
        vectors = np.zeros((len(codes), 2 * dim), np.float32)
        vectors[in_vocab_idx, :dim] = weights["words"][word_rows]
        vectors[ngram_word_idx[starts], dim:] = np.maximum.reduceat(
            weights["grams"][ngram_rows], starts
        )
        return vectors, (in_vocab_idx, word_rows), (ngram_word_idx, ngram_rows)


def train(
    docs: DataFrame, labels_df: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on a bounded, deterministic sample of documents labeled by ``labels_df.toxic``.

    Null ids, texts and labels are ignored. A document with multiple labels is toxic if any label is
    positive. All scores are close to 0 without toxic examples, and close to 1 without clean ones.
    """
    sample = _sample_training_data(docs, labels_df, settings)
    return fit(sample[TEXT].combine_chunks(), sample["toxic"].to_numpy(), settings)


def fit(
    texts: pa.Array, labels: np.ndarray, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on in-memory texts and binary (0 or 1) labels."""
    rng = np.random.default_rng(settings.seed)
    is_novel = _novel_text_mask(texts, labels)
    words = tokenize_words(texts.filter(is_novel))
    labels = labels[is_novel].astype(np.float32)
    # Arrow's pool retains the memory used for tokenization; release it so that NumPy can use it.
    pa.default_memory_pool().release_unused()
    features = dict(
        zip(("words", "grams"), select_features(words, labels, settings.features))
    )
    network = gru.init_weights(2 * settings.embedding, settings.hidden, rng)
    # Initialize embeddings from feature evidence so attention finds predictive words immediately.
    embeddings = {
        name: np.outer(feature_set.evidence, np.full(settings.embedding, 0.3)).astype(
            np.float32
        )
        for name, feature_set in features.items()
    }
    model = ToxicityModel(settings, *features.values(), network | embeddings)
    windows = _Windows(model, words)
    is_toxic = labels[windows.text] == 1
    if is_toxic.all() or not is_toxic.any():
        network["output_bias"][:] = 10 if is_toxic.any() else -10
        return model

    param_groups = [(network, Adam(network), _LEARNING_RATE)]
    param_groups.append((embeddings, Adam(embeddings), _EMBEDDING_LEARNING_RATE))
    is_top_window = np.ones(len(is_toxic), bool)
    n_steps = settings.rounds * settings.steps_per_round
    for step in range(n_steps):
        if step and step % settings.steps_per_round == 0:
            order = np.lexsort((-windows.logits(), windows.text))
            is_top_window[order] = positions_in_runs(windows.text) == 0
        strata = (
            is_toxic & is_top_window,
            is_toxic & is_top_window,
            ~is_toxic & is_top_window,
            ~is_toxic,
        )
        n_per_stratum = _TRAIN_BATCH_WINDOWS // len(strata)
        batch_idx = np.concatenate(
            [rng.choice(np.flatnonzero(mask), n_per_stratum) for mask in strata]
        )
        grads = windows.gradients(batch_idx, labels[windows.text[batch_idx]], rng)
        for weights, optimizer, lr in param_groups:
            optimizer.step(
                {name: grads[name] for name in weights}, lr * (1 - step / n_steps)
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``).

    Texts are scored without truncation; null or blank texts score 0. Duplicate rows are preserved,
    empty input produces empty output, and no shuffle is required.
    """
    scored_df = docs.withColumn("score", _score(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    score_col = unique_column_name(docs, "score")
    scored_df = docs.withColumn(score_col, _score(docs.sparkSession, model))
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )


def _sample_training_data(
    docs: DataFrame, labels_df: DataFrame, settings: ToxicityConfig
) -> pa.Table:
    """Collect documents in id-hash order, up to the per-class document and byte limits."""
    labels_by_doc = labels_df.filter(F.col("toxic").isNotNull()).groupBy(DOC_ID)
    doc_labels_df = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    text_bytes = F.octet_length(TEXT)
    seed = settings.seed
    texts_df = docs.select(DOC_ID, TEXT).filter(text_bytes <= settings.sample_bytes)
    sort_keys = (
        F.col("bytes") > settings.long_text_bytes,
        hash_uniform(DOC_ID, seed),
        DOC_ID,
    )
    with scratch_scope():
        matched_df = materialize(
            doc_labels_df.join(docs.select(DOC_ID), DOC_ID, "left_semi")
        )
        clean_df, toxic_df = (
            deterministic_sample(
                df, DOC_ID, settings.sample_documents, df.count(), seed
            )
            for df in (matched_df.filter("toxic = 0"), matched_df.filter("toxic = 1"))
        )
        sample_df = first_row_per_group(
            texts_df.join(F.broadcast(clean_df.union(toxic_df)), DOC_ID),
            [DOC_ID],
            [TEXT],
        )
        sample_df = materialize(sample_df.withColumn("bytes", text_bytes))
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy(*sort_keys)
        )
        budget_df = sample_df.select(
            DOC_ID, (cumulative_bytes <= settings.sample_bytes).alias("fits")
        )
        return (
            sample_df.join(F.broadcast(budget_df.filter("fits")), DOC_ID)
            .toArrow()
            .sort_by(DOC_ID)
        )


def _novel_text_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts in the same class.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    seen = np.zeros(0, np.uint64)
    is_novel = np.zeros(len(texts), bool)
    for chunk in slice_by_bytes(texts):
        shingles, offsets = split_words(texts[chunk]).shingles(5)
        text_idx = offsets_to_row_indices(offsets)
        keys, first_idx = np.unique(
            shingles + labels[chunk].astype(np.uint64)[text_idx], return_index=True
        )
        is_new = np.searchsorted(seen, keys) == np.searchsorted(seen, keys, "right")
        n_new_shingles = np.bincount(
            text_idx[first_idx[is_new]], minlength=len(offsets) - 1
        )
        is_novel[chunk] = 2 * n_new_shingles >= np.diff(offsets)
        seen = np.sort(np.concatenate([seen, keys[is_new]]))
    return is_novel
