import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from riskpanel.llm import language_model, log_bilinear, queries
from riskpanel.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients

SMALL_SETTINGS = language_model.LanguageModelConfig(
    word_symbols=15, class_symbols=1, passes=2, cell_tokens=2_000, broadcast_words=30
)
WORD_CYCLE = "one two three four five".split()


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    return [
        *EDGE_CASE_TEXTS[:-1],
        *(prose(rng, 40) for _ in range(10)),
        " ".join(WORD_CYCLE * 1_000),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return language_model.train(
        with_conflicting_columns(documents(spark, training)), SMALL_SETTINGS
    )


def scores(spark, model, texts, ids=None):
    docs = with_conflicting_columns(documents(spark, texts, ids))
    return language_model.score_texts(docs, model).orderBy("doc_id").collect()


def test_noise_contrastive_gradients():
    rng = np.random.default_rng(9)
    unigram = np.arange(1, 6) / 15
    initial_weights = log_bilinear.init_weights(unigram, 3, rng)
    params = {
        name: rng.standard_normal(value.shape)
        for name, value in initial_weights.items()
    }
    examples = rng.integers(5, size=(3, 2, 4))
    noise = rng.integers(5, size=(2, 3))

    def loss(weights):
        total = 0.0
        for group, member in np.ndindex(2, 4):
            *context, target = examples[:, group, member]
            predicted = sum(
                weights["context"][s] @ m for s, m in zip(context, weights["position"])
            )
            logits = (
                weights["output"] @ predicted + weights["bias"] - np.log(3 * unigram)
            )
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[noise[group]]).sum()
            )
        return total / 8

    gradients = log_bilinear.noise_contrastive_gradients(
        params, examples, noise, unigram
    )
    assert_gradients(loss, params, gradients)


def test_symbol_probabilities_sum_to_one(model):
    prev2, prev1, target = np.indices([len(model.mass)] * 3).reshape(3, -1)
    log_probs = log_bilinear.Scorer(model.weights).log_probabilities(
        prev2, prev1, target
    )
    assert np.exp(log_probs).reshape(-1, len(model.mass)).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_word_probabilities_sum_to_class_probability(spark, model, training):
    counts = Counter(token for text in training for token in tokens(text) if token)
    frequent_words = set(
        model.lexicon.words[: 1 + SMALL_SETTINGS.word_symbols].to_pylist()
    )
    rare_words = [
        word.decode() for word in counts if word.decode() not in frequent_words
    ]
    total = sum(
        10**row.score for row in scores(spark, model, [*rare_words, "never-seen"])
    )
    rare_class = len(model.mass) - 1
    trigrams = np.array([[0, 0], [0, rare_class], [rare_class, 0]])
    expected = log_bilinear.Scorer(model.weights).log_probabilities(*trigrams).sum()
    assert math.log(total) == pytest.approx(expected, abs=1e-4)


def test_counts_and_base_scores_match_brute_force(spark, model, training):
    counts = Counter(token for text in training for token in tokens(text))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    texts = [*EDGE_CASE_TEXTS, "ONE Two unseen"]
    for text, row in zip(texts, scores(spark, model, texts), strict=True):
        frequencies = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((n + 1) / (model.tokens + len(counts) + 1)) for n in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(n > 0 for n in frequencies),
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0


def test_scores_match_brute_force(spark, model, training):
    def split_words(text):
        return [(token or b"").decode() for token in tokens(text)]

    counts = Counter(word for text in training for word in split_words(text))
    weights = model.weights
    frequent_words = model.lexicon.words[: 1 + SMALL_SETTINGS.word_symbols].to_pylist()
    class_total = 1 + sum(
        count + 1 for word, count in counts.items() if word not in frequent_words
    )
    texts = [*EDGE_CASE_TEXTS[:-1], "ONE Two unseen three"]
    for text, row in zip(texts, scores(spark, model, texts), strict=True):
        context, total = [0, 0], 0.0
        for word in split_words(text):
            symbol = (
                frequent_words.index(word)
                if word in frequent_words
                else len(frequent_words)
            )
            predicted = sum(
                weights["context"][s] @ m for s, m in zip(context, weights["position"])
            )
            exp_logits = np.exp(
                (weights["output"] @ predicted + weights["bias"]).astype(float)
            )
            in_class_prob = (
                1 if word in frequent_words else (counts[word] + 1) / class_total
            )
            total += math.log10(in_class_prob * exp_logits[symbol] / exp_logits.sum())
            context = [context[1], symbol]
        assert row.score == pytest.approx(total, rel=1e-4)


def test_score_depends_on_word_order(spark, model):
    forwards, backwards = scores(
        spark, model, [" ".join(WORD_CYCLE * 4), " ".join(WORD_CYCLE[::-1] * 4)]
    )
    assert forwards.score > forwards.base_score > backwards.score


def test_training_is_independent_of_partitioning_and_broadcast_limit(
    spark, model, training
):
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        docs = documents(spark, training).repartition(5)
        retrained = language_model.train(
            docs, replace(SMALL_SETTINGS, broadcast_words=1_000)
        )
    assert all(
        np.array_equal(retrained.weights[name], model.weights[name])
        for name in model.weights
    )


def test_duplicate_and_null_ids(spark, model):
    rows = scores(spark, model, ["a", "b c", "b c", "d"], [1, 1, 1, None])
    assert [(row.doc_id, row.n_tokens) for row in rows] == [(None, 2), (1, 3)]


def test_empty_tables(spark):
    empty_model = language_model.train(documents(spark, []), SMALL_SETTINGS)
    assert scores(spark, empty_model, []) == []
    [row] = scores(spark, empty_model, ["two words"])
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0


def test_outperforms_unigram_baseline_on_held_out_texts(spark, medium_data):
    held_out_df = queries.score_with_language_model(spark, medium_data).filter(
        "held_out"
    )
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )
