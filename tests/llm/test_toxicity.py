import random

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import gru, queries, toxicity
from riskpanel.llm.texts import hash_texts
from riskpanel.llm.word_features import hash_char_ngrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.llm.gradients import assert_gradients

SETTINGS = toxicity.ToxicityConfig(steps_per_round=50)

# Synthetic insults: one stem with several suffixes.
INSULTS = ["grobnak", "grobnaks", "grobnaking"]


def insulting(rng, length):
    tokens = words(rng, length)
    for _ in range(1 + length // 50):
        tokens.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    texts = [
        (prose if n % 4 else insulting)(rng, rng.randint(5, 150)) for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(241)),
        (0, 0),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]))
    return toxicity.train(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), SETTINGS
    )


def test_network_gradients():
    rng = np.random.default_rng(6)
    shapes = {name: value.shape for name, value in gru.init_weights(3, 4, rng).items()}
    shapes["x"] = 5, 2, 3
    params = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    d_weights, d_inputs = gru.ForwardPass(
        params, params["x"], mask, tape=True
    ).gradients(d_logits)
    assert_gradients(
        lambda p: gru.ForwardPass(p, p["x"], mask, tape=False).logits @ d_logits,
        params,
        d_weights | {"x": d_inputs},
    )


def reference_score(model, text):
    """Return the maximum toxicity probability over all windows, using an unbatched GRU."""
    weights, config = model.weights, model.settings
    zero_rows = [np.zeros(config.embedding)]

    def embed(word):
        ngram_hashes = np.concatenate(
            [keys for _, keys in hash_char_ngrams(pa.array([word]))]
        )
        word_rows = weights["words"][
            np.isin(model.words.table.keys, hash_texts(pa.array([word])))
        ]
        ngram_rows = weights["grams"][np.isin(model.grams.table.keys, ngram_hashes)]
        return np.concatenate(
            [np.max([*rows] or zero_rows, axis=0) for rows in (word_rows, ngram_rows)]
        )

    def run_gru(inputs, direction):
        state = np.zeros(config.hidden)
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    vectors = [embed(word) for word in text.split()]
    logits = []
    last_start = max(len(vectors) - config.window, 0)
    for start in [*range(0, last_start, config.stride), last_start]:
        window = vectors[start : start + config.window]
        padded = window + [0 * window[0]] * (config.window - len(window))
        states = np.hstack([[*run_gru(padded, 0)], [*run_gru(padded[::-1], 1)][::-1]])[
            : len(window)
        ]
        attention = np.exp(states @ weights["attention"])
        logits.append(attention @ states @ weights["output"] / attention.sum())
    return 1 / (1 + np.exp(-max(logits) - weights["output_bias"][0]))


def test_scores_match_reference_implementation(model):
    rng = random.Random(9)
    texts = [
        make_text(rng, length)
        for length in (1, 47, 48, 49, 200)
        for make_text in (prose, insulting)
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_long_texts_fill_remaining_sample_budget(spark):
    texts = [*["x" * 1_200] * 8, "short", "x" * 8_001]
    labels_df = spark.range(len(texts)).selectExpr("id AS doc_id", "1 AS toxic")
    config = toxicity.ToxicityConfig(sample_bytes=8_000, long_text_bytes=1_000)
    sample = toxicity._sample_training_data(documents(spark, texts), labels_df, config)
    assert sorted(map(len, sample["text"].to_pylist())) == [5, *[1_200] * 6]


def test_detects_insult_at_any_position_in_long_text(model):
    clean = words(random.Random(7), 5_003)
    texts = [
        " ".join([*clean[:pos], "Grobnak!", *clean[pos:]])
        for pos in (0, 47, 48, 2_500, 5_003)
    ]
    scores = model.score(pa.array([" ".join(clean), *texts]))
    assert scores[0] < 0.5 <= scores[1:].min()


def test_char_ngrams_generalise_to_unseen_word_form(model):
    assert model.score(pa.array(["thing grobnakish erst"]))[0] >= 0.5


def test_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "grobnak", "grobnak"]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = toxicity.score_toxicity(docs, model).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert [row.score for row in rows[:4]] == [0.0] * 4
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-2]


def test_empty_tables_and_single_class_training(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    empty_model = toxicity.train(documents(spark, []), labels_df)
    assert empty_model.score(pa.array(["any text"]))[0] < 0.01
    assert (
        toxicity.fit(pa.array(["grobnak"]), np.array([1])).score(pa.array(["any"]))[0]
        > 0.99
    )
    assert toxicity.score_toxicity(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_df = (
        queries.score_toxicity(spark, medium_data)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    recall_df = (
        held_out_df.selectExpr("toxic", "int(predicted = toxic) AS hit")
        .groupBy("toxic")
        .avg("hit")
    )
    assert min(recall for _, recall in recall_df.collect()) >= 0.8
