import random
from collections import Counter
from string import ascii_lowercase

import pytest

from riskpanel.llm import language, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)

PROFILE_SIZE = 40


def build_ngram_profile(texts):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c if c.isalpha() else " " for c in (text or "").lower()
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
            )
    del counts[" "]
    ordered = sorted(counts, key=lambda gram: (-counts[gram], gram))
    return {gram: rank for rank, gram in enumerate(ordered[:PROFILE_SIZE])}


def closest(text, profiles):
    text_ranks = build_ngram_profile([text])
    if not text_ranks:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[gram] - text_ranks[gram]) if gram in ranks else PROFILE_SIZE
                for gram in text_ranks
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (PROFILE_SIZE * len(text_ranks))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [(prose(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(5)]


def learn(spark, labelled_texts, size=PROFILE_SIZE):
    texts, labels = zip(*labelled_texts)
    return language.train_profiles(documents(spark, texts, languages=labels), size=size)


def test_matches_brute_force_out_of_place_distance(spark, training):
    profiles = learn(
        spark, [*training, ("unlabelled", None), (None, "north"), ("123", "digits")]
    )
    expected = {
        lang: build_ngram_profile(t for t, label in training if label == lang)
        for lang in SYLLABLES
    }
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in training), training[0][0]]
    result_df = language.identify_languages(
        with_conflicting_columns(documents(spark, texts)), profiles
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    for row in rows:
        assert (row.lang_pred, row.score) == pytest.approx(closest(row.text, expected))
        assert row.found == "mine"


def test_ties_are_broken_alphabetically(spark):
    profiles = learn(spark, [("same words", "second"), ("same words", "first")])
    assert profiles.closest("same words") == ("first", 1.0)


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, training):
    docs = with_conflicting_columns(
        documents(spark, [training[0][0], None, "42", "совсем другой"])
    )
    filtered_df = language.keep_known_languages(docs, learn(spark, training, size=600))
    assert filtered_df.collect() == docs.filter("doc_id = 0").collect()


def test_filter_drops_unknown_latin_script_languages_and_keeps_clean_texts(
    spark, small_data
):
    # The gibberish and the Finnish passage are synthetic test data.
    rng = random.Random(3)
    gibberish = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(count))
        for count in (10, 100, 1_000)
    ]
    finnish = (
        "Aamulla lähdimme kävelemään järven rantaan, koska sää oli kaunis ja aurinko paistoi "
        "kirkkaasti metsän yllä. Illalla lämmitimme saunan ja söimme yhdessä kalakeittoa."
    )
    clean_df = spark.read.parquet(f"{small_data}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_df = documents(
        spark, [*gibberish, finnish], [-1, -2, -3, -4], [None, "en", None, "es"]
    )
    docs = clean_df.union(unknown_df)
    filtered_df = language.keep_known_languages(docs, language.train_profiles(docs))
    assert sorted(filtered_df.collect()) == sorted(clean_df.collect())


def test_low_scoring_language_uses_its_own_threshold(spark, training):
    # Synthetic language with an alphabet so large that few of a text's n-grams are in the profile.
    rng = random.Random(4)
    alphabet = [chr(0x4E00 + n) for n in range(3_000)]
    cjk_samples = [("".join(rng.choices(alphabet, k=200)), "wide") for _ in range(40)]
    docs = documents(spark, [text for text, _ in training + cjk_samples])
    profiles = learn(spark, training + cjk_samples[:30], size=600)
    assert language.keep_known_languages(docs, profiles).collect() == docs.collect()


def test_filter_keeps_texts_mixing_two_known_languages(spark, training):
    rng = random.Random(5)
    mixed_texts = [
        f"{prose(rng, 80, a)} {prose(rng, 80, b)}" for a in SYLLABLES for b in SYLLABLES
    ]
    filtered_df = language.keep_known_languages(
        documents(spark, mixed_texts), learn(spark, training, size=600)
    )
    assert filtered_df.count() == len(mixed_texts)


def test_empty_tables(spark):
    empty_profiles = language.train_profiles(documents(spark, []))
    assert empty_profiles.closest("any text") == ("und", 0.0)
    assert (
        language.identify_languages(documents(spark, []), empty_profiles).collect()
        == []
    )


def test_filter_without_labels_keeps_all_texts_containing_letters(spark, caplog):
    docs = documents(spark, ["some words", None, "42", "другие слова"])
    filtered_df = language.keep_known_languages(docs, language.train_profiles(docs))
    assert [row.doc_id for row in filtered_df.collect()] == [0, 3]
    assert "no language was learned" in caplog.text


def test_held_out_accuracy(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/documents.parquet")
    held_out_df = (
        queries.predict_languages(spark, small_data)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.95
