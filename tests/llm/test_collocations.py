import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskpanel.llm import phrase_counts, queries, queries_sql
from riskpanel.llm.collocations import (
    CollocationConfig,
    split_score_expr,
    mine_collocations,
)
from riskpanel.llm.phrase_counts import ShardingConfig, count_phrases
from riskpanel.llm.transducers import END_LABEL, WeightedSequences, Transducer, union
from tests.helpers import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

WEIGHTS_STRATEGY = st.dictionaries(
    st.text("abc", min_size=1, max_size=4), st.integers(1, 2**31)
)


def build_transducer(weights):
    alphabet = sorted(set("".join(weights)))
    paths = np.full((4, len(weights)), END_LABEL, np.int32)
    for column, sequence in enumerate(weights):
        paths[: len(sequence), column] = [alphabet.index(letter) for letter in sequence]
    symbols = pa.array(alphabet, pa.binary())
    counts = np.array([*weights.values()], np.int64)
    return Transducer.from_bytes(
        Transducer.build(WeightedSequences.of(symbols, paths, counts)).to_bytes()
    )


def entries_to_list(entries):
    decoded_paths = [path.decode() for path in entries.spelled().to_pylist()]
    return list(zip(decoded_paths, entries.weights.tolist()))


def reference_counts(texts, languages, max_words):
    counts = Counter()
    for text, language in zip(texts, languages):
        language = "und" if language is None else language
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[language, *words[start:end]] += 1
    return counts


def reference_collocations(texts, languages, rule):
    counts = reference_counts(texts, languages, rule.max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key) > 2 and freq >= rule.min_count
    }
    nested = {
        (language, *words[start:end])
        for (language, *words), freq in candidates.items()
        for start in range(len(words))
        for end in range(start, len(words) + (start > 0))
        if 100 * freq >= rule.nested_percent * counts[language, *words[start:end]]
    }
    by_language = {}
    for language, *words in candidates.keys() - nested:
        freq, total_words = counts[language, *words], counts[language,]
        splits = range(1, len(words))
        split_counts = [
            (counts[language, *words[:k]], counts[language, *words[k:]]) for k in splits
        ]
        scores = [10**6 * freq * freq // (left * right) for left, right in split_counts]
        row = (
            " ".join(words),
            freq,
            *split_counts[scores.index(min(scores))],
            total_words,
            min(scores),
        )
        by_language.setdefault(language, []).append(row)
    return sorted(
        (language, rank, *row)
        for language, rows in by_language.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= rule.top
    )


@given(st.lists(WEIGHTS_STRATEGY, min_size=1, max_size=4))
def test_union_sums_weights_in_sorted_order(weight_maps):
    total = sum(map(Counter, weight_maps), Counter())
    assert entries_to_list(
        union([build_transducer(weights) for weights in weight_maps])
    ) == sorted(total.items())


@given(WEIGHTS_STRATEGY, WEIGHTS_STRATEGY)
def test_compose_multiplies_weights_of_common_sequences(left, right):
    expected = sorted(
        (path, left[path] * right[path]) for path in left.keys() & right.keys()
    )
    assert (
        entries_to_list(build_transducer(left).compose(build_transducer(right)))
        == expected
    )


def test_common_suffixes_share_states():
    weights = {
        first + second + third: 7
        for first in "abc"
        for second in "abc"
        for third in "abc"
    }
    assert len(build_transducer(weights).finals) == 4
    assert len(build_transducer(weights | {"aaa": 8}).finals) == 7


def test_sorts_sequences_longer_than_one_packed_key():
    paths = np.random.default_rng(1).integers(0, 900, (9, 2_000), np.int32)
    paths[:7, 1_000:] = paths[:7, :1_000]
    sorted_paths = WeightedSequences.of(pa.array([]), paths, np.ones(2_000)).paths
    assert sorted_paths.T.tolist() == sorted(paths.T.tolist())


@given(st.lists(st.text("aAé\x00 \t.\r", max_size=30), min_size=1), st.integers(1, 40))
def test_phrase_counts_are_exact_for_any_shard_size(texts, shard_size):
    encoded = pa.array([text.encode() for text in texts])
    batch = pa.record_batch({"lang": [b"x"] * len(texts), "text": encoded})
    actual = Counter()
    for shard in phrase_counts._shards([batch], 3, shard_size):
        actual.update(
            dict(entries_to_list(phrase_counts._count_shard_ngrams(shard, 3)))
        )
    expected = reference_counts(texts, "x" * len(texts), 3)
    assert actual == {f"{' '.join(path)} ": count for path, count in expected.items()}


@pytest.mark.parametrize(
    ("rule", "sharding"),
    [
        (CollocationConfig(), ShardingConfig()),
        (
            CollocationConfig(4, 2, 70, 40),
            ShardingConfig(shard_bytes=30_000, fan_out=3),
        ),
    ],
    ids=["one pass", "three passes"],
)
def test_edge_cases_match_brute_force(spark, rule, sharding):
    rng = random.Random(5)
    words = [
        "New York",
        "new york City",
        "a\x00",
        "a",
        "a\x1f",
        "É",
        "é",
        "￿",
        "🙂",
        "6465",
        ",",
    ]
    random_texts = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *["b a. b c. a\tb"] * 12]
    languages = [[None, "und", "", "d e", "de"][i % 5] for i in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts), languages)
    )
    rows = sorted(map(tuple, mine_collocations(docs, rule, sharding).collect()))
    assert len(rows) > 100 and rows == reference_collocations(texts, languages, rule)


def test_phrases_with_hot_prefix_are_spread_across_range_partitions(spark):
    texts = [". ".join(f"very hot w{row}x{n}" for n in range(100)) for row in range(60)]
    counts = count_phrases(
        documents(spark, texts), 3, 1, ShardingConfig(shard_bytes=5_000)
    )
    transducers = [
        Transducer.from_bytes(row.transducer) for row in counts.transducers.collect()
    ]
    hot_counts = [
        sum(" very hot w" in path for path, _ in entries_to_list(fst.entries()))
        for fst in transducers
    ]
    assert sum(hot_counts) == 6_000 and max(hot_counts) < 2_000
    paths = [
        (f"{b'und'.hex().upper()} {phrase}",)
        for phrase in ("very hot", "hot very", "zzz")
    ]
    actual = counts.look_up(spark.createDataFrame(paths, "path string")).collect()
    assert actual == [(*paths[0], 6_000)]


def test_scores_are_exact_beyond_64_bits(spark):
    freq, left, right = 10**15 - 1, 10**15, 10**15 - 1
    assert (
        spark.sql(f"SELECT {split_score_expr(freq, left, right)}").first()[0] == 999_999
    )


def test_empty_input_returns_no_rows(spark):
    result = mine_collocations(documents(spark, ["a b"] * 20).limit(0))
    assert (result.columns, result.collect()) == (
        "lang rank phrase a l r n score".split(),
        [],
    )


def test_sample_corpus_matches_reference_sql(spark, small_data):
    result = queries.mine_collocations(spark, small_data)
    assert not result.isEmpty()
    assert_matches_sql(result, queries_sql.COLLOCATIONS, small_data)
