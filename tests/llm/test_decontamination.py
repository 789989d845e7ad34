import pickle
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskpanel.llm import decontamination, queries
from riskpanel.llm.cgk import substring_edit_distance
from riskpanel.llm.decontamination import BenchmarkMatcher, MatchConfig, normalise
from riskpanel.llm.item_pieces import ItemPieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [prose(random.Random(length), length) for length in range(8, 108, 2)]


@pytest.fixture(scope="module")
def matcher():
    return BenchmarkMatcher(
        list(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), MatchConfig()
    )


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def scattered_typos(item, rng, one_in=20):
    chars = list(item)
    for i in rng.sample(range(len(item)), len(item) // one_in):
        chars[i] = rng.choice(["", "x", f"x{chars[i]}"])
    return "".join(chars)


def replaced_words(item, rng):
    words = item.split()
    for i in rng.sample(range(len(words)), len(words) // 10):
        words[i] = "other"
    return " ".join(words)


@given(st.text("abé", min_size=1, max_size=12), st.text("abcé", max_size=20))
def test_edit_distance_matches_dynamic_programming_reference(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != item_char),
                )
            )
    assert substring_edit_distance(item, text) == min(row)


@pytest.mark.parametrize(
    ("corrupt", "recall"),
    [
        (lambda item, _: item, 1.0),
        (scattered_typos, 0.95),
        (partial(scattered_typos, one_in=10), 0.9),
        (replaced_words, 0.95),
    ],
)
def test_recall_of_injected_items(matcher, corrupt, recall):
    # The corrupted copies are synthetic.
    rng = random.Random(11)
    injected_ids = list(range(len(BENCHMARK_ITEMS))) * 10
    texts = [
        prose(rng, rng.randint(0, 50))
        + corrupt(BENCHMARK_ITEMS[n], rng)
        + prose(rng, 9)
        for n in injected_ids
    ]
    matched_ids = [
        [m["item_id"] for m in row]
        for row in matcher.matches(pa.array(texts)).to_pylist()
    ]
    assert all(
        ids in ([], [item_id]) for ids, item_id in zip(matched_ids, injected_ids)
    )
    assert sum(map(len, matched_ids)) >= recall * len(injected_ids)


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"]
)
@pytest.mark.parametrize("length", [35, 70, 140, 280])
def test_recall_at_max_edit_rate_against_brute_force(letters, length):
    # The items and their corrupted copies are synthetic.
    rng = random.Random(length)
    max_distance = int(MatchConfig().max_edit_rate * length)
    items = ["".join(rng.choices(letters, k=length)) for _ in range(4)]
    texts = [
        f"{prose(rng, rng.randint(1, 12))} {scattered_typos(item, rng, one_in=5)} {prose(rng, 3)}"
        for item in items * 75
    ]
    expected = {
        (row, item_id, distance)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := substring_edit_distance(item, text)) <= max_distance
    }
    rows = (
        BenchmarkMatcher([0, 1, 2, 3], pa.array(items), MatchConfig())
        .matches(pa.array(texts))
        .to_pylist()
    )
    actual = {
        (row, *match.values()) for row, matches in enumerate(rows) for match in matches
    }
    assert len(expected) == len(texts) and actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_short_items_are_found_verbatim():
    # The questions are synthetic.
    items = [
        "Who wrote the first song?",
        "who wrote",
        "今天天气很好。",
        "cat",
        "CAT",
        "?!",
        BENCHMARK_ITEMS[3],
    ]
    expected = {
        f"Quiz: WHO wrote  the first song. {BENCHMARK_ITEMS[3]}": [0, 1, 6],
        "who wrote the first": [1],
        "song": [],
        "他说今天天气很好。ok": [2],
        "cat": [3, 4],
        "cats, a cat and a cat": [3, 4],
        "bobcat catalogue ?!": [],
        "": [],
    }
    matcher = BenchmarkMatcher(list(range(len(items))), pa.array(items), MatchConfig())
    rows = matcher.matches(pa.array(list(expected))).to_pylist()
    assert [sorted(match["item_id"] for match in row) for row in rows] == list(
        expected.values()
    )
    assert {match["distance"] for row in rows for match in row} == {0}


@given(
    st.lists(st.text("ab ", max_size=5)),
    st.lists(st.text("ab ", max_size=20), min_size=1),
)
def test_short_items_match_naive_whole_word_search(items, texts):
    def pad_words(text):
        return f" {' '.join(text.split())} "

    exact_match_config = MatchConfig(max_edit_rate=0.19)
    matcher = BenchmarkMatcher(
        list(range(len(items))), pa.array(items, pa.string()), exact_match_config
    )
    for text, row in zip(texts, matcher.matches(pa.array(texts)).to_pylist()):
        expected = [
            n
            for n, item in enumerate(items)
            if item.strip() and pad_words(item) in pad_words(text)
        ]
        assert sorted(match["item_id"] for match in row) == expected


@pytest.mark.parametrize("length", [5, 12, 31, 32])
def test_edit_tolerance_is_consistent_across_item_lengths(length):
    # The item and its misspelt copies are synthetic.
    item = "".join(random.Random(length).choices("bcdfghjklmnpqrstvwz", k=length))
    texts = [f"aa {item[:i]}x{item[i + 1 :]} ee" for i in range(length)]
    rows = (
        BenchmarkMatcher([0], pa.array([item]), MatchConfig())
        .matches(pa.array(texts))
        .to_pylist()
    )
    assert rows.count([{"item_id": 0, "distance": 1}]) >= 0.9 * length


@given(st.text("abc", min_size=1, max_size=64), st.text("abc", min_size=1, max_size=90))
def test_item_pieces_edit_distances_are_exact(item, text):
    pieces = ItemPieces([item.encode()], 0.2)
    data = np.frombuffer(text.encode(), np.uint8)
    zero_index = np.zeros(1, np.int64)
    assert pieces.distances(zero_index, data, zero_index, len(data)) == [
        substring_edit_distance(item, text)
    ]


def test_block_is_split_until_each_index_fits_size_limit():
    block = pa.table({"item_id": range(30, 50), "text": BENCHMARK_ITEMS[30:]})
    [full_matcher] = decontamination.build_broadcastable_matchers(block, MatchConfig())
    size = len(pickle.dumps(full_matcher))
    assert size / block.nbytes * MatchConfig().block_bytes <= MatchConfig().index_bytes
    matchers = list(
        decontamination.build_broadcastable_matchers(
            block, MatchConfig(index_bytes=size // 2)
        )
    )
    assert len(matchers) > 1 and all(
        len(pickle.dumps(m)) <= size // 2 for m in matchers
    )
    results = [
        m.matches(pa.array([" ".join(BENCHMARK_ITEMS)])).to_pylist()[0]
        for m in matchers
    ]
    assert sorted(match["item_id"] for matches in results for match in matches) == [
        *range(30, 50)
    ]


def test_common_benchmark_phrase_is_not_treated_as_contamination(spark, caplog):
    items = make_benchmark_df(
        spark, [(1, "A." + " " * 40), (1, "qqq"), (2, BENCHMARK_ITEMS[9])]
    )
    clean_texts = [f"a text {i}" for i in range(30)]
    contaminated_texts = [
        *["qqq"] * 30,
        *(f"{BENCHMARK_ITEMS[9]} {i}" for i in range(30)),
    ]
    result = decontamination.drop_contaminated(
        documents(spark, clean_texts + contaminated_texts), items
    )
    assert [row.text for row in result.collect()] == clean_texts
    assert "too common" in caplog.text and "texts=30" in caplog.text


def test_half_of_item_does_not_match(matcher):
    assert matcher.matches(
        pa.array([BENCHMARK_ITEMS[30][: len(BENCHMARK_ITEMS[30]) // 2]])
    ).to_pylist() == [[]]


@pytest.mark.parametrize("block_bytes", [2**19, 200])
def test_edge_cases_with_single_and_multiple_blocks(spark, block_bytes):
    first = BENCHMARK_ITEMS[5]
    second = BENCHMARK_ITEMS[20]
    items = make_benchmark_df(
        spark, [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "x")]
    )
    reformatted = first.upper().replace(" ", " |\n")
    texts = [
        *EDGE_CASE_TEXTS,
        reformatted,
        reformatted,
        f"{EDGE_CASE_TEXTS[-1]} {second[:40]}ü{second[41:]} {first}",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    result = decontamination.find_contamination(
        docs, items, MatchConfig(block_bytes=block_bytes)
    )
    rows = result.orderBy("doc_id").collect()
    expected = [*[[]] * len(EDGE_CASE_TEXTS), [(1, 0)], [(1, 0)], [(None, 1), (1, 0)]]
    for i, text in enumerate(EDGE_CASE_TEXTS):
        if "x" in (text or "").split():
            expected[i] = [(5, 0)]
    assert [(row.matches, row.contaminated) for row in rows] == [
        (m, bool(m)) for m in expected
    ]
    clean_docs = [doc for doc, matches in zip(docs.collect(), expected) if not matches]
    assert decontamination.drop_contaminated(docs, items).collect() == clean_docs


def test_duplicate_docs_keep_columns_when_matches_exceed_broadcast_limit(
    spark, as_if_large
):
    items = make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS[:6])))
    texts = [*[" ".join(BENCHMARK_ITEMS[:6])] * 60, *[None] * 30, BENCHMARK_ITEMS[7]]
    docs = documents(spark, texts).withColumn("digest", F.lit("mine"))
    two_block_config = MatchConfig(block_bytes=sum(map(len, BENCHMARK_ITEMS[:6])) - 1)
    result = decontamination.find_contamination(
        with_conflicting_columns(docs), items, two_block_config
    )
    assert result.columns == with_conflicting_columns(docs).columns
    rows = result.orderBy("doc_id").collect()
    assert [row.matches for row in rows] == [[(n, 0) for n in range(6)]] * 60 + [
        []
    ] * 31
    assert {(row.digest, row.found, row["_salt"]) for row in rows} == {("mine",) * 3}


def test_empty_inputs(spark):
    docs = documents(spark, [BENCHMARK_ITEMS[0]], [None])
    items = make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[0])])
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 1
    assert decontamination.find_contamination(docs.limit(0), items).collect() == []


def test_finds_all_verbatim_items_in_sample_corpus_without_false_positives(
    spark, small_data
):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    items = spark.read.parquet(f"{small_data}/benchmark.parquet").collect()
    exact_matches = {
        (doc.doc_id, item, 0)
        for doc in docs
        for item, text in items
        if text in doc.text
    }
    rows = queries.find_benchmark_items(spark, small_data).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, *match) for row in rows for match in row.matches
    }
    texts = {doc.doc_id: doc.text for doc in docs}
    for doc_id, _, matches in rows:
        for item_id, distance in matches:
            pair = pa.array([dict(items)[item_id], texts[doc_id]])
            item, text = map(bytes.decode, normalise(pair))
            assert distance == substring_edit_distance(item, text) <= 0.2 * len(item)
