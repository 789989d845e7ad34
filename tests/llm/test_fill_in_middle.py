import random
import re
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskpanel.llm import chunk_memo, queries, queries_sql
from riskpanel.llm.chunk_memo import ChunkedTexts, ChunkCache
from riskpanel.llm.fill_in_middle import FimConfig, restore_text, transform
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TOKEN_PATTERN = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def reference_fill_in_middle(doc_id, text, settings):
    tokens, (p, s, m) = TOKEN_PATTERN.findall(text), settings.markers
    digest = sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    is_ineligible = (
        doc_id is None or not text or any(marker in text for marker in settings.markers)
    )
    if is_ineligible or sample_hash % 100 >= settings.percent:
        return len(tokens), "plain", None, None, text
    start, end = sorted(split_hash % (len(tokens) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if order_hash % 100 < settings.suffix_first_percent:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@given(
    st.lists(st.text("aé🙂 \n\x1c", max_size=14), min_size=1, max_size=5),
    st.integers(1, 9),
    st.sampled_from([0, 2_000, 2**20]),
)
def test_token_offsets_are_independent_of_chunk_boundaries(
    texts, max_chunk_size, capacity
):
    tokens = [TOKEN_PATTERN.findall(text) for text in texts]
    cache = ChunkCache(capacity)
    for num_tokens in range(max(map(len, tokens)) + 1):
        with patch.object(chunk_memo, "LONGEST_CHUNK", max_chunk_size):
            chunked = ChunkedTexts(pa.array(texts), cache)
        assert chunked.token_counts().tolist() == list(map(len, tokens))
        offsets = chunked.chars_of_first(np.minimum(chunked.token_counts(), num_tokens))
        assert offsets.tolist() == [
            len("".join(doc_tokens[:num_tokens])) for doc_tokens in tokens
        ]


def test_shared_passage_hits_cache_at_any_offset_and_survives_eviction():
    rng, cache = random.Random(2), ChunkCache(300_000)
    passage = prose(rng, 10_000)
    ChunkedTexts(pa.array([passage]), cache)
    num_chunks = cache.misses
    for i in range(1, 30):
        ChunkedTexts(pa.array([f"{prose(rng, 3_000 + i)} {passage} end"]), cache)
        assert cache.hits >= i * (num_chunks - 3) > 50
    assert sum(map(len, [*cache._newer, *cache._older])) <= 450_000


@pytest.mark.parametrize(
    "settings", [FimConfig(), FimConfig(7, 100, 50, ("⟨pre|", "⟨suf|", "§"))]
)
def test_edge_cases_match_brute_force_and_round_trip(spark, as_if_large, settings):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a <M> b",
        "a § b",
        "< P> <S <",
        "M> ⟨pre |",
    ] * 6 + EDGE_CASE_TEXTS[-1:] * 3
    ids = [*range(-5, len(texts) - 5), None, 3, 3]
    texts += ["no id at all", "a repeated row", "a repeated row"]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    docs = docs.withColumns(
        dict.fromkeys(["_cuts", "_form", "FORM", "output"], F.lit("mine"))
    )
    result = transform(docs, settings)
    rows = result.withColumn(
        "back", restore_text(F.col("output"), F.col("form"), settings)
    ).collect()
    actual = [
        (row.n, row.form, row.prefix_chars, row.middle_chars, row.output)
        for row in rows
    ]
    assert actual == [
        reference_fill_in_middle(doc_id, text or "", settings)
        for doc_id, text in zip(ids, texts)
    ]
    assert [(row.text, row.back) for row in rows] == [
        (text, text or "") for text in texts
    ]
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert {(row["_cuts"], row["_form"], row.score) for row in rows} == {("mine",) * 3}


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("##", "a", "b")]
)
def test_rejects_overlapping_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(markers=markers)


def test_empty_input_returns_no_rows(spark):
    assert transform(documents(spark, ["x"]).limit(0)).collect() == []


def test_sample_corpus_matches_reference_sql(spark, medium_data):
    result = queries.fill_in_the_middle(spark, medium_data)
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("locate(") == 1
    assert_matches_sql(result, queries_sql.FILL_IN_MIDDLE, medium_data)
