import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskpanel.llm import queries
from riskpanel.llm.documents import resolve_tokenizer_path
from riskpanel.llm.token_store import TextEncoder, write_token_store
from riskpanel.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

WORD_BPE_FILE = "word_bpe_49k.json"


def reference_token_ids(texts, name=WORD_BPE_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 7, 255, 256, 70_000]), max_size=200))
def test_wavelet_matrix_queries_match_list_operations(values):
    ids = np.array(values, np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == values
    )
    for token in {*values, 3, -1, 2**20}:
        assert matrix.count(token) == values.count(token)
        assert matrix.locate(token).tolist() == [
            pos for pos, v in enumerate(values) if v == token
        ]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    with open(resolve_tokenizer_path(name), "rb") as file:
        ids, offsets = TextEncoder(file.read()).encode(
            pa.array(EDGE_CASE_TEXTS).fill_null("")
        )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(EDGE_CASE_TEXTS, name)


def test_store_reads_counts_and_locates_tokens(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 4), 99, 99]
    docs = with_conflicting_columns(documents(spark, texts[::-1], ids[::-1]))
    store = write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE_FILE), 2, shard_tokens=40
    )
    expected = [[*tokens, 2] for tokens in reference_token_ids(texts)]
    stream = [
        (i, pos, token)
        for i, tokens in zip(ids, expected)
        for pos, token in enumerate(tokens)
    ]

    rows = store.with_starts(store.documents()).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.doc_id for row in rows] == ids
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    assert len(list(tmp_path.glob("shards/*.parquet"))) == store.manifest().count() > 3

    def collect_by_offset(df):
        return {row.start: (row.doc_id, row.place, row.token) for row in df.collect()}

    query_tokens = {2, expected[-1][0], 60_000}
    hits = {
        start: entry for start, entry in enumerate(stream) if entry[2] in query_tokens
    }
    counts = {
        token: sum(entry[2] == token for entry in hits.values())
        for token in query_tokens
    }
    assert collect_by_offset(store.locate(query_tokens)) == hits
    assert dict(store.count(query_tokens).collect()) == counts
    assert collect_by_offset(store.access(30, 120)) == dict(
        enumerate(stream[30:120], 30)
    )
    assert collect_by_offset(store.access(len(stream), len(stream) + 5)) == {}


def test_empty_table(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE_FILE), 2
    )
    assert store.with_starts(store.documents()).collect() == []


def test_sample_corpus_checksums_match_reference(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, tokens in zip(
        docs["doc_id"].to_pylist(), reference_token_ids(docs["text"].to_pylist())
    ):
        expected.append(
            (doc_id, start, len(tokens) + 1, zlib.crc32(np.array([*tokens, 2], "<u4")))
        )
        start += len(tokens) + 1
    assert sorted(queries.store_token_ids(spark, small_data).collect()) == expected
