import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskpanel.llm import queries, sentence_pieces
from riskpanel.llm.documents import resolve_tokenizer_path
from riskpanel.llm.prefix_viterbi import Lattice
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return sentence_pieces.PieceCodec(Path(model).read_bytes())


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeinrst ▁\n\r=-."), min_size=1))
def test_token_ids_match_sentencepiece(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_segmentation_maximises_score():
    rng = random.Random(4)
    pieces = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(12)),
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}

    def find_best_score(word):
        candidates = (
            scores[p] + find_best_score(word[len(p) :])
            for p in scores
            if word.startswith(p)
        )
        return max(candidates) if word else 0.0

    words = {"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(200)}
    segmentations = dict(Lattice(scores, by_merges=False).segment(list(words)))
    assert segmentations.keys() == words
    for word, path in segmentations.items():
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            find_best_score(word)
        )


def test_round_trip_of_edge_case_rows(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "x", "a literal ▁"]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = sentence_pieces.round_trip(docs, model).collect()
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.lossless for row in rows] == [True] * (len(texts) - 1) + [False]
    assert all(row.n_tokens == len(row.ids) and row.trip == "mine" for row in rows)


def test_encoding_and_decoding_as_separate_steps(spark, model):
    encoded_df = sentence_pieces.encode(documents(spark, EDGE_CASE_TEXTS[:-1]), model)
    rows = sentence_pieces.decode(encoded_df, model).collect()
    assert [row.decoded for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS[:-1]
    ]


def test_decoding_edge_case_ids(spark, model, library):
    partial_utf8_id = library.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [partial_utf8_id],
        [None],
        [10**6],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded.strip() for row in sentence_pieces.decode(ids_df, model).collect()
    ]
    assert decoded == ["", "", "hi", "\ufffd", "⁇", "⁇"]


def test_empty_table(spark, model):
    assert sentence_pieces.round_trip(documents(spark, []), model).collect() == []


def test_sample_corpus_encoding_matches_sentencepiece(spark, small_data, library):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    rows = (
        queries.encode_sentence_pieces(spark, small_data)
        .select("doc_id", "ids")
        .collect()
    )
    assert dict(rows) == {doc.doc_id: library.encode(doc.text) for doc in docs}
