"""Encode texts as SentencePiece ids using shared-prefix Viterbi, and decode ids back to text.

The SentencePiece library is used only to load the model and normalise texts, which replaces spaces
with markers. Each task splits its texts into words at those markers and segments the distinct words
that are not yet cached. No shuffle is needed. Models with user-defined symbols are not supported.

All three operators preserve every row, including duplicates, and every column they do not replace.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.arrays import lengths_to_offsets
from riskpanel.llm.prefix_viterbi import Lattice
from riskpanel.llm.tasks import apply_text_udf, broadcast_cached_loader, prepare_session
from riskpanel.llm.texts import (
    WordCache,
    EncodedWords,
    as_list,
    to_binary_array,
    split_at_word_starts,
    to_list_array,
    to_ragged_bytes,
)

SPACE_MARKER = "▁"

_DECODE_BATCH_SIZE = 512


class PieceCodec:
    """Encodes and decodes batches of texts with one serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surface_forms = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surface_forms.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface_forms.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surface_forms.append(piece.replace(SPACE_MARKER, " ").encode())
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("the model has pieces that span several words")
        self._surfaces = pa.array(surface_forms, pa.large_binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE models score a piece by its merge rank, unigram models by its log probability.
        self._lattice = Lattice(
            scores, by_merges=all(map(float.is_integer, scores.values()))
        )
        self._cache = WordCache(self._encode_words, capacity=170_000)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = _split_on_space_markers(
            pa.array(map(self._model.normalize, as_list(texts)), pa.string())
        )
        return to_list_array(*words.expand(self._cache(words.distinct), np.int32))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = self._model.unk_id()
        ids = encoded.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
        data, piece_offsets = to_ragged_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            raw.decode(errors="replace")
            for raw in as_list(to_binary_array(data, text_offsets))
        )
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in texts], pa.string()
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        packed = {
            word: self._pack(pieces) for word, pieces in self._lattice.segment(words)
        }
        return map(packed.get, words)

    def _pack(self, pieces: list[str]) -> bytes:
        ids = array("i")
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self._model.unk_id():
                ids.append(self._model.unk_id())
        return ids.tobytes()


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column of token ids. Null or empty texts produce an empty array."""
    spark = docs.sparkSession
    get_codec = broadcast_cached_loader(spark, PieceCodec, model_path)
    ids = apply_text_udf(spark, lambda texts: get_codec().encode(texts), "array<int>")
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Null or empty arrays decode to an empty string. Null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_session(df.sparkSession)
    get_codec = broadcast_cached_loader(df.sparkSession, PieceCodec, model_path)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in batches:
            for start in range(0, len(encoded), _DECODE_BATCH_SIZE):
                yield get_codec().decode(encoded.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, adding ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode to the original text, treating null as empty. It is false
    when the model's normalisation loses information, such as a literal ``▁``.
    """
    get_codec = broadcast_cached_loader(docs.sparkSession, PieceCodec, model_path)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        lossless = pc.equal(get_codec().decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    temp_col = unique_column_name(docs, "trip")
    result = apply_text_udf(
        docs.sparkSession, encode_and_verify, "ids array<int>, lossless boolean"
    )
    ids = F.col(temp_col)["ids"]
    lossless = F.col(temp_col)["lossless"]
    new_columns = {
        "ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "lossless": lossless,
    }
    return docs.withColumn(temp_col, result).withColumns(new_columns).drop(temp_col)


def _split_on_space_markers(normalised: pa.Array) -> EncodedWords:
    """Split texts before each run of space markers."""
    data, offsets = to_ragged_bytes(normalised)
    first, second, third = SPACE_MARKER.encode()
    is_word_start = np.zeros(len(data), bool)
    is_word_start[:-2] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_word_start[3:] &= ~is_word_start[:-3]
    return split_at_word_starts(data, offsets, is_word_start)
