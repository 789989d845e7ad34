"""Storage for a tokenized corpus, with one compressed wavelet matrix of token ids per shard.

A store is a directory with two tables:

- ``shards`` has one Zstandard-compressed Parquet file per shard, whose single row holds the bit
  planes and the ids and end offsets of its documents. Each shard can be queried independently.
- ``manifest`` records each shard's offset in the global token stream. It is written last, so its
  presence marks the store as complete.

Writes use Spark's commit protocol, so task retries leave no duplicates and any file system works.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskpanel.llm.arrays import lengths_to_offsets
from riskpanel.llm.documents import DOC_ID, TEXT, text_or_empty
from riskpanel.llm.tasks import map_batches, broadcast_cached_loader, split_batches
from riskpanel.llm.texts import (
    WordCache,
    as_list,
    to_binary_array,
    to_list_array,
    split_pretokens,
)
from riskpanel.llm.wavelet import BitPlane, WaveletMatrix
from riskpanel.operators.ordering import WindowAggregate, with_window_aggregates

SHARD_TOKENS = 2**23

_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_ends array<long>, planes array<binary>"
_ENCODE_BATCH_WORDS = 512

# Per-word caching is invalid for tokenizers that encode this text differently once it is split.
_PROBE_TEXT = "One, two.\n\nIt's  3 o'clock:\tgo on, \n then.  "


class TextEncoder:
    """Encodes texts with a ``tokenizers`` BPE definition, tokenizing each distinct word once."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._cache = WordCache(self._encode_words)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "the tokenizer must end a pre-token wherever white space begins"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array."""
        words = split_pretokens(texts)
        return words.expand(self._cache(words.distinct), self.dtype)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch in batched(words, _ENCODE_BATCH_WORDS):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield from as_list(
                to_binary_array(np.array(encoding.ids, self.dtype), offsets)
            )


@dataclass(frozen=True)
class _Shard:
    number: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> _Shard:
        n_tokens = row["n_tokens"].as_py()
        planes = [BitPlane(packed, n_tokens) for packed in row["planes"].as_py()]
        doc_offsets = np.append(0, row["doc_ends"].values.to_numpy())
        matrix = WaveletMatrix(planes, n_tokens)
        return cls(row["shard"].as_py(), matrix, row["doc_ids"].values, doc_offsets)

    def rows(self, offsets: np.ndarray, **columns: object) -> pa.RecordBatch:
        shard_ids = np.full(len(offsets), self.number)
        return pa.record_batch({"shard": shard_ids, "offset": offsets, **columns})

    def tokens(self, offsets: np.ndarray, token_ids: np.ndarray) -> pa.RecordBatch:
        doc_idx = np.searchsorted(self.bounds, offsets, "right") - 1
        positions = offsets - self.bounds[doc_idx]
        return self.rows(
            offsets, doc_id=self.doc_ids.take(doc_idx), place=positions, token=token_ids
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a persisted token store. Queries run per shard on the executors."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``n_tokens`` and global token offset ``shard_start``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``shard``, shard ``offset``, ``doc_id``, ``n_tokens`` and ``ids``.

        The token ids are packed as little-endian unsigned 32-bit integers.
        """

        def decode_shard(shard: _Shard, _: pa.StructScalar) -> Iterator[pa.RecordBatch]:
            token_ids = to_binary_array(
                shard.matrix.decode().astype("<u4"), shard.bounds
            )
            lengths = np.diff(shard.bounds)
            yield shard.rows(
                shard.bounds[:-1], doc_id=shard.doc_ids, n_tokens=lengths, ids=token_ids
            )

        schema = "shard long, offset long, doc_id long, n_tokens long, ids binary"
        return _map_shards(self._shards(), decode_shard, schema)

    def with_starts(self, df: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``offset`` with ``start``, the offset in the global token stream."""
        # Shard size is bounded, so the join has no hot keys.
        joined_df = df.join(self.manifest().drop("n_tokens"), "shard")
        result_df = joined_df.withColumn(
            "start", F.col("shard_start") + F.col("offset")
        )
        return result_df.drop("shard", "shard_start", "offset")

    def count(self, token_ids: Iterable[int]) -> DataFrame:
        """Count occurrences (``n``) of each ``token``, with two rank queries per plane and shard."""
        query_ids = np.unique(np.fromiter(token_ids, np.int64))

        def count_in_shard(
            shard: _Shard, _: pa.StructScalar
        ) -> Iterator[pa.RecordBatch]:
            counts = np.fromiter(map(shard.matrix.count, query_ids.tolist()), np.int64)
            yield pa.record_batch({"token": query_ids, "n": counts})

        counts_df = _map_shards(self._shards(), count_in_shard, "token long, n long")
        return counts_df.groupBy("token").agg(F.sum("n").alias("n"))

    def locate(self, token_ids: Iterable[int]) -> DataFrame:
        """Find every occurrence of the given tokens.

        Returns ``doc_id``, ``place`` (position within the document), ``token`` and ``start``.
        """
        query_ids = sorted(set(token_ids))

        def locate_in_shard(
            shard: _Shard, _: pa.StructScalar
        ) -> Iterator[pa.RecordBatch]:
            for token_id in query_ids:
                offsets = shard.matrix.locate(token_id)
                yield shard.tokens(offsets, np.full(len(offsets), token_id))

        return self._tokens(self._shards(), locate_in_shard)

    def access(self, start: int, end: int) -> DataFrame:
        """Return the tokens at offsets ``[start, end)``, with the same schema as ``locate``."""
        shard_start = F.col("shard_start")
        overlaps = (shard_start < end) & (shard_start + F.col("n_tokens") > start)
        overlapping_df = self.manifest().filter(overlaps).drop("n_tokens")
        # This predicate is pushed down, so the scan skips other files using footer statistics.
        in_range = F.col("shard").between(
            *overlapping_df.agg(F.min("shard"), F.max("shard")).first()
        )

        def read_range(shard: _Shard, row: pa.StructScalar) -> Iterator[pa.RecordBatch]:
            base = row["shard_start"].as_py()
            offsets = np.arange(
                max(start - base, 0), min(end - base, shard.matrix.length)
            )
            yield shard.tokens(offsets, shard.matrix.access(offsets))

        return self._tokens(
            self._shards().filter(in_range).join(overlapping_df, "shard"), read_range
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _tokens(self, shards_df: DataFrame, shard_fn: Callable) -> DataFrame:
        schema = "shard long, offset long, doc_id long, place long, token long"
        return self.with_starts(_map_shards(shards_df, shard_fn, schema))


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the results sorted by ``doc_id``.

    Each shard holds whole documents up to ``shard_tokens`` tokens; a longer document gets its own
    shard. A null or empty text is encoded as just ``end_id``. Ids sort ascending with nulls first,
    and rows with duplicate ids are all kept, ordered by text hash. Other columns are ignored, and
    empty input produces an empty store. The sort is the only shuffle.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_cached_loader(spark, TextEncoder, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = _encode_documents(batches, get_encoder(), end_id)
        first_id = TaskContext.get().partitionId() << 32
        for shard_id, shard_docs in enumerate(
            _pack_shards(encoded_docs, shard_tokens), first_id
        ):
            yield _build_shard_row(shard_id, shard_docs)

    sort_keys = [DOC_ID, F.xxhash64(TEXT)]
    texts_df = docs.select(F.col(DOC_ID).cast("long"), text_or_empty().alias(TEXT))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = map_batches(sorted_df, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{path}/shards", compression="zstd"
    )

    store = TokenStore(spark, path)
    sizes_df = store._shards().select("shard", "n_tokens")
    ends_df = with_window_aggregates(
        sizes_df, [], ["shard"], {"shard_end": WindowAggregate("sum", "n_tokens")}
    )
    manifest_df = ends_df.selectExpr(
        "shard", "n_tokens", "shard_end - n_tokens AS shard_start"
    )
    manifest_df.hint("rebalance").write.parquet(f"{path}/manifest")
    return store


type _Encoded = tuple[int | None, np.ndarray]


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_Encoded]:
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(end_id))
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch[TEXT])
        terminated_ids = np.insert(
            token_ids.astype(dtype, copy=False), offsets[1:], end_id
        )
        split_indices = offsets[1:-1] + np.arange(1, len(batch))
        yield from zip(
            batch[DOC_ID].to_pylist(), np.split(terminated_ids, split_indices)
        )


def _pack_shards(
    encoded_docs: Iterator[_Encoded], max_tokens: int
) -> Iterator[list[_Encoded]]:
    shard_docs, n_tokens = [], 0
    for doc_id, token_ids in encoded_docs:
        if shard_docs and n_tokens + len(token_ids) > max_tokens:
            yield shard_docs
            shard_docs, n_tokens = [], 0
        shard_docs.append((doc_id, token_ids))
        n_tokens += len(token_ids)
    if shard_docs:
        yield shard_docs


def _build_shard_row(shard_id: int, shard_docs: list[_Encoded]) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*shard_docs)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    offsets = np.array([0, len(shard_docs)])
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(pa.array(doc_ids, pa.int64()), offsets),
            "doc_ends": to_list_array(
                lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))[1:],
                offsets,
            ),
            "planes": [[plane.packed for plane in matrix.planes]],
        }
    )


def _map_shards(shards_df: DataFrame, shard_fn: Callable, schema: str) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from shard_fn(_Shard.read(row), row)

    return map_batches(shards_df, process_batches, schema)
