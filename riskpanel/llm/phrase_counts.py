"""Exact counts of frequent phrases in a corpus, stored as one transducer per prefix range.

A phrase's *path* is its hex-encoded language followed by its words, joined by spaces. The path
containing only a language holds that language's total word count.

1. Sample positions in the texts to find boundaries that range-partition the paths evenly.
   Boundaries fall between whole phrases, so phrases starting with a frequent word span many ranges.
2. Sort the n-grams of each text shard and build one partial transducer per range.
3. Union the partial transducers of each range and sum their weights. A phrase is shuffled at most
   once per shard, regardless of its frequency.

With many ranges, splitting a shard across all of them would produce many tiny transducers. In that
case the merge runs in several passes, each splitting its output into finer ranges, so that a task
always holds about one shard's worth of n-grams.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import lengths_to_offsets, ragged_indices
from riskpanel.llm.documents import TEXT, text_or_empty
from riskpanel.llm.tasks import map_batches
from riskpanel.llm.texts import as_list, to_binary_array, to_ragged_bytes
from riskpanel.llm.transducers import (
    END_LABEL,
    WeightedSequences,
    Transducer,
    encode_sorted_symbols,
    union,
)
from riskpanel.operators.ordering import ROW_NUMBER, with_window_aggregates
from riskpanel.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# After normalisation, spaces separate words and line feeds separate phrases.
_FROM = f"{ascii_uppercase}\t{PHRASE_DELIMITERS}"
_TO = f"{ascii_lowercase} " + "\n" * len(PHRASE_DELIMITERS)
_NORMALISATION_TABLE = bytes.maketrans(_FROM.encode(), _TO.encode())
_REST_OF_WORD = re.compile(rb"[^ \n]*")

_SAMPLES_PER_RANGE = 64
_SAMPLE_BYTES = 128
_BOUNDARY_KEY_CHARS = 64

_PARTIALS_SCHEMA = "range int, source long, transducer binary"
_PARTIALS_ARROW_SCHEMA = pa.schema(
    {"range": pa.int32(), "source": pa.int64(), "transducer": pa.binary()}
)

# (language, normalised text, number of leading bytes in which a phrase may start)
_TextSegment = tuple[bytes, bytes, int]


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for phrase counting. They do not affect the resulting counts.

    Attributes:
        shard_bytes: Bytes of text sorted at a time, and the target amount of text per range.
        fan_out: Maximum number of ranges a transducer is split into in one pass.
        most_ranges: Maximum number of ranges, which limits the size of the broadcast boundary
            list. Once it is reached, ranges grow instead.
    """

    shard_bytes: int = 4 * 2**20
    fan_out: int = 256
    most_ranges: int = 2**20

    def __post_init__(self) -> None:
        if self.shard_bytes < 1 or self.fan_out < 2 or self.most_ranges < 1:
            raise ValueError("sizes must be positive, and the fan-out at least 2")

    def strides(self, num_ranges: int) -> list[int]:
        """Return, for each pass, the number of final ranges covered by one of its ranges."""
        num_passes = max(math.ceil(math.log(num_ranges, self.fan_out)), 1)
        return [
            math.ceil(num_ranges ** (1 / num_passes)) ** remaining
            for remaining in reversed(range(num_passes))
        ]


@dataclass(frozen=True)
class PhraseCounts:
    """The serialised ``transducer`` for each ``range``, along with the range boundaries."""

    transducers: DataFrame
    cuts: Broadcast[list[bytes]]

    @property
    def ranges(self) -> int:
        """The number of prefix ranges."""
        return len(self.cuts.value) + 1

    def phrases(self) -> DataFrame:
        """Return every ``path`` with its number of ``words`` and its ``count``."""

        def expand_transducers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for transducer in (
                fst for batch in batches for fst in _deserialize_transducers(batch)
            ):
                entries = transducer.entries()
                columns = [
                    _entries_to_paths(entries),
                    entries.lengths() - 1,
                    entries.weights,
                ]
                yield pa.record_batch(columns, ["path", "words", "count"])

        phrases_df = map_batches(
            self.transducers, expand_transducers, "path binary, words int, count long"
        )
        return phrases_df.withColumn("path", F.col("path").cast("string"))

    def look_up(self, paths_df: DataFrame) -> DataFrame:
        """Add ``count`` to rows with distinct ``path`` values, dropping infrequent phrases.

        The paths in each range are built into an acceptor and composed with the range's transducer.
        """
        boundaries = self.cuts
        query_df = paths_df.withColumn("path", F.col("path").cast("binary"))

        def assign_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                range_ids = [
                    bisect_right(boundaries.value, path + b" ")
                    for path in as_list(batch["path"])
                ]
                yield batch.append_column("range", pa.array(range_ids, pa.int32()))

        schema_ddl = query_df.schema.toNullable().toDDL()
        routed_df = map_batches(query_df, assign_ranges, f"{schema_ddl}, range int")
        cogrouped = routed_df.groupBy("range").cogroup(
            self.transducers.groupBy("range")
        )
        counts_df = cogrouped.applyInArrow(_lookup_counts, f"{schema_ddl}, count long")
        return counts_df.withColumn("path", F.col("path").cast("string"))


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times per ``lang``."""
    language = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)))
    texts_df = docs.select(
        language.cast("binary"), text_or_empty().cast("binary")
    ).toDF("lang", TEXT)
    boundaries = docs.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(texts_df, sharding)
    )
    strides = sharding.strides(len(boundaries.value) + 1)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_id, shard in enumerate(
            _shards(batches, max_words, sharding.shard_bytes)
        ):
            range_ids = range(0, len(boundaries.value) + 1, strides[0])
            yield _pieces(
                _count_shard_ngrams(shard, max_words),
                boundaries.value,
                range_ids,
                partition_id << 32 | shard_id,
            )

    def refine_ranges(
        partials_df: DataFrame, stride: int, next_stride: int
    ) -> DataFrame:
        def merge_and_split(group: pa.Table) -> pa.Table:
            first_range = group["range"][0].as_py()
            source_id = group["source"][0].as_py()
            range_ids = range(
                first_range,
                min(first_range + stride, len(boundaries.value) + 1),
                next_stride,
            )
            return pa.table(
                _pieces(
                    union(list(_deserialize_transducers(group))),
                    boundaries.value,
                    range_ids,
                    source_id,
                )
            )

        bucketed_df = partials_df.withColumn("source", F.pmod("source", F.lit(stride)))
        return bucketed_df.groupBy("range", "source").applyInArrow(
            merge_and_split, _PARTIALS_SCHEMA
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        transducer = Transducer.build(
            union(list(_deserialize_transducers(partials)), min_count)
        )
        return pa.table(
            {"range": partials["range"][:1], "transducer": [transducer.to_bytes()]}
        )

    partials_df = map_batches(texts_df, build_partials, _PARTIALS_SCHEMA).withColumn(
        "source", F.xxhash64("source")
    )
    for stride, next_stride in pairwise(strides):
        partials_df = refine_ranges(partials_df, stride, next_stride)
    merged_df = partials_df.groupBy("range").applyInArrow(
        merge_partials, "range int, transducer binary"
    )
    return PhraseCounts(materialize(merged_df), boundaries)


def _sample_range_boundaries(
    texts_df: DataFrame, sharding: ShardingConfig
) -> list[bytes]:
    """Return sorted boundary keys that split the paths into ranges of about one shard of text."""
    interval = max(sharding.shard_bytes // _SAMPLES_PER_RANGE, 1)
    first_position = (
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(interval)).cast("int")
        + 1
    )
    positions_expr = f"sequence(first, length({TEXT}), {interval})"
    samples_df = (
        texts_df.withColumn("first", first_position)
        .filter(F.col("first") <= F.length(TEXT))
        .selectExpr(
            "lang",
            f"explode(transform({positions_expr}, at -> substring({TEXT}, at, {_SAMPLE_BYTES}))) AS bit",
        )
    )
    normalised = F.translate(F.col("bit").cast("string"), _FROM, _TO)
    next_phrase = F.regexp_extract(normalised, r"\A(?:[^ \n]*[ \n]+)?([^\n]*)", 1)
    key = F.concat_ws(
        " ", F.col("lang").cast("string"), F.regexp_replace(next_phrase, " +", " ")
    )
    keys_df = materialize(
        samples_df.select(F.substring(key, 1, _BOUNDARY_KEY_CHARS).alias("key"))
    )
    step = max(
        math.ceil((keys_df.count() + 1) / sharding.most_ranges), _SAMPLES_PER_RANGE
    )
    boundaries_df = with_window_aggregates(
        keys_df, [], ["key"], {"place": ROW_NUMBER}
    ).filter(F.col("place") % step == 0)
    return sorted({key.encode() for [key] in boundaries_df.select("key").collect()})


def _shards(
    batches: Iterator[pa.RecordBatch], max_words: int, shard_bytes: int
) -> Iterator[list[_TextSegment]]:
    """Group texts into shards. Split texts overlap by enough words to complete their phrases."""
    overlap_pattern = re.compile(rb"(?: +[^ \n]+){0,%d}" % (max_words - 1))
    shard, remaining_bytes = [], shard_bytes
    for batch in batches:
        for language, text in zip(as_list(batch["lang"]), as_list(batch[TEXT])):
            text = text.translate(_NORMALISATION_TABLE)
            start = 0
            while start < len(text):
                end = _REST_OF_WORD.match(text, start + remaining_bytes).end()
                overlap_end = overlap_pattern.match(text, end).end()
                shard.append((language, text[start:overlap_end], end - start))
                start, remaining_bytes = end, remaining_bytes - (end - start)
                if remaining_bytes <= 0:
                    yield shard
                    shard, remaining_bytes = [], shard_bytes
    if shard:
        yield shard


def _count_shard_ngrams(shard: list[_TextSegment], max_words: int) -> WeightedSequences:
    """Count the paths in a shard. Each symbol ends in a space, so none is a prefix of another."""
    languages, texts, owned_bytes = zip(*shard)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    is_delimiter = data == ord("\n")
    in_word = ~is_delimiter & (data != ord(" "))
    after_word = np.roll(in_word, 1)
    starts, ends = np.flatnonzero(in_word != after_word).reshape(-1, 2).T
    word_bytes = data[in_word | after_word]
    offsets = lengths_to_offsets(ends - starts + 1)
    word_bytes[offsets[1:] - 1] = ord(" ")
    language_symbols = pa.array([language + b" " for language in languages])
    symbols, labels = encode_sorted_symbols(
        pa.concat_arrays([language_symbols, to_binary_array(word_bytes, offsets)])
    )

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    text_ids, _ = ragged_indices(np.diff(starts.searchsorted(text_starts)))
    phrase_ids = np.flatnonzero(is_delimiter).searchsorted(starts)
    windows = np.full((max_words + 1, len(starts)), END_LABEL, np.int32)
    windows[0], windows[1] = labels[text_ids], labels[len(texts) :]
    for shift in range(1, max_words):
        same_phrase = phrase_ids[shift:] == phrase_ids[:-shift]
        windows[shift + 1, :-shift] = np.where(
            same_phrase, windows[1, shift:], END_LABEL
        )
    is_owned = starts < (text_starts[:-1] + owned_bytes)[text_ids]
    return WeightedSequences.of_prefixes(symbols, windows.compress(is_owned, axis=1))


def _pieces(
    entries: WeightedSequences,
    boundaries: list[bytes],
    range_ids: range,
    source_id: int,
) -> pa.RecordBatch:
    """Split entries into contiguous ranges and build a transducer for each non-empty range."""
    offsets = [
        0,
        *entries.places_of([boundaries[range_id - 1] for range_id in range_ids[1:]]),
        len(entries),
    ]
    partials = {
        range_id: Transducer.build(entries[start:end]).to_bytes()
        for range_id, (start, end) in zip(range_ids, pairwise(offsets))
        if start < end
    }
    return pa.record_batch(
        [[*partials], [source_id] * len(partials), [*partials.values()]],
        _PARTIALS_ARROW_SCHEMA,
    )


def _lookup_counts(asked: pa.Table, stored: pa.Table) -> pa.Table:
    asked = asked.drop_columns("range")
    if not len(asked) or not len(stored):
        return asked.slice(0, 0).append_column("count", pa.array([], pa.int64()))
    paths = asked["path"].combine_chunks()
    matches = _build_acceptor(paths).compose(next(_deserialize_transducers(stored)))
    return asked.take(pc.index_in(_entries_to_paths(matches), paths)).append_column(
        "count", [matches.weights]
    )


def _build_acceptor(paths: pa.Array) -> Transducer:
    data, path_offsets = to_ragged_bytes(pc.binary_join_element_wise(paths, b"", b" "))
    symbol_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    symbols, labels = encode_sorted_symbols(to_binary_array(data, symbol_offsets))
    path_ids, depths = ragged_indices(
        np.diff(symbol_offsets.searchsorted(path_offsets))
    )
    matrix = np.full((depths.max() + 1, len(paths)), END_LABEL, np.int32)
    matrix[depths, path_ids] = labels
    return Transducer.build(
        WeightedSequences.of(symbols, matrix, np.ones(len(paths), np.int64))
    )


def _entries_to_paths(entries: WeightedSequences) -> pa.Array:
    data, offsets = to_ragged_bytes(entries.spelled())
    return to_binary_array(
        np.delete(data, offsets[1:] - 1), offsets - np.arange(len(offsets))
    )


def _deserialize_transducers(rows: pa.Table | pa.RecordBatch) -> Iterator[Transducer]:
    return (Transducer.from_bytes(blob.as_py()) for blob in rows["transducer"])
