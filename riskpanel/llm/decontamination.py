"""Detect documents that contain a benchmark item, either verbatim or with edits.

Texts and items are lower-cased, and every run of ASCII punctuation and whitespace is collapsed to
one space. The CGK index generates candidate positions, which are verified by exact edit distance.
The benchmark is indexed in blocks of bounded size, broadcast one at a time. A single block needs no
materialization or shuffle; additional blocks materialize only their matches, which are joined to
the corpus once.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.cgk import ItemIndex, substring_edit_distance
from riskpanel.llm.documents import TEXT, text_or_empty
from riskpanel.llm.tasks import apply_text_udf
from riskpanel.llm.texts import as_list, to_binary_array, to_ragged_bytes
from riskpanel.llm.verbatim import ItemTrie
from riskpanel.operators.skew import lookup_join, disable_broadcast
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables

log = logging.getLogger(__name__)

_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int>>"

_SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]+"
_SEPARATORS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds, target recall and index size limits for benchmark matching.

    A match allows at most ``max_edit_rate`` edits per character of the item. Verbatim copies are
    always found. The index is sized to reach ``target_recall`` on copies with that many
    single-character edits at random positions; fewer edits, or whole-word edits, leave longer
    segments intact and have higher recall. An item too short to allow any edit does not match
    inside a longer ASCII word, and an item of only punctuation and whitespace never matches.

    Short items can occur in a corpus by chance. An item shorter than ``phrase_chars`` is a common
    phrase if the number of documents containing it exceeds both ``phrase_texts`` and the fraction
    ``phrase_share`` of the corpus. Exact duplicates count once towards that number.

    About ``block_bytes`` of items are indexed at a time. A block is halved until its index fits in
    ``index_bytes`` or it has a single item. Each block requires one pass over the corpus.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.95
    phrase_chars: int = 32
    phrase_share: float = 0.01
    phrase_texts: int = 10
    block_bytes: int = 2**19
    index_bytes: int = 64 * 2**20


class BenchmarkMatcher:
    """Matches texts against one indexed block of benchmark items."""

    def __init__(self, ids: list[int | None], texts: pa.Array, config: MatchConfig):
        self._rate = config.max_edit_rate
        pairs = list(zip(ids, normalise(texts)))
        self._items = [
            pair for pair in pairs if self._rate * len(pair[1].decode()) >= 1
        ]
        fuzzy_items = [item for _, item in self._items]
        self._index = ItemIndex(fuzzy_items, config.max_edit_rate, config.target_recall)
        short_items = [pair for pair in pairs if self._rate * len(pair[1].decode()) < 1]
        self._short_ids = [item_id for item_id, _ in short_items]
        self._trie = ItemTrie([item for _, item in short_items])

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching item ids and their edit distances for each text."""
        normalised = normalise(texts)
        results: list[list[tuple]] = [[] for _ in normalised]
        for (text_idx, item_idx), offsets in self._index.candidates(normalised).items():
            item_id, item_bytes = self._items[item_idx]
            item = item_bytes.decode()
            max_edits = int(self._rate * len(item))
            # An inserted character takes up to four bytes.
            regions = _extract_candidate_regions(
                normalised[text_idx], offsets, len(item_bytes) + 4 * max_edits
            )
            eligible = (
                region for region in regions if len(region) >= len(item) - max_edits
            )
            distance = min(
                (substring_edit_distance(item, region) for region in eligible),
                default=math.inf,
            )
            if distance <= max_edits:
                results[text_idx].append((item_id, distance))
        for text_idx, item_idx in self._trie.copies(normalised):
            results[text_idx].append((self._short_ids[item_idx], 0))
        return pa.array(results, pa.list_(_MATCH_TYPE))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, a sorted array of ``item_id`` and edit ``distance``.

    Existing columns with those names are replaced. Texts are searched in full, and null or empty
    texts are never flagged. Duplicate documents are kept, benchmark items are deduplicated, and an
    item with a null id is reported with a null ``item_id``. An empty benchmark flags no rows; an
    empty corpus returns no rows.
    """
    matches_col = unique_column_name(docs, "found")
    new_columns = {
        "contaminated": F.size(matches_col) > 0,
        "matches": F.array_sort(matches_col),
    }
    return (
        _add_matches(docs, benchmark, config, matches_col)
        .withColumns(new_columns)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all columns unchanged.

    Items returned by ``find_common_phrases``, such as "A.", are logged and excluded from matching.
    """
    common = find_common_phrases(docs, benchmark, config)
    matches_col = unique_column_name(docs, "found")
    if not common.isEmpty():
        log.warning(
            "benchmark items that are too common to be leaks: %s", common.take(20)
        )
        benchmark = benchmark.join(disable_broadcast(common), TEXT, "left_anti")
    return (
        _add_matches(docs, benchmark, config, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def find_common_phrases(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the short items that are too frequent in the corpus to indicate leakage.

    Each row has the item's ``text`` and ``texts``, the number of distinct texts containing it.
    This takes a pass over the corpus, unless the benchmark has no short items.
    """
    stripped_text = F.trim(F.regexp_replace(TEXT, _SEPARATOR_PATTERN, " "))
    short_items = (
        benchmark.filter(F.length(stripped_text) < config.phrase_chars)
        .select(TEXT)
        .distinct()
    )
    if short_items.isEmpty():
        return short_items.limit(0).withColumn("texts", F.lit(0).cast("long"))
    items = short_items.withColumn("item_id", F.xxhash64(TEXT))
    with_matches = _add_matches(docs.select(TEXT), items, config, "found")
    hits = with_matches.select(
        _text_digest(), F.explode("found.item_id").alias("item_id")
    ).distinct()
    counts = hits.groupBy("item_id").agg(F.count("*").alias("texts"))
    threshold = max(config.phrase_share * docs.count(), config.phrase_texts)
    frequent = disable_broadcast(counts.filter(F.col("texts") > threshold))
    return materialize(items.join(frequent, "item_id").drop("item_id"))


def build_broadcastable_matchers(
    block: pa.Table, config: MatchConfig
) -> Iterator[BenchmarkMatcher]:
    """Yield matchers for a block of items, splitting it until each is small enough to broadcast."""
    matcher = BenchmarkMatcher(
        block["item_id"].to_pylist(), block[TEXT].combine_chunks(), config
    )
    if len(block) < 2 or len(pickle.dumps(matcher)) <= config.index_bytes:
        yield matcher
        return
    del matcher
    for half in (block[: len(block) // 2], block[len(block) // 2 :]):
        yield from build_broadcastable_matchers(half, config)


def normalise(texts: pa.Array) -> list[bytes]:
    """Lower-case texts, collapse runs of ASCII punctuation and whitespace to one space, and trim."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] == ord(" "))) + 1
    collapsed = to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return [text.strip() for text in as_list(collapsed)]


def _add_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, output_col: str
) -> DataFrame:
    spark = docs.sparkSession
    items = (
        benchmark.select(F.col("item_id").cast("long"), TEXT)
        .dropna(subset=TEXT)
        .distinct()
    )
    [total_bytes] = items.agg(F.sum(F.octet_length(TEXT))).first()
    num_blocks = max(math.ceil((total_bytes or 0) / config.block_bytes), 1)

    def iter_match_exprs() -> Iterator[Column]:
        for block_idx in range(num_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", TEXT), F.lit(num_blocks)) == block_idx
            )
            for matcher in build_broadcastable_matchers(
                block.toArrow().sort_by(TEXT), config
            ):
                yield _matches_column(spark, matcher)

    match_exprs = iter_match_exprs()
    first = next(match_exprs)
    second = next(match_exprs, None)
    if second is None:
        return docs.withColumn(output_col, first)
    join_key = unique_column_name(docs, "digest")
    hits = _materialize_matches(docs, chain([second], match_exprs)).toDF(
        join_key, output_col
    )
    joined = lookup_join(
        docs.withColumn(join_key, _text_digest()), hits, [join_key], "left"
    )
    stored_matches = F.from_json(F.coalesce(output_col, F.lit("[]")), _MATCHES_SCHEMA)
    return joined.withColumn(output_col, F.concat(stored_matches, first)).drop(join_key)


def _materialize_matches(docs: DataFrame, match_exprs: Iterator[Column]) -> DataFrame:
    """Materialize each matched text's digest and matches, as JSON so a join can measure their size.

    Each expression runs as a separate job, so that no task holds more than one block's index.
    """
    block_results = (docs.select(TEXT, expr.alias("found")) for expr in match_exprs)
    columns = _text_digest().alias("digest"), F.explode("found").alias("match")
    hits = union_tables(materialize(df.select(*columns)) for df in block_results)
    return materialize(
        hits.groupBy("digest").agg(F.to_json(F.collect_set("match")).alias("all"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _matches_column(spark: SparkSession, matcher: BenchmarkMatcher) -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(matcher)
    return apply_text_udf(
        spark, lambda texts: broadcast_matcher.value.matches(texts), _MATCHES_SCHEMA
    )


def _extract_candidate_regions(
    text: bytes, offsets: list[int], radius: int
) -> Iterator[str]:
    """Yield the regions within ``radius`` bytes of the ascending ``offsets``, merging overlaps."""
    first_offset = offsets[0]
    for offset, next_offset in zip(offsets, [*offsets[1:], math.inf]):
        if next_offset - offset > 2 * radius:
            yield text[max(first_offset - radius, 0) : offset + radius].decode(
                errors="ignore"
            )
            first_offset = next_offset
