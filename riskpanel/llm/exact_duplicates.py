"""Exact deduplication that avoids shuffle skew from heavily duplicated texts.

1. Each partition builds a Misra-Gries summary (Misra and Gries, 1982) of its SHA-256 digests. The
   summaries can be summed, and underestimate a true count by at most rows / (counters + 1).
2. A second pass computes the exact count and the row to keep for each digest whose estimate exceeds
   that bound. There are at most ``counters`` such heavy hitters, so they can be broadcast and their
   rows resolved map-side.
3. The remaining rows are shuffled by digest. No group among them exceeds 2 * rows / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.documents import DOC_ID, text_or_empty
from riskpanel.llm.tasks import map_batches
from riskpanel.operators.ordering import top_n_per_group
from riskpanel.sources.scratch import materialize

# Caps the broadcast at 2 MB and each shuffled group at 1/16,000 of the rows.
DEFAULT_COUNTERS = 2**15

Normaliser = Callable[[Column], Column]

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def mark_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and hex ``text_sha256`` per row.

    Texts are duplicates if they are identical after the optional ``normalise``. They are never
    truncated, and null is treated as empty. Each group keeps the row with the largest id; null ids
    sort lowest. Identical rows are counted and returned individually, and only one is marked as
    kept. Other columns are ignored, and empty input gives empty output. Text is never shuffled.
    """
    digests = _materialize_digests(docs, normalise)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    long_tail = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.max("row").over(digest_window),
        }
    )
    return long_tail.unionByName(digests.join(heavy_hitters, "digest")).selectExpr(
        f"row.{DOC_ID}",
        f"winner.{DOC_ID} AS keep_id",
        "group_size",
        "row.number = winner.number AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as kept, with all columns unchanged."""
    digest_col, winner_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(docs, normalise), counters
    ).select("digest", "winner")
    hashed = docs.withColumn(digest_col, _text_digest(normalise))
    joined = hashed.join(
        F.broadcast(heavy_hitters.toDF(digest_col, winner_col)), digest_col, "left"
    )
    candidates = joined.filter(
        F.col(winner_col).isNull() | F.col(winner_col)[DOC_ID].eqNullSafe(F.col(DOC_ID))
    )
    deduplicated = top_n_per_group(
        candidates.drop(winner_col), [digest_col], [F.desc(DOC_ID)], 1, rank_col
    )
    return deduplicated.drop(digest_col, rank_col)


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact ``group_size`` and ``winner``."""
    if counters < 1:
        raise ValueError("there must be at least one counter")

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries_summary(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    summaries = map_batches(
        digests.select("digest"), summarise_partition, "digest binary, count long"
    )
    estimates = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    frequent = estimates.filter(
        F.col("count") > max(digests.count() // (counters + 1), 1)
    )
    grouped = digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy(
        "digest"
    )
    return materialize(
        grouped.agg(F.count("*").alias("group_size"), F.max("row").alias("winner"))
    )


def misra_gries_summary(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Build the Misra-Gries summary of a stream of digests, one batch at a time."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch, np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    return summary


def _materialize_digests(docs: DataFrame, normalise: Normaliser | None) -> DataFrame:
    """Materialize each row's digest, id and unique row number, so that the numbers stay stable."""
    row = F.struct(DOC_ID, F.monotonically_increasing_id().alias("number"))
    return materialize(
        docs.select(_text_digest(normalise).alias("digest"), row.alias("row"))
    )


def _text_digest(normalise: Normaliser | None) -> Column:
    text = (
        F.coalesce(normalise(text_or_empty()), F.lit(""))
        if normalise
        else text_or_empty()
    )
    return F.unhex(F.sha2(text, 256))
