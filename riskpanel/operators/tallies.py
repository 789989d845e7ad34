"""Exact counts for the ranking metric, for numeric customer IDs and group keys.

Metric curves and permutation trials rank every customer a hundred times. Because all columns are
numeric, a ranking segment can be shuffled as one packed array, which is far cheaper than shuffling
individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.operators.skew import (
    MAX_SEGMENTS,
    SEGMENT_COL,
    get_heavy_group_threshold,
)

_ROW_DTYPE = np.dtype(
    [("_descending", "float64"), ("_customer", "int64"), ("_target", "int8")]
)

# A task packs and flushes its buffer when the row or prediction count reaches its threshold.
_ROWS_PER_PACKING = 500_000
_PREDICTIONS_PER_PACKING = 2_000_000

_SAMPLES_PER_SEGMENT = 10


def compute_packed_ranking_counts(
    scores: DataFrame,
    group_cols: Sequence[str],
    negative_weight: int,
    cutoff: float,
    position_col: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``positives``, ``captured`` and ``concordant`` for each group.

    Each ranking is range-partitioned into segments that are sorted and aggregated independently.
    The merge step needs only a few counts per segment and one bit per row to locate the cutoff.

    If ``position_col`` is set, predictions are arrays of equal length within a group. Each array
    position is ranked separately, without exploding the arrays into one row per prediction.
    """
    key_cols = list(group_cols)
    position_cols = [position_col] if position_col else []
    group_cols = key_cols + position_cols
    key_schema = scores.selectExpr(
        *key_cols, *(f"0L AS {name}" for name in position_cols)
    ).schema
    key_schema = key_schema.toNullable().toDDL()
    numerator, denominator = (
        Fraction(cutoff).limit_denominator(1_000_000).as_integer_ratio()
    )
    rows = scores.selectExpr(
        *key_cols,
        f"xxhash64({', '.join(key_cols) or 0}) AS _ranking",
        f"cast({PREDICTION if position_col else f'array({PREDICTION})'} AS array<double>) AS _predictions",
        f"coalesce(bigint({CUSTOMER}), {-(2**63)}L) AS _customer",
        f"coalesce(int({TARGET}), -1) AS _target",
    )

    def to_sort_key(descending: np.ndarray, customer: np.ndarray) -> np.ndarray:
        """Encode composite keys as complex numbers, which sort by real, then imaginary part."""
        return np.column_stack([descending, customer]).view(complex).ravel()

    boundaries = {
        ranking: np.sort(to_sort_key(*sample))[
            _SAMPLES_PER_SEGMENT::_SAMPLES_PER_SEGMENT
        ].copy()
        for ranking, *sample in _sample_sort_keys(rows)
    }

    def split_segments(
        records: np.ndarray, ranking: tuple[int, int]
    ) -> Iterator[tuple[int, bytes]]:
        records = records.compress(~np.isnan(records["_descending"]))
        key = to_sort_key(records["_descending"], records["_customer"])
        segment_ids = np.searchsorted(boundaries.get(ranking, []), key)
        chunks = np.split(
            records.take(segment_ids.argsort()), np.bincount(segment_ids).cumsum()
        )
        return (
            (index, chunk.tobytes()) for index, chunk in enumerate(chunks) if len(chunk)
        )

    def pack_buffer(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        indexed = table.select([*key_cols, "_ranking"]).append_column(
            "_at", [np.arange(len(table))]
        )
        by_group = indexed.group_by([*key_cols, "_ranking"], use_threads=False)
        groups = by_group.aggregate([("_at", "list")])
        chunks = []
        for group_id, ranking in enumerate(groups["_ranking"].to_pylist()):
            group_rows = table.take(groups["_at_list"][group_id].values)
            records = np.empty(len(group_rows), _ROW_DTYPE)
            records["_customer"], records["_target"] = (
                group_rows["_customer"],
                group_rows["_target"],
            )
            flat = (
                group_rows["_predictions"]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
            )
            for pos, predictions in enumerate(flat.reshape(len(records), -1).T):
                records["_descending"] = 0.0 - predictions
                chunks += [
                    (group_id, pos, *chunk)
                    for chunk in split_segments(records, (ranking, pos))
                ]
        if chunks:
            group_ids, positions, segment_ids, packed = map(
                list, zip(*chunks, strict=True)
            )
            key = {
                name: groups[name].take(group_ids) for name in key_cols
            } | dict.fromkeys(position_cols, positions)
            yield from pa.table(
                key | {SEGMENT_COL: segment_ids, "_rows": packed}
            ).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count, prediction_count = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            prediction_count += len(batch["_predictions"].flatten())
            if (
                row_count >= _ROWS_PER_PACKING
                or prediction_count >= _PREDICTIONS_PER_PACKING
            ):
                yield from pack_buffer(buffer)
                buffer, row_count, prediction_count = [], 0, 0
        if row_count:
            yield from pack_buffer(buffer)

    def build_result_row(
        table: pa.Table, key_names: list[str], **aggregates: object
    ) -> pa.Table:
        key = {name: table[name].slice(0, 1) for name in key_names}
        return pa.table(key | {name: [value] for name, value in aggregates.items()})

    def aggregate_segment(chunks: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(chunks["_rows"].to_pylist()), _ROW_DTYPE)
        targets = records["_target"][
            np.lexsort((records["_customer"], records["_descending"]))
        ]
        cum_positives = np.cumsum(targets == 1)
        counts = {"row_count": len(records), "positives": int(cum_positives[-1])}
        pairs = {
            "_zeros": int((targets == 0).sum()),
            "_pairs": int(cum_positives[targets == 0].sum()),
        }
        bitmap = np.packbits(targets == 1).tobytes()
        return build_result_row(
            chunks, [*group_cols, SEGMENT_COL], **counts, **pairs, _bits=bitmap
        )

    def compute_weight(
        count: int | np.ndarray, positives: int | np.ndarray
    ) -> int | np.ndarray:
        return positives + negative_weight * (count - positives)

    def merge_segments(partial_counts: pa.Table) -> pa.Table:
        segments = partial_counts.sort_by(SEGMENT_COL).to_pylist()
        limit = (
            sum(compute_weight(seg["row_count"], seg["positives"]) for seg in segments)
            * numerator
            // denominator
        )
        count = positives = captured = concordant = 0
        for seg in segments:
            if compute_weight(count, positives) <= limit:
                positive_idx = np.flatnonzero(
                    np.unpackbits(np.frombuffer(seg["_bits"], np.uint8))
                )
                cum_weight = compute_weight(
                    count + positive_idx + 1,
                    positives + np.arange(len(positive_idx)) + 1,
                )
                captured += int((cum_weight <= limit).sum())
            concordant += seg["_pairs"] + positives * seg["_zeros"]
            count = count + seg["row_count"]
            positives = positives + seg["positives"]
        counts = {"row_count": count, "positives": positives, "captured": captured}
        return build_result_row(
            partial_counts, group_cols, **counts, concordant=float(concordant)
        )

    count_schema = "row_count bigint, positives bigint"
    packed = rows.mapInArrow(
        pack_partition, f"{key_schema}, {SEGMENT_COL} bigint, _rows binary"
    )
    segment_counts = packed.groupBy(*group_cols, SEGMENT_COL).applyInArrow(
        aggregate_segment,
        f"{key_schema}, {SEGMENT_COL} bigint, {count_schema}, _zeros bigint, _pairs bigint, _bits binary",
    )
    schema = f"{key_schema}, {count_schema}, captured bigint, concordant double"
    return segment_counts.groupBy(*group_cols).applyInArrow(merge_segments, schema)


def _sample_sort_keys(
    rows: DataFrame,
) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Yield a bounded sample of each ranking's sort keys. It affects partitioning, not results."""
    [prediction_count] = rows.selectExpr(
        "coalesce(sum(array_size(_predictions)), 0)"
    ).first()
    segment_size = max(
        4 * get_heavy_group_threshold(rows.sparkSession),
        prediction_count / MAX_SEGMENTS,
    )
    sampled = rows.sample(min(_SAMPLES_PER_SEGMENT / segment_size, 1.0), seed=1)
    keys = sampled.selectExpr(
        "_ranking", "_customer", "posexplode(_predictions) AS (_at, _own)"
    )
    by_ranking = keys.toArrow().group_by(["_ranking", "_at"])
    for row in by_ranking.aggregate(
        [("_own", "list"), ("_customer", "list")]
    ).to_pylist():
        descending = 0.0 - np.array(row["_own_list"], float)
        yield (row["_ranking"], row["_at"]), descending, np.array(row["_customer_list"])
