"""Skew-tolerant running totals, ranks and top-N selection per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs, to_aliased_columns, quoted
from riskpanel.operators.skew import SEGMENT_COL, split_into_segments

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Null-safe SQL templates for merging two partial aggregates.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class WindowAggregate:
    """The ``sum``, ``min`` or ``max`` of an SQL expression over one of the frames above."""

    function: str
    value: str
    frame: str = CUMULATIVE_FRAME


ROW_NUMBER = WindowAggregate("sum", "1")
GROUP_SIZE = WindowAggregate("sum", "1", UNBOUNDED_FRAME)


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: str = ""
) -> str:
    """Build an SQL ``OVER`` clause."""
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"OVER ({partition_by}ORDER BY {', '.join(order_cols)} {frame})"


def with_window_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add window aggregates partitioned by ``group_cols`` and ordered by ascending ``order_cols``.

    The result matches a regular window. Heavy groups are windowed per segment and then merged
    with the totals of the other segments, so no single task processes the whole group.
    Pass empty ``group_cols`` for a global window.
    """
    segmented = split_into_segments(df, group_cols, order_cols)
    segment_keys = [*group_cols, SEGMENT_COL]
    partial_exprs = {
        name: f"{spec.function}({spec.value}) {over(segment_keys, order_cols, spec.frame)}"
        for name, spec in aggregates.items()
    }
    windowed = segmented.rows.selectExpr("*", *to_select_exprs(partial_exprs))
    if segmented.heavy is None:
        return windowed.drop(SEGMENT_COL)

    # The totals have one row per segment, so they fit in one partition even for a global window.
    # Partitioning by an always-true expression avoids Spark's unpartitioned window warning.
    partition_cols = group_cols or [f"{SEGMENT_COL} >= 0"]
    total_exprs = {}
    carry_exprs = {}
    merged_exprs = {}
    for name, spec in aggregates.items():
        carry_col = f"_carried_{name}"
        is_unbounded = spec.frame == UNBOUNDED_FRAME
        window = over(
            partition_cols,
            [SEGMENT_COL],
            UNBOUNDED_FRAME if is_unbounded else PRECEDING_FRAME,
        )
        total_exprs[name] = f"{spec.function}({spec.value})"
        carry_exprs[carry_col] = f"{spec.function}({name}) {window}"
        template = (
            "coalesce({0}, {1})" if is_unbounded else _MERGE_TEMPLATES[spec.function]
        )
        merged_exprs[name] = template.format(carry_col, name)
    per_segment = segmented.heavy.groupBy(*segment_keys).agg(
        *to_aliased_columns(total_exprs)
    )
    joined = join_segments(
        windowed,
        per_segment.selectExpr(*segment_keys, *to_select_exprs(carry_exprs)),
        segment_keys,
    )
    return joined.selectExpr(*map(quoted, df.columns), *to_select_exprs(merged_exprs))


def join_segments(
    df: DataFrame, per_segment: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    """Left join the values of each heavy segment; rows outside heavy groups get nulls.

    The number of heavy segments is bounded, so ``per_segment`` is safe to broadcast.
    """
    # A struct join key makes the join null-safe.
    join_key = F.struct(*segment_keys)
    lookup = per_segment.withColumn("_key", join_key).drop(*segment_keys)
    return df.join(F.broadcast(lookup), join_key == F.col("_key"), "left").drop("_key")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a heavy group
    shuffles at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, including any null values."""
    return top_n_per_group(df, group_cols, order_cols, 1, "_place").drop("_place")
