"""Data skew handling for groups that are too large for one task.

A pooled account or a scorecard can make up a third of a table. Aggregations handle this through
partial aggregation before the shuffle, but windows and joins send a whole group to one task. This
module detects these heavy groups, splits them into ordered segments for windows, and salts them
for joins.

Sampling only affects partitioning. Every row is processed, and results never depend on which rows
were sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import balanced_sum, quoted, unique_column_name
from riskpanel.session import SHUFFLE_PARTITIONS
from riskpanel.sources.scratch import materialize

# Session config keys and defaults: the row count at which a group is considered heavy, and the
# maximum measured size of a broadcast lookup table.
HEAVY_ROWS_SETTING = "spark.riskpanel.heavyGroupRows"
HEAVY_ROWS = 25_000
BROADCAST_BYTES_SETTING = "spark.riskpanel.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20

# Limits on the data collected and broadcast. Any group left out holds under 1/20,000 of the table
# and falls back to Spark's regular sort, which can spill to disk.
MAX_HEAVY_GROUPS = 20_000
MAX_SEGMENTS = 50_000

SEGMENT_COL = "_segment"

_VARIABLE_LENGTH_TYPES = ("string", "binary")

_SEED = 1
_SAMPLES_PER_HEAVY_GROUP = 100
_SAMPLES_PER_SEGMENT = 10
_SEGMENTS_PER_PARTITION = 8


def get_heavy_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is split across multiple tasks."""
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(HEAVY_ROWS)))


@dataclass(frozen=True)
class HeavyGroups:
    """The membership predicate, estimated total row count and number of splits for heavy groups."""

    member: Column
    rows: int
    pieces: int


def find_heavy_groups(df: DataFrame, group_cols: Sequence[str]) -> HeavyGroups | None:
    """Find the heavy groups in one scan of the group columns; return ``None`` if there are none.

    Without group columns the whole table is one group, which is always treated as heavy.
    """
    spark = df.sparkSession
    threshold = get_heavy_group_threshold(spark)
    predicate, row_count = (
        _sample_heavy_groups(df, group_cols, threshold)
        if group_cols
        else ("true", df.count())
    )
    if not row_count:
        return None
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
    )
    num_splits = min(
        math.ceil(4 * row_count / threshold),
        _SEGMENTS_PER_PARTITION * num_partitions,
        MAX_SEGMENTS,
    )
    return HeavyGroups(F.expr(predicate), row_count, max(num_splits, 2))


def _sample_heavy_groups(
    df: DataFrame, group_cols: Sequence[str], threshold: int
) -> tuple[str, int]:
    """Return a predicate for groups estimated to reach ``threshold`` rows, and their estimated row count."""
    fraction = min(1.0, _SAMPLES_PER_HEAVY_GROUP / threshold)
    group_hash = f"xxhash64({', '.join(group_cols)})"
    group_sizes = (
        df.select(*group_cols)
        .sample(fraction, _SEED)
        .groupBy(F.expr(group_hash))
        .count()
    )
    heavy_groups = group_sizes.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    counts = dict(heavy_groups.take(MAX_HEAVY_GROUPS))
    predicate = f"{group_hash} IN ({', '.join(f'{value}L' for value in counts)})"
    return predicate, math.ceil(sum(counts.values()) / fraction)


@dataclass(frozen=True)
class SegmentedRows:
    """Rows with a ``SEGMENT_COL`` number that is non-decreasing in each group's sort order.

    ``heavy`` holds the rows of the groups that span several segments, or is ``None``. These rows
    form at most ``4 * MAX_SEGMENTS + MAX_HEAVY_GROUPS`` (group, segment) pairs for any input,
    so a table with one row per pair is safe to broadcast.
    """

    rows: DataFrame
    heavy: DataFrame | None


def split_into_segments(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> SegmentedRows:
    """Split heavy groups into contiguous, ascending ranges of ``order_cols``.

    ``df`` is scanned several times, so it must be deterministic and should be cheap to read.
    """
    heavy_groups = find_heavy_groups(df, group_cols)
    if heavy_groups is None:
        return SegmentedRows(df.withColumn(SEGMENT_COL, F.lit(0)), None)
    columns = df.columns
    sort_keys = [*group_cols, *order_cols]
    bounds = _sample_range_bounds(df, sort_keys, heavy_groups)
    if len(set(bounds)) < len(bounds):
        # Range bounds cannot split equal keys. Add a tiebreaker ID, materialized to keep it stable.
        df = materialize(df.withColumn("_copy", F.monotonically_increasing_id()))
        sort_keys.append("_copy")
        bounds = _sample_range_bounds(df, sort_keys, heavy_groups)
    segmented = _assign_segments(
        bounds,
        df.withColumns({"_heavy": heavy_groups.member, "_key": F.struct(*sort_keys)}),
    )
    output_cols = [*map(quoted, columns), SEGMENT_COL]
    return SegmentedRows(
        segmented.selectExpr(*output_cols),
        segmented.filter("_heavy").selectExpr(*output_cols),
    )


def _sample_range_bounds(
    df: DataFrame, sort_keys: list[str], heavy_groups: HeavyGroups
) -> list[str]:
    """Return ascending, evenly spaced range bounds as JSON, from a bounded sample of heavy rows."""
    sample_size = min(heavy_groups.rows, heavy_groups.pieces * _SAMPLES_PER_SEGMENT)
    sampled_keys = (
        df.select(*sort_keys)
        .sample(sample_size / heavy_groups.rows, _SEED + 1)
        .filter(heavy_groups.member)
    )
    sorted_sample = F.sort_array(F.collect_list(F.struct(*sort_keys)))
    stride = max(1, sample_size // heavy_groups.pieces)
    bounds = F.filter(sorted_sample, lambda _, i: (i + 1) % stride == 0)
    [json_bounds] = (
        sampled_keys.limit(2 * sample_size)
        .agg(F.transform(bounds, lambda bound: F.to_json(bound)))
        .first()
    )
    return json_bounds


def _assign_segments(bounds: list[str], df: DataFrame) -> DataFrame:
    """Set each heavy row's segment to the number of bounds at or below its key, using binary search.

    The search takes one step per tree level. The bounds are plan literals, so unlike those of
    ``repartitionByRange`` they are identical in every branch of the plan and on every retry.
    """
    bounds_type = f"array<{df.schema['_key'].dataType.simpleString()}>"
    search_step = F.expr(
        f"2 * {SEGMENT_COL} + if(_heavy AND get(_level, {SEGMENT_COL}) <= _key, 1, 0)"
    )
    df = df.withColumn(SEGMENT_COL, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        level_bounds = f"[{','.join(bounds[2**level - 1 :: 2 * 2**level])}]"
        df = df.withColumn("_level", F.from_json(F.lit(level_bounds), bounds_type))
        df = df.withColumn(SEGMENT_COL, search_step)
    return df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so an unbounded join side is not broadcast on a low size estimate."""
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table that is cheap to read and has unique keys.

    The lookup table is broadcast if its measured size allows. Otherwise the heavy keys are salted,
    and only their lookup rows are replicated. ``how`` is inner, left, left_semi or left_anti.
    """
    if measure_size_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join without broadcasting, salting the heavy keys of ``df`` to spread them across tasks."""
    join_keys = list(join_keys)
    heavy_groups = find_heavy_groups(df, join_keys)
    if heavy_groups is None:
        return df.join(disable_broadcast(lookup), join_keys, how)
    # The partition ID is stable across task retries, whereas a random salt could reassign rows.
    salt = F.when(
        heavy_groups.member, F.spark_partition_id() % heavy_groups.pieces
    ).otherwise(0)
    salts = F.sequence(
        F.lit(0), F.when(heavy_groups.member, heavy_groups.pieces - 1).otherwise(0)
    )
    salt_col = unique_column_name(df, "_salt")
    replicated = disable_broadcast(lookup.withColumn(salt_col, F.explode(salts)))
    return (
        df.withColumn(salt_col, salt)
        .join(replicated, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a table of scalar columns and return its size in bytes."""
    return df.selectExpr(f"coalesce(sum({row_size_expr(df)}), 0)").first()[0]


def row_size_expr(df: DataFrame) -> str:
    """Return SQL for the size in bytes of a row of scalar columns."""
    size_exprs = [
        (
            f"16L + coalesce(octet_length({quoted(name)}), 0)"
            if dtype in _VARIABLE_LENGTH_TYPES
            else "16L"
        )
        for name, dtype in df.dtypes
    ]
    return balanced_sum(size_exprs)
