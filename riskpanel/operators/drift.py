"""Feature distribution drift between two model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_aliased_columns, quoted
from riskpanel.layout import CUSTOMER
from riskpanel.operators.joins import union_blocks
from riskpanel.operators.ordering import WindowAggregate, with_window_aggregates
from riskpanel.operators.reshape import by_feature, get_feature_types
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize

FEATURE_COL = "feature_name"

_SPLIT_NAMES = ("train", "test")


def compute_feature_drift(
    train: DataFrame, test: DataFrame, decimals: int = 6
) -> DataFrame:
    """Return each split's row and missing counts and an exact ``distance`` per ``train`` feature.

    The distance ranges from 0 to 1, compares non-null values, and is null if either split has none.
    Numeric features are rounded to ``decimals`` and use the Kolmogorov-Smirnov statistic: the
    maximum difference between the empirical CDFs. String features use total variation distance:
    half the sum of absolute differences in relative frequency. NaN is treated as missing.

    Each table is scanned once to build value counts. Cumulative sums for high-cardinality features
    are computed in segments, so no task holds an entire column.
    """
    train_types = get_feature_types(train)
    test_types = get_feature_types(test)
    is_string = {name: dtype == "string" for name, dtype in train_types.items()}
    if mismatched := [
        n
        for n in train_types
        if n not in test_types or (test_types[n] == "string") != is_string[n]
    ]:
        raise ValueError(
            f"features that the tables don't share: {', '.join(mismatched)}"
        )
    value_counts = materialize(
        _count_feature_values(
            train, test.selectExpr(CUSTOMER, *map(quoted, train_types)), decimals
        )
    )

    is_missing = "number_value IS NULL AND text_value IS NULL"
    count_exprs = {f"{split}_rows": f"sum({split})" for split in _SPLIT_NAMES}
    count_exprs |= {
        f"{split}_missing": f"sum(if({is_missing}, {split}, 0))"
        for split in _SPLIT_NAMES
    }
    feature_counts = {
        name: counts
        for name, *counts in value_counts.groupBy(FEATURE_COL)
        .agg(*to_aliased_columns(count_exprs))
        .collect()
    }
    totals = create_small_df(
        train.sparkSession,
        [
            (name, *feature_counts.get(name, [0] * len(count_exprs)))
            for name in train_types
        ],
        ", ".join(
            [f"{FEATURE_COL} string", *(f"{name} bigint" for name in count_exprs)]
        ),
    )

    running_sums = {
        f"{split}_so_far": WindowAggregate("sum", split) for split in _SPLIT_NAMES
    }
    numeric_counts = value_counts.filter("number_value IS NOT NULL").drop("text_value")
    cumulative_counts = with_window_aggregates(
        numeric_counts, [FEATURE_COL], ["number_value"], running_sums
    )
    string_counts = value_counts.filter("text_value IS NOT NULL").selectExpr(
        FEATURE_COL, *_SPLIT_NAMES, "true AS is_text"
    )
    combined_counts = string_counts.union(
        cumulative_counts.selectExpr(FEATURE_COL, *running_sums, "false")
    )
    freq_diff = " - ".join(
        f"try_divide({split}, {split}_rows - {split}_missing)" for split in _SPLIT_NAMES
    )
    # Clamp to 1, since accumulated rounding error could push the distance above it.
    total_variation = f"if(sum(abs({freq_diff})) > 2, 1D, sum(abs({freq_diff})) / 2)"
    distance = F.expr(
        f"if(any(is_text), {total_variation}, max(abs({freq_diff}))) AS distance"
    )
    # Both tables are safe to broadcast: they have at most one row per feature.
    distances = (
        combined_counts.join(F.broadcast(totals), FEATURE_COL)
        .groupBy(FEATURE_COL)
        .agg(distance)
    )
    return totals.coalesce(1).join(F.broadcast(distances), FEATURE_COL, "left")


def _count_feature_values(
    train: DataFrame, test: DataFrame, decimals: int
) -> DataFrame:
    """Count the rows in each split by feature and value, including nulls."""
    unpivoted_df = union_blocks(
        dict(zip(_SPLIT_NAMES, map(by_feature, (train, test)), strict=True)), "side"
    )
    # Skip slow decimal rounding for integer values, which are common. Adding zero converts -0 to 0.
    is_integer = "number_value = rint(number_value)"
    rounded = f"if({is_integer}, number_value, round(number_value, {decimals}))"
    numeric_value = F.expr(f"nanvl({rounded}, NULL) + 0D AS number_value")
    count_exprs = {split: f"count_if(side = '{split}')" for split in _SPLIT_NAMES}
    return unpivoted_df.groupBy(FEATURE_COL, numeric_value, "text_value").agg(
        *to_aliased_columns(count_exprs)
    )
