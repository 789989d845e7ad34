"""Exponentially weighted moving averages over each customer's history.

With half-life ``h``, the value at a customer's statement ``t`` is the mean of their non-null values
at statements ``i <= t``, weighted by ``0.5 ** ((t - i) / h)``. It is null before the first value; a
later null counts as a step and carries the previous result forward. Customers are independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskpanel.functions.compose import to_select_exprs, to_aliased_columns
from riskpanel.functions.decay import (
    PRIOR_STATE,
    ROW,
    SmoothedSeries,
    smooth_batches,
    add_prior_states,
)
from riskpanel.layout import (
    CUSTOMER,
    HISTORY_ORDER,
    STATEMENT,
    STATEMENT_KEYS,
    require_columns,
)
from riskpanel.operators.ordering import CUMULATIVE_FRAME, join_segments, over
from riskpanel.operators.skew import SEGMENT_COL, split_into_segments
from riskpanel.sources.scratch import materialize

HALF_LIVES = (2, 4)

# Smoothing a constant introduces floating-point noise; report a smaller standard deviation as 0.
_ZERO_STD_TOLERANCE = 1e-9

_SEGMENT_KEYS = [CUSTOMER, SEGMENT_COL]


def plan_smoothing_stages(
    columns: Sequence[str], half_lives: Sequence[float], cascade: bool = False
) -> list[list[SmoothedSeries]]:
    """Group the series to compute into stages that each depend only on earlier stages."""
    if not columns or not half_lives or min(half_lives) <= 0:
        raise ValueError("smoothing needs at least one column, and positive half-lives")
    if not cascade:
        return [
            [
                SmoothedSeries(column, half_life)
                for column in columns
                for half_life in half_lives
            ]
        ]
    stages = []
    for half_life in half_lives:
        stages.append([SmoothedSeries(column, half_life) for column in columns])
        columns = [spec.name for spec in stages[-1]]
    return stages


def compute_smoothed_series(
    statements: DataFrame,
    columns: Sequence[str],
    half_lives: Sequence[float] = HALF_LIVES,
    cascade: bool = False,
) -> DataFrame:
    """Return each statement's sequence number and a ``<column>ewm<half-life>`` column per series.

    With ``cascade``, each half-life smooths the previous one's output, as in ``s_3ewm2ewm4``.

    Long histories are split into segments and smoothed in parallel. Each segment starts from the
    exact final state of the preceding segments, computed from their summaries.
    """
    require_columns(statements, columns)
    stages = plan_smoothing_stages(columns, half_lives, cascade)
    values = statements.selectExpr(
        *STATEMENT_KEYS, *(f"double({c}) AS {c}" for c in columns)
    )
    segmented = split_into_segments(values, [CUSTOMER], HISTORY_ORDER)

    carry_states: list[DataFrame] = []
    if segmented.heavy is not None:
        carry_states.append(
            _compute_carry_state(segmented.heavy, HISTORY_ORDER, stages[0])
        )
        for stage_index in range(1, len(stages)):
            carry_states[-1] = materialize(carry_states[-1])
            # Duplicate statements have different values once smoothed, so order by statement_no.
            stage_input = _apply_smoothing_stages(
                segmented.heavy, stages[:stage_index], carry_states
            )
            carry_states.append(
                _compute_carry_state(stage_input, ["statement_no"], stages[stage_index])
            )

    series_cols = [spec.name for chain in zip(*stages) for spec in chain]
    smoothed = _apply_smoothing_stages(segmented.rows, stages, carry_states)
    return smoothed.selectExpr(CUSTOMER, "statement_no", STATEMENT, *series_cols)


def compute_smoothed_summary(
    statements: DataFrame,
    columns: Sequence[str],
    half_lives: Sequence[float] = HALF_LIVES,
    cascade: bool = False,
) -> DataFrame:
    """Compute the mean, std, min, max and last value of each smoothed series per customer."""
    smoothed = compute_smoothed_series(statements, columns, half_lives, cascade)
    templates = {
        "mean": "avg({0})",
        "std": f"if(stddev_samp({{0}}) < {_ZERO_STD_TOLERANCE}, 0D, stddev_samp({{0}}))",
        "min": "min({0})",
        "max": "max({0})",
        "last": "max_by({0}, statement_no)",
    }
    summary_aggs = {
        f"{name}_{statistic}": template.format(name)
        for name in smoothed.drop(CUSTOMER, "statement_no", STATEMENT).columns
        for statistic, template in templates.items()
    }
    return smoothed.groupBy(CUSTOMER).agg(*to_aliased_columns(summary_aggs))


def summarise_groups(
    statements: DataFrame, group_cols: Sequence[str], series: Sequence[SmoothedSeries]
) -> DataFrame:
    """Aggregate each group of consecutive statements into a fixed-size summary.

    The summary holds the statement count (``steps``) and, per series, the smoothed mean, its
    ``_weight`` as of the last non-null value, and the number of steps since that value (``_idle``).
    """
    segmented = split_into_segments(
        statements, group_cols, [c for c in HISTORY_ORDER if c not in group_cols]
    )
    row_summaries = _init_row_summaries(segmented.rows, series)
    summaries = merge_summaries(
        row_summaries, [*group_cols, SEGMENT_COL], HISTORY_ORDER, series
    )
    if segmented.heavy is None:
        return summaries.drop(SEGMENT_COL)
    return merge_summaries(summaries, group_cols, [SEGMENT_COL], series)


def merge_summaries(
    summaries: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    series: Sequence[SmoothedSeries],
) -> DataFrame:
    """Merge each group's summaries, ordered by ``order_cols``. Each group must fit in one task."""
    reverse_window = over(
        group_cols, [f"{column} DESC" for column in order_cols], CUMULATIVE_FRAME
    )
    age_exprs = {}
    weight_exprs = {}
    merge_aggs = {"steps": "sum(steps)"}
    for spec in series:
        name = spec.name
        age_col = f"_age_{spec.name}"
        weight_col = f"_weight_{spec.name}"
        age_exprs[age_col] = f"if({name} IS NULL, NULL, _later_steps + {name}_idle)"
        # Measure ages from the group's last non-null value so the weights cannot all underflow.
        min_age = f"min({age_col}) OVER (PARTITION BY {', '.join(group_cols)})"
        weight_exprs[weight_col] = (
            f"{name}_weight * pow(0.5D, ({age_col} - {min_age}) / {spec.half_life}D)"
        )
        merge_aggs[name] = f"sum({weight_col} * {name}) / sum({weight_col})"
        merge_aggs[f"{name}_weight"] = f"sum({weight_col})"
        merge_aggs[f"{name}_idle"] = f"min({age_col})"
    return (
        summaries.selectExpr(
            "*", f"sum(steps) {reverse_window} - steps AS _later_steps"
        )
        .selectExpr("*", *to_select_exprs(age_exprs))
        .selectExpr("*", *to_select_exprs(weight_exprs))
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(merge_aggs))
    )


def _init_row_summaries(df: DataFrame, series: Sequence[SmoothedSeries]) -> DataFrame:
    fields = {"steps": "1L"}
    for spec in series:
        fields |= {
            spec.name: spec.source,
            f"{spec.name}_weight": "1D",
            f"{spec.name}_idle": "0L",
        }
    return df.selectExpr("*", *to_select_exprs(fields))


def _compute_carry_state(
    heavy_df: DataFrame, order_cols: Sequence[str], stage: Sequence[SmoothedSeries]
) -> DataFrame:
    """Compute the initial state of each heavy segment. The number of segments is bounded."""
    summaries = merge_summaries(
        _init_row_summaries(heavy_df, stage), _SEGMENT_KEYS, order_cols, stage
    )
    schema = f"{summaries.schema.toDDL()}, {PRIOR_STATE} array<double>, offset bigint"
    carry_state = summaries.groupBy(CUSTOMER).applyInPandas(
        lambda segments: add_prior_states(stage, segments.sort_values(SEGMENT_COL)),
        schema,
    )
    return carry_state.select(*_SEGMENT_KEYS, PRIOR_STATE, "offset")


def _apply_smoothing_stages(
    df: DataFrame, stages: list[list[SmoothedSeries]], carry_states: list[DataFrame]
) -> DataFrame:
    """Apply the stages to segmented rows, starting heavy segments from each stage's carry state."""
    series = [spec for stage in stages for spec in stage]
    source_cols = [spec.source for spec in stages[0]]
    numbered = df.selectExpr(
        "*", f"row_number() {over(_SEGMENT_KEYS, HISTORY_ORDER)} AS {ROW}"
    )
    offset_expr = "0L"
    prior_expr = f"array_repeat(double(NULL), {2 * len(series)})"
    if carry_states:
        for i, carry_state in enumerate(carry_states):
            renamed = carry_state.toDF(
                *_SEGMENT_KEYS, f"{PRIOR_STATE}_{i}", f"_offset_{i}"
            )
            numbered = join_segments(numbered, renamed, _SEGMENT_KEYS)
        states_sql = ", ".join(f"{PRIOR_STATE}_{i}" for i in range(len(carry_states)))
        offset_expr = "coalesce(_offset_0, 0L)"
        prior_expr = f"coalesce(concat({states_sql}), {prior_expr})"

    passthrough_cols = [*STATEMENT_KEYS, SEGMENT_COL, "statement_no"]
    prepared = numbered.sortWithinPartitions(*_SEGMENT_KEYS, *HISTORY_ORDER).selectExpr(
        *STATEMENT_KEYS,
        SEGMENT_COL,
        f"{ROW} + {offset_expr} AS statement_no",
        ROW,
        f"if({ROW} = 1, {prior_expr}, NULL) AS {PRIOR_STATE}",
        *dict.fromkeys(source_cols),
    )
    schema = prepared.selectExpr(
        *passthrough_cols, *(f"double(NULL) AS {spec.name}" for spec in series)
    ).schema
    return prepared.mapInArrow(
        partial(smooth_batches, series, passthrough_cols), schema.toNullable()
    )
