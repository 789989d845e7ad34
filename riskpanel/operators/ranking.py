"""Exact ranking of scored customers, and the ranking evaluation metric.

Functions take ``scores`` with a customer ID, a binary ``target`` and a ``prediction``, and operate
per group of ``group_cols``. Rows without a prediction are skipped. The rest are ranked by descending
prediction, with ties broken by ascending customer ID, so results are independent of input order.

The metric is the mean of two components. The *capture rate* is the fraction of all defaulters found
in the top-ranked rows, up to a cutoff on cumulative class weight. The *normalised Gini* is the
weighted Gini of the ranking, divided by that of the ideal ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import (
    to_select_exprs,
    to_aliased_columns,
    floor_fraction,
)
from riskpanel.functions.rowwise import hard_label
from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.operators.ordering import (
    GROUP_SIZE,
    ROW_NUMBER,
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_aggregates,
)
from riskpanel.operators.tallies import compute_packed_ranking_counts
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables

POOLED = "pooled"

# Metric report columns; ``compute_ranking_metric`` also returns the two raw Gini values.
REPORT_COLUMNS = ("row_count", "positives", "capture_rate", "normalized_gini", "metric")


@dataclass(frozen=True)
class MetricConfig:
    """The negative class weight (positives weigh 1) and the cutoff as a fraction of total weight."""

    negative_weight: int = 20
    cut: float = 0.04

    def __post_init__(self) -> None:
        if not isinstance(self.negative_weight, int) or self.negative_weight < 1:
            raise ValueError("the class weight must be a positive whole number")
        if not 0 <= self.cut <= 1:
            raise ValueError("the cut must lie between 0 and 1")

    def weight_of(self, row_count: str, positives: str) -> str:
        """Return SQL for the total class weight, given the row count and the number of positives."""
        return f"({positives} + {self.negative_weight}L * ({row_count} - {positives}))"


DEFAULT_METRIC_CONFIG = MetricConfig()


def filter_scored(scores: DataFrame) -> DataFrame:
    """Return the rows whose prediction is neither null nor NaN."""
    return scores.filter(f"{PREDICTION} IS NOT NULL AND NOT isnan({PREDICTION})")


def with_surrogate_ids(
    customers: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Replace customer IDs with order-preserving integer surrogates and materialize the result.

    Expects one row per customer. Tie-breaking is unchanged. This is worthwhile when the rows are
    ranked repeatedly, because long IDs account for most of each ranking's shuffle size.
    """
    ranked = with_window_aggregates(customers, [], [CUSTOMER], {"_place": ROW_NUMBER})
    return materialize_fn(ranked.withColumn(CUSTOMER, F.col("_place")).drop("_place"))


def with_ranking_stats(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Add each row's rank, weight, running totals and group totals."""
    # Subtracting from zero reverses the order and makes -0.0 tie with 0.0.
    keyed = filter_scored(scores).selectExpr("*", f"0D - {PREDICTION} AS _descending")
    ranked = with_window_aggregates(
        keyed,
        group_cols,
        ["_descending", CUSTOMER],
        {
            "score_rank": ROW_NUMBER,
            "running_positives": WindowAggregate("sum", TARGET),
            "row_count": GROUP_SIZE,
            "positives": WindowAggregate("sum", TARGET, UNBOUNDED_FRAME),
        },
    )
    total_weight = rule.weight_of("row_count", "positives")
    weight_exprs = {
        "weight": rule.weight_of("1", TARGET),
        "running_weight": rule.weight_of("score_rank", "running_positives"),
        "total_weight": total_weight,
        "weight_limit": floor_fraction(total_weight, rule.cut),
    }
    return ranked.drop("_descending").selectExpr("*", *to_select_exprs(weight_exprs))


def score_and_ideal_ranks(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each row's rank by score and its rank in the ideal ordering (defaulters first)."""
    keyed = filter_scored(scores).selectExpr("*", f"-{TARGET} AS _defaulters_first")
    ideal = with_window_aggregates(
        keyed, group_cols, ["_defaulters_first", CUSTOMER], {"ideal_rank": ROW_NUMBER}
    )
    ranked = with_ranking_stats(materialize(ideal), group_cols)
    return ranked.select(
        *group_cols, CUSTOMER, TARGET, PREDICTION, "score_rank", "ideal_rank"
    )


def compute_lorenz_curve(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Return the cumulative shares of class weight and of defaulters at each rank."""
    return with_ranking_stats(scores, group_cols, rule).selectExpr(
        *group_cols,
        "score_rank",
        CUSTOMER,
        "weight",
        "running_weight",
        "running_positives",
        "running_weight / total_weight AS weight_share",
        "try_divide(running_positives, positives) AS positive_share",
    )


def filter_within_cutoff(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Return the top-ranked rows within the weight cutoff, excluding the row that crosses it."""
    within_cutoff = with_ranking_stats(scores, group_cols, rule).filter(
        "running_weight <= weight_limit"
    )
    return within_cutoff.select(
        *group_cols,
        CUSTOMER,
        TARGET,
        PREDICTION,
        "score_rank",
        "running_weight",
        "weight_limit",
    )


def compute_ranking_metric(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
    place: str | None = None,
) -> DataFrame:
    """Compute the metric and its components per group; they are null if either class is absent.

    With integer or boolean customer and group keys, predictions may be arrays of equal length
    within a group. The result then has one row per array position, with the 0-based index in the
    column named by ``place``.
    """
    dtypes = dict(scores.dtypes)
    has_integral_keys = all(
        dtypes.get(name) in ("boolean", "int", "bigint")
        for name in (*group_cols, CUSTOMER)
    )
    if place and not has_integral_keys:
        raise ValueError("arrays of predictions need numbered customers and groups")
    if place or (group_cols and has_integral_keys):
        scored = scores.dropna(subset=PREDICTION) if place else filter_scored(scores)
        counts = compute_packed_ranking_counts(
            scored, group_cols, rule.negative_weight, rule.cut, place
        )
        return metric_from_counts(counts, rule)
    count_aggs = {
        "row_count": "count(1)",
        "positives": f"count_if({TARGET} = 1)",
        "captured": f"count_if({TARGET} = 1 AND running_weight <= weight_limit)",
        "concordant": f"sum(if({TARGET} = 0, double(running_positives), 0D))",
    }
    counts = (
        with_ranking_stats(scores, group_cols, rule)
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(count_aggs))
    )
    return metric_from_counts(counts, rule)


def metric_from_counts(counts: DataFrame, rule: MetricConfig) -> DataFrame:
    """Compute the metric from four counts per group, preserving any other columns.

    The counts are ``row_count``, ``positives``, the defaulters ``captured`` within the cutoff, and
    the ``concordant`` pairs in which a defaulter ranks above a non-defaulter. The Gini is the sum
    over rows of weight * (cumulative defaulter share - cumulative weight share). Only its
    concordant-pair term depends on the order, so the ideal ranking, where every pair is
    concordant, needs no sort.
    """
    weight = f"{rule.negative_weight}D"
    # Null unless both classes are present; the null propagates to every component.
    positives = "if(0 < positives AND positives < row_count, double(positives), NULL)"
    negatives = f"(row_count - {positives})"
    total_weight = f"({positives} + {weight} * {negatives})"
    squared_weights = f"({positives} + {weight} * {weight} * {negatives})"
    constant_term = (
        f"({positives} + 1 - {total_weight} - {squared_weights} / {total_weight}) / 2"
    )
    component_exprs = {
        "capture_rate": f"captured / {positives}",
        "gini": f"{constant_term} + {weight} * concordant / {positives}",
        "ideal_gini": f"{constant_term} + {weight} * {negatives}",
    }
    return (
        counts.selectExpr("*", *to_select_exprs(component_exprs))
        .selectExpr("*", "gini / ideal_gini AS normalized_gini")
        .selectExpr("*", "(capture_rate + normalized_gini) / 2 AS metric")
        .drop("captured", "concordant")
    )


def metric_report(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Report the metric per group, without the raw Gini values."""
    return compute_ranking_metric(scores, group_cols, rule).selectExpr(
        *group_cols, *REPORT_COLUMNS
    )


def fold_report(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Report the metric per ``fold`` and pooled across all folds, keyed by ``fold_name``."""
    exploded = scores.selectExpr(
        "*", f"explode(array(string(fold), '{POOLED}')) AS fold_name"
    )
    return metric_report(exploded, [*group_cols, "fold_name"], rule)


def hard_label_report(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Compare the metric for raw scores and 0/1 hard labels, and count predicted positives."""
    labelled = filter_scored(scores).selectExpr(
        "*", f"{hard_label(PREDICTION)} AS label"
    )
    exploded = labelled.selectExpr(
        *group_cols,
        CUSTOMER,
        TARGET,
        f"posexplode(array({PREDICTION}, label)) AS (hard, {PREDICTION})",
    )
    # Count the labels and select both metrics in a single aggregation to avoid a join.
    combined = union_tables(
        [labelled, compute_ranking_metric(exploded, [*group_cols, "hard"], rule)]
    )
    report_aggs = {
        "row_count": "count(label)",
        "flagged": "count_if(label = 1)",
        "flagged_positives": f"count_if(label = 1 AND {TARGET} = 1)",
        "score_metric": "max(metric) FILTER (WHERE hard = 0)",
        "label_metric": "max(metric) FILTER (WHERE hard = 1)",
    }
    return combined.groupBy(*group_cols).agg(*to_aliased_columns(report_aggs))


def capture_by_cutoff(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Count selected rows and captured defaulters at each cutoff from 1% to 100% of class weight."""
    # Bucket rows by the first cutoff that includes them. The last row in each bucket has that
    # cutoff's running totals.
    bucketed = with_ranking_stats(scores, group_cols, rule).selectExpr(
        "*", "(100 * running_weight + total_weight - 1) div total_weight AS entry"
    )
    bucket_stats = bucketed.groupBy(
        *group_cols, "total_weight", "positives", "entry"
    ).agg(
        F.max("score_rank").alias("selected"),
        F.max("running_positives").alias("captured"),
        F.min(PREDICTION).alias("lowest"),
    )
    return (
        bucket_stats.groupBy(*group_cols, "total_weight", "positives")
        .agg(F.expr("collect_list(struct(entry, selected, captured, lowest)) AS steps"))
        .selectExpr("*", "explode(sequence(1, 100)) AS cut_percent")
        .selectExpr(
            "*",
            "array_max(filter(steps, step -> step.entry <= cut_percent)) AS reached",
        )
        .selectExpr(
            *group_cols,
            "cut_percent",
            "cut_percent * total_weight div 100 AS weight_limit",
            "coalesce(reached.selected, 0) AS selected_rows",
            "coalesce(reached.captured, 0) AS captured",
            "reached.lowest AS lowest_prediction",
            "try_divide(coalesce(reached.captured, 0), positives) AS capture_rate",
        )
    )
