"""Fast approximations with documented accuracy that shuffle sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import (
    to_select_exprs,
    to_aliased_columns,
    floor_fraction,
)
from riskpanel.layout import CUSTOMER, DATE, PREDICTION, TARGET
from riskpanel.operators.ordering import CUMULATIVE_FRAME, UNBOUNDED_FRAME, over
from riskpanel.operators.ranking import (
    REPORT_COLUMNS,
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    metric_from_counts,
    metric_report,
    filter_scored,
)
from riskpanel.operators.skew import lookup_join
from riskpanel.sources.scratch import materialize

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

_NUM_SCORE_BINS = 4096

# Together these bound the rank error of a weighted quantile by 1/2,000 + 1/10,000.
_QUANTILES, _QUANTILE_ACCURACY = 2000, 10_000


def estimate_customers_by_month(
    statements: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exact row counts and estimated customer counts per ``statement_month`` and for 'all'."""
    monthly_sketches = statements.groupBy(
        *group_cols, F.trunc(DATE, "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(CUSTOMER, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods_expr = (
        "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS statement_month"
    )
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy(*group_cols, "statement_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def estimate_metric(
    scores: DataFrame,
    group_cols: Sequence[str],
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate the metric report from a probability histogram, built in one scan without a sort.

    The errors in capture rate and normalised Gini are each at most
    ``tolerance + 1 / sqrt(positives)``. The histogram also gives the worst-case error, and groups
    that exceed the bound fall back to exact ranking. Grouping keys must not be null.
    """
    weight = rule.weight_of("size", "hits")
    running_window, full_window = (
        over(group_cols, ["bin DESC", "turn"], frame)
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    buckets = _build_score_histogram(filter_scored(scores), group_cols).selectExpr(
        "*",
        f"sum(hits) {running_window} - hits AS earlier_hits",
        f"sum({weight}) {running_window} - {weight} AS earlier_weight",
        f"sum({weight}) {full_window} AS total_weight",
    )
    remaining_weight = f"{floor_fraction('total_weight', rule.cut)} - earlier_weight"
    captured_fraction = f"least(greatest(({remaining_weight}) / {weight}, 0D), 1D)"
    # Assume classes are evenly mixed within a bucket; the doubtful_* columns bound the error.
    agg_exprs = {
        "row_count": "sum(size)",
        "positives": "sum(hits)",
        "captured": f"sum(hits * {captured_fraction})",
        "concordant": "sum((size - hits) * (earlier_hits + hits / 2))",
        "doubtful_hits": f"sum(if(0 < {captured_fraction} AND {captured_fraction} < 1, hits, 0))",
        "doubtful_pairs": "sum((size - hits) * (hits / 2))",
    }
    max_error = (
        f"greatest(doubtful_hits, {rule.negative_weight} * doubtful_pairs / ideal_gini)"
    )
    estimates = materialize(
        metric_from_counts(
            buckets.groupBy(*group_cols).agg(*to_aliased_columns(agg_exprs)), rule
        ).selectExpr(
            *group_cols,
            *REPORT_COLUMNS,
            f"metric IS NULL OR {max_error} <= {tolerance}D * positives + sqrt(positives) AS close_enough",
        )
    )
    accepted_estimates = estimates.filter("close_enough").drop("close_enough")
    fallback_groups = estimates.filter("NOT close_enough").select(*group_cols)
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_scores = lookup_join(scores, fallback_groups, group_cols, "left_semi")
    return accepted_estimates.unionByName(
        metric_report(fallback_scores, group_cols, rule)
    )


def _build_score_histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and positives per score bucket, with a bounded number of buckets per group.

    Ties are broken by customer ID, so a bin whose scores are all equal is subdivided by the first
    byte of the ID. This keeps large ties from exhausting the error tolerance.
    """
    binned_df = scores.selectExpr(
        "*",
        f"int(least(greatest({PREDICTION}, 0D), 1D) * {_NUM_SCORE_BINS}) AS bin",
        f"left(binary({CUSTOMER}), 1) AS turn",
    )
    agg_exprs = {
        "size": "count(1)",
        "hits": f"count_if({TARGET} = 1)",
        "low": f"min({PREDICTION})",
        "high": f"max({PREDICTION})",
    }
    bin_window = f"OVER (PARTITION BY {', '.join([*group_cols, 'bin'])})"
    tiebreaker = {
        "turn": f"if(min(low) {bin_window} = max(high) {bin_window}, turn, NULL)"
    }
    return (
        binned_df.groupBy(*group_cols, "bin", "turn")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(*group_cols, "bin", "size", "hits", *to_select_exprs(tiebreaker))
        .groupBy(*group_cols, "bin", "turn")
        .agg(F.sum("size").alias("size"), F.sum("hits").alias("hits"))
    )


def estimate_cut_threshold(
    scores: DataFrame,
    group_cols: Sequence[str],
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Estimate each group's cutoff score to within 0.06% of the total class weight.

    Each class is sketched as evenly spaced, equally weighted quantiles, and the two sketches are
    merged. A second scan sums the exact weight above the threshold. Grouping keys must not be null.
    """
    weighted_df = filter_scored(scores).selectExpr(
        "*", f"{rule.weight_of('1', TARGET)} AS weight"
    )
    quantile_levels = ", ".join(
        f"{step / _QUANTILES}D" for step in range(1, _QUANTILES + 1)
    )
    sketches = weighted_df.groupBy(*group_cols, TARGET).agg(
        F.expr(f"sum(weight) / {_QUANTILES} AS weight"),
        F.expr(
            f"percentile_approx({PREDICTION}, array({quantile_levels}), {_QUANTILE_ACCURACY}) AS points"
        ),
    )
    running_window, full_window = (
        over(group_cols, ["point DESC"], frame)
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    thresholds = (
        sketches.selectExpr(*group_cols, "weight", "explode(points) AS point")
        .selectExpr(
            "*", f"sum(weight) {running_window} / sum(weight) {full_window} AS share"
        )
        .filter(F.col("share") >= rule.cut)
        .groupBy(*group_cols)
        .agg(F.max("point").alias("threshold"))
    )
    agg_exprs = {
        "total_weight": "sum(weight)",
        "threshold": "max(threshold)",
        "weight_above": f"sum(if({PREDICTION} > threshold, weight, 0))",
        "weight_at_or_above": f"sum(if({PREDICTION} >= threshold, weight, 0))",
    }
    joined_df = lookup_join(weighted_df, materialize(thresholds), group_cols, "inner")
    return joined_df.groupBy(*group_cols).agg(*to_aliased_columns(agg_exprs))
