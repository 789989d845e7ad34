"""Ranking diagnostics: the metric by history length and by individual measure."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.operators.features import build_customer_features, build_statistics_block
from riskpanel.operators.ranking import (
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    metric_report,
    filter_scored,
    with_surrogate_ids,
)
from riskpanel.operators.skew import disable_broadcast
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize

_DIRECTION_SIGNS = {"high": "+", "low": "-"}


def metric_by_history_length(
    scores: DataFrame,
    statements: DataFrame,
    group_cols: Sequence[str] = (),
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Compute the metric by statement count, including customers with no statements."""
    history_lengths = statements.groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("history_length")
    )
    scored_df = filter_scored(scores).select(*group_cols, CUSTOMER, TARGET, PREDICTION)
    joined_df = scored_df.join(
        disable_broadcast(history_lengths), CUSTOMER, "left"
    ).fillna({"history_length": 0})
    return metric_report(materialize(joined_df), [*group_cols, "history_length"], rule)


def compute_univariate_metrics(
    statements: DataFrame,
    labels: DataFrame,
    measures: Sequence[str],
    rule: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """Evaluate each measure's latest value as a score for labelled customers, in both directions."""
    latest_df = build_customer_features(
        statements, build_statistics_block(statements, measures, ["last"])
    )
    labelled_df = with_surrogate_ids(
        materialize(labels.join(disable_broadcast(latest_df), CUSTOMER))
    )
    trials = list(product(measures, _DIRECTION_SIGNS))
    score_exprs = ", ".join(
        f"{_DIRECTION_SIGNS[direction]}{measure}_last" for measure, direction in trials
    )
    scores = labelled_df.selectExpr(
        CUSTOMER, TARGET, f"posexplode(array({score_exprs})) AS (trial, {PREDICTION})"
    )
    trials_df = create_small_df(
        statements.sparkSession,
        [(trial_id, *trial) for trial_id, trial in enumerate(trials)],
        "trial int, measure_name string, direction string",
    )
    report = trials_df.join(metric_report(scores, ["trial"], rule), "trial", "left")
    return report.fillna({"row_count": 0, "positives": 0}).drop("trial")
