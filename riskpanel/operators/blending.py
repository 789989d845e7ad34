"""Blend predictions for the same customers from multiple models, identified by ``model_name``."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_aliased_columns
from riskpanel.functions.statistics import MERGEABLE_AGGREGATES
from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.operators.ranking import (
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    compute_ranking_metric,
    filter_scored,
    with_surrogate_ids,
)
from riskpanel.operators.skew import disable_broadcast
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize, scratch_scope

MODEL_COL = "model_name"

# Sum probabilities as fixed-point integers so that ties don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

# Metrics within this tolerance of the best are treated as ties.
_TIE_TOLERANCE = 1e-9


def average_predictions(scores_df: DataFrame) -> DataFrame:
    """Return each customer's model count and mean prediction, ignoring null and NaN scores."""
    cleaned_df = scores_df.selectExpr(CUSTOMER, f"nanvl({PREDICTION}, NULL) AS known")
    agg_exprs = {
        "model_count": "count(known)",
        PREDICTION: MERGEABLE_AGGREGATES["mean"].format("known"),
    }
    return cleaned_df.groupBy(CUSTOMER).agg(*to_aliased_columns(agg_exprs))


def fit_greedy_blend(
    scores_df: DataFrame, steps: int = 10, rule: MetricConfig = DEFAULT_METRIC_CONFIG
) -> DataFrame:
    """Fit blend weights by greedily adding the model that maximizes the metric at each step.

    Only customers scored by every model are used. Models are selected with replacement, and a
    model's weight is its share of the selections. Each step evaluates all models in one ranking
    job. Returns one row per step, or no rows if either class is absent.
    """
    with scratch_scope():
        history = list(
            islice(
                _iter_greedy_selections(_to_fixed_point_scores(scores_df), rule), steps
            )
        )
    schema = f"round_no int, {MODEL_COL} string, times_picked bigint, metric double"
    return create_small_df(scores_df.sparkSession, history, schema)


def _to_fixed_point_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row per model and fully scored customer, with the fixed-point score in ``points``."""
    num_models = scores_df.agg(F.count_distinct(MODEL_COL)).scalar()
    agg_exprs = F.max(TARGET).alias(TARGET), F.count("*").alias("n")
    complete_df = (
        filter_scored(scores_df)
        .groupBy(CUSTOMER)
        .agg(*agg_exprs)
        .filter(F.col("n") == num_models)
    )
    scaled_score = F.floor(F.col(PREDICTION) * _FIXED_POINT_SCALE + 0.5).alias("points")
    scaled_df = filter_scored(scores_df).select(
        F.col(CUSTOMER).alias("id"), MODEL_COL, scaled_score
    )
    id_mapping_df = with_surrogate_ids(
        materialize(complete_df.withColumn("id", F.col(CUSTOMER)).drop("n"))
    )
    return materialize(
        scaled_df.join(disable_broadcast(id_mapping_df), "id").drop("id")
    )


def _iter_greedy_selections(
    scaled_df: DataFrame, rule: MetricConfig
) -> Iterator[tuple]:
    selection_counts: Counter[str] = Counter()
    candidates_df = scaled_df.withColumnRenamed("points", PREDICTION)
    for step in count(1):
        with scratch_scope():
            metrics_df = materialize(
                compute_ranking_metric(materialize(candidates_df), [MODEL_COL], rule)
            )
            is_best = (
                F.col("metric")
                >= metrics_df.agg(F.max("metric")).scalar() - _TIE_TOLERANCE
            )
            best = metrics_df.filter(is_best).orderBy(MODEL_COL).first()
        if best is None:
            return
        selection_counts[best[MODEL_COL]] += 1
        yield step, best[MODEL_COL], selection_counts[best[MODEL_COL]], best["metric"]
        weight = F.map_from_arrays(
            F.lit(list(selection_counts)), F.lit(list(selection_counts.values()))
        )[F.col(MODEL_COL)]
        selected_by_customer = scaled_df.filter(
            F.col(MODEL_COL).isin(*selection_counts)
        ).groupBy(CUSTOMER)
        totals_df = selected_by_customer.agg(
            F.sum(weight * F.col("points")).alias("total")
        )
        candidates_df = scaled_df.join(
            disable_broadcast(totals_df), CUSTOMER
        ).selectExpr(MODEL_COL, CUSTOMER, TARGET, f"total + points AS {PREDICTION}")
