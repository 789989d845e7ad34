"""Permutation feature importance for the saved fold models."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.models.boosting import BoostedTrees, probability
from riskpanel.models.inputs import FOLD_COL, INPUTS_COL
from riskpanel.models.recipes import Recipe
from riskpanel.models.trees import swap_effects
from riskpanel.operators.ordering import ROW_NUMBER, with_window_aggregates
from riskpanel.operators.ranking import compute_ranking_metric, with_surrogate_ids
from riskpanel.operators.skew import disable_broadcast
from riskpanel.plans.outputs import OutputFolder
from riskpanel.plans.training import get_model_store, get_or_build_training_set
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize, scratch_scope
from riskpanel.sources.tables import union_tables

_SCHEMA = (
    "feature_name string, row_count bigint, base_metric double, shuffled_metric double"
)


def compute_permutation_importance(output: OutputFolder, recipe: Recipe) -> DataFrame:
    """Compute the pooled out-of-fold metric before and after permuting each feature within folds.

    ``importance`` is the drop in the metric: 0 for a feature that no tree splits on, and null if a
    class is absent. No models are trained. All features are scored in one pass and ranked in one
    job, and the result is stored as a report.
    """
    with scratch_scope():
        data = get_or_build_training_set(output, recipe)
        models = [
            get_model_store(output).find(recipe, data, fold)
            for fold in range(recipe.folds)
        ]
        if None in models:
            raise FileNotFoundError(
                f"no saved {recipe.name} models fit this table and recipe"
            )
        nodes = (node for model in models for tree in model.trees for node in tree)
        used_features = sorted({node.feature for node in nodes if node.feature >= 0})
        paired = materialize(
            _with_permuted_inputs(with_surrogate_ids(data.rows), recipe.seed)
        )
        trials = union_tables(
            _predict_permutations(
                paired.filter(F.col(FOLD_COL) == fold), model, used_features
            )
            for fold, model in enumerate(models)
        )
        metrics = compute_ranking_metric(materialize(trials), place="trial").select(
            "trial", "metric"
        )
        baseline, *permuted_metrics = (
            metric for _, metric in sorted(metrics.collect())
        )
    metric_by_feature = dict(zip(used_features, permuted_metrics, strict=True))
    rows = [
        (name, data.row_count, baseline, metric_by_feature.get(index, baseline))
        for index, name in enumerate(data.encoder.features)
    ]
    report = create_small_df(output.spark, rows, _SCHEMA).coalesce(1)
    report = report.withColumn(
        "importance", F.col("base_metric") - F.col("shuffled_metric")
    )
    return output.report(recipe.file_name("importance")).replace(report)


def _with_permuted_inputs(rows: DataFrame, seed: int) -> DataFrame:
    """Add a ``donor`` column with the inputs of the customer matched by a within-fold permutation.

    Only the IDs are sorted and paired, which keeps the wide input vectors out of both windows.
    """
    ids = rows.select(FOLD_COL, CUSTOMER)
    original = with_window_aggregates(
        ids, [FOLD_COL], [CUSTOMER], {"place": ROW_NUMBER}
    )
    hashed = ids.withColumn("lot", F.xxhash64(F.lit(seed), CUSTOMER))
    permuted = with_window_aggregates(
        hashed, [FOLD_COL], ["lot", CUSTOMER], {"place": ROW_NUMBER}
    )
    donor_ids = permuted.select(FOLD_COL, "place", F.col(CUSTOMER).alias("giver"))
    pairs = original.join(disable_broadcast(donor_ids), [FOLD_COL, "place"]).select(
        CUSTOMER, "giver"
    )
    inputs = rows.select(
        F.col(CUSTOMER).alias("giver"), vector_to_array(INPUTS_COL).alias("donor")
    )
    donor_inputs = inputs.join(disable_broadcast(pairs), "giver").drop("giver")
    return rows.join(disable_broadcast(donor_inputs), CUSTOMER)


def _predict_permutations(
    paired: DataFrame, model: BoostedTrees, features: list[int]
) -> DataFrame:
    """Return a prediction array per customer: the baseline, then one entry per permuted feature."""
    inputs = vector_to_array(INPUTS_COL)
    effects = swap_effects(
        model.trees, model.weights(), features, inputs, F.col("donor")
    )
    scored = paired.withColumns({"margin": model.margin(), "effects": effects})
    by_trial = F.array_prepend("effects", 0.0)
    predictions = F.transform(
        by_trial, lambda effect: probability(F.col("margin") + effect)
    )
    return scored.select(CUSTOMER, TARGET, predictions.alias(PREDICTION))
