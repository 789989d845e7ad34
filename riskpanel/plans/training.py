"""Train fold models on stored model tables, and write prediction files and a submission."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import balanced_sum
from riskpanel.functions.rowwise import hard_label
from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.models.ensemble import Ensemble, ModelStore, fit_folds
from riskpanel.models.inputs import TrainingSet, filter_labelled
from riskpanel.models.monitoring import Reporting, TrainingLog
from riskpanel.models.recipes import Recipe
from riskpanel.models.saved_inputs import saved_training_set
from riskpanel.operators.drift import compute_feature_drift
from riskpanel.operators.joins import union_blocks
from riskpanel.operators.ranking import fold_report, metric_report
from riskpanel.plans.feature_build import (
    DEFAULT_FEATURE_SET,
    FeatureSet,
    build_model_table,
)
from riskpanel.plans.outputs import OutputFolder
from riskpanel.plans.readiness import require_readiness
from riskpanel.session import run_concurrently
from riskpanel.sources.csv import read_csv
from riskpanel.sources.inputs import TEST, TRAIN, Split
from riskpanel.sources.reports import log_rows
from riskpanel.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

OUT_OF_FOLD = "oof"
HARD_LABEL_COL = "hard_label"

PREDICTION_FILE_SCHEMAS = {
    OUT_OF_FOLD: f"{CUSTOMER} string, {TARGET} int, {PREDICTION} double",
    TEST.name: f"{CUSTOMER} string, {PREDICTION} double",
}


@dataclass(frozen=True)
class CrossValidationResult:
    """The fold models, each training customer's out-of-fold prediction, and the metric report."""

    ensemble: Ensemble
    out_of_fold: DataFrame
    report: DataFrame


def get_model_store(output: OutputFolder) -> ModelStore:
    """Return the model store of an output folder."""
    return ModelStore(output.spark, output.models)


def get_training_log(output: OutputFolder, recipe: Recipe) -> TrainingLog:
    """Return a recipe's loss and metric log, which can be read during training."""
    return TrainingLog(output.spark, f"{output.logs}/{recipe.file_name('log')}")


def build_model_tables(
    data_dir: str,
    output: OutputFolder,
    splits: Sequence[Split] = (TRAIN, TEST),
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> None:
    """Build the splits' model tables concurrently, without exporting their feature blocks."""
    build_split = partial(
        build_model_table,
        data_dir,
        output,
        feature_set=feature_set,
        export_blocks=False,
    )
    run_concurrently(output.spark, [partial(build_split, split) for split in splits])


def write_drift_report(output: OutputFolder) -> DataFrame:
    """Write a report of feature drift between the labelled and the test customers."""
    train_df, test_df = (output.model_table(split).read() for split in (TRAIN, TEST))
    with scratch_scope():
        return output.report("drift").replace(
            compute_feature_drift(filter_labelled(train_df), test_df)
        )


def get_or_build_training_set(output: OutputFolder, recipe: Recipe) -> TrainingSet:
    """Return the training table encoded and split into the recipe's folds, cached across runs."""
    fold_params = recipe.folds, recipe.seed
    return saved_training_set(
        output.model_table(TRAIN), *fold_params, output.training_sets(*fold_params)
    )


def train_folds(
    output: OutputFolder,
    recipe: Recipe,
    folds: Sequence[int] | None = None,
    reporting: Reporting | None = None,
) -> None:
    """Fit and save models for the given folds (all by default) without generating predictions."""
    fit_folds(
        get_or_build_training_set(output, recipe),
        recipe,
        get_model_store(output),
        folds,
        reporting,
    )


def cross_validate(
    output: OutputFolder,
    recipe: Recipe,
    hard_labels: bool = False,
    reporting: Reporting | None = None,
) -> CrossValidationResult:
    """Fit and save a recipe's fold models on the training table, resuming from any saved rounds.

    Writes the out-of-fold predictions, as 0/1 labels if ``hard_labels`` is set, and the per-fold
    and pooled metric, which is always computed from probabilities.
    """
    data = get_or_build_training_set(output, recipe)
    ensemble = fit_folds(data, recipe, get_model_store(output), reporting=reporting)
    return _evaluate_out_of_fold(output, recipe, data, ensemble, hard_labels)


def train_and_score(
    output: OutputFolder, recipe: Recipe, reporting: Reporting | None = None
) -> tuple[CrossValidationResult, DataFrame]:
    """Combine ``cross_validate`` and ``score_test_table``, scoring both tables concurrently."""
    data = get_or_build_training_set(output, recipe)
    ensemble = fit_folds(data, recipe, get_model_store(output), reporting=reporting)
    evaluate = partial(
        _evaluate_out_of_fold, output, recipe, data, ensemble, hard_labels=False
    )
    score = partial(score_test_table, output, recipe, ensemble)
    cv_result, test_scores = run_concurrently(output.spark, [evaluate, score])
    return cv_result, test_scores


def _evaluate_out_of_fold(
    output: OutputFolder,
    recipe: Recipe,
    data: TrainingSet,
    ensemble: Ensemble,
    hard_labels: bool,
) -> CrossValidationResult:
    oof_df = materialize(ensemble.out_of_fold(data))
    oof_df = oof_df.withColumn(HARD_LABEL_COL, F.expr(hard_label(PREDICTION)))
    predictions = oof_df.select(
        CUSTOMER, TARGET, _output_prediction_column(hard_labels)
    )
    report, _ = run_concurrently(
        output.spark,
        [
            lambda: output.report(recipe.file_name("metric")).replace(
                fold_report(oof_df)
            ),
            lambda: output.write_predictions(
                recipe.file_name(OUT_OF_FOLD), predictions
            ),
        ],
    )
    log_rows(log, f"{recipe.name} cross-validation", report.orderBy("fold_name"))
    return CrossValidationResult(ensemble, oof_df, report)


def score_test_table(
    output: OutputFolder,
    recipe: Recipe,
    ensemble: Ensemble | None = None,
    hard_labels: bool = False,
) -> DataFrame:
    """Score the stored test table, by default with the saved models, and write the predictions.

    The prediction is the mean of the fold models' probabilities. ``hard_label`` is the class
    predicted by the last fold's model alone; set ``hard_labels`` to write it to the file instead.
    """
    ensemble = ensemble or get_model_store(output).load(recipe)
    scores = materialize(ensemble.score(output.model_table(TEST).read()))
    scores = scores.withColumn(
        HARD_LABEL_COL, F.expr(hard_label(f"{PREDICTION}_{recipe.folds - 1}"))
    )
    predictions = scores.select(CUSTOMER, _output_prediction_column(hard_labels))
    log.info(
        "wrote %s", output.write_predictions(recipe.file_name(TEST.name), predictions)
    )
    return scores


def read_predictions(output: OutputFolder, recipe: Recipe, kind: str) -> DataFrame:
    """Read a recipe's ``oof`` or ``test`` prediction file."""
    path = output.predictions_path(recipe.file_name(kind))
    return read_csv(output.spark, path, PREDICTION_FILE_SCHEMAS[kind])


def make_submission(
    data_dir: str,
    output: OutputFolder,
    recipe: Recipe,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Build and validate both model tables, train, score, and read back the submission."""
    build_model_tables(data_dir, output, feature_set=feature_set)
    require_readiness(output.spark, output.model_tables)
    train_and_score(output, recipe)
    return read_predictions(output, recipe, TEST.name)


def blend_predictions(output: OutputFolder, recipes: Sequence[Recipe]) -> DataFrame:
    """Average the recipes' saved predictions by customer, and write the blended submission.

    Returns ``<recipe>_prediction`` and the mean for both splits, and reports the out-of-fold metric
    of each. Raises ``ValueError`` if the files differ in their customers or labels.
    """
    key_cols = ["split", CUSTOMER]
    prediction_cols = [f"{recipe.name}_{PREDICTION}" for recipe in recipes]

    def read_both_splits(recipe: Recipe) -> DataFrame:
        by_split = {
            kind: read_predictions(output, recipe, kind)
            for kind in PREDICTION_FILE_SCHEMAS
        }
        return union_blocks(by_split, "split")

    predictions_by_model = dict(
        zip(prediction_cols, map(read_both_splits, recipes), strict=True)
    )
    blended = materialize(
        union_blocks(predictions_by_model, "model")
        .groupBy(*key_cols, TARGET)
        .agg(
            *(
                F.expr(f"max({PREDICTION}) FILTER (WHERE model = '{c}') AS {c}")
                for c in prediction_cols
            ),
            F.count("*").alias("rows"),
        )
        .selectExpr(
            "*",
            f"{balanced_sum(prediction_cols)} / {len(prediction_cols)} AS {PREDICTION}",
        )
    )
    if not blended.filter(
        f"rows <> {len(prediction_cols)} OR {PREDICTION} IS NULL"
    ).isEmpty():
        raise ValueError("the prediction files cover different customers")

    oof_df = blended.filter(F.col("split") == OUT_OF_FOLD).withColumnRenamed(
        PREDICTION, "blend"
    )
    long_df = oof_df.unpivot(
        [CUSTOMER, TARGET], [*prediction_cols, "blend"], "model", PREDICTION
    )
    blend_name = "_".join(["blend", *(recipe.name for recipe in recipes)])
    log_rows(
        log,
        blend_name,
        output.report(f"metric_{blend_name}").replace(
            metric_report(long_df, ["model"])
        ),
    )
    submission = blended.filter(F.col("split") == TEST.name).select(
        CUSTOMER, PREDICTION
    )
    log.info(
        "wrote %s", output.write_predictions(f"{TEST.name}_{blend_name}", submission)
    )
    return blended.drop("rows")


def _output_prediction_column(hard_labels: bool) -> Column:
    return F.col(HARD_LABEL_COL if hard_labels else PREDICTION).alias(PREDICTION)
