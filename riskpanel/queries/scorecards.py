"""Queries that rank, evaluate and blend the scorecard predictions in the holdout scores table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.layout import CARD_STATEMENTS
from riskpanel.operators import blending, diagnostics, estimates, ranking
from riskpanel.queries.common import create_scratch_output, statements
from riskpanel.sources.csv import read_csv
from riskpanel.sources.inputs import SCORES, TRAIN, read_input, read_spine

_BY_MODEL = (blending.MODEL_COL,)


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rank by predicted risk and ideal rank, per scorecard."""
    return ranking.score_and_ideal_ranks(read_input(spark, data_dir, SCORES), _BY_MODEL)


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative shares of defaulters and of class weight in score order."""
    return ranking.compute_lorenz_curve(read_input(spark, data_dir, SCORES), _BY_MODEL)


def top_weight_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard's highest-risk customers within the 4% class weight cutoff."""
    return ranking.filter_within_cutoff(read_input(spark, data_dir, SCORES), _BY_MODEL)


def ranking_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorecard by the mean of its normalised Gini and its capture rate at 4%."""
    return ranking.compute_ranking_metric(
        read_input(spark, data_dir, SCORES), _BY_MODEL
    )


def capture_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defaulters each scorecard captures at every cutoff from 1% to 100%."""
    return ranking.capture_by_cutoff(read_input(spark, data_dir, SCORES), _BY_MODEL)


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorecard's metric per validation fold, and for all folds pooled."""
    return ranking.fold_report(read_input(spark, data_dir, SCORES), _BY_MODEL)


def hard_label_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the metric when scores are thresholded to 0/1 predictions."""
    return ranking.hard_label_report(read_input(spark, data_dir, SCORES), _BY_MODEL)


def approx_ranking_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's metric without a sort, to within 0.005 + 1/sqrt(defaulters)."""
    return estimates.estimate_metric(read_input(spark, data_dir, SCORES), _BY_MODEL)


def approx_cut_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's score threshold for the riskiest 4% of the class weight."""
    return estimates.estimate_cut_threshold(
        read_input(spark, data_dir, SCORES), _BY_MODEL
    )


def metric_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's metric, segmented by customer history length."""
    scores = read_input(spark, data_dir, SCORES)
    return diagnostics.metric_by_history_length(
        scores, statements(spark, data_dir), _BY_MODEL
    )


def feature_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a univariate baseline metric, using each measure's latest value as the score."""
    labels = read_spine(spark, data_dir, TRAIN)
    return diagnostics.compute_univariate_metrics(
        statements(spark, data_dir), labels, CARD_STATEMENTS.measures
    )


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's mean score across scorecards to a prediction file and read it back."""
    mean_predictions = blending.average_predictions(read_input(spark, data_dir, SCORES))
    return read_csv(
        spark,
        create_scratch_output(spark).write_predictions("average", mean_predictions),
    )


def greedy_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights in ten greedy steps, each adding the scorecard that maximises the metric."""
    return blending.fit_greedy_blend(read_input(spark, data_dir, SCORES))
