"""Test the ranking metric on known examples and the approximations against their error bounds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import estimates, ranking
from riskpanel.operators.ranking import MetricConfig
from riskpanel.queries import scorecards
from riskpanel.sources.reports import create_small_df
from tests.helpers import assert_same_table, keyed, get_physical_plan

SCHEMA = "model_name string, customer_id string, target int, prediction double"
MIXED_LABELS = "110100100"


def make_descending_scores(model_name, labels):
    return [
        (model_name, f"c{i:04d}", int(label), 1 - i / 1000)
        for i, label in enumerate(labels)
    ]


def reference_ranking_metrics(labels, negative_weight, percent):
    """Compute the capture rate and normalised Gini of ranked labels from their definitions."""
    total_weight = sum(1 if label else negative_weight for label in labels)

    def compute_capture_and_gini(ranked_labels):
        cum_weight = cum_positives = gini = captured = 0
        for label in ranked_labels:
            weight = 1 if label else negative_weight
            cum_weight = cum_weight + weight
            cum_positives = cum_positives + label
            gini += weight * (cum_positives / sum(labels) - cum_weight / total_weight)
            captured = (
                cum_positives
                if cum_weight <= percent * total_weight // 100
                else captured
            )
        return captured / sum(labels), gini

    capture_rate, gini = compute_capture_and_gini(labels)
    return (
        capture_rate,
        gini / compute_capture_and_gini(sorted(labels, reverse=True))[1],
    )


def test_metric_matches_known_values(spark):
    rows = [
        *make_descending_scores("mixed", MIXED_LABELS),
        *(
            (*row[:3], [0.0, -0.0][i % 2])
            for i, row in enumerate(make_descending_scores("tied", MIXED_LABELS))
        ),
        *make_descending_scores("perfect", "111100000"),
        *make_descending_scores("reversed", "000001111"),
        *make_descending_scores("cut rounds to nothing", "10"),
        *make_descending_scores("no defaulter", "00"),
        *make_descending_scores("only defaulters", "11"),
    ]
    result = ranking.compute_ranking_metric(
        create_small_df(spark, rows[::-1], SCHEMA), ["model_name"]
    )
    assert dict(result.select("model_name", F.round("metric", 6)).collect()) == {
        "mixed": 0.505294,
        "tied": 0.505294,
        "perfect": 1.0,
        "reversed": -0.723529,
        "cut rounds to nothing": 0.5,
        "no defaulter": None,
        "only defaulters": None,
    }


@pytest.mark.parametrize(("negative_weight", "percent"), [(1, 29), (7, 10), (20, 100)])
def test_negative_weight_and_cutoff_are_configurable(
    spark, as_if_large, negative_weight, percent
):
    labels = [int(i % 3 == 1 or i < 9) for i in range(100)]
    config = MetricConfig(negative_weight, percent / 100)
    row = ranking.compute_ranking_metric(
        create_small_df(spark, make_descending_scores("", labels), SCHEMA), rule=config
    ).first()
    expected = reference_ranking_metrics(labels, negative_weight, percent)
    assert (row.capture_rate, row.normalized_gini) == pytest.approx(expected)


def test_metric_is_null_for_empty_input(spark):
    row = ranking.compute_ranking_metric(create_small_df(spark, [], SCHEMA)).first()
    assert (row.row_count, row.metric) == (0, None)


def test_metric_depends_only_on_score_order(spark, small_data):
    scores_df = spark.read.parquet(f"{small_data}/holdout_scores.parquet")
    shuffled_df = scores_df.repartition(5, "fold")
    rescaled_df = shuffled_df.withColumn("prediction", F.exp("prediction") * 50 - 70)
    assert_same_table(
        *(
            ranking.compute_ranking_metric(df, ["model_name"])
            for df in (rescaled_df, scores_df)
        )
    )


def test_invalid_metric_config_is_rejected():
    for settings in ({"negative_weight": 0}, {"negative_weight": 2.5}, {"cut": 4}):
        with pytest.raises(ValueError, match="must"):
            MetricConfig(**settings)


@pytest.fixture(scope="module")
def large_scores(spark, tmp_path_factory):
    """Return a data folder with typical and adversarial scores for histogram-based estimates."""
    rng, rows = random.Random(5), []
    for i in range(20_000):
        risk = rng.random()
        label = int(rng.random() < risk**3)
        customer_id = f"{rng.getrandbits(64):016x}"
        rows += [
            ("smooth", customer_id, label, risk),
            (
                "two decimals",
                customer_id,
                label,
                0.5 if i % 10 == 0 else round(risk, 2),
            ),
            ("squeezed", customer_id, label, 0.5 + risk * 1e-9),
            ("ids give it away", f"x{1 - label}{customer_id}", label, 0.5),
            ("one class", customer_id, 0, risk),
        ]
    rows += [
        *make_descending_scores("tiny", "101"),
        ("tiny", "unscored", 1, float("nan")),
    ]
    folder = tmp_path_factory.mktemp("scores")
    create_small_df(spark, rows, SCHEMA).write.parquet(
        f"{folder}/holdout_scores.parquet"
    )
    return str(folder)


def test_estimated_metric_is_within_error_bound(spark, large_scores):
    exact = keyed(scorecards.ranking_metric(spark, large_scores), "model_name")
    estimated = keyed(
        scorecards.approx_ranking_metric(spark, large_scores), "model_name"
    )
    assert estimated.keys() == exact.keys()
    for name, row in estimated.items():
        tolerance = 0.005 + 1 / math.sqrt(row.positives or 1)
        assert (row.row_count, row.positives) == (
            exact[name].row_count,
            exact[name].positives,
        )
        for column in ("capture_rate", "normalized_gini", "metric"):
            assert row[column] == pytest.approx(exact[name][column], abs=tolerance), (
                name,
                column,
            )


def test_typical_scorecards_are_estimated_without_sorting(spark, large_scores):
    scores_df = spark.read.parquet(f"{large_scores}/holdout_scores.parquet")
    typical_df = scores_df.where("model_name IN ('smooth', 'two decimals')")
    assert "Window" not in get_physical_plan(
        estimates.estimate_metric(typical_df, ["model_name"])
    )


def test_estimated_threshold_brackets_cutoff(spark, large_scores):
    scores_pdf = (
        spark.read.parquet(f"{large_scores}/holdout_scores.parquet")
        .toArrow()
        .to_pandas()
    )
    scores_pdf = scores_pdf.dropna().assign(weight=lambda pdf: 20 - 19 * pdf.target)
    thresholds = keyed(
        scorecards.approx_cut_threshold(spark, large_scores), "model_name"
    )
    for name, model_pdf in scores_pdf.groupby("model_name"):
        row = thresholds[name]
        assert row.threshold in set(model_pdf.prediction)
        assert row.total_weight == model_pdf.weight.sum()
        assert (
            row.weight_above
            == model_pdf.weight[model_pdf.prediction > row.threshold].sum()
        )
        assert (
            row.weight_at_or_above
            == model_pdf.weight[model_pdf.prediction >= row.threshold].sum()
        )
        assert row.weight_above <= 0.0406 * row.total_weight
        assert row.weight_at_or_above >= 0.0394 * row.total_weight
