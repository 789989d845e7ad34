"""Test ranking metrics for numeric customer IDs, where rows are packed into arrays for the shuffle."""

import pytest

from riskpanel.operators.ranking import MetricConfig, compute_ranking_metric
from tests.helpers import assert_same_rows, assert_same_table, get_physical_plan


def test_numeric_id_ranking_avoids_window_and_matches_string_ids(spark, as_if_large):
    edge_cases = (
        "array(NULL, double('nan'), double('inf'), double('-inf'), -0D, 0D, 0.5D, 0.5D)"
    )
    numeric_id_df = spark.range(0, 3_000, 1, 3).selectExpr(
        f"{2**60}L + id AS customer_id",
        "nullif(int(id % 3), 2) AS trial",
        "id < 2990 AS held_out",
        "int(pmod(hash(id), 4) = 0 AND id < 2990) AS target",
        f"if(id % 2 = 0, {edge_cases}[pmod(hash(id, 1), 8)], pmod(hash(id, 2), 99) / 99) AS prediction",
    )
    string_id_df = numeric_id_df.withColumn(
        "customer_id", numeric_id_df.customer_id.cast("string")
    )
    group_cols = ["trial", "held_out"]
    config = MetricConfig(7, 0.29)
    result_df = compute_ranking_metric(numeric_id_df, group_cols, config)
    assert "Window" not in get_physical_plan(result_df)
    assert_same_table(
        result_df, compute_ranking_metric(string_id_df, group_cols, config)
    )
    assert compute_ranking_metric(numeric_id_df.limit(0), group_cols).isEmpty()


@pytest.mark.parametrize("group", [[], ["held_out"]])
def test_prediction_arrays_are_ranked_without_explode(spark, as_if_large, group):
    edge_case = (
        "array(NULL, double('nan'), double('inf'), -0D, 0D)[pmod(hash(id, 1), 5)]"
    )
    scores = spark.range(0, 600, 1, 3).selectExpr(
        "1000 + id AS customer_id",
        "id % 5 = 0 AS held_out",
        "int(pmod(hash(id), 4) = 0) AS target",
        f"if(id > 0, array({edge_case}, 0.5D, NULL, pmod(hash(id, 2), 99) / 99), NULL) AS prediction",
    )
    exploded_df = scores.selectExpr(
        "string(customer_id)",
        "held_out",
        "target",
        "posexplode(prediction) AS (trial, prediction)",
    )
    result_df = compute_ranking_metric(scores, group, place="trial")
    assert "Generate" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.collect(),
        compute_ranking_metric(exploded_df, [*group, "trial"]).collect(),
    )
