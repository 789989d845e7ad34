"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from riskpanel.operators.features import (
    CATEGORICAL_STATISTICS,
    build_customer_features,
    build_statistics_block,
)
from riskpanel.operators.reshape import by_feature
from riskpanel.plans.feature_build import FULL_FEATURE_SET, DEFAULT_FEATURE_SET
from riskpanel.queries import (
    common,
    features,
    model_tables,
    sampling,
    scorecards,
    statements,
)
from riskpanel.sources.scratch import materialize
from tests.helpers import count_executed_scans, get_physical_plan


def test_default_features_stay_in_jvm_and_shuffle_only_partial_aggregates(
    spark, odd_data
):
    plan = get_physical_plan(
        DEFAULT_FEATURE_SET.compute(common.statements(spark, odd_data))
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|Window|Broadcast", plan
    )
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert shuffle_inputs
    assert all("partial_" in node for node in shuffle_inputs)


@pytest.mark.parametrize(
    ("feature_set", "scans"), [(DEFAULT_FEATURE_SET, 3), (FULL_FEATURE_SET, 7)]
)
def test_feature_build_statement_scan_count(spark, odd_data, feature_set, scans):
    assert (
        count_executed_scans(feature_set.compute(common.statements(spark, odd_data)))
        == scans
    )


def test_integer_categoricals_use_only_hash_aggregation(spark, odd_data):
    statements_df = common.statements(spark, odd_data)
    int_cols = [name for name, dtype in statements_df.dtypes if dtype == "int"]
    for df in (
        statements_df,
        statements_df.withColumn("statement_id", -F.col("statement_id")),
    ):
        block = build_statistics_block(df, int_cols, CATEGORICAL_STATISTICS)
        plan = get_physical_plan(build_customer_features(df, block))
        assert not re.search("Sort|ObjectHash", plan)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_string_categoricals_sort_only_distinct_values(spark, odd_data):
    plan = get_physical_plan(features.categorical_stats(spark, odd_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert plan[plan.rindex("Sort") :].count("HashAggregate") == 2


def test_preview_pushes_down_customer_filter(spark, odd_data):
    plan = get_physical_plan(model_tables.preview_model_table(spark, odd_data))
    scans = [
        scan for scan in re.findall("FileScan.*", plan) if re.search("p_2|b_30", scan)
    ]
    assert scans and all("In(customer_id" in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (features.date_features, {"customer_id", "s_2"}),
        (
            features.ewm_series,
            {"statement_id", "customer_id", "s_2", "p_2", "p_3", "p_4"},
        ),
        (
            scorecards.ranking_metric,
            {"customer_id", "model_name", "target", "prediction"},
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(spark, odd_data, query, columns):
    plan = get_physical_plan(query(spark, odd_data))
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert "PushedFilters: []" not in plan


@pytest.mark.parametrize(
    "query",
    [
        statements.pair_differences,
        statements.family_row_sums,
        sampling.sample_customers,
    ],
)
def test_row_level_queries_do_not_shuffle_statements(spark, odd_data, query):
    assert "Exchange" not in get_physical_plan(query(spark, odd_data))


@pytest.mark.parametrize("query", [features.first_statement, features.tail_values])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_data, query):
    plan = get_physical_plan(query(spark, odd_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.statement_timeline,
        features.ewm_series,
        scorecards.cv_scores,
        sampling.stratified_folds,
    ],
)
def test_windows_over_skewed_groups_are_segmented(spark, odd_data, as_if_large, query):
    windows = re.findall(r"Window \[.*", get_physical_plan(query(spark, odd_data)))
    assert windows
    assert all("_segment" in window for window in windows)


def test_wide_table_unpivot_uses_whole_stage_codegen(spark):
    numeric_exprs = [f"id + {n} AS x{n}" for n in range(150)]
    wide_df = materialize(
        spark.range(1).selectExpr("'a' AS customer_id", "'t' AS note", *numeric_exprs)
    )
    long_df = by_feature(wide_df)
    assert re.search(r"\*\(\d+\) Generate", get_physical_plan(long_df))
    expected = [("a", f"x{n}", n, None) for n in range(150)]
    assert long_df.collect() == [("a", "note", None, "t"), *expected]
