"""Compare every query that has an exact expected result with its reference SQL in DuckDB."""

import pytest

from riskpanel.queries import (
    features,
    features_sql,
    model_tables,
    model_tables_sql,
    sampling,
    sampling_sql,
    scorecards,
    scorecards_sql,
    statements,
    statements_sql,
)
from tests.helpers import assert_matches_sql


def collect_query_cases(*module_pairs):
    """Return a test case for each query with a matching uppercase constant in its SQL module."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in module_pairs
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(sql_module, name.upper())
    ]


SINGLE_STEP_CASES = collect_query_cases(
    (statements, statements_sql), (features, features_sql), (scorecards, scorecards_sql)
)
BATCH_CASES = SINGLE_STEP_CASES + collect_query_cases(
    (sampling, sampling_sql), (model_tables, model_tables_sql)
)


@pytest.mark.parametrize(("query", "sql"), BATCH_CASES)
def test_matches_sql_on_sample_tables(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


@pytest.mark.parametrize(("query", "sql"), BATCH_CASES)
def test_matches_sql_on_edge_cases_with_segmented_groups(
    spark, odd_data, as_if_large, query, sql
):
    assert_matches_sql(query(spark, odd_data), sql, odd_data)


@pytest.mark.parametrize(("query", "sql"), SINGLE_STEP_CASES)
def test_matches_sql_on_empty_tables(spark, empty_data, query, sql):
    assert_matches_sql(query(spark, empty_data), sql, empty_data)
