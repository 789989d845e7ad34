"""Tests for feature drift between two tables, checked against hand-computed distances."""

import pytest

from riskpanel.operators.drift import compute_feature_drift
from riskpanel.sources.reports import create_small_df
from tests.helpers import assert_same_rows

SCHEMA = (
    "customer_id string, `a-b` double, near double, gone int, kind string, lost string"
)


@pytest.fixture
def tables(spark):
    train_rows = [
        ("a", 1.0, 0.0, 1, "x", "x"),
        ("b", 2.0, 0.0000025, 2, "x", "x"),
        ("c", 3.0, -127.0, 3, "", "x"),
        ("d", 4.0, float("nan"), 4, "X", None),
    ]
    test_rows = [
        ("e", 3.0, -0.0000001, None, "x", None),
        ("f", 5.0, 0.000003, None, "x ", None),
        ("g", None, -127.0, None, None, None),
    ]
    return create_small_df(spark, train_rows, SCHEMA), create_small_df(
        spark, test_rows, SCHEMA
    )


def test_uses_ks_statistic_for_numerics_and_total_variation_for_strings(tables):
    expected = [
        ("a-b", 4, 3, 0, 1, 0.5),
        ("near", 4, 3, 1, 0, 0.0),
        ("gone", 4, 3, 0, 3, None),
        ("kind", 4, 3, 0, 1, 0.5),
        ("lost", 4, 3, 1, 3, None),
    ]
    assert_same_rows(compute_feature_drift(*tables).collect(), expected)


def test_reports_every_feature_for_empty_tables(tables):
    rows = compute_feature_drift(*(df.limit(0) for df in tables)).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0, 0, None)] * 5


def test_rejects_mismatched_feature_schemas(tables):
    train_df, test_df = tables
    with pytest.raises(ValueError, match="don't share: near, kind"):
        compute_feature_drift(
            train_df, test_df.drop("near").withColumn("kind", test_df["gone"])
        )
