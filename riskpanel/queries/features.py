"""Queries for individual feature blocks and per-statement series on the training statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.layout import CARD_STATEMENTS, CUSTOMER
from riskpanel.operators import calendars, features, smoothing, snapshots
from riskpanel.operators.features import (
    FeatureBlock,
    build_customer_features,
    build_statistics_block,
)
from riskpanel.operators.reshape import unpivot_features
from riskpanel.plans.feature_build import SMOOTHING_BLOCK, write_smoothing_block
from riskpanel.queries.common import create_scratch_output, statements
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.scratch import create_scratch_folder

_MEASURES = CARD_STATEMENTS.measures
_PAYMENTS = CARD_STATEMENTS.family_measures("payment")
_SPENDING = CARD_STATEMENTS.family_measures("spend")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date features per customer: statement count, span, gaps, recency and date parts."""
    return calendars.compute_date_features(statements(spark, data_dir))


def statement_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's statements chronologically, and add gap, age and span."""
    return calendars.build_timeline(statements(spark, data_dir))


def categorical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical's non-null count, first value and distinct count per customer."""
    df = statements(spark, data_dir)
    block = build_statistics_block(
        df, CARD_STATEMENTS.categoricals, features.CATEGORICAL_STATISTICS
    )
    return build_customer_features(df, block)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and measure, with its minimum, maximum, mean and exact median."""
    df = statements(spark, data_dir)
    statistics = ("min", "max", "mean", "median")
    wide_df = build_customer_features(
        df, build_statistics_block(df, _MEASURES, statistics)
    )
    return unpivot_features(
        wide_df,
        _MEASURES,
        {statistic: f"{statistic}_value" for statistic in statistics},
    )


def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's median of every measure in one pass, using bounded-size sketches."""
    df = statements(spark, data_dir)
    count_block = FeatureBlock.of_aggregates({"statement_count": "count(1)"})
    wide_df = build_customer_features(
        df, count_block, build_statistics_block(df, _MEASURES, ["approx_median"])
    )
    return wide_df.toDF(
        CUSTOMER, *count_block.features, *(f"{measure}_median" for measure in _MEASURES)
    )


def custom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one measure of each family with six built-in statistics and a custom one."""
    df = statements(spark, data_dir)
    value_range = ("range", lambda column: F.max(column) - F.min(column))
    statistics = ["count", "nunique", "sum", "std", "first", "last", value_range]
    block = build_statistics_block(
        df, ["p_2", "b_11", "d_39", "s_16", "r_1"], statistics
    )
    return build_customer_features(df, block)


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's balance, delinquency, spend, payment and risk measures."""
    return build_customer_features(
        statements(spark, data_dir), features.build_family_totals_block()
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's missing values, per column and in total."""
    return build_customer_features(
        statements(spark, data_dir),
        features.build_missing_counts_block(per_column=True),
    )


def tail_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest, second-to-last and third-to-last values per customer and measure."""
    df = statements(spark, data_dir)
    output_cols = {
        "last": "latest_value",
        "last_2": "last_2_value",
        "last_3": "last_3_value",
    }
    wide_df = build_customer_features(
        df, features.build_recent_values_block(df, _MEASURES)
    )
    return unpivot_features(wide_df, _MEASURES, output_cols)


def first_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest statement with its values unchanged."""
    return features.get_first_statements(statements(spark, data_dir))


def pair_difference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the differences between selected measures and the payment measures per customer."""
    df = statements(spark, data_dir)
    return build_customer_features(df, features.build_pair_difference_block(df))


def ewm_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each payment measure at every statement, with half-lives 2 and 4 separately."""
    return smoothing.compute_smoothed_series(statements(spark, data_dir), _PAYMENTS)


def ewm_cascade_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each spend measure per statement with half-life 2, then smooth the result with 4."""
    return smoothing.compute_smoothed_series(
        statements(spark, data_dir), _SPENDING, cascade=True
    )


def ewm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's smoothed payment measures."""
    return smoothing.compute_smoothed_summary(statements(spark, data_dir), _PAYMENTS)


def build_ewm_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries of the double-smoothed spend measures as a block, and read it back."""
    folder = BlockFolder(spark, create_scratch_folder(spark))
    write_smoothing_block(statements(spark, data_dir), folder, _SPENDING)
    return folder.parquet_blocks()[SMOOTHING_BLOCK]


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a point-in-time feature snapshot per quarter end, excluding later statements."""
    snapshots_df = snapshots.build_quarterly_snapshots(
        statements(spark, data_dir), ["p_2"]
    )
    stored_df = (
        create_scratch_output(spark)
        .table("snapshots")
        .replace(snapshots_df, partition_by=[snapshots.AS_OF_COL])
    )
    return stored_df.selectExpr(*snapshots_df.columns)
