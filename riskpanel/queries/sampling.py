"""Sampling, sharding and fold assignment queries for the training customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER
from riskpanel.operators.sampling import (
    SHARD_COL,
    Sample,
    in_stable_sample,
    with_stratified_folds,
)
from riskpanel.operators.skew import disable_broadcast
from riskpanel.plans import exports
from riskpanel.plans.exports import SOURCE_COL
from riskpanel.queries.common import (
    create_scratch_output,
    statements,
    read_statements_by_source,
)
from riskpanel.sources.inputs import FEED, TRAIN, read_spine
from riskpanel.sources.scratch import create_scratch_folder

_DELIVERIES = (TRAIN.statements, FEED)


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements for a deterministic sample of exactly 20% of the customers."""
    return exports.draw_sample(statements(spark, data_dir), Sample())


def approx_sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of about 20% of the customers, then append their rows from the feed.

    Returns the sample flag and the input and written row counts per source and customer.
    """
    spec = Sample()
    table = create_scratch_output(spark).growing_table("sample")
    statements_df = read_statements_by_source(spark, data_dir, _DELIVERIES)
    for source in _DELIVERIES:
        exports.export_stable_sample(
            statements_df.filter(F.col(SOURCE_COL) == source), table, spec
        )
    input_counts = _count(statements_df, [SOURCE_COL, CUSTOMER]).withColumn(
        "sampled", in_stable_sample(spec)
    )
    written_counts = _count(table.read(), [SOURCE_COL, CUSTOMER], "rows_written")
    joined = input_counts.join(
        disable_broadcast(written_counts), [SOURCE_COL, CUSTOMER], "left"
    )
    return joined.fillna({"rows_written": 0})


def shard_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 12 shards balanced by customer count and return each customer's shard assignment."""
    table = create_scratch_output(spark).table("shards")
    sharded_df = exports.export_balanced_shards(statements(spark, data_dir), table)
    return _count(sharded_df, [CUSTOMER, SHARD_COL])


def stable_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 12 shards, append the feed, and return row counts per source, customer and shard."""
    path = create_scratch_folder(spark)
    for source in _DELIVERIES:
        sharded_df = exports.append_to_stable_shards(
            statements(spark, data_dir, source), path, source
        )
    counts = _count(sharded_df, [SOURCE_COL, CUSTOMER, SHARD_COL])
    return counts.select(SOURCE_COL, CUSTOMER, "statement_count", SHARD_COL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to stratified folds for 5-fold and 4-fold cross-validation."""
    labels = read_spine(spark, data_dir, TRAIN)
    return with_stratified_folds(labels, {"fold_of_5": 5, "fold_of_4": 4})


def _count(
    rows: DataFrame, group_cols: list[str], name: str = "statement_count"
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(F.count("*").alias(name))
