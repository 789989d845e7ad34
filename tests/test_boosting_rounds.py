"""Tests for the cost of a boosting round and for monitoring, stopping and resuming training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskpanel.models.inputs import build_training_set
from riskpanel.operators.ranking import compute_ranking_metric
from riskpanel.sources import scratch
from tests.helpers import keyed, get_physical_plan

LOG_LOSS = "avg(-ln(abs(1 - target - prediction)))"


@pytest.fixture(scope="module")
def data(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, {seed}), 997) / 997 AS x{seed}" for seed in range(4)
    ]
    df = spark.range(600).selectExpr("string(id) AS customer_id", *feature_exprs)
    return build_training_set(
        df.withColumn("target", F.expr("int(x0 * x1 > x3)")).drop("x3"), 2, 1
    )


def test_bucketed_checkpoint_preserves_partitioning_without_shuffle(spark):
    def get_row_positions(df):
        return sorted(df.select("id", F.monotonically_increasing_id()).collect())

    with scratch.BucketedIterationCheckpoint(spark, "id", 5) as checkpoint:
        first_df = checkpoint.advance(spark.range(0, 300, 1, 7))
        initial_positions = get_row_positions(first_df)
        second_df = checkpoint.advance(first_df.withColumn("more", F.lit(1)))
        assert (
            get_row_positions(second_df) == initial_positions
            and second_df.rdd.getNumPartitions() == 5
        )
        assert "Exchange" not in get_physical_plan(second_df)
