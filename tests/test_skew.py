"""Test that skewed groups are distributed across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import ordering, skew
from riskpanel.operators.ordering import WindowAggregate, over, with_window_aggregates
from riskpanel.session import overridden
from tests.helpers import assert_same_table, get_physical_plan

ROW_COUNT = 9 * skew.HEAVY_ROWS


@pytest.fixture
def skewed(spark):
    """Return rows where a third share a hot key, a sixth have a null key, and other keys are rare."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'pooled' WHEN id % 4 > 0 THEN string(id % 5000) END AS key",
        "xxhash64(id) AS turn",
        "if(id % 11 = 0, NULL, id % 100) AS amount",
    )


def max_segment_size(segmented):
    return (
        segmented.rows.groupBy("key", skew.SEGMENT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_segments_stay_below_skew_threshold(skewed):
    segmented = skew.split_into_segments(skewed, ["key"], ["turn"])
    assert max_segment_size(segmented) < skew.HEAVY_ROWS
    assert dict(segmented.heavy.groupBy("key").count().collect()).keys() == {
        "pooled",
        None,
    }


def test_exact_duplicates_are_split_across_segments(skewed):
    duplicates_df = skewed.selectExpr("key", "if(key = 'pooled', 7, turn) AS turn")
    assert (
        max_segment_size(skew.split_into_segments(duplicates_df, ["key"], ["turn"]))
        < skew.HEAVY_ROWS
    )
    numbered_df = with_window_aggregates(
        duplicates_df, ["key"], ["turn"], {"place": ordering.ROW_NUMBER}
    )
    row_number_stats = numbered_df.filter("key = 'pooled'").agg(
        F.count_distinct("place"), F.max("place")
    )
    assert row_number_stats.first() == (ROW_COUNT // 3, ROW_COUNT // 3)


@pytest.mark.parametrize("group", [["key"], []], ids=["grouped", "whole table"])
def test_segmented_aggregates_match_standard_window(skewed, group):
    frames = (
        ordering.CUMULATIVE_FRAME,
        ordering.PRECEDING_FRAME,
        ordering.UNBOUNDED_FRAME,
    )
    aggregates = {
        f"{function}_{i}": WindowAggregate(function, "amount", frame)
        for function in ("sum", "min", "max")
        for i, frame in enumerate(frames)
    }
    reference_exprs = [
        f"{spec.function}(amount) {over(group, ['turn'], spec.frame)} AS {name}"
        for name, spec in aggregates.items()
    ]
    result = with_window_aggregates(skewed, group, ["turn"], aggregates)
    assert result.count() == ROW_COUNT
    assert result.exceptAll(skewed.selectExpr("*", *reference_exprs)).isEmpty()


def test_unskewed_input_uses_standard_window(skewed):
    unskewed_df = skewed.filter("key <> 'pooled'")
    plan = get_physical_plan(
        with_window_aggregates(
            unskewed_df, ["key"], ["turn"], {"place": ordering.ROW_NUMBER}
        )
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, skewed, how):
    lookup_df = spark.range(3000).selectExpr(
        "if(id = 0, 'pooled', string(id)) AS key", "id AS extra"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join(skewed, lookup_df, ["key"], how)
    )
    with overridden(spark, {skew.BROADCAST_BYTES_SETTING: 1000}):
        salted_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
        plan = get_physical_plan(salted_df)
        assert "_salt" in plan and "Broadcast" not in plan
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            assert_same_table(salted_df, skewed.join(lookup_df, "key", how))
