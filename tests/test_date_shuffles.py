"""Tests for date features on skewed data: short customer histories plus one hot key."""

import re

from riskpanel.operators import calendars
from riskpanel.operators.skew import HEAVY_ROWS_SETTING
from riskpanel.session import overridden
from tests.helpers import get_physical_plan


def test_skew_handling_shuffles_short_histories_once_and_preserves_features(spark):
    df = spark.range(600).selectExpr(
        "if(id < 400, 'pooled', string(id % 70)) AS customer_id",
        "date_add(date'2020-01-01', int(pow(pmod(hash(id), 9), 2))) AS s_2",
    )
    expected = sorted(calendars.compute_date_features(df).collect())
    with overridden(spark, {HEAVY_ROWS_SETTING: 100}):
        calendars_df = calendars.build_calendars(df)
        assert (
            len(
                re.findall(
                    "Exchange .*\n.*partial_collect_list",
                    get_physical_plan(calendars_df),
                )
            )
            == 1
        )
        features_df = calendars.date_features_from_calendars(
            calendars_df, calendars.date_range_from_calendars(calendars_df)
        )
        assert sorted(features_df.collect()) == expected
        assert sorted(calendars.compute_date_features(df).collect()) == expected
