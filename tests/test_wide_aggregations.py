"""Test that wide aggregations stay within Spark's whole-stage codegen field limit."""

import re

from riskpanel.plans.feature_build import FeatureSet
from riskpanel.queries import common
from riskpanel.session import overridden
from tests.helpers import get_physical_plan


def test_last_value_aggregation_over_all_columns_uses_codegen(spark, odd_data):
    feature_set = FeatureSet(
        numeric_statistics=["last"], categorical_statistics=["first", "last"]
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        plan = get_physical_plan(
            feature_set.compute(common.statements(spark, odd_data))
        )
    codegen_markers = re.findall(r"(\*\(\d+\) )?\bHashAggregate.*partial_", plan)
    assert codegen_markers and all(codegen_markers)
