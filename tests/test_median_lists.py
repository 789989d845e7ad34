"""Tests that multi-column medians use a single ``collect_list`` per customer."""

from pyspark.sql import functions as F

from riskpanel.operators.holistic import medians
from tests.helpers import assert_same_table, get_physical_plan


def test_medians_use_single_collect_list_and_skip_nulls_per_column(spark):
    column_exprs = {
        f"x{n}": f"if(id % {n} = 0, NULL, hash(id, {n}) % 50 / 4)" for n in (1, 2, 3, 7)
    }
    aliased_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    df = spark.range(200).selectExpr(
        "string(int(sqrt(3 * id))) AS customer_id", *aliased_exprs
    )
    medians_df = medians(df, list(column_exprs))
    assert get_physical_plan(medians_df).count("partial_collect_list") == 1
    expected_aggs = (F.median(name).alias(f"{name}_median") for name in column_exprs)
    assert_same_table(medians_df, df.groupBy("customer_id").agg(*expected_aggs))
