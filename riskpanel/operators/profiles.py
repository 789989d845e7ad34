"""Data-quality reports on statement tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_aliased_columns, label_at
from riskpanel.functions.validity import IS_VALID
from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, DATE, Layout
from riskpanel.operators.statements import clean


def profile_table(
    raw_df: DataFrame, dedup_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return a one-row profile: table shape, duplicate and customer counts, and valid date range.

    ``dedup_keys`` lists columns on which only exact duplicates match. Providing it avoids
    shuffling entire rows to find duplicates.
    """
    keyed = raw_df.selectExpr(
        CUSTOMER,
        f"struct({', '.join(dedup_keys or raw_df.columns)}) AS identity",
        f"if({IS_VALID}, try_cast({DATE} AS date), NULL) AS valid_date",
    )
    customer_aggs = {
        "delivered": "sum(count)",
        "repeated": "sum(count - 1)",
        "valid": "sum(if(valid_date IS NULL, 0, count))",
        "first_date": "min(valid_date)",
        "last_date": "max(valid_date)",
    }
    table_aggs = {
        "row_count": "coalesce(sum(delivered), 0)",
        "column_count": f"{len(raw_df.columns)}L",
        "repeated_rows": "coalesce(sum(repeated), 0)",
        "customer_count": f"count({CUSTOMER})",
        "longest_history": f"coalesce(max(delivered) FILTER (WHERE {CUSTOMER} IS NOT NULL), 0)",
        "valid_rows": "coalesce(sum(valid), 0)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
    }
    key_counts = keyed.groupBy(*keyed.columns).count()
    return (
        key_counts.groupBy(CUSTOMER)
        .agg(*to_aliased_columns(customer_aggs))
        .agg(*to_aliased_columns(table_aggs))
    )


def profile_columns(raw_df: DataFrame, layout: Layout = CARD_STATEMENTS) -> DataFrame:
    """Return completeness, cardinality and summary stats per value column, including retired ones."""
    full_layout = layout.with_retired_as_measures()
    statements = clean(raw_df, full_layout)
    numeric_cols = full_layout.measures
    categorical_cols = full_layout.categoricals
    columns = numeric_cols + categorical_cols

    non_null_counts = statements.groupBy(CUSTOMER).agg(
        *to_aliased_columns(
            {"statements": "count(1)", **{c: f"count({c})" for c in columns}}
        )
    )
    totals_sql = ", ".join(
        f"struct(coalesce(sum({c}), 0) AS filled, count_if({c} > 0) AS customers)"
        for c in columns
    )
    coverage = non_null_counts.selectExpr(
        "coalesce(sum(statements), 0) AS row_count", f"array({totals_sql}) AS totals"
    ).selectExpr("row_count", "posexplode(totals) AS (place, total)")

    numeric_aggs = {
        "distinct_count": "count(1)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "sum(value * count) / sum(count)",
    }
    numeric_counts = _value_counts(statements, numeric_cols, "double")
    numeric_stats = numeric_counts.groupBy("place").agg(
        *to_aliased_columns(numeric_aggs)
    )
    categorical_stats = (
        _value_counts(statements, categorical_cols, "string")
        .groupBy((F.col("place") + len(numeric_cols)).alias("place"))
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    column_stats = numeric_stats.unionByName(
        categorical_stats, allowMissingColumns=True
    )
    return coverage.join(column_stats, "place", "left").selectExpr(
        f"{label_at(columns, 'place')} AS column_name",
        f"{label_at(map(layout.role, columns), 'place')} AS column_role",
        "row_count",
        "row_count - total.filled AS missing_count",
        "try_divide(row_count - total.filled, row_count) AS missing_share",
        "coalesce(distinct_count, 0) AS distinct_count",
        "total.customers AS filled_customers",
        "min_value",
        "max_value",
        "mean_value",
    )


def _value_counts(
    statements: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    values_expr = (
        f"cast(array({', '.join(f'{dtype}({c})' for c in columns)}) AS array<{dtype}>)"
    )
    exploded = statements.selectExpr(f"posexplode({values_expr}) AS (place, value)")
    return exploded.filter("value IS NOT NULL").groupBy("place", "value").count()


def compute_spine_coverage(raw_df: DataFrame, spine: DataFrame) -> DataFrame:
    """Report customer mismatches between the spine and the statements.

    Spine customers without valid statements are flagged ``no_statements``. Customers with valid
    statements who are missing from the spine are flagged ``not_listed``.
    """
    counts = raw_df.selectExpr(CUSTOMER, f"{IS_VALID} AS valid").groupBy(CUSTOMER)
    counts = counts.agg(
        *to_aliased_columns({"good": "count_if(valid)", "bad": "count_if(NOT valid)"})
    )
    joined = counts.join(spine.selectExpr(CUSTOMER, "true AS listed"), CUSTOMER, "full")
    return (
        joined.fillna({"good": 0, "bad": 0, "listed": False})
        .filter("listed = (good = 0)")
        .selectExpr(
            CUSTOMER,
            "if(listed, 'no_statements', 'not_listed') AS problem",
            "good AS valid_rows",
            "bad AS invalid_rows",
        )
    )
