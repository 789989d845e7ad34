"""Wide-to-long reshaping of feature tables for reports and comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskpanel.functions.compose import label_at, quoted, text_literal
from riskpanel.layout import CUSTOMER, TARGET


def get_feature_types(table: DataFrame) -> dict[str, str]:
    """Return the SQL type of each model table column, excluding the customer ID and target."""
    return {
        name: dtype
        for name, dtype in table.dtypes
        if name.lower() not in (CUSTOMER, TARGET)
    }


def by_feature(table: DataFrame) -> DataFrame:
    """Unpivot to one row per customer and feature (``number_value`` or ``text_value``), keeping nulls."""
    dtypes = get_feature_types(table)
    columns = [(quoted(name), dtype == "string") for name, dtype in dtypes.items()]
    numeric_exprs = [
        f"double({'NULL' if is_string else column})" for column, is_string in columns
    ]
    string_cases = " ".join(
        f"WHEN {index} THEN {column}"
        for index, (column, is_string) in enumerate(columns)
        if is_string
    )
    # Spark skips codegen for operators with too many inputs, so build the numeric array first.
    packed = table.selectExpr("*", f"array({', '.join(numeric_exprs)}) AS _numbers")
    exploded = packed.selectExpr("*", "posexplode(_numbers) AS (_place, _number)")
    return exploded.selectExpr(
        CUSTOMER,
        f"{label_at(dtypes, '_place')} AS feature_name",
        *([TARGET] if TARGET in table.columns else []),
        "_number AS number_value",
        (
            f"CASE _place {string_cases} END AS text_value"
            if string_cases
            else "string(NULL) AS text_value"
        ),
    )


def unpivot_features(
    table: DataFrame, columns: Sequence[str], stat_aliases: Mapping[str, str]
) -> DataFrame:
    """Unpivot features named ``<column>_<statistic>`` to one row per customer and column.

    ``stat_aliases`` maps each statistic to its output column name.
    """
    struct_exprs = (
        f"struct({text_literal(column)} AS column_name, "
        + ", ".join(
            f"{quoted(f'{column}_{stat}')} AS {quoted(alias)}"
            for stat, alias in stat_aliases.items()
        )
        + ")"
        for column in columns
    )
    return table.selectExpr(CUSTOMER, f"inline(array({', '.join(struct_exprs)}))")
