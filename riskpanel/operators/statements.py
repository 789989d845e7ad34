"""Validation and row-level transformations for raw statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions import rowwise
from riskpanel.functions.compose import to_select_exprs, quoted
from riskpanel.functions.validity import IS_VALID, REJECTION_REASON
from riskpanel.layout import (
    CARD_STATEMENTS,
    CUSTOMER,
    DATE,
    STATEMENT,
    Layout,
    require_columns,
)

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}

# Source types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "string": {"string"},
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "float": _INTEGER_TYPES | {"float", "double"},
}


def validate_schema(raw: DataFrame, layout: Layout = CARD_STATEMENTS) -> None:
    """Raise ``ValueError`` if any column, even a retired one, is missing or has an invalid type."""
    require_columns(raw, layout.raw_types)
    dtypes = {name.lower(): dtype for name, dtype in raw.dtypes}
    mismatches = [
        f"{name} is {dtypes[name]}, not {dtype}"
        for name, dtype in layout.raw_types.items()
        if dtypes[name] not in _COMPATIBLE_TYPES[dtype]
        and (name, dtypes[name]) != (DATE, "date")
    ]
    if mismatches:
        raise ValueError(f"unexpected column types: {'; '.join(mismatches)}")


def clean(
    raw: DataFrame, layout: Layout = CARD_STATEMENTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to valid statements and cast them to the schema all feature operators expect.

    Parses dates, casts measures to double, replaces NaN with null, and drops unused columns not
    listed in ``keep``. Strings are not trimmed or case-normalized, and rows are not deduplicated.
    """
    validate_schema(raw, layout)
    return raw.filter(IS_VALID).selectExpr(
        *keep,
        STATEMENT,
        CUSTOMER,
        f"try_cast({DATE} AS date) AS {DATE}",
        *to_select_exprs(
            {name: f"nanvl(double({quoted(name)}), NULL)" for name in layout.measures}
        ),
        *map(quoted, layout.categoricals),
    )


def get_rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """Return the raw rows that ``clean`` rejects, with ``source_table`` and ``reason`` added."""
    with_reason = raw.select(
        F.lit(source).alias("source_table"),
        "*",
        F.expr(REJECTION_REASON).alias("reason"),
    )
    return with_reason.filter("reason IS NOT NULL")


def with_family_sums(
    statements: DataFrame, layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Add the sum of each family's measures to every statement."""
    return statements.selectExpr("*", *to_select_exprs(rowwise.family_sums(layout)))


def pair_difference_exprs(statements: DataFrame, layout: Layout) -> dict[str, str]:
    """Build pair difference expressions. Skip missing measure columns; fail on missing payments."""
    measures = [
        measure for measure in layout.pair_measures if measure in statements.columns
    ]
    if measures:
        require_columns(statements, layout.pair_payments)
    return rowwise.pairwise_differences(measures, layout.pair_payments)


def with_pair_differences(
    statements: DataFrame, layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Add ``<measure>_<payment>_ab``, the measure minus the payment, to every statement."""
    return statements.selectExpr(
        "*", *to_select_exprs(pair_difference_exprs(statements, layout))
    )
