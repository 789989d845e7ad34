"""Shared DuckDB SQL fragments. They follow the definitions directly and aren't tuned for scale."""

from __future__ import annotations

from collections.abc import Iterable

from riskpanel.layout import CARD_STATEMENTS

MEASURES = CARD_STATEMENTS.measures
CATEGORICALS = CARD_STATEMENTS.categoricals
VALUE_COLUMNS = CARD_STATEMENTS.values

# Measures that appear only in the delivered statement files.
UNLISTED_MEASURES = ("b_4", "d_44", "s_7", "r_4", "l_1")

IS_VALID_DATE = (
    "coalesce(length(s_2) = 10 AND s_2 >= '0001' "
    "AND strftime(try_cast(s_2 AS DATE), '%Y-%m-%d') = s_2, false)"
)
IS_VALID = f"(coalesce(customer_id, '') <> '' AND {IS_VALID_DATE})"
REJECTION_REASON = f"""CASE WHEN coalesce(customer_id, '') = '' THEN 'missing_customer'
    WHEN coalesce(s_2, '') = '' THEN 'missing_date' WHEN NOT {IS_VALID_DATE} THEN 'bad_date' END"""

# Avoid isnan: DuckDB may evaluate it from Parquet statistics, which exclude NaN.
CAST_TO_DOUBLE_TEMPLATE = "if(isfinite(@), @::DOUBLE, NULL) AS @"
MISSING_COUNT_EXPR = " + ".join(f"({column} IS NULL)::INT" for column in VALUE_COLUMNS)
FAMILY_SUMS = {
    family.total: " + ".join(
        f"coalesce({column}, 0)" for column in family.among(MEASURES)
    )
    for family in CARD_STATEMENTS.families
}
FAMILY_TOTALS = ", ".join(
    f"sum({row_sum}) AS {name}" for name, row_sum in FAMILY_SUMS.items()
)


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names: Iterable[object]) -> str:
    """Build a ``UNION ALL`` of one query per name, substituting the name for ``@``."""
    return expand_template(f"({template})", names, " UNION ALL ")


def valid_statements_sql(table: str, *extra_exprs: str) -> str:
    """Build a subquery that casts a table's valid statements and selects any extra expressions."""
    measure_exprs = expand_template(CAST_TO_DOUBLE_TEMPLATE, MEASURES)
    other_exprs = ", ".join([*CATEGORICALS, *extra_exprs])
    return f"""(SELECT statement_id, customer_id, try_cast(s_2 AS DATE) AS s_2, {measure_exprs}, {other_exprs}
        FROM (SELECT * FROM {table} WHERE {IS_VALID}))"""


def numbered_statements_sql(rows: str) -> str:
    """Build a subquery that adds the row number and statement count ``n`` per customer."""
    return f"""(SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
        row_number() OVER (PARTITION BY customer_id ORDER BY s_2, statement_id) AS statement_no
        FROM {rows})"""


TRAIN_SQL = valid_statements_sql("train_statements")
TEST_SQL = valid_statements_sql("test_statements")
