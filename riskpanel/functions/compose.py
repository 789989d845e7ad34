"""Helpers for building SQL expressions.

Building a ``Column`` takes several JVM calls per operator, which adds up to seconds for hundreds
of features. Wide projections are therefore built as dicts mapping aliases to SQL strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that a name like ``a-b`` is not parsed as a subtraction."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_select_exprs(expressions: dict[str, str]) -> list[str]:
    """Convert an alias-to-expression mapping to ``selectExpr`` arguments."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_aliased_columns(expressions: dict[str, str]) -> list[Column]:
    """Convert expressions to aliased Columns, for APIs like ``agg`` that reject SQL strings."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]


def balanced_sum(terms: Sequence[str], zero: str = "0D") -> str:
    """Sum terms as a balanced tree, which keeps the plan shallow for hundreds of columns."""
    if len(terms) <= 1:
        return terms[0] if terms else zero
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def floor_fraction(total: str, ratio: float) -> str:
    """Return SQL for ``floor(total * ratio)`` using integer arithmetic.

    This avoids floating-point error: 29% of 100 is 29, not 28.999...
    """
    fraction = Fraction(ratio).limit_denominator(1_000_000)
    return f"({total} * {fraction.numerator}L div {fraction.denominator})"


def label_at(labels: Iterable[str], position: str) -> str:
    """Return SQL that maps a zero-based position, such as one from ``posexplode``, to its label."""
    return f"array({', '.join(map(text_literal, labels))})[{position}]"
