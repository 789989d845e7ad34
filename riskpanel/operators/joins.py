"""Joins between per-customer tables, spines and statements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import quoted
from riskpanel.layout import CUSTOMER
from riskpanel.operators.skew import lookup_join
from riskpanel.sources.tables import union_tables


def check_no_duplicate_features(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column name other than the customer ID is duplicated."""
    counts = Counter(name.lower() for name in names)
    duplicates = [
        name for name, count in counts.items() if count > 1 and name != CUSTOMER
    ]
    if duplicates:
        raise ValueError(
            f"features that come in more than one block: {', '.join(duplicates)}"
        )


def join_blocks(blocks: Sequence[DataFrame], how: str) -> DataFrame:
    """Join tables with one row per customer on the customer ID.

    ``inner`` keeps customers present in every table; ``full`` keeps those present in any.
    """
    check_no_duplicate_features(column for block in blocks for column in block.columns)
    return reduce(lambda left, right: left.join(right, CUSTOMER, how), blocks)


def union_blocks(
    blocks: Mapping[str, DataFrame], source_col: str = "block_name"
) -> DataFrame:
    """Union tables by column name, recording each row's source block in ``source_col``."""
    return union_tables(
        block.select(F.lit(name).alias(source_col), "*")
        for name, block in blocks.items()
    )


def filter_by_customers(statements: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all statements for the given customers. Duplicates in ``customers`` have no effect."""
    filtered = lookup_join(
        statements, customers.select(CUSTOMER).distinct(), [CUSTOMER], "left_semi"
    )
    return filtered.selectExpr(*map(quoted, statements.columns))
