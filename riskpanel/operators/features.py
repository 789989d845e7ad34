"""Feature blocks: groups of per-customer features that are computed together.

Blocks are declarative. ``build_customer_features`` combines any number of blocks into one scan for
numeric aggregates, a second for the first, last and distinct values of categorical columns, and a
third for the first and last values of measures. Features that need a separate query plan are
supplied as tables, each of which reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import balanced_sum, to_aliased_columns, quoted
from riskpanel.functions.statistics import (
    MERGEABLE_AGGREGATES,
    FIRST_LAST_FUNCTIONS,
    NUMERIC_AGGREGATES,
)
from riskpanel.layout import (
    CARD_STATEMENTS,
    CUSTOMER,
    DATE,
    HISTORY_ORDER,
    SHORT_HISTORY_SENTINEL,
    Layout,
    require_columns,
)
from riskpanel.operators import holistic
from riskpanel.operators.joins import check_no_duplicate_features
from riskpanel.operators.ordering import first_row_per_group, top_n_per_group
from riskpanel.operators.skew import disable_broadcast
from riskpanel.operators.statements import pair_difference_exprs

# Either a built-in statistic's name, or a (name, function) pair that aggregates a column.
Statistic = str | tuple[str, Callable[[Column], Column]]

CATEGORICAL_STATISTICS = ("count", "first", "nunique")
NUMERIC_STATISTICS = ("min", "max", "mean")

BUILT_IN_STATISTICS = (*MERGEABLE_AGGREGATES, "nunique", "median")


@dataclass(frozen=True)
class FeatureBlock:
    """Feature names in output order, with the definitions needed to compute them.

    Attributes:
        aggregates: numeric aggregates over a customer's statements.
        tables: tables with one row per customer.
        distinct: columns that need a distinct count.
        ends: ``(column, "first")`` or ``(column, "last")`` pairs.
        counted: columns that need a non-null count, computed as part of an existing scan.
        apart: numeric aggregates that share no partial aggregates with other blocks.
    """

    features: Sequence[str]
    aggregates: Sequence[Column] = ()
    tables: Sequence[DataFrame] = ()
    distinct: Sequence[str] = ()
    ends: Sequence[tuple[str, str]] = ()
    counted: Sequence[str] = ()
    apart: Sequence[Column] = ()

    @classmethod
    def of_aggregates(cls, aggregates: dict[str, str]) -> FeatureBlock:
        """Create a block from a mapping of feature names to SQL aggregates."""
        return cls(list(aggregates), aggregates=to_aliased_columns(aggregates))

    @classmethod
    def of_table(cls, table: DataFrame) -> FeatureBlock:
        """Create a block from a table with one row for every customer that has statements."""
        return cls(
            [column for column in table.columns if column != CUSTOMER], tables=[table]
        )


def build_customer_features(statements: DataFrame, *blocks: FeatureBlock) -> DataFrame:
    """Compute all feature blocks from cleaned ``statements``, returning one row per customer.

    The blocks' tables are also aggregated by customer as their last step, so the joins reuse that
    partitioning.
    """
    features = [feature for block in blocks for feature in block.features]
    check_no_duplicate_features(features)
    aggregates = [aggregate for block in blocks for aggregate in block.aggregates]
    tables = [table for block in blocks for table in block.tables]
    distinct_cols = [column for block in blocks for column in block.distinct]
    first_last_specs = [spec for block in blocks for spec in block.ends]
    count_cols = [column for block in blocks for column in block.counted]
    independent_aggs = [aggregate for block in blocks for aggregate in block.apart]
    # Compute these separately to keep the other scans within Spark's codegen field limit.
    float_cols = _floating_point_columns(statements)
    measure_specs = [
        (column, position)
        for column, position in first_last_specs
        if column.lower() in float_cols
    ]
    if independent_aggs or measure_specs:
        tables.append(
            holistic.compute_first_last_values(
                statements, measure_specs, independent_aggs
            )
        )
        first_last_specs = [
            spec for spec in first_last_specs if spec not in measure_specs
        ]
    if aggregates or not (distinct_cols or first_last_specs):
        aggregates += to_aliased_columns(
            {f"{c}_count": f"count({quoted(c)})" for c in count_cols}
        )
        count_cols = []
    if distinct_cols or first_last_specs:
        tables.append(
            holistic.count_distinct_values(
                statements, distinct_cols, first_last_specs, count_cols
            )
        )
    if aggregates:
        tables.append(statements.groupBy(CUSTOMER).agg(*aggregates))
    # Each join copies all accumulated columns, so join the widest tables last.
    tables.sort(key=lambda table: len(table.columns))
    joined_df = tables[0] if tables else get_distinct_customers(statements)
    for table in tables[1:]:
        joined_df = joined_df.join(disable_broadcast(table), CUSTOMER)
    return joined_df.selectExpr(CUSTOMER, *map(quoted, features))


def build_statistics_block(
    statements: DataFrame, columns: Sequence[str], statistics: Sequence[Statistic]
) -> FeatureBlock:
    """Build a ``<column>_<statistic>`` feature for every column and statistic, ignoring nulls.

    The built-in statistics are count, sum, min, max, mean, std, first, last, nunique, median and
    approx_median. A custom statistic is a pair such as ``("range", lambda c: F.max(c) - F.min(c))``.
    """
    require_columns(statements, columns)
    validate_statistics(statistics)
    names = []
    aggregates = []
    tables = []
    distinct_cols = []
    first_last_specs = []
    count_cols = []
    for statistic in statistics if columns else ():
        name, agg_func = (statistic, None) if isinstance(statistic, str) else statistic
        names.append(name)
        if agg_func is not None:
            aggregates += [
                agg_func(F.col(quoted(c))).alias(f"{c}_{name}") for c in columns
            ]
        elif name in FIRST_LAST_FUNCTIONS:
            first_last_specs += [(column, name) for column in columns]
        elif name == "count":
            count_cols += columns
        elif name == "nunique":
            float_cols = _floating_point_columns(statements)
            distinct_cols += [
                column for column in columns if column.lower() not in float_cols
            ]
            if measures := [
                column for column in columns if column.lower() in float_cols
            ]:
                tables.append(holistic.count_distinct_measures(statements, measures))
        elif name == "median":
            tables.append(holistic.medians(statements, columns))
        else:
            statistic_aggs = to_aliased_columns(
                {
                    f"{c}_{name}": MERGEABLE_AGGREGATES[name].format(quoted(c))
                    for c in columns
                }
            )
            if name in NUMERIC_AGGREGATES:
                aggregates += statistic_aggs
            else:
                tables.append(statements.groupBy(CUSTOMER).agg(*statistic_aggs))
    features = [f"{column}_{name}" for column in columns for name in names]
    return FeatureBlock(
        features, aggregates, tables, distinct_cols, first_last_specs, count_cols
    )


def _floating_point_columns(statements: DataFrame) -> set[str]:
    return {
        name.lower()
        for name, dtype in statements.dtypes
        if dtype in ("float", "double")
    }


def validate_statistics(statistics: Sequence[Statistic]) -> None:
    """Raise ``ValueError`` if a statistic given by name is not built in."""
    for name in statistics:
        if isinstance(name, str) and name not in BUILT_IN_STATISTICS:
            supported = ", ".join(BUILT_IN_STATISTICS)
            raise ValueError(
                f"unknown statistic {name!r}; the built-in ones are {supported}"
            )


def build_family_totals_block(layout: Layout = CARD_STATEMENTS) -> FeatureBlock:
    """Build a block that sums each family's measures over the full history; totals are never null."""
    sum_template = NUMERIC_AGGREGATES["sum"]
    total_exprs = {
        family.total: balanced_sum(
            [sum_template.format(quoted(c)) for c in family.among(layout.measures)]
        )
        for family in layout.families
    }
    return FeatureBlock.of_aggregates(total_exprs)


def build_missing_counts_block(
    layout: Layout = CARD_STATEMENTS, per_column: bool = False
) -> FeatureBlock:
    """Build null counts: ``by_cust_id_nan`` in total, and optionally ``<column>_col`` per column."""
    null_counts = {
        f"{c}_col": f"(count({DATE}) - count({quoted(c)}))" for c in layout.values
    }
    total = {"by_cust_id_nan": balanced_sum(list(null_counts.values()), zero="0L")}
    return FeatureBlock.of_aggregates({**null_counts, **total} if per_column else total)


def build_pair_difference_block(
    statements: DataFrame, layout: Layout = CARD_STATEMENTS
) -> FeatureBlock:
    """Build the min, max and mean of each pair difference, over rows where both are non-null."""
    agg_exprs = {
        f"{name}_{statistic}": NUMERIC_AGGREGATES[statistic].format(difference)
        for name, difference in pair_difference_exprs(statements, layout).items()
        for statistic in NUMERIC_STATISTICS
    }
    return FeatureBlock(list(agg_exprs), apart=to_aliased_columns(agg_exprs))


def build_recent_values_block(
    statements: DataFrame,
    columns: Sequence[str],
    too_short: int = SHORT_HISTORY_SENTINEL,
) -> FeatureBlock:
    """Build a block of each customer's most recent values.

    ``<column>_last`` is the last non-null value. ``<column>_last_2`` and ``<column>_last_3`` are
    positional: null if that statement's value is null, and ``too_short`` if the statement is absent.
    """
    newest_first = [F.desc(column) for column in HISTORY_ORDER]
    recent_df = top_n_per_group(statements, [CUSTOMER], newest_first, 3, "_back")
    positional_exprs = {
        f"{column}_last_{rank}": (
            f"if(count(1) < {rank}, {too_short}, max(if(_back = {rank}, {quoted(column)}, NULL)))"
        )
        for column in columns
        for rank in (2, 3)
    }
    return FeatureBlock(
        [
            f"{column}_{suffix}"
            for column in columns
            for suffix in ("last", "last_2", "last_3")
        ],
        tables=[recent_df.groupBy(CUSTOMER).agg(*to_aliased_columns(positional_exprs))],
        ends=[(column, "last") for column in columns],
    )


def get_distinct_customers(statements: DataFrame) -> DataFrame:
    """Return the distinct customer IDs."""
    return statements.select(CUSTOMER).distinct()


def get_first_statements(statements: DataFrame) -> DataFrame:
    """Return each customer's first statement, without backfilling nulls from later statements."""
    return first_row_per_group(statements, [CUSTOMER], HISTORY_ORDER)
