"""Holistic aggregates: exact per-customer statistics with no fixed-size partial aggregate.

Spark's ``median`` and ``collect_set`` buffer all of a group's values in one task's memory. These
implementations return the same results without buffering long histories.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs, to_aliased_columns, quoted
from riskpanel.functions.statistics import FIRST_LAST_FUNCTIONS
from riskpanel.layout import CUSTOMER, DATE, STATEMENT
from riskpanel.operators.ordering import (
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_aggregates,
)
from riskpanel.operators.skew import get_heavy_group_threshold, lookup_join
from riskpanel.sources.scratch import materialize

# The range of integer codes tracked in a 64-bit mask, one bit per code.
_LOWEST_CODE, _HIGHEST_CODE = -1, 62

# Sample size in rows and maximum string length in bytes when looking for frequent strings.
_PEEKED_ROWS, _COMMON_TEXT_BYTES = 5_000, 64

# Any date up to the year 9999 leaves this many bits of a bigint for the statement number.
_STATEMENT_BITS = 41


class DistinctCounter:
    """SQL expressions for counting the distinct non-null values of several columns at once.

    Small integer codes, the common case, are tracked in the bitmasks in ``masks``. Other values go
    in the ``keyed`` array and become part of the grouping key, which distributes even a single
    customer's values across the cluster. ``counts`` aggregates rows that contain the masks and are
    deduplicated on that array's ``place`` and ``value``. ``all_masked`` is true if it is all null.
    """

    def __init__(self, statements: DataFrame, columns: Sequence[str]):
        dtypes = dict(statements.selectExpr(*map(quoted, columns)).dtypes)
        self.masks: dict[str, str] = {}
        self.counts: dict[str, str] = {}
        key_exprs = []
        for i, (name, dtype) in enumerate(dtypes.items()):
            column = quoted(name)
            count_expr = f"count_if(place = {i} AND value IS NOT NULL)"
            if dtype.endswith("int"):
                in_mask_range = (
                    f"{column} >= {_LOWEST_CODE} AND {column} <= {_HIGHEST_CODE}"
                )
                bit = f"shiftleft(1L, int({column}) - ({_LOWEST_CODE}))"
                self.masks[f"mask_{i}"] = f"if({in_mask_range}, {bit}, 0L)"
                key_exprs.append(f"if({in_mask_range}, NULL, {column})")
                count_expr += f" + bit_count(bit_or(mask_{i}))"
            else:
                # Adding zero converts -0.0 to 0.0.
                key_exprs.append(
                    f"{column} + 0D" if dtype in ("float", "double") else column
                )
            self.counts[f"{name}_nunique"] = count_expr
        if len(set(dtypes.values())) > 1:
            key_exprs = [f"string({expr})" for expr in key_exprs]
        self.keyed = f"array({', '.join(key_exprs)})"
        self.all_masked = f"coalesce({', '.join(key_exprs)}) IS NULL"


def history_sort_key_expr(statements: DataFrame) -> str:
    """Return SQL for a numeric sort key that orders by date, then statement number.

    Unlike a struct, the key is fixed-width, so Spark finds first and last values with a hash
    aggregate instead of a sort. It is a ``bigint`` unless a null or out-of-range statement number
    requires the slower decimal; Parquet footer statistics make that check cheap.
    """
    limit = 2**_STATEMENT_BITS
    needs_decimal = f"{STATEMENT} IS NULL OR {STATEMENT} < 0 OR {STATEMENT} >= {limit}"
    if statements.filter(needs_decimal).isEmpty():
        return f"unix_date({DATE}) * {limit}L + {STATEMENT}"
    return f"unix_date({DATE}) * {2**64}BD + coalesce({STATEMENT}, {-(2**63)}L)"


def find_heavy_customers(statements: DataFrame) -> DataFrame:
    """Return the skewed customer keys, which have too many statements to collect in one task."""
    statement_counts = statements.groupBy(CUSTOMER).count()
    threshold = get_heavy_group_threshold(statements.sparkSession)
    return materialize(
        statement_counts.filter(F.col("count") > threshold).select(CUSTOMER)
    )


def compute_first_last_values(
    statements: DataFrame,
    ends: Sequence[tuple[str, str]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``<column>_first`` or ``<column>_last`` for numeric columns, plus ``extra_aggs``."""
    if ends:
        statements = statements.selectExpr(
            "*", f"{history_sort_key_expr(statements)} AS _order"
        )
    first_last_exprs = {
        f"{c}_{position}": f"{FIRST_LAST_FUNCTIONS[position]}_by({quoted(c)}, if({quoted(c)} IS NULL, NULL, _order))"
        for c, position in ends
    }
    return statements.groupBy(CUSTOMER).agg(
        *to_aliased_columns(first_last_exprs), *extra_aggs
    )


def count_distinct_values(
    statements: DataFrame,
    columns: Sequence[str],
    ends: Sequence[tuple[str, str]] = (),
    counted: Sequence[str] = (),
) -> DataFrame:
    """Count each customer's distinct non-null values as ``<column>_nunique``.

    The same scan computes ``<column>_count`` for the ``counted`` columns, and the first or last
    non-null value for each ``(column, "first")`` or ``(column, "last")`` in ``ends``.

    Statements are hash-aggregated, never sorted. Hash aggregation buffers cannot hold strings, so
    frequent strings are dictionary-encoded, leaving most customers with one partial row. Other
    strings become grouping keys, and only their distinct values are sorted to find the first or last.
    """
    if ends:
        statements = statements.selectExpr(
            "*", f"{history_sort_key_expr(statements)} AS _order"
        )
    string_cols = {
        name.lower() for name, dtype in statements.dtypes if dtype == "string"
    }
    key_cols = list(
        dict.fromkeys(
            [*columns, *(name for name, _ in ends if name.lower() in string_cols)]
        )
    )

    # Statement-level partial aggregates, per-value partial aggregates, and final aggregates.
    statement_aggs, value_aggs, final_aggs = {}, {}, {}
    frequent_strings = _sample_frequent_strings(
        statements, [column for column in key_cols if column.lower() in string_cols]
    )
    code_cols = {column: f"_code_{i}" for i, column in enumerate(frequent_strings)}
    rare_cols = {column: f"_rare_{i}" for i, column in enumerate(frequent_strings)}
    for column, code_col in code_cols.items():
        code_expr = f"int(array_position({frequent_strings[column]}, {quoted(column)}))"
        statements = statements.selectExpr(
            "*", f"{code_expr} AS {code_col}"
        ).selectExpr(
            "*", f"if({code_col} > 0, NULL, {quoted(column)}) AS {rare_cols[column]}"
        )
        statement_aggs[f"{code_col}_mask"] = (
            f"bit_or(if({code_col} > 0, shiftleft(1L, {code_col}), 0L))"
        )
    for column in counted:
        name = f"{column}_count"
        statement_aggs[name], final_aggs[name] = (
            f"count({quoted(column)})",
            f"sum({quoted(name)})",
        )
    for column, position in ends:
        name, agg_func = f"{column}_{position}", FIRST_LAST_FUNCTIONS[position]
        if column.lower() in string_cols:
            value_aggs[f"_{position}"] = f"{agg_func}(_order)"
            is_column_value = f"place = {key_cols.index(column)} AND value IS NOT NULL"
            sort_key = f"if({code_cols[column]} > 0, _order, NULL)"
            rare_sort_key = f"if({is_column_value}, _{position}, NULL)"
            statement_aggs |= {
                name: f"{agg_func}_by({code_cols[column]}, {sort_key})",
                f"_{name}": f"{agg_func}({sort_key})",
            }
            code_sort_key = quoted(f"_{name}")
            comparison_op = "<" if position == "first" else ">"
            decoded_value = f"get({frequent_strings[column]}, {agg_func}_by({quoted(name)}, {code_sort_key}) - 1)"
            rare_value = f"{agg_func}_by(value, {rare_sort_key})"
            use_decoded = f"{agg_func}({code_sort_key}) {comparison_op} {agg_func}({rare_sort_key})"
            final_aggs[name] = (
                f"if({use_decoded}, {decoded_value}, coalesce({rare_value}, {decoded_value}))"
            )
        else:
            sort_key = f"if({quoted(column)} IS NULL, NULL, _order)"
            statement_aggs |= {
                name: f"{agg_func}_by({quoted(column)}, {sort_key})",
                f"_{name}": f"{agg_func}({sort_key})",
            }
            final_aggs[name] = f"{agg_func}_by({quoted(name)}, {quoted(f'_{name}')})"
    if not key_cols:
        return statements.groupBy(CUSTOMER).agg(
            *to_aliased_columns({n: statement_aggs[n] for n in final_aggs})
        )

    counter = DistinctCounter(
        statements, [rare_cols.get(column, column) for column in key_cols]
    )
    statement_aggs |= {name: f"bit_or({mask})" for name, mask in counter.masks.items()}
    for column in columns:
        code_count_term = (
            f" + bit_count(bit_or({code_cols[column]}_mask))"
            if column in code_cols
            else ""
        )
        final_aggs[f"{column}_nunique"] = (
            counter.counts[f"{rare_cols.get(column, column)}_nunique"] + code_count_term
        )
    values_expr = f"if({counter.all_masked}, array(NULL), {counter.keyed})"
    exploded_df = statements.selectExpr(
        "*", f"posexplode({values_expr}) AS (_place, _value)"
    )
    # Keep index 0 even when null: it feeds the statement-level aggregates and retains every customer.
    exploded_df = exploded_df.filter("_value IS NOT NULL OR _place = 0")
    filtered_aggs = {
        name: f"{expr} FILTER (WHERE _place = 0)"
        for name, expr in statement_aggs.items()
    }
    by_value = exploded_df.groupBy(
        CUSTOMER, *to_aliased_columns({"place": "_place", "value": "_value"})
    )
    partial_df = by_value.agg(
        F.count("*"), *to_aliased_columns(filtered_aggs | value_aggs)
    )
    return partial_df.groupBy(CUSTOMER).agg(*to_aliased_columns(final_aggs))


def _sample_frequent_strings(
    statements: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Return a SQL array of each column's most frequent strings, sampled from the first rows.

    The sample only determines which strings are dictionary-encoded; it does not affect results.
    """
    if not columns:
        return {}
    hex_exprs = (
        f"if(octet_length({column}) <= {_COMMON_TEXT_BYTES}, hex({column}), NULL)"
        for column in map(quoted, columns)
    )
    sample_rows = statements.selectExpr(*hex_exprs).take(_PEEKED_ROWS)
    array_exprs = {}
    for i, column in enumerate(columns):
        frequencies = Counter(row[i] for row in sample_rows if row[i] is not None)
        literals = ", ".join(
            f"X'{hex_value}'" for hex_value, _ in frequencies.most_common(_HIGHEST_CODE)
        )
        array_exprs[column] = f"cast(array({literals}) AS array<string>)"
    return array_exprs


def count_distinct_measures(statements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct values per customer for high-cardinality floating-point columns.

    Grouping by value, as ``count_distinct_values`` does, would produce a row per cell. Only heavy
    customers need that; the remaining customers' values are shuffled as one array per column.
    """
    nunique_exprs = {
        f"{c}_nunique": f"bigint(size(array_distinct(collect_list({quoted(c)} + 0D))))"
        for c in columns
    }
    heavy_customers = find_heavy_customers(statements)
    if heavy_customers.isEmpty():
        return statements.groupBy(CUSTOMER).agg(*to_aliased_columns(nunique_exprs))
    regular_statements = lookup_join(
        statements, heavy_customers, [CUSTOMER], "left_anti"
    )
    heavy_counts = count_distinct_values(
        lookup_join(statements, heavy_customers, [CUSTOMER], "left_semi"), columns
    )
    return (
        regular_statements.groupBy(CUSTOMER)
        .agg(*to_aliased_columns(nunique_exprs))
        .unionByName(heavy_counts)
    )


def medians(statements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``<column>_median`` per customer, averaging the two middle values for even counts."""
    aliases = [f"value_{i}" for i in range(len(columns))]
    values_df = statements.select(CUSTOMER, *map(quoted, columns)).toDF(
        CUSTOMER, *aliases
    )
    return _compute_medians(values_df, aliases).toDF(
        CUSTOMER, *(f"{column}_median" for column in columns)
    )


def _compute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    heavy_customers = find_heavy_customers(df)
    if heavy_customers.isEmpty():
        return _medians_by_sorting(df, columns)
    regular_medians = _medians_by_sorting(
        lookup_join(df, heavy_customers, [CUSTOMER], "left_anti"), columns
    )
    heavy_medians = _medians_by_counting(
        lookup_join(df, heavy_customers, [CUSTOMER], "left_semi"), columns
    )
    return regular_medians.unionByName(heavy_medians)


def _medians_by_sorting(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute medians from sorted arrays. The caller must exclude heavy customers.

    Each history is collected as a single array of structs. Collecting one array per column would
    repeat the cost of building, serialising and deserialising it for every column.
    """
    struct_fields = ", ".join(f"double({column}) AS {column}" for column in columns)
    struct_df = df.selectExpr("*", f"struct({struct_fields}) AS statement")
    # Sort descending so that nulls come last.
    array_exprs = {
        column: f"sort_array(collect_list(statement).{column}, false)"
        for column in columns
    }
    count_exprs = {f"{column}_count": f"int(count({column}))" for column in columns}
    median_template = "(get({0}, shiftright({0}_count - 1, 1)) + get({0}, shiftright({0}_count, 1))) * 0.5D"
    median_exprs = {
        f"{column}_median": median_template.format(column) for column in columns
    }
    histories = struct_df.groupBy(CUSTOMER).agg(
        *to_aliased_columns(array_exprs | count_exprs)
    )
    return histories.selectExpr(CUSTOMER, *to_select_exprs(median_exprs))


def _medians_by_counting(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute medians by finding where the cumulative value count reaches half the total."""
    cast_exprs = ", ".join(f"double({column})" for column in columns)
    exploded_df = df.selectExpr(
        CUSTOMER, f"posexplode(array({cast_exprs})) AS (place, value)"
    )
    value_counts = exploded_df.groupBy(CUSTOMER, "place", "value").agg(
        F.count("value").alias("n")
    )
    cumulative_counts = with_window_aggregates(
        materialize(value_counts),
        [CUSTOMER, "place"],
        ["value"],
        {
            "reached": WindowAggregate("sum", "n"),
            "total": WindowAggregate("sum", "n", UNBOUNDED_FRAME),
        },
    )
    # Either one value spans the midpoint or two border it. An all-null column keeps its null row.
    midpoint_df = cumulative_counts.filter(
        "2 * (reached - n) <= total AND total <= 2 * reached"
    )
    median_exprs = {
        f"{c}_median": f"avg(if(place = {i}, value, NULL))"
        for i, c in enumerate(columns)
    }
    return midpoint_df.groupBy(CUSTOMER).agg(*to_aliased_columns(median_exprs))
