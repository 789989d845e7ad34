"""Per-customer aggregates with small, mergeable aggregation buffers.

Spark partially aggregates these before the shuffle, so data skew across customers does not affect
their cost. All of them ignore nulls.
"""

from riskpanel.layout import DATE, STATEMENT

# Structs compare field by field, so the minimum struct holds the earliest value.
DATED_VALUE = f"if({{0}} IS NULL, NULL, struct({DATE}, {STATEMENT}, {{0}} AS value))"

# SQL templates keyed by statistic name; {0} is the column. They reuse a few base aggregates
# because Spark computes each distinct aggregate only once.
NUMERIC_AGGREGATES = {
    "count": "count({0})",
    "sum": "coalesce(sum({0}), 0)",
    "min": "min({0})",
    "max": "max({0})",
    # Clamp the mean to [min, max] to guard against floating-point error in long sums.
    "mean": "least(greatest(try_divide(sum({0}), count({0})), min({0})), max({0}))",
    "std": "if(count({0}) > 1 AND min({0}) = max({0}), 0D, stddev_samp({0}))",
}

FIRST_LAST_FUNCTIONS = {"first": "min", "last": "max"}

# These have complex-typed buffers. Even one makes the whole aggregation fall back from codegen
# hash aggregation to sort-based aggregation, so compute them separately from the numeric ones.
STRUCTURED_AGGREGATES = {
    **{
        name: f"{function}({DATED_VALUE}).value"
        for name, function in FIRST_LAST_FUNCTIONS.items()
    },
    # Quantile sketch with a relative rank error of at most 1/500.
    "approx_median": "percentile_approx({0}, 0.5, 500)",
}

MERGEABLE_AGGREGATES = NUMERIC_AGGREGATES | STRUCTURED_AGGREGATES
