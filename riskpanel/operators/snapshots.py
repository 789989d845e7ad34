"""Point-in-time feature snapshots, with no leakage from later statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs, to_aliased_columns
from riskpanel.functions.rowwise import family_sums, count_nulls
from riskpanel.functions.statistics import MERGEABLE_AGGREGATES
from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, DATE, Layout
from riskpanel.operators.ordering import CUMULATIVE_FRAME, over

AS_OF_COL = "as_of_date"

_QUARTER_END_EXPR = f"last_day(add_months(trunc({DATE}, 'quarter'), 2))"


def build_quarterly_snapshots(
    statements: DataFrame, columns: Sequence[str], layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Compute each customer's features as of the end of every quarter present in the data.

    Statements are aggregated once by customer and quarter. Features are derived from cumulative
    aggregates over that smaller result and forward-filled until the customer's next active quarter.
    """
    row_totals = {**family_sums(layout), "by_cust_id_nan": count_nulls(layout.values)}
    # Column name -> (per-quarter aggregate, template for the cumulative aggregate).
    agg_specs = {
        "statements": ("count(1)", "sum({})"),
        "opening": (f"min({DATE})", "min({})"),
        "closing": (f"max({DATE})", "max({})"),
        **{name: (f"sum({total})", "sum({})") for name, total in row_totals.items()},
    }
    features = {
        "rec_len_date": "statements",
        "s_2_period": "bigint(datediff(closing, opening))",
        "days_since_last": f"bigint(datediff({AS_OF_COL}, closing))",
    }
    for c in columns:
        agg_specs |= {
            f"{c}_min": (f"min({c})", "min({})"),
            f"{c}_max": (f"max({c})", "max({})"),
            f"{c}_sum": (f"sum({c})", "sum({})"),
            f"{c}_count": (f"count({c})", "sum({})"),
            f"{c}_last": (MERGEABLE_AGGREGATES["last"].format(c), "last({}, true)"),
        }
        features |= {
            f"{c}_min": f"{c}_min",
            f"{c}_max": f"{c}_max",
            f"{c}_mean": f"try_divide({c}_sum, {c}_count)",
            f"{c}_last": f"{c}_last",
        }

    quarterly_aggs = {name: aggregate for name, (aggregate, _) in agg_specs.items()}
    window = over([CUSTOMER], ["quarter"], CUMULATIVE_FRAME)
    running_aggs = {
        name: f"{agg.format(name)} {window}" for name, (_, agg) in agg_specs.items()
    }
    with_quarter = statements.withColumn("quarter", F.expr(_QUARTER_END_EXPR))
    quarter_ends = (
        with_quarter.select("quarter").distinct().agg(F.collect_list("quarter"))
    )
    as_of_dates = (
        "filter(cuts, cut -> cut >= quarter AND (following IS NULL OR cut < following))"
    )
    return (
        with_quarter.groupBy(CUSTOMER, "quarter")
        .agg(*to_aliased_columns(quarterly_aggs))
        .selectExpr(
            CUSTOMER,
            "quarter",
            f"lead(quarter) {over([CUSTOMER], ['quarter'])} AS following",
            *to_select_exprs(running_aggs),
        )
        .withColumn("cuts", quarter_ends.scalar())
        .selectExpr("*", f"explode({as_of_dates}) AS {AS_OF_COL}")
        .selectExpr(AS_OF_COL, CUSTOMER, *to_select_exprs(features), *row_totals)
    )
