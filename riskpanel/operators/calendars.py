"""Date features from customer statement histories: positions, gaps, spans and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs
from riskpanel.layout import (
    CUSTOMER,
    DATE,
    HISTORY_ORDER,
    STATEMENT,
    STATEMENT_KEYS,
    SHORT_HISTORY_SENTINEL,
)
from riskpanel.operators.ordering import (
    PRECEDING_FRAME,
    GROUP_SIZE,
    ROW_NUMBER,
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_aggregates,
)
from riskpanel.operators.skew import find_heavy_groups

# A customer's first and last statement dates, reconstructed from the year/month/day features.
FIRST_DATE_EXPR = "make_date(s_2_first_yy_date, s_2_first_mm_date, s_2_first_dd_date)"
LAST_DATE_EXPR = "make_date(s_2_last_yy_date, s_2_last_mm_date, s_2_last_dd_date)"

# Computing the last three gaps requires the last four statements.
_LOOKBACK_STATEMENTS = 4


def build_timeline(statements: DataFrame) -> DataFrame:
    """Return each statement's row number, days since the previous one, age and history span."""
    windowed_df = with_window_aggregates(
        statements.select(*STATEMENT_KEYS),
        [CUSTOMER],
        HISTORY_ORDER,
        {
            "statement_no": ROW_NUMBER,
            "rec_len_date": GROUP_SIZE,
            "s_2_first": WindowAggregate("min", DATE, UNBOUNDED_FRAME),
            "s_2_last": WindowAggregate("max", DATE, UNBOUNDED_FRAME),
            "previous": WindowAggregate("max", DATE, PRECEDING_FRAME),
        },
    )
    return windowed_df.selectExpr(
        CUSTOMER,
        "statement_no",
        STATEMENT,
        DATE,
        "rec_len_date",
        "s_2_first",
        "s_2_last",
        "bigint(datediff(s_2_last, s_2_first)) AS s_2_period",
        f"coalesce(datediff({DATE}, previous), 0L) AS days_between_statements",
        f"bigint(datediff(s_2_last, {DATE})) AS statement_age",
    )


def build_calendars(
    statements: DataFrame, existing_calendars: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer with ``days``, their sorted distinct dates and statement counts.

    This array is sufficient for the date features, and its length is bounded by the date range
    regardless of the number of statements. Merges in ``existing_calendars`` if provided.
    """
    dates_df = statements.selectExpr(CUSTOMER, f"{DATE} AS day", "1L AS statements")
    if existing_calendars is None:
        return _build_new_calendars(dates_df)
    dates_df = dates_df.unionByName(
        existing_calendars.selectExpr(CUSTOMER, "inline(days)")
    )
    daily_counts = dates_df.groupBy(CUSTOMER, "day").agg(
        F.sum("statements").alias("statements")
    )
    sorted_days = F.expr("sort_array(collect_list(struct(day, statements))) AS days")
    return daily_counts.groupBy(CUSTOMER).agg(sorted_days)


def _collect_date_lists(dates_df: DataFrame) -> DataFrame:
    """Collect sorted dates into ``listed``, or per-date counts into ``counted`` for heavy customers.

    The customer ID dominates row size, so one row per customer and date would cost several times
    as much. Heavy customers are pre-aggregated in a separate scan so the rest shuffle only once.
    """
    heavy_groups = find_heavy_groups(dates_df, [CUSTOMER])
    df = dates_df.withColumn("statements", F.lit(None).cast("bigint"))
    if heavy_groups:
        heavy_day = F.when(heavy_groups.member, F.col("day")).alias("counted")
        by_date = dates_df.filter(heavy_groups.member).groupBy(CUSTOMER, heavy_day)
        df = df.filter(~heavy_groups.member).union(by_date.count())
    element_exprs = {
        "listed": "if(statements IS NULL, day, NULL)",
        "counted": "if(statements IS NULL, NULL, struct(day, statements))",
    }
    return df.groupBy(CUSTOMER).agg(
        *(
            F.expr(f"sort_array(collect_list({expr})) AS {name}")
            for name, expr in element_exprs.items()
        )
    )


def _build_new_calendars(dates_df: DataFrame) -> DataFrame:
    run_ends = "filter(sequence(1, size(listed)), at -> NOT get(listed, at - 1) <=> get(listed, at))"
    run_lengths = """transform(ends, (upto, at) -> struct(
        listed[upto - 1] AS day, bigint(upto - coalesce(get(ends, at - 1), 0)) AS statements))"""
    date_lists = _collect_date_lists(dates_df).selectExpr("*", f"{run_ends} AS ends")
    return date_lists.selectExpr(CUSTOMER, f"concat({run_lengths}, counted) AS days")


def _expand_calendar_expr(calendar_col: str) -> str:
    """Return SQL that expands a calendar to a date array, capping repeats at the lookback length."""
    repeat_expr = (
        f"array_repeat(this.day, int(least(this.statements, {_LOOKBACK_STATEMENTS})))"
    )
    return f"flatten(transform({calendar_col}, this -> {repeat_expr}))"


def compute_date_range(
    df: DataFrame, first_date_expr: str = DATE, last_date_expr: str = DATE
) -> DataFrame:
    """Return a single row with a struct of the table's ``earliest`` and ``latest`` dates."""
    return df.selectExpr(
        f"struct(min({first_date_expr}) AS earliest, max({last_date_expr}) AS latest) AS dates"
    )


def date_range_from_calendars(customer_calendars: DataFrame) -> DataFrame:
    """Compute the overall statement date range from customer calendars."""
    return compute_date_range(
        customer_calendars, "days[0].day", "element_at(days, -1).day"
    )


def date_features_from_calendars(
    customer_calendars: DataFrame,
    date_range: DataFrame,
    too_short: int = SHORT_HISTORY_SENTINEL,
) -> DataFrame:
    """Compute the 20 date features from calendars, with recency relative to ``date_range``.

    The first statement and any additional statements on the same date have a gap of 0, which is
    included in the gap statistics. ``too_short`` is the sentinel for insufficient history.
    """
    histories = customer_calendars.selectExpr(
        CUSTOMER,
        "aggregate(days.statements, 0L, (total, more) -> total + more) AS n",
        f"{_expand_calendar_expr('days')} AS listed",
    )
    return _date_features_from_histories(histories, date_range, too_short)


def _date_features_from_histories(
    histories: DataFrame, date_range: DataFrame, too_short: int
) -> DataFrame:
    """Compute date features from the statement count ``n`` and the sorted date array ``listed``."""
    distinct_days_df = histories.selectExpr("*", "array_distinct(listed) AS days")
    summary_df = distinct_days_df.withColumn("dates", date_range.scalar()).selectExpr(
        CUSTOMER,
        "dates",
        "n",
        "days[0] AS opening",
        "element_at(days, -1) AS closing",
        "datediff(element_at(days, -1), days[0]) AS period",
        "transform(days, (this, at) -> datediff(this, days[greatest(at - 1, 0)])) AS gaps",
        "reverse(listed) AS recent",
    )
    squared_deviations = """aggregate(gaps, (n - size(gaps)) * pow(period / n, 2),
        (total, gap) -> total + pow(gap - period / n, 2))"""

    def age_expr(lag: int) -> str:
        return f"coalesce(datediff(closing, get(recent, {lag})), {too_short}L)"

    def gap_expr(lag: int) -> str:
        days_since_previous = f"datediff(get(recent, {lag}), get(recent, {lag + 1}))"
        return f"if(n > {lag}, coalesce({days_since_previous}, 0L), {too_short}L)"

    feature_exprs = {
        "rec_len_date": "n",
        "s_2_period": "bigint(period)",
        "days_between_statements_mean": "period / n",
        "days_between_statements_std": f"sqrt(try_divide({squared_deviations}, n - 1))",
        "days_between_statements_max": "bigint(array_max(gaps))",
        "days_between_statements_min": "bigint(array_min(gaps))",
        **_recency_exprs("opening", "closing"),
        **{
            f"s_2_{position}_{date_part}_date": f"bigint({function}({date_col}))"
            for position, date_col in (("first", "opening"), ("last", "closing"))
            for date_part, function in (("dd", "day"), ("mm", "month"), ("yy", "year"))
        },
        "s_2_last_y": age_expr(0),
        "s_2_last_2": age_expr(1),
        "s_2_last_3": age_expr(2),
        "days_between_statements_last": gap_expr(0),
        "days_between_statements_last_2": gap_expr(1),
        "days_between_statements_last_3": gap_expr(2),
    }
    return summary_df.selectExpr(CUSTOMER, *to_select_exprs(feature_exprs))


def compute_date_features(
    statements: DataFrame, too_short: int = SHORT_HISTORY_SENTINEL
) -> DataFrame:
    """Compute the 20 date features per customer, with recency relative to the input's date range."""
    histories = _collect_date_lists(
        statements.selectExpr(CUSTOMER, f"{DATE} AS day")
    ).selectExpr(
        CUSTOMER,
        "aggregate(counted.statements, bigint(size(listed)), (total, more) -> total + more) AS n",
        f"concat(listed, {_expand_calendar_expr('counted')}) AS listed",
    )
    # Spark reuses the shuffle exchange, so both uses of histories share one scan.
    date_range = compute_date_range(histories, "listed[0]", "element_at(listed, -1)")
    return _date_features_from_histories(histories, date_range, too_short)


def date_range_from_features(features: DataFrame) -> DataFrame:
    """Compute the overall statement date range from date features."""
    return compute_date_range(features, FIRST_DATE_EXPR, LAST_DATE_EXPR)


def recompute_recency(features: DataFrame, date_range: DataFrame) -> DataFrame:
    """Recompute the recency features relative to a new ``date_range``."""
    recency_cols = {
        name: F.expr(sql)
        for name, sql in _recency_exprs(FIRST_DATE_EXPR, LAST_DATE_EXPR).items()
    }
    return (
        features.withColumn("dates", date_range.scalar())
        .withColumns(recency_cols)
        .drop("dates")
    )


def _recency_exprs(first_date_expr: str, last_date_expr: str) -> dict[str, str]:
    return {
        "s_2_last_diff_date": f"bigint(datediff(dates.latest, {last_date_expr}))",
        "s_2_first_diff_date": f"bigint(datediff(dates.earliest, {first_date_expr}))",
    }
