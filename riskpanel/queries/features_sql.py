"""DuckDB reference SQL for the feature queries."""

from riskpanel.layout import CARD_STATEMENTS
from riskpanel.queries import common_sql
from riskpanel.queries.common_sql import (
    CATEGORICALS,
    MEASURES,
    MISSING_COUNT_EXPR,
    TRAIN_SQL,
    VALUE_COLUMNS,
    expand_template,
    numbered_statements_sql,
    union,
)
from riskpanel.queries.statements_sql import PAIR_DIFFERENCES

FIRST = "first(@ ORDER BY s_2, statement_id) FILTER (@ IS NOT NULL)"
LAST = "last(@ ORDER BY s_2, statement_id) FILTER (@ IS NOT NULL)"
LAST_2 = "if(count(*) < 2, -127, max(@) FILTER (statement_no = n - 1))"
LAST_3 = "if(count(*) < 3, -127, max(@) FILTER (statement_no = n - 2))"

CATEGORICAL_AGGREGATES = expand_template(
    f"count(@) AS @_count, {FIRST} AS @_first, count(DISTINCT @) AS @_nunique",
    CATEGORICALS,
)
MIN_MAX_MEAN = "min(@) AS @_min, max(@) AS @_max, avg(@) AS @_mean"

_PAYMENTS = CARD_STATEMENTS.family_measures("payment")
_SPENDING = CARD_STATEMENTS.family_measures("spend")


def _timeline_sql(rows: str) -> str:
    return f"""SELECT customer_id, statement_no, statement_id, s_2, n AS rec_len_date,
        min(s_2) OVER whole AS s_2_first, max(s_2) OVER whole AS s_2_last,
        max(s_2) OVER whole - min(s_2) OVER whole AS s_2_period,
        coalesce(s_2 - lag(s_2) OVER (whole ORDER BY statement_no), 0) AS days_between_statements,
        max(s_2) OVER whole - s_2 AS statement_age
    FROM {numbered_statements_sql(rows)} WINDOW whole AS (PARTITION BY customer_id)"""


def date_features(rows: str) -> str:
    """Build SQL that computes date features from a subquery of valid statements."""

    def nth_from_end_sql(column: str, offset: int) -> str:
        return f"coalesce(max({column}) FILTER (statement_no = t.rec_len_date - {offset}), -127)"

    gap = "days_between_statements"
    return f"""SELECT customer_id, count(*) AS rec_len_date, max(s_2) - min(s_2) AS s_2_period,
        avg({gap}) AS {gap}_mean, stddev_samp({gap}) AS {gap}_std,
        max({gap}) AS {gap}_max, min({gap}) AS {gap}_min,
        max(max(s_2)) OVER () - max(s_2) AS s_2_last_diff_date,
        min(min(s_2)) OVER () - min(s_2) AS s_2_first_diff_date,
        day(min(s_2)) AS s_2_first_dd_date, month(min(s_2)) AS s_2_first_mm_date,
        year(min(s_2)) AS s_2_first_yy_date, day(max(s_2)) AS s_2_last_dd_date,
        month(max(s_2)) AS s_2_last_mm_date, year(max(s_2)) AS s_2_last_yy_date,
        {nth_from_end_sql("statement_age", 0)} AS s_2_last_y, {nth_from_end_sql("statement_age", 1)} AS s_2_last_2,
        {nth_from_end_sql("statement_age", 2)} AS s_2_last_3, {nth_from_end_sql(gap, 0)} AS {gap}_last,
        {nth_from_end_sql(gap, 1)} AS {gap}_last_2, {nth_from_end_sql(gap, 2)} AS {gap}_last_3
    FROM ({_timeline_sql(rows)}) t GROUP BY customer_id"""


def _ewm_sql(rows: str, columns: list[str], half_life: int) -> str:
    """Build SQL for exponentially weighted means. Its quadratic self-join is for small tables."""
    weight = f"pow(0.5, (here.statement_no - there.statement_no) / {half_life})"
    weighted_mean = (
        f"sum({weight} * there.@) / sum({weight}) FILTER (there.@ IS NOT NULL)"
    )
    return f"""(SELECT here.customer_id, here.statement_no, here.statement_id,
        {expand_template(f"{weighted_mean} AS @ewm{half_life}", columns)}
    FROM {rows} here JOIN {rows} there
        ON here.customer_id = there.customer_id AND there.statement_no <= here.statement_no
    GROUP BY ALL)"""


def _summary_sql(series: str, names: str) -> str:
    statistics = """avg(@) AS @_mean, if(stddev_samp(@) < 1e-9, 0, stddev_samp(@)) AS @_std,
        min(@) AS @_min, max(@) AS @_max, last(@ ORDER BY statement_no) AS @_last"""
    return f"SELECT customer_id, {expand_template(statistics, names.split(', '))} FROM ({series}) GROUP BY ALL"


def cascade_summary_sql(columns: list[str], first: int, second: int) -> str:
    """Build SQL that summarises training measures smoothed with two successive half-lives."""
    names = expand_template(f"@ewm{first}, @ewm{first}ewm{second}", columns)
    return _summary_sql(_cascade_sql(columns, first, second), names)


def _cascade_sql(columns: list[str], first: int, second: int) -> str:
    return f"""WITH placed AS MATERIALIZED {numbered_statements_sql(TRAIN_SQL)},
        once AS MATERIALIZED {_ewm_sql("placed", columns, first)}
    SELECT customer_id, statement_no, statement_id,
        {expand_template(f"@ewm{first}, @ewm{first}ewm{second}", columns)}
    FROM once NATURAL JOIN {_ewm_sql("once", [f"{c}ewm{first}" for c in columns], second)}"""


def _per_customer_sql(aggregates: str) -> str:
    return f"SELECT customer_id, {aggregates} FROM {TRAIN_SQL} GROUP BY customer_id"


def _per_measure_sql(aggregates: str) -> str:
    template = f"SELECT customer_id, '@' AS column_name, {aggregates} FROM placed GROUP BY customer_id"
    return f"WITH placed AS MATERIALIZED {numbered_statements_sql(TRAIN_SQL)} {union(template, MEASURES)}"


DATE_FEATURES = date_features(TRAIN_SQL)

STATEMENT_TIMELINE = _timeline_sql(TRAIN_SQL)

CATEGORICAL_STATS = _per_customer_sql(CATEGORICAL_AGGREGATES)

NUMERIC_STATS = _per_measure_sql(
    "min(@) AS min_value, max(@) AS max_value, avg(@) AS mean_value, median(@) AS median_value"
)

CUSTOM_STATS = _per_customer_sql(
    expand_template(
        f"""count(@) AS @_count, count(DISTINCT @) AS @_nunique, coalesce(sum(@), 0) AS @_sum,
        stddev_samp(@) AS @_std, {FIRST} AS @_first, {LAST} AS @_last,
        max(@) - min(@) AS @_range""",
        ["p_2", "b_11", "d_39", "s_16", "r_1"],
    )
)

FAMILY_TOTALS = _per_customer_sql(common_sql.FAMILY_TOTALS)

MISSING_COUNTS = _per_customer_sql(
    expand_template("count(*) FILTER (@ IS NULL) AS @_col", VALUE_COLUMNS)
    + f", sum({MISSING_COUNT_EXPR})::BIGINT AS by_cust_id_nan"
)

TAIL_VALUES = _per_measure_sql(
    f"{LAST} AS latest_value, {LAST_2} AS last_2_value, {LAST_3} AS last_3_value"
)

FIRST_STATEMENT = f"""
SELECT * EXCLUDE (n, statement_no) FROM {numbered_statements_sql(TRAIN_SQL)} WHERE statement_no = 1
"""

_PAIRS = expand_template("@_p_2_ab, @_p_3_ab", CARD_STATEMENTS.pair_measures).split(
    ", "
)

PAIR_DIFFERENCE_STATS = f"SELECT customer_id, {expand_template(MIN_MAX_MEAN, _PAIRS)} FROM ({PAIR_DIFFERENCES}) GROUP BY ALL"

_SEPARATE_SERIES = expand_template("@ewm2, @ewm4", _PAYMENTS)

EWM_SERIES = f"""
WITH placed AS MATERIALIZED {numbered_statements_sql(TRAIN_SQL)}
SELECT customer_id, statement_no, statement_id, {_SEPARATE_SERIES}
FROM {_ewm_sql("placed", _PAYMENTS, 2)} NATURAL JOIN {_ewm_sql("placed", _PAYMENTS, 4)}
"""

EWM_CASCADE_SERIES = _cascade_sql(_SPENDING, 2, 4)

EWM_SUMMARY = _summary_sql(EWM_SERIES, _SEPARATE_SERIES)

BUILD_EWM_BLOCKS = cascade_summary_sql(_SPENDING, 2, 4)

FEATURES_AS_OF = f"""
WITH typed AS MATERIALIZED {TRAIN_SQL}, cuts AS (
    SELECT DISTINCT (date_trunc('quarter', s_2) + INTERVAL 3 MONTH)::DATE - 1 AS as_of_date
    FROM typed
)
SELECT as_of_date, customer_id, count(*) AS rec_len_date, max(s_2) - min(s_2) AS s_2_period,
    as_of_date - max(s_2) AS days_since_last, {expand_template(f"{MIN_MAX_MEAN}, {LAST} AS @_last", ["p_2"])},
    {common_sql.FAMILY_TOTALS}, sum({MISSING_COUNT_EXPR})::BIGINT AS by_cust_id_nan
FROM typed JOIN cuts ON s_2 <= as_of_date
GROUP BY as_of_date, customer_id
"""
