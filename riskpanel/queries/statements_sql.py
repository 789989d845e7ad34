"""DuckDB reference SQL for the statement queries."""

from itertools import combinations

from riskpanel.layout import CARD_STATEMENTS
from riskpanel.queries.common_sql import (
    CATEGORICALS,
    FAMILY_SUMS,
    IS_VALID,
    MEASURES,
    REJECTION_REASON,
    TRAIN_SQL,
    UNLISTED_MEASURES,
    VALUE_COLUMNS,
    CAST_TO_DOUBLE_TEMPLATE,
    expand_template,
    union,
    valid_statements_sql,
)
from riskpanel.sources.inputs import SPLITS, STATEMENT_SOURCES

CLEAN_STATEMENTS = f"SELECT * FROM {TRAIN_SQL}"

QUARANTINE_STATEMENTS = union(
    f"""SELECT '@' AS source_table, statement_id, customer_id, s_2, {REJECTION_REASON} AS reason
    FROM @ WHERE NOT {IS_VALID}""",
    STATEMENT_SOURCES,
)

LOAD_LABEL_FILES = """
WITH trimmed AS (
    SELECT *, coalesce(if(ends_with(line_text, chr(13)), line_text[:-2], line_text), '') AS line
    FROM label_lines
), judged AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN line = 'customer_ID,target' THEN 'header'
        WHEN regexp_full_match(line, '([0-9a-f]{64}|"[0-9a-f]{64}"),([01]|"[01]")') THEN 'good'
        ELSE 'bad' END AS status
    FROM trimmed
)
SELECT line_id, file_name, status,
    if(status = 'good', trim(split_part(line, ',', 1), '"'), NULL) AS customer_id,
    if(status = 'good', trim(split_part(line, ',', 2), '"'), NULL)::INT AS target
FROM judged
"""

CUSTOMER_MANIFEST = f"SELECT DISTINCT customer_id FROM {TRAIN_SQL}"

TABLE_PROFILE = union(
    f"""SELECT '@' AS source_table, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE @)) AS column_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM @)) AS repeated_rows,
        count(DISTINCT customer_id) AS customer_count,
        (SELECT coalesce(max(n), 0)
            FROM (SELECT count(customer_id) AS n FROM @ GROUP BY customer_id))
            AS longest_history,
        count(*) FILTER ({IS_VALID}) AS valid_rows,
        min(try_cast(s_2 AS DATE)) FILTER ({IS_VALID}) AS first_date,
        max(try_cast(s_2 AS DATE)) FILTER ({IS_VALID}) AS last_date
    FROM @""",
    STATEMENT_SOURCES,
)


def _column_profile_sql(role: str, columns: tuple[str, ...]) -> str:
    numeric_expr = "NULL::DOUBLE" if role == "categorical" else "@"
    return union(
        f"""SELECT '@' AS column_name, '{role}' AS column_role, count(*) AS row_count,
            count(*) - count(@) AS missing_count, avg((@ IS NULL)::INT) AS missing_share,
            count(DISTINCT @) AS distinct_count,
            count(DISTINCT customer_id) FILTER (@ IS NOT NULL) AS filled_customers,
            min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value
        FROM typed""",
        columns,
    )


_TYPED_RETIRED = expand_template(CAST_TO_DOUBLE_TEMPLATE, CARD_STATEMENTS.retired)

COLUMN_PROFILE = union(
    f"""WITH typed AS MATERIALIZED {valid_statements_sql("@_statements", _TYPED_RETIRED)}
    SELECT '@' AS split, * FROM (
        {_column_profile_sql("measure", MEASURES)}
        UNION ALL {_column_profile_sql("categorical", CATEGORICALS)}
        UNION ALL {_column_profile_sql("retired", CARD_STATEMENTS.retired)}
    )""",
    SPLITS,
)

_CORRELATIONS = ", ".join(
    f"{{column_name: '{a}', other_column: '{b}', row_count: count({a} + {b}), "
    f"correlation: nullif(corr({a}, {b}), 'NaN')}}"
    for a, b in combinations(MEASURES + CARD_STATEMENTS.retired, 2)
)

COLUMN_CORRELATIONS = f"""
SELECT unnest([{_CORRELATIONS}], recursive := true)
FROM {valid_statements_sql("train_statements", _TYPED_RETIRED)}
"""

SPINE_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{name}' AS split, customer_id,
        if(bool_or(kind = 'listed'), 'no_statements', 'not_listed') AS problem,
        count(*) FILTER (kind = 'valid') AS valid_rows,
        count(*) FILTER (kind = 'invalid') AS invalid_rows
    FROM (
        SELECT customer_id, if({IS_VALID}, 'valid', 'invalid') AS kind FROM {split.statements}
        UNION ALL SELECT customer_id, 'listed' FROM {split.spine}
    )
    GROUP BY customer_id HAVING bool_or(kind = 'listed') <> bool_or(kind = 'valid')"""
    for name, split in SPLITS.items()
)

EXPORT_COLUMN_FAMILIES = f"WITH typed AS MATERIALIZED {TRAIN_SQL} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{family.name}' AS family,
        '{CARD_STATEMENTS.role(column)}' AS column_role,
        count(*) AS row_count, count({column}) AS filled_count
    FROM typed"""
    for family in CARD_STATEMENTS.families
    for column in family.among(VALUE_COLUMNS)
)

COHORT_STATEMENTS = (
    f"SELECT * FROM {TRAIN_SQL} WHERE customer_id IN (SELECT * FROM cohort_ids)"
)

PAIR_DIFFERENCES = f"""
SELECT statement_id, customer_id, s_2,
    {expand_template("@ - p_2 AS @_p_2_ab, @ - p_3 AS @_p_3_ab", CARD_STATEMENTS.pair_measures)}
FROM {TRAIN_SQL}
"""

FAMILY_ROW_SUMS = f"""
SELECT statement_id, customer_id, s_2,
    {", ".join(f"{sum_expr} AS {name}" for name, sum_expr in FAMILY_SUMS.items())}
FROM {TRAIN_SQL}
"""

_WITHOUT_NAN = "if(isfinite(@), @, NULL) AS @"

IMPORT_STATEMENTS = f"""
SELECT row_number() OVER (ORDER BY file_name, row_no) - 1 AS statement_id, file_name,
    customer_id AS customer_id, s_2 AS s_2, {expand_template(_WITHOUT_NAN, CARD_STATEMENTS.measures)},
    {expand_template("@ AS @", CARD_STATEMENTS.categoricals)},
    {expand_template(_WITHOUT_NAN, CARD_STATEMENTS.retired + UNLISTED_MEASURES)}
FROM statement_files
"""
