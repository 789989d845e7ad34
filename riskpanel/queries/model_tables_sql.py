"""DuckDB reference SQL for the model table queries."""

from riskpanel.layout import CARD_STATEMENTS
from riskpanel.queries import features_sql
from riskpanel.queries.common_sql import (
    CATEGORICALS,
    FAMILY_TOTALS,
    IS_VALID,
    MEASURES,
    MISSING_COUNT_EXPR,
    TEST_SQL,
    TRAIN_SQL,
    UNLISTED_MEASURES,
    expand_template,
    numbered_statements_sql,
    valid_statements_sql,
)
from riskpanel.queries.features_sql import LAST, LAST_2, LAST_3
from riskpanel.queries.sampling_sql import SAMPLE_CUSTOMERS
from riskpanel.queries.statements_sql import IMPORT_STATEMENTS, LOAD_LABEL_FILES


def value_features_sql(rows: str) -> str:
    """Build a subquery of categorical, numeric, sum and null-count features of valid statements."""
    return f"""(SELECT customer_id, {features_sql.CATEGORICAL_AGGREGATES},
        {expand_template(features_sql.MIN_MAX_MEAN, MEASURES)}, {FAMILY_TOTALS},
        sum({MISSING_COUNT_EXPR})::BIGINT AS by_cust_id_nan
    FROM {rows} GROUP BY customer_id)"""


def model_table(rows: str, spine: str, join_type: str = "FULL") -> str:
    """Build a subquery that joins a spine to the standard features of valid statements."""
    return f"""(WITH source AS MATERIALIZED {rows}
    SELECT * FROM {spine} {join_type} JOIN (
        SELECT * FROM ({features_sql.date_features("source")})
        JOIN {value_features_sql("source")} USING (customer_id)
    ) USING (customer_id))"""


def unpivot_features_sql(
    table: str, label_sql: str = "", texts: str = "d_63_first, d_64_first"
) -> str:
    """Build a query that unpivots a model table to one row per customer and feature.

    Pass ``, target`` as ``label_sql`` if the table has a label column.
    """
    return f"""WITH wide AS MATERIALIZED {table}, numbers AS (
        SELECT customer_id {label_sql}, COLUMNS(* EXCLUDE (customer_id {label_sql}, {texts}))::DOUBLE
        FROM wide
    )
    SELECT customer_id, feature_name {label_sql}, number_value, NULL::VARCHAR AS text_value
    FROM numbers UNPIVOT INCLUDE NULLS (
        number_value FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id {label_sql})))
    )
    UNION ALL SELECT customer_id, feature_name {label_sql}, NULL, text_value
    FROM wide UNPIVOT INCLUDE NULLS (text_value FOR feature_name IN ({texts}))"""


TRAIN_TABLE = model_table(TRAIN_SQL, "train_labels")
TEST_TABLE = model_table(TEST_SQL, "(SELECT customer_id FROM sample_submission)")

BUILD_TRAIN_MODEL_TABLE = unpivot_features_sql(TRAIN_TABLE, ", target")

BUILD_TEST_MODEL_TABLE = unpivot_features_sql(TEST_TABLE)

BUILD_SAMPLED_MODEL_TABLE = unpivot_features_sql(
    model_table(f"({SAMPLE_CUSTOMERS})", "train_labels", "RIGHT"), ", target"
)

_MEDIANS_AND_TAILS = expand_template(
    f"median(@) AS @_median, {LAST} AS @_last, {LAST_2} AS @_last_2, {LAST_3} AS @_last_3",
    MEASURES,
)

BUILD_EXTENDED_MODEL_TABLE = unpivot_features_sql(
    f"""(SELECT * FROM {TRAIN_TABLE}
    LEFT JOIN (SELECT customer_id, {_MEDIANS_AND_TAILS} FROM {numbered_statements_sql(TRAIN_SQL)} GROUP BY customer_id)
        USING (customer_id)
    LEFT JOIN (SELECT * EXCLUDE (by_cust_id_nan) FROM ({features_sql.MISSING_COUNTS}))
        USING (customer_id)
    LEFT JOIN ({features_sql.BUILD_EWM_BLOCKS}) USING (customer_id)
    LEFT JOIN ({features_sql.PAIR_DIFFERENCE_STATS}) USING (customer_id))""",
    ", target",
)

BUILD_CUSTOM_MODEL_TABLE = unpivot_features_sql(
    f"""(SELECT * FROM train_labels FULL JOIN (
        SELECT * FROM ({features_sql.DATE_FEATURES})
        JOIN ({features_sql.cascade_summary_sql(["p_2", "b_11", "d_48"], 3, 6)}) USING (customer_id)
        JOIN (
            SELECT customer_id, {FAMILY_TOTALS}, sum({MISSING_COUNT_EXPR})::BIGINT AS by_cust_id_nan,
                {expand_template("median(@) AS @_median, stddev_samp(@) AS @_std", MEASURES)},
                {expand_template("count(DISTINCT @) AS @_nunique", CATEGORICALS)},
                {expand_template(f"{LAST} AS @_last", MEASURES + CATEGORICALS)}
            FROM {TRAIN_SQL} GROUP BY customer_id
        ) USING (customer_id)
    ) USING (customer_id))""",
    ", target",
    "d_63_last, d_64_last",
)

_ALL_MEASURES = MEASURES + UNLISTED_MEASURES
_ALL_TOTALS = ", ".join(
    f"sum({expand_template('coalesce(@, 0)', family.among(_ALL_MEASURES), ' + ')}) AS {family.total}"
    for family in CARD_STATEMENTS.families
)

BUILD_IMPORTED_MODEL_TABLE = unpivot_features_sql(
    f"""(WITH source AS MATERIALIZED (
        SELECT * REPLACE (try_cast(s_2 AS DATE) AS s_2, {expand_template("@::DOUBLE AS @", _ALL_MEASURES)})
        FROM (SELECT * FROM ({IMPORT_STATEMENTS}) WHERE {IS_VALID})
    )
    SELECT * FROM train_labels FULL JOIN (
        SELECT * FROM ({features_sql.date_features("source")}) JOIN (
            SELECT customer_id, {features_sql.CATEGORICAL_AGGREGATES}, {_ALL_TOTALS},
                {expand_template(features_sql.MIN_MAX_MEAN, _ALL_MEASURES)},
                {expand_template("count(*) - count(@)", _ALL_MEASURES + CATEGORICALS, " + ")} AS by_cust_id_nan
            FROM source GROUP BY customer_id
        ) USING (customer_id)
    ) USING (customer_id))""",
    ", target",
)

PREVIEW_MODEL_TABLE = f"SELECT * FROM {TRAIN_TABLE} ORDER BY customer_id LIMIT 5"

UPSERT_STATEMENTS = f"""
WITH initial AS (SELECT DISTINCT * FROM {TRAIN_SQL}), newest AS (
    SELECT * EXCLUDE (received_at, feed_id) FROM {valid_statements_sql("statement_feed", "received_at", "feed_id")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY statement_id ORDER BY received_at DESC, feed_id DESC
    )
)
SELECT *, 'kept' AS outcome FROM initial ANTI JOIN newest USING (statement_id)
UNION ALL
SELECT *, if(statement_id IN (SELECT statement_id FROM initial), 'replaced', 'inserted') FROM newest
"""

REFRESH_MODEL_TABLE = unpivot_features_sql(
    model_table(f"({UPSERT_STATEMENTS})", "train_labels"), ", target"
)

PUBLISH_MODEL_TABLES = f"""
SELECT 'train' AS split, * FROM ({REFRESH_MODEL_TABLE})
UNION ALL BY NAME SELECT 'test' AS split, * FROM ({BUILD_TEST_MODEL_TABLE})
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT true AS in_train, * FROM ({BUILD_TRAIN_MODEL_TABLE}) WHERE target IS NOT NULL
    UNION ALL BY NAME SELECT false AS in_train, * FROM ({BUILD_TEST_MODEL_TABLE})
), tally AS MATERIALIZED (
    SELECT feature_name, round(number_value, 6) + 0 AS number, text_value AS text,
        count(*) FILTER (in_train) AS train, count(*) FILTER (NOT in_train) AS test
    FROM cells GROUP BY ALL
), gaps AS (
    SELECT feature_name, number, text,
        train / nullif(sum(train) OVER whole, 0) - test / nullif(sum(test) OVER whole, 0) AS here,
        sum(train) OVER below / nullif(sum(train) OVER whole, 0)
            - sum(test) OVER below / nullif(sum(test) OVER whole, 0) AS so_far
    FROM tally WHERE number IS NOT NULL OR text IS NOT NULL
    WINDOW whole AS (PARTITION BY feature_name),
        below AS (PARTITION BY feature_name ORDER BY number)
)
SELECT * FROM (
    SELECT feature_name, sum(train)::BIGINT AS train_rows, sum(test)::BIGINT AS test_rows,
        sum(if(number IS NULL AND text IS NULL, train, 0))::BIGINT AS train_missing,
        sum(if(number IS NULL AND text IS NULL, test, 0))::BIGINT AS test_missing
    FROM tally GROUP BY feature_name
) LEFT JOIN (
    SELECT feature_name, if(count(text) > 0, sum(abs(here)) / 2, max(abs(so_far))) AS distance
    FROM gaps GROUP BY feature_name
) USING (feature_name)
"""

UPSERT_LABELS = f"""
SELECT customer_id, initial.target AS old_target, coalesce(latest.target, initial.target) AS target,
    line_id, CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN initial.target IS NULL THEN 'inserted'
        WHEN initial.target = latest.target THEN 'confirmed'
        ELSE 'changed' END AS outcome
FROM train_labels initial FULL JOIN (
    SELECT * FROM ({LOAD_LABEL_FILES}) WHERE status = 'good'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
) latest USING (customer_id)
"""
