"""DuckDB reference queries that compute each streaming job's final result over the full input."""

from riskpanel.queries.common_sql import (
    FAMILY_TOTALS,
    IS_VALID_DATE,
    MISSING_COUNT_EXPR,
    REJECTION_REASON,
    valid_statements_sql,
)
from riskpanel.queries.features_sql import EWM_SERIES
from riskpanel.queries.model_tables_sql import UPSERT_STATEMENTS
from riskpanel.queries.scorecards_sql import RANKING_METRIC, REPORT

DELIVERY_STATUS = f"""
SELECT DISTINCT feed_id, statement_id, customer_id, parsed AS s_2, status FROM (
    SELECT *, if({IS_VALID_DATE}, try_cast(s_2 AS DATE), NULL) AS parsed,
        coalesce({REJECTION_REASON}, 'archived') AS status
    FROM statement_feed
)
"""

DAILY_INTAKE = f"""
WITH received AS (
    SELECT received_at::DATE AS received_date, count(*) AS row_count,
        count(DISTINCT feed_id) AS deliveries
    FROM statement_feed GROUP BY ALL
), usable AS (
    SELECT received_date, count(*) AS n, count(*) FILTER (received_date - s_2 > 30) AS late,
        count(DISTINCT customer_id) AS customers, sum({MISSING_COUNT_EXPR})::BIGINT AS missing
    FROM (
        SELECT DISTINCT *
        FROM {valid_statements_sql("statement_feed", "feed_id", "received_at::DATE AS received_date")}
    )
    GROUP BY received_date
)
SELECT received_date, row_count, deliveries, deliveries - coalesce(n, 0) AS invalid_deliveries,
    coalesce(late, 0) AS late_deliveries, coalesce(customers, 0) AS customer_count,
    coalesce(missing, 0) AS missing_cells
FROM received LEFT JOIN usable USING (received_date)
"""

CORRECTED_TOTALS = f"""
SELECT customer_id, count(*) AS statement_count, max(s_2) AS last_date, {FAMILY_TOTALS}
FROM ({UPSERT_STATEMENTS}) GROUP BY customer_id
"""

LATEST_SMOOTHED = f"""
SELECT * EXCLUDE (statement_id) RENAME (statement_no AS statement_count) FROM ({EWM_SERIES})
QUALIFY statement_no = max(statement_no) OVER (PARTITION BY customer_id)
"""

RUNNING_METRIC = f"SELECT model_name, {REPORT} FROM ({RANKING_METRIC})"
