"""DuckDB reference SQL for the exact sampling queries."""

from riskpanel.queries.common_sql import TRAIN_SQL

SAMPLE_CUSTOMERS = f"""
SELECT * FROM {TRAIN_SQL} WHERE customer_id IN (
    SELECT customer_id FROM {TRAIN_SQL} GROUP BY customer_id
    QUALIFY row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id)
        <= count(*) OVER () // 5
)
"""

SHARD_CUSTOMERS = f"""
SELECT customer_id, (ntile(12) OVER (ORDER BY min(statement_id)) - 1)::INT AS shard,
    count(*) AS statement_count
FROM {TRAIN_SQL} GROUP BY customer_id
"""
