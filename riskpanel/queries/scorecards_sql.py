"""DuckDB reference SQL for the exact scorecard queries. The Gini is summed row by row."""

from riskpanel.queries.common_sql import MEASURES, TRAIN_SQL, expand_template, union
from riskpanel.queries.features_sql import LAST

SCORED = "(SELECT * FROM holdout_scores WHERE NOT isnan(prediction))"
REPORT = "row_count, positives, capture_rate, normalized_gini, metric"


def _ranked_sql(scores_sql: str, group_cols: str) -> str:
    return f"""(SELECT *,
        row_number() OVER by_score AS score_rank, row_number() OVER ideally AS ideal_rank,
        (sum(weight) OVER by_score)::BIGINT AS running_weight,
        (sum(target) OVER by_score)::BIGINT AS running_positives,
        sum(weight) OVER ideally AS ideal_weight, sum(target) OVER ideally AS ideal_positives,
        (sum(weight) OVER whole)::BIGINT AS total, nullif(sum(target) OVER whole, 0) AS defaulters
    FROM (SELECT *, if(target = 0, 20, 1)::BIGINT AS weight FROM {scores_sql})
    WINDOW whole AS (PARTITION BY {group_cols}),
        by_score AS (PARTITION BY {group_cols} ORDER BY prediction DESC, customer_id),
        ideally AS (PARTITION BY {group_cols} ORDER BY target DESC, customer_id))"""


def metric(scores_sql: str, group_cols: str) -> str:
    """Build a subquery that computes the ranking metric for each group in ``scores_sql``."""
    single_class_guard = "nullif(max(target) - min(target), 0)"
    return f"""(SELECT {group_cols}, count(*) AS row_count, sum(target)::BIGINT AS positives,
        {single_class_guard} * sum(if(running_weight <= 4 * total // 100, target, 0)) / max(defaulters)
            AS capture_rate,
        {single_class_guard} * sum(weight * (running_positives / defaulters - running_weight / total)) AS gini,
        {single_class_guard} * sum(weight * (ideal_positives / defaulters - ideal_weight / total)) AS ideal_gini,
        gini / ideal_gini AS normalized_gini, (capture_rate + normalized_gini) / 2 AS metric
    FROM {_ranked_sql(scores_sql, group_cols)} GROUP BY {group_cols})"""


_RANKED = _ranked_sql(SCORED, "model_name")

RANK_BY_SCORE = f"SELECT model_name, customer_id, target, prediction, score_rank, ideal_rank FROM {_RANKED}"

LORENZ_CURVE = f"""
SELECT model_name, score_rank, customer_id, weight, running_weight, running_positives,
    running_weight / total AS weight_share, running_positives / defaulters AS positive_share
FROM {_RANKED}
"""

TOP_WEIGHT_CUT = f"""
SELECT model_name, customer_id, target, prediction, score_rank, running_weight,
    4 * total // 100 AS weight_limit
FROM {_RANKED} WHERE running_weight <= weight_limit
"""

RANKING_METRIC = f"SELECT * FROM {metric(SCORED, 'model_name')}"

CAPTURE_BY_CUT = f"""
SELECT model_name, cut_percent::INT AS cut_percent, cut_percent * total // 100 AS weight_limit,
    count(*) FILTER (inside) AS selected_rows, count(*) FILTER (inside AND target = 1) AS captured,
    min(prediction) FILTER (inside) AS lowest_prediction, captured / defaulters AS capture_rate
FROM (
    SELECT *, running_weight <= cut_percent * total // 100 AS inside
    FROM (SELECT *, unnest(range(1, 101)) AS cut_percent FROM {_RANKED})
)
GROUP BY model_name, cut_percent, total, defaulters
"""

_BY_FOLD = f"(SELECT *, unnest([fold::VARCHAR, 'pooled']) AS fold_name FROM {SCORED})"

CV_SCORES = f"""
SELECT model_name, fold_name, {REPORT} FROM {metric(_BY_FOLD, "model_name, fold_name")}
"""

_HARD = f"(SELECT * REPLACE ((prediction > 0.5)::INT AS prediction) FROM {SCORED})"

HARD_LABEL_METRIC = f"""
SELECT model_name, soft.row_count, flagged, flagged_positives,
    soft.metric AS score_metric, hard.metric AS label_metric
FROM {metric(SCORED, "model_name")} soft
JOIN {metric(_HARD, "model_name")} hard USING (model_name)
JOIN (
    SELECT model_name, sum(prediction)::BIGINT AS flagged,
        sum(prediction * target)::BIGINT AS flagged_positives
    FROM {_HARD} GROUP BY model_name
) USING (model_name)
"""

_WITH_LENGTH = f"""(SELECT *, coalesce(n, 0) AS history_length FROM {SCORED}
    LEFT JOIN (SELECT customer_id, count(*) AS n FROM {TRAIN_SQL} GROUP BY ALL) USING (customer_id))"""

METRIC_BY_HISTORY_LENGTH = f"""
SELECT model_name, history_length, {REPORT}
FROM {metric(_WITH_LENGTH, "model_name, history_length")}
"""

_LATEST = union(
    f"SELECT customer_id, '@' AS measure_name, {LAST} AS value FROM typed GROUP BY customer_id",
    MEASURES,
)

FEATURE_RANKING_POWER = f"""
WITH typed AS MATERIALIZED {TRAIN_SQL},
trials (measure_name, direction) AS (VALUES {expand_template("('@', 'high'), ('@', 'low')", MEASURES)}),
scores AS (
    SELECT *, if(direction = 'high', value, -value) AS prediction
    FROM ({_LATEST}) JOIN train_labels USING (customer_id) JOIN trials USING (measure_name)
    WHERE value IS NOT NULL
)
SELECT measure_name, direction, coalesce(row_count, 0) AS row_count,
    coalesce(positives, 0) AS positives, capture_rate, normalized_gini, metric
FROM trials LEFT JOIN {metric("scores", "measure_name, direction")} USING (measure_name, direction)
"""

AVERAGE_SCORES = """
SELECT customer_id, count(*) FILTER (NOT isnan(prediction)) AS model_count,
    avg(prediction) FILTER (NOT isnan(prediction)) AS prediction
FROM holdout_scores GROUP BY customer_id
"""


def _blend_step_sql(step: int) -> str:
    candidates_sql = f"""(SELECT model_name, customer_id, target, earned + points AS prediction
        FROM complete JOIN totals_{step - 1} USING (customer_id))"""
    return f"""pick_{step} AS MATERIALIZED (
        SELECT {step} AS round_no, model_name, metric FROM {metric(candidates_sql, "model_name")}
        QUALIFY metric >= max(metric) OVER () - 1e-9 ORDER BY model_name LIMIT 1
    ), totals_{step} AS MATERIALIZED (
        SELECT customer_id, prediction AS earned FROM {candidates_sql} JOIN pick_{step} USING (model_name)
    )"""


GREEDY_SCORE_BLEND = f"""
WITH complete AS MATERIALIZED (
    SELECT model_name, customer_id, max(target) OVER (PARTITION BY customer_id) AS target,
        floor(prediction * 1000000 + 0.5)::BIGINT AS points
    FROM {SCORED}
    QUALIFY count(*) OVER (PARTITION BY customer_id)
        = (SELECT count(DISTINCT model_name) FROM holdout_scores)
), totals_0 AS (SELECT DISTINCT customer_id, 0 AS earned FROM complete),
{", ".join(_blend_step_sql(step) for step in range(1, 11))}
SELECT round_no, model_name,
    count(*) OVER (PARTITION BY model_name ORDER BY round_no) AS times_picked, metric
FROM ({union("SELECT * FROM pick_@", range(1, 11))})
"""
