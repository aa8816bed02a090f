"""Expected results of the streaming jobs, as batch queries in DuckDB SQL."""

from lapsewatch.plans.common_sql import (
    ALL_MODELS_CTE,
    FEATURE_COLUMNS_SQL,
    CUSTOMERS_CTE,
    REQUESTS_CTE,
    SCORED_CTE,
    UPLOADED_CTE,
    WITH_SERVING_TIERS,
)
from lapsewatch.plans.registry_sql import build_state_after_changes_sql

STREAM_INGEST = f"""
WITH {UPLOADED_CTE}
SELECT file_id, line_no, {FEATURE_COLUMNS_SQL}, 0 AS is_processed FROM uploaded WHERE reason IS NULL"""

STREAM_TRAINING_WINDOW = f"""
WITH {CUSTOMERS_CTE}
SELECT id, (row_number() OVER (ORDER BY id DESC))::INT AS recency, {FEATURE_COLUMNS_SQL} FROM customers QUALIFY recency <= 8000"""

STREAM_DAILY_RISK = f"""{WITH_SERVING_TIERS}
SELECT created_at::DATE AS arrival_date, market_id,
    count(*) AS n_customers, count(*) FILTER (is_anomaly) AS n_anomalies,
    avg(base_score) AS mean_score, max(base_score) AS max_score
FROM scored WHERE market_id IS NOT NULL GROUP BY ALL"""

STREAM_MODEL_SWITCH = f"""
WITH RECURSIVE {REQUESTS_CTE}, {ALL_MODELS_CTE},
customers AS (
    SELECT row_number() OVER (ORDER BY request_id, item_no) AS id, *, (
        SELECT model_version FROM model_registry SEMI JOIN models USING (model_version)
        WHERE training_date <= received_at ORDER BY training_date DESC, entry_id DESC LIMIT 1) AS in_force
    FROM requested WHERE request_id IN (SELECT request_id FROM judged WHERE outcome = 'accepted')),
{SCORED_CTE}
SELECT request_id, item_no, model_version, round(100 * base_score, 2) AS risk_score, IF(is_anomaly, -1, 1) anomaly_label
FROM scored WHERE model_version = in_force
UNION ALL
SELECT request_id, item_no, NULL, NULL, NULL FROM customers WHERE in_force IS NULL"""

STREAM_REQUEST_QUALITY = f"""
WITH {REQUESTS_CTE}
SELECT received_at::DATE AS request_date, caller_id, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'invalid') AS n_invalid, count(*) FILTER (outcome = 'malformed') AS n_malformed,
    coalesce(sum(n_customers) FILTER (outcome = 'accepted'), 0)::BIGINT AS n_customers
FROM judged WHERE caller_id IS NOT NULL GROUP BY ALL"""

STREAM_REGISTRY_CHANGES = build_state_after_changes_sql("true")
