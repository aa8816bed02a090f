"""The drift and model comparison queries in DuckDB SQL."""

from lapsewatch.plans.common_sql import (
    ALL_MODELS_CTE,
    KS_DISTANCES_CTE,
    FEATURE_NAMES_SQL,
    SCORED_CTE,
    UPLOADED_CTE,
    WITH_ALL_TIERS,
    WITH_SERVING_TIERS,
)

FEATURE_DRIFT = f"""{WITH_SERVING_TIERS},
samples AS (
    SELECT unnest({FEATURE_NAMES_SQL}) AS sample, is_processed = 0 AS is_left, unnest(x) AS value
    FROM prepared JOIN customers USING (id)),
{KS_DISTANCES_CTE}
SELECT sample AS feature, ks_distance,
    CASE WHEN ks_distance > 0.3 THEN 'CRITICAL' WHEN ks_distance > 0.15 THEN 'WARNING' ELSE 'GOOD' END AS ks_band,
    avg(value) FILTER (is_left) AS pending_mean, avg(value) FILTER (NOT is_left) AS processed_mean
FROM samples JOIN distances USING (sample) WHERE ks_distance IS NOT NULL GROUP BY sample, ks_distance"""

MARKET_DRIFT = f"""{WITH_SERVING_TIERS},
samples AS (SELECT market_id AS sample, is_processed = 0 AS is_left, base_score AS value, is_anomaly FROM scored),
{KS_DISTANCES_CTE}
SELECT sample AS market_id, count(*) FILTER (is_left) AS n_pending, count(*) FILTER (NOT is_left) AS n_processed,
    ks_distance, 100 * avg(is_anomaly::INT) FILTER (is_left) AS pending_anomaly_pct,
    100 * avg(is_anomaly::INT) FILTER (NOT is_left) AS processed_anomaly_pct
FROM samples JOIN distances USING (sample) GROUP BY sample, ks_distance"""

DAILY_SCORE_DRIFT = f"""{WITH_SERVING_TIERS},
days AS (
    SELECT created_at::DATE AS arrival_date, count(*) AS n_customers, avg(base_score) AS mean_score,
        stddev_pop(base_score) AS std_score, 100 * avg(is_anomaly::INT) AS anomaly_rate_pct
    FROM scored GROUP BY ALL),
compared AS (
    SELECT arrival_date AS sample, arrival_date AS day FROM days
    UNION ALL
    SELECT arrival_date, lag(arrival_date) OVER (ORDER BY arrival_date) FROM days),
samples AS (
    SELECT sample, sample = day AS is_left, base_score AS value FROM compared JOIN scored ON day = created_at::DATE),
{KS_DISTANCES_CTE}
SELECT days.*, coalesce(ks_distance, 0) AS ks_distance FROM days JOIN distances ON sample = arrival_date"""

SCORE_BOUNDS = f"""{WITH_ALL_TIERS}
SELECT model_version, min(anomaly_score) AS lowest_score, max(anomaly_score) AS highest_score,
    min(least(anomaly_score, global_min)) AS widened_min, max(greatest(anomaly_score, global_max)) AS widened_max,
    count(*) FILTER (anomaly_score < global_min OR anomaly_score > global_max) AS n_clipped,
    quantile_cont(anomaly_score, 0.85) AS fresh_cutoff
FROM scored GROUP BY ALL"""

KS_DISTANCE = f"""{WITH_ALL_TIERS},
pairs AS (
    SELECT [a.model_version, b.model_version] AS sample
    FROM models a JOIN models b ON a.model_version < b.model_version),
samples AS (
    SELECT sample, model_version = sample[1] AS is_left, base_score AS value
    FROM (SELECT sample, unnest(sample) AS model_version FROM pairs) JOIN scored USING (model_version)
    WHERE is_processed = 1),
{KS_DISTANCES_CTE}
SELECT sample[1] AS version_a, sample[2] AS version_b,
    (SELECT count(*) FROM customers WHERE is_processed = 1) AS n_customers, ks_distance
FROM distances"""

_WITH_SERVING_COMPARISON = f"""{WITH_ALL_TIERS},
both_views AS (
    SELECT other.*, serving.model_version AS serving_version, serving.is_anomaly AS was_anomaly,
        serving.risk_tier AS from_tier
    FROM tiered other JOIN tiered serving USING (id)
    WHERE other.is_processed = 1 AND serving.model_version = (SELECT model_version FROM active))"""

MODEL_COMPARISON = f"""{_WITH_SERVING_COMPARISON}
SELECT model_version, bool_and(model_version = serving_version) AS is_serving, count(*) AS n_customers,
    avg(base_score) AS mean_score, stddev_pop(base_score) AS std_score,
    100 * count(*) FILTER (is_anomaly) / count(*) AS anomaly_rate_pct, anomaly_rate_pct BETWEEN 5 AND 40 AS rate_ok,
    count(*) FILTER (is_anomaly AND NOT was_anomaly) AS n_newly_flagged,
    count(*) FILTER (was_anomaly AND NOT is_anomaly) AS n_cleared
FROM both_views GROUP BY model_version"""

TIER_MIGRATION = f"""{_WITH_SERVING_COMPARISON},
tier_names AS (SELECT unnest(['Critical', 'High', 'Medium', 'Low']) AS name),
moves AS (
    SELECT model_version, a.name AS from_tier, b.name AS risk_tier FROM models, tier_names a, tier_names b
    WHERE model_version != (SELECT model_version FROM active SEMI JOIN models USING (model_version)))
SELECT model_version, from_tier, risk_tier AS to_tier, count(id) AS n_customers
FROM moves LEFT JOIN both_views USING (model_version, from_tier, risk_tier) GROUP BY ALL"""

CHURN_BACKTEST = f"""
WITH RECURSIVE {UPLOADED_CTE},
customers AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, outcome = 'Yes' AS gone, *
    FROM uploaded WHERE reason IS NULL AND outcome IN ('Yes', 'No')),
{ALL_MODELS_CTE}, {SCORED_CTE},
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored WINDOW by_score AS (PARTITION BY model_version ORDER BY anomaly_score))
SELECT model_version, count(*) AS n_customers, count(*) FILTER (gone) AS n_left,
    (sum(mid_rank) FILTER (gone) - n_left * (n_left + 1) / 2) / nullif(n_left * (n_customers - n_left), 0) AS auc,
    count(*) FILTER (is_anomaly) AS n_anomalies, count(*) FILTER (is_anomaly AND gone) AS n_left_anomalies
FROM ranked GROUP BY model_version"""
