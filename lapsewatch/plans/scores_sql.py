"""The scoring queries in DuckDB SQL. It cannot express Shapley values, which are tested against brute force instead."""

from lapsewatch.plans.common_sql import WITH_SERVING_TIERS, array_to_columns

FOREST_SCORE = f"""{WITH_SERVING_TIERS}
SELECT id, model_version, path_length, anomaly_score, IF(is_anomaly, -1, 1) AS anomaly_label, base_score FROM scored"""

ASSIGN_TIER = f"""{WITH_SERVING_TIERS}
SELECT id, base_score, risk_tier, starts[tier_no] AS tier_threshold,
    ['none', 'monitor', 'reach out', 'intervene'][tier_no + 1] AS next_action
FROM tiered"""

BACKGROUND_SAMPLE = f"""{WITH_SERVING_TIERS}
SELECT id, (row_number() OVER (ORDER BY md5('42:background:' || id), id))::INT AS sample_no, {array_to_columns("x")}
FROM prepared JOIN customers USING (id) WHERE is_processed = 1 QUALIFY sample_no <= 200"""
