"""The saved-model listing in DuckDB SQL. Randomised training steps have no SQL equivalent."""

from lapsewatch.plans.common_sql import ALL_MODELS_CTE, expected_depth_expr

MODEL_TABLES = f"""
WITH {ALL_MODELS_CTE},
nodes AS (SELECT model_version, global_min, global_max, unnest(nodes, recursive := true) FROM models),
fits AS (SELECT model_version, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS fit FROM models)
SELECT model_version, tree, node, floor(log2(node))::INT AS depth, n_rows, fit.name AS feature,
    CASE WHEN fit IS NOT NULL THEN threshold END AS threshold, fit.mean AS feature_mean, fit.scale AS feature_scale,
    len(fit.classes)::INT AS n_classes, IF(fit IS NULL, depth + {expected_depth_expr("n_rows")}, NULL) AS leaf_length,
    global_min, global_max
FROM nodes LEFT JOIN fits USING (model_version, feature)"""
