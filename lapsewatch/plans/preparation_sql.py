"""The feature preprocessing queries in DuckDB SQL."""

from lapsewatch.features import CATEGORIES, FEATURES, NUMERICS
from lapsewatch.plans.common_sql import (
    CUSTOMERS_CTE,
    FEATURE_NAMES_SQL,
    PREPARED_CTE,
    SERVING_MODEL_CTE,
    array_to_columns,
)

_CATEGORY_VALUES = f"""
category_values AS (
    SELECT id, is_processed, created_at, unnest({[feature.name for feature in CATEGORIES]}) AS feature,
        unnest([{", ".join(f"coalesce({feature.column}, 'Unknown')" for feature in CATEGORIES)}]) AS category_value
    FROM customers)"""

_WITH_FITTED = f"""
WITH {CUSTOMERS_CTE}, {_CATEGORY_VALUES},
number_values AS (
    SELECT id, unnest({[feature.name for feature in NUMERICS]}) AS feature,
        unnest([{", ".join(feature.column for feature in NUMERICS)}]) AS value
    FROM customers WHERE is_processed = 1),
coded AS (
    SELECT id, feature, category_value, NULL AS fill_value,
        dense_rank() OVER (PARTITION BY feature ORDER BY category_value) - 1 AS value
    FROM category_values WHERE is_processed = 1
    UNION ALL
    SELECT id, feature, NULL, fill_value, coalesce(value, fill_value)
    FROM (SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill_value FROM number_values)),
scaler AS (
    SELECT feature, list_position({FEATURE_NAMES_SQL}, feature) AS feature_no, max(fill_value) AS fill_value, favg(value) AS mean,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM coded GROUP BY feature)"""

PREPROCESS_FULL = f"""{_WITH_FITTED}
SELECT id, {", ".join(f"max((value - mean) / scale) FILTER (feature = '{feature.name}') AS {feature.column}" for feature in FEATURES)}
FROM coded JOIN scaler USING (feature) GROUP BY id"""

FIT_VOCABULARY = f"""{_WITH_FITTED}
SELECT feature, category_value, value::INT AS code, count(*) AS n_customers
FROM coded WHERE category_value IS NOT NULL GROUP BY ALL"""

FIT_SCALER = f"{_WITH_FITTED} SELECT * FROM scaler"

PREPROCESS_PENDING = f"""
WITH {CUSTOMERS_CTE}, {SERVING_MODEL_CTE}, {PREPARED_CTE}
SELECT id, {array_to_columns("x")} FROM prepared JOIN customers USING (id) WHERE is_processed = 0"""

FEATURE_SNAPSHOT = f"""
WITH {CUSTOMERS_CTE}, {SERVING_MODEL_CTE}, {PREPARED_CTE},
kept AS (
    SELECT DATE '2024-12-25' AS snapshot_date, id FROM customers WHERE is_processed = 0
    UNION ALL
    SELECT DATE '2024-12-31', id FROM customers WHERE is_processed = (SELECT max(is_processed) FROM customers))
SELECT snapshot_date, id, {array_to_columns("x")} FROM kept JOIN prepared USING (id)"""

_FILL_EXPRESSIONS = (
    (
        f"coalesce({feature.column}, 'Unknown')"
        if feature.is_category
        else f"coalesce({feature.column}, median({feature.column}) OVER (), 0)"
    )
    for feature in FEATURES
)

FILL_MISSING = f"""
WITH {CUSTOMERS_CTE}
SELECT id, {", ".join(f"{expr} AS {feature.column}" for expr, feature in zip(_FILL_EXPRESSIONS, FEATURES))},
    {" + ".join(f"({feature.column} IS NULL)::INT" for feature in FEATURES)} AS n_filled
FROM customers"""

UNSEEN_CATEGORIES = f"""
WITH {CUSTOMERS_CTE}, {SERVING_MODEL_CTE}, {_CATEGORY_VALUES},
fits AS (SELECT unnest(features) AS fit FROM models),
classes AS (SELECT fit.name AS feature, unnest(fit.classes) AS category_value FROM fits)
SELECT feature, category_value, count(*) AS n_customers, count(*) FILTER (is_processed = 0) AS n_pending,
    min(created_at) AS first_seen
FROM category_values ANTI JOIN classes USING (feature, category_value) WHERE EXISTS (FROM models) GROUP BY ALL"""
