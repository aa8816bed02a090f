"""DuckDB reference implementations of the customer queries."""

from lapsewatch.features import FEATURES
from lapsewatch.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    CUSTOMERS_CTE,
    FEATURE_NAMES_SQL,
    UPLOADED_CTE,
    is_invalid_expr,
)

SEED_CUSTOMERS = f"""
WITH {UPLOADED_CTE}
SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, file_id, line_no, {FEATURE_COLUMNS_SQL}, 0 AS is_processed
FROM uploaded WHERE reason IS NULL"""

APPEND_CUSTOMERS = f"""
WITH {CUSTOMERS_CTE}
SELECT id, {FEATURE_COLUMNS_SQL}, is_processed, false AS is_new FROM customers
UNION ALL
SELECT id + (SELECT coalesce(max(id), 0) FROM customers), {FEATURE_COLUMNS_SQL}, 0, true FROM ({SEED_CUSTOMERS})"""

UPLOAD_FILE_AUDIT = f"""
WITH {UPLOADED_CTE},
files AS (SELECT file_id, count(*) FILTER (line_no != 0 AND line_text != '') AS n_lines FROM upload_lines GROUP BY ALL),
listed AS (
    SELECT file_id, n_lines,
        [name FOR name IN {FEATURE_NAMES_SQL} IF list_contains(names, name) IS NOT TRUE] AS missing,
        [name FOR name IN names IF NOT list_contains({FEATURE_NAMES_SQL} || ['customerID', 'Churn', ''], name)] AS extra
    FROM files LEFT JOIN headers USING (file_id))
SELECT file_id, len(missing) = 0 AS is_loadable, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns, n_lines
FROM listed"""

UPLOAD_REJECTS = f"WITH {UPLOADED_CTE} SELECT file_id, line_no, reason, line_text FROM uploaded WHERE reason IS NOT NULL"

VALIDATE_CUSTOMERS = f"""
WITH {CUSTOMERS_CTE},
checked AS (
    SELECT id, {" + ".join(f"({is_invalid_expr(feature)})::INT" for feature in FEATURES)} AS n_bad,
        concat_ws(',', {", ".join(f"IF({is_invalid_expr(feature)}, '{feature.name}', NULL)" for feature in FEATURES)}) AS names
    FROM customers)
SELECT id, n_bad = 0 AS is_valid, n_bad, names AS bad_features FROM checked"""

MARK_PROCESSED = """
SELECT id, greatest(is_processed, marked::INT) AS is_processed, marked AND is_processed = 0 AS newly_marked
FROM (SELECT *, id IN (SELECT customer_id FROM processed_marks) AS marked FROM raw_customers)"""

SCAN_BY_STATE = f"""
WITH {CUSTOMERS_CTE}
SELECT id, {FEATURE_COLUMNS_SQL} FROM customers WHERE is_processed = 0 AND id NOT IN (SELECT customer_id FROM processed_marks)"""

APPEND_TEST_COHORTS = """
WITH old AS (
    SELECT count(*) AS n, count(*) FILTER (is_processed = 0) AS pending, min(id) AS low, max(id) AS high
    FROM raw_customers),
added AS (
    SELECT unnest(['stable', 'at_risk', 'anomaly']) AS cohort, unnest([n // 2, 3 * n // 10, n // 5]) AS n_rows,
        high + unnest([0, n // 2, n // 2 + 3 * n // 10]) AS before
    FROM old)
SELECT 'existing' AS cohort, n AS n_rows, pending AS n_pending, low AS first_id, high AS last_id FROM old WHERE n > 0
UNION ALL
SELECT cohort, n_rows, n_rows, before + 1, before + n_rows FROM added WHERE n_rows > 0"""
