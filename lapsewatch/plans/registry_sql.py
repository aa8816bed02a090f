"""The registry queries in DuckDB SQL."""

from lapsewatch.plans.common_sql import ACTIVE_ENTRY_CTE, RUNS_CTE

_STATE = f"""{ACTIVE_ENTRY_CTE},
state AS (
    SELECT model_version, entry_id, model_path, trained_on_records, notes, training_date,
        model_version IN (SELECT model_version FROM active) AS is_active,
        count(*) OVER (PARTITION BY model_version) AS n_entries
    FROM model_registry
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY training_date DESC, entry_id DESC) = 1)"""


def build_state_after_changes_sql(condition: str) -> str:
    """Build a query for the registry state after sequentially applying the changes that match ``condition``."""
    return f"""
WITH RECURSIVE {_STATE},
calls AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS call_no
    FROM (SELECT DISTINCT * FROM registry_changes WHERE {condition})),
applied AS (
    SELECT 0::BIGINT AS call_no, model_version, model_path, trained_on_records, notes, training_date,
        coalesce(is_active, false) AS is_active
    FROM state FULL JOIN (SELECT DISTINCT model_version FROM calls) USING (model_version)
    UNION ALL
    SELECT new.call_no, old.model_version, IF(named AND activates, new.model_path, old.model_path),
        IF(named, new.trained_on_records, old.trained_on_records), IF(named, new.notes, old.notes),
        IF(named, new.changed_at, old.training_date), IF(activates, named, old.is_active)
    FROM (
        SELECT old, new, old.model_version = new.model_version AS named,
            bool_or(named AND (new.change_type = 'activate' OR old.training_date IS NULL)) OVER () AS activates
        FROM applied old JOIN calls new ON new.call_no = old.call_no + 1))
SELECT * EXCLUDE (call_no) FROM applied WHERE call_no = (SELECT count(*) FROM calls)"""


REGISTRY_VIEW = f"""
WITH {_STATE}
SELECT model_version, row_number() OVER (ORDER BY training_date DESC, entry_id DESC) AS recency,
    * EXCLUDE (model_version, entry_id)
FROM state"""

REGISTRY_SUMMARY = f"""
WITH {ACTIVE_ENTRY_CTE}
SELECT count(*) AS n_entries, count(DISTINCT model_version) AS n_versions, max(training_date) AS latest_training_date,
    (SELECT model_version FROM active) AS active_version, (SELECT trained_on_records FROM active) AS active_records,
    'model_v' || (coalesce(max(IF(rest SIMILAR TO '[0-9]{{1,18}}', rest, NULL)::BIGINT), 0) + 1) AS next_version
FROM (SELECT *, replace(model_version, 'model_v', '') AS rest FROM model_registry)"""

ACTIVATE_MODEL = build_state_after_changes_sql("change_type = 'activate'")

UPSERT_MODEL = build_state_after_changes_sql("change_type = 'update'")

ROLLBACK_MODEL = f"""
WITH {_STATE},
target AS (
    SELECT model_version, trained_on_records AS records FROM model_registry
    WHERE model_version != (SELECT model_version FROM active) AND (is_active = 0 OR notes LIKE '%GOOD%')
    ORDER BY training_date DESC, entry_id DESC LIMIT 1)
SELECT model_version, model_path, coalesce(records, trained_on_records) AS trained_on_records,
    IF(records IS NULL, notes, 'ROLLED BACK due to degradation') AS notes,
    IF(records IS NULL, training_date, TIMESTAMP '2025-01-01') AS training_date,
    IF(EXISTS (FROM target), records IS NOT NULL, is_active) AS is_active
FROM state LEFT JOIN target USING (model_version)"""

REGISTRY_HISTORY = f"""
WITH events AS (
    SELECT model_version, 'entry' AS source, entry_id AS source_id, model_path, trained_on_records, notes,
        training_date AS valid_from
    FROM model_registry
    UNION SELECT model_version, change_type, change_id, model_path, trained_on_records, notes, changed_at
    FROM registry_changes),
revisions AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY source != 'entry', valid_from, source_id) revision
    FROM events)
SELECT model_version, revision, source, source_id,
    (last_value(IF(source != 'update' OR revision = 1, [model_path], NULL) IGNORE NULLS) OVER own)[1] AS model_path,
    trained_on_records, notes, valid_from, lead(valid_from) OVER own AS valid_to,
    valid_to IS NULL
        AND model_version IN (SELECT model_version FROM ({build_state_after_changes_sql("true")}) WHERE is_active) AS is_active
FROM revisions WINDOW own AS (PARTITION BY model_version ORDER BY revision)"""

VERSION_SCORECARD = f"""
WITH {RUNS_CTE},
facts AS (
    SELECT model_version, entry_id FROM model_registry
    UNION ALL BY NAME SELECT * FROM runs
    UNION ALL BY NAME SELECT model_version, id, severity FROM run_alerts)
SELECT model_version, count(entry_id) AS n_entries, count(run_id) AS n_runs,
    count(*) FILTER (status = 'DEGRADED') AS n_degraded, avg(ks_distance) AS mean_ks_distance,
    last(status ORDER BY logged_at, run_id) FILTER (run_id IS NOT NULL) AS last_status, count(id) AS n_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS n_critical
FROM facts WHERE model_version != '' GROUP BY model_version"""
