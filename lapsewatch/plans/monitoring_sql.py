"""The monitoring queries in DuckDB SQL."""

from lapsewatch.plans.common_sql import RUNS_CTE

_WITH_RECENT_RUNS = f"""
WITH {RUNS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY logged_at DESC, run_id DESC) AS recency FROM runs),
recent AS (SELECT * FROM ranked WHERE logged_at >= TIMESTAMP '2024-12-02')"""

MONITORING_REPORT = f"""{_WITH_RECENT_RUNS}
SELECT run_id, recency, model_version, mean_anomaly_score, std_anomaly_score, anomaly_rate_pct, ks_distance,
    trend_score, total_records_scored, status,
    CASE WHEN ks_distance > 0.3 THEN 'CRITICAL' WHEN ks_distance > 0.15 THEN 'WARNING' ELSE 'GOOD' END AS ks_band,
    CASE status WHEN 'GOOD' THEN 3 WHEN 'WARNING' THEN 2 ELSE 1 END AS status_level,
    strftime(logged_at, '%Y-%m-%d %H:%M') AS minute_label, strftime(logged_at, '%Y-%m-%d') AS day_label
FROM recent"""

MONITORING_SUMMARY = f"""{_WITH_RECENT_RUNS}
SELECT count(*) AS n_runs, count(*) FILTER (status = 'GOOD') AS n_good,
    max(run_id) FILTER (recency = 1) AS latest_run_id, max(status) FILTER (recency = 1) AS latest_status,
    max(100 * mean_anomaly_score) FILTER (recency = 1) AS latest_score_pct,
    max(ks_distance) FILTER (recency = 1) AS latest_ks_distance,
    max(anomaly_rate_pct) FILTER (recency = 1) AS latest_anomaly_rate_pct
FROM recent"""

LAST_RUNS = f"""{_WITH_RECENT_RUNS}
SELECT run_id, recency::INT AS recency, logged_at, coalesce(mean_anomaly_score, 0) AS mean_anomaly_score,
    coalesce(anomaly_rate_pct, 0) AS anomaly_rate_pct, coalesce(ks_distance, 0) AS ks_distance,
    CASE WHEN status != '' THEN status ELSE 'GOOD' END AS status
FROM ranked WHERE recency <= 7"""

RECENT_ALERTS = """
SELECT id, row_number() OVER (ORDER BY created_at DESC, id DESC) AS recency, alert_type, message, model_version,
    severity, created_at
FROM run_alerts WHERE created_at >= TIMESTAMP '2024-12-02'"""

RUN_DELTA = f"""
WITH {RUNS_CTE},
changes AS (
    SELECT run_id, lag(run_id) OVER earlier AS previous_run_id,
        round(100 * (mean_anomaly_score - lag(mean_anomaly_score) OVER earlier), 2) AS score_change,
        round(anomaly_rate_pct - lag(anomaly_rate_pct) OVER earlier, 2) AS rate_change
    FROM runs WINDOW earlier AS (ORDER BY logged_at, run_id))
SELECT *, CASE WHEN score_change > 0 THEN 'up' WHEN score_change IS NOT NULL THEN 'down' END AS direction
FROM changes"""

HEALTH_TREND = """
SELECT run_id, (count(*) OVER earlier)::INT AS n_previous,
    coalesce(avg(CASE status WHEN 'GOOD' THEN 1 WHEN 'DEGRADED' THEN 0 ELSE 0.5 END) OVER earlier, 1) AS trend
FROM model_metrics WINDOW earlier AS (ORDER BY logged_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

HEALTH_STATUS = f"""
WITH {RUNS_CTE},
verdicts AS (
    SELECT *, CASE WHEN ks_distance > 0.3 THEN ['DEGRADED', 'drift']
        WHEN anomaly_rate_pct < 5 OR anomaly_rate_pct > 40 THEN ['DEGRADED', 'rate']
        WHEN ks_distance > 0.15 THEN ['WARNING', 'drift']
        WHEN trend_score < 0.5 THEN ['WARNING', 'trend'] ELSE ['GOOD'] END AS verdict
    FROM runs)
SELECT run_id, verdict[1] AS status, verdict[2] AS reason, verdicts.status IS DISTINCT FROM verdict[1] AS differs
FROM verdicts"""

DERIVE_ALERTS = f"""
WITH {RUNS_CTE}
SELECT run_id, judged.status AS alert_type, IF(judged.status = 'DEGRADED', 'CRITICAL', 'WARNING') AS severity,
    model_version,
    printf('Model %s %s — KS=%.4f, anomaly_rate=%.2f%%, trend=%.4f', model_version, judged.status,
        coalesce(ks_distance, 'nan'), coalesce(anomaly_rate_pct, 'nan'), coalesce(trend_score, 'nan')) AS message,
    logged_at AS created_at
FROM runs JOIN ({HEALTH_STATUS}) judged USING (run_id) WHERE judged.status != 'GOOD'"""

STATUS_REPLAY = f"""
WITH RECURSIVE {RUNS_CTE},
in_order AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY logged_at, run_id) AS run_no FROM runs),
replayed AS (
    SELECT 0::BIGINT AS run_no, NULL::DOUBLE AS trend, []::DOUBLE[] AS worths
    UNION ALL
    SELECT next.run_no, coalesce(list_avg(worths), 1),
        [CASE WHEN ks_distance > 0.3 OR anomaly_rate_pct < 5 OR anomaly_rate_pct > 40 THEN 0
            WHEN ks_distance > 0.15 OR list_avg(worths) < 0.5 THEN 0.5 ELSE 1 END::DOUBLE] || worths[:6]
    FROM replayed JOIN in_order next ON next.run_no = replayed.run_no + 1)
SELECT run_id, trend, CASE worths[1] WHEN 1 THEN 'GOOD' WHEN 0 THEN 'DEGRADED' ELSE 'WARNING' END AS status
FROM replayed JOIN in_order USING (run_no)"""

DEGRADED_EPISODES = f"""
WITH {RUNS_CTE},
in_order AS (
    SELECT *, row_number() OVER earlier AS run_no, lead(logged_at) OVER earlier AS next_at
    FROM runs WINDOW earlier AS (ORDER BY logged_at, run_id)),
degraded AS (SELECT *, run_no - row_number() OVER (ORDER BY run_no) AS episode FROM in_order WHERE status = 'DEGRADED'),
episodes AS (
    SELECT first(run_id ORDER BY run_no) AS first_run_id, min(logged_at) AS started_at,
        last(next_at ORDER BY run_no) AS ended_at, count(*) AS n_runs, max(ks_distance) AS peak_ks_distance
    FROM degraded GROUP BY episode)
SELECT *, (
    SELECT count(*) FROM run_alerts
    WHERE alert_type = 'ROLLBACK' AND created_at >= started_at AND created_at < coalesce(ended_at, 'infinity')
) AS n_rollbacks
FROM episodes"""

ALERTS_WITH_RUNS = f"""
WITH {RUNS_CTE}
SELECT id, alert_type, run_alerts.model_version, run_id, status, ks_distance, anomaly_rate_pct
FROM run_alerts
LEFT JOIN runs ON runs.model_version = nullif(run_alerts.model_version, '') AND logged_at <= created_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at DESC, run_id DESC) = 1"""
