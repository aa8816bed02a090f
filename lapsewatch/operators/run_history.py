"""Reports over the logs of evaluation runs and alerts. Runs are ordered by ``logged_at``, then ``run_id``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions import health
from lapsewatch.functions.literals import timestamp
from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.ordered import (
    as_of_join,
    with_lookback_columns,
    with_row_number,
    with_running_totals,
    get_top_n,
)
from lapsewatch.settings import LIMITS, REPORT_DAYS, HealthLimits

RUN_ORDER = ("logged_at", "run_id")
METRIC_COLUMNS = ("ks_distance", "anomaly_rate_pct", "trend_score")


def clean_runs(runs: DataFrame) -> DataFrame:
    """Replace NaN and infinite metrics with null.

    The rest of this module expects cleaned runs, because Spark treats NaN as greater than any threshold.
    """
    return runs.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in runs.dtypes
        )
    )


def get_latest_runs(runs: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` runs, newest first, with their ``recency``."""
    return get_top_n(runs, RUN_ORDER, n, "recency")


def get_recent_runs(
    runs: DataFrame,
    now: datetime,
    days: int = REPORT_DAYS,
    limits: HealthLimits = LIMITS,
) -> DataFrame:
    """Return runs from the last ``days``, newest first, with ``recency``, drift band, status level and chart labels."""
    recent_runs = runs.filter(_within_days_expr("logged_at", now, days))
    return with_row_number(
        recent_runs, list(map(F.desc, RUN_ORDER)), "recency"
    ).selectExpr(
        "*",
        f"{health.ks_status('ks_distance', limits)} AS ks_band",
        f"{health.status_level('status')} AS status_level",
        "left(string(logged_at), 16) AS minute_label",
        "left(string(logged_at), 10) AS day_label",
    )


def get_recent_alerts(
    alerts: DataFrame, now: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Return alerts from the last ``days``, newest first, with their ``recency``."""
    return with_row_number(
        alerts.filter(_within_days_expr("created_at", now, days)),
        [F.desc("created_at"), F.desc("id")],
        "recency",
    )


def summarise(runs: DataFrame, now: datetime, days: int = REPORT_DAYS) -> DataFrame:
    """Summarise the last ``days`` in one row: total and GOOD run counts, and the latest run's metrics."""
    latest_expr = f"max(struct({', '.join(RUN_ORDER)}, status, mean_anomaly_score, ks_distance, anomaly_rate_pct))"
    return runs.filter(_within_days_expr("logged_at", now, days)).selectExpr(
        "count(*) AS n_runs",
        "count_if(status = 'GOOD') AS n_good",
        f"100 * {latest_expr}.mean_anomaly_score AS latest_score_pct",
        *(
            f"{latest_expr}.{name} AS latest_{name}"
            for name in ("run_id", "status", "ks_distance", "anomaly_rate_pct")
        ),
    )


def last_runs(runs: DataFrame, n: int = LIMITS.trend_runs) -> DataFrame:
    """Return the latest ``n`` runs for charting, defaulting missing metrics to 0 and a missing status to GOOD."""
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("mean_anomaly_score", "anomaly_rate_pct", "ks_distance")
    )
    return get_latest_runs(
        runs.selectExpr(
            *RUN_ORDER, *metric_exprs, "coalesce(nullif(status, ''), 'GOOD') AS status"
        ),
        n,
    )


def with_metric_deltas(runs: DataFrame) -> DataFrame:
    """Compute each run's change in mean score (in points) and anomaly rate from the previous run."""
    lag_cols = ("run_id", "mean_anomaly_score", "anomaly_rate_pct")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}

    return (
        with_lookback_columns(
            runs.select("logged_at", *lag_cols), RUN_ORDER, 1, build_lag_columns
        )
        .selectExpr(
            "run_id",
            "previous_run_id",
            "round(100 * (mean_anomaly_score - previous_mean_anomaly_score), 2) AS score_change",
            "round(anomaly_rate_pct - previous_anomaly_rate_pct, 2) AS rate_change",
        )
        .selectExpr(
            "*",
            "CASE WHEN score_change > 0 THEN 'up' WHEN score_change <= 0 THEN 'down' END AS direction",
        )
    )


def with_trend(runs: DataFrame, limits: HealthLimits = LIMITS) -> DataFrame:
    """Compute ``trend`` as the mean score of the ``n_previous`` preceding runs' stored statuses, defaulting to 1."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-limits.trend_runs, -1)
        return {
            "n_previous": F.count("*").over(lookback_window),
            "trend": F.coalesce(F.avg("worth").over(lookback_window), F.lit(1.0)),
        }

    status_scores = runs.selectExpr(
        *RUN_ORDER, f"{health.status_trend_score('status')} AS worth"
    )
    return with_lookback_columns(
        status_scores, RUN_ORDER, limits.trend_runs, build_trend_columns
    ).select("run_id", "n_previous", "trend")


def with_status(runs: DataFrame, limits: HealthLimits = LIMITS) -> DataFrame:
    """Set ``status`` and ``reason`` from each run's metrics; ``differs`` flags a mismatch with the stored status."""
    status = health.health_status(*METRIC_COLUMNS, limits)
    reason = health.health_status_reason(*METRIC_COLUMNS, limits)
    differs = f"status IS DISTINCT FROM {status}"
    return runs.withColumns(
        {"status": F.expr(status), "reason": F.expr(reason), "differs": F.expr(differs)}
    )


def build_alerts(runs: DataFrame, limits: HealthLimits = LIMITS) -> DataFrame:
    """Build an alert for each run that is not GOOD under ``limits``. Alert ids are not assigned here."""
    return (
        with_status(runs, limits)
        .filter("status != 'GOOD'")
        .selectExpr(
            "run_id",
            "status AS alert_type",
            "IF(status = 'DEGRADED', 'CRITICAL', 'WARNING') AS severity",
            "model_version",
            f"{health.alert_message('model_version', 'status', *METRIC_COLUMNS)} AS message",
            "logged_at AS created_at",
        )
    )


def find_degraded_episodes(runs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per episode of consecutive DEGRADED runs, with its peak drift and rollback count.

    Uses gaps-and-islands over a combined timeline of runs and rollbacks. An episode's runs and the run that ends it
    have the same count of preceding non-DEGRADED runs, so grouping by that count handles episodes of any length.
    """
    events = runs.selectExpr(
        "logged_at",
        "0 AS rollbacks",
        "run_id",
        "int(status IS DISTINCT FROM 'DEGRADED') AS recovers",
        "ks_distance",
    ).union(
        alerts.filter("alert_type = 'ROLLBACK'").selectExpr(
            "created_at", "1", "id", "0", "NULL"
        )
    )
    degraded_filter = "FILTER (WHERE recovers = 0)"
    recovery_filter = "FILTER (WHERE recovers = 1)"
    rollbacks_by_end = (
        f"coalesce(max(rollbacks_upto) {recovery_filter}, max(rollbacks_total))"
    )
    return (
        with_running_totals(
            events, [], ["logged_at", "rollbacks", "run_id"], ["recovers", "rollbacks"]
        )
        .filter("rollbacks = 0")
        .groupBy(F.expr("recovers_upto - recovers AS episode"))
        .agg(
            F.expr("min(struct(logged_at, run_id)).run_id AS first_run_id"),
            F.expr("min(logged_at) AS started_at"),
            F.expr(f"max(logged_at) {recovery_filter} AS ended_at"),
            F.expr(f"count(*) {degraded_filter} AS n_runs"),
            F.expr(f"max(ks_distance) {degraded_filter} AS peak_ks_distance"),
            F.expr(f"{rollbacks_by_end} - min(rollbacks_upto) AS n_rollbacks"),
        )
        .filter("n_runs > 0")
        .drop("episode")
    )


def join_alerts_to_runs(alerts: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each alert to its model version's latest run at or before it. Run columns are null if unmatched."""
    keyed_alerts = alerts.selectExpr(
        "id",
        "alert_type",
        "created_at",
        "model_version",
        "coalesce(model_version, '') AS name",
    )
    metric_cols = ("status", "ks_distance", "anomaly_rate_pct")
    keyed_runs = runs.filter("model_version != ''").selectExpr(
        "model_version AS name", *RUN_ORDER, *metric_cols
    )
    joined_df = as_of_join(keyed_alerts, "created_at", keyed_runs, RUN_ORDER, ["name"])
    return joined_df.select("id", "alert_type", "model_version", "latest.*")


def build_version_scorecard(
    entries: DataFrame, runs: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate registry entries, run outcomes and alerts by model version."""
    entry_stats = entries.groupBy("model_version").agg(F.expr("count(*) AS n_entries"))
    run_stats = runs.groupBy("model_version").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(status = 'DEGRADED') AS n_degraded"),
        F.expr("avg(ks_distance) AS mean_ks_distance"),
        F.expr(f"max_by(status, struct({', '.join(RUN_ORDER)})) AS last_status"),
    )
    alert_stats = alerts.groupBy("model_version").agg(
        F.expr("count(*) AS n_alerts"),
        F.expr("count_if(severity = 'CRITICAL') AS n_critical"),
    )
    joined_df = entry_stats.join(run_stats, "model_version", "full").join(
        alert_stats, "model_version", "full"
    )
    return joined_df.filter("model_version != ''").fillna(
        0, [name for name in joined_df.columns if name.startswith("n_")]
    )


def _within_days_expr(column: str, now: datetime, days: int) -> str:
    return f"{column} >= {timestamp(now - timedelta(days=days))}"
