"""Model health reports built from the run and alert logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import alerts
from lapsewatch.operators import run_history
from lapsewatch.operators.replay import replay_statuses
from lapsewatch.plans.common import AS_OF, create_installation, output_schema
from lapsewatch.schemas import RUN_CHART_FIELDS
from lapsewatch.settings import REPORT_DAYS
from lapsewatch.sources.installation import open_tables


@output_schema(
    """run_id bigint, recency bigint, model_version string, mean_anomaly_score double, std_anomaly_score double,
    anomaly_rate_pct double, ks_distance double, trend_score double, total_records_scored bigint, status string,
    ks_band string, status_level int, minute_label string, day_label string"""
)
def monitoring_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Return recent evaluation runs, newest first, formatted for charting."""
    return run_history.get_recent_runs(open_tables(spark, data_dir).runs, now, days)


@output_schema(
    """n_runs bigint, n_good bigint, latest_run_id bigint, latest_status string, latest_score_pct double,
    latest_ks_distance double, latest_anomaly_rate_pct double"""
)
def monitoring_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Summarise recent model health in a single row."""
    return run_history.summarise(open_tables(spark, data_dir).runs, now, days)


@output_schema(RUN_CHART_FIELDS)
def last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven latest runs for the dashboard's trend chart, with defaults for missing values."""
    return run_history.last_runs(open_tables(spark, data_dir).runs)


@output_schema(
    """id bigint, recency bigint, alert_type string, message string, model_version string, severity string,
    created_at timestamp_ntz"""
)
def recent_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Return recent alerts, newest first."""
    return run_history.get_recent_alerts(
        open_tables(spark, data_dir).read("run_alerts"), now, days
    )


@output_schema(
    "run_id bigint, previous_run_id bigint, score_change double, rate_change double, direction string"
)
def run_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in mean score and anomaly rate between consecutive runs."""
    return run_history.with_metric_deltas(open_tables(spark, data_dir).runs)


@output_schema("run_id bigint, n_previous int, trend double")
def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's health trend from the stored statuses of the previous seven runs."""
    return run_history.with_trend(open_tables(spark, data_dir).runs)


@output_schema("run_id bigint, status string, reason string, differs boolean")
def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's status and reason under the current thresholds, flagging changes from the stored status."""
    return run_history.with_status(open_tables(spark, data_dir).runs)


@output_schema("run_id bigint, trend double, status string")
def status_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full run history, using each recomputed status in the trend of subsequent runs."""
    return replay_statuses(open_tables(spark, data_dir).runs)


@output_schema(
    "run_id bigint, alert_type string, severity string, model_version string, message string, created_at timestamp_ntz"
)
def derive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert log for every run that is WARNING or DEGRADED under the current thresholds."""
    return alerts.backfill_run_alerts(create_installation(spark, data_dir), "history")


@output_schema(
    """first_run_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_runs bigint, peak_ks_distance double,
    n_rollbacks bigint"""
)
def degraded_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive degraded runs into episodes, with their run count, peak KS distance and rollback count."""
    tables = open_tables(spark, data_dir)
    return run_history.find_degraded_episodes(tables.runs, tables.read("run_alerts"))


@output_schema(
    """id bigint, alert_type string, model_version string, run_id bigint, status string, ks_distance double,
    anomaly_rate_pct double"""
)
def alerts_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to the latest run of its model version as of the alert's timestamp."""
    tables = open_tables(spark, data_dir)
    return run_history.join_alerts_to_runs(tables.read("run_alerts"), tables.runs)
