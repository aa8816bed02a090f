"""Evaluate a model on the processed customers, and alert or roll back based on the run status."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, Row

from lapsewatch import schemas
from lapsewatch.errors import NoCustomersError
from lapsewatch.functions import health, summaries
from lapsewatch.functions.numbers import clip, finite_or_null
from lapsewatch.jobs import alerts, versions
from lapsewatch.operators import run_history
from lapsewatch.operators.customers import PROCESSED
from lapsewatch.operators.distances import (
    compute_pairwise_ks,
    compute_ks_to_clipped_normal,
)
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.session import (
    checkpoint,
    run_concurrently,
    make_small_file_writer,
    create_local_df,
    make_scratch_path,
)
from lapsewatch.settings import LIMITS, HealthLimits, utc_now
from lapsewatch.sources.installation import Installation

log = logging.getLogger(__name__)


def evaluate(
    site: Installation,
    batch: str,
    limits: HealthLimits = LIMITS,
    now: datetime | None = None,
) -> Row:
    """Evaluate the serving model, log the run and any alert, and roll back if it is DEGRADED. Return the run."""
    if not site.runs.has(batch):
        model = site.serving_model()
        log_run(
            site, model, score_processed(site, model), batch, limits, now or utc_now()
        )
    return handle_run_status(site, batch, limits)


def score_processed(site: Installation, model: RiskModel) -> DataFrame:
    """Return the processed customers' base scores and labels, materialized in the shared scratch directory.

    Thresholds, metrics and drift scan them about six times, and Parquet is much faster to read than a checkpoint.
    """
    scores_df = model.score(site.customers.read().filter(PROCESSED)).select(
        "base_score", "anomaly_label"
    )
    path = make_scratch_path(site.spark, "scores")
    make_small_file_writer(scores_df).parquet(path)
    return site.spark.read.schema(scores_df.schema).parquet(path)


def log_run(
    site: Installation,
    model: RiskModel,
    scores_df: DataFrame,
    batch: str,
    limits: HealthLimits,
    now: datetime,
    training_metadata: Mapping[str, Any] | None = None,
) -> None:
    """Compute score metrics, drift and trend, then append the run with its status and any ``training_metadata``."""
    metrics_df = scores_df.selectExpr(
        "count(*) AS total_records_scored",
        "avg(base_score) AS mean_anomaly_score",
        "stddev_pop(base_score) AS std_anomaly_score",
        "try_divide(100 * count_if(anomaly_label = -1), count(*)) AS anomaly_rate_pct",
        f"{summaries.quantiles('base_score')} AS score_quantiles",
    )
    recent_runs_df = run_history.get_latest_runs(site.runs.read(), limits.trend_runs)
    recent_runs_df = recent_runs_df.selectExpr(
        "*", f"{health.status_trend_score('status')} AS worth"
    )
    metrics, recent_runs, run_id = run_concurrently(
        site.spark,
        metrics_df.first,
        recent_runs_df.collect,
        lambda: site.runs.next_id("run_id"),
    )
    if not metrics.total_records_scored:
        raise NoCustomersError("there are no processed customers to evaluate on")
    run = {
        "run_id": run_id,
        "logged_at": now,
        "model_version": model.version,
        "global_min": model.global_min,
        "global_max": model.global_max,
        "ks_distance": (
            _compute_drift(site, scores_df, recent_runs[0], limits)
            if recent_runs
            else 0.0
        ),
        "trend_score": fmean(run.worth for run in recent_runs) if recent_runs else 1.0,
        **metrics.asDict(),
        **(training_metadata or {}),
    }
    site.runs.append(
        run_history.with_status(
            create_local_df(site.spark, [run], schemas.RUN_LOG), limits
        ),
        batch,
    )


def handle_run_status(site: Installation, batch: str, limits: HealthLimits) -> Row:
    """Log an alert if the run is not GOOD and roll back if it is DEGRADED. Both steps are idempotent."""
    run_df = site.runs.read_batch(batch)
    run = run_df.first()
    if run.status != "GOOD":
        alerts.log_alert(site, run_history.build_alerts(run_df, limits), batch)
    if run.status == "DEGRADED":
        versions.roll_back(
            site, run.logged_at, f"{batch}/rollback", only_from=run.model_version
        )
    return run


def load_run_quantiles(site: Installation, run_id: int) -> DataFrame:
    """Return a checkpoint of a run's stored score quantiles, with one finite, non-null ``value`` per row."""
    quantiles_df = (
        site.run_quantiles()
        .filter(f"run_id = {run_id}")
        .selectExpr("explode(score_quantiles) AS value")
    )
    return checkpoint(quantiles_df.filter(f"{finite_or_null('value')} IS NOT NULL"))


def compute_ks_from_quantiles(
    scores_df: DataFrame, quantiles_df: DataFrame
) -> tuple[int, float]:
    """Return the number of quantiles and their exact KS distance from all base scores (0 if there are none)."""
    # Scores are always in [0, 1], so clipping out-of-range quantiles does not change the distance.
    baseline_df = quantiles_df.selectExpr(
        "1 AS side", f"{clip('value', -0.5, 1.5)} AS value"
    )
    samples_df = scores_df.selectExpr("0 AS side", "base_score AS value").union(
        baseline_df
    )
    (_, n_quantiles), (distance,) = compute_pairwise_ks(samples_df, [(0, 1)])
    return n_quantiles, distance


def _compute_drift(
    site: Installation, scores_df: DataFrame, last_run: Row, limits: HealthLimits
) -> float:
    """Return the KS distance from the last run's summary stats (raw scores are not stored), or 0 if unusable."""
    if limits.drift_from_quantiles:
        n_quantiles, distance = compute_ks_from_quantiles(
            scores_df, load_run_quantiles(site, last_run.run_id)
        )
        if not n_quantiles:
            log.warning(
                "run %s has no score quantiles, so no drift can be measured",
                last_run.run_id,
            )
        return distance
    mean = last_run.mean_anomaly_score
    stddev = last_run.std_anomaly_score
    n_records = last_run.total_records_scored
    if None in (mean, stddev, n_records) or stddev < 0 or n_records < 1:
        return 0.0
    return compute_ks_to_clipped_normal(
        scores_df, "base_score", mean, stddev, n_records
    )
