"""Daily job that trains on pending customers and evaluates the new model. Can be run from any scheduler."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from lapsewatch.jobs import evaluation, loading, training
from lapsewatch.jobs.alerts import alerting_on_failure
from lapsewatch.jobs.serving import ServingModel
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.session import run_concurrently
from lapsewatch.settings import (
    FOREST,
    LIMITS,
    ForestSettings,
    HealthLimits,
    Tiers,
    utc_now,
)
from lapsewatch.sources.installation import Installation

log = logging.getLogger(__name__)


class DailyReport(NamedTuple):
    plan: training.TrainingPlan
    tiers: Tiers
    run: Row


def run_daily(
    site: Installation,
    settings: ForestSettings = FOREST,
    limits: HealthLimits = LIMITS,
    now: datetime | None = None,
) -> DailyReport | None:
    """Train, calibrate tiers and evaluate, then alert and roll back if needed. Return None if nothing is pending."""
    now = now or utc_now()
    with alerting_on_failure(site):
        plan = training.begin(site, "daily", settings, only_if_pending=True)
        if plan is None:
            log.info("no customers are pending; the daily job has nothing to do")
            return None
        model = training.execute_plan(site, plan, settings, now)
        tiers = _calibrate_and_log(site, plan, model, limits, now)
        run = evaluation.handle_run_status(site, plan.batch, limits)
        site.journal.finish("daily")
    return DailyReport(plan, tiers, run)


def bootstrap_installation(
    site: Installation, lines_df: DataFrame, settings: ForestSettings = FOREST
) -> DailyReport | None:
    """Seed a new installation from uploaded lines, then train and activate its first model and log the run."""
    loading.seed(site, lines_df)
    return run_daily(site, settings)


def _calibrate_and_log(
    site: Installation,
    plan: training.TrainingPlan,
    model: RiskModel,
    limits: HealthLimits,
    now: datetime,
) -> Tiers:
    """Calibrate tier thresholds and log the run, scoring the customers only once for both."""
    scores_df = evaluation.score_processed(site, model)
    training_metadata = {
        "new_records": plan.new_records,
        "trained_on_records": plan.trained_on_records,
        "arrived_through": plan.arrived_through
        and datetime.fromisoformat(plan.arrived_through),
    }
    tiers, _ = run_concurrently(
        site.spark,
        lambda: ServingModel(site, model).tiers("base_score", scores_df),
        lambda: evaluation.log_run(
            site, model, scores_df, plan.batch, limits, now, training_metadata
        ),
    )
    return tiers
