"""Write alerts to the alert log."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import run_history
from lapsewatch.operators.ordered import with_row_number
from lapsewatch.session import create_local_df
from lapsewatch.settings import LIMITS, HealthLimits, utc_now
from lapsewatch.sources.installation import Installation
from lapsewatch.wording import FAILURE_ALERT

log = logging.getLogger(__name__)


def log_alert(site: Installation, alert_df: DataFrame, batch: str) -> None:
    """Append a single alert with the next available id."""
    site.alerts.append(
        alert_df.withColumn("id", F.lit(site.alerts.next_id("id"))), batch
    )


def log_critical(
    site: Installation,
    alert_type: str,
    message: str,
    version: str | None,
    now: datetime,
    batch: str,
) -> None:
    alert = {
        "alert_type": alert_type,
        "message": message,
        "model_version": version,
        "severity": "CRITICAL",
        "created_at": now,
    }
    log_alert(site, create_local_df(site.spark, [alert], schemas.RUN_ALERTS), batch)


def backfill_run_alerts(
    site: Installation, batch: str, limits: HealthLimits = LIMITS
) -> DataFrame:
    """Check all logged runs, append an alert for each unhealthy run that has none, and return the new alerts."""
    if not site.alerts.has(batch):
        alerted_runs_df = (
            site.alerts.read().filter("run_id IS NOT NULL").select("run_id")
        )
        new_alerts_df = run_history.build_alerts(site.runs.read(), limits).join(
            alerted_runs_df, "run_id", "left_anti"
        )
        site.alerts.append(
            with_row_number(
                new_alerts_df,
                ["created_at", "run_id"],
                "id",
                start=site.alerts.next_id("id"),
            ),
            batch,
        )
    return site.alerts.read_batch(batch)


@contextmanager
def alerting_on_failure(site: Installation) -> Iterator[None]:
    """Log any exception as a CRITICAL alert and re-raise it so the caller can retry the job."""
    try:
        yield
    except Exception as error:
        try:
            message = FAILURE_ALERT.format(error=error)
            log_critical(
                site,
                "PIPELINE_FAIL",
                message,
                None,
                utc_now(),
                f"failure/{uuid.uuid4()}",
            )
        except Exception:
            log.exception("the failure could not be written to the alert log")
        raise
