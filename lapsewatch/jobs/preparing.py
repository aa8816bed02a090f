"""Write preprocessed feature matrices as dated snapshots."""

from __future__ import annotations

from datetime import date

from lapsewatch.operators.customers import PENDING, PROCESSED
from lapsewatch.operators.preparation import Preparation, fit_preparation
from lapsewatch.session import run_concurrently
from lapsewatch.sources.installation import Installation


def fit_and_snapshot(site: Installation, run_date: date) -> Preparation:
    """Fit a ``Preparation`` on the processed customers, save it for reuse, and snapshot their feature matrix."""
    processed_df = site.customers.read().filter(PROCESSED)
    preparation = fit_preparation(processed_df)
    run_concurrently(
        site.spark,
        lambda: site.models.save_preparation(
            preparation, get_preparation_name(site, run_date)
        ),
        lambda: site.snapshots.write(preparation.matrix(processed_df), run_date),
    )
    return preparation


def get_preparation_name(site: Installation, run_date: date) -> str:
    """Return the ``ModelStore.load_preparation`` key for ``run_date`` and the current customer table position."""
    return f"preparation/{run_date}/{site.customers.position()}"


def write_feature_snapshot(
    site: Installation, run_date: date, state_filter: str = PENDING
) -> None:
    """Snapshot the customers matching ``state_filter`` using the serving model's preprocessing, without refitting."""
    site.snapshots.write(
        site.serving_model().preparation.matrix(
            site.customers.read().filter(state_filter)
        ),
        run_date,
    )
