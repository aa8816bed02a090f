"""Train a new model version: fit, save, snapshot features, register, and mark pending customers as processed."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from lapsewatch.errors import ModelNotFoundError
from lapsewatch.jobs import versions
from lapsewatch.operators import registry
from lapsewatch.operators.customers import PENDING, PROCESSED
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.operators.training import fit_model, refit_model
from lapsewatch.session import run_concurrently
from lapsewatch.settings import FOREST, ForestSettings, utc_now
from lapsewatch.sources.installation import Installation
from lapsewatch.wording import FULL_TRAINING_NOTES, REFIT_NOTES


@dataclass(frozen=True)
class TrainingPlan:
    """Parameters of a training run, fixed before the run makes any changes.

    The run reads the customer table as of ``position`` and refits ``parent``, or trains from scratch without one.
    ``new_records`` is the number of pending customers it consumes; ``arrived_through`` is their latest ``created_at``.
    """

    batch: str
    version: str
    parent: str | None
    position: int
    trained_on_records: int
    new_records: int
    arrived_through: str | None


def train(
    site: Installation,
    full: bool = False,
    settings: ForestSettings = FOREST,
    now: datetime | None = None,
) -> TrainingPlan | None:
    """Refit the serving model if customers are pending. Train from scratch if ``full`` is set or no model is serving.

    Return the executed plan, or None if there was nothing to do.
    """
    plan = begin(site, "training", settings, full=full)
    if plan:
        execute_plan(site, plan, settings, now or utc_now())
        site.journal.finish("training")
    return plan


def begin(
    site: Installation,
    job: str,
    settings: ForestSettings,
    full: bool = False,
    only_if_pending: bool = False,
) -> TrainingPlan | None:
    """Return the unfinished plan for ``job`` from the journal, or create a new one."""
    plan_dict = site.journal.begin(
        job,
        lambda: (plan := _build_plan(site, settings, full, only_if_pending))
        and asdict(plan),
    )
    return plan_dict and TrainingPlan(**plan_dict)


def execute_plan(
    site: Installation, plan: TrainingPlan, settings: ForestSettings, now: datetime
) -> RiskModel:
    """Run the plan's remaining steps. The previous model stays active until the new one is saved and reloaded."""
    customers_df = site.customers.read(plan.position)
    customers_df = customers_df if plan.new_records else customers_df.filter(PROCESSED)

    def get_or_fit_model(fit: Callable[[], RiskModel]) -> RiskModel:
        if not site.models.has(plan.batch):
            site.models.save(fit(), plan.batch)
        return site.models.load(plan.version)

    def write_snapshot(source_model: RiskModel) -> None:
        site.snapshots.write(
            source_model.preparation.matrix(customers_df),
            now.date(),
            plan.version,
            plan.batch,
        )

    if plan.parent:
        parent = site.models.load(plan.parent)
        refit = partial(refit_model, customers_df, parent, plan.version, settings)
        model, _ = run_concurrently(
            site.spark, lambda: get_or_fit_model(refit), lambda: write_snapshot(parent)
        )
    else:
        model = get_or_fit_model(
            partial(fit_model, customers_df, plan.version, settings)
        )
        write_snapshot(model)
    notes = (
        REFIT_NOTES.format(new_records=plan.new_records)
        if plan.parent
        else FULL_TRAINING_NOTES
    )
    versions.register_version(
        site, plan.version, plan.trained_on_records, notes, now, plan.batch
    )
    if plan.new_records:
        site.customers.mark_all(plan.position, plan.batch)
    return model


def _build_plan(
    site: Installation, settings: ForestSettings, full: bool, only_if_pending: bool
) -> TrainingPlan | None:
    position = site.customers.position()
    customers_df = site.customers.read(position)
    registry_df = site.registry.read()
    agg_exprs = (
        "count(*)",
        f"count_if({PENDING})",
        f"string(max(IF({PENDING}, created_at, NULL)))",
    )
    (n_customers, n_pending, arrived_through), version, parent = run_concurrently(
        site.spark,
        customers_df.selectExpr(*agg_exprs).first,
        lambda: registry.get_next_version(registry_df),
        lambda: None if full else _get_serving_version(site),
    )
    if only_if_pending and not n_pending:
        return None
    if parent:
        n_train = min(n_customers, settings.window_size) if n_pending else 0
    elif n_pending < n_customers:
        n_train = n_customers - n_pending
        n_pending = 0
        arrived_through = None
    else:
        n_train = n_customers
    if not n_train:
        return None
    batch = f"{version}/{uuid.uuid4().hex}"
    return TrainingPlan(
        batch, version, parent, position, n_train, n_pending, arrived_through
    )


def _get_serving_version(site: Installation) -> str | None:
    try:
        return site.serving_model().version
    except ModelNotFoundError:
        return None
