"""Model training: fit from scratch or refit on the most recent customers."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from lapsewatch.errors import NoCustomersError, UnusableIds
from lapsewatch.features import TELECOM_SPEC, FeatureSpec
from lapsewatch.operators.customers import to_processed_customers, find_window_start
from lapsewatch.operators.forests import fit_seeded_forests, unpack_forest
from lapsewatch.operators.percentiles import compute_exact_percentiles
from lapsewatch.operators.preparation import Preparation, fit_preparation
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.session import checkpoint, run_concurrently
from lapsewatch.settings import FOREST, ForestSettings


def fit_model(
    customers: DataFrame,
    version: str,
    settings: ForestSettings = FOREST,
    spec: FeatureSpec = TELECOM_SPEC,
) -> RiskModel:
    """Fit the feature preparation, forest, cutoff and score bounds on all the given customers."""
    (model,) = fit_seeded_models(customers, 1, settings, spec)
    return replace(_fit_cutoff_and_bounds(model, customers, settings), version=version)


def fit_table(
    df: DataFrame, spec: FeatureSpec, version: str, settings: ForestSettings = FOREST
) -> RiskModel:
    """Run ``fit_model`` on an arbitrary table. Sampling is keyed by id, so ids must be unique and non-null."""
    return fit_model(_conform_and_validate_ids(df, spec), version, settings, spec)


def refit_table(
    df: DataFrame, parent: RiskModel, version: str, settings: ForestSettings = FOREST
) -> RiskModel:
    """Run ``refit_model`` on a table matching the parent's spec. Ids must also be integers that increase over time."""
    customers = _conform_and_validate_ids(df, parent.spec)
    if not isinstance(customers.schema["id"].dataType, IntegralType):
        raise UnusableIds(
            f"{parent.spec.id_column} must be a whole number to tell which rows are the newest"
        )
    return refit_model(customers, parent, version, settings)


def refit_model(
    customers: DataFrame,
    parent: RiskModel,
    version: str,
    settings: ForestSettings = FOREST,
) -> RiskModel:
    """Fit a new forest on the window of highest ids. The window size is fixed, so its scores are safe to collect.

    The parent's preparation is reused and its score bounds can only widen, so that scores stay comparable over time.
    """
    first_id, n_rows = find_window_start(customers, settings.window_size)
    if not n_rows:
        raise NoCustomersError("there are no customers to refit on")
    window_df = checkpoint(customers.filter(f"id >= {first_id}").hint("rebalance"))
    forests_df = fit_seeded_forests(
        window_df, n_rows, parent.preparation, settings, [settings.seed]
    )
    (model,) = _collect_models(parent.preparation, forests_df)
    scores = model.score(window_df).select("anomaly_score").toArrow()[0].to_numpy()
    min_score = float(scores.min(initial=parent.global_min))
    max_score = float(scores.max(initial=parent.global_max))
    cutoff = float(np.percentile(scores, settings.cutoff_percentile))
    return replace(
        model,
        version=version,
        cutoff=cutoff,
        global_min=min_score,
        global_max=max_score,
    )


def fit_preparation_and_forests(
    customers: DataFrame,
    n_forests: int = 1,
    settings: ForestSettings = FOREST,
    spec: FeatureSpec = TELECOM_SPEC,
) -> tuple[Preparation, DataFrame]:
    """Fit the feature preparation, then use it to fit a DataFrame of ``n_forests`` forests with consecutive seeds."""
    preparation, n_rows = run_concurrently(
        customers.sparkSession,
        lambda: fit_preparation(customers, spec),
        customers.count,
    )
    seeds = range(settings.seed, settings.seed + n_forests)
    return preparation, fit_seeded_forests(
        customers, n_rows, preparation, settings, seeds
    )


def fit_seeded_models(
    customers: DataFrame,
    n_models: int = 1,
    settings: ForestSettings = FOREST,
    spec: FeatureSpec = TELECOM_SPEC,
) -> list[RiskModel]:
    """Run ``fit_preparation_and_forests`` and return one model per forest, with default cutoffs and bounds."""
    return _collect_models(
        *fit_preparation_and_forests(customers, n_models, settings, spec)
    )


def _conform_and_validate_ids(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    customers = to_processed_customers(df, spec)
    if (
        invalid := customers.groupBy("id")
        .count()
        .filter("id IS NULL OR count > 1")
        .first()
    ):
        raise UnusableIds(
            f"{spec.id_column} must tell all rows apart, but it is {invalid.id} in {invalid['count']} of them"
        )
    return customers


def _collect_models(preparation: Preparation, forests_df: DataFrame) -> list[RiskModel]:
    forests_table = forests_df.toArrow().sort_by("seed")
    return [
        RiskModel(f"seed_{seed}", preparation, unpack_forest(nodes))
        for seed, nodes in zip(*forests_table.columns)
    ]


def _fit_cutoff_and_bounds(
    model: RiskModel, customers: DataFrame, settings: ForestSettings
) -> RiskModel:
    scores_df = checkpoint(model.score(customers).select("anomaly_score"))
    (percentiles,) = compute_exact_percentiles(
        scores_df, ["anomaly_score"], (0, settings.cutoff_percentile, 100)
    )
    min_score, cutoff, max_score = percentiles.values
    return replace(model, cutoff=cutoff, global_min=min_score, global_max=max_score)
