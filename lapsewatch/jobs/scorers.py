"""Export, train, monitor and refit standalone scorers, which run without an installation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.features import FeatureSpec
from lapsewatch.jobs.serving import ServingModel
from lapsewatch.ml import (
    assemble_scorer,
    calibrate_scorer,
    load_scorer,
    refit_scorer,
    save_scorer,
)
from lapsewatch.operators.requests import PREDICT, Route
from lapsewatch.operators.table_drift import compute_table_drift
from lapsewatch.operators.training import fit_table
from lapsewatch.settings import FOREST, LIMITS, ForestSettings, HealthLimits
from lapsewatch.sources.installation import Installation


def export_serving_model(site: Installation, path: str, route: Route = PREDICT) -> None:
    """Save the serving model with the same background sample and thresholds the installation uses for ``route``."""
    serving = ServingModel(site)
    scorer = assemble_scorer(
        serving.explained, serving.tiers(route.score), route.score, route.n_drivers
    )
    save_scorer(site.spark, scorer, path)


def train_on_table(
    df: DataFrame,
    spec: FeatureSpec,
    path: str,
    version: str,
    settings: ForestSettings = FOREST,
) -> None:
    """Fit and calibrate a model on all rows of ``df``, and save it as a scorer along with its feature spec."""
    save_scorer(
        df.sparkSession,
        calibrate_scorer(fit_table(df, spec, version, settings), df),
        path,
    )


def refit_on_table(
    df: DataFrame,
    path: str,
    new_path: str,
    version: str,
    settings: ForestSettings = FOREST,
) -> None:
    """Refit the scorer at ``path`` on the latest rows of ``df`` and save a self-contained scorer at ``new_path``."""
    spark = df.sparkSession
    save_scorer(
        spark, refit_scorer(load_scorer(spark, path), df, version, settings), new_path
    )


def compute_scorer_drift(
    path: str,
    baseline_df: DataFrame,
    current_df: DataFrame,
    limits: HealthLimits = LIMITS,
) -> DataFrame:
    """Run ``compute_table_drift`` on two tables using the model and input mapping of the scorer at ``path``."""
    scorer = load_scorer(current_df.sparkSession, path)
    return compute_table_drift(
        scorer.model,
        scorer.model_input(baseline_df),
        scorer.model_input(current_df),
        limits,
    )
