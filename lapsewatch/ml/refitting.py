"""Refit a scorer on the latest rows of its table, the same way the daily job refits a deployed model."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame

from lapsewatch.ml.estimators import RiskTiers
from lapsewatch.ml.scorers import Scorer
from lapsewatch.ml.stages import (
    ExplanationModel,
    ForestModel,
    RiskForestModel,
    TierModel,
)
from lapsewatch.operators.customers import to_processed_customers
from lapsewatch.operators.scoring import ExplainedModel
from lapsewatch.operators.training import refit_table
from lapsewatch.session import ensure_parallelism
from lapsewatch.settings import FOREST, ForestSettings


def refit_scorer(
    scorer: Scorer, df: DataFrame, version: str, settings: ForestSettings = FOREST
) -> Scorer:
    """Return a new scorer with the forest refitted on the highest ids, and the background sample and tiers on all rows.

    Preprocessing is reused and the score bounds only widen, so scores stay comparable. Custom stages keep their
    positions, and tiers use the same score column as before. The input scorer is not modified.
    """
    input_df = scorer.model_input(df)
    model = refit_table(input_df, scorer.model, version, settings)

    def rebuild_stage(stage: Transformer) -> Transformer | Estimator:
        if isinstance(stage, ForestModel | RiskForestModel):
            return type(stage)(model)
        if isinstance(stage, ExplanationModel):
            background = ExplainedModel.against(
                to_processed_customers(input_df, model.spec), model
            ).background
            explained_model = ExplainedModel(
                model, background, stage.explained.towards_length
            )
            return ExplanationModel(
                explained_model, numDrivers=stage.getOrDefault(stage.numDrivers)
            )
        if isinstance(stage, TierModel):
            return RiskTiers(scoreCol=stage.getOrDefault(stage.scoreCol))
        return stage

    return Scorer(
        Pipeline(stages=list(map(rebuild_stage, scorer.stages)))
        .fit(ensure_parallelism(df))
        .stages
    )
