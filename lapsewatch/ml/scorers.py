"""Scorers: the end-to-end pipeline from raw features to tiers and drivers, as a self-contained ``PipelineModel``."""

from __future__ import annotations

from collections import deque
from itertools import takewhile

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import MissingInput, ModelNotFoundError
from lapsewatch.ml.stages import (
    ExplanationModel,
    ForestModel,
    PreparationModel,
    RiskForestModel,
    ScoreAdjustment,
    TierModel,
)
from lapsewatch.operators.customers import to_processed_customers
from lapsewatch.operators.requests import PREDICT
from lapsewatch.operators.scoring import ExplainedModel, RiskModel
from lapsewatch.operators.tiers import assign_tiers
from lapsewatch.session import ensure_parallelism
from lapsewatch.settings import Tiers
from lapsewatch.sources.files import Folder


class Scorer(PipelineModel):
    """Applies its stages in order, fusing a forest and the explanation after it into one Python worker round trip."""

    @property
    def model(self) -> RiskModel:
        """The model package of the first forest stage."""
        for stage in self.stages:
            if isinstance(stage, ForestModel | RiskForestModel):
                return stage.model
        raise ModelNotFoundError("the scorer has no forest")

    def model_input(self, df: DataFrame) -> DataFrame:
        """Return the model's input by applying any custom stages that precede preprocessing."""
        upstream_stages = takewhile(
            lambda stage: not isinstance(stage, PreparationModel | RiskForestModel),
            self.stages,
        )
        return PipelineModel(list(upstream_stages)).transform(df)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pending_stages = deque(self.stages)
        while pending_stages:
            stage = pending_stages.popleft()
            # Fuse only these exact types, because a subclass may override the transform.
            if (
                type(stage) is ForestModel
                and pending_stages
                and type(pending_stages[0]) is ExplanationModel
            ):
                explanation_stage = pending_stages.popleft()
                attributions_df = stage.score(
                    dataset, attributions=explanation_stage.explained.attributions()
                )
                dataset = explanation_stage.name_drivers(attributions_df)
            else:
                dataset = stage.transform(dataset)
        return dataset


def assemble_scorer(
    explained_model: ExplainedModel,
    tiers: Tiers,
    score_col: str = PREDICT.score,
    n_drivers: int = PREDICT.n_drivers,
) -> Scorer:
    """Build a scorer from fitted components. ``tiers`` must be calibrated on the kind of score in ``score_col``."""
    model = explained_model.model
    return Scorer(
        [
            PreparationModel(model.preparation),
            ForestModel(model),
            ExplanationModel(explained_model, numDrivers=n_drivers),
            ScoreAdjustment(featureNames=model.spec.names),
            TierModel(tiers, scoreCol=score_col),
        ]
    )


def calibrate_scorer(
    model: RiskModel,
    df: DataFrame,
    score_col: str = PREDICT.score,
    n_drivers: int = PREDICT.n_drivers,
) -> Scorer:
    """Build a scorer with a background sample drawn from ``df`` and exact thresholds computed over all its rows.

    The model's feature spec determines which columns are read. Empty input gives no background sample and the
    default thresholds.
    """
    processed_df = to_processed_customers(df, model.spec)
    explained_model = ExplainedModel.against(processed_df, model)
    return assemble_scorer(
        explained_model,
        assign_tiers(
            explained_model.explain(ensure_parallelism(processed_df, "id")),
            score_col,
            [],
        ).tiers,
        score_col,
        n_drivers,
    )


def save_scorer(spark: SparkSession, scorer: PipelineModel, path: str) -> None:
    """Save a scorer to a new path, publishing it only after every stage is written. Never overwrites."""
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent_dir = Folder(spark, f"{parent_path}/")
    if parent_dir.exists(name):
        raise FileExistsError(f"there is something at {path} already")
    staging_name = parent_dir.claim(f"{name}.draft")
    try:
        scorer.write().session(spark).save(parent_dir / staging_name)
        parent_dir.publish(staging_name, name)
    finally:
        parent_dir.release(staging_name)


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    """Load a saved scorer. It reads only from ``path``, which must remain available while the scorer is in use."""
    if not Folder(spark, path).exists("metadata"):
        raise MissingInput(f"there is no scorer at {path}")
    pipeline_model = PipelineModel.read().session(spark).load(path)
    return Scorer(pipeline_model.stages)._resetUid(pipeline_model.uid)
