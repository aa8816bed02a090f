"""The fitted stages of a scorer, in pipeline order.

Each stage adds or replaces its output columns and passes all others through. Stages keep no state between rows, so
they all support streaming DataFrames. Custom stages can be inserted before, between or after them.
"""

from __future__ import annotations

from typing import Any, Self

import numpy as np
from pyspark.ml import Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features import FEATURE_NAMES
from lapsewatch.functions import risk
from lapsewatch.functions.literals import quote_identifier
from lapsewatch.ml.persistence import PersistableStage
from lapsewatch.operators.preparation import Preparation
from lapsewatch.operators.requests import PREDICT
from lapsewatch.operators.scoring import (
    ExplainedModel,
    RiskModel,
    with_adjustment,
    with_drivers,
)
from lapsewatch.session import create_local_df
from lapsewatch.settings import Tiers
from lapsewatch.sources.models import ModelStore

_BACKGROUND_SCHEMA = "background array<array<double>>, towards_length boolean"


class HasDriverCount(Params):
    numDrivers = Param(
        Params._dummy(),
        "numDrivers",
        "how many leading features to name",
        TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(numDrivers=PREDICT.n_drivers)


class HasScoreColumn(Params):
    scoreCol = Param(
        Params._dummy(),
        "scoreCol",
        "the 0-1 score that tiers go by",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(scoreCol=PREDICT.score)


class PreparationModel(PersistableStage):
    """Imputes, encodes and scales the features into the ``prepared`` array column.

    Raises ``MissingFeatures`` if a feature column is missing.
    """

    def __init__(self, preparation: Preparation):
        super().__init__()
        self.preparation = preparation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.apply(dataset)

    def write_tables(self, spark: SparkSession, path: str) -> None:
        ModelStore(spark, path).save_preparation(self.preparation, "preparation")

    @classmethod
    def read_tables(cls, spark: SparkSession, path: str) -> Self:
        return cls(ModelStore(spark, path).load_preparation("preparation"))


class _ModelPackageStage(PersistableStage):
    """A stage that holds a complete model package, so it can be used independently of its scorer."""

    def __init__(self, model: RiskModel):
        super().__init__()
        self.model = model

    def write_tables(self, spark: SparkSession, path: str) -> None:
        ModelStore(spark, path).save(self.model, "model")

    @classmethod
    def read_tables(cls, spark: SparkSession, path: str) -> Self:
        return cls(ModelStore(spark, path).load_batch("model"))


class ForestModel(_ModelPackageStage):
    """Adds the scores and label of ``RiskModel.score`` from ``prepared``, plus ``is_anomaly`` and ``model_version``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset)

    def score(self, dataset: DataFrame, **extra_cols: Column) -> DataFrame:
        """Apply ``transform``, computing extra columns from ``prepared`` in the same Python worker round trip."""
        output_cols = {
            "is_anomaly": F.expr("anomaly_label = -1"),
            "model_version": F.lit(self.model.version),
        }
        return self.model.score_prepared(dataset, **extra_cols).withColumns(output_cols)


class RiskForestModel(_ModelPackageStage):
    """Combines preprocessing and the forest in one stage, adding the columns of ``RiskModel.score``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset)


class ExplanationModel(_ModelPackageStage, HasDriverCount):
    """Adds feature ``attributions`` for ``prepared``, the top ``drivers`` and their ``summary``.

    Without a background sample, ``attributions`` and ``drivers`` are null and ``summary`` is empty.
    """

    def __init__(self, explained_model: ExplainedModel, **values: Any):
        super().__init__(explained_model.model)
        self.explained = explained_model
        self._set(**values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.name_drivers(
            dataset.withColumn("attributions", self.explained.attributions())
        )

    def name_drivers(self, attributions_df: DataFrame) -> DataFrame:
        """Add the top drivers and their summary to rows that already have ``attributions``."""
        return with_drivers(
            attributions_df,
            self.getOrDefault(self.numDrivers),
            names=self.model.spec.names,
        )

    def write_tables(self, spark: SparkSession, path: str) -> None:
        super().write_tables(spark, path)
        row = {
            "background": self.explained.background.tolist(),
            "towards_length": self.explained.towards_length,
        }
        create_local_df(spark, [row], _BACKGROUND_SCHEMA).write.parquet(
            f"{path}/background"
        )

    @classmethod
    def read_tables(cls, spark: SparkSession, path: str) -> Self:
        model = ModelStore(spark, path).load_batch("model")
        background, towards_length = (
            spark.read.schema(_BACKGROUND_SCHEMA).parquet(f"{path}/background").first()
        )
        return cls(
            ExplainedModel(
                model,
                np.array(background).reshape(-1, len(model.spec.features)),
                towards_length,
            )
        )


class ScoreAdjustment(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``risk_share``, ``factor`` and ``adjusted_score``, derived from ``base_score`` and ``attributions``."""

    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "the features attributed to",
        TypeConverters.toListString,
    )

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(featureNames=list(FEATURE_NAMES))
        self._set(**values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_adjustment(dataset, self.getOrDefault(self.featureNames))


class TierModel(Model, HasScoreColumn, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``risk_tier``, based on the unrounded score, and ``risk_score``, the score scaled to 0-100."""

    thresholds = Param(
        Params._dummy(),
        "thresholds",
        "where the upper three tiers begin",
        TypeConverters.toListFloat,
    )

    def __init__(self, tiers: Tiers = Tiers(), **values: Any):
        super().__init__()
        self._set(
            **{"thresholds": [tiers.medium, tiers.high, tiers.critical], **values}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_col = quote_identifier(self.getOrDefault(self.scoreCol))
        tiers = Tiers(*self.getOrDefault(self.thresholds))
        output_exprs = {
            "risk_tier": risk.tier(score_col, tiers),
            "risk_score": risk.risk_score(score_col),
        }
        return dataset.withColumns(
            {name: F.expr(expr) for name, expr in output_exprs.items()}
        )
