"""Estimators that fit the pipeline stages on the customer features or on custom feature columns."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features import TELECOM_SPEC, FeatureSpec
from lapsewatch.functions.literals import quote_identifier
from lapsewatch.ml.scorers import calibrate_scorer
from lapsewatch.ml.stages import (
    HasDriverCount,
    HasScoreColumn,
    PreparationModel,
    RiskForestModel,
    TierModel,
)
from lapsewatch.operators.preparation import fit_preparation
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.operators.tiers import calibrate_thresholds
from lapsewatch.operators.training import fit_table
from lapsewatch.session import checkpoint
from lapsewatch.settings import FOREST, ForestSettings


class _SavableEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable estimators that take their params as keyword arguments."""

    def __init__(self, **values: Any):
        super().__init__()
        self._set(**values)


class _HasFeatures(Params):
    """Mixin for feature column params. Uses the telecom customer spec when ``featureCols`` is empty."""

    idCol = Param(
        Params._dummy(),
        "idCol",
        "the column that tells rows apart",
        TypeConverters.toString,
    )
    featureCols = Param(
        Params._dummy(),
        "featureCols",
        "the features, in order",
        TypeConverters.toListString,
    )
    categoryCols = Param(
        Params._dummy(),
        "categoryCols",
        "which features are categories",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(idCol=TELECOM_SPEC.id_column, featureCols=[], categoryCols=[])

    def feature_spec(self) -> FeatureSpec:
        id_col, feature_cols, category_cols = map(
            self.getOrDefault, (self.idCol, self.featureCols, self.categoryCols)
        )
        if feature_cols:
            return FeatureSpec.of(id_col, feature_cols, category_cols)
        if id_col != TELECOM_SPEC.id_column or category_cols:
            raise ValueError("idCol and categoryCols need featureCols")
        return TELECOM_SPEC


class _HasForestParams(_HasFeatures, HasSeed):
    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    sampleSize = Param(
        Params._dummy(),
        "sampleSize",
        "rows that each tree is grown from",
        TypeConverters.toInt,
    )
    cutoffPercentile = Param(
        Params._dummy(),
        "cutoffPercentile",
        "percentile of scores above which anomalies lie",
        TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            numTrees=FOREST.n_trees,
            sampleSize=FOREST.sample_size,
            cutoffPercentile=FOREST.cutoff_percentile,
            seed=FOREST.seed,
        )

    def _fit_model(self, dataset: DataFrame) -> RiskModel:
        settings = ForestSettings(
            n_trees=self.getOrDefault(self.numTrees),
            sample_size=self.getOrDefault(self.sampleSize),
            cutoff_percentile=self.getOrDefault(self.cutoffPercentile),
            seed=self.getSeed(),
        )
        return fit_table(dataset, self.feature_spec(), self.uid, settings)


class FeaturePreparation(_SavableEstimator, _HasFeatures):
    """Fits the preprocessing statistics: medians, vocabularies, means and scales."""

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        return PreparationModel(fit_preparation(dataset, self.feature_spec()))


class RiskForest(_SavableEstimator, _HasForestParams):
    """Fits the preprocessing, isolation forest, anomaly cutoff and score bounds."""

    def _fit(self, dataset: DataFrame) -> RiskForestModel:
        return RiskForestModel(self._fit_model(dataset))


class RiskTiers(_SavableEstimator, HasScoreColumn):
    """Fits tier thresholds as exact percentiles of any score column, including one produced by a custom stage."""

    def _fit(self, dataset: DataFrame) -> TierModel:
        score_col = self.getOrDefault(self.scoreCol)
        (tiers,) = calibrate_thresholds(
            checkpoint(
                dataset.select(F.col(quote_identifier(score_col)).alias("score"))
            ),
            ["score"],
        )
        return TierModel(tiers, scoreCol=score_col)


class RiskScorer(_SavableEstimator, _HasForestParams, HasDriverCount, HasScoreColumn):
    """Fits a complete scorer: preprocessing, forest, background sample and tiers, adjusting scores before tiering."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        score_col = self.getOrDefault(self.scoreCol)
        n_drivers = self.getOrDefault(self.numDrivers)
        return calibrate_scorer(self._fit_model(dataset), dataset, score_col, n_drivers)
