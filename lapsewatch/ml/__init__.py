"""The prediction pipeline as ``pyspark.ml`` stages that can be fitted, composed with other stages, saved and loaded."""

from lapsewatch.ml.estimators import (
    FeaturePreparation,
    RiskForest,
    RiskScorer,
    RiskTiers,
)
from lapsewatch.ml.refitting import refit_scorer
from lapsewatch.ml.scorers import (
    Scorer,
    assemble_scorer,
    calibrate_scorer,
    load_scorer,
    save_scorer,
)
from lapsewatch.ml.stages import (
    ExplanationModel,
    ForestModel,
    PreparationModel,
    RiskForestModel,
    ScoreAdjustment,
    TierModel,
)

__all__ = [
    "ExplanationModel",
    "FeaturePreparation",
    "ForestModel",
    "PreparationModel",
    "RiskForest",
    "RiskForestModel",
    "RiskScorer",
    "RiskTiers",
    "ScoreAdjustment",
    "Scorer",
    "TierModel",
    "assemble_scorer",
    "calibrate_scorer",
    "load_scorer",
    "refit_scorer",
    "save_scorer",
]
