"""Calibrate risk tier thresholds on processed customers and assign customers to tiers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import risk
from lapsewatch.operators.customers import PROCESSED, sample
from lapsewatch.operators.percentiles import compute_exact_percentiles
from lapsewatch.operators.scoring import ExplainedModel, RiskModel
from lapsewatch.session import checkpoint, estimate_task_count
from lapsewatch.settings import TIER_PERCENTILES, Tiers

SKETCH_ACCURACY = (
    4000  # an approximate percentile has a rank error of at most 1/4000 of the rows
)
CALIBRATION_SAMPLE_SIZE = 20_000  # a sampled percentile's rank error exceeds 1.5% only beyond 4.6 standard errors


class TieredScores(NamedTuple):
    rows: DataFrame
    tiers: Tiers


def calibrate_thresholds(
    scored_df: DataFrame, score_cols: Sequence[str]
) -> list[Tiers]:
    """Return exact thresholds for each score column of a checkpointed DataFrame, or the defaults if it is empty."""
    results = compute_exact_percentiles(
        scored_df, score_cols, list(TIER_PERCENTILES.values())
    )
    return [
        Tiers(*percentiles.values, n_calibrated=percentiles.count)
        for percentiles in results
    ]


def with_tier(scored_df: DataFrame, score_col: str, tiers: Tiers) -> DataFrame:
    return scored_df.withColumn("risk_tier", F.expr(risk.tier(score_col, tiers)))


def assign_tiers(
    scored_df: DataFrame, score_col: str, keep_cols: Sequence[str]
) -> TieredScores:
    """Calibrate on the processed rows and add ``risk_tier`` to all rows, computing each score only once."""
    scored_df = checkpoint(scored_df.selectExpr("is_processed", score_col, *keep_cols))
    (tiers,) = calibrate_thresholds(scored_df.filter(PROCESSED), [score_col])
    return TieredScores(with_tier(scored_df, score_col, tiers), tiers)


def compute_base_tiers(customers: DataFrame, model: RiskModel) -> Tiers:
    """Compute exact tier thresholds for base scores."""
    return assign_tiers(
        model.score(customers.filter(PROCESSED)), "base_score", []
    ).tiers


def estimate_base_tiers(customers: DataFrame, model: RiskModel) -> Tiers:
    """Approximate ``compute_base_tiers`` in a single pass without checkpointing."""
    quantiles_sql = ", ".join(
        f"{percentile / 100}D" for percentile in TIER_PERCENTILES.values()
    )
    thresholds_expr = (
        f"percentile_approx(base_score, array({quantiles_sql}), {SKETCH_ACCURACY})"
    )
    count, thresholds = (
        model.score(customers.filter(PROCESSED))
        .selectExpr("count(*)", thresholds_expr)
        .first()
    )
    return Tiers(*thresholds or (), n_calibrated=count)


def estimate_adjusted_tiers(
    customers: DataFrame, explainer: ExplainedModel, size: int = CALIBRATION_SAMPLE_SIZE
) -> Tiers:
    """Estimate adjusted-score thresholds from about ``size`` sampled rows; ``n_calibrated`` counts all processed rows."""
    processed_df = customers.filter(PROCESSED)
    count = processed_df.count()
    sample_df = sample(processed_df, size / max(count, 1), "calibration").repartition(
        get_sample_partition_count(customers, size), "id"
    )
    tiers = assign_tiers(explainer.explain(sample_df), "adjusted_score", []).tiers
    return Tiers(tiers.medium, tiers.high, tiers.critical, count)


def get_sample_partition_count(customers: DataFrame, size: int) -> int:
    """Return the partition count for explaining a sample, capped to amortize each task's lookup table setup."""
    return max(1, min(estimate_task_count(customers), size // 2500))
