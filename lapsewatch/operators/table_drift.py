"""Drift detection for a model of any table: compare current feature and score distributions with a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import health
from lapsewatch.functions.explanations import feature_name
from lapsewatch.operators.distances import compute_ks_by_group
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.settings import LIMITS, HealthLimits

_MODEL_OUTPUTS = {
    "base_score": "base_score",
    "is_anomaly": "double(anomaly_label = -1)",
}
_SAMPLE_FILTERS = {"baseline": "NOT is_current", "current": "is_current"}


def compute_table_drift(
    model: RiskModel,
    baseline: DataFrame,
    current: DataFrame,
    limits: HealthLimits = LIMITS,
) -> DataFrame:
    """Return one row of drift metrics per prepared feature, plus rows for ``base_score`` and ``is_anomaly``.

    Each row has ``name``, ``is_feature``, the exact ``ks_distance``, its ``ks_band``, and both tables' sizes and means.
    The inputs need the model's features but no ids. If either is empty, so is the result. Value counts are aggregated
    before the shuffle and the distinct values are range-partitioned, so no task holds a whole column.
    """
    names = (*model.spec.names, *_MODEL_OUTPUTS)
    values_expr = f"concat(prepared, array({', '.join(_MODEL_OUTPUTS.values())}))"
    baseline_values_df, current_values_df = (
        model.score(df).selectExpr(
            f"{is_current} AS is_current",
            f"posexplode_outer({values_expr}) AS (place, value)",
        )
        for df, is_current in ((baseline, "false"), (current, "true"))
    )
    count_aggs = (
        F.expr(f"count_if({condition}) AS in_{side}")
        for side, condition in _SAMPLE_FILTERS.items()
    )
    counts_df = (
        baseline_values_df.union(current_values_df)
        .groupBy("place", "value")
        .agg(*count_aggs)
    )
    size_aggs = (F.expr(f"sum(in_{side}) AS n_{side}") for side in _SAMPLE_FILTERS)
    mean_aggs = (
        F.expr(f"try_divide(sum(value * in_{side}), sum(in_{side})) AS {side}_mean")
        for side in _SAMPLE_FILTERS
    )
    ks_df = compute_ks_by_group(
        counts_df,
        ["place"],
        "value",
        "in_baseline",
        "in_current",
        *size_aggs,
        *mean_aggs,
    )
    return ks_df.filter("ks_distance IS NOT NULL").selectExpr(
        f"{feature_name('place', names)} AS name",
        f"place < {len(model.spec.names)} AS is_feature",
        f"{health.ks_status('ks_distance', limits)} AS ks_band",
        "* EXCEPT (place)",
    )


def evaluate_table_health(
    drift_df: DataFrame, limits: HealthLimits = LIMITS
) -> DataFrame:
    """Summarize ``compute_table_drift`` output in one row, using the rules for an evaluation run with no history.

    The row has ``n_rows``, the scores' ``ks_distance``, ``anomaly_rate_pct``, the ``drifted_features`` beyond the warning
    limit (largest distance first), and a ``status`` with its ``reason``. The status is null if the input is empty.
    """
    drifted_expr = "collect_list(struct(-ks_distance AS nearness, name)) FILTER (WHERE is_feature AND ks_band != 'GOOD')"
    metrics_df = drift_df.selectExpr(
        "max(n_current) AS n_rows",
        "max(ks_distance) FILTER (WHERE NOT is_feature AND name = 'base_score') AS ks_distance",
        "max(rint(current_mean * n_current) * 100 / n_current)"
        " FILTER (WHERE NOT is_feature AND name = 'is_anomaly') AS anomaly_rate_pct",
        f"sort_array({drifted_expr}).name AS drifted_features",
    )
    health_args = ("ks_distance", "anomaly_rate_pct", "1D", limits)
    status_expr = (
        f"IF(n_rows IS NULL, NULL, {health.health_status(*health_args)}) AS status"
    )
    return metrics_df.selectExpr(
        "*", status_expr, f"{health.health_status_reason(*health_args)} AS reason"
    )
