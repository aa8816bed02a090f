"""Compare saved models on the same customers. Each report scans the customers once per group of models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import NoCustomersError
from lapsewatch.functions import risk
from lapsewatch.functions.literals import double, text, string_literals
from lapsewatch.operators.distance_matrix import compute_ks_matrix
from lapsewatch.operators.distances import compute_auc_by_group
from lapsewatch.operators.percentiles import compute_exact_percentiles
from lapsewatch.operators.scoring import RiskModel, score_with_models
from lapsewatch.operators.tiers import calibrate_thresholds
from lapsewatch.session import checkpoint, create_local_df
from lapsewatch.settings import (
    FOREST,
    LIMITS,
    TIER_ACTIONS,
    ForestSettings,
    HealthLimits,
)

# Expected base score ranges for the stable, at-risk and anomalous test cohorts.
_IN_EXPECTED_BAND = """CASE cohort WHEN 'stable' THEN score < 0.25 WHEN 'at_risk' THEN score BETWEEN 0.25 AND 0.75
    ELSE score > 0.75 END"""


def report_by_model_group(
    groups: Iterable[list[RiskModel]],
    build_report: Callable[[list[RiskModel]], DataFrame],
) -> DataFrame:
    """Build a report for each group of models and union the results.

    Each result is checkpointed so that the group's forests can be released before the next group is processed.
    """
    return reduce(
        DataFrame.unionByName, (checkpoint(build_report(models)) for models in groups)
    )


def check_score_bounds(
    customers: DataFrame, models: Sequence[RiskModel], settings: ForestSettings = FOREST
) -> DataFrame:
    """Return each model's current score range and cutoff, clipped row count, and bounds widened to avoid clipping."""
    scores_df = checkpoint(score_with_models(customers, models))
    cutoffs = compute_exact_percentiles(
        scores_df, scores_df.columns, [settings.cutoff_percentile]
    )
    if not cutoffs[0].count:
        raise NoCustomersError("there are no customers to check the bounds against")
    min_expr = _per_model_expr(m.global_min for m in models)
    max_expr = _per_model_expr(m.global_max for m in models)
    return (
        scores_df.selectExpr("posexplode(array(*)) AS (number, score)")
        .groupBy("number")
        .agg(
            F.expr("min(score) AS lowest_score"),
            F.expr("max(score) AS highest_score"),
            F.expr(
                f"count_if(score NOT BETWEEN {min_expr} AND {max_expr}) AS n_clipped"
            ),
        )
        .selectExpr(
            _model_version_expr(models),
            f"least(lowest_score, {min_expr}) AS widened_min",
            f"greatest(highest_score, {max_expr}) AS widened_max",
            f"{_per_model_expr(cutoff.values[0] for cutoff in cutoffs)} AS fresh_cutoff",
            "* EXCEPT (number)",
        )
    )


def compute_model_ks_distances(
    customers: DataFrame, groups: Iterable[list[RiskModel]]
) -> DataFrame:
    """Compute the exact KS distance between the base scores of each pair of models, which must be sorted by version.

    Each group of models is scored once. All pairs are then computed together in a few passes over those scores.
    """
    versions, score_dfs = [], []
    for models in groups:
        exploded_df = _checkpoint_base_scores(customers, models).selectExpr(
            "posexplode(array(*)) AS (place, value)"
        )
        score_dfs.append(
            exploded_df.selectExpr(f"place + {len(versions)} AS side", "value")
        )
        versions += [model.version for model in models]
    return compute_ks_matrix(
        reduce(DataFrame.union, score_dfs), len(versions)
    ).selectExpr(
        *(
            f"array({string_literals(versions)})[{side}] AS version_{side}"
            for side in "ab"
        ),
        "size_a AS n_customers",
        "ks_distance",
    )


def compare_with_serving(
    customers: DataFrame,
    models: Sequence[RiskModel],
    serving: RiskModel,
    limits: HealthLimits = LIMITS,
) -> DataFrame:
    """Return each model's evaluation metrics and how many customers it newly flags or clears relative to ``serving``."""
    versions = [model.version for model in models]
    serving_index = [*versions, serving.version].index(serving.version)
    scoring_models = models if serving_index < len(models) else [*models, serving]
    serving_flag_expr = serving.is_anomaly(f"score_{serving_index}")
    stack_args = ", ".join(
        f"{index}, {base_score}, {model.is_anomaly(f'score_{index}')}"
        for index, (model, base_score) in enumerate(
            zip(models, _base_score_exprs(models))
        )
    )
    rate_bounds = (
        f"{double(limits.min_anomaly_rate)} AND {double(limits.max_anomaly_rate)}"
    )
    return (
        score_with_models(customers, scoring_models)
        .selectExpr(
            f"{serving_flag_expr} AS flagged_now",
            f"stack({len(models)}, {stack_args}) AS (number, score, flagged)",
        )
        .groupBy("number")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("avg(score) AS mean_score"),
            F.expr("stddev_pop(score) AS std_score"),
            F.expr("100 * count_if(flagged) / count(*) AS anomaly_rate_pct"),
            F.expr("count_if(flagged AND NOT flagged_now) AS n_newly_flagged"),
            F.expr("count_if(flagged_now AND NOT flagged) AS n_cleared"),
        )
        .selectExpr(
            _model_version_expr(models),
            f"number = {serving_index} AS is_serving",
            f"anomaly_rate_pct BETWEEN {rate_bounds} AS rate_ok",
            "* EXCEPT (number)",
        )
    )


def compute_tier_migration(
    customers: DataFrame, challengers: Sequence[RiskModel], serving: RiskModel
) -> DataFrame:
    """Count the customers in each tier transition from ``serving`` to each challenger, including zero counts."""
    models = [*challengers, serving]
    scores_df = _checkpoint_base_scores(customers, models)
    tier_exprs = dict(
        zip(
            models,
            map(
                risk.tier,
                scores_df.columns,
                calibrate_thresholds(scores_df, scores_df.columns),
            ),
        )
    )
    stack_args = ", ".join(
        f"{text(model.version)}, {tier_exprs[model]}" for model in challengers
    )
    transitions_df = scores_df.selectExpr(
        f"{tier_exprs[serving]} AS from_tier",
        f"stack({len(challengers)}, {stack_args}) AS (model_version, to_tier)",
        "1 AS n",
    )
    all_transitions = [
        {
            "model_version": model.version,
            "from_tier": from_tier,
            "to_tier": to_tier,
            "n": 0,
        }
        for model, from_tier, to_tier in product(
            challengers, TIER_ACTIONS, TIER_ACTIONS
        )
    ]
    schema = "model_version string, from_tier string, to_tier string, n int"
    zero_counts_df = create_local_df(scores_df.sparkSession, all_transitions, schema)
    return (
        transitions_df.unionByName(zero_counts_df)
        .groupBy("model_version", "from_tier", "to_tier")
        .agg(F.expr("sum(n) n_customers"))
    )


def backtest_models(
    customers: DataFrame, label_column: str, models: Sequence[RiskModel]
) -> DataFrame:
    """Evaluate each model's anomaly scores against the boolean churn label in ``label_column``."""
    scores_df = score_with_models(customers, models, [label_column])
    counts_df = (
        scores_df.selectExpr(
            label_column,
            f"posexplode(array({', '.join(scores_df.columns[1:])})) AS (number, score)",
        )
        .groupBy("number", "score")
        .agg(
            F.expr(f"count_if({label_column}) AS leavers"),
            F.expr(f"count_if(NOT {label_column}) AS stayers"),
        )
    )
    is_anomaly_expr = f"score > {_per_model_expr(model.cutoff for model in models)}"
    agg_exprs = (
        "sum(leavers + stayers) AS n_customers",
        "sum(leavers) AS n_left",
        f"sum(IF({is_anomaly_expr}, leavers + stayers, 0)) AS n_anomalies",
        f"sum(IF({is_anomaly_expr}, leavers, 0)) AS n_left_anomalies",
    )
    metrics_df = compute_auc_by_group(
        counts_df, ["number"], "score", "leavers", "stayers", *map(F.expr, agg_exprs)
    )
    return metrics_df.selectExpr(_model_version_expr(models), "* EXCEPT (number)")


def evaluate_cohorts(customers: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Return the mean base score and the fractions flagged and in the expected range, per model and test ``cohort``."""
    stack_args = ", ".join(
        f"{text(model.version)}, {base_score}, {model.is_anomaly(f'score_{index}')}"
        for index, (model, base_score) in enumerate(
            zip(models, _base_score_exprs(models))
        )
    )
    return (
        score_with_models(customers, models, ["cohort"])
        .selectExpr(
            "cohort",
            f"stack({len(models)}, {stack_args}) AS (model_version, score, flagged)",
        )
        .groupBy("model_version", "cohort")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(score) AS mean_score"),
            F.expr("count_if(flagged) / count(*) AS anomaly_share"),
            F.expr(f"count_if({_IN_EXPECTED_BAND}) / count(*) AS in_band_share"),
        )
    )


def _base_score_exprs(models: Sequence[RiskModel]) -> list[str]:
    return [model.base_score(f"score_{index}") for index, model in enumerate(models)]


def _checkpoint_base_scores(
    customers: DataFrame, models: Sequence[RiskModel]
) -> DataFrame:
    scores_df = score_with_models(customers, models)
    return checkpoint(
        scores_df.selectExpr(*_base_score_exprs(models)).toDF(*scores_df.columns)
    )


def _per_model_expr(values: Iterable[float]) -> str:
    """Build a SQL expression that looks up a value by the model index in the ``number`` column."""
    return f"array({', '.join(map(double, values))})[number]"


def _model_version_expr(models: Sequence[RiskModel]) -> str:
    return f"array({string_literals(model.version for model in models)})[number] AS model_version"
