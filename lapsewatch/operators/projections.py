"""Twelve-month what-if projections of risk scores, for requests and for the whole customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features import FEATURES_BY_COLUMN, CONTRACTS, Feature
from lapsewatch.functions import risk
from lapsewatch.functions.literals import double, text
from lapsewatch.functions.projection import (
    PROJECTION_MONTHS,
    monthly_noise,
    next_score,
    scenario_steps,
    steady_score,
)
from lapsewatch.functions.validation import invalid_feature_names, is_valid
from lapsewatch.settings import Tiers

# Input columns for a customer's projection, in addition to the score.
TERMS = ("contract", "tenure", "monthlycharges")

_REQUEST_FIELDS = (
    Feature("churn_risk_score", limits=(0, 100)),
    Feature("contract", CONTRACTS),
    FEATURES_BY_COLUMN["tenure"],
    Feature("monthly_charges", limits=FEATURES_BY_COLUMN["monthlycharges"].limits),
)
_IS_PROJECTABLE = f"{is_valid(FEATURES_BY_COLUMN['tenure'])} AND {is_valid(FEATURES_BY_COLUMN['monthlycharges'])}"
_MONTH_NUMBERS = range(1, PROJECTION_MONTHS + 1)


def validate_timeline_requests(requests: DataFrame) -> DataFrame:
    """Add a ``bad_fields`` column listing each projection request's missing or invalid inputs."""
    return requests.selectExpr(
        "*", f"{invalid_feature_names(_REQUEST_FIELDS)} AS bad_fields"
    )


def project_timelines(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the ``steady_score`` and the noisy ``score`` for each valid request, scenario and month."""
    term_cols = ("contract", "tenure", "monthly_charges")
    paths = _simulate_score_paths(
        requests, term_cols, "churn_risk_score", "timeline_id", *passthrough_cols
    )
    scores_sql = ", ".join(f"score_{month}" for month in _MONTH_NUMBERS)
    return paths.selectExpr(
        "*", f"posexplode(array({scores_sql})) AS (month, noisy)"
    ).selectExpr(
        "timeline_id",
        "scenario",
        "month + 1 AS month_no",
        f"{steady_score('score_0', 'step', 'month + 1')} AS steady_score",
        f"{_round_score_expr('noisy')} AS score",
        *passthrough_cols,
    )


def project_customers(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return the ``risk_score`` and one score column per month for each customer and scenario.

    Customers with invalid tenure or charges are excluded. Scores match a projection request with the same inputs.
    """
    paths = _simulate_score_paths(
        scored_df.filter(_IS_PROJECTABLE), TERMS, risk.risk_score(score_col), "id"
    )
    month_exprs = (
        f"{_round_score_expr(f'score_{month}')} AS month_{month}"
        for month in _MONTH_NUMBERS
    )
    return paths.selectExpr("id", "scenario", "score_0 AS risk_score", *month_exprs)


def compute_retention_offers(tiered_df: DataFrame) -> DataFrame:
    """Compute the one-year risk reduction from a longer contract for High and Critical month-to-month customers."""
    at_risk = tiered_df.filter(
        f"risk_tier IN ('High', 'Critical') AND contract = 'Month-to-month' AND {_IS_PROJECTABLE}"
    )
    final_score_exprs = (
        f"{steady_score('100 * base_score', step, PROJECTION_MONTHS)} AS {scenario}_score"
        for scenario, step in scenario_steps(*TERMS).items()
    )
    return at_risk.selectExpr(
        "id", "risk_tier", "100 * base_score AS start_score", *final_score_exprs
    ).selectExpr(
        "*",
        "current_score - one_year_score AS one_year_gain",
        "current_score - two_year_score AS two_year_gain",
    )


def compute_portfolio_outlook(scored_df: DataFrame, tiers: Tiers) -> DataFrame:
    """Compute the mean projected score and customer count at or above the High threshold, by scenario and month."""
    score_expr = steady_score("start", "step", "month_no")
    return (
        _explode_scenarios(
            scored_df.filter(_IS_PROJECTABLE), TERMS, "100 * base_score AS start"
        )
        .selectExpr("*", f"explode(sequence(1, {PROJECTION_MONTHS})) AS month_no")
        .groupBy("scenario", "month_no")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr(f"avg({score_expr}) AS mean_score"),
            F.expr(
                f"count_if({score_expr} >= {double(100 * tiers.high)}) AS n_high_risk"
            ),
        )
    )


def _round_score_expr(score_col: str) -> str:
    return f"rint(100 * {score_col}) / 100"


def _simulate_score_paths(
    df: DataFrame, term_cols: tuple[str, str, str], start: str, *passthrough_cols: str
) -> DataFrame:
    """Return ``step``, the initial ``score_0`` and monthly scores from ``score_1`` on, for each row and scenario.

    Each month is a column because Spark generates code for column expressions but interprets a fold over an array.
    Noise is generated once, before the explode, and shared by all scenarios.
    """
    noise_cols = {
        f"noise_{month}": F.expr(monthly_noise("score_0", month))
        for month in _MONTH_NUMBERS
    }
    noise_df = df.withColumn("score_0", F.expr(start)).withColumns(noise_cols)
    paths = _explode_scenarios(
        noise_df, term_cols, *passthrough_cols, "score_0", *noise_cols
    )
    for month in _MONTH_NUMBERS:
        paths = paths.withColumn(
            f"score_{month}",
            F.expr(next_score(f"score_{month - 1}", "step", f"noise_{month}")),
        )
    return paths


def _explode_scenarios(
    df: DataFrame, term_cols: tuple[str, str, str], *passthrough_cols: str
) -> DataFrame:
    steps = scenario_steps(*term_cols)
    scenarios_sql = ", ".join(
        f"struct({text(name)} AS scenario, {step} AS step)"
        for name, step in steps.items()
    )
    return df.selectExpr(*passthrough_cols, f"inline(array({scenarios_sql}))")
