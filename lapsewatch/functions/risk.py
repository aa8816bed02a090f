"""Convert isolation forest path lengths into scores, adjusted scores and risk tiers."""

from __future__ import annotations

from collections.abc import Sequence

from lapsewatch.features import FEATURE_NAMES
from lapsewatch.functions.explanations import unpack_feature_array
from lapsewatch.functions.literals import double, case_when, text
from lapsewatch.functions.numbers import clip
from lapsewatch.kernels.trees import EULER_GAMMA
from lapsewatch.settings import TIER_ACTIONS, Tiers


def node_depth(node: str) -> str:
    return f"(length(bin({node})) - 1)"


def expected_depth(n_rows: str) -> str:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    estimate = f"2 * (ln({n_rows} - 1) + {double(EULER_GAMMA)}) - 2 * ({n_rows} - 1) / {n_rows}"
    return f"IF({n_rows} > 2, {estimate}, {n_rows} - 1)"


def anomaly_score(path_length: str, expected_length: float) -> str:
    """Return a 0-1 score, near 1 for short paths. A forest trained on one row has no splits and scores 0.5."""
    return (
        f"power(2, -{path_length} / {double(expected_length)})"
        if expected_length
        else "0.5D"
    )


def anomaly_label(score: str, threshold: str) -> str:
    return f"IF({score} > {threshold}, -1, 1)"


def base_score(score: str, low: str, high: str) -> str:
    """Min-max scale an anomaly score to 0-1, or return 0.5 if the bounds are equal."""
    return clip(f"coalesce(try_divide({score} - {low}, {high} - {low}), 0.5D)", 0, 1)


def risk_score(score: str) -> str:
    """Scale a 0-1 score to 0-100 for display, rounded to two decimal places."""
    return f"round(100 * {score}, 2)"


def risk_share(attributions: str, names: Sequence[str] = FEATURE_NAMES) -> str:
    """Return the fraction of total absolute attribution that increases risk, or 0.5 if there is no attribution."""
    positive_sum = " + ".join(
        f"greatest({value}, 0D)" for value in unpack_feature_array(attributions, names)
    )
    absolute_sum = " + ".join(
        f"abs({value})" for value in unpack_feature_array(attributions, names)
    )
    return f"coalesce(try_divide({positive_sum}, {absolute_sum}), 0.5D)"


def adjustment_factor(share: str) -> str:
    """Return a multiplier that lowers the score if most attribution decreases risk, and otherwise raises it slightly."""
    return f"IF({share} < 0.5D, 0.2D + 1.2D * {share}, 1D + 0.3D * ({share} - 0.5D))"


def tier(score: str, tiers: Tiers) -> str:
    """Return the highest tier whose threshold the score meets."""
    return case_when(
        (
            (f"{score} >= {threshold}", text(name))
            for name, threshold in _starts(tiers).items()
        ),
        "'Low'",
    )


def tier_threshold(score: str, tiers: Tiers) -> str:
    """Return the threshold of the score's tier, or null for Low."""
    return case_when(
        (f"{score} >= {threshold}", threshold) for threshold in _starts(tiers).values()
    )


def next_action(risk_tier: str) -> str:
    return case_when(
        (f"{risk_tier} = {text(name)}", text(action))
        for name, action in TIER_ACTIONS.items()
    )


def _starts(tiers: Tiers) -> dict[str, str]:
    return {
        "Critical": double(tiers.critical),
        "High": double(tiers.high),
        "Medium": double(tiers.medium),
    }
