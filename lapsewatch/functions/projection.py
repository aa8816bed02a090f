"""Monthly projection of a 0-100 risk score by contract type."""

from __future__ import annotations

from lapsewatch.functions.literals import double, case_when, text
from lapsewatch.functions.numbers import clip, uniform

# Projection constants, in score points per month unless the name indicates otherwise.
CONTRACT_DRIFT = {"Month-to-month": 0.9, "One year": -1.2, "Two year": -1.8}
DEFAULT_CONTRACT_DRIFT = 0.5
PRESSURE_FROM_CHARGE, CHARGE_PER_POINT = 70, 100
LOYALTY_PER_TENURE_MONTH, MAX_LOYALTY = 0.04, 1.5
MAX_NOISE = 0.8
LOWEST_SCORE, HIGHEST_SCORE = 1, 99
PROJECTION_MONTHS = 12


def monthly_step(contract: str, tenure: str, charges: str) -> str:
    """Return the monthly score change: contract drift plus a high-charge penalty, minus a loyalty discount."""
    drift_cases = [
        (f"{contract} = {text(name)}", double(drift))
        for name, drift in CONTRACT_DRIFT.items()
    ]
    charge_penalty = (
        f"greatest(0D, ({charges} - {PRESSURE_FROM_CHARGE}) / {CHARGE_PER_POINT})"
    )
    loyalty_discount = (
        f"least({double(LOYALTY_PER_TENURE_MONTH)} * {tenure}, {double(MAX_LOYALTY)})"
    )
    return f"({case_when(drift_cases, double(DEFAULT_CONTRACT_DRIFT))} + {charge_penalty} - {loyalty_discount})"


def scenario_steps(contract: str, tenure: str, charges: str) -> dict[str, str]:
    """Return the monthly step for each scenario: the current, a one-year or a two-year contract."""
    contracts = {
        "current": contract,
        "one_year": "'One year'",
        "two_year": "'Two year'",
    }
    return {
        scenario: monthly_step(contract_expr, tenure, charges)
        for scenario, contract_expr in contracts.items()
    }


def steady_score(start: str, step: str, month_no: str | int) -> str:
    """Return the noise-free score at ``month_no``. It is monotonic once within bounds, so two clips suffice."""
    first_month_score = clip(f"{start} + {step}", LOWEST_SCORE, HIGHEST_SCORE)
    return clip(
        f"{first_month_score} + ({month_no} - 1) * {step}", LOWEST_SCORE, HIGHEST_SCORE
    )


def monthly_noise(start: str, month_no: int) -> str:
    """Return noise seeded only by the month and starting score, so it is identical across scenarios."""
    return f"{double(MAX_NOISE)} * (2 * {uniform(text('noise'), f'floor(100 * {start})', month_no)} - 1)"


def next_score(score: str, step: str, noise: str) -> str:
    return clip(f"{score} + {step} + {noise}", LOWEST_SCORE, HIGHEST_SCORE)
