"""Test row-level SQL expressions against hand-computed results."""

import csv
import random

import pyarrow as pa
import pytest

from lapsewatch.functions import (
    explanations,
    health,
    literals,
    numbers,
    parsing,
    projection,
    risk,
)
from lapsewatch.settings import Tiers
from tests import awkward, brute_force


@pytest.fixture
def apply(spark):
    """Evaluate an expression over the column ``x``."""

    def evaluate(expression, values):
        result_df = spark.createDataFrame(pa.table({"x": values})).selectExpr(
            f"{expression} AS y"
        )
        return result_df.toArrow()["y"].to_pylist()

    return evaluate


def first(*attributions: float) -> list[float]:
    """Return an attribution vector that starts with the given values and is zero-padded for the remaining features."""
    return [*attributions, *[0.0] * (19 - len(attributions))]


def test_string_literals_round_trip(apply):
    texts = [text for text in awkward.EDGE_CASE_TEXTS if text is not None] + [
        "${spark.master}",
        "\n\0",
    ]
    assert apply(f"array({literals.string_literals(texts)})", [0]) == [texts]


def test_only_finite_ascii_decimals_parse_as_numbers(apply):
    texts = [
        *awkward.EDGE_CASE_NUMBERS,
        "1.5",
        "-2E-2",
        ".",
        "1e",
        "\t1",
        "9" * 50_000 + "x",
    ]
    assert apply(numbers.parse_number("x"), texts) == [
        brute_force.number(text) for text in texts[:-1]
    ] + [None]
    integer_cases = ["12.0", "1.2e1", "12.5", "-2147483648", "2147483648", "1d"]
    assert apply(numbers.parse_integer("x"), integer_cases) == [
        12,
        12,
        None,
        -(2**31),
        None,
        None,
    ]


def test_csv_parsing_matches_python_csv_reader(apply):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab ,,"""\\', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    assert apply(parsing.parse_csv_fields("x"), lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_base_score(apply):
    assert apply(
        risk.base_score("x", "0.4D", "0.6D"), [0.3, 0.4, 0.5, 0.6, 0.7]
    ) == pytest.approx([0, 0, 0.5, 1, 1])
    assert apply(risk.base_score("x", "0.4D", "0.4D"), [0.3, 0.9]) == [0.5, 0.5]


def test_adjustment_factor(apply):
    attributions = [
        first(0.1, -0.05),
        first(-0.2, -0.1),
        first(),
        None,
        first(0.1, -0.1),
        first(0.1, -0.1000001),
    ]
    factors = apply(risk.adjustment_factor(risk.risk_share("x")), attributions)
    assert factors == pytest.approx([1.05, 0.2, 1, 1, 1, 0.8])


def test_tier_thresholds_are_inclusive_lower_bounds(apply):
    assert apply(risk.tier("x", Tiers()), [0.75, 0.5, 0.25, 0.249]) == [
        "Critical",
        "High",
        "Medium",
        "Low",
    ]
    assert apply(risk.tier("x", Tiers(0.5, 0.5, 0.5)), [0.5, 0.4]) == [
        "Critical",
        "Low",
    ]


def test_drivers_rank_by_magnitude_with_ties_in_feature_order(apply):
    drivers_expr = explanations.ranked_drivers(explanations.top_features("x", 3))
    tied, near_zero = apply(
        drivers_expr, [first(0.0, 0.2, -0.2), first(0.0000125, -0.0000004)]
    )
    assert [tuple(driver.values()) for driver in tied] == [
        (1, "SeniorCitizen", 0.2, "increases_risk", 100),
        (2, "Partner", -0.2, "decreases_risk", 100),
        (3, "gender", 0.0, "decreases_risk", 0),
    ]
    assert [driver["strength_pct"] for driver in near_zero] == [13, 0, 0]
    summaries = apply(
        explanations.driver_summary(drivers_expr, "none"), [first(0.1, -0.2), None]
    )
    assert summaries == [
        "Risk driven by: SeniorCitizen (↓), gender (↑), Partner (↓)",
        "none",
    ]


def test_health_limits_use_strict_inequalities(apply):
    cases = {
        (0.15, 5.0, 0.5): "GOOD",
        (0.0, 40.0, 1.0): "GOOD",
        (None, None, None): "GOOD",
        (0.30, 15.0, 1.0): "WARNING",
        (0.0, 15.0, 0.49): "WARNING",
        (0.31, 15.0, 1.0): "DEGRADED",
        (0.0, 4.9, 1.0): "DEGRADED",
        (0.0, 40.1, 1.0): "DEGRADED",
    }
    assert apply(health.health_status("x[0]", "x[1]", "x[2]"), list(cases)) == list(
        cases.values()
    )


def test_projection_after_a_year(apply):
    steps = projection.scenario_steps("'Month-to-month'", "10", "90D").values()
    scores = ", ".join(projection.steady_score("x", step, 12) for step in steps)
    assert apply(f"array({scores})", [50.0])[0] == pytest.approx([58.4, 33.2, 26.0])
