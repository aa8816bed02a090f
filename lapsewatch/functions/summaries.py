"""Fixed-size quantile summaries of score distributions, and the Kolmogorov-Smirnov (KS) distance between them.

A summary's CDF is within 1/(2 * 250) + 1/2000 = 0.0025 of the true CDF, so the distance error is at most 0.005.
"""

from __future__ import annotations

N_QUANTILES = 250

_PERCENTILE_ACCURACY = 2000


def quantiles(score: str) -> str:
    """Build an aggregate expression for ``N_QUANTILES`` evenly spaced approximate quantiles of a score."""
    probabilities = ", ".join(f"{(i + 0.5) / N_QUANTILES}D" for i in range(N_QUANTILES))
    return f"percentile_approx({score}, array({probabilities}), {_PERCENTILE_ACCURACY})"


def quantile_ks_distance(left: str, right: str) -> str:
    """Return the KS distance between two summaries. To handle ties, CDFs are compared only where the value changes."""
    steps = (
        f"transform({summary}, value -> struct(value, {step} AS step))"
        for summary, step in ((left, 1), (right, -1))
    )
    return f"""aggregate(
        sort_array(concat({", ".join(steps)})),
        struct(double('-inf') AS value, 0 AS gap, 0 AS widest),
        (seen, next) -> struct(
            next.value AS value,
            seen.gap + next.step AS gap,
            IF(next.value > seen.value, greatest(seen.widest, abs(seen.gap)), seen.widest) AS widest)
    ).widest / {N_QUANTILES}"""
