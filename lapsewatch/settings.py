"""Configurable settings and the defaults shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date, datetime, timezone
from typing import Any

from lapsewatch.kernels.trees import MAX_DEPTH

# Recommended action for each tier, ordered from highest to lowest risk.
TIER_ACTIONS = {
    "Critical": "intervene",
    "High": "reach out",
    "Medium": "monitor",
    "Low": "none",
}

# Lower bound of each tier, as a score percentile.
TIER_PERCENTILES = {"Medium": 70, "High": 90, "Critical": 98}

BACKGROUND_SIZE = 200
REPORT_DAYS = 30
SEED = 42
MAX_DAYS = (
    date.max.toordinal()
)  # number of representable dates; bounds the daily summaries that reports collect
MAX_NODES = 512_000  # caps a forest's broadcast size at about 12 MB; 100 trees have at most 51,100 nodes

_TIER_COLUMNS = (
    "medium_threshold",
    "high_threshold",
    "critical_threshold",
    "n_calibrated",
)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. The default cutoff percentile labels 15% of training customers as anomalies."""

    n_trees: int = 100
    sample_size: int = 256
    cutoff_percentile: int = 85
    window_size: int = 8000
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.sample_size <= 2**MAX_DEPTH:
            raise ValueError(
                f"a tree is grown from 1 to {2**MAX_DEPTH} rows, not {self.sample_size}"
            )
        max_trees = MAX_NODES // (2 * self.sample_size - 1)
        if not 1 <= self.n_trees <= max_trees:
            raise ValueError(
                f"a forest has 1 to {max_trees} trees of that size, not {self.n_trees}"
            )


@dataclass(frozen=True)
class HealthLimits:
    """Thresholds beyond which an evaluation run's status is no longer GOOD. Rates are percentages.

    Drift is measured against a normal distribution with the previous run's mean and standard deviation, so skewed
    scores show some drift even when nothing has changed. With ``drift_from_quantiles`` it is measured against the
    previous run's score quantiles instead, and is 0 if that run has none.
    """

    ks_warning: float = 0.15
    ks_critical: float = 0.30
    min_anomaly_rate: float = 5.0
    max_anomaly_rate: float = 40.0
    min_trend: float = 0.5
    trend_runs: int = 7
    drift_from_quantiles: bool = False


@dataclass(frozen=True)
class Tiers:
    """Lower score thresholds for the risk tiers, and the number of customers used to calibrate them (0 by default)."""

    medium: float = 0.25
    high: float = 0.50
    critical: float = 0.75
    n_calibrated: int = 0

    @classmethod
    def from_columns(cls, row: Mapping[str, Any]) -> Tiers:
        return cls(*(row[column] for column in _TIER_COLUMNS))

    def as_columns(self) -> dict[str, Any]:
        return dict(zip(_TIER_COLUMNS, astuple(self)))


FOREST = ForestSettings()
LIMITS = HealthLimits()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
