"""Health status rules for an evaluation run. A null metric never triggers a rule."""

from __future__ import annotations

from lapsewatch.functions.literals import double, case_when, text
from lapsewatch.settings import LIMITS, HealthLimits
from lapsewatch.wording import STATUS_ALERT


def status_trend_score(status: str) -> str:
    """Return a run's contribution to the health trend. Unrecognised statuses count as WARNING."""
    return f"CASE {status} WHEN 'GOOD' THEN 1D WHEN 'DEGRADED' THEN 0D ELSE 0.5D END"


def status_level(status: str) -> str:
    """Map a status to a numeric level for charting."""
    return f"CASE {status} WHEN 'GOOD' THEN 3 WHEN 'WARNING' THEN 2 ELSE 1 END"


def ks_status(ks: str, limits: HealthLimits = LIMITS) -> str:
    critical = double(limits.ks_critical)
    warning = double(limits.ks_warning)
    return f"CASE WHEN {ks} > {critical} THEN 'CRITICAL' WHEN {ks} > {warning} THEN 'WARNING' ELSE 'GOOD' END"


def health_status(
    ks: str, anomaly_rate: str, trend: str, limits: HealthLimits = LIMITS
) -> str:
    rules = _rules(ks, anomaly_rate, trend, limits)
    return case_when(
        ((condition, text(status)) for condition, status, _ in rules), "'GOOD'"
    )


def health_status_reason(
    ks: str, anomaly_rate: str, trend: str, limits: HealthLimits = LIMITS
) -> str:
    """Return which metric determined the status, or null for a GOOD run."""
    return case_when(
        (condition, text(reason))
        for condition, _, reason in _rules(ks, anomaly_rate, trend, limits)
    )


def alert_message(
    version: str, status: str, ks: str, anomaly_rate: str, trend: str
) -> str:
    metrics = f"{_format_metric(ks, 4)}, {_format_metric(anomaly_rate, 2)}, {_format_metric(trend, 4)}"
    return f"format_string({text(STATUS_ALERT)}, {version}, {status}, {metrics})"


def _rules(
    ks: str, anomaly_rate: str, trend: str, limits: HealthLimits
) -> list[tuple[str, str, str]]:
    """Return (condition, status, reason) tuples in order of precedence."""
    expected_range = (
        f"{double(limits.min_anomaly_rate)} AND {double(limits.max_anomaly_rate)}"
    )
    return [
        (f"{ks} > {double(limits.ks_critical)}", "DEGRADED", "drift"),
        (f"{anomaly_rate} NOT BETWEEN {expected_range}", "DEGRADED", "rate"),
        (f"{ks} > {double(limits.ks_warning)}", "WARNING", "drift"),
        (f"{trend} < {double(limits.min_trend)}", "WARNING", "trend"),
    ]


def _format_metric(metric: str, decimals: int) -> str:
    return f"IF({metric} IS NULL, 'nan', format_string('%.{decimals}f', {metric}))"
