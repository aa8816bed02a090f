"""Parsing and validation of feature values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from lapsewatch.features import UNKNOWN, Feature
from lapsewatch.functions.literals import text, string_literals
from lapsewatch.functions.numbers import parse_number, parse_integer


def parse_feature(feature: Feature, value: str) -> str:
    """Parse a string as the feature's type, or return null if parsing fails."""
    if feature.is_category:
        return value
    return parse_integer(value) if feature.whole else parse_number(value)


def coalesce_unknown(category: str) -> str:
    return f"coalesce({category}, {text(UNKNOWN)})"


def is_valid(feature: Feature, value: str | None = None) -> str:
    """Check whether a typed value (by default the feature's column) is in its domain or range. Never returns null."""
    if feature.is_category:
        rule = f"IN ({string_literals(feature.domain)})"
    else:
        rule = f"BETWEEN {feature.limits[0]} AND {feature.limits[1]}"
    return f"(({value or feature.column} {rule}) IS TRUE)"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names whose condition is true, preserving order."""
    names = ", ".join(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"


def invalid_feature_names(features: Iterable[Feature]) -> str:
    """Return the comma-separated names of features with invalid values, or an empty string if all are valid."""
    return concat_matching_names(
        {feature.name: f"NOT {is_valid(feature)}" for feature in features}
    )
