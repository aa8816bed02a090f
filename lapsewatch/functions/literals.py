"""Render Python values as SQL literals. All data-derived or caller-supplied values in expressions use these helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from datetime import datetime

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _().,:=%*-]*")


def text(value: str) -> str:
    """Return a string literal, hex-encoding unsafe strings so that quoting and substitution cannot alter them."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def quote_identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def double(value: float) -> str:
    """Return a double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def timestamp(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"
