"""Numeric parsing, cleaning and sampling. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

# Spark's cast also accepts "NaN", "inf", "1d" and hexadecimal floats, so strings must match this pattern first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN doubles with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def parse_number(value: str) -> str:
    """Parse a finite ASCII decimal string as a double, ignoring surrounding spaces; otherwise return null."""
    return f"IF({value} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({value} AS DOUBLE)')}, NULL)"


def parse_integer(value: str) -> str:
    """Parse a string with a 32-bit integer value, such as ``12.0``, as an int; otherwise return null."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"IF({value} RLIKE r'{_DECIMAL_PATTERN}' AND {number} % 1 = 0, try_cast({number} AS INT), NULL)"


def cast_to_double(value: str, sql_type: str) -> str:
    """Cast a primitive value to a double, or null if missing. Dates and timestamps become UTC epoch days."""
    if sql_type == "string":
        return parse_number(value)
    if sql_type == "timestamp":
        return f"double(floor(unix_seconds({value}) / 86400))"
    if sql_type in ("date", "timestamp_ntz"):
        return f"double(unix_date(date({value})))"
    return finite_or_null(f"double({value})")


def clip(value: str, low: float, high: float) -> str:
    """Clip a non-null value to the inclusive range."""
    return f"least(greatest({value}, {low!r}D), {high!r}D)"


def uniform(*keys: str | int) -> str:
    """Hash ``keys`` to a uniform value in [0, 1). Unlike ``rand``, it is unaffected by partitioning or task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {2**53}D)"
