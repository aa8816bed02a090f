"""Strict parsing of CSV lines and JSON bodies, for cases where Spark's built-in parsers are too permissive."""

from __future__ import annotations

from collections.abc import Iterable

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields; ``from_csv`` would pad or truncate them to a fixed count.

    An unclosed quote runs to the end of the line, and a quote inside an unquoted field is treated literally.
    """
    raw_fields = f"""regexp_extract_all(concat(',', {line}), r',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)', 1)"""
    content = f"""replace(regexp_extract(field, r'^"({_QUOTED_CONTENT_PATTERN})', 1), '""', '"')"""
    suffix = f"""regexp_replace(field, r'^"{_QUOTED_CONTENT_PATTERN}"?', '')"""
    unquoted = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), concat({content}, {suffix}), field))"""
    return f"""IF(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def parse_json_array(document: str, field_names: Iterable[str]) -> str:
    """Parse a JSON array of objects into structs of the given string fields; return null for any other input."""
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    return (
        f"from_json({document}, 'array<struct<{fields_ddl}>>', {_STRICT_JSON_OPTIONS})"
    )


def parse_json_object(document: str, field_names: Iterable[str]) -> str:
    """Parse a single JSON object into a struct of the given string fields; return null for any other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the document is wrapped in a
    two-element array whose second element is a sentinel, which is parsed only if there is no trailing content.
    """
    sentinel = f"string(xxhash64({document}))"
    parsed = parse_json_array(
        f"""concat('[', {document}, ',{{"_seal":', {sentinel}, '}}]')""",
        [*field_names, "_seal"],
    )
    is_single_object = f"items -> size(items) = 2 AND get(items, 1)._seal = {sentinel}"
    return f"get(get(filter(array({parsed}), {is_single_object}), 0), 0)"


def pad_json_like_strings(document: str) -> str:
    """Prepend a space to JSON strings starting with ``[`` or ``{``, so they are not mistaken for arrays or objects."""
    return rf"""regexp_replace({document}, r'"(?=[\[{{]|\\u00[57][bB])', '" ')"""
