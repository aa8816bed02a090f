"""Parse customers from uploaded CSV files, given as ``file_id, line_no, line_text`` rows where line 0 is the header.

Each file is parsed using its own header. Lines are joined to their header's layout rather than grouped by file, so
one huge file is parsed with the same parallelism as a thousand small ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features import FEATURE_NAMES, FEATURES
from lapsewatch.functions.literals import string_literals
from lapsewatch.functions.numbers import parse_number
from lapsewatch.functions.parsing import parse_csv_fields
from lapsewatch.functions.validation import parse_feature
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint, estimate_task_count

# Non-feature columns commonly found in uploads. The outcome is never a model input.
CUSTOMER_KEY, OUTCOME = "customerID", "Churn"

_LINE_KEY = ("file_id", "line_no")
_IS_DATA_LINE = "line_no != 0 AND line_text != ''"
_MISSING_FEATURES_EXPR = f"array_except(array({string_literals(FEATURE_NAMES)}), names)"


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report whether each file is loadable, with its missing features, extra columns and data line count."""
    known_cols_sql = string_literals([*FEATURE_NAMES, CUSTOMER_KEY, OUTCOME, ""])
    return (
        lines_df.groupBy("file_id")
        .agg(F.expr(f"count_if({_IS_DATA_LINE}) AS n_lines"))
        .join(_parse_headers(lines_df), "file_id", "left")
        .withColumn("names", F.expr("coalesce(names, array())"))
        .selectExpr(
            "file_id",
            f"size({_MISSING_FEATURES_EXPR}) = 0 AS is_loadable",
            f"array_join({_MISSING_FEATURES_EXPR}, ',') AS missing_columns",
            f"array_join(sort_array(array_except(names, array({known_cols_sql}))), ',') AS extra_columns",
            "n_lines",
        )
    )


class ParsedLines(NamedTuple):
    """Accepted and rejected lines, keyed by ``file_id`` and ``line_no``. Each non-empty data line appears once."""

    accepted: DataFrame
    rejected: DataFrame


def parse_lines(lines_df: DataFrame, in_order: bool = False) -> ParsedLines:
    """Parse each line once and checkpoint the result, sorted by file and line if ``in_order`` is set.

    Accepted lines have typed features and their recorded ``outcome``; rejected lines have a ``reason`` and raw text.
    """
    positions_expr = f"transform(array({string_literals([*FEATURE_NAMES, OUTCOME])}), name -> int(array_position(names, name)) - 1)"
    layouts_df = _parse_headers(lines_df).filter(f"size({_MISSING_FEATURES_EXPR}) = 0")
    layouts_df = checkpoint(
        layouts_df.selectExpr(
            "file_id", "size(names) AS width", f"{positions_expr} AS places"
        )
    )
    joined_df = join_lookup_tables(
        lines_df.filter(_IS_DATA_LINE), [layouts_df], ["line_no"]
    )
    if in_order:
        joined_df = joined_df.repartitionByRange(
            estimate_task_count(lines_df), *_LINE_KEY
        ).sortWithinPartitions(*_LINE_KEY)
    total_charges_expr = parse_number(
        f"get(fields, places[{FEATURE_NAMES.index('TotalCharges')}])"
    )
    reason_expr = f"""CASE WHEN width IS NULL THEN 'bad_header' WHEN size(fields) != width THEN 'field_count'
        WHEN {total_charges_expr} IS NULL THEN 'total_charges' END"""
    validated_df = checkpoint(
        joined_df.selectExpr("*", f"{parse_csv_fields('line_text')} AS fields")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *_LINE_KEY,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "IF(reason IS NULL, transform(places, place -> nullif(get(fields, place), '')), NULL) AS picked",
        )
    )
    feature_exprs = (
        f"{parse_feature(feature, f'get(picked, {i})')} AS {feature.column}"
        for i, feature in enumerate(FEATURES)
    )
    return ParsedLines(
        validated_df.filter("reason IS NULL").selectExpr(
            *_LINE_KEY, *feature_exprs, f"get(picked, {len(FEATURES)}) AS outcome"
        ),
        validated_df.filter("reason IS NOT NULL").drop("picked"),
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    strip_bom_expr = r"regexp_replace(line_text, r'\A\x{FEFF}', '')"
    return lines_df.filter("line_no = 0").selectExpr(
        "file_id", f"{parse_csv_fields(strip_bom_expr)} AS names"
    )
