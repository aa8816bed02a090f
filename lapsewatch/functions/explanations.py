"""Convert a customer's attribution array (one value per feature) into ranked risk drivers and a text summary."""

from __future__ import annotations

from collections.abc import Sequence

from lapsewatch.features import FEATURE_NAMES
from lapsewatch.functions.literals import text, string_literals
from lapsewatch.wording import DECREASES_RISK, INCREASES_RISK, SUMMARY_OPENING

DRIVERS_TYPE = "array<struct<driver_rank int, feature string, shap_value double, direction string, strength_pct int>>"

_MIN_STRENGTH_DENOMINATOR = 0.0001


def unpack_feature_array(
    values: str, names: Sequence[str] = FEATURE_NAMES
) -> list[str]:
    """Return one array lookup per feature. These support Spark codegen, whereas lambdas are interpreted."""
    return [f"get({values}, {index})" for index in range(len(names))]


def feature_name(index: str, names: Sequence[str] = FEATURE_NAMES) -> str:
    """Return the feature name at a zero-based index, or null if the index is out of range."""
    return f"get(array({string_literals(names)}), {index})"


def top_features(
    attributions: str, count: int, names: Sequence[str] = FEATURE_NAMES
) -> str:
    """Return the top ``count`` features by absolute attribution, breaking ties by feature order.

    Each struct includes the feature index (``place``) and its attribution (``value``).
    """
    sort_keys = ", ".join(
        f"-abs({value})" for value in unpack_feature_array(attributions, names)
    )
    ranking = f"sort_array(arrays_zip(array({sort_keys}), sequence(0, {len(names) - 1}), {attributions}))"
    return f"CAST(slice({ranking}, 1, {count}) AS array<struct<weight double, place int, value double>>)"


def ranked_drivers(top_features_col: str, names: Sequence[str] = FEATURE_NAMES) -> str:
    """Convert a ``top_features`` column to ``DRIVERS_TYPE`` for display."""
    denominator = (
        f"greatest(abs({top_features_col}[0].value), {_MIN_STRENGTH_DENOMINATOR}D)"
    )
    return f"""transform({top_features_col}, (item, above) -> struct(
        above + 1 AS driver_rank,
        {feature_name("item.place", names)} AS feature,
        rint(item.value * 1e6) / 1e6 + 0D AS shap_value,
        IF(item.value > 0, '{INCREASES_RISK}', '{DECREASES_RISK}') AS direction,
        int(100 * (abs(item.value) / {denominator}) + 0.5D) AS strength_pct))"""


def driver_summary(drivers: str, fallback: str = "") -> str:
    """List the drivers on one line in rank order with direction arrows, or return ``fallback`` if they are null."""
    arrow = f"IF(item.direction = '{INCREASES_RISK}', ' (↑)', ' (↓)')"
    labels = f"transform({drivers}, item -> concat(item.feature, {arrow}))"
    return f"coalesce(concat('{SUMMARY_OPENING}', array_join({labels}, ', ')), {text(fallback)})"
