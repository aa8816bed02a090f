"""Conform, validate, profile and sample customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import MissingFeatures
from lapsewatch.features import FEATURES, TELECOM_SPEC, FeatureSpec
from lapsewatch.functions.literals import double, quote_identifier, text
from lapsewatch.functions.numbers import cast_to_double, finite_or_null, uniform
from lapsewatch.functions.validation import (
    parse_feature,
    invalid_feature_names,
    is_valid,
)
from lapsewatch.settings import SEED

PROCESSED = "is_processed = 1"
PENDING = "is_processed = 0"

# Possible values of a stored customer's ``origin`` column.
LOADED, PULLED = "'loaded'", "'pulled'"

_SKETCH_BITS = 14  # About 0.8% relative error on distinct counts
_SKETCH_ACCURACY = 4000
_MERGED_IDS = 1_000_000


def conform(customers: DataFrame, spec: FeatureSpec = TELECOM_SPEC) -> DataFrame:
    """Cast numeric features and normalize their missing values to null. Raise if a feature column is absent.

    An aliased feature is added under its alias as a string or double, leaving the source column unchanged.
    """
    spec.require(customers.columns)
    dtypes = {name.lower(): sql_type for name, sql_type in customers.dtypes}
    aliased_columns, cleaned_columns = {}, {}
    for feature in spec.features:
        column = feature.column
        if column not in dtypes:
            aliased_columns[column] = F.col(quote_identifier(feature.name))
            numeric_expr = cast_to_double(column, dtypes[feature.name.lower()])
            cleaned_columns[column] = F.expr(
                f"string({column})" if feature.is_category else numeric_expr
            )
        elif not feature.is_category and dtypes[column] == "string":
            cleaned_columns[column] = F.expr(parse_feature(feature, column))
        elif not feature.is_category and dtypes[column] in ("double", "float"):
            cleaned_columns[column] = F.expr(finite_or_null(column))
    return (
        customers.withColumns(aliased_columns) if aliased_columns else customers
    ).withColumns(cleaned_columns)


def to_processed_customers(table: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select only a table's id column (as ``id``) and conformed features, and mark every row as processed."""
    if spec.id_column.lower() not in map(str.lower, table.columns):
        raise MissingFeatures(f"the table lacks its id column {spec.id_column}")
    id_column = F.col(quote_identifier(spec.id_column)).alias("id")
    return conform(table, spec).select(
        id_column, *spec.columns, F.lit(1).alias("is_processed")
    )


def validate(customers: DataFrame) -> DataFrame:
    """Add ``bad_features``, ``n_bad`` and ``is_valid``. Validation is per feature, with no cross-column checks."""
    return (
        conform(customers)
        .selectExpr("*", f"{invalid_feature_names(FEATURES)} AS bad_features")
        .selectExpr(
            "*",
            "IF(bad_features = '', 0, size(split(bad_features, ','))) AS n_bad",
            "bad_features = '' AS is_valid",
        )
    )


def get_invalid_customers(customers: DataFrame) -> DataFrame:
    """Return the rows that fail ``validate``, rebalanced into few partitions.

    Rows are filtered first so that failure reasons are computed only for invalid rows.
    """
    invalid_df = conform(customers).filter(
        f"NOT ({' AND '.join(map(is_valid, FEATURES))})"
    )
    return validate(invalid_df.hint("rebalance"))


def apply_processed_marks(
    customers: DataFrame, processed_ids_df: DataFrame
) -> DataFrame:
    """Mark customers in ``processed_ids_df`` as processed. Its ids must be unique; only pending rows are joined."""
    updated_df = customers.filter(PENDING).join(
        processed_ids_df.selectExpr("id", "1 AS marked"), "id", "left"
    )
    updated_df = updated_df.withColumn(
        "is_processed", F.expr("coalesce(marked, 0)")
    ).drop("marked")
    return customers.filter(PROCESSED).unionByName(updated_df)


def apply_latest_flags(customers: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Update ``is_processed`` from each customer's latest record by ``step`` in ``flags_df``, if there is one."""
    latest_flags_df = flags_df.groupBy("id").agg(
        F.max_by("is_processed", "step").alias("last_flag")
    )
    updated_df = customers.join(latest_flags_df, "id", "left").withColumn(
        "is_processed", F.coalesce("last_flag", "is_processed")
    )
    return updated_df.drop("last_flag")


def find_window_start(customers: DataFrame, size: int) -> tuple[int | None, int]:
    """Return the minimum and count of the top ``size`` ids. Filtering on that minimum lets a scan skip older rows.

    A plain top-k would send ``size`` ids from every partition to one task. For tables with many partitions, approximate
    percentiles first prune ids guaranteed to be below the window, with about 0.1% of them remaining after each pass.
    """
    ids_df = customers.select("id")
    if ids_df.rdd.getNumPartitions() * size > _MERGED_IDS:
        while (count := ids_df.count()) > size + _MERGED_IDS:
            safe_quantile = double(max(0, 1 - size / count - 2 / _SKETCH_ACCURACY))
            (lower_bound,) = ids_df.selectExpr(
                f"percentile_approx(id, {safe_quantile}, {_SKETCH_ACCURACY})"
            ).first()
            ids_df = ids_df.filter(f"id >= {lower_bound}")
    return tuple(
        ids_df.orderBy(F.desc("id"))
        .limit(size)
        .selectExpr("min(id)", "count(*)")
        .first()
    )


def sample(
    customers: DataFrame, fraction: float, salt: str, seed: int = SEED
) -> DataFrame:
    """Sample about ``fraction`` of the customers by id hash, independently of row order and partitioning."""
    return customers.filter(f"{uniform(seed, text(salt), 'id')} < {double(fraction)}")


def profile_features(customers: DataFrame) -> DataFrame:
    """Compute each feature's exact null and non-null counts and approximate distinct count and median in one pass."""
    stat_exprs = []
    for feature in FEATURES:
        column = feature.column
        sketch_expr = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        median_expr = (
            "NULL"
            if feature.is_category
            else f"percentile_approx({column}, 0.5, {_SKETCH_ACCURACY})"
        )
        stat_exprs.append(
            f"""struct({text(feature.name)} AS feature, count(*) - count({column}) AS n_missing,
            count({column}) AS n_present, hll_sketch_estimate({sketch_expr}) AS n_distinct, double({median_expr}) AS median)"""
        )
    return (
        conform(customers)
        .selectExpr(f"array({', '.join(stat_exprs)}) AS figures")
        .selectExpr("inline_outer(figures)")
    )
