"""Feature preprocessing (imputation, categorical encoding and scaling), fitted once and reused on any customers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import NoCustomersError
from lapsewatch.features import (
    CATEGORIES,
    FEATURE_COLUMNS,
    NUMERICS,
    TELECOM_SPEC,
    UNKNOWN,
    Feature,
    FeatureSpec,
)
from lapsewatch.functions.literals import double, text, string_literals
from lapsewatch.functions.validation import coalesce_unknown
from lapsewatch.operators.customers import PENDING, conform
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.ordered import with_running_totals
from lapsewatch.operators.percentiles import compute_exact_percentiles
from lapsewatch.session import checkpoint, run_concurrently, create_local_df

UNSEEN_CODE = -1

# Vocabularies within these limits are inlined in the query plan. Larger ones are joined as lookup tables.
INLINE_CLASSES = 1024
INLINE_BYTES = 65_536

_FIXED_POINT_SCALE = 2**58
_KNOWN_CATEGORY_VALUES = sorted(
    {UNKNOWN, *(value for feature in CATEGORIES for value in feature.domain)}
)


def is_inline(value: str, n_classes: str, n_bytes: str) -> str:
    """Return a SQL predicate for the entries to inline: all of a small vocabulary, or a large one's known values."""
    return f"({n_classes} <= {INLINE_CLASSES} AND {n_bytes} <= {INLINE_BYTES} OR {value} IN ({string_literals(_KNOWN_CATEGORY_VALUES)}))"


@dataclass(frozen=True)
class FeatureFit:
    """Fitted parameters for one feature. ``codes`` holds the inlined subset of its ``n_classes`` category values."""

    feature: Feature
    mean: float
    scale: float
    median: float | None = None
    n_classes: int = 0
    codes: Mapping[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.feature.name

    @property
    def is_long(self) -> bool:
        return len(self.codes) < self.n_classes

    def inline_value(self) -> str:
        """Return a SQL expression for the prepared feature value, treating categories not in ``codes`` as unseen."""
        if not self.feature.is_category:
            return self.scaled(
                f"coalesce({self.feature.column}, {double(self.median)})"
            )
        return f"coalesce({self.known_value()}, {double((UNSEEN_CODE - self.mean) / self.scale)})"

    def known_value(self) -> str:
        """Return a SQL expression that maps categories in ``codes`` to their prepared values and all others to null.

        Pre-scaling the codes keeps the generated code for all features small enough for the JVM to compile.
        Map lookups are linear scans, so values in the feature's domain come first.
        """
        entries = sorted(
            self.codes.items(), key=lambda entry: entry[0] not in self.feature.domain
        )
        map_args = ", ".join(
            f"{text(value)}, {double((code - self.mean) / self.scale)}"
            for value, code in entries
        )
        return (
            f"try_element_at(map({map_args}), {coalesce_unknown(self.feature.column)})"
            if entries
            else "NULL"
        )

    def scaled(self, value: str) -> str:
        return f"({value} - {double(self.mean)}) / {double(self.scale)}"


@dataclass(frozen=True, eq=False)
class Preparation:
    """A fitted preprocessor: feature fits in spec order and the full ``feature, category_value, code`` vocabulary."""

    fits: tuple[FeatureFit, ...]
    vocabulary: DataFrame
    spec: FeatureSpec = TELECOM_SPEC

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add a ``prepared`` array column with each customer's preprocessed values, in feature order."""
        df, (feature_exprs,) = build_feature_exprs(customers, [self])
        helper_cols = [
            expr for expr, fit in zip(feature_exprs, self.fits) if fit.is_long
        ]
        alias_cols = [feature.alias for feature in self.spec.features if feature.alias]
        return df.withColumn(
            "prepared", F.expr(f"array({', '.join(feature_exprs)})")
        ).drop(*helper_cols, *alias_cols)

    def matrix(
        self, customers: DataFrame, passthrough_cols: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return ``passthrough_cols`` and one column of prepared values per feature."""
        df, (feature_exprs,) = build_feature_exprs(customers, [self])
        return df.selectExpr(
            *passthrough_cols,
            *(
                f"{expr} AS {column}"
                for expr, column in zip(feature_exprs, self.spec.columns)
            ),
        )

    def unseen(self, customers: DataFrame) -> DataFrame:
        """Return out-of-vocabulary category values (encoded as -1) with customer counts and first-seen timestamps."""
        candidate_exprs = {
            fit.name: f"IF({fit.known_value()} IS NULL, {coalesce_unknown(fit.feature.column)}, NULL)"
            for fit in self.fits
            if fit.feature.is_category
        }
        return (
            _unpivot(customers, candidate_exprs, "is_processed", "created_at")
            .filter("category_value IS NOT NULL")
            .groupBy("feature", "category_value")
            .agg(
                F.count("*").alias("n_customers"),
                F.count_if(F.expr(PENDING)).alias("n_pending"),
                F.min("created_at").alias("first_seen"),
            )
            .join(self.vocabulary, ["feature", "category_value"], "left_anti")
        )


def build_feature_exprs(
    customers: DataFrame, preparations: Sequence[Preparation]
) -> tuple[DataFrame, list[list[str]]]:
    """Return the customers with any required helper columns, and each preparation's SQL feature expressions.

    Only rows with a rare value from a large vocabulary are joined to it; all other rows skip the join.
    """
    customers = reduce(
        conform,
        dict.fromkeys(preparation.spec for preparation in preparations),
        customers,
    )
    feature_exprs, long_vocabularies = [], {}
    for index, preparation in enumerate(preparations):
        helper_cols = {
            fit.name: f"_{fit.feature.column}_{index}"
            for fit in preparation.fits
            if fit.is_long
        }
        feature_exprs.append(
            [
                helper_cols.get(fit.name) or fit.inline_value()
                for fit in preparation.fits
            ]
        )
        long_vocabularies.update(
            {
                helper_cols[fit.name]: (fit, preparation.vocabulary)
                for fit in preparation.fits
                if fit.is_long
            }
        )
    return (
        _join_long_vocabularies(customers, long_vocabularies)
        if long_vocabularies
        else customers
    ), feature_exprs


def feature_columns(values: str) -> list[str]:
    """Return SQL expressions that expand a feature array into one named column per feature."""
    return [
        f"{values}[{index}] AS {column}" for index, column in enumerate(FEATURE_COLUMNS)
    ]


def fit_preparation(
    customers: DataFrame, spec: FeatureSpec = TELECOM_SPEC
) -> Preparation:
    """Fit medians, vocabularies, means and population standard deviations.

    Raises ``NoCustomersError`` if ``customers`` is empty.
    """
    customers = conform(customers, spec)
    numeric_fits, (categorical_fits, vocabulary_df) = run_concurrently(
        customers.sparkSession,
        lambda: _fit_numerics(customers, spec.numerics),
        lambda: _fit_categories(customers, spec.categories),
    )
    fits_by_name = {fit.name: fit for fit in numeric_fits + categorical_fits}
    return Preparation(
        tuple(fits_by_name[name] for name in spec.names), vocabulary_df, spec
    )


def fit_vocabulary(
    customers: DataFrame, categories: Sequence[Feature] = CATEGORIES
) -> DataFrame:
    """Assign zero-based codes to each categorical feature's distinct values in code-point order.

    Nulls are treated as ``Unknown``. Each row also has its feature's vocabulary size as ``n_classes`` and ``n_bytes``.
    """
    counts_df = (
        _unpivot(
            customers,
            {feature.name: coalesce_unknown(feature.column) for feature in categories},
        )
        .groupBy("feature", "category_value")
        .agg(F.count("*").alias("n_customers"))
        .selectExpr("*", "1 AS classes", "octet_length(category_value) AS bytes")
    )
    return with_running_totals(
        counts_df, ["feature"], ["category_value"], ["classes", "bytes"]
    ).selectExpr(
        "feature",
        "category_value",
        "int(classes_upto - 1) AS code",
        "n_customers",
        "classes_total AS n_classes",
        "bytes_total AS n_bytes",
    )


def fill_missing(customers: DataFrame) -> DataFrame:
    """Impute numeric nulls with the exact column median and categorical nulls with ``Unknown``; add ``n_filled``."""
    customers = conform(customers)
    impute_exprs = {
        feature.column: coalesce_unknown(feature.column) for feature in CATEGORIES
    }
    for feature, (_, median, _) in _compute_numeric_ranges(customers, NUMERICS).items():
        impute_exprs[feature.column] = f"coalesce({feature.column}, {double(median)})"
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in FEATURE_COLUMNS)
    return customers.withColumn("n_filled", F.expr(null_count_expr)).withColumns(
        {c: F.expr(v) for c, v in impute_exprs.items()}
    )


def _join_long_vocabularies(
    customers: DataFrame, vocabularies: Mapping[str, tuple[FeatureFit, DataFrame]]
) -> DataFrame:
    """Add a column of prepared values for each entry in ``vocabularies``, named after the entry's key."""
    join_keys = {
        f"{name}_key": coalesce_unknown(fit.feature.column)
        for name, (fit, _) in vocabularies.items()
    }
    all_known_expr = " AND ".join(
        f"{expr} IN ({string_literals(_KNOWN_CATEGORY_VALUES)})"
        for expr in dict.fromkeys(join_keys.values())
    )
    lookup_tables = [
        vocabulary_df.filter(f"feature = {text(fit.name)}").selectExpr(
            f"category_value AS {name}_key", f"code AS {name}"
        )
        for name, (fit, vocabulary_df) in vocabularies.items()
    ]
    rare_df = customers.filter(f"NOT ({all_known_expr})").withColumns(
        {key: F.expr(expr) for key, expr in join_keys.items()}
    )
    rare_df = join_lookup_tables(
        rare_df, lookup_tables, ["id"] if "id" in rare_df.columns else customers.columns
    ).drop(*join_keys)
    lookup_exprs = {
        name: F.expr(fit.scaled(f"coalesce({name}, {UNSEEN_CODE})"))
        for name, (fit, _) in vocabularies.items()
    }
    inline_exprs = {
        name: F.expr(fit.inline_value()) for name, (fit, _) in vocabularies.items()
    }
    return (
        customers.filter(all_known_expr)
        .withColumns(inline_exprs)
        .unionByName(rare_df.withColumns(lookup_exprs))
    )


def _unpivot(
    customers: DataFrame, values: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    stack_args = ", ".join(f"{text(name)}, {value}" for name, value in values.items())
    return customers.selectExpr(
        *passthrough_cols,
        f"stack({len(values)}, {stack_args}) AS (feature, category_value)",
    )


def _compute_numeric_ranges(
    customers: DataFrame, numeric_features: Sequence[Feature]
) -> dict[Feature, tuple[float, ...]]:
    """Return each numeric feature's minimum, median and maximum, or zeros if it has no non-null values."""
    results = (
        compute_exact_percentiles(
            customers, [feature.column for feature in numeric_features], (0, 50, 100)
        )
        if numeric_features
        else []
    )
    return {
        feature: percentiles.values or (0.0, 0.0, 0.0)
        for feature, percentiles in zip(numeric_features, results)
    }


def _fit_numerics(
    customers: DataFrame, numeric_features: Sequence[Feature]
) -> list[FeatureFit]:
    """Fit the median, mean and scale of each numeric feature.

    Moments are summed in fixed point, so results are bitwise identical regardless of row order or partitioning.
    Values are centered on the median and scaled by a power of two based on their range, so outliers cannot overflow.
    """
    ranges = _compute_numeric_ranges(customers, numeric_features)
    scale_factors, moment_exprs = {}, []
    for feature, (low, median, high) in ranges.items():
        scale_factors[feature] = math.ldexp(
            0.5, math.frexp(high / 2 - low / 2 or 1.0)[1]
        )
        centered_expr = f"coalesce({feature.column} / {double(scale_factors[feature])} - {double(median / scale_factors[feature])}, 0)"
        moment_exprs.append(
            f"array({_fixed_point_sum(centered_expr)}, {_fixed_point_sum(f'{centered_expr} * {centered_expr}')})"
        )
    n_customers, *moment_sums = customers.selectExpr("count(*)", *moment_exprs).first()
    if not n_customers:
        raise NoCustomersError("there are no customers to fit on")
    fits = []
    for (feature, (_, median, _)), (total, sum_of_squares) in zip(
        ranges.items(), moment_sums
    ):
        mean, stddev = _compute_mean_and_stddev(
            n_customers * _FIXED_POINT_SCALE, int(total), int(sum_of_squares)
        )
        fits.append(
            FeatureFit(
                feature,
                median + mean * scale_factors[feature],
                stddev * scale_factors[feature] or 1.0,
                median,
            )
        )
    return fits


def _fit_categories(
    customers: DataFrame, categories: Sequence[Feature]
) -> tuple[list[FeatureFit], DataFrame]:
    """Fit the categorical features, deriving the codes' moments from vocabulary counts to avoid a second scan."""
    if not categories:
        return [], create_local_df(
            customers.sparkSession,
            [],
            "feature string, category_value string, code int",
        )
    features_by_name = {feature.name: feature for feature in categories}
    vocabulary_df = checkpoint(fit_vocabulary(customers, categories))
    is_inline_expr = is_inline("category_value", "n_classes", "n_bytes")
    summary_df = vocabulary_df.groupBy("feature").agg(
        F.count("*"),
        F.sum("n_customers"),
        F.expr("sum(CAST(n_customers AS DECIMAL(38)) * code)"),
        F.expr("sum(CAST(n_customers AS DECIMAL(38)) * code * code)"),
        F.expr(
            f"collect_list(IF({is_inline_expr}, struct(category_value, code), NULL))"
        ),
    )
    fits = []
    for (
        name,
        n_classes,
        n_customers,
        total,
        sum_of_squares,
        codes,
    ) in summary_df.collect():
        mean, stddev = _compute_mean_and_stddev(
            n_customers, int(total), int(sum_of_squares)
        )
        fits.append(
            FeatureFit(
                features_by_name[name],
                mean,
                stddev or 1.0,
                None,
                n_classes,
                dict(sorted(codes)),
            )
        )
    return fits, vocabulary_df.select("feature", "category_value", "code")


def _fixed_point_sum(value: str) -> str:
    return f"sum(CAST(bigint({value} * {_FIXED_POINT_SCALE}D) AS DECIMAL(28)))"


def _compute_mean_and_stddev(
    count: int, total: int, sum_of_squares: int
) -> tuple[float, float]:
    return total / count, math.sqrt((count * sum_of_squares - total**2) / count**2)
