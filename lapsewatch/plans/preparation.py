"""Feature profiling and preprocessing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import FEATURES
from lapsewatch.jobs import preparing
from lapsewatch.operators import preparation
from lapsewatch.operators.customers import PENDING, PROCESSED, profile_features
from lapsewatch.plans.common import AS_OF, create_installation, output_schema
from lapsewatch.schemas import FEATURE_MATRIX
from lapsewatch.session import create_local_df
from lapsewatch.sources.installation import open_tables

_FILLED_FEATURES_SCHEMA = ", ".join(
    f"{feature.column} {'string' if feature.is_category else 'double'}"
    for feature in FEATURES
)
_SCALER_SCHEMA = (
    "feature string, feature_no int, fill_value double, mean double, scale double"
)


@output_schema(FEATURE_MATRIX)
def preprocess_full(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit imputation, encoding and scaling on processed customers, then save the parameters and a feature snapshot."""
    installation = create_installation(spark, data_dir)
    preparing.fit_and_snapshot(installation, now.date())
    return installation.snapshots.read()


@output_schema(FEATURE_MATRIX)
def preprocess_pending(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Snapshot the pending customers' features using the serving model's preprocessing, without refitting."""
    installation = create_installation(spark, data_dir)
    preparing.write_feature_snapshot(installation, now.date())
    return installation.snapshots.read()


@output_schema(f"snapshot_date date, {FEATURE_MATRIX}")
def feature_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write four snapshots over eight days and return those retained.

    The first snapshot expires and the fourth overwrites the third.
    """
    installation = create_installation(spark, data_dir)
    for days_ago, state_filter in (
        (8, PROCESSED),
        (7, PENDING),
        (1, PENDING),
        (1, PROCESSED),
    ):
        preparing.write_feature_snapshot(
            installation, now.date() - timedelta(days=days_ago), state_filter
        )
    return installation.snapshots.read()


@output_schema(f"id bigint, {_FILLED_FEATURES_SCHEMA}, n_filled int")
def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer values with the median for numeric features and ``Unknown`` for categorical ones."""
    return preparation.fill_missing(open_tables(spark, data_dir).customers)


@output_schema("feature string, category_value string, code int, n_customers bigint")
def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer code to each categorical value found in the processed customers."""
    return preparation.fit_vocabulary(
        open_tables(spark, data_dir).customers.filter(PROCESSED)
    )


@output_schema(_SCALER_SCHEMA)
def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fill value, mean and scale used to standardise each feature on the processed customers."""
    feature_fits = preparation.fit_preparation(
        open_tables(spark, data_dir).customers.filter(PROCESSED)
    ).fits
    rows = [
        {
            "feature": fit.name,
            "feature_no": feature_no,
            "fill_value": fit.median,
            "mean": fit.mean,
            "scale": fit.scale,
        }
        for feature_no, fit in enumerate(feature_fits, start=1)
    ]
    return create_local_df(spark, rows, _SCALER_SCHEMA)


@output_schema(
    "feature string, category_value string, n_customers bigint, n_pending bigint, first_seen timestamp_ntz"
)
def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categorical values outside the serving model's vocabulary. If there are many, a full retrain is needed."""
    customers, model = open_tables(spark, data_dir).customers_and_model()
    return model.preparation.unseen(customers)


@output_schema(
    "feature string, n_missing bigint, n_present bigint, n_distinct bigint, median double"
)
def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in one pass before fitting: null count, plus approximate distinct count and median."""
    return profile_features(open_tables(spark, data_dir).customers)
