"""Query plans for training, saving and evaluating models."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import NothingToDo
from lapsewatch.features import DOUBLE_FEATURES_DDL
from lapsewatch.jobs import daily, evaluation, segments, training
from lapsewatch.operators import backtests, registry, run_history
from lapsewatch.operators.customers import PENDING, PROCESSED, find_window_start
from lapsewatch.operators.forests import explode_nodes
from lapsewatch.operators.scoring import RiskModel
from lapsewatch.operators.training import fit_preparation_and_forests
from lapsewatch.plans.common import (
    AS_OF,
    create_empty_installation,
    create_installation,
    output_schema,
)
from lapsewatch.schemas import THRESHOLDS
from lapsewatch.session import run_concurrently, create_local_df
from lapsewatch.settings import HealthLimits
from lapsewatch.sources.installation import Installation, open_tables

RUN_METRIC_FIELDS = """mean_anomaly_score double, std_anomaly_score double, anomaly_rate_pct double, ks_distance double,
    trend_score double, status string"""

_SCORE_LIMIT_FIELDS = "cutoff double, global_min double, global_max double"
_EVALUATION_SCHEMA = f"model_version string, total_records_scored bigint, {RUN_METRIC_FIELDS}, active_version string"
_QUANTILE_DRIFT_SCHEMA = f"""model_version string, baseline_run_id bigint, n_quantiles int, total_records_scored bigint,
    {RUN_METRIC_FIELDS}, active_version string, repeat_ks_distance double"""
_DAILY_REPORT_SCHEMA = f"""model_version string, new_records bigint, trained_on_records bigint, total_records_scored bigint,
    {THRESHOLDS}, {RUN_METRIC_FIELDS}, active_version string, pending_after bigint"""


@output_schema(
    "tree int, node int, depth int, feature string, threshold double, n_rows int"
)
def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the processed customers and return its nodes."""
    _, forests = fit_preparation_and_forests(
        open_tables(spark, data_dir).customers.filter(PROCESSED)
    )
    return explode_nodes(forests)


@output_schema(
    f"id bigint, model_version string, trained_on_records bigint, anomaly_score double, anomaly_label int, {_SCORE_LIMIT_FIELDS}"
)
def train_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and activate a model from scratch, and score its training customers with the saved package."""
    installation = create_installation(spark, data_dir)
    plan = training.train(installation, full=True)
    if plan is None:
        raise NothingToDo("there are no customers to train on")
    scored_df = _score_with_limits(
        installation.customers.read().filter(PROCESSED), installation.serving_model()
    )
    return scored_df.withColumn("trained_on_records", F.lit(plan.trained_on_records))


@output_schema(
    "id bigint, is_processed int, was_pending boolean, in_window boolean, model_version string, anomaly_score double,"
    + _SCORE_LIMIT_FIELDS
)
def train_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the serving model on the latest customers, mark pending ones as processed, and rescore all customers."""
    installation = create_installation(spark, data_dir)
    plan = _require_refit(training.train(installation))
    customers_df = installation.customers.read()
    window_start_id, _ = find_window_start(customers_df, plan.trained_on_records)
    scored_df = _score_with_limits(customers_df, installation.serving_model())
    return scored_df.selectExpr(
        "*", "arrived_pending AS was_pending", f"id >= {window_start_id} AS in_window"
    )


@output_schema(_EVALUATION_SCHEMA)
def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on all processed customers, log the run, raise alerts, and roll back if degraded."""
    installation = create_installation(spark, data_dir)
    run = evaluation.evaluate(installation, "evaluation")
    return create_local_df(
        spark,
        [{**run.asDict(), "active_version": _get_active_version(installation)}],
        _EVALUATION_SCHEMA,
    )


@output_schema(_QUANTILE_DRIFT_SCHEMA)
def quantile_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Like ``evaluate_model``, but measure drift against the previous run's stored score quantiles.

    ``repeat_ks_distance`` compares the same scores with the new run's own quantiles, so it should be close to zero.
    """
    installation = create_installation(spark, data_dir)
    limits = HealthLimits(drift_from_quantiles=True)
    model, previous_run = run_concurrently(
        spark,
        installation.serving_model,
        run_history.get_latest_runs(installation.runs.read(), 1).first,
    )
    scores_df = evaluation.score_processed(installation, model)
    evaluation.log_run(installation, model, scores_df, "evaluation", limits, now)
    run = evaluation.handle_run_status(installation, "evaluation", limits)
    n_quantiles, (_, repeat_ks_distance), active_version = run_concurrently(
        spark,
        lambda: (
            evaluation.load_run_quantiles(installation, previous_run.run_id).count()
            if previous_run
            else 0
        ),
        lambda: evaluation.compute_ks_from_quantiles(
            scores_df, evaluation.load_run_quantiles(installation, run.run_id)
        ),
        lambda: _get_active_version(installation),
    )
    drift_fields = {
        "baseline_run_id": previous_run and previous_run.run_id,
        "n_quantiles": n_quantiles,
        "repeat_ks_distance": repeat_ks_distance,
    }
    return create_local_df(
        spark,
        [{**run.asDict(), **drift_fields, "active_version": active_version}],
        _QUANTILE_DRIFT_SCHEMA,
    )


@output_schema(_DAILY_REPORT_SCHEMA)
def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on an existing installation: refit, calibrate tiers, evaluate, alert and roll back if needed."""
    installation = create_installation(spark, data_dir)
    report = daily.run_daily(installation)
    _require_refit(report and report.plan)
    post_run_state = {
        "active_version": _get_active_version(installation),
        "pending_after": _count_pending(installation),
    }
    row = {**report.tiers.as_columns(), **report.run.asDict(), **post_run_state}
    return create_local_df(spark, [row], _DAILY_REPORT_SCHEMA)


@output_schema(
    f"snapshot_date date, id bigint, model_version string, {DOUBLE_FEATURES_DDL}"
)
def training_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the feature snapshots written by daily jobs on two consecutive days and a full retrain on the third.

    The second job has no pending customers, so it creates neither a model version nor a snapshot.
    """
    installation = create_installation(spark, data_dir)
    installation.serving_model()
    for day_offset in (0, 1):
        daily.run_daily(installation, now=now + timedelta(days=day_offset))
    training.train(installation, full=True, now=now + timedelta(days=2))
    return installation.snapshots.read().join(
        F.broadcast(installation.snapshots.versions()), "snapshot_date"
    )


@output_schema(
    f"model_version string, total_records_scored bigint, pending_after bigint, {RUN_METRIC_FIELDS}"
)
def cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fresh installation's run log after loading the uploads and running two daily jobs, the second a no-op."""
    installation = create_empty_installation(spark)
    daily.bootstrap_installation(
        installation, open_tables(spark, data_dir).read("upload_lines")
    )
    daily.run_daily(installation)
    return installation.runs.read().withColumn(
        "pending_after", F.lit(_count_pending(installation))
    )


@output_schema(
    """model_version string, tree int, node int, depth int, n_rows int, feature string, threshold double,
    feature_mean double, feature_scale double, n_classes int, leaf_length double, global_min double,
    global_max double"""
)
def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all model packages as tables, read them back, and return each node with its preprocessing parameters."""
    model_store = create_empty_installation(spark).models
    model_store.save_tables(open_tables(spark, data_dir).packages, "packages")
    return model_store.read_batch("packages").describe_nodes()


@output_schema(
    "id bigint, market_id bigint, anomaly_score double, anomaly_label int, base_score double"
)
def market_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one forest per market, and score each customer with its market's forest."""
    return segments.train_market_models(create_installation(spark, data_dir), "markets")


@output_schema(
    """arrival_date date, trained_on_records bigint, first_id bigint, last_id bigint, n_scored bigint, cutoff double,
    mean_anomaly_score double, anomaly_rate_pct double"""
)
def walk_forward_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily refits by scoring each day's new customers with a forest trained only on earlier customers."""
    customers_df, model = open_tables(spark, data_dir).customers_and_model()
    return backtests.run_walk_forward_backtest(customers_df, model.preparation)


@output_schema("id bigint, mean_score double, std_score double, n_flagged int")
def forest_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the processed customers with five independent forests to distinguish stable anomalies from random noise."""
    return backtests.compute_seed_stability(
        open_tables(spark, data_dir).customers.filter(PROCESSED)
    )


def _require_refit(plan: training.TrainingPlan | None) -> training.TrainingPlan:
    if plan is None:
        raise NothingToDo("no customers are pending")
    if plan.parent is None:
        raise NothingToDo(
            f"no model was serving, so {plan.version} was trained from scratch instead"
        )
    return plan


def _score_with_limits(customers_df: DataFrame, model: RiskModel) -> DataFrame:
    limit_columns = {
        name: F.lit(getattr(model, name))
        for name in ("cutoff", "global_min", "global_max")
    }
    return model.score(customers_df).withColumns(
        {**limit_columns, "model_version": F.lit(model.version)}
    )


def _get_active_version(installation: Installation) -> str:
    return registry.active_version(installation.registry.read())


def _count_pending(installation: Installation) -> int:
    return installation.customers.read().filter(PENDING).count()
