"""Query plans for saving, loading and applying standalone scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import FeatureSpec
from lapsewatch.functions.numbers import cast_to_double
from lapsewatch.jobs import scorers
from lapsewatch.ml import load_scorer
from lapsewatch.operators.customers import PENDING, PROCESSED
from lapsewatch.plans.common import create_installation, output_schema
from lapsewatch.session import make_scratch_path, ensure_parallelism, struct_of
from lapsewatch.sources.installation import open_tables
from lapsewatch.streaming.scorers import score_into

ORDER_FEATURES = FeatureSpec.of(
    "o_orderkey",
    features=("o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"),
    categories=("o_orderstatus", "o_orderpriority"),
)

RECENT_DAYS = 365

_PREDICTION_SCHEMA = """model_version string, risk_score double, risk_tier string, anomaly_label int, is_anomaly boolean,
    summary string"""
_PREPARED_COLUMNS = {
    f"{name}_prepared": f"prepared[{index}]"
    for index, name in enumerate(ORDER_FEATURES.names)
}
_ATTRIBUTION_COLUMNS = {
    f"{name}_attribution": f"attributions[{index}]"
    for index, name in enumerate(ORDER_FEATURES.names)
}


@output_schema(f"id bigint, scored_as string, {_PREDICTION_SCHEMA}")
def export_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload the serving model, then score processed customers in batch and pending customers as a stream."""
    installation = create_installation(spark, data_dir)
    export_dir = make_scratch_path(spark, "export")
    scorers.export_serving_model(installation, f"{export_dir}/scorer")
    scorer = load_scorer(spark, f"{export_dir}/scorer")
    prediction_schema = struct_of(f"id bigint, {_PREDICTION_SCHEMA}")
    pending_stream = installation.existing.stream("raw_customers").filter(PENDING)
    score_into(
        scorer, pending_stream, f"{export_dir}/answers", prediction_schema.names
    ).awaitTermination()
    stream_scores_df = (
        spark.read.schema(prediction_schema)
        .parquet(f"{export_dir}/answers")
        .selectExpr("*", "'stream' AS scored_as")
    )
    batch_scores_df = scorer.transform(
        ensure_parallelism(
            installation.existing.read("raw_customers").filter(PROCESSED), "id"
        )
    )
    return batch_scores_df.selectExpr(
        *prediction_schema.names, "'table' AS scored_as"
    ).union(stream_scores_df)


@output_schema(
    f"""o_orderkey bigint, {", ".join(f"{name} double" for name in _PREPARED_COLUMNS)}, path_length double,
    anomaly_score double, anomaly_label int, base_score double, {", ".join(f"{name} double" for name in _ATTRIBUTION_COLUMNS)},
    adjusted_score double, risk_tier string, summary string"""
)
def custom_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and explain anomalous orders: fit a scorer on four columns, save it, then reload it to score the orders."""
    orders_df = open_tables(spark, data_dir).read_as_stored("orders")
    scorer_path = make_scratch_path(spark, "scorer")
    scorers.train_on_table(orders_df, ORDER_FEATURES, scorer_path, "orders")
    scorer = load_scorer(spark, scorer_path)
    scored_df = scorer.transform(
        ensure_parallelism(orders_df, ORDER_FEATURES.id_column)
    )
    return scored_df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in (_PREPARED_COLUMNS | _ATTRIBUTION_COLUMNS).items()
        ),
    )


@output_schema(
    """name string, is_feature boolean, ks_distance double, ks_band string, n_baseline bigint, n_current bigint,
    baseline_mean double, current_mean double"""
)
def custom_feature_drift(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Measure feature and score drift in the last ``days`` days of orders, using a model trained on earlier orders."""
    baseline_df, recent_df = _split_orders(
        open_tables(spark, data_dir).read_as_stored("orders"), days
    )
    scorers.train_on_table(
        baseline_df,
        ORDER_FEATURES,
        scorer_path := make_scratch_path(spark, "scorer"),
        "earlier",
    )
    return scorers.compute_scorer_drift(scorer_path, baseline_df, recent_df)


@output_schema(
    "o_orderkey bigint, old_score double, old_tier string, risk_score double, risk_tier string, summary string"
)
def custom_feature_refit(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each order's score and tier before and after refitting a scorer trained without the last ``days`` days."""
    orders_df = open_tables(spark, data_dir).read_as_stored("orders")
    scorers_dir = make_scratch_path(spark, "scorers")
    baseline_df, _ = _split_orders(orders_df, days)
    scorers.train_on_table(baseline_df, ORDER_FEATURES, f"{scorers_dir}/old", "earlier")
    scorers.refit_on_table(
        orders_df, f"{scorers_dir}/old", f"{scorers_dir}/new", "refitted"
    )
    old_scores_df = load_scorer(spark, f"{scorers_dir}/old").transform(
        ensure_parallelism(orders_df, ORDER_FEATURES.id_column)
    )
    select_exprs = (
        ORDER_FEATURES.id_column,
        *ORDER_FEATURES.names,
        "risk_score AS old_score",
        "risk_tier AS old_tier",
    )
    return load_scorer(spark, f"{scorers_dir}/new").transform(
        old_scores_df.selectExpr(*select_exprs)
    )


def _split_orders(orders_df: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split orders into baseline (earlier or undated) and recent (the ``days`` days ending on the latest order date)."""
    day_expr = cast_to_double("o_orderdate", dict(orders_df.dtypes)["o_orderdate"])
    (last_day,) = orders_df.selectExpr(f"coalesce(max({day_expr}), 0)").first()
    is_recent = f"({day_expr} > {int(last_day) - days}) IS TRUE"
    return orders_df.filter(f"NOT ({is_recent})"), orders_df.filter(is_recent)
