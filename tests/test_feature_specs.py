"""Test models trained on non-customer tables with custom feature specs."""

from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lapsewatch.errors import MissingFeatures, UnusableIds
from lapsewatch.features import FeatureSpec
from lapsewatch.ml import FeaturePreparation, RiskScorer
from lapsewatch.operators import preparation
from lapsewatch.operators.customers import to_processed_customers
from lapsewatch.operators.training import fit_table
from lapsewatch.plans.scorers import ORDER_FEATURES, custom_feature_model
from lapsewatch.plans.scorers_sql import PREPARED_ORDERS
from lapsewatch.session import checkpoint
from lapsewatch.settings import ForestSettings
from lapsewatch.sources.models import ModelStore
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rank_correlation,
    collect_rows,
)


@pytest.fixture(scope="module")
def orders(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/orders.parquet")


def test_order_scores_agree_with_reference_forest(spark, small_dir):
    scored_df = checkpoint(custom_feature_model(spark, small_dir))
    assert_matches_sql(scored_df, small_dir, PREPARED_ORDERS)
    scored_pdf = scored_df.toPandas().set_index("o_orderkey")
    prepared, attributions = (
        scored_pdf.filter(like=suffix).to_numpy()
        for suffix in ("_prepared", "_attribution")
    )
    background_idx = scored_pdf.index.get_indexer(
        brute_force.sample_background_ids(scored_pdf.index)
    )
    path_lengths = scored_pdf.path_length.to_numpy()
    assert attributions.sum(axis=1) == pytest.approx(
        path_lengths[background_idx].mean() - path_lengths
    )

    reference_forest = brute_force.grow_forest(prepared, seed=1)
    reference_scores = brute_force.anomaly_scores(reference_forest, prepared)
    assert rank_correlation(reference_scores, scored_pdf.anomaly_score) > 0.8
    assert np.abs(reference_scores - scored_pdf.anomaly_score).mean() < 0.025
    reference_attributions = brute_force.attributions(
        reference_forest, prepared[:30], prepared[background_idx]
    )
    assert (
        np.corrcoef(reference_attributions.ravel(), attributions[:30].ravel())[0, 1]
        > 0.8
    )

    thresholds = np.percentile(scored_pdf.adjusted_score, [70, 90, 98])
    tiers = np.array(["Low", "Medium", "High", "Critical"])[
        np.searchsorted(thresholds, scored_pdf.adjusted_score, "right")
    ]
    assert list(scored_pdf.risk_tier) == list(tiers)
    for summary, values in zip(scored_pdf.summary, attributions):
        ranked = sorted(
            zip(ORDER_FEATURES.names, values), key=lambda driver: -abs(driver[1])
        )
        assert summary == "Risk driven by: " + ", ".join(
            f"{name} ({'↑' if v > 0 else '↓'})" for name, v in ranked
        )


def test_edge_case_orders_match_brute_force_scores_and_shapley_values(orders):
    params = {"idCol": "o_orderkey", "featureCols": list(ORDER_FEATURES.names)}
    scorer = RiskScorer(
        **params, categoryCols=["o_orderstatus", "o_orderpriority"], numTrees=5
    ).fit(orders)
    scored_pdf = scorer.transform(orders).toPandas().set_index("o_orderkey")
    prepared = np.stack(scored_pdf.prepared)
    nodes = brute_force.nodes_to_records(scorer.stages[1].model.nodes)
    background = prepared[
        scored_pdf.index.get_indexer(
            brute_force.sample_background_ids(scored_pdf.index)
        )
    ]
    assert scored_pdf.anomaly_score.to_numpy() == pytest.approx(
        brute_force.anomaly_scores(nodes, prepared)
    )
    assert np.stack(scored_pdf.attributions) == pytest.approx(
        brute_force.attributions(nodes, prepared, background)
    )


def test_saved_model_preserves_feature_spec_and_is_independent_of_row_order(
    spark, orders, awkward_dir, tmp_path
):
    settings = ForestSettings(n_trees=5)
    ModelStore(spark, str(tmp_path)).save(
        fit_table(orders, ORDER_FEATURES, "orders", settings), "first"
    )
    loaded = ModelStore(spark, str(tmp_path)).load("orders")
    assert loaded.spec == ORDER_FEATURES
    refitted = fit_table(
        orders.orderBy("o_totalprice").repartition(3),
        ORDER_FEATURES,
        "orders",
        settings,
    )
    compare_cols = ("o_orderkey", "prepared", "base_score", "anomaly_label")
    assert_same_rows(
        *(
            collect_rows(model.score(orders).select(*compare_cols))
            for model in (loaded, refitted)
        ),
        tolerance=0,
    )
    matrix_df = loaded.preparation.matrix(orders, ["o_orderkey"])
    renamed_df = matrix_df.toDF(
        "o_orderkey", *(f"{name}_prepared" for name in ORDER_FEATURES.names)
    )
    assert_matches_sql(renamed_df, awkward_dir, PREPARED_ORDERS)


def test_primitive_types_are_cast_to_numeric_or_categorical(spark, tmp_path):
    before_epoch = datetime(1969, 12, 31, 23, 59)
    columns = {
        "key": [1, 2],
        "day": [date(1970, 1, 3), None],
        "clock": [before_epoch, datetime(1970, 1, 2, 1)],
        "instant": [
            before_epoch.replace(tzinfo=timezone.utc),
            datetime(1970, 1, 2, 1, tzinfo=timezone.utc),
        ],
        "text": [" 1e3", "1d"],
        "money": [Decimal("2.50"), None],
        "flag": [True, False],
        "ratio": [float("inf"), 0.5],
        "code": [7, None],
    }
    pq.write_table(pa.table(columns), tmp_path / "table.parquet")
    input_df = spark.read.parquet(f"{tmp_path}/table.parquet")
    conformed_df = to_processed_customers(
        input_df, FeatureSpec.of("key", list(columns)[1:], ["code"])
    )
    assert sorted(map(tuple, conformed_df.collect())) == [
        (1, 2, -1, -1, 1000, 2.5, 1, None, "7", 1),
        (2, None, 1, 1, None, None, 0, 0.5, None, 1),
    ]


def test_categorical_only_features_with_vocabulary_too_large_to_inline(
    orders, monkeypatch
):
    params = {
        "idCol": "o_orderkey",
        "featureCols": ["o_orderpriority"],
        "categoryCols": ["o_orderpriority"],
    }
    inline_df = FeaturePreparation(**params).fit(orders).transform(orders)
    monkeypatch.setattr(preparation, "INLINE_CLASSES", 1)
    joined_df = FeaturePreparation(**params).fit(orders).transform(orders)
    assert joined_df.columns == inline_df.columns == [*orders.columns, "prepared"]
    assert_same_rows(
        *(
            collect_rows(df.selectExpr("o_orderkey", "prepared[0] AS value"))
            for df in (joined_df, inline_df)
        )
    )


def test_invalid_specs_and_tables_are_rejected_before_fitting(orders):
    for features, categories in [([], []), (["a", "A"], []), (["a"], ["b"])]:
        with pytest.raises(ValueError):
            FeatureSpec.of("id", features, categories)
    for missing_col in ("o_orderdate", "o_orderkey"):
        with pytest.raises(MissingFeatures, match=missing_col):
            fit_table(orders.drop(missing_col), ORDER_FEATURES, "orders")
    with pytest.raises(UnusableIds):
        fit_table(orders.union(orders.limit(1)), ORDER_FEATURES, "orders")
