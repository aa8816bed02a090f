"""Test drift monitoring and refitting for scorers trained on arbitrary tables."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from lapsewatch.errors import UnusableIds
from lapsewatch.ml import (
    RiskScorer,
    Scorer,
    TierModel,
    load_scorer,
    refit_scorer,
    save_scorer,
)
from lapsewatch.operators.table_drift import compute_table_drift, evaluate_table_health
from lapsewatch.plans.scorers import custom_feature_drift, custom_feature_refit
from lapsewatch.plans.scorers_sql import DRIFT_OF_ORDER_FEATURES
from lapsewatch.session import checkpoint
from lapsewatch.settings import ForestSettings
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic old and new sales. New prices are much higher; ``base_score`` is an ordinary input feature."""
    sales_dir = tmp_path_factory.mktemp("sales")
    rng = np.random.default_rng(3)
    for name, first_key, mean_price in (("old", 0, 10), ("new", 300, 30)):
        columns = {
            "key": np.arange(300) + first_key,
            "unit.price": rng.normal(mean_price, 2, 300).round(1),
        }
        columns |= {
            "shop": rng.choice(["a", "b", None], 300),
            "base_score": rng.integers(0, 4, 300),
        }
        pd.DataFrame(columns).to_parquet(sales_dir / name)
    return sales_dir


@pytest.fixture(scope="module")
def sales(spark, folder):
    return spark.read.parquet(f"{folder}/old"), spark.read.parquet(f"{folder}/new")


@pytest.fixture(scope="module")
def scorer(spark, folder, sales):
    column_params = {
        "idCol": "key",
        "featureCols": ["unit.price", "shop", "base_score"],
        "categoryCols": ["shop"],
    }
    save_scorer(
        spark,
        RiskScorer(**column_params, numTrees=8, numDrivers=2).fit(sales[0]),
        f"{folder}/scorer",
    )
    return load_scorer(spark, f"{folder}/scorer")


def compute_ks_distance(left: np.ndarray, right: np.ndarray) -> float:
    return max(
        abs((left <= value).mean() - (right <= value).mean())
        for value in [*left, *right]
    )


def test_scorer_uses_single_python_eval_and_matches_sequential_stages(scorer, sales):
    fused_df = scorer.transform(sales[1])
    sequential_df = PipelineModel(scorer.stages).transform(sales[1])
    assert (
        fused_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(fused_df.columns) == sorted(sequential_df.columns)
    assert_same_rows(
        collect_rows(fused_df.select(*(f"`{name}`" for name in sequential_df.columns))),
        collect_rows(sequential_df),
        0,
    )


def test_feature_and_score_drift_matches_brute_force(scorer, sales):
    scored_pdfs = [scorer.model.score(df).toPandas() for df in sales]
    old_matrix, new_matrix = (
        np.column_stack(
            [np.stack(pdf.prepared), pdf.base_score, pdf.anomaly_label == -1]
        )
        for pdf in scored_pdfs
    )
    drift_by_key = {
        (row.name, row.is_feature): row
        for row in compute_table_drift(scorer.model, *sales).collect()
    }
    expected_keys = [
        *((name, True) for name in scorer.model.spec.names),
        ("base_score", False),
        ("is_anomaly", False),
    ]
    assert drift_by_key.keys() == set(expected_keys)
    for row, baseline, current in zip(
        map(drift_by_key.get, expected_keys), old_matrix.T, new_matrix.T
    ):
        expected = (
            compute_ks_distance(baseline, current),
            baseline.mean(),
            current.mean(),
            300,
            300,
        )
        actual = (
            row.ks_distance,
            row.baseline_mean,
            row.current_mean,
            row.n_baseline,
            row.n_current,
        )
        assert actual == pytest.approx(expected)


def test_health_status_is_good_for_unchanged_table_and_null_for_empty_table(
    scorer, sales
):
    health = evaluate_table_health(
        compute_table_drift(scorer.model, sales[0], sales[0].drop("key"))
    ).first()
    assert (
        health.ks_distance,
        health.drifted_features,
        health.status,
        health.reason,
    ) == (0, [], "GOOD", None)
    assert (
        evaluate_table_health(
            compute_table_drift(scorer.model, sales[0], sales[1].limit(0))
        )
        .first()
        .status
        is None
    )


def test_refit_preserves_preprocessing_and_custom_stages_and_trains_on_latest_rows(
    scorer, sales
):
    pre_stage = SQLTransformer(statement="SELECT *, lower(sign) AS shop FROM __THIS__")
    post_stage = SQLTransformer(
        statement="SELECT *, adjusted_score / 2 AS halved FROM __THIS__"
    )
    custom_scorer = Scorer(
        [pre_stage, *scorer.stages[:-1], post_stage, TierModel(scoreCol="halved")]
    )
    sales_df = (
        sales[0].union(sales[1]).selectExpr("* EXCEPT (shop)", "upper(shop) AS sign")
    )
    refitted = refit_scorer(
        custom_scorer, sales_df, "second", ForestSettings(n_trees=5, window_size=100)
    )
    result_pdf = refitted.transform(sales_df).toPandas()
    model = refitted.model
    parent = scorer.model

    assert model.preparation is parent.preparation
    window_scores = brute_force.anomaly_scores(
        brute_force.nodes_to_records(model.nodes),
        np.stack(result_pdf.prepared[result_pdf.key >= 500]),
    )
    expected_limits = (
        np.percentile(window_scores, 85),
        min(window_scores.min(), parent.global_min),
        max(window_scores.max(), parent.global_max),
    )
    assert (model.cutoff, model.global_min, model.global_max) == pytest.approx(
        expected_limits
    )
    assert refitted.stages[-1].getOrDefault("thresholds") == pytest.approx(
        np.percentile(result_pdf.halved, [70, 90, 98])
    )
    assert set(result_pdf.drivers.map(len)) == {2}


def test_refit_rejects_string_or_duplicate_ids(scorer, sales):
    for key_expr in ("string(key)", "key DIV 2"):
        with pytest.raises(UnusableIds):
            refit_scorer(
                scorer,
                sales[1].selectExpr("* EXCEPT (key)", f"{key_expr} AS key"),
                "second",
            )


def test_drift_on_edge_case_orders_matches_sql(spark, awkward_dir):
    drift_df = checkpoint(custom_feature_drift(spark, awkward_dir))
    assert_matches_sql(
        drift_df.where("is_feature"), awkward_dir, DRIFT_OF_ORDER_FEATURES
    )
    assert {row.name for row in drift_df.where("NOT is_feature").collect()} == {
        "base_score",
        "is_anomaly",
    }


def test_refit_on_orders_produces_expected_tier_distribution(spark, small_dir):
    result_pdf = custom_feature_refit(spark, small_dir).toPandas()
    assert sorted(result_pdf.o_orderkey) == sorted(
        pd.read_parquet(f"{small_dir}/orders.parquet").o_orderkey
    )
    assert (
        not result_pdf.isna().any(axis=None)
        and (result_pdf.old_score != result_pdf.risk_score).any()
    )
    tier_shares = result_pdf.risk_tier.value_counts(normalize=True).to_dict()
    assert tier_shares == pytest.approx(
        {"Low": 0.7, "Medium": 0.2, "High": 0.08, "Critical": 0.02}, abs=0.005
    )
