"""Test model training against independent reference forests and the invariants every fit must satisfy."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from lapsewatch.errors import MissingFeatures, NoCustomersError
from lapsewatch.features import FEATURE_NAMES
from lapsewatch.jobs import segments
from lapsewatch.kernels.trees import Forest
from lapsewatch.ml import RiskForest
from lapsewatch.operators import backtests, forests, joins, markets, preparation
from lapsewatch.operators.training import fit_model, refit_model
from lapsewatch.plans import training
from lapsewatch.settings import ForestSettings
from lapsewatch.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows, rank_correlation, collect_rows

SMALL_FOREST = ForestSettings(n_trees=5, sample_size=16, window_size=300)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id").sort_index()


def assert_matches_reference_forest(scores, features_pdf: pd.DataFrame) -> None:
    reference_scores = brute_force.anomaly_scores(
        brute_force.grow_forest(features_pdf.to_numpy(), 0), features_pdf.to_numpy()
    )
    assert rank_correlation(scores, reference_scores) > 0.9
    assert np.abs(scores - reference_scores).mean() < 0.02


def test_forest_fit_produces_well_formed_distinct_trees(spark, small_dir):
    trees = brute_force.group_nodes_by_tree(
        collect_rows(training.forest_fit(spark, small_dir))
    )
    assert len({tree[1]["threshold"] for tree in trees}) == len(trees) == 100
    for tree in trees:
        assert tree[1]["n_rows"] == 256
        for node_id, node in tree.items():
            assert node["depth"] == node_id.bit_length() - 1 <= 8
            assert (
                (node["feature"] in FEATURE_NAMES)
                == (node["threshold"] is not None)
                == (2 * node_id in tree)
            )
            if node["feature"]:
                assert (
                    node["n_rows"]
                    == tree[2 * node_id]["n_rows"] + tree[2 * node_id + 1]["n_rows"]
                )


def test_train_full(spark, small_dir, tables):
    result_pdf = to_pandas_by_id(training.train_full(spark, small_dir))
    processed_df = tables.customers.where("is_processed = 1")
    assert (
        set(result_pdf.trained_on_records)
        == {len(result_pdf)}
        == {processed_df.count()}
    )
    limits = (
        result_pdf[["global_min", "cutoff", "global_max"]].drop_duplicates().to_numpy()
    )
    assert limits == pytest.approx(
        np.percentile(result_pdf.anomaly_score, [[0, 85, 100]]), abs=1e-15
    )
    assert (
        (result_pdf.anomaly_label == -1)
        == (result_pdf.anomaly_score > result_pdf.cutoff)
    ).all()
    features_df = preparation.fit_preparation(processed_df).matrix(processed_df)
    assert_matches_reference_forest(
        result_pdf.anomaly_score, to_pandas_by_id(features_df)
    )


def test_train_incremental(spark, small_dir, tables):
    result_pdf = to_pandas_by_id(training.train_incremental(spark, small_dir))
    assert result_pdf.in_window.all() and (result_pdf.is_processed == 1).all()
    assert (
        result_pdf.was_pending == (to_pandas_by_id(tables.customers).is_processed == 0)
    ).all()
    features_df = tables.serving_model().preparation.matrix(tables.customers)
    assert_matches_reference_forest(
        result_pdf.anomaly_score, to_pandas_by_id(features_df)
    )


def test_refit_uses_only_training_window_and_never_narrows_score_bounds(tables):
    parent = replace(tables.serving_model(), global_min=0.1, global_max=0.5)
    window_df = tables.customers.orderBy(F.desc("id")).limit(SMALL_FOREST.window_size)
    model, window_model = (
        refit_model(df, parent, "next", SMALL_FOREST)
        for df in (tables.customers, window_df)
    )
    assert brute_force.nodes_to_records(model.nodes) == brute_force.nodes_to_records(
        window_model.nodes
    )
    scores = to_pandas_by_id(model.score(window_df)).anomaly_score
    assert (model.global_min, model.global_max) == (0.1, scores.max())
    assert model.cutoff == pytest.approx(np.percentile(scores, 85))


def test_fit_is_independent_of_row_order_and_partitioning(tables):
    shuffled_df = tables.customers.repartition(5, "totalcharges")
    model, shuffled_model = (
        fit_model(df, "v", SMALL_FOREST) for df in (tables.customers, shuffled_df)
    )
    assert model.preparation.fits == shuffled_model.preparation.fits
    assert brute_force.nodes_to_records(model.nodes) == brute_force.nodes_to_records(
        shuffled_model.nodes
    )
    assert_same_rows(
        collect_rows(model.score(tables.customers)),
        collect_rows(shuffled_model.score(shuffled_df)),
        tolerance=0,
    )


@pytest.mark.parametrize("n_customers", [1, 2])
def test_fit_handles_one_or_two_rows(tables, n_customers):
    customers_df = tables.customers.orderBy("id").limit(n_customers)
    scored_pdf = to_pandas_by_id(fit_model(customers_df, "v").score(customers_df))
    assert set(
        zip(scored_pdf.anomaly_score, scored_pdf.anomaly_label, scored_pdf.base_score)
    ) == {(0.5, 1, 0.5)}


def test_fit_rejects_missing_features_and_empty_input(tables):
    with pytest.raises(MissingFeatures, match="PaymentMethod"):
        fit_model(tables.customers.drop("paymentmethod"), "v")
    with pytest.raises(NoCustomersError):
        fit_model(tables.customers.limit(0), "v")


def test_extreme_constant_and_null_numeric_features_are_standardised(tables):
    edge_case_exprs = {
        "monthlycharges": "IF(gender = 'Male', 1e308, 1)",
        "totalcharges": "0.1D",
        "tenure": "int(NULL)",
    }
    customers_df = tables.customers.withColumns(
        {name: F.expr(expr) for name, expr in edge_case_exprs.items()}
    )
    features_pdf = to_pandas_by_id(
        preparation.fit_preparation(customers_df).matrix(customers_df)
    )
    assert (
        features_pdf.monthlycharges.mean(),
        features_pdf.monthlycharges.std(ddof=0),
    ) == pytest.approx((0, 1))
    assert set(features_pdf.totalcharges) == set(features_pdf.tenure) == {0}


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_joined_vocabularies_match_inlined_vocabularies(
    site, monkeypatch, broadcast_bytes
):
    customers_df = site.customers.read()
    training_df = customers_df.where("is_processed = 1")
    inline_prep = preparation.fit_preparation(training_df)
    monkeypatch.setattr(preparation, "INLINE_CLASSES", 6)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    site.models.save_preparation(preparation.fit_preparation(training_df), "long")
    joined_prep = site.models.load_preparation("long")
    assert [fit.name for fit in joined_prep.fits if fit.is_long] == [
        "gender",
        "Contract",
        "PaymentMethod",
    ]
    assert_same_rows(
        collect_rows(joined_prep.matrix(customers_df)),
        collect_rows(inline_prep.matrix(customers_df)),
    )
    assert_same_rows(
        collect_rows(joined_prep.unseen(customers_df)),
        collect_rows(inline_prep.unseen(customers_df)),
    )


def test_each_market_is_scored_by_its_own_saved_forest(site, monkeypatch):
    monkeypatch.setattr(forests, "_CHUNK_ROWS", 20)
    customers_df = site.customers.read()
    prep = site.serving_model().preparation
    result_pdf = to_pandas_by_id(segments.train_market_models(site, "today"))
    features_pdf = to_pandas_by_id(prep.matrix(customers_df))
    models_df = site.results("market_forests").read()
    models_by_market = {row["market_id"]: row for row in collect_rows(models_df)}
    assert len(result_pdf) == customers_df.where("market_id IS NOT NULL").count()
    for market_id, market_pdf in result_pdf.groupby("market_id"):
        if len(market_pdf) == 1:
            assert market_pdf[
                ["anomaly_score", "anomaly_label", "base_score"]
            ].to_numpy().tolist() == [[0.5, 1, 0.5]]
            continue
        nodes = brute_force.nodes_to_records(
            {
                name: np.array(values)
                for name, values in models_by_market[market_id]["forest"].items()
            }
        )
        scores = market_pdf.anomaly_score.to_numpy()
        assert scores == pytest.approx(
            brute_force.anomaly_scores(
                nodes, features_pdf.loc[market_pdf.index].to_numpy()
            )
        )
        assert max(node["n_rows"] for node in nodes) == len(market_pdf)
        assert models_by_market[market_id]["cutoff"] == pytest.approx(
            np.percentile(scores, 85)
        )
        assert (
            (market_pdf.anomaly_label == -1)
            == (scores > models_by_market[market_id]["cutoff"])
        ).all()
        assert market_pdf.base_score.to_numpy() == pytest.approx(
            (scores - scores.min()) / np.ptp(scores)
        )
    single_market_pdf = to_pandas_by_id(
        markets.fit_market_forests(customers_df.where("market_id = 2"), prep).scores
    )
    pd.testing.assert_frame_equal(
        single_market_pdf, result_pdf[result_pdf.market_id == 2], check_exact=True
    )
    rescored_df = markets.score_in_markets(
        customers_df.where("market_id IN (1, 2)"),
        prep,
        models_df.where("market_id > 1"),
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_id(rescored_df), single_market_pdf, check_exact=True
    )


def test_market_parallelism_scales_with_row_count_for_single_partition_input(
    site, monkeypatch
):
    customers_df = site.customers.read().coalesce(1)
    prep = site.serving_model().preparation
    expected_pdf = to_pandas_by_id(
        markets.fit_market_forests(customers_df, prep, SMALL_FOREST).scores
    )
    monkeypatch.setattr(forests, "_TASK_ROWS", len(expected_pdf) // 9, raising=False)
    with mock.patch.object(
        markets, "grow_forests", wraps=forests.grow_forests
    ) as grow_forests_spy:
        scores_df = markets.fit_market_forests(customers_df, prep, SMALL_FOREST).scores
    assert scores_df.rdd.getNumPartitions() == grow_forests_spy.call_args.args[-1] >= 9
    pd.testing.assert_frame_equal(
        to_pandas_by_id(scores_df), expected_pdf, check_exact=True
    )


@pytest.mark.parametrize("ids", ["id", "xxhash64(id) DIV 4"])
def test_walk_forward_fits_each_day_on_its_own_window(tables, monkeypatch, ids):
    monkeypatch.setattr(backtests, "_CELL_BITS", 2)
    skewed_created_at = (
        "IF(contract = 'One year', TIMESTAMP_NTZ '2024-09-09', created_at)"
    )
    customers_df = tables.customers.withColumns(
        {"id": F.expr(ids), "created_at": F.expr(skewed_created_at)}
    )
    serving_model = tables.serving_model()
    results_by_day = {
        row.arrival_date: row
        for row in backtests.run_walk_forward_backtest(
            customers_df, serving_model.preparation, SMALL_FOREST
        ).collect()
    }
    days = to_pandas_by_id(customers_df).created_at.dt.date
    assert set(results_by_day) == {day for day in set(days) if (days < day).sum() >= 2}
    for day, row in results_by_day.items():
        window_ids = days.index[days < day][-SMALL_FOREST.window_size :]
        assert (row.trained_on_records, row.first_id, row.last_id) == (
            len(window_ids),
            window_ids[0],
            window_ids[-1],
        )
        assert row.n_scored == (days == day).sum()
    day = sorted(results_by_day)[120]
    model = refit_model(
        customers_df.where(f"created_at < '{day}'"), serving_model, "v", SMALL_FOREST
    )
    scored_pdf = to_pandas_by_id(
        model.score(customers_df.where(f"date(created_at) = '{day}'"))
    )
    expected = (
        model.cutoff,
        scored_pdf.anomaly_score.mean(),
        100 * (scored_pdf.anomaly_label == -1).mean(),
    )
    assert (
        results_by_day[day].cutoff,
        results_by_day[day].mean_anomaly_score,
        results_by_day[day].anomaly_rate_pct,
    ) == pytest.approx(expected)


def test_forest_stability(spark, small_dir, tables):
    result_pdf = to_pandas_by_id(training.forest_stability(spark, small_dir))
    processed_df = tables.customers.where("is_processed = 1")
    assert result_pdf.n_flagged.mean() == pytest.approx(5 * 0.15, abs=0.01)
    assert set(result_pdf.n_flagged) == set(range(6))
    assert 0.002 < result_pdf.std_score.mean() < 0.02
    assert_matches_reference_forest(
        result_pdf.mean_score,
        to_pandas_by_id(preparation.fit_preparation(processed_df).matrix(processed_df)),
    )


def test_estimator_works_in_ml_pipeline(tables):
    pipeline_model = Pipeline(stages=[RiskForest(numTrees=7, cutoffPercentile=90)]).fit(
        tables.read("raw_customers")
    )
    assert Forest(pipeline_model.stages[0].model.nodes).n_trees == 7
    assert (
        to_pandas_by_id(pipeline_model.transform(tables.customers)).anomaly_label == -1
    ).mean() == pytest.approx(0.1, abs=0.005)
