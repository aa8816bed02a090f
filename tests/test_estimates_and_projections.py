"""Test that estimates stay within their error bounds and seeded random data follows the expected distributions."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from lapsewatch.features import FEATURES
from lapsewatch.operators import cohorts, reports, tiers
from lapsewatch.operators.customers import validate
from lapsewatch.operators.projections import project_timelines
from lapsewatch.operators.replay import replay_statuses
from lapsewatch.operators.scoring import ExplainedModel, to_matrix
from lapsewatch.operators.training import fit_seeded_models
from lapsewatch.plans import customers, drift, preparation, requests
from lapsewatch.plans import reports as report_plans
from lapsewatch.schemas import MODEL_METRICS
from lapsewatch.session import create_local_df
from lapsewatch.sources.tables import Tables
from tests import awkward, brute_force
from tests.support import collect_rows


@pytest.fixture(scope="module")
def explained(spark, small_dir):
    customers_df, model = Tables(spark, small_dir).customers_and_model()
    explainer = ExplainedModel.against(customers_df, model)
    return (
        customers_df,
        explainer,
        explainer.explain(customers_df).toArrow().to_pandas(),
    )


def assert_is_quantile(estimate, values, quantile, tolerance):
    assert (values < estimate).mean() <= quantile + tolerance and (
        values <= estimate
    ).mean() >= quantile - tolerance


def test_sampled_thresholds_within_tolerance_when_table_exceeds_sample_size(
    spark, awkward_dir
):
    synthetic_df = cohorts.generate_all_cohorts(
        spark, cohorts.CohortSizes(30_000, 18_000, 12_000), first_id=1
    )
    customers_df = synthetic_df.selectExpr("*", "1 AS is_processed")
    explainer = ExplainedModel.against(
        customers_df, Tables(spark, awkward_dir).serving_model()
    )
    exact_scores = (
        explainer.explain(customers_df).select("adjusted_score").toArrow()[0].to_numpy()
    )
    estimated = tiers.estimate_adjusted_tiers(customers_df, explainer)
    assert (
        estimated.n_calibrated == len(exact_scores) == 3 * tiers.CALIBRATION_SAMPLE_SIZE
    )
    for threshold, quantile in (
        (estimated.medium, 0.7),
        (estimated.high, 0.9),
        (estimated.critical, 0.98),
    ):
        assert_is_quantile(
            threshold, exact_scores, quantile, 0.015 + 1 / len(exact_scores)
        )


def test_approx_ks_distance_between_weeks(spark, small_dir, explained):
    scored_pdf = explained[2]
    weeks = scored_pdf.created_at.map(
        lambda ts: ts.date() - timedelta(days=ts.weekday())
    )
    actual = drift.approx_ks_distance(spark, small_dir).collect()
    assert len(actual) == math.comb(weeks.nunique(), 2)
    for row in actual:
        a = scored_pdf.base_score[weeks == row.week_a]
        b = scored_pdf.base_score[weeks == row.week_b]
        assert (row.n_a, row.n_b) == (len(a), len(b)) and row.week_a < row.week_b
        assert row.ks_distance == pytest.approx(
            brute_force.ks_distance(a, b), abs=0.005
        )


def test_feature_profile(spark, awkward_dir):
    profiles = {
        row.feature: row
        for row in preparation.approx_feature_profile(spark, awkward_dir).collect()
    }
    for feature in FEATURES:
        values = [
            customer[feature.column] for customer in awkward.tables()["raw_customers"]
        ]
        non_null = [
            v
            for v in (
                values if feature.is_category else map(brute_force.number, values)
            )
            if v is not None
        ]
        row = profiles[feature.name]
        assert (row.n_missing, row.n_present) == (
            len(values) - len(non_null),
            len(non_null),
        )
        assert row.n_distinct == len(set(non_null))
        if feature.is_category:
            assert row.median is None
        else:
            assert_is_quantile(row.median, np.array(non_null), 0.5, 1 / len(non_null))


def test_projections_match_monthly_step_formula(spark, awkward_dir):
    drifts = {"Month-to-month": 0.9, "One year": -1.2, "Two year": -1.8}
    projected = requests.project_risk(spark, awkward_dir).collect()
    actual = {(row.timeline_id, row.scenario, row.month_no): row for row in projected}
    noise, n_expected = {}, 0
    for request in {
        row["timeline_id"]: row for row in awkward.tables()["timeline_requests"]
    }.values():
        timeline_id, start_score, contract, tenure, charges, _ = request.values()
        if None in (start_score, tenure) or not (
            contract in drifts and start_score <= 100 and tenure <= 120 and charges >= 0
        ):
            continue
        for scenario, scenario_contract in (
            ("current", contract),
            ("one_year", "One year"),
            ("two_year", "Two year"),
        ):
            step = (
                drifts[scenario_contract]
                + max(0, (charges - 70) / 100)
                - min(0.04 * tenure, 1.5)
            )
            steady_score = prev_score = start_score
            for month in range(1, 13):
                row, steady_score, n_expected = (
                    actual[timeline_id, scenario, month],
                    min(99, max(1, steady_score + step)),
                    n_expected + 1,
                )
                assert (
                    row.steady_score == pytest.approx(steady_score)
                    and abs(row.score - steady_score) <= 0.8 * month + 0.01
                )
                if 1 < row.score < 99:
                    residual = row.score - prev_score - step
                    assert noise.setdefault(
                        (math.floor(100 * start_score), month), residual
                    ) == pytest.approx(residual, abs=0.021)
                prev_score = row.score
    assert len(actual) == n_expected > 0
    assert (
        0.35 < np.std(list(noise.values())) < 0.55
        and max(map(abs, noise.values())) < 0.81
    )


@pytest.mark.parametrize(
    "query", [report_plans.project_customer_risk, requests.project_risk]
)
def test_projection_plans_avoid_interpreted_higher_order_functions(
    spark, awkward_dir, capsys, query
):
    query(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan
    assert plan.count("xxhash64(noise") == 12


@pytest.mark.parametrize("pattern", ["DDDGGGGG", "DDGGGGG", "GDGWGGDGGGWDDGGGGGGGGGD"])
def test_replay_across_blocks_with_persistent_dependence_on_initial_state(
    spark, many_slices, pattern
):
    status_codes = "WWWWWWW" + pattern * 20 + "G" * 14 + "DGG" * 50
    ks = {"G": 0.0, "W": 0.2, "D": 0.4}
    runs = [
        {"run_id": n, "logged_at": datetime(2024, 1, 1), "ks_distance": ks[code]}
        for n, code in enumerate(status_codes)
    ]
    status_scores, expected = [], []
    for run_id, code in enumerate(status_codes):
        trend = np.mean(status_scores[-7:]) if status_scores else 1
        status = (
            "DEGRADED"
            if code == "D"
            else "WARNING" if code == "W" or trend < 0.5 else "GOOD"
        )
        status_scores.append({"GOOD": 1, "WARNING": 0.5, "DEGRADED": 0}[status])
        expected.append((run_id, trend, status))
    assert (
        sorted(
            replay_statuses(
                create_local_df(spark, runs, MODEL_METRICS), block_rows=10
            ).collect()
        )
        == expected
    )


def test_cohorts_are_valid_and_match_their_profiles(spark, small_dir):
    generated_df = customers.generate_cohort(spark, small_dir)
    assert validate(generated_df).where("NOT is_valid").isEmpty()
    assert collect_rows(generated_df) == collect_rows(
        customers.generate_cohort(spark, small_dir)
    )
    stable, at_risk = (
        generated_df.where(f"cohort = '{name}'").toArrow().to_pandas()
        for name in ("stable", "at_risk")
    )
    assert (stable.row_no.tolist(), at_risk.row_no.tolist()) == (
        list(range(1, 1001)),
        list(range(1, 601)),
    )
    indicators = [
        stable.seniorcitizen,
        stable.partner == "Yes",
        stable.contract == "One year",
    ]
    indicators += [at_risk.streamingtv == "Yes"]
    indicators += [
        stable.streamingtv == stable.streamingmovies,
        stable.gender[:600] == at_risk.gender,
    ]
    assert [indicator.mean() for indicator in indicators] == pytest.approx(
        [0.16, 0.55, 0.45, 0.6, 0.5, 0.5], abs=0.06
    )
    ranges = [
        (stable, (24, 64), (45, 80), (-50, 50)),
        (at_risk, (1, 11), (80, 110), (0, 20)),
    ]
    for cohort, tenure_range, charge_range, offset_range in ranges:
        assert (
            cohort.tenure.min(),
            cohort.tenure.max(),
        ) == tenure_range and cohort.monthlycharges.between(*charge_range).all()
        assert (
            (cohort.totalcharges - cohort.monthlycharges * cohort.tenure)
            .round(2)
            .between(*offset_range)
            .all()
        )
        assert (cohort.totalcharges == cohort.totalcharges.round(2)).all()


@pytest.mark.parametrize(
    ("size", "kinds"), [(22, "A" * 5 + "B" * 5 + "C" * 5 + "D" * 7), (2, "DD"), (0, "")]
)
def test_anomalies_match_only_the_condition_for_their_kind(spark, size, kinds):
    generated_df = cohorts.generate_anomaly_cohort(spark, size).selectExpr(
        "row_no", "kind", *reports.ANOMALY_CONDITIONS.values()
    )
    assert [
        (row_no, kind, matches) for row_no, kind, *matches in generated_df.collect()
    ] == [
        (row_no, kind, [kind == other for other in "ABCD"])
        for row_no, kind in enumerate(kinds, start=1)
    ]


def test_anomalies_match_expected_ranges_and_proportions(spark):
    anomalies_pdf = cohorts.generate_anomaly_cohort(spark, 8000).toArrow().to_pandas()
    a, b, c, d = (anomalies_pdf[anomalies_pdf.kind == kind] for kind in "ABCD")
    months_billed = (d.totalcharges / d.monthlycharges).round(6)
    ranges = [
        (a.monthlycharges, 90, 120),
        (a.totalcharges, 400, 600),
        (c.monthlycharges, 90, 115),
    ]
    ranges += [
        (c.totalcharges, 500, 800),
        (d.monthlycharges, 20, 30),
        (d.tenure, 10, 39),
        (months_billed, 10, 39),
    ]
    for values, low, high in ranges:
        assert values.between(low, high).all() and (values == values.round(2)).all()
        expected = pytest.approx([low, (low + high) / 2, high], abs=(high - low) / 18)
        assert values.quantile([0, 0.5, 1]).tolist() == expected
    assert (months_billed % 1 == 0).all() and (months_billed == d.tenure).mean() < 0.1
    balanced_indicators = [group.gender == "Male" for group in (a, b, c, d)]
    balanced_indicators += [
        c.seniorcitizen,
        d.partner == "Yes",
        d.dependents == "Yes",
        d.contract == "One year",
    ]
    assert [indicator.mean() for indicator in balanced_indicators] == pytest.approx(
        [0.5] * 8, abs=2.5 / math.sqrt(2000)
    )
    constant_cols = [
        "tenure",
        "contract",
        "multiplelines",
        "techsupport",
        "streamingtv",
        "paymentmethod",
    ]
    assert [
        group[constant_cols].drop_duplicates().to_numpy().tolist()
        for group in (a, b, c)
    ] == [
        [[0, "Two year", "Yes", "Yes", "Yes", "Electronic check"]],
        [
            [
                72,
                "Two year",
                "No phone service",
                "No internet service",
                "No internet service",
                "Mailed check",
            ]
        ],
        [[1, "Month-to-month", "No", "No", "Yes", "Electronic check"]],
    ]


def test_held_out_anomaly_auc_matches_reference_forests(spark, small_dir):
    """AUC (the fraction of correctly ranked pairs) varies by about 0.03 across seeds, so five forests are averaged."""
    train_df = cohorts.generate_all_cohorts(
        spark, cohorts.CohortSizes(1500, 500, 0), first_id=1, seed=1
    )
    models = fit_seeded_models(train_df, 5)
    held_out_dfs = customers.generate_cohort(
        spark, small_dir
    ), customers.generate_anomalies(spark, small_dir)
    x_train, x_normal, x_anomalous = (
        to_matrix(models[0].preparation.apply(df).toArrow()["prepared"])
        for df in (train_df, *held_out_dfs)
    )

    def compute_auc(nodes):
        return (
            brute_force.path_lengths(nodes, x_anomalous)[:, None]
            < brute_force.path_lengths(nodes, x_normal)
        ).mean()

    actual_auc = np.mean(
        [compute_auc(brute_force.nodes_to_records(model.nodes)) for model in models]
    )
    reference_auc = np.mean(
        [compute_auc(brute_force.grow_forest(x_train, seed)) for seed in range(5)]
    )
    assert actual_auc == pytest.approx(reference_auc, abs=0.05)
    assert actual_auc > 0.7
