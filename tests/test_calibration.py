"""A model's base and adjusted score thresholds are calibrated from a single scoring pass over the customers."""

from unittest import mock

from lapsewatch.jobs.serving import ServingModel, load_model
from lapsewatch.operators import tiers
from lapsewatch.operators.scoring import RiskModel
from tests.support import reopen_installation


def test_base_thresholds_of_loaded_model_do_not_require_rescoring(site):
    expected = tiers.compute_base_tiers(site.customers.read(), site.serving_model())
    load_model(site)
    with mock.patch.object(
        RiskModel, "score_prepared", side_effect=AssertionError("scored again")
    ):
        assert ServingModel(reopen_installation(site)).tiers("base_score") == expected


def test_cached_scores_are_invalidated_when_processed_customers_change(site):
    n_before = load_model(site)["n_calibrated"]
    site.customers.mark_all(site.customers.position(), "all")
    actual = ServingModel(site).tiers("base_score")
    assert actual == tiers.compute_base_tiers(
        site.customers.read(), site.serving_model()
    )
    assert actual.n_calibrated > n_before


def test_base_thresholds_ignore_cached_scores_without_base_score_column(site):
    load_model(site)
    scores_table = site.results("adjusted_scores")
    scores_table.replace(
        scores_table.read().drop("base_score"),
        "older",
        calibration=scores_table.noted("calibration"),
    )
    assert ServingModel(site).tiers("base_score") == tiers.compute_base_tiers(
        site.customers.read(), site.serving_model()
    )
