"""Test outputs that depend on Shapley values against a brute-force enumeration of all coalitions."""

import hashlib
import json
import math
from dataclasses import replace

import numpy as np
import pytest

from lapsewatch.features import CONTRACTS, FEATURE_NAMES
from lapsewatch.jobs import loading, serving
from lapsewatch.operators.cohorts import CohortSizes
from lapsewatch.operators.requests import PREDICT, PREDICT_BATCH
from lapsewatch.plans import reports, requests, streams
from lapsewatch.plans.registry_sql import ROLLBACK_MODEL
from lapsewatch.plans.requests_sql import VALIDATE_REQUESTS
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    reopen_installation,
    collect_rows,
    run_sql,
    run_with_crashes,
)

TIER_NAMES = ("Low", "Medium", "High", "Critical")
CUSTOMERS = awkward.tables()["raw_customers"]
PACKAGE = awkward.tables()["model_packages"][1]
PROCESSED = [customer for customer in CUSTOMERS if customer["is_processed"]]
BACKGROUND = sorted(
    PROCESSED,
    key=lambda row: hashlib.md5(f"42:background:{row['id']}".encode()).hexdigest(),
)[:200]


def score_and_explain(customers: list[dict]) -> list[dict]:
    """Return the customers with brute-force scores, attributions and feature rankings."""
    prepared = brute_force.prepare(customers, PACKAGE)
    anomaly_scores = brute_force.anomaly_scores(PACKAGE["nodes"], prepared).tolist()
    attributions = brute_force.attributions(
        PACKAGE["nodes"], prepared, brute_force.prepare(BACKGROUND, PACKAGE)
    )
    scored = []
    for customer, score, values in zip(
        customers, anomaly_scores, attributions.round(14).tolist()
    ):
        base = min(
            1.0,
            max(
                0.0,
                (score - PACKAGE["global_min"])
                / (PACKAGE["global_max"] - PACKAGE["global_min"]),
            ),
        )
        risk_share = sum(value for value in values if value > 0) / sum(map(abs, values))
        factor = (
            0.2 + 1.2 * risk_share if risk_share < 0.5 else 1 + 0.3 * (risk_share - 0.5)
        )
        scores = {
            "base_score": base,
            "risk_share": risk_share,
            "factor": factor,
            "adjusted_score": min(1.0, base * factor),
        }
        ranking = sorted(zip(FEATURE_NAMES, values), key=lambda pair: -abs(pair[1]))
        label = -1 if score > PACKAGE["cutoff"] else 1
        scored.append(
            {
                **customer,
                **scores,
                "values": values,
                "ranking": ranking,
                "anomaly_label": label,
            }
        )
    return scored


def select_fields(row: dict, *names: str, **extra_fields) -> dict:
    return {**{name: row[name] for name in names}, **extra_fields}


def summary(row: dict, top_n: int) -> str:
    return "Risk driven by: " + ", ".join(
        f"{name} ({'↑' if v > 0 else '↓'})" for name, v in row["ranking"][:top_n]
    )


def drivers(row: dict, top_n: int) -> list[dict]:
    return [
        {
            "driver_rank": rank,
            "feature": name,
            "shap_value": round(value, 6),
            "direction": "increases_risk" if value > 0 else "decreases_risk",
        }
        for rank, (name, value) in enumerate(row["ranking"][:top_n], start=1)
    ]


SCORED_CUSTOMERS = score_and_explain(CUSTOMERS)
CALIBRATION_CUSTOMERS = [row for row in SCORED_CUSTOMERS if row["is_processed"]]
THRESHOLDS = {
    score_col: np.percentile(
        [row[score_col] for row in CALIBRATION_CUSTOMERS], [70, 90, 98]
    )
    for score_col in ("base_score", "adjusted_score")
}


def compute_expected_risk(row: dict, score_col: str) -> dict:
    return {
        "risk_score": round(100 * row[score_col], 2),
        "risk_tier": TIER_NAMES[sum(row[score_col] >= THRESHOLDS[score_col])],
    }


def get_requested_customers(data_dir: str, route: str) -> list[dict]:
    """Return the scored and explained customers from a route's accepted requests."""
    bodies = {
        request["request_id"]: request["body"]
        for request in awkward.tables()["api_requests"]
    }
    customers = []
    for request in run_sql(
        data_dir,
        f"{VALIDATE_REQUESTS} WHERE outcome = 'accepted' AND route = '{route}'",
    ):
        body = json.loads(bodies[request["request_id"]])
        for item_no, item in enumerate(
            body["customers"] if route == "predict-batch" else [body], start=1
        ):
            features = {name.lower(): item[name] for name in FEATURE_NAMES}
            batch_fields = {"item_no": item_no, "batch_size": request["n_customers"]}
            customers.append(
                select_fields(request, "request_id", **batch_fields, **features)
            )
    return score_and_explain(customers)


def test_towards_length_negates_attributions(site):
    explainer = replace(serving.ServingModel(site).explained, towards_length=True)
    actual = dict(
        explainer.explain(site.customers.read()).select("id", "attributions").collect()
    )
    assert np.allclose(
        [actual[row["id"]] for row in SCORED_CUSTOMERS],
        [np.negative(row["values"]) for row in SCORED_CUSTOMERS],
    )


def test_predict_in_batch_and_streaming_modes(spark, awkward_dir):
    expected = [
        select_fields(row, "request_id", **compute_expected_risk(row, "adjusted_score"))
        | select_fields(row, "anomaly_label", is_anomaly=row["anomaly_label"] == -1)
        | {"summary": summary(row, 5), "model_version": awkward.SERVING_VERSION}
        for row in get_requested_customers(awkward_dir, "predict")
    ]
    assert_same_rows(collect_rows(requests.predict(spark, awkward_dir)), expected)
    streamed_df = streams.stream_predict(spark, awkward_dir)
    assert_same_rows(
        collect_rows(streamed_df),
        [select_fields(row, *streamed_df.columns) for row in expected],
    )


def test_predict_batch(spark, awkward_dir):
    expected = [
        select_fields(
            row,
            "request_id",
            "item_no",
            "batch_size",
            **compute_expected_risk(row, "base_score"),
        )
        | select_fields(
            row,
            "anomaly_label",
            summary=summary(row, 3),
            model_version=awkward.SERVING_VERSION,
        )
        for row in get_requested_customers(awkward_dir, "predict-batch")
    ]
    assert_same_rows(collect_rows(requests.predict_batch(spark, awkward_dir)), expected)


def test_explain_requests(spark, awkward_dir):
    explained = get_requested_customers(awkward_dir, "explain")
    expected = [
        select_fields(
            row, "request_id", **driver, **compute_expected_risk(row, "base_score")
        )
        for row in explained
        for driver in drivers(row, 10)
    ]
    assert_same_rows(
        collect_rows(requests.explain_requests(spark, awkward_dir)), expected
    )


def build_comparison_side(row: dict) -> dict:
    driver_names = ",".join(name for name, _ in row["ranking"][:10])
    explanation = {
        "is_anomaly": row["anomaly_label"] == -1,
        "drivers": driver_names,
        "summary": summary(row, 3),
    }
    return compute_expected_risk(row, "adjusted_score") | explanation


def test_compare_supplied(spark, awkward_dir):
    actual_df = requests.compare_supplied(spark, awkward_dir)
    expected = []
    for key, (body, errors) in enumerate(awkward.make_comparison_bodies()):
        outcome = (
            "malformed" if errors is None else "invalid" if any(errors) else "accepted"
        )
        expected.append(
            dict.fromkeys(actual_df.columns)
            | dict(zip(actual_df.columns, (key, outcome, *(errors or ()))))
        )
        for side in "ab" if outcome == "accepted" else "":
            (row,) = score_and_explain(
                [
                    {
                        name.lower(): value
                        for name, value in json.loads(body)[f"customer_{side}"].items()
                    }
                ]
            )
            expected[-1] |= {
                f"{name}_{side}": value
                for name, value in build_comparison_side(row).items()
            }
            expected[-1]["model_version"] = awkward.SERVING_VERSION
    assert_same_rows(collect_rows(actual_df), expected)


def test_serve_inbox(spark, awkward_dir):
    actual = {
        (row.kind, row.request_id): row[2:]
        for row in requests.serve_inbox(spark, awkward_dir).collect()
    }

    def get_max_risk(rows, score_col):
        max_risk = (
            compute_expected_risk(max(rows, key=lambda row: row[score_col]), score_col)
            if rows
            else {}
        )
        return pytest.approx(max_risk.get("risk_score")), max_risk.get("risk_tier")

    kind_by_route = {
        "predict": "predict",
        "predict-batch": "predict_batch",
        "explain": "explain_requests",
    }
    customers_by_route = {
        route: get_requested_customers(awkward_dir, route) for route in kind_by_route
    }
    validation_results = run_sql(awkward_dir, VALIDATE_REQUESTS)
    for key, route, outcome, *_ in map(dict.values, validation_results):
        request_rows = [
            row for row in customers_by_route[route] if row["request_id"] == key
        ]
        max_risk = get_max_risk(
            request_rows, "adjusted_score" if route == "predict" else "base_score"
        )
        assert actual.pop((kind_by_route[route], key)) == (
            int(outcome != "accepted"),
            len(request_rows),
            *max_risk,
        )
    customers_by_id = {row["id"]: row for row in SCORED_CUSTOMERS}
    for key, *ids in {
        tuple(pair.values())[:3] for pair in awkward.tables()["compare_pairs"]
    }:
        is_matched = customers_by_id.keys() >= set(ids)
        max_risk = get_max_risk(
            [customers_by_id[customer_id] for customer_id in ids if is_matched],
            "adjusted_score",
        )
        assert actual.pop(("compare_customers", key)) == (
            int(not is_matched),
            int(is_matched),
            *max_risk,
        )
    max_scores = dict(
        requests.project_risk(spark, awkward_dir)
        .groupBy("timeline_id")
        .max("steady_score")
        .collect()
    )
    expected = {
        key: (0, 36, max_scores[key], None) if key in max_scores else (1, 0, None, None)
        for key in range(120)
    }
    assert actual == {
        ("project_risk", key): outcome for key, outcome in expected.items()
    }


def test_compare_customers(spark, awkward_dir):
    sides_by_id = {row["id"]: build_comparison_side(row) for row in SCORED_CUSTOMERS}
    expected = {
        pair["pair_id"]: select_fields(pair, "pair_id", "id_a", "id_b")
        | {
            f"{name}_{side}": value
            for side in "ab"
            for name, value in sides_by_id[pair[f"id_{side}"]].items()
        }
        for pair in awkward.tables()["compare_pairs"]
        if pair["id_a"] in sides_by_id and pair["id_b"] in sides_by_id
    }
    assert_same_rows(
        collect_rows(requests.compare_customers(spark, awkward_dir)),
        list(expected.values()),
    )


def rank_by_risk(rows: list[dict], score_col: str) -> list[dict]:
    ranked = sorted(
        (row | compute_expected_risk(row, score_col) for row in rows),
        key=lambda row: (-row["risk_score"], -row["id"]),
    )
    return [row | {"risk_rank": rank} for rank, row in enumerate(ranked[:20], start=1)]


def test_top_risk_customers(spark, awkward_dir):
    actual_df = reports.top_risk_customers(spark, awkward_dir)
    top_customers = rank_by_risk(CALIBRATION_CUSTOMERS, "adjusted_score")
    expected = [
        select_fields(
            row,
            *actual_df.columns,
            monthlycharges=brute_force.number(row["monthlycharges"]),
        )
        for row in top_customers
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_market_top_risk(spark, awkward_dir):
    expected = [
        select_fields(
            row,
            "market_id",
            "risk_rank",
            "id",
            "risk_score",
            "risk_tier",
            summary=summary(row, 3),
        )
        for market in {row["market_id"] for row in CALIBRATION_CUSTOMERS} - {None}
        for row in rank_by_risk(
            [row for row in CALIBRATION_CUSTOMERS if row["market_id"] == market],
            "base_score",
        )
    ]
    assert_same_rows(
        collect_rows(reports.market_top_risk(spark, awkward_dir)), expected
    )


def test_dashboard(site):
    tiers = [
        compute_expected_risk(row, "adjusted_score")["risk_tier"]
        for row in CALIBRATION_CUSTOMERS
    ]
    buckets = [min(int(10 * row["adjusted_score"]), 9) for row in CALIBRATION_CUSTOMERS]
    expected = [
        ("customers", "total", len(CUSTOMERS), None),
        ("customers", "processed", len(tiers), None),
    ]
    for name in TIER_NAMES:
        expected.append(
            (
                "tier",
                name,
                tiers.count(name),
                math.floor(1000 * tiers.count(name) / len(tiers) + 0.5) / 10,
            )
        )
    expected += [
        ("bucket", f"{10 * b}-{10 * b + 10}", buckets.count(b), None) for b in range(10)
    ]
    for contract in CONTRACTS:
        scores = [
            row["adjusted_score"]
            for row in CALIBRATION_CUSTOMERS
            if row["contract"] == contract
        ]
        expected.append(
            (
                "contract",
                contract,
                len(scores),
                round(100 * sum(scores) / len(scores), 2),
            )
        )
    (dashboard,) = collect_rows(serving.publish_dashboard(site, "today"))
    assert_same_rows(
        dashboard["figures"],
        [dict(zip(dashboard["figures"][0], row)) for row in expected],
    )
    assert dashboard["model_version"] == awkward.SERVING_VERSION
    assert dashboard["high_threshold"] == pytest.approx(THRESHOLDS["adjusted_score"][1])
    assert [run["recency"] for run in dashboard["last_runs"]] == list(range(1, 8))
    assert dashboard["latest_status"] == dashboard["last_runs"][0]["status"]


def test_background_and_thresholds_persist_across_jobs(site, monkeypatch):
    original_model = serving.ServingModel(site)
    thresholds = original_model.tiers("adjusted_score")
    monkeypatch.delattr(serving.ServingModel, "_calibrate")
    monkeypatch.delattr(serving.ExplainedModel, "against")
    reloaded_model = serving.ServingModel(reopen_installation(site))
    assert reloaded_model.tiers("adjusted_score") == thresholds
    assert np.array_equal(
        reloaded_model.explained.background, original_model.explained.background
    )


def test_recalibrates_only_when_processed_customers_change(site):
    def get_calibration_counts():
        return sorted(
            row.n_calibrated for row in site.results("tiers").read().collect()
        )

    serving.publish_dashboard(site, "today")
    loading.append_synthetic_cohorts(site, CohortSizes(), "pending")
    site.customers.compact(max_parts=1)
    serving.process_requests(
        reopen_installation(site), site.existing.read("api_requests"), PREDICT, "today"
    )
    assert (
        get_calibration_counts() == [len(PROCESSED)]
        and site.results("adjusted_scores").retired_folders() == []
    )
    site.customers.mark_all(site.customers.position(), "all")
    serving.load_model(site)
    assert get_calibration_counts() == [len(PROCESSED), len(CUSTOMERS) + 100]


def test_reprocessing_requests_writes_no_duplicates(site, awkward_dir):
    requests_df = site.existing.read("api_requests")
    assert run_with_crashes(
        site,
        lambda reopened: serving.process_requests(
            reopened, requests_df, PREDICT, "monday"
        ),
    )
    assert serving.process_requests(site, requests_df, PREDICT, "tuesday").isEmpty()
    stored_ids = [
        row.request_id
        for name in ("answers", "refused_requests")
        for row in site.results(name).read().collect()
    ]
    assert sorted(stored_ids) == sorted(
        {row.request_id for row in requests_df.filter("route = 'predict'").collect()}
    )


def test_responses_include_drivers_and_rejected_requests_are_quarantined(
    site, awkward_dir
):
    for _ in range(2):
        responses_df = serving.process_requests(
            site, site.existing.read("api_requests"), PREDICT_BATCH, "today"
        )
    assert {len(response.drivers) for response in responses_df.collect()} == {3}
    rejected_df = (
        site.results("refused_requests")
        .read()
        .select("request_id", "outcome", "bad_features", "body")
    )
    expected_sql = f"""SELECT DISTINCT request_id, outcome, bad_features, body FROM ({VALIDATE_REQUESTS})
        JOIN api_requests USING (request_id, route) WHERE route = 'predict-batch' AND outcome != 'accepted'"""
    assert_same_rows(collect_rows(rejected_df), run_sql(awkward_dir, expected_sql))

    serving.compare_pairs(site, site.existing.read("compare_pairs"), "today")
    unmatched_df = (
        site.results("unmatched_pairs").read().select("pair_id", "unknown_sides")
    )
    assert sorted(unmatched_df.collect()) == [
        (0, "id_a"),
        (1, "id_b"),
        (2, "id_a,id_b"),
    ]
