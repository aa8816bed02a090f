"""Test that jobs reach the same final state regardless of how often they crash and restart."""

from datetime import date, datetime

import numpy as np
import pytest

from lapsewatch.errors import ModelNotFoundError
from lapsewatch.jobs import (
    alerts,
    daily,
    evaluation,
    loading,
    preparing,
    training,
    versions,
)
from lapsewatch.operators import registry
from lapsewatch.operators.cohorts import CohortSizes
from lapsewatch.operators.preparation import fit_preparation
from lapsewatch.plans import customers_sql, monitoring_sql, registry_sql
from lapsewatch.plans import training as training_plans
from lapsewatch.session import create_local_df
from lapsewatch.settings import ForestSettings, HealthLimits
from tests import awkward, brute_force
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    reopen_installation,
    collect_rows,
    run_sql,
    run_with_crashes,
    stopping_after,
)

NOW = datetime(2025, 3, 1)
SMALL_FOREST = ForestSettings(n_trees=20, sample_size=64, window_size=150)


def replace_run_history(site, statuses, **latest_metrics):
    """Overwrite the run log with one run per status, setting ``latest_metrics`` on the last run."""
    runs = [
        {"run_id": n, "model_version": "old", "status": s, "logged_at": NOW}
        for n, s in enumerate(statuses)
    ]
    site.runs.replace(
        create_local_df(
            site.spark, [*runs[:-1], {**runs[-1], **latest_metrics}], site.runs.columns
        ),
        "history",
    )


def collect_new_alerts(site):
    return (
        site.alerts.read()
        .join(site.existing.read("run_alerts"), "id", "left_anti")
        .orderBy("id")
        .collect()
    )


def test_seeding_runs_once_unless_forced(site, awkward_dir):
    lines_df = site.existing.read("upload_lines")
    assert not loading.seed(site, lines_df)
    site.customers.mark(site.spark.range(1000), "marks")
    site.customers.mark_all(site.customers.position(), "all")
    assert loading.seed(site, lines_df, force=True)
    assert not loading.seed(site, lines_df)
    assert_matches_sql(site.customers.read(), awkward_dir, customers_sql.SEED_CUSTOMERS)


def test_appends_recover_from_crashes(site, awkward_dir):
    assert run_with_crashes(
        site,
        lambda reopened: loading.append_uploads(
            reopened, site.existing.read("upload_lines"), "a"
        ),
    )
    customers_df = site.customers.read().selectExpr(
        "*", "file_id IS NOT NULL AS is_new"
    )
    assert_matches_sql(customers_df, awkward_dir, customers_sql.APPEND_CUSTOMERS)
    assert_matches_sql(
        site.results("rejected_lines").read(), awkward_dir, customers_sql.UPLOAD_REJECTS
    )
    assert_matches_sql(
        site.results("file_audits").read(), awkward_dir, customers_sql.UPLOAD_FILE_AUDIT
    )

    with pytest.raises(SimulatedCrash), stopping_after(0):
        loading.append_synthetic_cohorts(site, CohortSizes(), "b")
    for _ in range(2):
        loading.append_synthetic_cohorts(reopen_installation(site), CohortSizes(), "b")
    assert (
        site.customers.read().selectExpr("count(*)", "count(DISTINCT id)").first()
        == (customers_df.count() + 100,) * 2
    )


def test_invalid_customers_are_quarantined(site, awkward_dir):
    loading.quarantine_invalid(site, "today")
    expected_sql = f"SELECT id, bad_features FROM ({customers_sql.VALIDATE_CUSTOMERS}) WHERE NOT is_valid"
    assert_matches_sql(
        site.results("invalid_customers").read(), awkward_dir, expected_sql
    )


def test_saved_preparation_reproduces_its_snapshot(site):
    preparing.fit_and_snapshot(site, date(2025, 1, 1))
    loaded = reopen_installation(site).models.load_preparation(
        preparing.get_preparation_name(site, date(2025, 1, 1))
    )
    matrix_df = loaded.matrix(site.customers.read().where("is_processed = 1"))
    assert_same_rows(
        collect_rows(matrix_df),
        collect_rows(site.snapshots.read().drop("snapshot_date")),
        tolerance=0,
    )


def test_previous_model_serves_until_new_model_is_saved(site):
    with pytest.raises(SimulatedCrash), stopping_after(2):
        training.train(site, full=True, settings=SMALL_FOREST)
    assert reopen_installation(site).serving_model().version == awkward.SERVING_VERSION
    plan = training.train(reopen_installation(site), full=True, settings=SMALL_FOREST)
    assert plan.version == site.serving_model().version == "model_v10"
    assert site.registry.read().where("is_active = 1").count() == 1
    assert (
        site.customers.read().where("is_processed = 1").count()
        == plan.trained_on_records
    )
    assert site.models.load(awkward.SERVING_VERSION).cutoff == 0.54


def test_customers_that_arrive_during_training_stay_pending(site):
    with pytest.raises(SimulatedCrash), stopping_after(3):
        training.train(site, settings=SMALL_FOREST)
    loading.append_synthetic_cohorts(site, CohortSizes(), "late")
    assert (
        training.train(reopen_installation(site), settings=SMALL_FOREST).version
        == "model_v10"
    )
    assert site.customers.read().where("is_processed = 0").count() == 100
    assert training.train(site, settings=SMALL_FOREST).new_records == 100
    assert training.train(site, settings=SMALL_FOREST) is None


def test_degraded_daily_run_recovers_from_crashes(site):
    replace_run_history(
        site,
        ["GOOD"],
        mean_anomaly_score=5.0,
        std_anomaly_score=0.1,
        total_records_scored=1000,
    )
    assert (
        run_with_crashes(
            site, lambda reopened: daily.run_daily(reopened, SMALL_FOREST, now=NOW)
        )
        >= 8
    )
    assert daily.run_daily(reopen_installation(site), SMALL_FOREST, now=NOW) is None

    (run,) = site.runs.read().where("run_id > 0").collect()
    assert (run.model_version, run.status, run.trained_on_records) == (
        "model_v10",
        "DEGRADED",
        150,
    )
    assert [
        (alert.alert_type, alert.severity) for alert in collect_new_alerts(site)
    ] == [
        ("DEGRADED", "CRITICAL"),
        ("ROLLBACK", "CRITICAL"),
    ]
    assert site.models.versions() == sorted(
        ["model_v1", "model_v10", "Z", awkward.SERVING_VERSION]
    )
    assert site.serving_model().version == awkward.SERVING_VERSION
    assert site.customers.read().where("is_processed = 0").isEmpty()

    scored_pdf = (
        site.models.load("model_v10").score(site.customers.read()).toArrow().to_pandas()
    )
    expected_metrics = (
        scored_pdf.base_score.mean(),
        scored_pdf.base_score.std(ddof=0),
        100 * (scored_pdf.anomaly_label == -1).mean(),
    )
    assert (
        run.mean_anomaly_score,
        run.std_anomaly_score,
        run.anomaly_rate_pct,
    ) == pytest.approx(expected_metrics)
    (tiers,) = site.results("tiers").read().collect()
    assert tiers[-3:] == pytest.approx(
        np.percentile(scored_pdf.base_score, [70, 90, 98])
    )


def test_daily_job_is_noop_after_rollback_to_version_without_package(site):
    replace_run_history(
        site,
        ["GOOD"],
        mean_anomaly_score=5.0,
        std_anomaly_score=0.1,
        total_records_scored=1000,
    )
    plan = training.begin(site, "daily", SMALL_FOREST)
    versions.register_version(site, "long gone", 1, "", NOW, "without a package")
    assert daily.run_daily(site, SMALL_FOREST, now=NOW).plan == plan
    assert registry.active_version(site.registry.read()) == "long gone"

    def capture_state():
        return site.models.versions(), [
            table.read().count() for table in (site.registry, site.runs, site.alerts)
        ]

    state_before = capture_state()
    assert (
        daily.run_daily(
            reopen_installation(site), SMALL_FOREST, now=datetime(2025, 3, 2)
        )
        is None
    )
    assert capture_state() == state_before
    assert site.snapshots.versions().collect() == [(NOW.date(), "model_v10")]


def test_each_training_run_writes_a_feature_snapshot(spark, site, awkward_dir):
    actual = collect_rows(training_plans.training_snapshots(spark, awkward_dir))
    customers_df = site.customers.read()
    serving_preparation = site.serving_model().preparation
    expected = [
        {"snapshot_date": date(2025, 1, day), "id": row["id"], "model_version": version}
        | row
        for day, version, preparation in [
            (1, "model_v10", serving_preparation),
            (3, "model_v11", fit_preparation(customers_df)),
        ]
        for row in collect_rows(preparation.matrix(customers_df))
    ]
    assert_same_rows(actual, expected)


def test_daily_job_failure_raises_an_alert(site, monkeypatch):
    monkeypatch.setattr(training, "refit_model", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        daily.run_daily(site)
    assert [
        (alert.alert_type, alert.severity) for alert in collect_new_alerts(site)
    ] == [("PIPELINE_FAIL", "CRITICAL")]


def test_cold_start_with_crashes_matches_uninterrupted_run(
    spark, empty_site, awkward_dir
):
    lines_df = spark.read.parquet(f"{awkward_dir}/upload_lines.parquet")
    run_with_crashes(
        empty_site, lambda reopened: daily.bootstrap_installation(reopened, lines_df)
    )
    (expected,) = collect_rows(training_plans.cold_start(spark, awkward_dir))
    assert (
        expected.pop("pending_after")
        == empty_site.customers.read().where("is_processed = 0").count()
        == 0
    )
    assert_same_rows(collect_rows(empty_site.runs.read().select(*expected)), [expected])
    assert [
        expected[name] for name in ("model_version", "ks_distance", "trend_score")
    ] == ["model_v1", 0, 1]
    assert expected["anomaly_rate_pct"] == pytest.approx(
        15, abs=100 / expected["total_records_scored"]
    )


def test_evaluation_compares_against_latest_runs(site):
    scored_pdf = (
        site.serving_model()
        .score(site.customers.read().where("is_processed = 1"))
        .toArrow()
        .to_pandas()
    )
    statuses = [
        "GOOD",
        "GOOD",
        "GOOD",
        None,
        "good",
        "WARNING",
        "DEGRADED",
        "GOOD",
        "GOOD",
    ]
    replace_run_history(
        site,
        statuses,
        mean_anomaly_score=0.4,
        std_anomaly_score=0.2,
        total_records_scored=10**6,
    )
    run_with_crashes(
        site, lambda reopened: evaluation.evaluate(reopened, "today", now=NOW)
    )
    run = evaluation.evaluate(site, "today")
    baseline = np.random.default_rng(0).normal(0.4, 0.2, 10**6).clip(0, 1)
    assert run.ks_distance == pytest.approx(
        brute_force.ks_distance(scored_pdf.base_score, baseline), abs=0.002
    )
    assert (run.trend_score, run.total_records_scored) == (4.5 / 7, len(scored_pdf))
    assert site.runs.read().count() == len(statuses) + 1
    assert [alert.alert_type for alert in collect_new_alerts(site)].count(
        run.status
    ) == 1


def test_unchanged_scores_show_no_drift_against_stored_quantiles(site):
    limits = HealthLimits(
        ks_critical=1,
        min_anomaly_rate=0,
        max_anomaly_rate=100,
        drift_from_quantiles=True,
    )
    evaluation.evaluate(site, "monday", limits)
    assert evaluation.evaluate(site, "tuesday", limits).ks_distance <= 0.0025
    assert evaluation.evaluate(site, "wednesday").ks_distance > 0.1


def test_drift_against_latest_run_quantiles_is_exact(
    spark, site, awkward_dir, tmp_path, caplog
):
    scored = (
        site.serving_model()
        .score(site.customers.read().where("is_processed = 1"))
        .toArrow()
    )
    latest_run_id = max(
        awkward.tables()["model_metrics"],
        key=lambda run: (run["logged_at"], run["run_id"]),
    )["run_id"]
    (actual,) = training_plans.quantile_drift(spark, awkward_dir).collect()
    assert (
        actual.baseline_run_id,
        actual.n_quantiles,
        actual.total_records_scored,
    ) == (latest_run_id, 8, len(scored))
    baseline = np.array([0, 0, 0.2, 0.35, 0.35, 0.9, 1, 7])
    assert actual.ks_distance == pytest.approx(
        brute_force.ks_distance(scored["base_score"].to_numpy(), baseline)
    )
    assert actual.repeat_ks_distance <= 0.0025

    other_run_quantiles = [
        row
        for row in awkward.tables()["run_quantiles"]
        if row["run_id"] != latest_run_id
    ]
    (actual,) = training_plans.quantile_drift(
        spark, awkward.write(tmp_path / "bare", run_quantiles=other_run_quantiles)
    ).collect()
    assert (actual.n_quantiles, actual.ks_distance) == (
        0,
        0,
    ) and "no score quantiles" in caplog.text


@pytest.mark.parametrize(("deviation", "size"), [(None, 10), (-0.1, 10), (0.1, 0)])
def test_drift_is_zero_when_latest_run_metrics_are_invalid(site, deviation, size):
    replace_run_history(
        site,
        ["GOOD"],
        mean_anomaly_score=0.9,
        std_anomaly_score=deviation,
        total_records_scored=size,
    )
    assert evaluation.evaluate(site, "today").ks_distance == 0


def test_evaluation_and_daily_reports(spark, small_dir):
    (eval_report,) = training_plans.evaluate_model(spark, small_dir).collect()
    (daily_report,) = training_plans.daily_run(spark, small_dir).collect()
    assert (
        daily_report.total_records_scored
        == daily_report.trained_on_records
        == eval_report.total_records_scored + daily_report.new_records
    )
    assert (
        0
        == daily_report.pending_after
        <= daily_report.medium_threshold
        <= daily_report.high_threshold
        <= daily_report.critical_threshold
        <= 1
    )
    for report in (eval_report, daily_report):
        assert (report.active_version != report.model_version) == (
            report.status == "DEGRADED"
        )


def test_rollback_and_registry_changes_are_idempotent(site, awkward_dir):
    for _ in range(2):
        run_with_crashes(
            site,
            lambda reopened: versions.roll_back(
                reopened, datetime(2025, 1, 1), "today"
            ),
        )
    assert_matches_sql(
        registry.get_current_state(site.registry.read()),
        awkward_dir,
        registry_sql.ROLLBACK_MODEL,
    )
    (alert,) = collect_new_alerts(site)
    assert (
        awkward.SERVING_VERSION in alert.message
        and alert.model_version == registry.active_version(site.registry.read())
    )

    versions.apply_changes(site, site.existing.read("registry_changes"), "calls")
    versions.activate_version(site, "Z", NOW, "by hand")
    versions.apply_changes(site, site.existing.read("registry_changes"), "calls")
    assert [
        entry.model_version
        for entry in site.registry.read().where("is_active = 1").collect()
    ] == ["Z"]
    with pytest.raises(ModelNotFoundError):
        versions.activate_version(site, "legacy", NOW, "without a package")


def test_registry_changes_preserve_all_entries(site):
    original_df = site.existing.read("model_registry")
    changes_df = site.existing.read("registry_changes")
    versions.apply_changes(site, changes_df.limit(0), "none")
    assert_same_rows(
        collect_rows(site.registry.read().select(original_df.columns)),
        collect_rows(original_df),
    )
    versions.apply_changes(site, changes_df, "calls")
    versions.roll_back(site, datetime(2020, 1, 1), "earlier than every entry")
    versions.activate_version(site, "model_v1", datetime(2019, 1, 1), "earlier still")
    versions.apply_changes(site, changes_df, "the same calls")
    site.registry.compact(max_parts=1)
    registry_df = reopen_installation(site).registry.read()
    assert (
        registry_df.count() == original_df.count() + changes_df.distinct().count() + 2
    )
    assert (
        original_df.drop("is_active")
        .exceptAll(registry_df.select(original_df.drop("is_active").columns))
        .isEmpty()
    )
    (active,) = registry.get_current_state(registry_df).where("is_active").collect()
    assert (active.model_version, active.training_date) == (
        "model_v1",
        datetime(2019, 1, 1),
    )


def test_alert_backfill_creates_no_duplicates(site, awkward_dir):
    for batch in ("monday", "monday", "tuesday"):
        alerts.backfill_run_alerts(site, batch)
    new_alerts = collect_new_alerts(site)
    assert (
        len({alert.id for alert in new_alerts})
        == len(new_alerts)
        == len(run_sql(awkward_dir, monitoring_sql.DERIVE_ALERTS))
    )
