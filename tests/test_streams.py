"""Test that streaming jobs match their batch equivalents regardless of micro-batch boundaries and restarts."""

import json
import random
from contextlib import suppress
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch import schemas
from lapsewatch.jobs import versions
from lapsewatch.operators import joins, preparation
from lapsewatch.operators.registry import get_current_state
from lapsewatch.plans import customers_sql, streams, streams_sql
from lapsewatch.plans import requests as request_plans
from lapsewatch.session import create_local_df
from lapsewatch.settings import ForestSettings
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming import customers, registry, requests
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reopen_installation,
    collect_rows,
    stopping_after,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table to a job in three out-of-order micro-batches, injecting a failure during the second.

    The third batch is replayed to simulate a crash between the job's own commits and Spark's checkpoint commit.
    """

    def run(site, job, table_name, group_by=None):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)
        rng = random.Random(1)
        keys = (
            arrow_table[group_by].to_pylist()
            if group_by
            else rng.choices(range(3), k=len(arrow_table))
        )
        batch_assignments = [key % 3 for key in keys]

        def process_available():
            job(
                reopen_installation(site),
                Tables(spark, str(input_dir.parent)).stream(table_name),
            ).awaitTermination()

        for batch_id in range(3):
            pq.write_table(
                arrow_table.filter(
                    [assigned_id == batch_id for assigned_id in batch_assignments]
                ),
                input_dir / f"{batch_id}.parquet",
            )
            if batch_id == 1:
                with suppress(StreamingQueryException), stopping_after(1, RuntimeError):
                    process_available()
            process_available()
        for commit_file in tmp_path.glob("site/streams/*/commits/*2*"):
            commit_file.unlink()
        process_available()

    return run


def test_ingest(empty_site, awkward_dir, deliver):
    deliver(empty_site, customers.ingest_lines, "upload_lines", group_by="file_id")
    ingested_df = empty_site.customers.read()
    assert_matches_sql(ingested_df, awkward_dir, streams_sql.STREAM_INGEST)
    assert sorted(row.id for row in ingested_df.collect()) == list(
        range(1, ingested_df.count() + 1)
    )
    assert_matches_sql(
        empty_site.results("rejected_lines").read(),
        awkward_dir,
        customers_sql.UPLOAD_REJECTS,
    )


def test_ingest_from_landing_directory(empty_site, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("first", "second"):
        lines = [
            ",".join(awkward.VALID_FEATURES),
            ",".join(map(str, awkward.VALID_FEATURES.values())),
            "too,short",
        ]
        (tmp_path / "drop" / f"{name}.csv").write_text("\n".join(lines))
        customers.ingest_csv_folder(
            empty_site, str(tmp_path / "drop")
        ).awaitTermination()
    assert sorted(empty_site.customers.read().select("id", "tenure").collect()) == [
        (1, 12),
        (2, 12),
    ]
    rejected_df = (
        empty_site.results("rejected_lines")
        .read()
        .join(empty_site.results("file_names").read(), "file_id")
    )
    assert sorted(row.file_path.rsplit("/")[-1] for row in rejected_df.collect()) == [
        "first.csv",
        "second.csv",
    ]


def test_training_window(empty_site, awkward_dir, deliver):
    deliver(
        empty_site,
        lambda site, stream_df: customers.keep_training_window(
            site, stream_df, size=50
        ),
        "raw_customers",
    )
    expected_sql = f"FROM ({streams_sql.STREAM_TRAINING_WINDOW}) WHERE recency <= 50"
    assert_matches_sql(
        empty_site.results("training_window").read(), awkward_dir, expected_sql
    )


def test_daily_risk(site, awkward_dir, deliver):
    deliver(site, customers.keep_daily_risk, "raw_customers")
    assert_matches_sql(
        site.results("daily_risk").read(), awkward_dir, streams_sql.STREAM_DAILY_RISK
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_stream_scoring_with_large_vocabularies_matches_sql(
    spark, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(preparation, "INLINE_CLASSES", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert any(
        fit.is_long
        for fit in Tables(spark, awkward_dir).serving_model().preparation.fits
    )
    assert_matches_sql(
        streams.stream_daily_risk(spark, awkward_dir),
        awkward_dir,
        streams_sql.STREAM_DAILY_RISK,
    )


def test_streaming_predictions_match_batch(spark, site, awkward_dir, deliver):
    deliver(site, requests.answer, "api_requests")
    expected_df = request_plans.predict(spark, awkward_dir)
    assert_same_rows(
        collect_rows(site.results("answers").read().select(expected_df.columns)),
        collect_rows(expected_df),
    )
    n_requests = (
        site.existing.read("api_requests")
        .filter("route = 'predict'")
        .distinct()
        .count()
    )
    assert (
        site.results("refused_requests").read().count()
        == n_requests - expected_df.count()
    )


def test_model_switch(site, awkward_dir, deliver):
    deliver(site, requests.score_as_received, "api_requests")
    assert_matches_sql(
        site.results("request_scores").read(),
        awkward_dir,
        streams_sql.STREAM_MODEL_SWITCH,
    )


def test_late_requests_use_model_active_at_event_time(site, awkward_dir):
    changes_df = site.existing.read("registry_changes")
    versions.apply_changes(
        site,
        changes_df.withColumn(
            "changed_at", changes_df.changed_at + timedelta(days=365)
        ),
        "next year",
    )
    requests.score_as_received(
        site, site.existing.stream("api_requests")
    ).awaitTermination()
    assert_matches_sql(
        site.results("request_scores").read(),
        awkward_dir,
        streams_sql.STREAM_MODEL_SWITCH,
    )


def test_only_activations_and_updates_of_unknown_versions_switch_the_model(
    spark, empty_site, awkward_dir, tmp_path
):
    def make_timestamp(day):
        return datetime(2025, 1, day)

    operations = [
        ("activate", "Z"),
        ("activate", "model_v1"),
        ("update", "Z"),
        ("update", awkward.SERVING_VERSION),
    ]
    operations += [("activate", "Z"), ("update", awkward.SERVING_VERSION)]
    changes = [
        {
            "change_id": change_id,
            "change_type": change_type,
            "model_version": version,
            "changed_at": make_timestamp(2 * change_id),
        }
        for change_id, (change_type, version) in enumerate(operations, start=1)
    ]
    base_request = {"route": "predict", "body": json.dumps(awkward.VALID_FEATURES)}
    request_rows = [
        base_request
        | {"request_id": request_id, "received_at": make_timestamp(2 * request_id + 1)}
        for request_id in range(7)
    ]
    empty_site.models.save_tables(Tables(spark, awkward_dir).packages, "all")
    versions.apply_changes(
        empty_site, create_local_df(spark, changes, schemas.REGISTRY_CHANGES), "calls"
    )
    create_local_df(spark, request_rows, schemas.API_REQUESTS).write.parquet(
        f"{tmp_path}/api_requests.parquet"
    )
    requests.score_as_received(
        empty_site, Tables(spark, str(tmp_path)).stream("api_requests")
    ).awaitTermination()
    active_versions = [
        row.model_version
        for row in empty_site.results("request_scores")
        .read()
        .sort("request_id")
        .collect()
    ]
    assert active_versions == [
        None,
        "Z",
        "model_v1",
        "model_v1",
        awkward.SERVING_VERSION,
        "Z",
        "Z",
    ]


def test_running_stream_loads_newly_registered_model(
    spark, empty_site, awkward_dir, tmp_path
):
    arrow_table = pq.read_table(f"{awkward_dir}/api_requests.parquet")
    input_dir = tmp_path / "api_requests.parquet"
    input_dir.mkdir()
    query = requests.score_as_received(
        empty_site, Tables(spark, str(tmp_path)).stream("api_requests"), "0 seconds"
    )
    try:
        for route in ("predict", "explain"):
            pq.write_table(
                arrow_table.filter(
                    [name == route for name in arrow_table["route"].to_pylist()]
                ),
                input_dir / "_draft",
            )
            (input_dir / "_draft").rename(input_dir / f"{route}.parquet")
            query.processAllAvailable()
            reopened_site = reopen_installation(empty_site)
            reopened_site.models.save(
                Tables(spark, awkward_dir).packages.load("Z"), "new"
            )
            versions.register_version(
                reopened_site,
                "Z",
                1,
                "",
                min(arrow_table["received_at"].to_pylist()),
                "new",
            )
    finally:
        query.stop()
    scores_df = (
        empty_site.results("request_scores")
        .read()
        .join(spark.createDataFrame(arrow_table), "request_id")
    )
    assert set(scores_df.select("route", "model_version").collect()) == {
        ("predict", None),
        ("explain", "Z"),
    }


def test_request_quality(empty_site, awkward_dir, deliver):
    deliver(empty_site, requests.watch_quality, "api_requests")
    assert_matches_sql(
        empty_site.results("request_quality").read(),
        awkward_dir,
        streams_sql.STREAM_REQUEST_QUALITY,
    )


def test_registry_changes(site, awkward_dir, deliver):
    deliver(site, registry.follow_changes, "registry_changes")
    assert_matches_sql(
        get_current_state(site.registry.read()),
        awkward_dir,
        streams_sql.STREAM_REGISTRY_CHANGES,
    )


def test_each_micro_batch_creates_one_model_version_and_one_run(empty_site, deliver):
    settings = ForestSettings(n_trees=20, window_size=100)
    deliver(
        empty_site,
        lambda site, stream_df: customers.retrain(site, stream_df, settings=settings),
        "raw_customers",
    )
    runs = empty_site.runs.read().orderBy("run_id").collect()
    assert (
        [run.model_version for run in runs]
        == empty_site.models.versions()
        == ["model_v1", "model_v2", "model_v3"]
    )
    assert [run.trained_on_records for run in runs] == [runs[0].new_records, 100, 100]
    n_customers = len(awkward.tables()["raw_customers"])
    assert (
        sum(run.new_records for run in runs)
        == runs[-1].total_records_scored
        == n_customers
    )
    assert empty_site.results("tiers").read().count() == 3


def test_history_is_replayed_month_by_month(spark, awkward_dir):
    runs = streams.stream_retrain(spark, awkward_dir).orderBy("arrival_month").collect()
    months = sorted(
        customer["created_at"].date().replace(day=1)
        for customer in awkward.tables()["raw_customers"]
    )
    assert [(run.arrival_month, run.new_records) for run in runs] == [
        (m, months.count(m)) for m in sorted(set(months))
    ]
    status_scores = [
        {"GOOD": 1, "WARNING": 0.5, "DEGRADED": 0}[run.status] for run in runs
    ]
    for i, run in enumerate(runs):
        assert run.model_version == f"model_v{i + 1}"
        assert run.trend_score == (sum(status_scores[:i]) / i if i else 1)
        assert (
            run.global_min <= runs[0].global_min
            and run.global_max >= runs[0].global_max
        )
