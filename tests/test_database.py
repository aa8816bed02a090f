"""Tests for the database sync, using an embedded Derby database in the test's Spark JVM."""

import uuid
from datetime import datetime

import pytest

from lapsewatch.errors import IdCollision
from lapsewatch.jobs import versions
from lapsewatch.operators.cohorts import CohortSizes
from lapsewatch.operators.joins import get_rows_to_insert
from lapsewatch.schemas import INPUT_TABLES
from lapsewatch.session import create_local_df


@pytest.fixture
def url(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for table_name in ("model_registry", "model_metrics", "run_alerts"):
        create_local_df(spark, [], INPUT_TABLES[table_name].upper()).write.jdbc(
            jdbc_url, table_name
        )
    return jdbc_url


def test_skips_matching_rows_and_raises_on_id_collision(spark):
    def make_runs_df(*rows):
        records = [
            dict(zip(("run_id", "model_version", "ks_distance", "logged_at"), row))
            for row in rows
        ]
        return create_local_df(spark, records, INPUT_TABLES["model_metrics"])

    noon = datetime(2025, 1, 1, 12)
    source_df = make_runs_df(
        (1, "model_v1", 0.123456789, noon.replace(microsecond=400)),
        (2, "model_v2", None, noon),
    )

    def get_ids_to_insert(*target_rows):
        return [
            row.run_id
            for row in get_rows_to_insert(
                source_df,
                make_runs_df(*target_rows),
                "run_id",
                source_df.columns[1:],
                "runs",
            ).collect()
        ]

    assert get_ids_to_insert(
        (1, "model_v1", 0.12346, noon), (3, "theirs", 0.5, noon)
    ) == [2]
    for conflicting_row in [
        (1, "theirs", 0.12346, noon),
        (2, "model_v2", 0.0, noon),
        (2, "model_v2", None, noon.replace(2024)),
    ]:
        with pytest.raises(IdCollision, match=f"run_id {conflicting_row[0]} of runs"):
            get_ids_to_insert(conflicting_row)
