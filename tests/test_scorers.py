"""Test that saved scorers are self-contained and reproduce the installation's predictions."""

import pyarrow.parquet as pq
import pytest

from lapsewatch.cli import main
from lapsewatch.jobs import scorers
from lapsewatch.ml import calibrate_scorer, load_scorer, save_scorer
from lapsewatch.plans.scorers import export_scorer
from lapsewatch.session import checkpoint
from lapsewatch.sources.installation import Installation
from lapsewatch.sources.tables import Tables

PREDICTION_COLUMNS = (
    "model_version",
    "risk_score",
    "risk_tier",
    "anomaly_label",
    "is_anomaly",
    "summary",
)


@pytest.fixture(scope="module")
def home(spark, awkward_dir, tmp_path_factory):
    return Installation(
        spark, str(tmp_path_factory.mktemp("home")), Tables(spark, awkward_dir)
    )


@pytest.fixture(scope="module")
def saved(home, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("exports") / "scorer")
    assert main(["export", home.path, path]) == 0
    return path


@pytest.fixture(scope="module")
def scorer(spark, saved):
    return load_scorer(spark, saved)


def test_empty_background_skips_score_adjustment_and_explanation(spark, home, tmp_path):
    customers_df = home.existing.customers
    save_scorer(
        spark,
        calibrate_scorer(home.serving_model(), customers_df.limit(0)),
        f"{tmp_path}/bare",
    )
    for row in load_scorer(spark, f"{tmp_path}/bare").transform(customers_df).collect():
        assert (row.adjusted_score, row.summary, row.risk_tier == "Low") == (
            row.base_score,
            "",
            row.base_score < 0.25,
        )
