"""Test that data read repeatedly during retraining is split across Parquet files for parallel reads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch import session
from lapsewatch.jobs import daily, evaluation
from lapsewatch.streaming.customers import retrain_on_history


@pytest.fixture(autouse=True)
def files_of_ten_rows(monkeypatch):
    monkeypatch.setattr(session, "FILE_ROWS", 10)


def test_evaluation_writes_all_scores_within_file_row_limit(site):
    model = site.serving_model()
    expected_df = model.score(site.customers.read().filter("is_processed = 1")).select(
        "base_score", "anomaly_label"
    )
    scores_df = evaluation.score_processed(site, model)
    assert sorted(scores_df.collect()) == sorted(expected_df.collect())
    assert len(scores_df.inputFiles()) >= scores_df.count() / 10 > 1


def test_history_replay_ingests_full_month_within_file_row_limit(
    spark, site, monkeypatch
):
    monkeypatch.setattr(daily, "run_daily", lambda *args: None)
    month_df = site.existing.customers.selectExpr(
        "* EXCEPT (created_at)", "TIMESTAMP_NTZ '2024-07-01' AS created_at"
    )
    retrain_on_history(site, month_df)
    history_dir = Path(site.path.removeprefix("file:")) / "history"
    row_counts = [
        pq.read_metadata(file).num_rows for file in history_dir.rglob("*.parquet")
    ]
    assert max(row_counts) == 10 and sum(row_counts) == month_df.count()
    assert site.customers.read().count() == 2 * sum(row_counts)
