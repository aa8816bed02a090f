"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from lapsewatch.operators import reports, requests
from lapsewatch.operators.scoring import ExplainedModel, score_with_models
from lapsewatch.plans import monitoring
from lapsewatch.settings import Tiers
from lapsewatch.sources.tables import Tables
from tests.support import configured

JIT_LIMIT = (
    8000  # The JVM does not JIT-compile larger methods; interpreting them is 4x slower
)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield explain


def test_full_prediction_uses_single_python_eval_and_no_shuffle(tables, plan_of):
    explained_model = ExplainedModel.against(*tables.customers_and_model())
    predictions_df = requests.answer(
        tables.customers, requests.PREDICT, explained_model, Tiers()
    )
    plan = plan_of(
        predictions_df.filter("is_processed = 1").select("id", "risk_tier", "summary")
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "EqualTo(is_processed,1)" in plan and "market_id" not in plan
    assert "attributions(" not in plan_of(predictions_df.select("base_score"))


def test_all_models_share_one_scan(tables, plan_of):
    plan = plan_of(score_with_models(tables.customers, tables.packages.load_all()))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_generated_code_stays_below_jit_limit(tables, plan_of):
    models = tables.packages.load_all()
    for df in (
        models[0].preparation.matrix(tables.customers),
        score_with_models(tables.customers, models),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < JIT_LIMIT
        )


def test_market_ranking_applies_group_limit_before_shuffle(tables, plan_of):
    plan = plan_of(reports.get_top_risk_by_market(tables.customers, "monthlycharges"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_pending_filter_skips_scan_of_processed_customers(site, plan_of):
    site.customers.mark_all(site.customers.position(), "all")
    assert "FileScan" not in plan_of(site.customers.read().filter("is_processed = 0"))
    assert "Join" not in plan_of(site.customers.read())


def test_report_prunes_columns_and_pushes_down_date_filter(spark, small_dir, plan_of):
    plan = plan_of(monitoring.monitoring_summary(spark, small_dir))
    assert "GreaterThanOrEqual(logged_at" in plan and "trend_score" not in plan
