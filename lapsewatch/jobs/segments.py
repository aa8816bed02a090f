"""Compute and store per-market and per-week results. Each run overwrites the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import drift, markets
from lapsewatch.settings import FOREST, ForestSettings
from lapsewatch.sources.installation import Installation


def train_market_models(
    site: Installation, batch: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Fit and save a forest, cutoff and bounds per market with the serving model's preprocessing. Return the scores."""
    model = site.serving_model()
    fitted = markets.fit_market_forests(
        site.customers.read(), model.preparation, settings
    )
    site.results("market_forests").replace(
        fitted.models.withColumn("prepared_by", F.lit(model.version)), batch
    )
    return fitted.scores


def summarise_weekly_scores(site: Installation, batch: str) -> DataFrame:
    """Store and return one fixed-size summary of the serving model's scores per ingestion week."""
    model = site.serving_model()
    summary_table = site.results("weekly_summaries")
    summaries_df = drift.compute_weekly_summaries(model.score(site.customers.read()))
    summary_table.replace(
        summaries_df.withColumn("model_version", F.lit(model.version)), batch
    )
    return summary_table.read()
