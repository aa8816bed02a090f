"""Per-market isolation forests, which score each customer relative to others in the same market."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import risk
from lapsewatch.operators.forests import (
    chunk_count_expr,
    grow_forests,
    score_by_group,
    estimate_sort_partitions,
)
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.percentiles import compute_percentiles_by_group
from lapsewatch.operators.preparation import Preparation
from lapsewatch.session import checkpoint
from lapsewatch.settings import FOREST, ForestSettings


class MarketForests(NamedTuple):
    """Training output: per-market ``models`` (forest, cutoff and score bounds) and per-customer ``scores``."""

    models: DataFrame
    scores: DataFrame


def fit_market_forests(
    customers: DataFrame, preparation: Preparation, settings: ForestSettings = FOREST
) -> MarketForests:
    """Train a forest per market and score its customers. Forests stay in a DataFrame for any number of markets."""
    market_customers_df = customers.filter("market_id IS NOT NULL")
    sizes_df, n_partitions = _plan_market_partitions(market_customers_df)
    enriched_df = join_lookup_tables(
        market_customers_df, [sizes_df], ["id"]
    ).withColumn("seed", F.lit(settings.seed))
    forests_df = checkpoint(
        join_lookup_tables(
            grow_forests(enriched_df, "market_id", preparation, settings, n_partitions),
            [sizes_df],
        )
    )
    scores_df = checkpoint(
        score_by_group(
            preparation.apply(enriched_df), forests_df, "market_id", n_partitions
        )
    )
    percentiles = {
        "global_min": 0,
        "cutoff": settings.cutoff_percentile,
        "global_max": 100,
    }
    limits = checkpoint(
        compute_percentiles_by_group(
            scores_df, ["market_id"], "anomaly_score", percentiles
        )
    )
    return MarketForests(
        join_lookup_tables(forests_df, [limits]),
        _apply_market_limits(scores_df, limits),
    )


def score_in_markets(
    customers: DataFrame, preparation: Preparation, models_df: DataFrame
) -> DataFrame:
    """Score customers with saved per-market models, dropping those whose market has no model."""
    limits = models_df.select("market_id", "global_min", "cutoff", "global_max")
    sizes_df, n_partitions = _plan_market_partitions(customers)
    sizes_df = sizes_df.join(limits, "market_id", "left_semi")
    enriched_df, forests_df = join_lookup_tables(
        customers, [sizes_df], ["id"]
    ), join_lookup_tables(models_df.select("market_id", "forest"), [sizes_df])
    enriched_df, forests_df = (
        df.filter("n_chunks IS NOT NULL") for df in (enriched_df, forests_df)
    )
    return _apply_market_limits(
        score_by_group(
            preparation.apply(enriched_df), forests_df, "market_id", n_partitions
        ),
        limits,
    )


def _plan_market_partitions(customers: DataFrame) -> tuple[DataFrame, int]:
    """Return each market's ``population`` and ``n_chunks``, and the partition count for all markets combined."""
    sizes_df = checkpoint(
        customers.groupBy("market_id").agg(F.count("*").alias("population"))
    )
    n_partitions = estimate_sort_partitions(
        customers, sizes_df.selectExpr("sum(population)").first()[0] or 0
    )
    return (
        sizes_df.selectExpr(
            "*", f"{chunk_count_expr('population', n_partitions)} AS n_chunks"
        ),
        n_partitions,
    )


def _apply_market_limits(scores_df: DataFrame, limits: DataFrame) -> DataFrame:
    return join_lookup_tables(scores_df, [limits], ["id"]).selectExpr(
        "id",
        "market_id",
        "anomaly_score",
        f"{risk.anomaly_label('anomaly_score', 'cutoff')} AS anomaly_label",
        f"{risk.base_score('anomaly_score', 'global_min', 'global_max')} AS base_score",
    )
