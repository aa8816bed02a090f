"""Tests for ordering, joins, percentiles and distances on skewed data (one key or value in over a third of rows)."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import customers, distances, joins, ordered, reports
from lapsewatch.operators.percentiles import (
    compute_exact_percentiles,
    compute_percentiles_by_group,
)
from lapsewatch.session import collect_at_most
from tests import brute_force
from tests.support import configured, collect_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def skewed():
    rng, size = np.random.default_rng(0), 3000
    return pd.DataFrame(
        {
            "id": rng.permutation(size) * 2**33,
            "key": np.where(rng.random(size) < 0.6, 7, rng.integers(0, 40, size)),
            "value": np.where(rng.random(size) < 0.35, 0.25, rng.random(size)),
            "side": rng.integers(0, 2, size),
        }
    )


@pytest.fixture
def rows(spark, skewed):
    return spark.createDataFrame(pa.Table.from_pandas(skewed))


def test_row_numbers_are_consecutive_in_sort_order(rows, skewed):
    actual = (
        ordered.with_row_number(rows, [F.desc("value"), "id"], "place", start=2**40)
        .toArrow()
        .to_pandas()
    )
    assert (
        actual.id.tolist()
        == skewed.sort_values(["value", "id"], ascending=[False, True]).id.tolist()
    )
    assert actual.place.tolist() == list(range(2**40, 2**40 + len(skewed)))


@pytest.mark.parametrize("size", [1, 70, 5000])
def test_top_id_window_is_exact_after_sketch_pruning(rows, skewed, monkeypatch, size):
    monkeypatch.setattr(customers, "_MERGED_IDS", 3)
    monkeypatch.setattr(customers, "_SKETCH_ACCURACY", 100)
    top_ids = skewed.id.nlargest(size)
    assert customers.find_window_start(rows, size) == (top_ids.min(), len(top_ids))


def test_running_totals_carry_across_partitions(rows):
    actual = (
        ordered.with_running_totals(rows, ["key"], ["id"], ["side"])
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    assert actual.side_upto.tolist() == actual.groupby("key").side.cumsum().tolist()
    assert (
        actual.side_total.tolist()
        == actual.groupby("key").side.transform("sum").tolist()
    )


@pytest.mark.parametrize("block_rows", [3, 500])
def test_lookback_window_spans_block_boundaries(rows, block_rows):
    def build_rolling_sum(window):
        return {"recent": F.sum("side").over(window.rowsBetween(-7, 0))}

    actual = (
        ordered.with_lookback_columns(rows, ["id"], 7, build_rolling_sum, block_rows)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    assert len(actual) == 3000
    assert (
        actual.recent.tolist() == actual.side.rolling(8, min_periods=1).sum().tolist()
    )


def test_as_of_join_matches_history_across_many_partitions(rows, skewed):
    history_df = rows.where("value < 0.01 OR value BETWEEN 0.25 AND 0.26").select(
        "key", "value", "id"
    )
    history_rows = collect_rows(history_df)
    actual = collect_rows(
        ordered.as_of_join(rows, "value", history_df, ["value", "id"], ["key"])
    )
    assert len(actual) == len(skewed)
    for row in actual:
        candidates = [
            (h["value"], h["id"])
            for h in history_rows
            if h["key"] == row["key"] and h["value"] <= row["value"]
        ]
        assert (row["latest"] and tuple(row["latest"].values())) == max(
            candidates, default=None
        )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, rows, skewed, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 25)
    lookup_dfs = [
        spark.range(20).selectExpr("id key", "2 * id twice"),
        spark.range(1).selectExpr("id side", "5 five"),
    ]
    joined_df = joins.join_lookup_tables(rows, lookup_dfs, ["id"])
    actual = collect_rows(joined_df)
    assert len(actual) == len(skewed)
    assert all(
        row["twice"] == (2 * row["key"] if row["key"] < 20 else None) for row in actual
    )
    assert all(row["five"] == (None if row["side"] else 5) for row in actual)
    assert (
        "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (not limit)


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 7)"])
def test_shuffle_lookup_join_salts_hot_key_across_partitions(
    spark, rows, skewed, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 25)
    joined_df = joins.join_lookup_tables(
        rows.withColumn("key", F.expr(hot_key)), [spark.range(20).toDF("key")], ["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(skewed) and max(partition_sizes) < len(skewed) / 4
    )


def test_exact_percentiles_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(1), 2001
    columns = {
        "tied": np.where(rng.random(size) < 0.4, 0.5, rng.random(size)),
        "crowded": 0.5
        + rng.integers(0, 500, size) * 2.0**-53
        + (rng.random(size) < 0.01) * 1e-4,
        "wild": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-30, 300, size),
        "whole": rng.integers(-(2**31), 2**31, size).astype(np.int32),
        "constant": np.full(size, 3.0),
    }
    percents = [0, 1, 50, 70, 85, 98, 100]
    df = spark.createDataFrame(
        pa.table({**columns, "absent": pa.nulls(size, pa.float64())})
    ).limit(size - 1)
    *actual, all_null_result = compute_exact_percentiles(
        df, [*columns, "absent"], percents
    )
    assert all_null_result == (0, ())
    for values, percentiles in zip(columns.values(), actual):
        assert percentiles.count == size - 1
        assert percentiles.values == pytest.approx(
            np.percentile(values[:-1].astype(float), percents), rel=1e-11, abs=0
        )


def test_percentile_at_integer_rank_is_not_interpolated(spark):
    df = spark.range(91).selectExpr("id / 7 AS value")
    assert compute_exact_percentiles(df, ["value"], [70])[0].values == (63 / 7,)


def test_percentiles_by_group(rows, skewed):
    for row in collect_rows(
        compute_percentiles_by_group(
            rows, ["key"], "value", {"low": 0, "cut": 85, "high": 100}
        )
    ):
        values = skewed.value[skewed.key == row["key"]]
        assert row["n_rows"] == len(values)
        assert [row["low"], row["cut"], row["high"]] == pytest.approx(
            np.percentile(values, [0, 85, 100])
        )


def test_ks_and_auc_by_group(rows, skewed):
    counts_df = rows.groupBy("key", "value").agg(
        F.expr("sum(side) AS ones"), F.expr("sum(1 - side) AS zeros")
    )
    ks = dict(
        distances.compute_ks_by_group(
            counts_df, ["key"], "value", "ones", "zeros"
        ).collect()
    )
    auc = dict(
        distances.compute_auc_by_group(
            counts_df, ["key"], "value", "ones", "zeros"
        ).collect()
    )
    for key, group in skewed.groupby("key"):
        positives = group.value[group.side == 1].to_numpy()
        negatives = group.value[group.side == 0].to_numpy()
        assert ks[key] == pytest.approx(brute_force.ks_distance(positives, negatives))
        assert auc[key] == pytest.approx(
            np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5)
        )


@pytest.mark.parametrize("max_doubtful", [0, 4096])
def test_pairwise_ks_finds_cdf_gaps_within_histogram_bins(
    spark, skewed, monkeypatch, max_doubtful
):
    monkeypatch.setattr(distances, "_MAX_DOUBTFUL", max_doubtful)
    values = skewed.value.to_numpy()
    columns = [
        values,
        values**2,
        0.5 + values / 10**5,
        0.5 + values**3 / 10**5,
        values.round(),
        values[::-1],
    ]
    pairs = [(0, 1), (2, 3), (0, 4), (1, 2)]
    scores_df = spark.createDataFrame(pa.table(columns, list("abcdef"))).selectExpr(
        "posexplode(array(*)) (side, value)"
    )
    expected = [brute_force.ks_distance(columns[a], columns[b]) for a, b in pairs]
    assert distances.compute_pairwise_ks(scores_df, pairs) == (
        [len(values)] * 5,
        pytest.approx(expected),
    )
    assert distances.compute_pairwise_ks(scores_df, [(0, 5)])[1] == [0]


@pytest.mark.parametrize(
    ("mean", "deviation", "n_draws"),
    [(0.4, 0.3, 100_000), (0.9, 0.5, 7), (0.5, 0.1, 1), (-3, 0.1, 50), (0, 90, 999)]
    + [(mean, 0, 50) for mean in (0, 0.2, 1.5)],
)
def test_ks_to_clipped_normal_matches_brute_force(
    rows, skewed, mean, deviation, n_draws
):
    scores_df = rows.selectExpr("least(greatest(1.2D * value - 0.1D, 0), 1) AS score")
    quantiles = [
        mean + deviation * NormalDist().inv_cdf((i + 0.5) / n_draws)
        for i in range(n_draws)
    ]
    expected = brute_force.ks_distance(
        np.clip(1.2 * skewed.value - 0.1, 0, 1), np.clip(quantiles, 0, 1)
    )
    actual = distances.compute_ks_to_clipped_normal(
        scores_df, "score", mean, deviation, n_draws
    )
    assert actual == pytest.approx(expected, abs=min(0.002, 0.4 / math.sqrt(n_draws)))


def test_ks_to_clipped_normal_refines_histogram_for_large_draw_counts(
    rows, skewed, monkeypatch
):
    monkeypatch.setattr(distances, "_MAX_CELLS", 2)
    normal_cdf = np.sort(
        [NormalDist(0.5, 0.3).cdf(value) for value in skewed.value if value != 0.25]
    )
    empirical_cdf = np.arange(len(normal_cdf) + 1) / len(normal_cdf)
    expected = max(
        (normal_cdf - empirical_cdf[:-1]).max(), (empirical_cdf[1:] - normal_cdf).max()
    )
    actual = distances.compute_ks_to_clipped_normal(
        rows.where("value != 0.25"), "value", 0.5, 0.3, 10**12
    )
    assert actual == pytest.approx(expected, abs=0.4e-6)


def test_top_risk_by_market_is_unchanged_above_window_group_limit(spark, rows):
    scored_df = rows.selectExpr("id", "key AS market_id", "value")
    expected = sorted(reports.get_top_risk_by_market(scored_df, "value", 40).collect())
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert (
            sorted(reports.get_top_risk_by_market(scored_df, "value", 40).collect())
            == expected
        )


def test_collect_at_most_raises_instead_of_truncating(rows):
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_at_most(rows, 10, "rows")
