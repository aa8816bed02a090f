"""Rank statistics between score distributions: Kolmogorov-Smirnov (KS) distances and the area under the ROC curve.

The grouped functions take ``counts``: one row per group and distinct value, with a count column for each sample. Ties
therefore form a single CDF step, and frequent values are pre-aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, batched, groupby
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.functions.literals import double
from lapsewatch.functions.numbers import clip
from lapsewatch.operators.ordered import with_running_totals

# Histogram bins per standard deviation in the first pass, and the z-score beyond which each tail is a single bin.
_MIN_CELLS, _MAX_CELLS = 1024, 65_536
_TAIL = 7

# Bins over [0, 1] have power-of-two widths, so bin assignment is exact. A pass collects at most 2**16 bins per sample.
_FIRST_BITS, _PASS_BITS, _MAX_BITS = 10, 16, 62
_MAX_DOUBTFUL = 4096


class _Histogram(NamedTuple):
    """Sparse histogram with bins of width ``2 ** -bits``.

    ``numbers`` holds the bin ids. The remaining arrays have one row per sample and one column per bin.
    """

    bits: int
    numbers: np.ndarray
    before: np.ndarray
    after: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_ks_by_group(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    left: str,
    right: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's exact two-sample ``ks_distance``, along with any extra aggregates over ``counts``."""
    totals_df = with_running_totals(counts, keys, [value], [left, right])
    return totals_df.groupBy(*keys).agg(
        F.expr(_ks_statistic_expr(left, right)).alias("ks_distance"), *extra_aggs
    )


def compute_pairwise_ks(
    values: DataFrame, pairs: Sequence[tuple[int, int]]
) -> tuple[list[int], list[float]]:
    """Return the sample sizes and the exact KS distance for each pair, which is 0 if either sample is empty.

    ``values`` has a sample index ``side`` and a ``value`` in [0, 1]. A histogram gives the CDF gaps at bin edges and
    identifies candidate bins that could contain a larger gap. Further passes split only those bins, so ``values``
    should be checkpointed. Falls back to sorting when samples are so similar that thousands of candidate bins remain.
    """
    n_samples = max(map(max, pairs)) + 1
    histogram = _histogram(values.filter(f"side < {n_samples}"), n_samples, _FIRST_BITS)
    sizes, max_gaps, unresolved_pairs = (
        histogram.after.max(axis=1, initial=0),
        dict.fromkeys(pairs, 0.0),
        list(pairs),
    )
    while True:
        pair_masks = {}
        for a, b in unresolved_pairs:
            (before_a, before_b), (after_a, after_b) = (
                n[[a, b]] * sizes[[b, a], None] for n in histogram[2:4]
            )
            max_gaps[a, b] = np.abs(after_a - after_b).max(initial=max_gaps[a, b])
            has_multiple_values = histogram.low[[a, b]].min(axis=0) < histogram.high[
                [a, b]
            ].max(axis=0)
            pair_masks[a, b] = has_multiple_values & (
                np.maximum(after_a - before_b, after_b - before_a) > max_gaps[a, b]
            )
        unresolved_pairs, candidate_mask = [
            pair for pair in pair_masks if pair_masks[pair].any()
        ], np.any(list(pair_masks.values()), axis=0)
        if (
            not unresolved_pairs
            or candidate_mask.sum() > _MAX_DOUBTFUL
            or histogram.bits == _MAX_BITS
        ):
            break
        bits = min(
            histogram.bits + _PASS_BITS - int(candidate_mask.sum()).bit_length(),
            _MAX_BITS,
        )
        unresolved_df = values.filter(
            F.col("side").isin({side for pair in unresolved_pairs for side in pair})
        )
        histogram = _refine_histogram(
            unresolved_df,
            _Histogram(
                histogram.bits, *(field[..., candidate_mask] for field in histogram[1:])
            ),
            bits,
        )
    distances = {
        (a, b): float(gap / max(sizes[a] * sizes[b], 1))
        for (a, b), gap in max_gaps.items()
    }
    if unresolved_pairs:
        distances |= zip(
            unresolved_pairs, _compute_ks_by_sorting(values, unresolved_pairs)
        )
    return sizes.astype(int).tolist(), [distances[pair] for pair in pairs]


def _histogram(values: DataFrame, n_samples: int, bits: int) -> _Histogram:
    """Collect the non-empty bins of width ``2 ** -bits`` to the driver."""
    bin_expr = F.expr(f"floor(value * {2**bits}D)")
    bins_df = values.groupBy("side", bin_expr).agg(
        F.count("*"), F.min("value"), F.max("value")
    )
    sides, bin_ids, *bin_stats = (
        column.to_numpy() for column in bins_df.toArrow().columns
    )
    bin_ids, bin_indices = np.unique(bin_ids, return_inverse=True)
    count, low, high = (
        np.full((n_samples, len(bin_ids)), fill_value)
        for fill_value in (0.0, np.inf, -np.inf)
    )
    count[sides, bin_indices], low[sides, bin_indices], high[sides, bin_indices] = (
        bin_stats
    )
    return _Histogram(
        bits, bin_ids, count.cumsum(axis=1) - count, count.cumsum(axis=1), low, high
    )


def _refine_histogram(values: DataFrame, parents: _Histogram, bits: int) -> _Histogram:
    """Split ``parents`` into finer bins, offsetting cumulative counts by the count preceding each parent bin."""
    in_range_df = values.filter(
        f"floor(value * {2**parents.bits}D) IN ({', '.join(f'{n}L' for n in parents.numbers)})"
    )
    histogram = _histogram(in_range_df, len(parents.before), bits)
    parent_indices = np.searchsorted(
        parents.numbers, histogram.numbers >> (bits - parents.bits)
    )
    count_offsets = (
        parents.before[:, parent_indices]
        - histogram.before[:, np.searchsorted(parent_indices, parent_indices)]
    )
    return histogram._replace(
        before=histogram.before + count_offsets, after=histogram.after + count_offsets
    )


def _compute_ks_by_sorting(values: DataFrame, pairs: Sequence[tuple[int, int]]) -> Row:
    count_columns = {side: f"side_{side}" for pair in pairs for side in pair}
    grouped = values.filter(F.col("side").isin(*count_columns)).groupBy("value")
    counts_df = grouped.agg(
        *(
            F.expr(f"count_if(side = {side}) AS {name}")
            for side, name in count_columns.items()
        )
    )
    totals_df = with_running_totals(
        counts_df, [], ["value"], list(count_columns.values())
    )
    return totals_df.selectExpr(
        *(_ks_statistic_expr(count_columns[a], count_columns[b]) for a, b in pairs)
    ).first()


def compute_auc_by_group(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    positives: str,
    negatives: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's ``auc``: the fraction of positive-negative pairs where the positive has the higher value.

    Ties count as half.
    """
    u_statistic_expr = f"sum({positives} * ({negatives}_upto - {negatives} / 2))"
    auc_expr = F.expr(
        f"try_divide({u_statistic_expr}, double(sum({positives})) * sum({negatives})) AS auc"
    )
    return (
        with_running_totals(counts, keys, [value], [negatives])
        .groupBy(*keys)
        .agg(auc_expr, *extra_aggs)
    )


def compute_ks_to_clipped_normal(
    df: DataFrame, score: str, mean: float, stddev: float, n_draws: int
) -> float:
    """Compute the KS distance between scores in [0, 1] and ``n_draws`` normal draws clipped to [0, 1].

    The draws are evenly spaced quantiles, so they are deterministic and can be counted without being materialized.
    The CDF gap is evaluated at both edges of histogram bins that each hold under ``0.4 / sqrt(n_draws)`` of the draws,
    which keeps the binning error below the sampling error of random draws. If that requires too many bins, a coarse
    pass runs first, and only the bins that could contain the maximum gap are refined.
    """
    bins_per_stddev = min(max(math.isqrt(n_draws) + 1, _MIN_CELLS), _MAX_CELLS)
    n_sub_bins = math.isqrt(n_draws) // bins_per_stddev + 1
    offset_expr = f"({score} - {double(mean)})"
    z_score_expr = (
        clip(f"{offset_expr} / {double(stddev)}", -_TAIL, _TAIL)
        if stddev > 0
        else f"signum{offset_expr}"
    )
    # Scores of exactly 0 and 1 tie with the clipped draws, so they get their own bins.
    cell = f"struct(floor(part / {n_sub_bins}) AS number, int({score} = 1) - int({score} = 0) AS edge) AS cell"
    binned_df = df.selectExpr(
        score, f"floor({z_score_expr} * {bins_per_stddev * n_sub_bins}) AS part"
    ).selectExpr("*", cell)

    def reference_cdf(x: float, inclusive: bool) -> float:
        if x == float(inclusive):
            return x
        if stddev == 0:
            return float(mean < x or (inclusive and mean == x))
        return round(NormalDist(mean, stddev).cdf(x) * n_draws) / n_draws

    def collect_histogram(scores_df: DataFrame, *keys: str) -> list[Row]:
        agg_exprs = (
            F.min(score).alias("low"),
            F.max(score).alias("high"),
            F.count("*").alias("n"),
        )
        return sorted(scores_df.groupBy(*keys).agg(*agg_exprs).collect())

    def compute_max_gap(bins: Sequence[Row], count_offset: int) -> float:
        return max(
            max(
                reference_cdf(bin_row.low, False) - n_before / total,
                (n_before + bin_row.n) / total - reference_cdf(bin_row.high, True),
            )
            for bin_row, n_before in zip(
                bins, accumulate((bin_row.n for bin_row in bins), initial=count_offset)
            )
        )

    coarse_bins = collect_histogram(binned_df, "cell")
    *counts_before, total = accumulate(
        (bin_row.n for bin_row in coarse_bins), initial=0
    )
    distance = compute_max_gap(coarse_bins, 0) if total else 0.0
    # Swapping a bin's low and high values gives an upper bound on the gap inside it.
    candidate_bins = {
        bin_row.cell: n_before
        for bin_row, n_before in zip(coarse_bins, counts_before)
        if n_sub_bins > 1
        and compute_max_gap(
            [Row(low=bin_row.high, high=bin_row.low, n=bin_row.n)], n_before
        )
        > distance
    }
    for batch in batched(candidate_bins, max(1, 2 * _TAIL * _MAX_CELLS // n_sub_bins)):
        in_range_df = binned_df.filter(
            f"cell.edge = 0 AND cell.number IN ({', '.join(str(cell.number) for cell in batch)})"
        )
        for cell, sub_bins in groupby(
            collect_histogram(in_range_df, "cell", "part"),
            key=lambda bin_row: bin_row.cell,
        ):
            distance = max(
                distance, compute_max_gap(list(sub_bins), candidate_bins[cell])
            )
    return distance


def _ks_statistic_expr(left: str, right: str) -> str:
    """Build a SQL aggregate for the KS distance from two samples' running totals; null if either sample is empty.

    Fractions are cross-multiplied and divided only once, so rounding cannot push a distance over a threshold it equals.
    """
    gap_expr = f"abs(double({left}_upto) * {right}_total - double({right}_upto) * {left}_total)"
    return (
        f"try_divide(max({gap_expr}), double(max({left}_total)) * max({right}_total))"
    )
