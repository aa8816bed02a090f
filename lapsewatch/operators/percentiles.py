"""Exact, linearly interpolated percentiles.

Avoids Spark's built-in ``percentile``, which collects every distinct value in a single task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.literals import double
from lapsewatch.operators.ordered import with_running_totals

# Bins per factor of e in the first pass (at most 1.5 million bins across all doubles), and sub-bins per bin in each
# refinement pass. A trillion scores take four passes.
_INITIAL_BIN_SCALE = 1024
_REFINEMENT_BINS = 16_384


class Percentiles(NamedTuple):
    """A column's non-null count and percentile values. ``values`` is empty if the count is zero."""

    count: int
    values: tuple[float, ...]


class _Bin(NamedTuple):
    """A histogram bin with ``count`` values from ``low`` to ``high``. ``before`` counts the values in lower bins."""

    column: str
    before: int
    count: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin if the bin's bounds determine it, otherwise ``None``."""
        if rank == self.before or self.low == self.high:
            return self.low
        return self.high if rank == self.before + self.count - 1 else None


def compute_exact_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> list[Percentiles]:
    """Compute percentiles of each column's finite, non-null values at the given integer ``percents``.

    Avoids a full sort or shuffle: a histogram locates the bin containing each target rank, and later passes refine
    only those bins. ``df`` is scanned once per pass, so checkpoint it if it is expensive to recompute.
    """
    histograms = _compute_histograms(
        df, {column: (column, _log_bin_expr(column)) for column in columns}
    )
    bins = {column: _build_bins(column, 0, histograms[column]) for column in columns}
    counts = {column: sum(bin_.count for bin_ in bins[column]) for column in columns}
    target_bins = {
        (column, rank): _find_bin_for_rank(bins[column], rank)
        for column in columns
        if counts[column]
        for percent in percents
        for rank in _get_percentile_position(percent, counts[column])[:2]
    }
    while unresolved_bins := {
        bin_ for (_, rank), bin_ in target_bins.items() if bin_.value_at(rank) is None
    }:
        sub_bins = _split_bins(df, unresolved_bins)
        target_bins = {
            key: _find_bin_for_rank(sub_bins.get(bin_, [bin_]), key[1])
            for key, bin_ in target_bins.items()
        }

    def interpolate_percentile(column: str, percent: int) -> float:
        *ranks, fraction = _get_percentile_position(percent, counts[column])
        low, high = (target_bins[column, rank].value_at(rank) for rank in ranks)
        return low + (high - low) * fraction

    return [
        Percentiles(
            counts[c],
            tuple(interpolate_percentile(c, p) for p in percents if counts[c]),
        )
        for c in columns
    ]


def compute_percentiles_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return ``n_rows`` and one column per named percentile for each group. Scales to any number and size of groups."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    agg_exprs = [F.expr("max(n_total) AS n_rows")]
    for name, percent in percents.items():
        low, high = (
            f"min(IF(n_upto > ({percent} * (n_total - 1) + {rounding_offset}) DIV 100, {value_col}, NULL))"
            for rounding_offset in (0, 99)
        )
        agg_exprs.append(
            F.expr(
                f"{low} + ({high} - {low}) * ({percent} * (max(n_total) - 1) % 100 / 100) AS {name}"
            )
        )
    return (
        with_running_totals(counts_df, keys, [value_col], ["n"])
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _log_bin_expr(value_expr: str) -> str:
    return f"floor(signum({value_expr}) * log1p(abs(double({value_expr}))) * {_INITIAL_BIN_SCALE})"


def _get_percentile_position(percent: int, count: int) -> tuple[int, int, float]:
    """Return a percentile's zero-based lower and upper ranks and the interpolation fraction between them.

    Integer arithmetic keeps the ranks exact.
    """
    rank, remainder = divmod(percent * (count - 1), 100)
    return rank, rank + (remainder > 0), remainder / 100


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return bins[bisect_right(bins, rank, key=lambda bin_: bin_.before) - 1]


def _build_bins(
    column: str, rank_offset: int, histogram: Iterable[tuple[float, float, int]]
) -> list[_Bin]:
    bins = []
    for low, high, count in sorted(histogram):
        bins.append(_Bin(column, rank_offset, count, low, high))
        rank_offset += count
    return bins


def _split_bins(df: DataFrame, bins: set[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split each bin into equal-width sub-bins, using a single pass over the data."""
    histogram_specs = {}
    for bin_ in bins:
        value_expr = f"IF({bin_.column} BETWEEN {double(bin_.low)} AND {double(bin_.high)}, {bin_.column}, NULL)"
        histogram_specs[bin_] = (
            value_expr,
            f"floor(({value_expr} - {double(bin_.low)}) / {double(bin_.high - bin_.low)} * {_REFINEMENT_BINS})",
        )
    in_range_df = df.filter(
        " OR ".join(
            f"{value_expr} IS NOT NULL" for value_expr, _ in histogram_specs.values()
        )
    )
    return {
        bin_: _build_bins(bin_.column, bin_.before, histogram)
        for bin_, histogram in _compute_histograms(in_range_df, histogram_specs).items()
    }


def _compute_histograms(
    df: DataFrame, histogram_specs: Mapping[object, tuple[str, str]]
) -> dict:
    """Compute the min, max and count of every bin for each (value expression, bin expression) pair."""
    stack_args = ", ".join(
        f"{index}, double({value_expr}), {bin_expr}"
        for index, (value_expr, bin_expr) in enumerate(histogram_specs.values())
    )
    bin_stats_df = (
        df.selectExpr(
            f"stack({len(histogram_specs)}, {stack_args}) AS (grid, value, cell)"
        )
        .filter("value IS NOT NULL")
        .groupBy("grid", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    keys = list(histogram_specs)
    histograms = defaultdict(list)
    for spec_index, _, *bin_stats in zip(*bin_stats_df.toArrow().to_pydict().values()):
        histograms[keys[spec_index]].append(tuple(bin_stats))
    return histograms
