"""Exact pairwise Kolmogorov-Smirnov distances for any number of samples, using iterative histogram refinement.

A histogram of two samples gives the gap between their empirical CDFs at each bin's upper edge, and an upper bound on
the gap inside the bin. A bin is a *candidate* only if its bound exceeds the maximum gap found so far. Each pass splits
the candidate bins of all pairs into one shared histogram table. Once the bins are small enough, a final pass enumerates
their distinct values, which resolves all candidates. This usually takes two to four passes and at most eight, for any
number of samples. Histograms, candidates and distances stay distributed; only their sizes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import broadcast_if_small, join_lookup_tables
from lapsewatch.session import checkpoint

# Bins are keyed by their lower edge and have power-of-two widths, so bin assignment has no rounding error.
FIRST_BITS, PASS_BITS, MAX_BITS = 10, 8, 58
MAX_LISTED = 2048

_BINS_PER_BATCH = 2**18
_BYTES_PER_BIN = 128  # Upper bound for a bin, or for a sub-bin plus its share of the histogram row overhead
_COMPARISON_SCHEMA = """pair struct<a int, b int>, size_a double, size_b double, widest double,
    cell double, before_a double, before_b double, bound double, weight double"""


def compute_ks_matrix(values: DataFrame, n_samples: int) -> DataFrame:
    """Return ``a``, ``b``, ``size_a``, ``size_b`` and ``ks_distance`` for each pair of non-empty samples ``a < b``.

    ``values`` has a zero-based sample index ``side`` and a ``value`` in [0, 1]. It is scanned once per pass, so it
    should be materialized.
    """
    sample_ids_df = values.sparkSession.range(max(n_samples - 1, 0))
    candidates_df = sample_ids_df.selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {n_samples - 1})) AS b"
    ).selectExpr(
        "struct(a, b) AS pair",
        *(
            f"0D AS {name}"
            for name in "size_a size_b widest cell before_a before_b".split()
        ),
    )
    binned_df = values.selectExpr("side", "value", "0D AS cell")
    bits = FIRST_BITS
    pass_dfs = []
    max_sub_bins = n_samples * (2**FIRST_BITS + 1)
    while True:
        histogram_df = broadcast_if_small(
            _histogram(binned_df, bits), max_sub_bins * _BYTES_PER_BIN
        )
        pass_dfs.append(checkpoint(_refine_candidate_bins(candidates_df, histogram_df)))
        agg_exprs = (F.max(name).alias(name) for name in ("size_a", "size_b", "widest"))
        pair_stats_df = (
            reduce(DataFrame.union, pass_dfs).groupBy("pair").agg(*agg_exprs)
        )
        candidates_df = pass_dfs[-1].filter("bound > widest")
        if len(pass_dfs) > 1 and bits is not None:
            # A pair's bins were compared independently, so the maximum gap from one may prune the others.
            candidates_df = join_lookup_tables(
                candidates_df.drop("widest"),
                [checkpoint(pair_stats_df.select("pair", "widest"))],
                ["cell"],
            )
            candidates_df = checkpoint(candidates_df.filter("bound > widest"))
        max_bins, max_weight = (
            (0, 0)
            if bits is None
            else candidates_df.selectExpr("2 * count(*)", "max(weight)").first()
        )
        if not max_bins:
            break
        bin_keys_df = candidates_df.selectExpr(
            "explode(array(pair.a, pair.b)) AS side", "cell"
        ).distinct()
        binned_df = values.selectExpr(
            "side", "value", f"{_bin_start_expr(bits)} AS cell"
        )
        binned_df = binned_df.join(
            broadcast_if_small(bin_keys_df, max_bins * _BYTES_PER_BIN),
            ["side", "cell"],
            "left_semi",
        )
        bits = (
            bits + PASS_BITS
            if max_weight > MAX_LISTED and bits + PASS_BITS <= MAX_BITS
            else None
        )
        max_sub_bins = max_bins * (max_weight if bits is None else 2**PASS_BITS)
    size_exprs = ("bigint(size_a) AS size_a", "bigint(size_b) AS size_b")
    return pair_stats_df.selectExpr(
        "pair.*", *size_exprs, "widest / (size_a * size_b) AS ks_distance"
    )


def _bin_start_expr(bits: int | None) -> str:
    """Build a SQL expression for the lower edge of a value's bin of width ``2 ** -bits``.

    If ``bits`` is None, each distinct value gets its own bin.
    """
    return "value + 0D" if bits is None else f"floor(value * {2**bits}D) / {2**bits}D"


def _histogram(values: DataFrame, bits: int | None) -> DataFrame:
    """Aggregate the non-empty sub-bins of each ``side`` and ``cell`` into a ``parts`` array."""
    sub_bins_df = values.groupBy(
        "side", "cell", F.expr(f"{_bin_start_expr(bits)} AS start")
    ).agg(
        F.expr("double(count(*)) AS count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return checkpoint(
        sub_bins_df.groupBy("side", "cell").agg(
            F.expr("collect_list(struct(start, count, low, high)) parts")
        )
    )


def _refine_candidate_bins(
    candidates_df: DataFrame, histogram_df: DataFrame
) -> DataFrame:
    for side in "ab":
        candidates_df = candidates_df.withColumn(side, F.col(f"pair.{side}"))
        candidates_df = candidates_df.join(
            histogram_df.toDF(side, "cell", f"parts_{side}"), [side, "cell"]
        )
    return candidates_df.mapInArrow(_compare_batches, _COMPARISON_SCHEMA)


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_sub_bins = sum(
            batch[f"parts_{side}"].value_lengths().to_numpy() for side in "ab"
        )
        chunk_offsets = np.flatnonzero(
            np.diff(n_sub_bins.cumsum() // _BINS_PER_BATCH, prepend=-1)
        )
        yield from (
            _compare_bins(batch[start:end])
            for start, end in pairwise([*chunk_offsets, len(batch)])
        )


def _compare_bins(candidates: pa.RecordBatch) -> pa.RecordBatch:
    """Return the sub-bins that remain candidates. Each bin's first sub-bin is always kept to carry the maximum gap.

    Gaps are computed by cross-multiplying counts and sample sizes. Per-sample arrays have one row for each sample.
    """
    sub_bin_lists = [candidates[f"parts_{side}"] for side in "ab"]
    entries = pa.concat_arrays([list_array.flatten() for list_array in sub_bin_lists])
    start, count, low, high = (field.to_numpy() for field in entries.flatten())
    lengths = np.concatenate(
        [list_array.value_lengths() for list_array in sub_bin_lists]
    )
    side, row = np.divmod(np.repeat(np.arange(len(lengths)), lengths), len(candidates))
    side, row, start, count, low, high = np.array([side, row, start, count, low, high])[
        :, np.lexsort((start, row))
    ]

    sub_bin_offsets = np.flatnonzero(
        (np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 0)
    )
    counts = np.add.reduceat(
        np.array([count * (1 - side), count * side]), sub_bin_offsets, axis=1
    )
    has_multiple_values = np.minimum.reduceat(
        low, sub_bin_offsets
    ) < np.maximum.reduceat(high, sub_bin_offsets)
    weight = np.maximum.reduceat(np.where(low < high, count, 1), sub_bin_offsets)
    row = row[sub_bin_offsets].astype(np.int64)
    row_offsets = np.flatnonzero(np.diff(row, prepend=-1))

    def stack_pair_columns(prefix: str) -> np.ndarray:
        return np.array([candidates[f"{prefix}_{side}"].to_numpy() for side in "ab"])

    # Sample sizes come from the first pass, where a single bin contains every value.
    sizes = np.maximum(
        stack_pair_columns("size"), np.add.reduceat(counts, row_offsets, axis=1)
    )[:, row]
    prefix_sums = counts.astype(np.int64).cumsum(axis=1) - counts.astype(np.int64)
    counts_before = (
        prefix_sums
        - prefix_sums[:, row_offsets[row]]
        + stack_pair_columns("before")[:, row]
    )
    scaled_cdf_start = counts_before * sizes[::-1]
    scaled_cdf_end = (counts_before + counts) * sizes[::-1]
    gaps = np.maximum.reduceat(
        np.abs(scaled_cdf_end[0] - scaled_cdf_end[1]), row_offsets
    )
    max_gap = np.maximum(gaps, candidates["widest"].to_numpy())[row]
    upper_bound = (scaled_cdf_end - scaled_cdf_start[::-1]).max(
        axis=0
    ) * has_multiple_values
    output_indices = np.union1d(row_offsets, np.flatnonzero(upper_bound > max_gap))
    columns = {
        "size_a": sizes[0],
        "size_b": sizes[1],
        "widest": max_gap,
        "cell": start[sub_bin_offsets],
    }
    columns |= {
        "before_a": counts_before[0],
        "before_b": counts_before[1],
        "bound": upper_bound,
        "weight": weight,
    }
    return pa.record_batch(
        {"pair": candidates["pair"].take(row[output_indices])}
        | {name: columns[name][output_indices] for name in columns}
    )
