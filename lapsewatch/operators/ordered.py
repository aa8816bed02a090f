"""Row numbers, running totals, lookback windows and as-of joins that distribute large groups across tasks.

Spark evaluates each window partition in a single task, regardless of its size. These operators range-partition the
rows by sort order instead, so a large group spans many partitions ("slices"). Each slice is processed independently
and then adjusted with aggregates of the preceding slices. Range boundaries come from sampling, so the partitioned
rows are checkpointed before use to ensure that a retried task sees the same slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.session import checkpoint

BLOCK_ROWS = 50_000

_SLICE_COL = "_slice"
_ROW_BITS = 33  # Low bits of monotonically_increasing_id that hold the row index; the high bits hold the partition ID


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by ``order_by`` and add a consecutive row number. The ordering must have no ties."""
    return with_stored_row_number(
        checkpoint(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)),
        output_col,
        start,
    )


def with_stored_row_number(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Number the rows of a checkpointed, optionally filtered DataFrame in stored order, without shuffling them."""
    indexed_df = df.withColumn(output_col, F.monotonically_increasing_id())
    partition_id_expr = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset_expr} + {output_col} % {2**_ROW_BITS}L")
    )


def get_top_n(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    descending: bool = True,
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each task emits at most its local top ``n``."""
    struct_fields = ", ".join(
        [*order_by, *(column for column in df.columns if column not in order_by)]
    )
    top_df = df.orderBy(*order_by, ascending=not descending).limit(n)
    ranked_df = top_df.selectExpr(
        f"posexplode(sort_array(collect_list(struct({struct_fields})), {not descending})) AS (place, row)"
    )
    return ranked_df.selectExpr(f"place + 1 AS {rank_col}", "row.*")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<column>_upto`` and a group total ``<column>_total`` for each of ``sum_cols``.

    Both are computed per group of ``keys``. The key list may be empty, but key values must not be null.
    """
    sliced_df, keys = _assign_slices(df, keys, order_by)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    # Only the first and last group in a slice can cross its boundaries, so this has at most two rows per slice.
    boundary_totals_df = (
        sliced_df.groupBy(*keys, _SLICE_COL)
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in sum_cols))
        .selectExpr(
            *keys,
            _SLICE_COL,
            f"count(*) OVER ({partition_clause}) AS _n_slices",
            *(
                f"sum({column}) OVER ({partition_clause} ORDER BY {_SLICE_COL}) - {column} AS {column}_before"
                for column in sum_cols
            ),
            *(
                f"sum({column}) OVER ({partition_clause}) AS {column}_overall"
                for column in sum_cols
            ),
        )
        .filter("_n_slices > 1")
    )
    window_prefix = f"{partition_clause}, {_SLICE_COL} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    local_totals_df = _repartition_by_slice(sliced_df).selectExpr(
        "*",
        *(
            f"sum({column}) OVER ({window_prefix} CURRENT ROW) AS {column}_upto"
            for column in sum_cols
        ),
        *(
            f"sum({column}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {column}_total"
            for column in sum_cols
        ),
    )
    return local_totals_df.join(
        F.broadcast(boundary_totals_df), [*keys, _SLICE_COL], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{column}_upto + coalesce({column}_before, 0) AS {column}_upto"
            for column in sum_cols
        ),
        *(
            f"coalesce({column}_overall, {column}_total) AS {column}_total"
            for column in sum_cols
        ),
    )


def as_of_join(
    df: DataFrame,
    time_col: str,
    history_df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add a ``latest`` struct holding the most recent ``history_df`` row with matching keys at or before ``time_col``.

    ``order_by`` is the history's time column followed by its tie-breakers. ``keys`` may be empty, but key values must
    not be null.
    """
    payload_cols = [
        column for column in history_df.columns if column not in (*keys, *order_by)
    ]
    events_df = history_df.select(
        *keys,
        F.struct(*order_by, *payload_cols).alias("latest"),
        F.col(order_by[0]).alias("_at"),
    )
    events_df = events_df.unionByName(
        df.withColumn("_at", F.col(time_col)), allowMissingColumns=True
    )
    events_df = events_df.selectExpr(
        "*", "latest IS NULL AS _asks", "xxhash64(*) AS _tie"
    )
    sliced_df, keys = _assign_slices(events_df, keys, ["_at", "_asks", "_tie"])
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{partition_clause} ORDER BY {_SLICE_COL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Only the first group in a slice can continue from an earlier slice, so this has at most one row per slice.
    carryover_df = (
        sliced_df.groupBy(*keys, _SLICE_COL)
        .agg(F.max("latest").alias("latest"))
        .selectExpr(
            *keys, _SLICE_COL, f"max(latest) OVER ({preceding_window}) AS _inherited"
        )
        .filter("_inherited IS NOT NULL")
    )
    running_latest = F.expr(
        f"max(latest) OVER ({partition_clause}, {_SLICE_COL} ORDER BY _at, _asks ROWS UNBOUNDED PRECEDING)"
    )
    return (
        _repartition_by_slice(sliced_df)
        .withColumn("latest", running_latest)
        .filter("_asks")
        .join(F.broadcast(carryover_df), [*keys, _SLICE_COL], "left")
        .selectExpr(*df.columns, "greatest(latest, _inherited) AS latest")
    )


def with_lookback_columns(
    df: DataFrame,
    order_by: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``lookback_rows`` preceding rows in a global sort order.

    Rows are processed in overlapping blocks, each including the trailing rows of the previous block. The result also
    contains each row's zero-based ``position`` and its ``block``.
    """
    block_ids = F.expr(
        f"explode(sequence(position DIV {block_rows}, (position + {lookback_rows}) DIV {block_rows}))"
    )
    return (
        with_row_number(df, order_by, "position", start=0)
        .withColumn("block", block_ids)
        .withColumns(build_columns(Window.partitionBy("block").orderBy("position")))
        .filter(f"block = position DIV {block_rows}")
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Return a range-partitioned checkpoint with slice IDs, and the grouping keys (a constant if ``keys`` is empty)."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COL, F.spark_partition_id()
    )
    if not keys:
        partitioned_df = partitioned_df.withColumn("_everything", F.lit(0))
        keys = ["_everything"]
    return checkpoint(partitioned_df), keys


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.repartitionById(
        max(1, sliced_df.rdd.getNumPartitions()), _SLICE_COL
    )
