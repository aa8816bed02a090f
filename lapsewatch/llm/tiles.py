"""Partition a group's pairwise comparisons into tiles, so that no task holds more than two bounded slices of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint

TILE_KEYS = ("group", "tile_row", "tile_column")

_MEMBERS_PER_SLICE = 2000
_SMALL_SLICE_SIZE = 128


def replicate_to_tiles(
    members_df: DataFrame,
    id_col: str,
    max_weight: int,
    max_members: int = _MEMBERS_PER_SLICE,
    min_slices: int = 1,
) -> DataFrame:
    """Replicate each member to every tile it belongs to. Single-member groups produce no tiles.

    ``members_df`` must contain ``id_col``, ``group``, ``weight`` and ``side``. If a group's sides are 0 and 1, each
    cross-side pair appears in exactly one tile. If they are null, all members are paired, and a pair only counts in
    the tile whose row and column are its two slices. The result adds ``slice`` and the ``TILE_KEYS`` columns. Each
    slice is limited to approximately ``max_weight`` total weight and ``max_members`` members.
    To avoid stragglers from medium-sized groups, a side is split into ``min_slices`` if each gets 128 members.
    """
    slice_fraction_sql = f"greatest(weight / {max_weight}, {1 / max_members}D)"

    def build_slice_count_sql(other_side: int) -> str:
        min_slices_sql = f"least(count_if(side IS DISTINCT FROM {other_side}) DIV {_SMALL_SLICE_SIZE}, {min_slices})"
        return f"int(greatest(ceil(sum(if(side = {other_side}, 0, {slice_fraction_sql}))), {min_slices_sql}))"

    grid_shapes_df = checkpoint(
        members_df.groupBy("group")
        .agg(
            F.count("*").alias("members"),
            F.expr(f"{build_slice_count_sql(1)} AS n_rows"),
            F.expr(f"{build_slice_count_sql(0)} AS n_columns"),
        )
        .filter("members > 1 AND n_rows > 0 AND n_columns > 0")
        .drop("members")
    ).coalesce(members_df.sparkSession.sparkContext.defaultParallelism)
    return (
        join_lookup_tables(members_df, [grid_shapes_df], [id_col])
        .filter("n_rows IS NOT NULL")
        .selectExpr(
            "*",
            f"int(pmod(xxhash64({id_col}, 1), if(side = 1, n_columns, n_rows))) AS slice",
            "explode(sequence(0, if(side = 1, n_rows, n_columns) - 1)) AS opposite",
        )
        .selectExpr(
            *members_df.columns,
            "slice",
            "CASE side WHEN 0 THEN slice WHEN 1 THEN opposite ELSE least(slice, opposite) END AS tile_row",
            "CASE side WHEN 0 THEN opposite WHEN 1 THEN slice ELSE greatest(slice, opposite) END AS tile_column",
        )
    )
