"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    pairs_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable id. Roots are omitted.

    Edges always point from a node to a smaller *parent*. In each iteration, tasks first contract their partition to
    star graphs. A node with several parents then keeps the smallest and attaches the others to it, and pointer
    jumping halves the length of chains. No step collects a node's neighbours, so high-degree nodes are safe.
    """
    directed_df = pairs_df.toDF("a", "b").selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS parent"
    )
    edges_df = checkpoint(directed_df.filter("node != parent"))
    while True:
        n_partitions = edges_df.count() // links_per_task + 1
        edges_df = checkpoint(
            edges_df.coalesce(n_partitions).mapInArrow(
                _contract_to_stars, "node long, parent long"
            )
        )
        if _has_converged(edges_df):
            return edges_df.toDF("node", "component")
        min_parent_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        relinked_df = join_lookup_tables(
            edges_df,
            [min_parent_df, min_parent_df.toDF("parent", "grandparent")],
            ["node", "parent"],
        ).selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "if(parent = lowest, coalesce(grandparent, parent), lowest) AS parent",
        )
        edges_df = checkpoint(relinked_df.distinct())


def with_components(
    df: DataFrame, node_col: str, components_df: DataFrame, key: str
) -> DataFrame:
    """Add the ``component_id`` of each row's ``node_col``, defaulting to the node's own id."""
    joined_df = join_lookup_tables(
        df, [components_df.toDF(node_col, "component_id")], [key]
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))


def find_min_reachable(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        parents = nodes[find_min_reachable(len(nodes), *endpoints)]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            pa.array(nodes != parents)
        )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no node has multiple parents, and every parent is a root."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, n_parents, is_parent)"
    )
    return (
        roles_df.groupBy("node")
        .agg(F.expr("sum(n_parents) + max(is_parent) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )
