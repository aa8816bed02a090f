"""Distributed training and scoring of isolation forests, one per group, for up to thousands of groups.

Each tree needs only 256 rows, so a filter on a hash of the id downsamples a group of any size to a pool of about
27,000 candidates before the shuffle. Each forest is then trained on its pool in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.explanations import feature_name
from lapsewatch.functions.numbers import uniform
from lapsewatch.functions.risk import node_depth
from lapsewatch.kernels.trees import LEAF, NODE_FIELDS, Forest, grow_trees
from lapsewatch.operators.preparation import Preparation
from lapsewatch.operators.scoring import to_matrix
from lapsewatch.schemas import FOREST_TYPE
from lapsewatch.session import estimate_task_count
from lapsewatch.settings import ForestSettings

_FOREST_DTYPES = (np.int16, np.int16, np.int16, np.float64, np.int16)
_CHUNK_ROWS = 10_000
_TASK_ROWS = 125_000  # About 40 MB of prepared customer rows


def sample_order_expr(seed: str | int) -> str:
    """Return a SQL expression for the seeded random sort key used to sample customers for training."""
    return uniform(seed, "'pool'", "id")


def grow_forests(
    customers: DataFrame,
    key: str,
    preparation: Preparation,
    settings: ForestSettings,
    tasks: int,
) -> DataFrame:
    """Train a ``forest`` for each value of ``key`` and return one row per group.

    In addition to the features and ``id``, each input row must have its group's ``population`` and ``seed``.
    """
    required_rows = settings.n_trees * settings.sample_size
    target_pool_size = required_rows + 10 * math.sqrt(required_rows)
    sampled_df = customers.withColumn("draw", F.expr(sample_order_expr("seed"))).filter(
        f"draw * population < {target_pool_size}D"
    )
    pools_df = preparation.apply(sampled_df).select(
        F.col(key).alias("key"), "population", "seed", "draw", "id", "prepared"
    )

    def fit_group(pool: pa.Table) -> pa.Table:
        population = (
            pool["population"][0].as_py() if len(pool) >= required_rows else len(pool)
        )
        nodes = fit_forest_from_pool(
            pool, population, settings, pool["seed"][0].as_py()
        )
        return pa.table({"key": pool["key"][:1], "forest": pack_forest(nodes)})

    output_schema = (
        f"key {pools_df.schema['key'].dataType.simpleString()}, forest {FOREST_TYPE}"
    )
    return (
        pools_df.repartition(tasks, "key")
        .groupBy("key")
        .applyInArrow(fit_group, output_schema)
        .withColumnRenamed("key", key)
    )


def fit_seeded_forests(
    customers: DataFrame,
    population: int,
    preparation: Preparation,
    settings: ForestSettings,
    seeds: Sequence[int],
) -> DataFrame:
    """Train one ``forest`` per ``seed`` in a single scan, each sampling from all ``population`` customers."""
    seeded_df = customers.withColumn("population", F.lit(population)).withColumn(
        "seed", F.explode(F.lit(list(seeds)))
    )
    return grow_forests(seeded_df, "seed", preparation, settings, len(seeds))


def explode_nodes(forests_df: DataFrame) -> DataFrame:
    """Explode each ``forest`` into one row per node, with its depth and feature name. Leaves have a null threshold."""
    nodes = forests_df.selectExpr(
        "*",
        f"inline(arrays_zip({', '.join(f'forest.{name}' for name in NODE_FIELDS)}))",
    )
    return nodes.selectExpr(
        "* EXCEPT (forest, feature, threshold)",
        f"{node_depth('node')} AS depth",
        f"{feature_name('feature')} AS feature",
        f"IF(feature = {LEAF}, NULL, threshold) AS threshold",
    )


def estimate_sort_partitions(customers: DataFrame, n_rows: int) -> int:
    """Estimate the number of partitions needed to sort ``n_rows`` customers with their prepared features.

    Prepared features are over ten times the size of a compressed row, so one task per input split would hold gigabytes.
    """
    return max(estimate_task_count(customers), math.ceil(n_rows / _TASK_ROWS))


def chunk_count_expr(n_rows: str, tasks: int) -> str:
    """Return a SQL expression for the number of chunks to score a group in, capped at ``tasks``."""
    return f"least(ceil({n_rows} / {_CHUNK_ROWS}), {tasks})"


def score_by_group(
    prepared_df: DataFrame, forests_df: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Score each row with its group's forest and return ``key``, ``id`` and ``anomaly_score``.

    Every key must have a forest, and both inputs need ``n_chunks``, the number of tasks the key is split across.
    The forest is replicated to each chunk and sorted ahead of its rows, which are then scored batch by batch.
    This avoids broadcasting forests or holding an entire group in memory.
    """
    chunked_df = prepared_df.selectExpr(
        key, "int(pmod(xxhash64(id), n_chunks)) AS chunk", "id", "prepared"
    )
    replicated_df = forests_df.selectExpr(
        key, "explode(sequence(0, int(n_chunks) - 1)) AS chunk", "forest"
    )
    combined_df = chunked_df.unionByName(
        replicated_df, allowMissingColumns=True
    ).repartition(tasks, key, "chunk")
    # Arrow takes quadratic time to write long runs of null lists, so fill customer rows with an empty forest instead.
    empty_forest_expr = (
        f"struct({', '.join(f'array() AS {name}' for name in NODE_FIELDS)})"
    )
    combined_df = combined_df.sortWithinPartitions(key, F.isnotnull("id"))
    combined_df = combined_df.withColumn(
        "forest", F.expr(f"coalesce(forest, {empty_forest_expr})")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = None
        for batch in batches:
            forest_indices = np.flatnonzero(batch["id"].is_null()).tolist()
            for start, end in zip([-1, *forest_indices], [*forest_indices, len(batch)]):
                if start >= 0:
                    forest = Forest(unpack_forest(batch["forest"][start]))
                if len(group_rows := batch[start + 1 : end]):
                    scores = forest.anomaly_scores(
                        forest.path_lengths(to_matrix(group_rows["prepared"]))
                    )
                    yield group_rows.select([key, "id"]).append_column(
                        "anomaly_score", pa.array(scores)
                    )

    output_schema = f"{key} {chunked_df.schema[key].dataType.simpleString()}, id bigint, anomaly_score double"
    return combined_df.mapInArrow(score_batches, output_schema)


def fit_forest_from_pool(
    pool: pa.Table, population: int, settings: ForestSettings, seed: int
) -> dict[str, np.ndarray]:
    """Train a forest within a task on rows with ``draw``, ``id`` and ``prepared``. Input order does not matter."""
    sorted_pool = pool.sort_by([("draw", "ascending"), ("id", "ascending")])
    return grow_trees(
        to_matrix(sorted_pool["prepared"]),
        population,
        settings.n_trees,
        settings.sample_size,
        seed,
    )


def pack_forest(nodes: dict[str, np.ndarray]) -> pa.StructArray:
    """Serialize the node arrays into a single-element Arrow array of ``FOREST_TYPE``."""
    field_arrays = (
        nodes[name].astype(dtype) for name, dtype in zip(NODE_FIELDS, _FOREST_DTYPES)
    )
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in field_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, NODE_FIELDS)


def unpack_forest(forest: pa.StructScalar) -> dict[str, np.ndarray]:
    return {
        name: forest[name].values.to_numpy(zero_copy_only=False) for name in NODE_FIELDS
    }
