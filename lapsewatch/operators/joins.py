"""Size-aware joins that broadcast small tables and salt hot keys when a table is too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import IdCollision
from lapsewatch.session import checkpoint

BROADCAST_BYTES = 32 * 2**20

_MAX_HOT_KEYS = 2000
_ROWS_PER_SALT = 20_000
_MAX_SALTS = 32_768
_STREAM_SALTS = 16


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's JSON-serialized size is at most ``BROADCAST_BYTES``."""
    return (
        table.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Add a broadcast hint if the table is small enough, or a sort-merge join hint otherwise.

    ``max_bytes`` is a caller-guaranteed upper bound on the table's size. If it is within the broadcast threshold,
    the table is not measured.
    """
    return (
        F.broadcast(table)
        if max_bytes <= BROADCAST_BYTES or can_broadcast(table)
        else table.hint("merge")
    )


def join_lookup_tables(
    df: DataFrame, tables: Sequence[DataFrame], salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Left-join each lookup table to ``df``, using the table's first column as the join key.

    The key must be unique in the lookup table and exist in ``df`` with the same type. If a table is too large to
    broadcast, hot keys are salted with a hash of ``salt_cols``. Omit ``salt_cols`` if the keys cannot be skewed.
    """
    joined_df = df
    for table in tables:
        key = table.columns[0]
        if can_broadcast(table):
            joined_df = joined_df.join(F.broadcast(table), key, "left")
        elif not salt_cols:
            joined_df = joined_df.join(table.hint("merge"), key, "left")
        elif df.isStreaming:
            # Hot keys cannot be detected up front in a stream, so give every key a small, fixed number of salts.
            replicated_df = table.withColumn(
                "_salt", F.expr(f"explode(sequence(0L, {_STREAM_SALTS - 1}))")
            ).hint("merge")
            salted_df = joined_df.withColumn(
                "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_STREAM_SALTS))
            )
            joined_df = salted_df.join(replicated_df, [key, "_salt"], "left").drop(
                "_salt"
            )
        else:
            joined_df = _salted_join(
                joined_df, table, key, _find_hot_keys(df, key), salt_cols
            )
    return joined_df


def get_rows_to_insert(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    table_name: str,
) -> DataFrame:
    """Return a checkpoint of the rows whose unique ``key`` is not in ``existing_df``.

    Raises ``IdCollision`` if a key already exists with different values in ``compare_cols``. Databases may store
    less precision than Spark, so doubles only need to match within 1e-4 (absolute or relative) and timestamps within
    a second.
    """
    dtypes, match_conditions = dict(df.dtypes), []
    for column in compare_cols:
        tolerance_exprs = {
            "double": f"abs({column} - _there.{column}) <= 1e-4 * greatest(1, abs({column}))",
            "timestamp_ntz": f"timestampdiff(SECOND, {column}, CAST(_there.{column} AS TIMESTAMP_NTZ)) = 0",
        }
        match_conditions.append(
            f"({column} <=> _there.{column} OR {tolerance_exprs.get(dtypes[column], 'false')}) IS TRUE"
        )
    joined_df = df.join(
        existing_df.select(key, F.struct(*compare_cols).alias("_there")), key, "left"
    )
    diff_df = checkpoint(
        joined_df.filter(f"_there IS NULL OR NOT ({' AND '.join(match_conditions)})")
    )
    if conflict := diff_df.filter("_there IS NOT NULL").first():
        raise IdCollision(
            f"{key} {conflict[key]} of {table_name} is one row in the database and another in the installation"
        )
    return diff_df.select(*df.columns)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hashes of the most frequent keys, including null, and the number of salts each needs.

    At most ``_MAX_HOT_KEYS`` are returned; any other key has too small a share of the rows to skew the join.
    """
    counts_df = (
        df.groupBy(F.xxhash64(key).alias("_key_hash"))
        .count()
        .filter(f"count > {_ROWS_PER_SALT}")
    )
    top_keys_df = counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    salt_count_expr = f"least(ceil(count / {_ROWS_PER_SALT}), {_MAX_SALTS})"
    return checkpoint(
        top_keys_df.selectExpr("_key_hash", f"{salt_count_expr} AS _salts")
    )


def _salted_join(
    df: DataFrame, table: DataFrame, key: str, hot: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join on key and salt, assigning each ``df`` row one salt and replicating ``table`` rows once per salt."""

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = input_df.withColumn("_key_hash", F.xxhash64(key)).join(
            F.broadcast(hot), "_key_hash", "left"
        )
        return with_salt_counts_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salt_count = F.expr("coalesce(_salts, 1)")
    replicated_df = add_salt(
        table, F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).hint("merge")
    return (
        add_salt(df, F.pmod(F.xxhash64(*salt_cols), salt_count))
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )
