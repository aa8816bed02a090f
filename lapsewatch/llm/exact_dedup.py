"""Exact deduplication using an extendible hash index on shared storage, implemented in pure Spark SQL.

A text's *key* is a hash of its bytes. The directory has one slot for each value of the key's first ``depth`` bits
and maps it to a bucket; a bucket holds the range of keys that begin with its own, possibly shorter, prefix. An
oversized bucket is split on its next bit, and the directory doubles if that bucket had a single slot. Each bucket is
processed by one task, which chains texts that share a key and compares their bytes, so collisions never merge texts.

Datasets under the index path:

``directory``  slot, bucket, and that bucket's local depth
``entries``    the documents shuffled to a bucket, by bucket and key; only the retained document stores the text
``followers``  remaining duplicates of skewed or previously indexed texts, each referencing its representative entry
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    ScratchDir,
    deduplicate_by_id,
    store,
    select_texts,
    without,
)
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint

# The directory is broadcast, so it is capped at four million slots; beyond that, buckets grow and their tasks spill.
MAX_DEPTH = 22

_ROW_BYTES = 96
_PREFIX_BITS_PER_PASS = 6
# Only this many of the largest keys are salted; any other is too small a share of the corpus to cause a straggler.
_MAX_SKEWED_KEYS = 100_000


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Skewed keys, whose texts exceed ``lane_bytes``, are salted and pre-aggregated."""

    bucket_bytes: int = 32 * 2**20
    lane_bytes: int = 2**20
    key_bits: int = 63


@dataclass
class Directory:
    """``buckets`` holds each bucket's local depth and prefix; ``depth`` is the global depth."""

    depth: int
    buckets: set[tuple[int, int]]

    @classmethod
    def of_slots(cls, slots_df: DataFrame) -> Directory:
        """Rebuild a directory from its stored slot rows."""
        spans = (
            slots_df.groupBy("bucket", "local_depth")
            .agg(F.min("slot"))
            .drop("bucket")
            .collect()
        )
        depth = max(local_depth for local_depth, _ in spans)
        return cls(
            depth,
            {
                (local_depth, first_slot >> (depth - local_depth))
                for local_depth, first_slot in spans
            },
        )

    def split(self, local_depth: int, prefix: int) -> list[tuple[int, int]]:
        if local_depth == self.depth:
            self.depth += 1
        child_buckets = [
            (local_depth + 1, 2 * prefix),
            (local_depth + 1, 2 * prefix + 1),
        ]
        self.buckets.remove((local_depth, prefix))
        self.buckets.update(child_buckets)
        return child_buckets

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with buckets numbered in key order."""
        spans = sorted(
            (prefix << (self.depth - depth), depth) for depth, prefix in self.buckets
        )
        spans_col = F.split(
            F.lit(",".join(f"{first_slot}:{depth}" for first_slot, depth in spans)), ","
        )
        return (
            spark.range(1, numPartitions=1)
            .select(F.posexplode(spans_col).alias("bucket", "span"))
            .selectExpr(
                "bucket",
                "int(split(span, ':')[0]) AS first",
                "int(split(span, ':')[1]) AS local_depth",
            )
            .selectExpr(
                f"explode(sequence(first, first + shiftleft(1, {self.depth} - local_depth) - 1)) AS slot",
                "bucket",
                "local_depth",
            )
        )


class HashIndex:
    """A persisted index written by ``build`` or ``extended``, in this Spark application or a previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.directory, self.entries, self._followers = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("directory", "entries", "followers")
        )

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> HashIndex:
        """Index every document under a new ``path``. Each text is shuffled once."""
        depth = min(
            MAX_DEPTH,
            settings.key_bits,
            (docs.sparkSession.sparkContext.defaultParallelism - 1).bit_length(),
        )
        initial_directory = Directory(
            depth, {(depth, prefix) for prefix in range(2**depth)}
        )
        return cls._write(
            _with_hash_key(docs, settings.key_bits), initial_directory, path, settings
        )

    def extended(
        self, docs: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> HashIndex:
        """Write a copy of this index with ``docs`` added under a new ``path``, splitting any oversized buckets.

        The original documents are not needed, but each of their distinct texts is shuffled and written again. This
        index is left unchanged and its ``key_bits`` overrides the setting. Ids that are already indexed are ignored.
        """
        settings = replace(settings, key_bits=self.directory.first().key_bits)
        new_docs_df = without(_with_hash_key(docs, settings.key_bits), self.groups())
        return self._write(
            new_docs_df,
            Directory.of_slots(self.directory),
            path,
            settings,
            earlier=self,
        )

    @classmethod
    def _write(
        cls,
        keyed_df: DataFrame,
        directory: Directory,
        path: str,
        settings: IndexSettings,
        earlier: HashIndex | None = None,
    ) -> HashIndex:
        spark = keyed_df.sparkSession
        row_bytes = F.octet_length("content") + _ROW_BYTES
        key_stats_df = checkpoint(
            keyed_df.groupBy("key").agg(
                F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
            )
        )
        skewed_keys_df = checkpoint(
            key_stats_df.filter(f"rows > 1 AND bytes > {settings.lane_bytes}")
            .orderBy(F.desc("bytes"), "key")
            .limit(_MAX_SKEWED_KEYS)
            .selectExpr(
                "key",
                f"ceil(least(bytes / {settings.lane_bytes}, sqrt(rows))) AS lanes",
            )
        )
        key_sizes_df = key_stats_df.join(
            F.broadcast(skewed_keys_df), "key", "left"
        ).selectExpr("key", "bigint(bytes / rows * coalesce(lanes, rows)) AS bytes")
        if earlier:
            key_sizes_df = key_sizes_df.union(
                _select_representatives(earlier.entries).select("key", row_bytes)
            )
            key_sizes_df = checkpoint(
                key_sizes_df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
            )
        _split_oversized_buckets(directory, key_sizes_df, settings)
        slots_df = store(
            directory.slots(spark).withColumn("key_bits", F.lit(settings.key_bits)),
            f"{path}/directory",
        )

        flagged_df = keyed_df.join(
            F.broadcast(skewed_keys_df), "key", "left"
        ).withColumn("copies", F.lit(1).cast("long"))
        salted_df = flagged_df.filter("lanes IS NOT NULL").withColumn(
            "lane", F.expr("pmod(xxhash64(doc_id), lanes)")
        )
        preaggregated_df = checkpoint(_resolve_duplicates(salted_df, "lane"))
        entries_df = (
            flagged_df.filter("lanes IS NULL")
            .drop("lanes")
            .unionByName(_select_representatives(preaggregated_df))
        )
        followers_df = _followers(preaggregated_df)
        if earlier:
            entries_df = entries_df.unionByName(
                _select_representatives(earlier.entries)
            )
            followers_df = followers_df.union(_followers(earlier.groups()))
        store(followers_df, f"{path}/followers")

        bucketed_df = _with_bucket(
            entries_df, slots_df, directory.depth, settings.key_bits
        )
        store(
            _resolve_duplicates(
                bucketed_df.repartitionById(len(directory.buckets), "bucket"), "bucket"
            ),
            f"{path}/entries",
        )
        return cls(spark, path)

    def groups(self) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document, without reading any text."""
        group_cols = ["keep_id", "group_size", "text_sha256"]
        representatives_df = self.entries.filter("copies > 1").select(
            F.col("doc_id").alias("entry_id"), *group_cols
        )
        followers_df = join_lookup_tables(
            self._followers, [representatives_df], ["doc_id"]
        )
        return (
            self.entries.select("doc_id", *group_cols)
            .unionByName(followers_df.select("doc_id", *group_cols))
            .selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "doc_id = keep_id AS kept",
                "text_sha256",
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up each document and return the ``keep_id`` of the byte-identical indexed text, or null if absent."""
        depth, key_bits = self.directory.selectExpr(
            "max(local_depth)", "max(key_bits)"
        ).first()
        probes_df = _with_bucket(
            _with_hash_key(docs, key_bits), self.directory, depth, key_bits
        )
        candidates_df = self.entries.filter("doc_id = keep_id").join(
            probes_df.select("bucket", "key").distinct(), ["bucket", "key"], "left_semi"
        )
        results_df = join_lookup_tables(
            probes_df,
            [checkpoint(candidates_df.select("content", "keep_id"))],
            ["doc_id"],
        )
        return results_df.select("doc_id", "keep_id")


def find_duplicate_groups(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its largest id. Rows with
    a null id are dropped, duplicate ids keep their greatest text, and other columns are ignored. Empty input returns
    no rows.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        return checkpoint(HashIndex.build(docs, scratch.path, settings).groups())


def drop_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return the deduplicated documents with all their columns."""
    return without(
        deduplicate_by_id(docs),
        find_duplicate_groups(docs, settings).filter("NOT kept"),
    )


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    content_df = select_texts(docs).selectExpr(
        "doc_id", "CAST(text AS BINARY) AS content"
    )
    return content_df.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)
    )


def _select_representatives(resolved_df: DataFrame) -> DataFrame:
    """Return the retained document of each duplicate group, with the group size as ``copies``."""
    return resolved_df.filter("doc_id = keep_id").selectExpr(
        "key", "doc_id", "content", "group_size AS copies"
    )


def _followers(resolved_df: DataFrame) -> DataFrame:
    return resolved_df.filter("doc_id != keep_id").selectExpr(
        "doc_id", "keep_id AS entry_id"
    )


def _key_prefix(depth: int, key_bits: int) -> Column:
    return F.shiftright("key", key_bits - depth).cast("int")


def _with_bucket(
    keyed_df: DataFrame, slots_df: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    with_slot_df = keyed_df.withColumn("slot", _key_prefix(depth, key_bits))
    return with_slot_df.join(
        F.broadcast(slots_df.select("slot", "bucket")), "slot"
    ).drop("slot")


def _split_oversized_buckets(
    directory: Directory, key_sizes_df: DataFrame, settings: IndexSettings
) -> None:
    """Split buckets, shallowest first, until each fits the size limit or cannot be split further.

    Bucket sizes are aggregated by key prefix, a few bits deeper per pass, so the driver collects at most one row per
    slot of a ``MAX_DEPTH`` directory.
    """
    max_depth = min(MAX_DEPTH, settings.key_bits)
    depth, sizes = min(directory.buckets)[0], {}
    while depth <= directory.depth and depth < max_depth:
        if depth not in sizes:
            sizes = _aggregate_sizes_by_prefix(
                key_sizes_df,
                depth,
                min(max_depth, depth + _PREFIX_BITS_PER_PASS),
                settings.key_bits,
            )
        for prefix in [
            prefix for local_depth, prefix in directory.buckets if local_depth == depth
        ]:
            n_bytes, n_keys = sizes[depth].get(prefix, (0, 0))
            if n_bytes > settings.bucket_bytes and n_keys > 1:
                directory.split(depth, prefix)
        depth += 1


def _aggregate_sizes_by_prefix(
    key_sizes_df: DataFrame, min_depth: int, max_depth: int, key_bits: int
) -> dict[int, dict[int, tuple[int, int]]]:
    """Return the total bytes and key count per prefix at each depth from ``min_depth`` to ``max_depth`` inclusive."""
    prefix_sizes_df = key_sizes_df.groupBy(_key_prefix(max_depth, key_bits)).agg(
        F.sum("bytes"), F.count("*")
    )
    sizes = {
        max_depth: {
            prefix: (n_bytes, n_keys)
            for prefix, n_bytes, n_keys in prefix_sizes_df.collect()
        }
    }
    for depth in range(max_depth - 1, min_depth - 1, -1):
        sizes[depth] = parent_sizes = {}
        for prefix, (n_bytes, n_keys) in sizes[depth + 1].items():
            total_bytes, total_keys = parent_sizes.get(prefix // 2, (0, 0))
            parent_sizes[prefix // 2] = total_bytes + n_bytes, total_keys + n_keys
    return sizes


def _resolve_duplicates(df: DataFrame, partition_col: str) -> DataFrame:
    """Within each ``partition_col`` value, rank the distinct texts of each key and choose the copy of each to keep."""
    key_window = Window.partitionBy(partition_col, "key").orderBy("content")
    content_window = Window.partitionBy(partition_col, "key", "content")
    ranked_df = df.withColumn("link", F.dense_rank().over(key_window)).withColumns(
        {
            "keep_id": F.max("doc_id").over(content_window),
            "group_size": F.sum("copies").over(content_window),
        }
    )
    return ranked_df.selectExpr(
        partition_col,
        "key",
        "link",
        "doc_id",
        "copies",
        "keep_id",
        "group_size",
        "sha2(content, 256) AS text_sha256",
        "if(doc_id = keep_id, content, NULL) AS content",
    )
