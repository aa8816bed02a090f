"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Exact duplicates are collapsed, and documents with too many shingles that occur nowhere else are filtered out, as
   their prefix cannot match anything. In most corpora only a small minority of documents remains.
2. Shingle frequencies are counted over the remaining documents and used to compute their signatures (see
   ``kernels.prefixes``). Documents that share a signature are candidates.
3. Candidate pairs are never materialized, since their number is quadratic in the size of a near-duplicate group.
   Instead, each document is verified against its *leader*, the most representative of its candidates. Those that match
   form one cluster and need no comparison with each other; the leader's unmatched documents form another.
4. The remaining candidates, across clusters or among unmatched documents, are processed in tiles of bounded size: first
   filtered by small sketches, which prune most of them, then verified on their full shingle sets (see
   ``kernels.overlaps``). A set is shuffled only to the tiles in which its sketch found a possible match.

Every edge that could merge two components is therefore tested. Shingles are compared by 64-bit hashes. Joins on a
signature or a leader are plain sort-merge joins of materialized tables, so Spark can split skewed keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components, with_components
from lapsewatch.llm.corpus import (
    ScratchDir,
    deduplicate_by_id,
    only,
    select_texts,
    without,
)
from lapsewatch.llm.kernels import overlaps
from lapsewatch.llm.kernels.prefixes import compute_signatures
from lapsewatch.llm.kernels.ragged import (
    distinct,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sum_segments,
    to_lists,
)
from lapsewatch.llm.kernels.words import Words, chunks, hash_windows
from lapsewatch.llm.repeats import (
    Fingerprints,
    find_repeated_fingerprints,
    build_short_fingerprints,
)
from lapsewatch.llm.tiles import TILE_KEYS, replicate_to_tiles
from lapsewatch.operators.joins import broadcast_if_small, join_lookup_tables
from lapsewatch.session import checkpoint, estimate_task_count

_BYTES_PER_WORD = 6
_STEPS_PER_DOUBLING = 6
_SHINGLE_SET_SCHEMA = "doc_id long, n_shared long, size long, shingles array<long>"

# Checkpoints an intermediate table. Each is smaller than the input texts, so it is coalesced to the input's task count.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JoinSettings:
    """Documents match when their sets of ``shingle_words``-word shingles have a similarity of at least ``percent``.

    A shingle is indexed individually if its document frequency is within the first of ``class_limits``, in pairs if
    within the second, and so on. A tile holds two slices of about ``slice_shingles`` shingles each. These two settings
    affect only performance.
    """

    shingle_words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (16, 4096)
    slice_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def similar(self, overlap, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A-Z are lower-cased. A text shorter than one shingle is treated as a single shingle; a text that is null or has no
    words has no shingles and matches nothing. Rows with a null id are dropped, duplicate ids are resolved by keeping
    the maximum text, and other columns are ignored. An empty input returns no rows.
    """
    texts = select_texts(docs)
    n_tasks = estimate_task_count(texts)

    def materialize(df: DataFrame) -> DataFrame:
        return checkpoint(df).coalesce(n_tasks)

    shingle_stats = materialize(_compute_shingle_stats(texts, materialize, settings))
    eligible_docs = shingle_stats.filter(
        f"doc_id = original AND n_shared > 0 AND 100 * n_shared >= {settings.percent} * n_shingles"
    )
    eligible_docs = texts.join(
        broadcast_if_small(eligible_docs.select("doc_id", "n_shared")), "doc_id"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        shingle_sets = scratch.store(
            eligible_docs.mapInArrow(
                partial(_build_shingle_sets, width=settings.shingle_words),
                _SHINGLE_SET_SCHEMA,
            ),
            "sets",
        )
        signatures = scratch.store(
            _build_signatures(shingle_sets, materialize, settings), "signatures"
        )
        clusters = materialize(
            _assign_clusters(shingle_sets, signatures, materialize, settings)
        )
        leader_edges = clusters.filter("family.follows").select(
            "doc_id", "family.leader"
        )
        candidates = materialize(
            _filter_by_sketch(
                materialize(
                    _find_unverified_candidates(
                        signatures, clusters, materialize, settings
                    )
                ),
                settings,
            )
        )
        components = connected_components(
            leader_edges.union(
                _find_remaining_edges(shingle_sets, signatures, candidates, settings)
            )
        )
    return with_components(shingle_stats, "original", components, "doc_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    return without(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, settings).filter("doc_id != component_id"),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their offsets."""
    words = Words(texts, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    hashes = hash_windows(
        words.hashes(),
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(widths, counts),
    )
    shingle_sets = [
        distinct(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _fingerprint_shingles(chunk: pa.RecordBatch, width: int) -> Fingerprints:
    hashes, offsets = _hash_shingles(chunk["text"], width)
    return build_short_fingerprints(
        offsets_to_row_indices(offsets), np.zeros(len(hashes), np.int64), hashes
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        hashes, offsets = _hash_shingles(chunk["text"], width)
        shingles = to_lists(hashes.view(np.int64), offsets)
        passthrough_columns = {name: chunk[name] for name in ("doc_id", "n_shared")}
        yield pa.record_batch(
            passthrough_columns | {"size": np.diff(offsets), "shingles": shingles}
        )


def _compute_shingle_stats(
    texts: DataFrame, materialize: Materializer, settings: JoinSettings
) -> DataFrame:
    """Return each document's shingle count, an upper bound on its shared shingles, and the smallest id with its text."""
    digests = materialize(
        texts.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS bytes"
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    canonical_ids = join_lookup_tables(
        digests,
        [materialize(digest_counts.filter("copies > 1").drop("copies"))],
        ["doc_id"],
    )
    duplicates = materialize(
        canonical_ids.filter("doc_id != original").select("doc_id", "original")
    )
    n_words = (
        digests.selectExpr("coalesce(sum(bytes), 0)").first()[0] // _BYTES_PER_WORD
    )
    fingerprint_fn = partial(_fingerprint_shingles, width=settings.shingle_words)
    repeats = find_repeated_fingerprints(
        texts.sortWithinPartitions("doc_id"), fingerprint_fn, n_words, spare_first=False
    )
    return join_lookup_tables(repeats, [duplicates]).selectExpr(
        "doc_id",
        "n_marks AS n_shingles",
        "bigint(size(places)) AS n_shared",
        "if(n_marks > 0, coalesce(original, doc_id), doc_id) AS original",
    )


def _build_signatures(
    shingle_sets: DataFrame, materialize: Materializer, settings: JoinSettings
) -> DataFrame:
    """Compute each document's ``signatures``, ``sketch`` and leader ``priority`` (highest for the most representative)."""
    postings = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequent_shingles = materialize(
        postings.groupBy("shingle")
        .count()
        .filter(f"count > {settings.class_limits[0]}")
    )
    schema = "doc_id long, typical double, signatures array<long>, sketch array<long>"
    # Replace the hash's low byte with the log-scaled count, so that a token still fits in a single long.
    token_expr = f"(shingle & -256) | least(int({_STEPS_PER_DOUBLING} * log2(coalesce(count, 1))), 255)"
    return (
        join_lookup_tables(postings, [frequent_shingles], ["doc_id"])
        .groupBy("doc_id")
        .agg(F.expr(f"collect_list({token_expr}) AS tokens"))
        .mapInArrow(partial(_compute_batch_signatures, settings=settings), schema)
        .selectExpr(
            "doc_id",
            "shiftleft(bigint(64 * typical), 32) + hash(doc_id) AS priority",
            "signatures",
            "sketch",
        )
    )


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "tokens", 2**18):
        tokens, offsets = from_lists(chunk["tokens"])
        hashes, counts = tokens >> 8, 2 ** (
            ((tokens & 255) + 0.5) / _STEPS_PER_DOUBLING
        )
        signatures = [
            compute_signatures(
                hashes[start:end],
                counts[start:end],
                settings.percent,
                settings.class_limits,
            )
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "typical": sum_segments(tokens & 255, offsets)
                / np.sqrt(np.diff(offsets)),
                "signatures": pa.array(signatures, pa.list_(pa.int64())),
                "sketch": overlaps.sketches(hashes, offsets),
            }
        )


def _assign_clusters(
    shingle_sets: DataFrame,
    signatures: DataFrame,
    materialize: Materializer,
    settings: JoinSettings,
) -> DataFrame:
    """Assign each document with a candidate to a cluster (``family``): its ``leader`` and a match flag (``follows``).

    The leaders' sets are read directly from their table. If they were first filtered by another shuffle join, Spark
    would run both joins in one stage and could no longer split a skewed leader key across tasks.
    """
    postings = signatures.select(
        "doc_id", "priority", F.explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        F.max_by("doc_id", "priority").alias("leader"),
        F.max("priority").alias("priority"),
        F.count("*").alias("docs"),
    )
    buckets = materialize(buckets.filter("docs > 1").drop("docs"))
    candidate_leaders = postings.drop("priority").join(
        buckets.hint("merge"), "signature"
    )
    assignments = materialize(
        candidate_leaders.groupBy("doc_id").agg(
            F.max_by("leader", "priority").alias("leader")
        )
    )
    members = shingle_sets.join(broadcast_if_small(assignments), "doc_id")
    members = members.withColumn(
        "shingles", F.expr("if(doc_id = leader, NULL, shingles)")
    )
    leaders = shingle_sets.selectExpr(
        "doc_id AS leader", "size AS leader_size", "shingles AS leader_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    matches_leader = F.expr("doc_id = leader") | settings.similar(
        overlap, F.col("size"), F.col("leader_size")
    )
    cluster = F.struct("leader", matches_leader.alias("follows")).alias("family")
    return members.join(leaders.hint("merge"), "leader").select(
        "doc_id", "size", "n_shared", cluster
    )


def _find_unverified_candidates(
    signatures: DataFrame,
    clusters: DataFrame,
    materialize: Materializer,
    settings: JoinSettings,
) -> DataFrame:
    """Return the documents that still have unverified candidates, with those candidates' clusters in ``rivals``.

    A document shares at most ``n_shared`` shingles with any other, which bounds the size of any set it can match.
    """
    max_match_size = (
        f"{100 + settings.percent} * n_shared DIV {settings.percent} - size"
    )
    size_bounds = clusters.selectExpr(
        "doc_id", "family", "size", f"{max_match_size} AS largest_partner"
    )
    postings = signatures.join(broadcast_if_small(size_bounds), "doc_id").select(
        *size_bounds.columns, F.explode("signatures").alias("signature")
    )
    needs_verification = "count(*) > 1 AND (min(family.leader) < max(family.leader) OR NOT every(family.follows))"
    unverified_buckets = (
        postings.groupBy("signature")
        .agg(F.expr(f"{needs_verification} AS contested"))
        .filter("contested")
    )
    postings = materialize(
        only(postings, materialize(unverified_buckets.select("signature")), "signature")
    )
    cluster_stats = postings.groupBy("signature", F.col("family").alias("rival")).agg(
        F.count("*").alias("docs"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("accepts"),
    )
    return (
        postings.join(materialize(cluster_stats).hint("merge"), "signature")
        .filter(
            "(family != rival OR (NOT family.follows AND docs > 1)) AND smallest <= largest_partner"
        )
        .filter("size <= accepts")
        .groupBy("doc_id")
        .agg(
            *map(
                F.expr,
                (
                    "first(family) AS family",
                    "first(size) AS size",
                    "collect_set(rival) AS rivals",
                ),
            )
        )
        .join(signatures.select("doc_id", "sketch").hint("merge"), "doc_id")
    )


def _filter_by_sketch(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each cluster pair into tiles, and keep a document only in the tiles where its sketch allows a match."""
    members = candidates.select("*", F.explode("rivals").alias("rival")).selectExpr(
        "doc_id",
        "struct(least(family, rival) AS one, greatest(family, rival) AS other) AS group",
        "size AS weight",
        "CASE WHEN family < rival THEN 0 WHEN family > rival THEN 1 END AS side",
        "family.follows",
        "sketch",
    )
    # A leader's unmatched documents are self-joined and have no side; pairs within a slice need only its diagonal tile.
    side_expr = (
        "coalesce(side, if(tile_row = tile_column, NULL, int(slice = tile_column)))"
    )
    tile_assignments = replicate_to_tiles(
        members, "doc_id", settings.slice_shingles, min_slices=8
    ).withColumn("side", F.expr(side_expr))
    output_schema = tile_assignments.select(
        "doc_id", *TILE_KEYS, "side", "follows"
    ).schema

    def filter_tile(tile: pa.Table) -> pa.Table:
        sizes = tile["weight"].to_numpy()
        sides = tile["side"].fill_null(overlaps.NO_SIDE).to_numpy()
        return tile.select(output_schema.names).filter(
            overlaps.screen_candidates(tile["sketch"], sizes, sides, settings.similar)
        )

    return tile_assignments.groupBy(*TILE_KEYS).applyInArrow(filter_tile, output_schema)


def _find_remaining_edges(
    shingle_sets: DataFrame,
    signatures: DataFrame,
    candidates: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Compare full shingle sets within each tile, and return enough edges to connect all matching documents."""

    def verify_tile(tile: pa.Table, signature_table: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        tile_signatures = signature_table.sort_by("doc_id")["signatures"]
        side_labels = -1 - tile["side"].fill_null(0).to_numpy()
        component_labels = np.where(
            tile["follows"].to_numpy(), side_labels, np.arange(len(tile))
        )
        edges = overlaps.find_spanning_edges(
            tile["shingles"],
            tile_signatures,
            tile["size"].to_numpy(),
            component_labels,
            settings.similar,
        )
        return pa.table(list(tile["doc_id"].to_numpy()[edges.T]), ["one", "other"])

    tile_assignments = broadcast_if_small(candidates)

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return (
            df.join(tile_assignments, "doc_id")
            .select(*TILE_KEYS, *columns)
            .toDF(*TILE_KEYS, *columns)
            .groupBy(*TILE_KEYS)
        )

    tiles = group_by_tile(shingle_sets, "doc_id", "side", "follows", "size", "shingles")
    return tiles.cogroup(
        group_by_tile(signatures, "doc_id", "signatures")
    ).applyInArrow(verify_tile, "one long, other long")
