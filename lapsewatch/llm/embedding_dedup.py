"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

Identical vectors are deduplicated first. Each distinct vector gets one hash code per LSH table, from the signs of its
projections onto that table's hyperplane normals. Vectors with the same label and code are compared in tiles. Only a
fixed-size payload is shuffled per table: the hash code and a 256-bit sketch. The full vector is joined only to tiles
where its sketch is close to another. Those candidates are verified by cosine similarity, and a pair is counted only in
the first table where it collides. Tasks emit a count and at most one edge per vector, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.llm.components import (
    connected_components,
    find_min_reachable,
    with_components,
)
from lapsewatch.llm.corpus import deduplicate_by_id
from lapsewatch.llm.kernels.ragged import from_lists, from_strings, to_lists, to_strings
from lapsewatch.llm.kernels.words import chunks
from lapsewatch.llm.tiles import TILE_KEYS, replicate_to_tiles
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint, struct_of

_VALID_VECTOR_FILTER = """
    label IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)
"""
_MIN_BITS = 6
_SKETCH_BITS = 256


class LshParams(NamedTuple):
    """The number of hash tables, bits per hash code, and maximum Hamming distance between candidate sketches."""

    n_tables: int
    bits: int
    max_differing_bits: int


@dataclass(frozen=True)
class LshSettings:
    """LSH configuration. The false negative rate is at most ``miss_rate`` at ``threshold``, and lower above it.

    Hash codes are sized so that the largest label has about ``bucket_size`` vectors per bucket; the number of tables
    is then derived from the miss rate. A task compares at most about ``slice_size`` by ``slice_size`` vectors.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-4
    bucket_size: int = 128
    slice_size: int = 1024
    seed: int = 0

    def shape(self, n_vectors: int) -> LshParams:
        """Derive the LSH parameters, splitting the miss rate evenly between the hash tables and the sketch filter."""
        bit_mismatch_prob = math.acos(self.threshold) / math.pi
        miss_budget = self.miss_rate / 2
        bits = max(
            _MIN_BITS, math.ceil(math.log2(max(1, n_vectors / self.bucket_size)))
        )
        n_tables = (
            math.ceil(
                math.log(miss_budget) / math.log1p(-((1 - bit_mismatch_prob) ** bits))
            )
            if bit_mismatch_prob
            else 1
        )
        hamming_pmf = np.ones(1)
        for _ in range(_SKETCH_BITS):
            hamming_pmf = np.convolve(
                hamming_pmf, [1 - bit_mismatch_prob, bit_mismatch_prob]
            )
        return LshParams(
            n_tables, bits, int(np.searchsorted(hamming_pmf.cumsum(), 1 - miss_budget))
        )


class Hyperplanes:
    """Random hyperplanes for the sketch and for every hash table.

    Hyperplanes and vectors are rounded to integers so that their dot products are exact. Projection signs are therefore
    deterministic across executors and batches, and hash codes can be recomputed instead of shuffled.
    """

    def __init__(self, shape: LshParams, seed: int):
        self.shape = shape
        self._seed = seed
        self._by_length = {}

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(self._sides(vectors, 0, _SKETCH_BITS), axis=1)

    def codes(self, vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each vector's hash codes for the first ``n_tables`` tables."""
        sign_bits = self._sides(vectors, _SKETCH_BITS, n_tables * self.shape.bits)
        return sign_bits.reshape(len(vectors), n_tables, self.shape.bits) @ (
            1 << np.arange(self.shape.bits)
        )

    def _sides(self, vectors: np.ndarray, start: int, n_planes: int) -> np.ndarray:
        if (dim := vectors.shape[1]) not in self._by_length:
            size = (_SKETCH_BITS + self.shape.n_tables * self.shape.bits, dim)
            self._by_length = {
                dim: np.rint(
                    np.random.default_rng([self._seed, dim]).normal(0, 2**10, size)
                )
            }
        return (
            np.rint(_scale_rows(vectors) * 2**20)
            @ self._by_length[dim][start : start + n_planes].T
            > 0
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (its component's smallest id) and ``kept``.

    Two vectors are linked if they share a ``label`` and the double-precision cosine similarity of their ``embedding``
    is at least the threshold. Vectors of different dimensions are never linked, nor are vectors that are null, empty or
    zero, have a null label, or contain a null or non-finite value. Rows with a null id are dropped, duplicate ids keep
    their greatest vector, and other columns are ignored. Empty input returns no rows.
    """
    vectors_df = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding", "label"
    )
    vectors_df = deduplicate_by_id(vectors_df, "vec_id", "embedding").selectExpr(
        "*",
        f"if({_VALID_VECTOR_FILTER}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL) AS digest",
    )
    distinct_df = checkpoint(
        vectors_df.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("original"), F.count("*").alias("copies"))
    )
    edges_df = checkpoint(_compare_vectors(distinct_df, settings))
    components_df = connected_components(edges_df.select("original", "linked_to"))
    link_counts_df = distinct_df.select("digest", "original", "copies").join(
        edges_df.groupBy("original")
        .agg(F.sum("n_links").alias("n_links"))
        .hint("merge"),
        "original",
        "left",
    )
    results_df = with_components(
        link_counts_df, "original", components_df, "digest"
    ).selectExpr(
        "digest", "copies - 1 + coalesce(n_links, 0) AS n_links", "component_id"
    )
    return (
        join_lookup_tables(
            vectors_df.select("vec_id", "digest"), [checkpoint(results_df)], ["vec_id"]
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def _compare_vectors(distinct_df: DataFrame, settings: LshSettings) -> DataFrame:
    """Return one row per linked vector per tile, with its link count and the id of one vector reachable from it."""
    max_label_size = (
        distinct_df.groupBy("label")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    planes = Hyperplanes(settings.shape(max_label_size), settings.seed)
    vectors_df = distinct_df.selectExpr(
        "original", "struct(label, size(embedding) AS length) AS kind", "embedding"
    )
    hashed_schema = StructType(
        [
            *vectors_df.drop("embedding").schema,
            *struct_of("sketch binary, codes array<long>"),
        ]
    )
    hashed_df = vectors_df.mapInArrow(partial(_codes, planes=planes), hashed_schema)
    members_df = hashed_df.selectExpr(
        "*", "posexplode(codes) AS (nth, code)"
    ).selectExpr(
        "original",
        "sketch",
        "struct(kind, nth, code) AS group",
        "1 AS weight",
        "int(NULL) AS side",
    )
    tiled_df = replicate_to_tiles(
        members_df, "original", settings.slice_size, min_slices=4
    ).select(*TILE_KEYS, "slice", "original", "sketch")

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_find_candidate_pairs(tile, planes.shape)))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, planes, settings.threshold)

    return (
        tiled_df.groupBy(*TILE_KEYS)
        .applyInArrow(filter_candidates, tiled_df.schema)
        .join(
            distinct_df.select("original", "copies", "embedding").hint("merge"),
            "original",
        )
        .groupBy(*TILE_KEYS)
        .applyInArrow(verify_candidates, "original long, n_links long, linked_to long")
    )


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)


def _codes(
    batches: Iterator[pa.RecordBatch], planes: Hyperplanes
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "embedding", 2**16):
        values, offsets = from_lists(chunk["embedding"])
        dims = np.diff(offsets)
        n_tables = planes.shape.n_tables
        row_offsets = np.arange(len(chunk) + 1)
        sketches = np.zeros((len(chunk), _SKETCH_BITS // 8), np.uint8)
        codes = np.zeros((len(chunk), n_tables), int)
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            vectors = values[offsets[row_idx, None] + np.arange(dim)]
            sketches[row_idx], codes[row_idx] = planes.sketches(vectors), planes.codes(
                vectors, n_tables
            )
        packed_sketches = to_strings(
            sketches.ravel(), row_offsets * sketches.shape[1]
        ).cast(pa.binary())
        sketch_batch = chunk.drop_columns("embedding").append_column(
            "sketch", packed_sketches
        )
        yield sketch_batch.append_column(
            "codes", to_lists(codes.ravel(), row_offsets * n_tables)
        )


def _find_candidate_pairs(
    tile: pa.Table, shape: LshParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of this tile's pairs whose sketches are within the maximum Hamming distance."""
    slices = tile["slice"].to_numpy()
    packed_sketches = from_strings(tile["sketch"])[0].reshape(len(tile), -1)
    row_idx, col_idx = (
        np.flatnonzero(slices == tile[name][0].as_py())
        for name in ("tile_row", "tile_column")
    )
    hamming_distances = np.zeros((len(row_idx), len(col_idx)), np.int32)
    for words in packed_sketches.view(np.uint64).T:
        hamming_distances += np.bitwise_count(words[row_idx, None] ^ words[col_idx])
    is_candidate = hamming_distances <= shape.max_differing_bits
    left, right = np.nonzero(
        np.triu(is_candidate, 1)
        if tile["tile_row"][0] == tile["tile_column"][0]
        else is_candidate
    )
    return row_idx[left], col_idx[right]


def _find_tile_edges(tile: pa.Table, planes: Hyperplanes, threshold: float) -> pa.Table:
    ids = tile["original"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    vectors = from_lists(tile["embedding"])[0].reshape(len(ids), -1)
    unit_vectors = _scale_rows(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    left, right = _find_candidate_pairs(tile, planes.shape)
    is_similar = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    left, right = left[is_similar], right[is_similar]
    for codes in planes.codes(vectors, tile["group"][0]["nth"].as_py()).T:
        if not len(left):
            break
        no_collision = codes[left] != codes[right]
        left = left[no_collision]
        right = right[no_collision]
    n_links = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
        right, copy_counts[left], len(ids)
    )
    root_ids = ids[find_min_reachable(len(ids), left, right)]
    return pa.table(
        {"original": ids, "n_links": n_links.astype(np.int64), "linked_to": root_ids}
    ).filter(n_links > 0)
