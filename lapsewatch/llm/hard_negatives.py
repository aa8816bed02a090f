"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Each positive of an anchor defines a score window, and the windows overlap. Their upper bounds partition the scores into
disjoint *slots*, one per positive, so every candidate falls into at most one slot. The top k of each slot are kept per
task, then globally. A window's negatives are the top k across its own and all lower slots, filtered by its lower bound.

Anchors are scored against all rows in bounded-size tiles, once within labels for positives and once for negatives. The
search is exact; nothing is broadcast, and a tile emits a bounded number of rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import deduplicate_by_id
from lapsewatch.llm.kernels.ragged import from_lists
from lapsewatch.llm.tiles import TILE_KEYS, replicate_to_tiles
from lapsewatch.session import checkpoint

_VALID_VECTOR_FILTER = "label IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
_CANDIDATE_SCHEMA = "anchor_id long, slot int, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min
_SCORE_BATCH_SIZE = 2**17
_SLICE_COMPONENTS = 2**22
_MIN_SLICE_SIZE = 256

CandidateSelector = Callable[
    [pa.Table, pa.Table, "MiningSettings"], Iterator[tuple[np.ndarray, ...]]
]


@dataclass(frozen=True)
class MiningSettings:
    """Mining configuration. Negatives score ``low_percent`` to ``high_percent`` of the positive's score, inclusive.

    Components are quantised to ``floor(scale * x)``, so scores are integers. A tile has at most about ``slice_size``
    rows per side.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    slice_size: int = 16_384

    def __post_init__(self):
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must ascend within 0 to 100")


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine hard negatives for each anchor-positive pair.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``is_anchor`` is a predicate on ``vec_id``, ``label`` and ``embedding``. Rows are ranked by their inner product
    with the anchor, with ties broken by smaller id. Positives are the top other rows with the anchor's label, and each
    positive's negatives are the top rows of other labels within its score window. If too few qualify, all are returned.
    A positive that scores below zero has an empty window.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Pairs are skipped if their
    dimensions differ or their inner product overflows 64 bits. Duplicate ids keep their greatest vector and label,
    other columns are ignored, and empty input returns no rows.
    """
    vectors_df = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "struct(embedding, label) AS content"
    )
    vectors_df = (
        deduplicate_by_id(vectors_df, "vec_id", "content")
        .select("vec_id", "content.*")
        .filter(_VALID_VECTOR_FILTER)
    )
    vectors_df = checkpoint(vectors_df.withColumn("is_anchor", is_anchor))
    # Keep slices small enough to give every core a few tiles.
    target_slice_size = vectors_df.count() // (
        2 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    find_top_k = partial(
        _find_top_candidates,
        vectors_df,
        slice_size=min(settings.slice_size, max(target_slice_size, _MIN_SLICE_SIZE)),
        settings=settings,
    )
    anchors_df = vectors_df.filter("is_anchor")

    positives_df = find_top_k(
        anchors_df,
        "struct(label, size(embedding))",
        _select_positives,
        settings.n_positives,
    )
    score_windows_df = checkpoint(
        positives_df.selectExpr(
            "anchor_id",
            "place AS slot",
            "vec_id AS positive_id",
            "score AS positive_score",
            f"bigint(ceil(CAST(score AS DECIMAL(19)) * {settings.low_percent} * 0.01)) AS low",
            f"bigint(floor(CAST(score AS DECIMAL(19)) * {settings.high_percent} * 0.01)) AS high",
        )
    )
    bounds_df = score_windows_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.expr("sort_array(collect_list(high), false) AS highs"),
        F.min("low").alias("lowest"),
    )
    anchors_with_bounds_df = checkpoint(
        anchors_df.join(bounds_df.hint("merge"), "vec_id")
    )
    return _merge_window_slots(
        score_windows_df,
        find_top_k(
            anchors_with_bounds_df,
            "size(embedding)",
            _select_negatives,
            settings.n_negatives,
        ),
        settings,
    )


def _find_top_candidates(
    rows: DataFrame,
    anchors: DataFrame,
    group: str,
    pick: CandidateSelector,
    count: int,
    slice_size: int,
    settings: MiningSettings,
) -> DataFrame:
    """Return the top ``count`` rows per anchor and slot within the anchor's ``group``, ranked from 1 in ``place``."""

    def select_tile_candidates(tile: pa.Table) -> pa.Table:
        tile_anchors, candidates = (
            tile.filter(tile["side"].to_numpy() == side).sort_by("vec_id")
            for side in (0, 1)
        )
        selections = [
            np.zeros((4, 0), np.int64),
            *(
                pick(tile_anchors, candidates, settings)
                if len(tile_anchors) and len(candidates)
                else ()
            ),
        ]
        anchor_idx, slots, candidate_idx, scores = np.concatenate(selections, axis=1)
        key_columns = {
            "anchor_id": tile_anchors["vec_id"].take(anchor_idx),
            "slot": slots.astype(np.int32),
        }
        return pa.table(
            key_columns
            | {"vec_id": candidates["vec_id"].take(candidate_idx), "score": scores}
        )

    anchors = anchors.withColumn("side", F.lit(0))
    rows = rows.withColumn("side", F.lit(1))
    combined_df = anchors.unionByName(rows, allowMissingColumns=True)
    members_df = combined_df.selectExpr(
        "* EXCEPT (is_anchor)", f"{group} AS group", "size(embedding) AS weight"
    )
    if "highs" in members_df.columns:
        # Arrow takes quadratic time to write long runs of null lists.
        members_df = members_df.withColumn("highs", F.expr("coalesce(highs, array())"))
    candidates_df = (
        replicate_to_tiles(members_df, "vec_id", _SLICE_COMPONENTS, slice_size)
        .groupBy(*TILE_KEYS)
        .applyInArrow(select_tile_candidates, _CANDIDATE_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates_df.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {count}"
    )


def _merge_window_slots(
    score_windows_df: DataFrame, candidates_df: DataFrame, settings: MiningSettings
) -> DataFrame:
    """Return each score window's top negatives from its own slot and all lower slots.

    Slots are disjoint and in descending score order, so merging only needs to concatenate and truncate their lists.
    """
    slots_df = candidates_df.groupBy("anchor_id", "slot").agg(
        F.expr("sort_array(collect_list(struct(place, vec_id, score))) best")
    )
    window_spec = "PARTITION BY anchor_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    merge_expr = f"slice(flatten(collect_list(best) OVER ({window_spec})), 1, {settings.n_negatives})"
    return (
        score_windows_df.join(slots_df.hint("merge"), ["anchor_id", "slot"], "left")
        .selectExpr("*", f"{merge_expr} AS merged")
        .selectExpr(
            "*",
            "posexplode(filter(merged, one -> one.score >= low)) AS (above, negative)",
        )
        .selectExpr(
            "anchor_id",
            "positive_id",
            "above + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )


def _select_positives(
    anchors: pa.Table, rows: pa.Table, settings: MiningSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    anchor_ids = anchors["vec_id"].to_numpy()
    candidate_ids = rows["vec_id"].to_numpy()
    for anchor_idx, scores in _iter_score_batches(anchors, rows, settings.scale):
        yield from _select_top_k(
            anchor_idx,
            0,
            np.where(anchor_ids[anchor_idx, None] == candidate_ids, _NO_SCORE, scores),
            settings.n_positives,
        )


def _select_negatives(
    anchors: pa.Table, rows: pa.Table, settings: MiningSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top negatives for each anchor and slot.

    Slot ``n`` (1-based) covers scores in ``(bin_edges[n], bin_edges[n - 1]]``. Unused slots are empty.
    """
    labels = (
        pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    upper_bounds, offsets = from_lists(anchors["highs"])
    bin_edges = np.repeat(
        anchors["lowest"].to_numpy()[:, None] - 1, settings.n_positives + 1, axis=1
    )
    bin_edges[np.arange(settings.n_positives + 1) < np.diff(offsets)[:, None]] = (
        upper_bounds
    )
    bin_edges = np.minimum.accumulate(bin_edges, axis=1)
    for anchor_idx, scores in _iter_score_batches(anchors, rows, settings.scale):
        scores[labels[anchor_idx, None] == labels[len(anchors) :]] = _NO_SCORE
        for slot in range(1, settings.n_positives + 1):
            in_slot = (scores <= bin_edges[anchor_idx, slot - 1, None]) & (
                scores > bin_edges[anchor_idx, slot, None]
            )
            yield from _select_top_k(
                anchor_idx,
                slot,
                np.where(in_slot, scores, _NO_SCORE),
                settings.n_negatives,
            )


def _select_top_k(
    anchors: np.ndarray, slot: int, scores: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield anchor indices, slots, candidate indices and scores for each anchor's top ``count`` candidates.

    Ties go to the smaller id, because candidates are sorted by id and ``argmax`` returns the first maximum.
    """
    row_idx = np.arange(len(anchors))
    for _ in range(count):
        best_idx = scores.argmax(axis=1)
        valid_idx = np.flatnonzero(scores[row_idx, best_idx] > _NO_SCORE)
        yield anchors[valid_idx], np.full(len(valid_idx), slot), best_idx[
            valid_idx
        ], scores[valid_idx, best_idx[valid_idx]]
        scores[row_idx, best_idx] = _NO_SCORE


def _iter_score_batches(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of anchor indices with their exact scores against all rows.

    Integer dot products are exact in float64 while both norms are small; the rare large-norm vectors fall back to
    Python's arbitrary-precision integers.
    """
    left, right = (_quantise(table, scale) for table in (anchors, rows))
    is_large_left, is_large_right = (
        np.linalg.norm(matrix.clip(-(2**27), 2**27), axis=1) > 2**26
        for matrix in (left, right)
    )
    masked_right = np.where(is_large_right[:, None], 0, right).T
    to_python_int = np.frompyfunc(int, 1, 1)

    def compute_exact_scores(
        left_vectors: np.ndarray, right_vectors: np.ndarray
    ) -> np.ndarray:
        products = to_python_int(left_vectors) @ to_python_int(right_vectors).T
        return np.where(abs(products) < 2**63, products, _NO_SCORE)

    for anchor_idx in np.array_split(
        np.arange(len(left)),
        min(len(left), len(left) * len(right) // _SCORE_BATCH_SIZE + 1),
    ):
        scores = (
            np.where(is_large_left[anchor_idx, None], 0, left[anchor_idx])
            @ masked_right
        ).astype(np.int64)
        if is_large_right.any():
            scores[:, is_large_right] = compute_exact_scores(
                left[anchor_idx], right[is_large_right]
            )
        if is_large_left[anchor_idx].any():
            scores[is_large_left[anchor_idx]] = compute_exact_scores(
                left[anchor_idx][is_large_left[anchor_idx]], right
            )
        yield anchor_idx, scores


def _quantise(rows: pa.Table, scale: int) -> np.ndarray:
    values = from_lists(rows["embedding"])[0].astype(np.float64)
    max_value = np.finfo(np.float64).max / scale
    return np.floor(values.clip(-max_value, max_value) * scale).reshape(
        len(rows), len(values) // len(rows)
    )
