"""Substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of remainders modulo a period, such that any two positions can be shifted by the same
amount, less than the period, onto members of the set. Short *anchors* are hashed at those positions only. Two copies
of a window therefore contain the same anchor at the same offset, regardless of where they start. Each repeated anchor
is expanded to the candidate windows around it, and only those windows are compared in full.

Windows are compared by a 64-bit hash within a shard chosen by a second, independent hash. The collision probability
per candidate window is about 1e-13, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapsewatch.llm.corpus import count_text_bytes, select_texts
from lapsewatch.llm.kernels.ragged import (
    from_lists,
    from_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.words import Words, chunks, hash_windows
from lapsewatch.llm.repeats import (
    Fingerprints,
    find_repeated_fingerprints,
    build_short_fingerprints,
)

_BYTES_PER_TASK = 16 * 2**20
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class DifferenceCover:
    """Settings for matching passages of ``window`` words, using anchors at the ``remainders`` modulo ``period``."""

    window: int = 20
    period: int = 13
    remainders: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        } != set(range(self.period)):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )
        if self.period > self.window:
            raise ValueError("the period may not be longer than the window")

    @property
    def anchor(self) -> int:
        """The maximum anchor length, in words, that fits in a window after the largest shift."""
        return self.window - self.period + 1


def remove_duplicate_substrings(
    docs_df: DataFrame, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word is removed if it is in a window that also occurs earlier: in a document with a smaller id, or at an earlier
    position in the same document. Windows are matched against the original input. ``removed`` lists the ``first_word``
    and ``n_words`` of each removed span, and ``kept_text`` joins the remaining words with single spaces. A null text
    has no words, and nothing is removed from texts shorter than the window. Rows with a null id are dropped, duplicate
    ids keep the maximum text, and other columns are ignored. Empty input returns no rows.
    """
    texts_df = select_texts(docs_df)
    n_bytes = count_text_bytes(texts_df)
    # All three passes reuse one exchange of the texts. Below the default partition count, joins would shuffle again.
    n_partitions = max(
        int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // _BYTES_PER_TASK + 1,
    )
    texts_df = texts_df.repartition(n_partitions, "doc_id")

    def join_duplicate_positions(duplicates_df: DataFrame) -> DataFrame:
        positions_df = (
            duplicates_df.filter("size(places) > 0")
            .select("doc_id", "places")
            .repartition(n_partitions, "doc_id")
        )
        return texts_df.join(
            positions_df.hint("merge"), "doc_id", "left"
        ).sortWithinPartitions("doc_id")

    n_words = n_bytes // _BYTES_PER_WORD
    n_anchors = n_words * len(cover.remainders) // cover.period
    anchors_df = find_repeated_fingerprints(
        texts_df.sortWithinPartitions("doc_id"),
        partial(_hash_anchors, cover=cover),
        n_anchors,
        False,
    )
    windows_df = find_repeated_fingerprints(
        join_duplicate_positions(anchors_df),
        partial(_hash_candidate_windows, cover=cover),
        n_words,
        True,
    )
    base_schema = "doc_id long, n_words long, n_removed long, removed array<struct<first_word long, n_words long>>"
    return join_duplicate_positions(windows_df).mapInArrow(
        partial(_remove_duplicate_windows, window=cover.window),
        f"{base_schema}, kept_text string",
    )


def _hash_anchors(chunk: pa.RecordBatch, cover: DifferenceCover) -> Fingerprints:
    words = Words(chunk["text"])
    row_indices = offsets_to_row_indices(words.offsets)
    positions = np.arange(len(row_indices)) - words.offsets[row_indices]
    in_cover = np.isin(np.arange(cover.period), np.mod(cover.remainders, cover.period))
    starts = np.flatnonzero(
        in_cover[positions % cover.period]
        & (positions + cover.anchor <= words.counts[row_indices])
    )
    return build_short_fingerprints(
        row_indices[starts],
        positions[starts],
        hash_windows(words.hashes(), starts, cover.anchor),
    )


def _hash_candidate_windows(
    chunk: pa.RecordBatch, cover: DifferenceCover
) -> Fingerprints:
    """Fingerprint every window that contains one of the repeated anchors in the ``places`` column."""
    words = Words(chunk["text"])
    positions, offsets = from_lists(chunk["places"])
    row_indices = offsets_to_row_indices(offsets)
    range_starts = np.maximum(positions - cover.period + 1, 0)
    range_ends = np.maximum(
        np.minimum(positions, words.counts[row_indices] - cover.window) + 1,
        range_starts,
    )
    starts = np.flatnonzero(
        _build_range_mask(
            words.offsets[row_indices] + range_starts,
            words.offsets[row_indices] + range_ends,
            words.offsets[-1],
        )
    )
    row_indices = offsets_to_row_indices(words.offsets)[starts]
    keys, routes = (
        hash_windows(words.hashes(seed), starts, cover.window) for seed in (1, 2)
    )
    return Fingerprints(
        row_indices, starts - words.offsets[row_indices], keys, routes.astype(np.uint32)
    )


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        positions, offsets = from_lists(chunk["places"])
        starts = words.offsets[offsets_to_row_indices(offsets)] + positions
        removed_mask = _build_range_mask(starts, starts + window, words.offsets[-1])
        kept_offsets = lengths_to_offsets(~removed_mask)[words.offsets]
        data, bounds = from_strings(words.spaced().filter(pa.array(~removed_mask)))
        kept_text = pc.ascii_ltrim(
            to_strings(data, bounds[kept_offsets]).view(pa.large_string()), " "
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "removed": _find_removed_spans(removed_mask, words.offsets),
                "kept_text": kept_text.cast(pa.string()),
            }
        )


def _find_removed_spans(removed_mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of removed words in each text."""
    padded_mask = np.insert(removed_mask, offsets, False)
    padded_offsets = offsets + np.arange(len(offsets))
    edges = np.flatnonzero(padded_mask[1:] != padded_mask[:-1])
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2]
    bounds = np.searchsorted(starts, padded_offsets)
    fields = [
        pa.array(starts - padded_offsets[offsets_to_row_indices(bounds)]),
        pa.array(lengths),
    ]
    return to_lists(
        pa.StructArray.from_arrays(fields, ["first_word", "n_words"]), bounds
    )
