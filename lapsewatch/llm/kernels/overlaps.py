"""Set similarity filtering and verification within a tile, without materializing all pairs.

A set's *sketch* is a bitmap in which each element flips one bit. Shared elements cancel out when two sketches are
XORed, so their Hamming distance is at most the size of the sets' symmetric difference. This gives an upper bound on the
overlap using a tenth of the sets' space (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lapsewatch.llm.kernels.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sum_segments,
    to_lists,
)

NO_SIDE = -1

_MEMBERS_PER_WORD = 16

# Given (overlap, size, other_size), returns whether the sets meet the similarity threshold.
SimilarityPredicate = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build each set's sketch from a power-of-two number of 64-bit words, so it can be XOR-folded to a shorter length."""
    widths = 1 << np.ceil(
        np.log2(np.maximum(np.diff(offsets) / _MEMBERS_PER_WORD, 1))
    ).astype(np.int64)
    sketch_offsets = lengths_to_offsets(widths)
    rows = offsets_to_row_indices(offsets)
    words = np.zeros(sketch_offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        sketch_offsets[rows] + ((hashes >> 6) & (widths[rows] - 1)),
        1 << (hashes & 63),
    )
    return to_lists(words, sketch_offsets)


def screen_candidates(
    set_sketches: pa.ChunkedArray,
    sizes: np.ndarray,
    sides: np.ndarray,
    is_similar: SimilarityPredicate,
) -> np.ndarray:
    """Return a mask of the sets that may match one on the other join side or, for ``NO_SIDE``, any other set."""
    words, offsets = from_lists(set_sketches)
    words, widths, is_candidate = (
        words.view(np.uint64),
        np.diff(offsets),
        np.zeros(len(sizes), bool),
    )
    size_order = np.argsort(sizes)
    for width in np.unique(widths):
        rows = size_order[widths[size_order] >= width]
        folded = np.stack(
            [
                np.bitwise_xor.reduce(
                    words[offsets[r] : offsets[r + 1]].reshape(-1, width)
                )
                for r in rows
            ]
        )
        for position, row in enumerate(rows[widths[rows] == width]):
            larger_rows = rows[position + 1 :]
            is_comparable = (sides[larger_rows] != sides[row]) | (sides[row] == NO_SIDE)
            other_positions = (
                position
                + 1
                + np.flatnonzero(
                    is_comparable & ~(is_candidate[row] & is_candidate[larger_rows])
                )
            )
            distances = np.bitwise_count(
                folded[other_positions] ^ folded[position]
            ).sum(axis=1, dtype=np.int64)
            other_rows = rows[other_positions]
            other_rows = other_rows[
                is_similar(
                    (sizes[row] + sizes[other_rows] - distances) // 2,
                    sizes[row],
                    sizes[other_rows],
                )
            ]
            if len(other_rows):
                is_candidate[row] = is_candidate[other_rows] = True
    return is_candidate


def find_spanning_edges(
    sets: pa.ChunkedArray,
    signatures: pa.ChunkedArray,
    sizes: np.ndarray,
    labels: np.ndarray,
    is_similar: SimilarityPredicate,
) -> np.ndarray:
    """Return enough edges (row pairs) to connect all matching rows. Rows with the same label are already connected.

    Only rows that share a signature and are not yet connected are compared. Comparisons run in small batches, since a
    single match often connects a row to all the rest.
    """
    element_counter = _OverlapCounter(sets)
    signature_counter = _OverlapCounter(signatures)
    edges = []
    for row in range(len(sizes) - 1):
        later_rows = np.arange(row + 1, len(sizes))
        max_overlap = np.minimum(
            element_counter.lengths[later_rows], element_counter.lengths[row]
        )
        candidates = later_rows[is_similar(max_overlap, sizes[row], sizes[later_rows])]
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            batch = batch[signature_counter.shared(row, batch) > 0]
            for other_row in batch[
                is_similar(element_counter.shared(row, batch), sizes[row], sizes[batch])
            ]:
                if labels[other_row] != labels[row]:
                    labels = np.where(labels == labels[other_row], labels[row], labels)
                    edges.append((row, other_row))
    return np.array(edges, np.int64).reshape(-1, 2)


class _OverlapCounter:
    """Computes intersection sizes over a column of sets, storing only the elements that occur in more than one set."""

    def __init__(self, sets: pa.ChunkedArray):
        values, offsets = from_lists(sets)
        _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        self._codes = codes[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[offsets]
        self._held = np.zeros(len(counts), bool)
        self.lengths = np.diff(self._offsets)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._held[row_codes] = True
        hits = self._held[
            self._codes[
                concat_ranges(self._offsets[other_rows], self.lengths[other_rows])
            ]
        ]
        self._held[row_codes] = False
        return sum_segments(hits, lengths_to_offsets(self.lengths[other_rows]))
