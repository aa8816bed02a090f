"""SentencePiece tokenisation as a shortest-path search over weighted finite-state machines (tropical semiring).

The *lexicon* maps the bytes of a piece to its id. An out-of-vocabulary character takes a byte-fallback arc, which emits
its bytes. A unigram model needs only the lexicon, with each arc weighted by its piece's negative log probability.

BPE scores only rank merges, so using them as arc weights would not reproduce BPE. However, a sequence of pieces is the
BPE encoding of its text if and only if the same holds for every adjacent pair. The lexicon is therefore composed with
a *BPE acceptor*, whose state is the previous piece and whose arcs have weight 0 for valid pairs and infinity otherwise.
The shortest path then yields exactly the same ids as applying the merges.

See Cognetta and Okazaki, "Tokenization as Finite-State Transduction", 2024.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
)

_CACHE_SLOTS = 1_048_573
_LONG_SEGMENT_LENGTH = 512


class Lexicon:
    """A byte-level trie of pieces. Each state stores its arcs as a 256-bit mask and has consecutive successor ids."""

    def __init__(self, pieces: Mapping[str, int]):
        bytes_to_id = {piece.encode(): piece_id for piece, piece_id in pieces.items()}
        prefixes = {b""} | {
            piece[:end] for piece in bytes_to_id for end in range(1, len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        arcs = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix],
            np.uint64,
        )
        self._masks = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(self._masks, arcs // 64, np.uint64(1) << (arcs % 64))
        self._successors = 1 + lengths_to_offsets(np.bitwise_count(self._masks))
        self._outputs = np.array(
            [bytes_to_id.get(prefix, -1) for prefix in states], np.int32
        )

    def compose(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Compose with an input and return the arcs as rows of start, end and piece id, shortest pieces first."""
        arcs = []
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            mask_indices = 4 * states + (next_bytes >> 6)
            bits = np.uint64(1) << (next_bytes & 63)
            masks = self._masks[mask_indices]
            length = length + 1
            active = np.flatnonzero(masks & bits)
            starts, limits = starts[active], limits[active]
            states = self._successors[mask_indices[active]] + np.bitwise_count(
                masks[active] & (bits[active] - 1)
            )
            final = np.flatnonzero(self._outputs[states] >= 0)
            arcs.append(
                np.stack(
                    [
                        starts[final],
                        starts[final] + length,
                        self._outputs[states[final]],
                    ],
                    dtype=np.int32,
                )
            )
            active = starts + length < limits
            starts = starts[active]
            limits = limits[active]
            states = states[active]
        return arcs


class BpeAcceptor:
    """Acceptor for valid BPE sequences. There is an arc for every pair of pieces, so weights are computed lazily.

    Each piece's merge sequence is precomputed, recording the next merge rank and the first and last symbols at every
    step. ``reachable`` holds the pieces that BPE produces from their own text.
    """

    def __init__(self, pieces: Mapping[str, int], ranks: np.ndarray):
        self._size, self.reachable = len(ranks), {}
        shape = (len(ranks), max(map(len, pieces), default=1))
        self._next_rank = np.full(shape, np.inf, np.float32)
        self._ends = np.zeros((*shape, 2), np.int32)
        piece_ranks = {
            piece: ranks[piece_id].item() for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            if not all(character in pieces for character in piece):
                raise ValueError(
                    f"the piece {piece!r} has a character that is no piece"
                )
            symbols = list(piece)
            for step in range(len(piece)):
                self._ends[piece_id, step] = pieces[symbols[0]], pieces[symbols[-1]]
                merges = [
                    (piece_ranks[a + b], i)
                    for i, (a, b) in enumerate(pairwise(symbols))
                    if a + b in piece_ranks
                ]
                if merges:
                    self._next_rank[piece_id, step], i = min(merges)
                    symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        splits = (
            (piece[:i], piece[i:]) for piece in pieces for i in range(1, len(piece))
        )
        merges = [
            (pieces[a] * self._size + pieces[b], piece_ranks[a + b])
            for a, b in splits
            if pieces.keys() >= {a, b}
        ]
        self._merge_pairs, self._merge_ranks = map(
            np.array, zip(*sorted(merges), (self._size**2, np.inf))
        )
        self._memo = np.full(_CACHE_SLOTS, -1)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._size + right
        entries = self._memo[pairs % _CACHE_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = 2 * new_pairs + self._stay_apart(
                new_pairs // self._size, new_pairs % self._size
            )
            self._memo[new_pairs % _CACHE_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no merge across their boundary ever takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(left)
        while len(pending):
            left_rank = self._next_rank[left, left_step]
            right_rank = self._next_rank[right, right_step]
            pairs = (
                self._ends[left, left_step, 1].astype(np.int64) * self._size
                + self._ends[right, right_step, 0]
            )
            indices = np.searchsorted(self._merge_pairs, pairs)
            boundary_rank = np.where(
                self._merge_pairs[indices] == pairs, self._merge_ranks[indices], np.inf
            )
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < np.inf)
            left_first = left_rank <= right_rank
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_valid


class Transducer:
    """Encodes normalised text as token ids. ``scores`` is indexed by id, and ``byte_ids`` by byte value."""

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        merging: bool,
    ):
        self._neighbours = BpeAcceptor(pieces, -scores) if merging else None
        self._lexicon = Lexicon(self._neighbours.reachable if merging else pieces)
        self._byte_ids = byte_ids
        self._fallback = len(scores)
        fallback_weight = 10 - scores[list(pieces.values())].min(initial=0)
        self._weights = (
            np.ones(len(scores) + 1)
            if merging
            else np.append(-scores, fallback_weight).astype(np.float64)
        )

    def encode(self, inputs: pa.LargeBinaryArray) -> pa.ListArray:
        """Compose with each input and return the token ids along its shortest path."""
        data, offsets = from_strings(inputs)
        ends, pieces = self._shortest_paths(self._compose(data, offsets), len(data))
        starts = np.append(0, ends)[:-1]
        is_fallback = pieces == self._fallback
        n_ids = np.where(is_fallback, ends - starts, 1)
        ids = np.repeat(pieces, n_ids)
        ids[ids == self._fallback] = self._byte_ids[
            data[concat_ranges(starts[is_fallback], n_ids[is_fallback])]
        ]
        return to_lists(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(ends, offsets, side="right")]
        )

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        arcs = self._lexicon.compose(
            data, starts, offsets[1:][offsets_to_row_indices(offsets)[starts]]
        )
        char_ends = np.zeros(len(data), np.int32)
        is_oov = np.zeros(len(data), bool)
        char_ends[starts], is_oov[starts] = np.append(starts, len(data))[1:], True
        for start, end, _ in arcs[:4]:
            is_oov[start[char_ends[start] == end]] = False
        oov_starts = np.flatnonzero(is_oov)
        fallbacks = np.stack(
            [
                oov_starts,
                char_ends[oov_starts],
                np.full(len(oov_starts), self._fallback),
            ],
            dtype=np.int32,
        )
        return np.hstack([fallbacks, *arcs])

    def _shortest_paths(
        self, arcs: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and piece ids of the arcs on the shortest paths, in order.

        Every path passes through each position that no arc spans, so the segments between these boundaries are searched
        in parallel from a shared origin. With or without the BPE acceptor, the shortest path to a position extends a
        shortest path to an earlier one, so it is enough to store one distance and one last piece per position.
        """
        span_deltas = np.bincount(arcs[0] + 1, minlength=size + 1) - np.bincount(
            arcs[1], minlength=size + 1
        )
        is_boundary = np.cumsum(span_deltas) == 0
        origin = size + 1
        bounds = np.flatnonzero(is_boundary)
        segment_ids = (np.cumsum(is_boundary, dtype=np.int32) - 1)[arcs[0]]
        if (
            self._neighbours
            and (is_long := np.diff(bounds) > _LONG_SEGMENT_LENGTH).any()
        ):
            path_arcs = self._only_paths(
                arcs[:, is_long[segment_ids]], bounds[:-1][is_long], bounds[1:][is_long]
            )
            return self._shortest_paths(
                np.hstack([arcs[:, ~is_long[segment_ids]], path_arcs]), size
            )
        depths = arcs[1] - bounds[segment_ids]
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts, ends, pieces = arcs[:, by_depth]
        starts = np.where(is_boundary[starts], origin, starts)
        distance = np.full(size + 2, np.inf)
        last_piece = np.full(size + 2, self._fallback, np.int32)
        distance[origin], backpointers = 0, np.full(size + 2, origin)
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            start = starts[lo:hi]
            end = ends[lo:hi]
            piece = pieces[lo:hi]
            cost = distance[start] + self._weights[piece]
            if self._neighbours:
                prev_piece = last_piece[start]
                paired = np.flatnonzero(
                    (prev_piece != self._fallback) & (piece != self._fallback)
                )
                cost[
                    paired[~self._neighbours.allows(prev_piece[paired], piece[paired])]
                ] = np.inf
            np.minimum.at(distance, end, cost)
            best = np.flatnonzero(cost == distance[end])
            last_piece[end[best]], backpointers[end[best]] = piece[best], start[best]
        on_path = np.zeros(size + 1, bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions := positions[positions != origin]):
            on_path[positions], positions = True, backpointers[positions]
        return np.flatnonzero(on_path), last_piece[: size + 1][on_path]

    def _only_paths(
        self, arcs: np.ndarray, segment_starts: np.ndarray, segment_ends: np.ndarray
    ) -> np.ndarray:
        """Prune each long segment to the single finite-weight path allowed by the BPE acceptor.

        Edge relaxation would take one step per byte. A depth-first search that tries the longest arcs first and
        memoises dead ends takes about one step per piece.
        """
        by_start = np.argsort(arcs[0], kind="stable")
        offsets, (_, ends, pieces) = (
            lengths_to_offsets(np.bincount(arcs[0], minlength=segment_ends[-1])),
            arcs,
        )

        @cache
        def is_valid_pair(prev_piece: int, piece: int) -> bool:
            return (
                self._fallback in (prev_piece, piece)
                or self._neighbours.allows(*np.array([[prev_piece], [piece]]))[0]
            )

        path_arcs, dead_ends = [], set()
        for segment_start, segment_end in zip(
            segment_starts.tolist(), segment_ends.tolist()
        ):
            path = [(segment_start, segment_start, self._fallback)]
            while (position := path[-1][1]) < segment_end:
                outgoing = by_start[offsets[position] : offsets[position + 1]][::-1]
                for end, piece in zip(
                    ends[outgoing].tolist(), pieces[outgoing].tolist()
                ):
                    if end not in dead_ends and is_valid_pair(path[-1][2], piece):
                        path.append((position, end, piece))
                        break
                else:
                    dead_ends.add(path.pop()[1])
            path_arcs += path[1:]
        return np.array(path_arcs, np.int32).T
