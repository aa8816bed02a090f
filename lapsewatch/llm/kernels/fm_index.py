"""An FM-index over texts of integer symbols (Ferragina and Manzini, 2000), with batched queries.

Row ``r`` corresponds to the ``r``-th suffix in sorted order. The index stores the Burrows-Wheeler transform (the symbol
preceding each row's suffix) in a wavelet tree, along with a sampled suffix array. Symbol 0 is the text terminator and
never appears in a query phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lapsewatch.llm.kernels.ragged import lengths_to_offsets, concat_ranges


class BitVector:
    """A bit vector packed into 64-bit ``words``, with a rank directory counting the set bits before each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))
        self.n_ones = int(self._before[-1])

    @classmethod
    def of(cls, flags: np.ndarray) -> BitVector:
        packed = np.packbits(flags, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(flags) // 64 + 1) - len(packed))).view("<u8")
        )

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted = self.words[word_indices] << (63 - (positions & 63)).view(np.uint64)
        bits = shifted.view(np.int64) < 0
        return bits, self._before[word_indices] + np.bitwise_count(shifted) - bits


class WaveletTree(NamedTuple):
    """A sequence stored as one bit vector per level, least significant bit first.

    Uses the wavelet matrix layout (Claude and Navarro, 2012): each level puts all left children before all right ones,
    so no node boundaries are stored. At the bottom level, equal symbols are contiguous and in their original order, so
    ranks are differences between positions there.
    """

    levels: list[BitVector]
    length: int

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletTree:
        levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            is_right = symbols & (1 << level) > 0
            levels.append(BitVector.of(is_right))
            symbols = symbols.take(
                np.concatenate([np.flatnonzero(~is_right), np.flatnonzero(is_right)])
            )
        return cls(levels, len(symbols))

    def ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before ``positions``, which has one column per symbol."""
        positions = np.vstack([np.zeros_like(symbols), positions])
        for level, bits in enumerate(self.levels):
            positions = self._descend(
                bits, positions, symbols & (1 << level) > 0, bits.read(positions)[1]
            )
        return positions[1:] - positions[0]

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for level, bits in enumerate(self.levels):
            is_right, ranks = bits.read(positions)
            symbols = symbols + is_right * (1 << level)
            positions = self._descend(bits, positions, is_right, ranks)
        return symbols

    def _descend(
        self,
        bits: BitVector,
        positions: np.ndarray,
        is_right: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        return np.where(is_right, self.length - bits.n_ones + ranks, positions - ranks)


class FMIndex(NamedTuple):
    """``first_rows`` holds each symbol's first row (the C array); ``samples``, the text positions of ``sampled`` rows."""

    preceding: WaveletTree
    first_rows: np.ndarray
    sampled: BitVector
    samples: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray, sample_step: int) -> FMIndex:
        """Build an index over one or more texts whose symbols are at least 1. Positions include the text terminators.

        A text's first position is always sampled, so ``locate`` never crosses a text boundary.
        """
        lengths, ends = np.diff(offsets) + 1, offsets[1:]
        sequence = np.insert(symbols, ends, 0)
        # Sort with a unique terminator per text, so ties between duplicate texts are broken at the terminator.
        suffix_array = build_suffix_array(
            np.insert(symbols + len(ends) - 1, ends, np.arange(len(ends)))
        )
        is_sampled = (
            concat_ranges(np.zeros_like(lengths), lengths) % sample_step == 0
        )[suffix_array]
        bwt = WaveletTree.of(sequence[suffix_array - 1])
        return cls(
            bwt,
            lengths_to_offsets(np.bincount(sequence)),
            BitVector.of(is_sampled),
            suffix_array[is_sampled],
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {
            "levels": b"".join(bits.words.tobytes() for bits in self.preceding.levels),
            "counts": np.diff(self.first_rows).astype("<u4").tobytes(),
            "sampled": self.sampled.words.tobytes(),
            "samples": self.samples.astype("<u4").tobytes(),
        }

    @classmethod
    def from_bytes(
        cls, levels: bytes, counts: bytes, sampled: bytes, samples: bytes
    ) -> FMIndex:
        first_rows = lengths_to_offsets(np.frombuffer(counts, "<u4"))
        sampled_bitmap = np.frombuffer(sampled, "<u8")
        tree = WaveletTree(
            list(
                map(
                    BitVector,
                    np.frombuffer(levels, "<u8").reshape(-1, len(sampled_bitmap)),
                )
            ),
            int(first_rows[-1]),
        )
        return cls(
            tree, first_rows, BitVector(sampled_bitmap), np.frombuffer(samples, "<u4")
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the matching row range of each phrase (a slice of ``symbols``), using backward search.

        The search for a phrase stops as soon as one of its suffixes has no match, usually within a few symbols.
        """
        row_ranges = np.repeat([[0], [self.preceding.length]], len(starts), axis=1)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - n_matched - 1]
            row_ranges[:, active] = self.first_rows[symbol] + self.preceding.ranks(
                symbol, row_ranges[:, active]
            )
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled, sample_indices = self.sampled.read(rows)
            positions[active[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            symbol = self.preceding.symbols_at(rows)
            rows = self.first_rows[symbol] + self.preceding.ranks(symbol, rows)[0]
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols must be non-negative, and the last must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n_symbols = len(symbols)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    suffix_array = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    base = max(n_symbols, int(rank.max()) + 1)
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) > 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return suffix_array
