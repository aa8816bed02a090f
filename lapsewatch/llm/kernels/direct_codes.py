"""Directly addressable codes (DACs): a variable-length integer encoding that supports random access.

Every value is split into chunks of bits. Level 0 holds the lowest chunk of all values, level 1 the next chunk of those
that need one, and so on. Each level has a bitmap of continuation bits, and the number of set bits before a value (its
rank) is its position on the next level. A two-tier rank directory answers rank queries in constant time.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes", 2013.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.kernels.ragged import lengths_to_offsets

_WORDS_PER_BLOCK = 1024


class Level(NamedTuple):
    """``block_ranks`` counts set bits before each 1,024-word block; ``word_ranks``, those before each word in its block."""

    chunks: np.ndarray
    bitmap: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray


def level_layout(width: int, count: int) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a level with ``count`` chunks of ``width`` bits."""
    n_words = -(-count // 64)
    return [
        ("u1", -(-count * width // 8)),
        ("<u8", n_words),
        ("<i8", -(-n_words // _WORDS_PER_BLOCK)),
        ("<u2", n_words),
    ]


class DirectCodes(NamedTuple):
    """A DAC-encoded integer sequence. ``access`` only requires the level arrays to support integer array indexing."""

    widths: list[int]
    counts: list[int]
    levels: list[Level]

    @classmethod
    def encode(cls, values: np.ndarray, widths: Sequence[int]) -> DirectCodes:
        """Encode ``values`` with per-level widths of 1, 2, 4 or 8 bits. The last width is reused for any further levels."""
        codes = cls([], [], [])
        remaining = values.astype(np.uint32, copy=False)
        while len(remaining):
            width = widths[min(len(codes.levels), len(widths) - 1)]
            continues = remaining >= 1 << width
            bitmap = np.packbits(
                np.append(continues, np.zeros(-len(remaining) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1]
            block_ranks = ranks[::_WORDS_PER_BLOCK].copy()
            word_ranks = (
                ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(ranks)]
            ).astype("<u2")
            codes.widths.append(width)
            codes.counts.append(len(remaining))
            codes.levels.append(
                Level(
                    _packed(remaining.astype(np.uint8), width),
                    bitmap,
                    block_ranks,
                    word_ranks,
                )
            )
            remaining = np.compress(continues, remaining) >> width
        return codes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each value costs four array reads per level it spans."""
        values = np.zeros(len(positions), np.uint32)
        active = np.arange(len(positions))
        shift = 0
        for width, level in zip(self.widths, self.levels):
            chunks = (
                level.chunks[positions * width // 8] >> (positions * width % 8)
            ) & (2**width - 1)
            values[active] |= (chunks << shift).astype(np.uint32)
            word_indices = positions // 64
            bit_masks = np.uint64(1) << (positions % 64).astype(np.uint64)
            bitmap_words = level.bitmap[word_indices]
            continuing = np.flatnonzero(bitmap_words & bit_masks)
            active = active[continuing]
            word_indices = word_indices[continuing]
            shift = shift + width
            rank_in_word = np.bitwise_count(
                bitmap_words[continuing] & (bit_masks[continuing] - 1)
            )
            positions = (
                level.block_ranks[word_indices // _WORDS_PER_BLOCK]
                + level.word_ranks[word_indices]
                + rank_in_word
            )
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order, without using the rank directory."""
        high_bits = np.zeros(0, np.uint32)
        for width, count, level in reversed(
            list(zip(self.widths, self.counts, self.levels))
        ):
            values = _unpack_chunks(level.chunks, width)[:count].astype(np.uint32)
            continuing = np.flatnonzero(
                np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
            )
            values[continuing] |= high_bits << width
            high_bits = values
        return high_bits


def _packed(low_bytes: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(low_bytes) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        chunks = low_bytes[slot::chunks_per_byte] & (2**width - 1)
        packed[: len(chunks)] |= chunks << (slot * width)
    return packed


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    return np.stack(
        [(packed >> shift) & (2**width - 1) for shift in range(0, 8, width)], axis=1
    ).ravel()
