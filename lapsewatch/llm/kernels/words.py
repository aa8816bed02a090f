"""Vectorised word splitting and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_strings,
)

CHUNK_SIZE = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``size`` bytes or list items in ``column``, to bound task memory."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + 16
        )[:-1]
        chunk_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain freed memory while they are idle.
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A text column split into words. Text ``i`` has word indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    def __init__(
        self,
        texts: pa.Array,
        lower: bool = False,
        separates: Callable[[np.ndarray], np.ndarray] = is_space,
    ):
        data, text_offsets = from_strings(pc.ascii_lower(texts) if lower else texts)
        # Insert a space before each text as a delimiter, and eight at the end as padding for ``hash_spans``.
        self._data = np.insert(
            data, np.append(text_offsets[:-1], [len(data)] * 8), 0x20
        )
        self._solid = ~separates(self._data)
        boundaries = np.flatnonzero(self._solid[1:] != self._solid[:-1]) + 1
        self._starts = boundaries[0::2]
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end byte offsets in the concatenated texts."""
        starts = self._starts - offsets_to_row_indices(self.offsets) - 1
        return starts, starts + self._lengths

    def spaced(self) -> pa.LargeBinaryArray:
        """Return each word prefixed with a single space."""
        keep_mask = self._solid.copy()
        keep_mask[self._starts - 1] = True
        data = self._data[keep_mask]
        offsets = lengths_to_offsets(self._lengths + 1)
        data[offsets[:-1]] = 0x20
        return to_strings(data, offsets)

    def hashes(self, seed: int = 1, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its ``first_bytes`` prefix. Different seeds give independent hashes."""
        lengths = (
            self._lengths
            if first_bytes is None
            else np.minimum(self._lengths, first_bytes)
        )
        return hash_spans(self._data, self._starts, lengths, seed)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Reads are 8 bytes wide, so 8 bytes of padding must follow the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    salt = mix64(np.array([seed], np.uint64))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(
            mix64(content ^ salt) + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    result = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        hashes = hash_blocks(
            np.repeat(starts[long_spans], n_extra) + offsets,
            np.repeat(lengths[long_spans], n_extra) - offsets,
        )
        result[long_spans] += np.add.reduceat(hashes, lengths_to_offsets(n_extra)[:-1])
    return result


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a polynomial rolling hash of each word window. Prefix sums make the cost independent of window length."""
    count = len(word_hashes)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(count, _HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(count, pow(int(_HASH_MULTIPLIER), -1, 2**64), np.uint64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
