"""Unsigned varint (LEB128) encoding: seven bits per byte, with the continuation bit set on all but the last byte."""

from __future__ import annotations

import numpy as np

from lapsewatch.llm.kernels.ragged import lengths_to_offsets


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit values as varints and return the bytes and the offset of each value."""
    values = values.view(np.uint64)
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = (values.astype(np.uint8) & 127) | (
            has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode varints and reinterpret the results as signed 64-bit integers."""
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.uint64)
    sizes = np.diff(last_positions, prepend=-1)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (values[pending] << 7) | (
            data[last_positions[pending] - i] & 127
        )
    return values.view(np.int64)
