"""Word-level tokenisation cache. Words repeat so often that encoding each one once saves over 90% of the work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.kernels.ragged import from_lists, from_strings
from lapsewatch.llm.kernels.words import hash_spans

CACHE_BYTES = 24 * 2**20


class WordTable:
    """A hash table that maps distinct words to their insertion index, using vectorised linear probing."""

    def __init__(self, words: pa.LargeBinaryArray):
        self.words = words[:0]
        self._hashes = np.zeros(0, np.uint32)
        self._slots = np.full(1, -1, np.int32)
        self.add(words)

    def find(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's index, or -1 if it is absent. Bytes are compared to rule out hash collisions."""
        hashes = _hashes(words)
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        step = 0
        while len(pending):
            candidates = self._slots[(hashes[pending] + step) & (len(self._slots) - 1)]
            pending = pending[candidates >= 0]
            candidates = candidates[candidates >= 0]
            step = step + 1
            hash_matches = np.flatnonzero(self._hashes[candidates] == hashes[pending])
            is_equal = pc.equal(
                self.words.take(candidates[hash_matches]),
                words.take(pending[hash_matches]),
            )
            matches = hash_matches[is_equal.to_numpy(zero_copy_only=False)]
            indices[pending[matches]], pending = candidates[matches], np.delete(
                pending, matches
            )
        return indices

    def add(self, words: pa.LargeBinaryArray) -> None:
        pending = len(self.words) + np.arange(len(words))
        step = 0
        self.words, self._hashes = pa.concat_arrays([self.words, words]), np.append(
            self._hashes, _hashes(words)
        )
        if 3 * len(self.words) > len(self._slots):
            self._slots = np.full(2 ** (3 * len(self.words)).bit_length(), -1, np.int32)
            pending = np.arange(len(self.words))
        while len(pending):
            slots = (self._hashes[pending] + step) & (len(self._slots) - 1)
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            pending = pending[self._slots[slots] != pending]
            step = step + 1


class WordCache:
    """Caches the token ids that ``encode`` returns for each word. When full, it retains only some of the reused words."""

    def __init__(
        self,
        encode: Callable[[pa.LargeBinaryArray], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._known = WordTable(pa.array([], pa.large_binary()))
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._reused = np.zeros(0, bool)

    def ids(
        self, words: pa.LargeBinaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text token offsets for ``words``, which ``offsets`` groups into texts."""
        if self._known.words.nbytes > self._capacity:
            retained = np.flatnonzero(self._reused)[: len(self._reused) // 2]
            self._known, self._ids = WordTable(
                self._known.words.take(retained)
            ), self._ids.take(retained)
            self._reused = np.zeros(len(retained), bool)
        dict_encoded = words.dictionary_encode()
        entries = self._known.find(dict_encoded.dictionary)
        self._reused[entries[entries >= 0]] = True
        if len(misses := np.flatnonzero(entries < 0)):
            entries[misses], new_words = len(self._ids) + np.arange(
                len(misses)
            ), dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._reused = np.append(self._reused, np.zeros(len(misses), bool))
            self._known.add(new_words)
        ids, word_offsets = from_lists(
            self._ids.take(entries).take(dict_encoded.indices)
        )
        return ids, word_offsets[offsets]


def _hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = from_strings(words)
    return hash_spans(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets)).astype(
        np.uint32
    )
