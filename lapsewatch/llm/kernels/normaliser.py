"""Text normalisation, the first transducer of a SentencePiece model: converts text to the form its pieces use.

The transducer is deterministic, so composing it with an input yields a single path, which is computed here for a batch
of texts. The word boundary marker U+2581 is represented as a plain space in both texts and pieces.
"""

from __future__ import annotations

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

SPACE_MARKER = "\u2581"


class Normaliser:
    """Applies a model's ``normalizer_spec``: character rules first, then whitespace rules."""

    def __init__(self, spec):
        self.adds_prefix = spec.add_dummy_prefix
        self.trims = spec.remove_extra_whitespaces
        self._rules = (
            _CharacterRules(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.LargeStringArray:
        """Normalise ``texts``, treating nulls as empty strings."""
        normalised = texts = texts.cast(pa.large_string()).fill_null("")
        if self._rules:
            normalised = self._rules(normalised)
        if self.trims:
            normalised = pc.replace_substring_regex(
                pc.ascii_ltrim(normalised, " "), "  +", " "
            )
        normalised = pc.replace_substring(normalised, SPACE_MARKER, " ")
        if self.adds_prefix:
            normalised = pc.if_else(
                pc.equal(texts, ""),
                normalised,
                pc.binary_replace_slice(normalised, 0, 0, " "),
            )
        return pc.ascii_rtrim(normalised, " ") if self.trims else normalised


class _CharacterRules:
    """Leftmost-longest replacement using a model's character map: a double-array trie followed by its output strings."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._final = (units >> 8) & 1 == 1
        self._bases = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF
        self._outputs = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def __call__(self, texts: pa.Array) -> pa.LargeStringArray:
        data, offsets = from_strings(texts)
        starts, lengths, output_starts = self._matches(data, offsets)
        source_starts = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[concat_ranges(starts, lengths)] = 0
        source_starts[starts] = len(data) + output_starts
        sizes[starts] = (
            self._output_ends[np.searchsorted(self._output_ends, output_starts)]
            - output_starts
        )
        rewritten = np.concatenate([data, self._outputs])[
            concat_ranges(source_starts, sizes)
        ]
        return to_strings(rewritten, lengths_to_offsets(sizes)[offsets]).view(
            pa.large_string()
        )

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_ends = offsets[1:][offsets_to_row_indices(offsets)]
        lengths = np.zeros(len(data), np.int64)
        output_starts = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            states = self._bases[states] ^ next_bytes
            length = length + 1
            active = (self._labels[states] == next_bytes) & (next_bytes > 0)
            matched = active & self._final[states]
            lengths[starts[matched]], output_starts[starts[matched]] = (
                length,
                self._values[self._bases[states[matched]]],
            )
            active &= starts + length < text_ends[starts]
            starts, states = starts[active], states[active]
        selected_starts, previous_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= previous_end:
                selected_starts.append(start)
                previous_end = start + lengths[start]
        starts = np.array(selected_starts, np.int64)
        return starts, lengths[starts], output_starts[starts]
