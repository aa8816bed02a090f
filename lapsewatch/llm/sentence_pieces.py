"""SentencePiece encoding and decoding with weighted finite-state transducers, matching that library's token ids.

A model file is compiled once, on the driver, into a normaliser and a transducer of a few megabytes (see
``kernels.normaliser`` and ``kernels.transducer``). Each task composes them with its texts, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lapsewatch.llm.corpus import cache_per_worker
from lapsewatch.llm.kernels.normaliser import SPACE_MARKER, Normaliser
from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.transducer import Transducer
from lapsewatch.llm.kernels.word_cache import WordCache
from lapsewatch.llm.kernels.words import chunks
from lapsewatch.session import ensure_parallelism, struct_of

_PieceType = ModelProto.SentencePiece
_LATTICE_BYTES = 2**18
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceCodec:
    """A compiled SentencePiece model. The decoder is a transducer with two states: start of text and within text.

    ``initial_surfaces`` and ``surfaces`` hold the bytes that each token id emits in those states.
    """

    def __init__(
        self,
        normaliser: Normaliser,
        transducer: Transducer,
        initial_surfaces: list[bytes],
        surfaces: list[bytes],
        unk_id: int,
    ):
        self._normaliser = normaliser
        self._unknown = unk_id
        self._cache = WordCache(partial(_encode_words, transducer))
        self._outputs = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._speaks = np.array([surface != b"" for surface in surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = from_strings(self._normaliser(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return to_lists(
            *self._cache.ids(
                to_strings(data, offsets), np.searchsorted(offsets, bounds)
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._speaks)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        nonempty_idx = np.append(np.flatnonzero(self._speaks[ids]), len(ids))
        first_nonempty_idx = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[first_nonempty_idx[first_nonempty_idx < offsets[1:]]] += vocab_size
        data, bounds = from_strings(self._outputs.take(ids))
        texts = to_strings(data, bounds[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped],
                pa.string(),
            )


def _encode_words(transducer: Transducer, words: pa.LargeBinaryArray) -> pa.ListArray:
    batch_starts = np.flatnonzero(
        np.diff(from_strings(words)[1][:-1] // _LATTICE_BYTES, prepend=-1)
    )
    return pa.concat_arrays(
        [
            transducer.encode(words[start:end])
            for start, end in pairwise([*batch_starts, len(words)])
        ]
    )


def compile_model(model_file: Path) -> SentencePieceCodec:
    """Compile a BPE or unigram model. It must have byte fallback, and no piece may span two words."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    _validate_model(model)
    normaliser = Normaliser(model.normalizer_spec)
    piece_to_id = {}
    byte_ids = np.zeros(256, np.int32)
    initial_surfaces = []
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        initial_surface = surface = b""
        if entry.type == _PieceType.NORMAL:
            surface = entry.piece.replace(SPACE_MARKER, " ").encode()
            initial_surface = (
                surface.removeprefix(b" ")
                if normaliser.adds_prefix or normaliser.trims
                else surface
            )
            piece_to_id[surface.decode()] = piece_id
        elif entry.type == _PieceType.BYTE:
            initial_surface = surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type == _PieceType.UNKNOWN:
            initial_surface = surface = model.trainer_spec.unk_surface.encode()
        initial_surfaces.append(initial_surface)
        surfaces.append(surface)
    scores = np.array([entry.score for entry in model.pieces], np.float32)
    transducer = Transducer(
        piece_to_id,
        scores,
        byte_ids,
        merging=model.trainer_spec.model_type == TrainerSpec.BPE,
    )
    unk_id = [entry.type for entry in model.pieces].index(_PieceType.UNKNOWN)
    return SentencePieceCodec(
        normaliser, transducer, initial_surfaces, surfaces, unk_id
    )


def encode(docs_df: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Tokenise ``text``, replacing it with ``n_pieces``, ``ids`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text. It is false only if the model's normaliser
    changes the text, as every normaliser does for U+2581. A null text is treated as empty and produces no ids. Every
    row is encoded, without filtering by id or deduplicating. Other columns are passed through, unless an output column
    of the same name overwrites them. Empty input returns no rows. A BPE model allows only one path through a text; a
    unigram model breaks ties between shortest paths in favour of the longer last piece.
    """

    def encode_batch(codec: SentencePieceCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [
            ids.value_lengths().cast(pa.int64()),
            ids,
            pc.equal(codec.decode(ids), texts.fill_null("")),
        ]

    return _replace(
        docs_df,
        "text",
        "n_pieces long, ids array<int>, round_trip boolean",
        codec,
        encode_batch,
    )


def decode(encoded_df: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Decode the ``ids`` column, replacing it with ``text``.

    A null list decodes to an empty string, and control ids produce no output. Null and out-of-vocabulary ids are
    treated as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    return _replace(
        encoded_df, "ids", "text string", codec, lambda codec, ids: [codec.decode(ids)]
    )


def _replace(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    codec: SentencePieceCodec,
    transform_fn: Callable[[SentencePieceCodec, pa.Array], list[pa.Array]],
) -> DataFrame:
    output_schema = struct_of(output_ddl)
    get_codec = cache_per_worker(df.sparkSession, lambda: codec)
    df, output_cols = df.drop(*output_schema.names), output_schema.names
    # Alias other columns by index, since Spark would parse a dotted name as a nested field when passing it to Python.
    aliases = [
        input_col if name.lower() == input_col else f"_{index}"
        for index, name in enumerate(df.columns)
    ]
    passthrough_cols, df = df.drop(input_col).columns, df.toDF(*aliases)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, input_col):
            passthrough = chunk.drop_columns(input_col)
            yield pa.record_batch(
                [*passthrough.columns, *transform_fn(get_codec(), chunk[input_col])],
                [*passthrough.schema.names, *output_cols],
            )

    return (
        ensure_parallelism(df)
        .mapInArrow(
            transform_batches, StructType([*df.drop(input_col).schema, *output_schema])
        )
        .toDF(*passthrough_cols, *output_cols)
    )


def _validate_model(model: ModelProto) -> None:
    piece_types = {entry.type for entry in model.pieces}
    trainer_spec = model.trainer_spec
    checks = {
        "is neither BPE nor unigram": trainer_spec.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "has no byte fallback": not trainer_spec.byte_fallback,
        "has user-defined or unused pieces": piece_types
        & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        "does not mark the starts of words": trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces,
        "has pieces that span words": any(
            SPACE_MARKER in entry.piece.lstrip(SPACE_MARKER) for entry in model.pieces
        ),
    }
    for reason, failed in checks.items():
        if failed:
            raise ValueError(f"the model {reason}")
