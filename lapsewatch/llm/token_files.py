"""Store token ids in binary files of directly addressable codes, which support random access by token position.

Documents are range-partitioned and sorted by id, and each task tokenises its partition and writes files of bounded
size. The file format is little-endian, with every array padded to a multiple of eight bytes:

    header     "LWDAC001", then the document count and level count (int64)
    shapes     the chunk width and chunk count of each level (int64)
    documents  document ids, then each document's token offset and the total token count (int64)
    levels     per level: chunks, continuation bitmap and rank directory (see ``kernels.direct_codes``)

The Parquet table ``manifest`` in the same folder lists the files in order. Each task attempt writes unique file names
and only files in the manifest are read, so task failures and retries are safe.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lapsewatch.llm.corpus import cache_per_worker, store, select_texts
from lapsewatch.llm.kernels.direct_codes import DirectCodes, Level, level_layout
from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.word_cache import WordCache
from lapsewatch.llm.kernels.words import chunks, is_space
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.ordered import with_running_totals
from lapsewatch.session import checkpoint
from lapsewatch.sources.files import Folder

_MAGIC = int.from_bytes(b"LWDAC001", "little")
_PAGE_BYTES = 4096
_POSITIONS_PER_RANGE = 2**22
_TOKENS_PER_READER = 2**24


@dataclass(frozen=True)
class TokenFileSettings:
    """Settings for writing token files.

    ``end_id`` is appended to each document. Files roll over at the first document boundary after ``file_tokens`` tokens.
    """

    end_id: int = 0
    chunk_bits: tuple[int, ...] = (8, 4, 4, 8)
    file_tokens: int = 2**22

    def __post_init__(self):
        if not self.chunk_bits or not set(self.chunk_bits) <= {1, 2, 4, 8}:
            raise ValueError("chunks have 1, 2, 4 or 8 bits")


class TokenFile:
    """A single token file, for use in a Spark task or a training data loader. Data is read lazily."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._next = source, 0
        magic, n_docs, n_levels = self._section("<i8", 3).read().tolist()
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        shapes = self._section("<i8", 2 * n_levels).read().tolist()
        self._doc_ids, self._offsets = self._section("<i8", n_docs), self._section(
            "<i8", n_docs + 1
        )
        widths, counts = shapes[0::2], shapes[1::2]
        levels = [
            Level(*(self._section(*array_spec) for array_spec in level_layout(*shape)))
            for shape in zip(widths, counts)
        ]
        self._codes = DirectCodes(widths, counts, levels)

    @staticmethod
    def write(
        sink: pa.NativeFile,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        codes: DirectCodes,
    ) -> None:
        header = np.array([_MAGIC, len(doc_ids), len(codes.levels)], "<i8")
        shapes = np.array([codes.widths, codes.counts], "<i8").T
        for array in (
            header,
            shapes,
            doc_ids,
            offsets,
            *(array for level in codes.levels for array in level),
        ):
            sink.write(array.tobytes() + bytes(-array.nbytes % 8))

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at file-relative positions, reading only the pages that hold their chunks and ranks."""
        return self._codes.access(positions)

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document ids, all token ids, and each document's token offset."""
        loaded_levels = [
            Level(*(section.read() for section in level))
            for level in self._codes.levels
        ]
        return (
            self._doc_ids.read(),
            self._codes._replace(levels=loaded_levels).decode(),
            self._offsets.read(),
        )

    def _section(self, dtype: str, count: int) -> _FileBackedArray:
        section = _FileBackedArray(
            self._source, self._next, np.dtype(dtype), count * np.dtype(dtype).itemsize
        )
        self._next += section.size + -section.size % 8
        return section


@dataclass(frozen=True)
class _FileBackedArray:
    """An array stored in a file and read on demand."""

    source: pa.NativeFile
    start: int
    dtype: np.dtype
    size: int

    def read(self) -> np.ndarray:
        return np.frombuffer(self.source.read_at(self.size, self.start), self.dtype)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        items_per_page = _PAGE_BYTES // self.dtype.itemsize
        pages, page_indices = np.unique(indices // items_per_page, return_inverse=True)
        buffers = (
            self.source.read_at(_PAGE_BYTES, self.start + page * _PAGE_BYTES)
            for page in pages.tolist()
        )
        return np.frombuffer(b"".join(buffers), self.dtype)[
            page_indices * items_per_page + indices % items_per_page
        ]


class TokenDataset:
    """The token files created by ``write`` under ``path``, read as a single token sequence."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).path
        self.manifest = spark.read.parquet(f"{self.path}/manifest")

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_path: Path,
        settings: TokenFileSettings = TokenFileSettings(),
    ) -> TokenDataset:
        """Tokenise texts with a byte-level BPE file from the ``tokenizers`` library and write them by ascending id.

        ``path`` must be new, and on a file system accessible to both Spark and PyArrow. A null or empty text produces
        only the end id. Rows with a null id are dropped, duplicate ids keep the maximum text, and other columns are
        ignored. Empty input produces an empty manifest.
        """
        spark = docs_df.sparkSession
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        _validate_byte_level_tokenizer(Tokenizer.from_str(tokenizer_json))
        folder = Folder(spark, path)
        if folder.exists("manifest"):
            raise FileExistsError(f"{folder.path} holds token files already")
        cache = cache_per_worker(
            spark, lambda: WordCache(_build_word_encoder(tokenizer_json))
        )
        files_df = checkpoint(
            select_texts(docs_df)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(
                partial(
                    _write_files, folder=folder.path, cache=cache, settings=settings
                ),
                "file string, first_doc_id long, n_docs long, n_tokens long",
            )
        )
        running_totals_df = with_running_totals(
            files_df, [], ["first_doc_id"], ["n_tokens"]
        )
        store(
            running_totals_df.selectExpr(
                *files_df.columns, "n_tokens_upto - n_tokens AS start"
            ),
            folder / "manifest",
        )
        return cls(spark, path)

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Read each document's ``start``, ``n_tokens``, CRC-32 of its token ids as uint32, and optionally ``ids``."""
        n_tokens = self.manifest.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
        n_partitions = max(
            self.manifest.sparkSession.sparkContext.defaultParallelism,
            n_tokens // _TOKENS_PER_READER,
        )
        partition_id = F.expr(f"int(start / {max(n_tokens, 1)} * {n_partitions})")
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
            ", ids array<int>" if with_ids else ""
        )
        read_partition = partial(_read_files, folder=self.path, with_ids=with_ids)
        return self.manifest.repartitionById(n_partitions, partition_id).mapInArrow(
            read_partition, schema
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct global ``position``. Out-of-range positions are dropped."""
        range_size = _POSITIONS_PER_RANGE
        folder = self.path
        file_ranges_sql = f"explode(sequence(start DIV {range_size}, (start + n_tokens - 1) DIV {range_size})) AS range_no"
        files_by_range = self.manifest.selectExpr(
            file_ranges_sql, "struct(file, start, n_tokens) AS entry"
        ).groupBy("range_no")
        requests_df = positions_df.selectExpr(
            "bigint(position) AS position", f"position DIV {range_size} AS range_no"
        ).distinct()
        matching_file_sql = "inline(filter(files, entry -> position - entry.start BETWEEN 0 AND entry.n_tokens - 1))"

        def read_tokens(requests: pa.Table) -> pa.Table:
            with _open_input_file(folder, requests["file"][0].as_py()) as source:
                tokens = TokenFile(source).tokens_at(
                    requests["position"].to_numpy() - requests["start"].to_numpy()
                )
            return pa.table(
                {"position": requests["position"], "token": tokens.view(np.int32)}
            )

        matched_df = join_lookup_tables(
            requests_df, [files_by_range.agg(F.collect_list("entry").alias("files"))]
        ).selectExpr("position", matching_file_sql)
        return matched_df.groupBy("file").applyInArrow(
            read_tokens, "position long, token int"
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_input_file(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{file_name}")


def _validate_byte_level_tokenizer(tokenizer: Tokenizer) -> None:
    """Check for standard byte-level pre-tokenisation, which is required to encode words independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_whitespace_tokens = any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    )
    if not is_standard or has_whitespace_tokens or tokenizer.normalizer is not None:
        raise ValueError(
            "the tokenizer must be byte-level, with no normaliser, prefix space or added white space"
        )


def _build_word_encoder(
    tokenizer_json: str,
) -> Callable[[pa.LargeBinaryArray], pa.ListArray]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode(words: pa.LargeBinaryArray) -> pa.ListArray:
        word_list = (
            words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = []
        for start in range(0, len(word_list), 256):
            batch = [word_list[start : start + 256]]
            ids += tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        return to_lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_byte_lengths[ids]), from_strings(words)[1]
            ),
        )

    return encode


def _split_at_word_boundaries(
    texts: pa.Array,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts where whitespace follows a word, since no token spans such a boundary.

    A boundary is skipped if the word may end in non-ASCII whitespace, which always starts with byte C2 or E1 to E3.
    """
    data, bounds = from_strings(texts)
    space_idx = np.flatnonzero(is_space(data[3:])) + 3
    lead_bytes = data[space_idx - 3]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = (
        (data[space_idx - 1] > 0x20)
        & (data[space_idx - 2] != 0xC2)
        & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return to_strings(data, offsets), np.searchsorted(offsets, bounds)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    cache: Callable[[], WordCache],
    settings: TokenFileSettings,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    for file_index, parts in enumerate(_iter_file_contents(batches, cache(), settings)):
        doc_ids, lengths, ids = map(np.concatenate, zip(*parts))
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex}.dac"
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            TokenFile.write(
                sink,
                doc_ids,
                lengths_to_offsets(lengths),
                DirectCodes.encode(ids, settings.chunk_bits),
            )
        entry = {
            "file": file_name,
            "first_doc_id": int(doc_ids[0]),
            "n_docs": len(doc_ids),
            "n_tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], cache: WordCache, settings: TokenFileSettings
) -> Iterator[list[tuple]]:
    """Yield each file's contents as a list of (document ids, document lengths, token ids) tuples."""
    parts, remaining_tokens = [], settings.file_tokens
    for chunk in chunks(batches):
        ids, offsets = cache.ids(*_split_at_word_boundaries(chunk["text"]))
        ids = np.insert(ids.view(np.uint32), offsets[1:], settings.end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_ids = chunk["doc_id"].to_numpy().copy()
        start = 0
        while start < len(doc_ids):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_tokens),
                len(doc_ids),
            )
            parts.append(
                (
                    doc_ids[start:end],
                    np.diff(offsets[start : end + 1]),
                    ids[offsets[start] : offsets[end]],
                )
            )
            remaining_tokens = remaining_tokens - len(parts[-1][2])
            start = end
            if remaining_tokens <= 0:
                yield parts
                parts, remaining_tokens = [], settings.file_tokens
    if parts:
        yield parts


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _open_input_file(folder, entry["file"]) as source:
            doc_ids, ids, offsets = TokenFile(source).documents()
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": np.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                np.int64,
            ),
        }
        yield pa.record_batch(
            columns
            | ({"ids": to_lists(ids.view(np.int32), offsets)} if with_ids else {})
        )
