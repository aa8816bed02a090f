"""Detect and remove benchmark contamination in training documents, using one FM-index per corpus shard.

A shard is a few megabytes of whole documents, indexed by the task that reads them, so no text is shuffled. Its symbols
are word ids from the shard's own vocabulary, so matches are exact. The indexes are independent of any benchmark:
they are stored in a table that is built once and can be searched for any number of benchmarks.

A benchmark is broadcast in blocks of bounded size. Its phrases are found by backward search, and their occurrences
are located and merged into spans within the task. Each shard emits one row per matching document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import deduplicate_by_id, shipped, select_texts, without
from lapsewatch.llm.kernels.fm_index import FMIndex
from lapsewatch.llm.kernels.ragged import (
    distinct,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.words import Words, chunks
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.ordered import with_running_totals
from lapsewatch.session import checkpoint, ensure_parallelism

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 4 * 2**20
SAMPLE_STEP = 16

_INDEX_FIELDS = ("levels", "counts", "sampled", "samples")
_SHARD_SCHEMA = f"doc_ids array<long>, n_words array<long>, vocabulary binary, {', '.join(f'{n} binary' for n in _INDEX_FIELDS)}"
_HITS_SCHEMA = (
    "spans array<struct<first_word long, n_words long>>, item_ids array<string>"
)
_LINKS_AT_ONCE = 2**20


class CorpusIndex:
    """The FM-indexes of a corpus, stored as a Parquet table with one row per shard.

    Letters A-Z are lowercased, and a word is a sequence of digits, letters a-z and non-ASCII characters.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        shard_bytes: int = SHARD_BYTES,
        sample_step: int = SAMPLE_STEP,
    ) -> CorpusIndex:
        """Index each document's full text and write it to a new path, sampling every ``sample_step``-th word position.

        Null text is treated as empty, and a text longer than ``shard_bytes`` enlarges its shard. Rows with a null id
        are dropped, duplicate ids keep the greatest text, and other columns are ignored.
        """
        build_shards = partial(
            _build_shards, shard_bytes=shard_bytes, sample_step=sample_step
        )
        shards_df = ensure_parallelism(select_texts(docs_df), "doc_id").mapInArrow(
            build_shards, _SHARD_SCHEMA
        )
        # Rows are megabytes each, so have Parquet check the row group size after every row.
        parquet_options = {
            "parquet.block.size": 8 * 2**20,
            "parquet.page.size.row.check.min": 1,
        }
        shards_df.write.options(compression="zstd", **parquet_options).parquet(path)
        return cls(docs_df.sparkSession, path)

    def contamination(
        self,
        benchmark_df: DataFrame,
        window: int = WINDOW_WORDS,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

        A benchmark item's phrases are its n-grams of ``window`` words; a shorter item is one phrase, and an item that
        is null or has no words has none. A word is a hit if it is part of a phrase match. ``spans`` holds the
        ``first_word`` and ``n_words`` of each maximal run of hits, and ``item_ids`` holds the distinct ids of the
        matching items as sorted strings. Rows with the same ``item_id`` count as one item; items with a null id
        produce hits but are not listed. An empty benchmark produces no hits, and an empty corpus returns no rows.
        """
        result_dfs = [
            self._shards.selectExpr(
                "inline(arrays_zip(doc_ids, n_words)) AS (doc_id, n_words)"
            )
        ]
        for block in _iter_benchmark_blocks(benchmark_df, block_bytes):
            with shipped(
                benchmark_df.sparkSession, partial(_PhraseBlock, block, window)
            ) as get_phrases:
                hits_df = self._shards.mapInArrow(
                    partial(_search_shards, phrases=get_phrases),
                    f"doc_id long, {_HITS_SCHEMA}",
                )
                result_dfs.append(checkpoint(hits_df))
        aggregated_df = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)
            .groupBy("doc_id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.expr("flatten(collect_list(spans)) AS spans"),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
                ),
            )
        )
        return aggregated_df.mapInArrow(
            _merge_block_hits, f"doc_id long, n_words long, n_hit long, {_HITS_SCHEMA}"
        )


def drop_contaminated(docs_df: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Return the documents with no hits, keeping all columns. Ids are handled as in ``CorpusIndex.write``."""
    return without(
        deduplicate_by_id(docs_df),
        checkpoint(contamination_df.filter("n_hit > 0").select("doc_id")),
    )


def remove_contaminated_spans(
    docs_df: DataFrame, contamination_df: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span removed, from first word to last. Null text becomes empty."""
    spans_df = checkpoint(
        contamination_df.filter("n_hit > 0").select("doc_id", "spans")
    )
    joined_df = join_lookup_tables(select_texts(docs_df), [spans_df]).selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    )
    return joined_df.mapInArrow(_remove_spans, "doc_id long, text string")


def find_leaked_items(
    benchmark_df: DataFrame, contamination_df: DataFrame
) -> DataFrame:
    """Return each distinct ``item_id``, as a string, with the ``n_documents`` containing it and their ``first_doc_id``.

    If a model was already trained on the corpus, items with no matching documents are still valid for evaluation.
    Items with a null id are dropped, and other columns are ignored.
    """
    matches_df = contamination_df.selectExpr("explode(item_ids) AS item_id", "doc_id")
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "bigint(NULL) AS doc_id"
    ).filter("item_id IS NOT NULL")
    agg_exprs = F.count("doc_id").alias("n_documents"), F.min("doc_id").alias(
        "first_doc_id"
    )
    return matches_df.union(items_df).groupBy("item_id").agg(*agg_exprs)


class _PhraseBlock:
    """A dictionary-encoded block of items: ``words`` indexes into ``vocabulary``, and phrases are slices of ``words``."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"])
        encoded_words = words.spaced().dictionary_encode()
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        self.words = encoded_words.indices.to_numpy()
        self.item_ids = encoded_ids.dictionary
        n_phrases = np.maximum(words.counts - window + 1, words.counts > 0)
        self.starts = concat_ranges(words.offsets[:-1], n_phrases)
        self.lengths = np.repeat(np.minimum(words.counts, window), n_phrases)
        self.items = np.repeat(encoded_ids.indices.fill_null(-1).to_numpy(), n_phrases)


def _is_separator(data: np.ndarray) -> np.ndarray:
    return ~((data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(texts, lower=True, separates=_is_separator)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Iterate over the distinct items in blocks. A block exceeds ``block_bytes`` by at most the size of its last item."""
    items_df = (
        benchmark_df.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    items_df = checkpoint(
        items_df.selectExpr(
            "*", "octet_length(concat_ws('', item_id, text)) + 16L AS size"
        )
    )
    n_blocks = (
        items_df.selectExpr("coalesce(sum(size), 0)").first()[0] // block_bytes + 1
    )
    blocks_df = items_df.withColumn("block", F.lit(0))
    if n_blocks > 1:
        cumulative_df = with_running_totals(items_df, [], ["item_id", "text"], ["size"])
        blocks_df = checkpoint(
            cumulative_df.selectExpr(
                "*", f"(size_upto - size) DIV {block_bytes} AS block"
            )
        )
    return (
        blocks_df.filter(f"block = {block}").select("item_id", "text").toArrow()
        for block in range(n_blocks)
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, sample_step: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, size=shard_bytes):
        words = _tokenize(chunk["text"])
        encoded_words = words.spaced().dictionary_encode()
        list_offsets = np.array([0, len(chunk)])
        index = FMIndex.of(
            encoded_words.indices.to_numpy() + 1, words.offsets, sample_step
        )
        blobs = {
            "vocabulary": from_strings(encoded_words.dictionary)[0].tobytes()
        } | index.to_bytes()
        list_columns = {
            "doc_ids": to_lists(chunk["doc_id"], list_offsets),
            "n_words": to_lists(words.counts, list_offsets),
        }
        yield pa.record_batch(
            list_columns
            | {name: pa.array([blob], pa.binary()) for name, blob in blobs.items()}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], phrases: Callable[[], _PhraseBlock]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield from _search_shard(shard, phrases())


def _search_shard(
    shard: pa.StructScalar, phrases: _PhraseBlock
) -> Iterator[pa.RecordBatch]:
    """Search one shard. Identical phrases share an index range, so they form one *match* that is located only once."""
    index = FMIndex.from_bytes(*(shard[name].as_py() for name in _INDEX_FIELDS))
    vocabulary = Words(pa.array([shard["vocabulary"]])).spaced()
    symbols = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[phrases.words]
        + 1
    )
    n_unknown = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        n_unknown[phrases.starts + phrases.lengths] == n_unknown[phrases.starts]
    )
    first_row, end_row = index.search(
        symbols, phrases.starts[candidates], phrases.lengths[candidates]
    )
    if not (has_match := first_row < end_row).any():
        return
    match_ranges = np.array(
        [first_row, end_row - first_row, phrases.lengths[candidates]]
    )[:, has_match]
    (first_row, n_rows, lengths), phrase_to_match = np.unique(
        match_ranges, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_row, n_rows))
    match_indices = np.repeat(np.arange(len(n_rows)), n_rows)

    doc_starts = lengths_to_offsets(shard["n_words"].values.to_numpy() + 1)
    hit_docs, doc_indices = np.unique(
        np.searchsorted(doc_starts, positions, "right") - 1, return_inverse=True
    )
    spans = _merge_spans(
        doc_indices,
        positions - doc_starts[hit_docs][doc_indices],
        lengths[match_indices],
        len(hit_docs),
    )
    items = phrases.items[candidates[has_match]]
    items, item_offsets = _collect_distinct_per_row(
        phrase_to_match.ravel()[items >= 0], items[items >= 0], len(n_rows)
    )
    matches, match_offsets = _collect_distinct_per_row(
        doc_indices, match_indices, len(hit_docs)
    )

    # A common phrase can fan out to many document-item pairs, so emit documents in batches to bound memory use.
    n_items = np.diff(item_offsets)[matches]
    match_docs = offsets_to_row_indices(match_offsets)
    batch_starts = np.flatnonzero(
        np.diff(
            lengths_to_offsets(n_items)[match_offsets[:-1]] // _LINKS_AT_ONCE,
            prepend=-1,
        )
    )
    for start, end in pairwise([*batch_starts, len(hit_docs)]):
        batch = slice(match_offsets[start], match_offsets[end])
        batch_items = items[concat_ranges(item_offsets[matches[batch]], n_items[batch])]
        doc_items, offsets = _collect_distinct_per_row(
            np.repeat(match_docs[batch] - start, n_items[batch]),
            batch_items,
            end - start,
        )
        doc_ids = shard["doc_ids"].values.take(hit_docs[start:end])
        item_ids = to_lists(phrases.item_ids.take(doc_items), offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "spans": spans[start:end], "item_ids": item_ids}
        )


def _collect_distinct_per_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values as a flat array, along with the row offsets."""
    stride = int(values.max(initial=0)) + 1
    rows, values = np.divmod(distinct(rows * stride + values), stride)
    return values, np.searchsorted(rows, np.arange(n_rows + 1))


def _merge_spans(
    rows: np.ndarray, first_words: np.ndarray, lengths: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Merge overlapping or adjacent spans within each row and return them in order."""
    stride = int((first_words + lengths).max(initial=0)) + 1
    order = np.argsort(rows * stride + first_words)
    starts = (rows * stride + first_words)[order]
    max_ends = np.append(-1, np.maximum.accumulate(starts + lengths[order]))
    group_starts = np.flatnonzero(starts > max_ends[:-1])
    rows, first_words = np.divmod(starts[group_starts], stride)
    lengths = max_ends[np.append(group_starts, len(starts))[1:]] - starts[group_starts]
    spans = pa.StructArray.from_arrays(
        [first_words, lengths], ["first_word", "n_words"]
    )
    return to_lists(spans, np.searchsorted(rows, np.arange(n_rows + 1)))


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, first word position and word count."""
    first_words, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        offsets_to_row_indices(lengths_to_offsets(spans.value_lengths().to_numpy())),
        first_words,
        lengths,
    )


def _merge_block_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = _merge_spans(*_flatten_spans(batch["spans"]), len(batch))
        rows, _, lengths = _flatten_spans(spans)
        n_hit = np.bincount(rows, lengths, len(batch)).astype(np.int64)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": batch["n_words"],
            "n_hit": n_hit,
        }
        yield pa.record_batch(columns | {"spans": spans, "item_ids": batch["item_ids"]})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        (data, text_offsets), words = from_strings(chunk["text"]), _tokenize(
            chunk["text"]
        )
        (rows, first_words, lengths), (starts, ends) = (
            _flatten_spans(chunk["spans"]),
            words.extents(),
        )
        first_words = first_words + words.offsets[rows]
        keep_mask = np.ones(len(data), bool)
        keep_mask[
            concat_ranges(
                starts[first_words],
                ends[first_words + lengths - 1] - starts[first_words],
            )
        ] = False
        texts = to_strings(
            data[keep_mask], lengths_to_offsets(keep_mask)[text_offsets]
        ).cast(pa.string())
        yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})
