"""A unigram baseline for language-model scores, computed from exact word counts over all training documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import ScratchDir, cache_per_worker
from lapsewatch.llm.kernels.ragged import offsets_to_row_indices, sum_segments, whole
from lapsewatch.llm.kernels.word_cache import WordTable
from lapsewatch.llm.kernels.words import CHUNK_SIZE, Words, chunks

# Limits on the number and byte length of broadcast words, which keep the broadcast within 16 MB.
MAX_COMMON_WORDS = 2**18
_COMMON_WORD_BYTES = 48


def compute_unigram_scores(
    docs: DataFrame, scratch: ScratchDir, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each document.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Tokens are the lower-cased words plus one end token. The score
    sums log10((c + 1) / (N + V + 1)) over them, where c is the token's count, N the total token count and V the
    vocabulary size in the rows that are not held out. The most frequent words are looked up map-side, which removes
    all hot keys and most of the volume from the join that fetches the remaining counts.
    """
    train_df = docs.filter("NOT held_out")
    partial_counts_df = train_df.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    counts_df = scratch.store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word_counts",
    )
    n_words, n_distinct_words = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_end_tokens = train_df.count()
    top_words = _get_most_frequent_words(
        counts_df.filter(f"octet_length(word) <= {_COMMON_WORD_BYTES}"), common_words
    ).toArrow()
    get_common_words = cache_per_worker(
        docs.sparkSession,
        lambda: (
            WordTable(whole(top_words["word"]).cast(pa.large_binary())),
            top_words["count"].to_numpy(),
        ),
    )
    partial_scores_df = docs.select("doc_id", "text").mapInArrow(
        partial(_lookup_common_words, common=get_common_words),
        "doc_id long, word binary, n_words long, n_known long, logs double",
    )
    # Subtotal rows use the document id as their join key to avoid skew. It never matches, as words begin with a space.
    keyed_df = partial_scores_df.withColumn(
        "word", F.expr("coalesce(word, binary(string(doc_id)))")
    )
    log_denominator = math.log10(
        n_words + n_end_tokens + n_distinct_words + (n_end_tokens > 0) + 1
    )
    return (
        keyed_df.join(counts_df.hint("merge"), "word", "left")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(n_words) + 1 AS n_tokens"),
            F.expr(f"sum(n_known) + count(count) + {int(n_end_tokens > 0)} AS n_known"),
            F.expr("sum(coalesce(logs, log10(count + 1))) AS logs"),
        )
        .withColumn("train_tokens", F.lit(n_words + n_end_tokens).cast("long"))
        .withColumn(
            "base_score",
            F.col("logs")
            + math.log10(n_end_tokens + 1)
            - F.col("n_tokens") * log_denominator,
        )
        .drop("logs")
    )


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the words above the lowest count cutoff that keeps at most ``limit`` of them.

    The collected histogram is small, as N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram_df = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit + 1)
    )
    frequencies, n_words = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    return counts_df.filter(
        F.col("count") > int(frequencies[n_words.cumsum() > limit].max(initial=0))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, size=4 * CHUNK_SIZE):
        words, counts = (
            Words(chunk["text"], lower=True).spaced().value_counts().flatten()
        )
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})


def _lookup_common_words(
    batches: Iterator[pa.RecordBatch], common: Callable[[], tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield one subtotal row per document for its common words, plus one row per occurrence of any other word."""
    common_table, common_counts = common()
    for chunk in chunks(batches):
        words = Words(chunk["text"], lower=True)
        tokens = words.spaced()
        encoded = tokens.dictionary_encode()
        table_indices = common_table.find(encoded.dictionary)
        counts = np.zeros(len(table_indices), np.int64)
        counts[table_indices >= 0] = common_counts[table_indices[table_indices >= 0]]
        codes = encoded.indices.to_numpy()
        unmatched_indices = np.flatnonzero((counts == 0)[codes])
        row_indices = offsets_to_row_indices(words.offsets)[unmatched_indices]
        subtotals = {
            "doc_id": chunk["doc_id"],
            "word": pa.nulls(chunk.num_rows, pa.binary()),
            "n_words": words.counts,
            "n_known": words.counts
            - np.bincount(row_indices, minlength=chunk.num_rows),
            "logs": sum_segments(np.log10(counts + 1)[codes], words.offsets),
        }
        unmatched_words = {
            "doc_id": chunk["doc_id"].take(row_indices),
            "word": tokens.take(unmatched_indices).cast(pa.binary()),
        }
        yield from pa.concat_tables(
            [pa.table(subtotals), pa.table(unmatched_words)], promote_options="default"
        ).to_batches()
