"""Tests for the predefined corpus queries on the smallest generated dataset."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.corpus import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.samples import collect_by_id
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        result = conn.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(collect_rows(query(spark, small_dir)), expected)


def test_held_out_labels_have_no_effect_on_toxicity_scores(spark, small_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    labels["toxic"] ^= labels.doc_id.map(is_held_out)
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = collect_rows(queries.toxicity_scores(spark, small_dir))
    assert_same_rows(
        rows, collect_rows(queries.toxicity_scores(spark, str(tmp_path))), tolerance=0
    )
    for row in rows:
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row["doc_id"]),
            row["score"] >= 0.7,
        )


@pytest.fixture(scope="module")
def docs(small_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def test_language_model_excludes_held_out_fold_from_training(spark, small_dir, docs):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    expected_scores = brute_force.unigram_scores(
        {doc_id: row["text"] for doc_id, row in docs.items()}, is_held_out
    )
    scores_df = queries.language_model_scores(spark, small_dir)
    assert collect_by_id(scores_df, "held_out") == {
        doc_id: is_held_out(doc_id) for doc_id in docs
    }
    actual_scores = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual_scores == {
        doc_id: pytest.approx(expected) for doc_id, expected in expected_scores.items()
    }


def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    expected = {}
    start = 0
    for doc_id, row in docs.items():
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.token_file_digests(spark, small_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_piece_ids_match_sentencepiece(spark, small_dir, docs):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = {
        doc_id: tokenizer.encode(row["text"] or "") for doc_id, row in docs.items()
    }
    assert collect_by_id(queries.piece_ids(spark, small_dir), "ids") == expected


def test_source_mix_meets_targets_within_tolerance(spark, small_dir, docs):
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in queries.source_mix(spark, small_dir).collect():
        assert (
            row.size == len(brute_force.words(docs[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        source_sizes[docs[row.doc_id]["source"]] += row.size
        sampled_counts[docs[row.doc_id]["source"]] += row.taken
    assert dict(sampled_counts) == pytest.approx(
        brute_force.compute_mix_targets(source_sizes), abs=64
    )
