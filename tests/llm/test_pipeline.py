"""Tests that each pipeline stage processes the output of the previous stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lapsewatch.llm.corpus import resolve_tokenizer_path
from lapsewatch.session import create_local_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(13)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(200)} | {
        200: None,
        201: " ",
    }
    # "grumblewort" is a placeholder for a toxic term.
    toxic = {
        doc_id: f"{generate_text(rng, 70)} grumblewort {generate_text(rng, 70)}"
        for doc_id in range(300, 360)
    }
    duplicates = {-1 - doc_id: clean[doc_id] for doc_id in range(10)}
    near_duplicates = {
        500 + doc_id: apply_random_edits(rng, clean[doc_id], 1) + " more"
        for doc_id in range(5, 25)
    }
    texts = clean | toxic | duplicates | near_duplicates
    docs_df = documents(spark, texts, {doc_id: "ab"[doc_id % 2] for doc_id in texts})
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labelled_ids = [*range(150), *range(300, 340)]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in toxic) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    *filtered, mixed, _ = (
        pq.read_table(stage_dir) for stage_dir in sorted((tmp_path / "out").iterdir())
    )
    assert all(table.column_names == docs_df.columns for table in (*filtered, mixed))
    ids_by_stage = [sorted(table["doc_id"].to_pylist()) for table in filtered]
    assert ids_by_stage == [
        sorted(clean | duplicates | near_duplicates),
        sorted(clean | near_duplicates),
        sorted(clean),
    ]

    mixed = mixed.to_pylist()
    for source, target in (("a", 10_000), ("b", 20_000)):
        assert (
            abs(
                sum(
                    len(row["text"].split()) for row in mixed if row["source"] == source
                )
                - target
            )
            <= 64
        )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    expected = [(row["doc_id"], tokenizer.encode(row["text"])) for row in mixed]
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
