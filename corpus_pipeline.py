"""Pipeline from raw documents to training token ids: filter, deduplicate (exact and near), mix and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve the
input columns. Each operator documents how it handles nulls, duplicate ids and empty tables. Mixing can repeat
documents, and the last stage tokenizes every repeated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import sentence_pieces
from lapsewatch.llm.corpus import store, resolve_tokenizer_path
from lapsewatch.llm.exact_dedup import drop_duplicates
from lapsewatch.llm.jaccard_join import drop_near_duplicates
from lapsewatch.llm.mixing import Mix
from lapsewatch.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_table
from lapsewatch.llm.toxicity import drop_toxic
from lapsewatch.session import make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, training on the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a row each time a document or word span is sampled."""
    mixed_df = Mix(docs, SOURCE_WEIGHTS).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and verify that they decode to the original."""
    return sentence_pieces.encode(
        docs, sentence_pieces.compile_model(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage.
    """
    base_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{stage_number}-{name}")
    return docs
