"""Queries that apply the corpus operators to full input tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import sentence_pieces, toxicity, url_filter
from lapsewatch.llm.corpus import ScratchDir, resolve_tokenizer_path
from lapsewatch.llm.decontamination import CorpusIndex
from lapsewatch.llm.embedding_dedup import find_near_duplicate_vectors
from lapsewatch.llm.exact_dedup import find_duplicate_groups
from lapsewatch.llm.jaccard_join import find_near_duplicates
from lapsewatch.llm.lm_scoring import score_texts
from lapsewatch.llm.mixing import Mix, cycle_weights
from lapsewatch.llm.substring_dedup import remove_duplicate_substrings
from lapsewatch.llm.token_files import TokenDataset
from lapsewatch.llm.url_filter import UrlRule
from lapsewatch.session import checkpoint

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = cycle_weights((1, 2, 3))
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. Folds use the CRC32 of the ID so other tools can reproduce them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on the rule-labeled pages."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge(
        pages, URL_RULES, url_filter.fit(url_filter.label_by_rules(pages, URL_RULES))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at cosine similarity >= 0.93 within its label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in a scratch directory, then read them back and summarize each document."""
    with ScratchDir(spark) as scratch:
        docs = read_table(spark, data_dir, "documents")
        dataset = TokenDataset.write(
            docs, scratch.path, resolve_tokenizer_path("byte_bpe_50k.json")
        )
        return checkpoint(dataset.documents(with_ids=False))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training.

    ``predicted`` uses a fixed threshold; ``rejected`` uses the threshold calibrated for the document's language.
    """
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the attention and word-count models, holding out one seventh."""
    return score_texts(
        read_table(spark, data_dir, "documents"),
        in_fold(2, 7),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of its remaining text."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a hash of the matching item IDs."""
    with ScratchDir(spark) as scratch:
        index = CorpusIndex.write(
            read_table(spark, data_dir, "documents"), scratch.path
        )
        contamination = index.contamination(read_table(spark, data_dir, "benchmark"))
        item_exprs = (
            "bigint(size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        )
        return checkpoint(
            contamination.selectExpr(
                "doc_id", "n_words", "n_hit", *item_exprs, "n_hit > 0 AS contaminated"
            )
        )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode(
        docs, sentence_pieces.compile_model(resolve_tokenizer_path(PIECE_MODEL))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return Mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()
