"""Score documents for toxicity with a small convolutional network and filter them by per-language thresholds.

The network is trained in a single task on a bounded sample of the labelled documents, using only their text. It then
scores the full text of every document without a shuffle. Thresholds are calibrated on out-of-sample scores for *all*
labelled documents: the training sample is split into folds, and each fold is scored by a network trained on the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.functions.literals import double
from lapsewatch.llm.corpus import deduplicate_by_id, shipped, without
from lapsewatch.llm.kernels.text_cnn import NetworkSettings, TextNetwork
from lapsewatch.llm.kernels.words import chunks
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint, ensure_parallelism, struct_of

_TRAINING_STEPS = 100
_WEIGHTS_PER_ROW = 2**16
# Each row holds either a slice of the final network's weights or the out-of-fold score of a sampled document.
_FIT_RESULT_SCHEMA = (
    "array long, first long, weights binary, doc_id long, unseen_score double"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training samples by id hash, up to ``max_examples`` documents and ``max_example_bytes`` in total.

    Calibration smooths each language with ``pooled_examples`` pseudo-documents that follow the score distribution of
    all languages combined. Moving a distance ``d`` from ``default_threshold`` costs ``stiffness * d ** 2`` errors.
    """

    max_examples: int = 12_000
    max_example_bytes: int = 40 * 2**20
    folds: int = 3
    pooled_examples: float = 100
    stiffness: float = 8
    default_threshold: float = 0.7
    network: NetworkSettings = NetworkSettings()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``lang``, ``score``, its language's ``threshold``, and ``rejected``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values and unknown ids are ignored, and conflicting labels
    resolve to 1. Scores are constant unless both classes are present. Null text is treated as empty, a null language
    forms its own group, and a score equal to the threshold is rejected. Rows with a null id are dropped, rows are
    deduplicated by id keeping the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(
        docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text", "lang"
        )
    )
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS toxic"))
    doc_labels = checkpoint(
        doc_labels.join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    sample_df = _sample_labelled_docs(docs, doc_labels, settings)
    network_factory, out_of_fold_df = fit(sample_df, settings)
    scored_df = score(docs, network_factory)
    labelled_df = scored_df.join(doc_labels.hint("merge"), "doc_id").join(
        F.broadcast(out_of_fold_df), "doc_id", "left"
    )
    thresholds_df, pooled_threshold = calibrate_thresholds(
        labelled_df.withColumn("score", F.coalesce("unseen_score", "score")), settings
    )
    return (
        join_lookup_tables(
            scored_df.withColumn("language", F.struct("lang")),
            [thresholds_df],
            ["doc_id"],
        )
        .selectExpr(
            "doc_id",
            "lang",
            "score",
            f"coalesce(threshold, {pooled_threshold}D) AS threshold",
        )
        .selectExpr("*", "score >= threshold AS rejected")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the documents that are not rejected as toxic, with all their columns."""
    return without(
        deduplicate_by_id(docs),
        score_toxicity(docs, labels, settings).where("rejected"),
    )


def fit(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[Callable[[], TextNetwork], DataFrame]:
    """Train on a bounded table of ``doc_id``, ``text`` and ``toxic``: one task on all rows, plus one per held-out fold.

    Returns a factory for the final network, and each example's out-of-fold ``unseen_score``. The weights stay
    compressed until they reach the workers.
    """
    n_folds = settings.folds
    schema = to_arrow_schema(struct_of(_FIT_RESULT_SCHEMA))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        partition = pa.concat_batches(partition)
        network = TextNetwork(settings.network)
        n_train = partition["is_unseen"].false_count
        network.fit(
            partition["text"][:n_train], partition["toxic"][:n_train].to_numpy()
        )
        for chunk in chunks([partition[n_train:]]):
            scores = zip(chunk["doc_id"].to_pylist(), network.scores(chunk["text"]))
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_id, "unseen_score": value} for doc_id, value in scores],
                schema,
            )
        for array_index, weights in enumerate(
            network.weights() if partition["left_out"][0].as_py() == n_folds else []
        ):
            for offset in range(0, weights.size, _WEIGHTS_PER_ROW):
                compressed = zlib.compress(
                    weights.ravel()[offset : offset + _WEIGHTS_PER_ROW], 1
                )
                yield pa.RecordBatch.from_pylist(
                    [{"array": array_index, "first": offset, "weights": compressed}],
                    schema,
                )

    def fit_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from fit_partition(batches)
        pa.default_memory_pool().release_unused()

    partitioned_df = (
        examples.selectExpr(
            "doc_id", "text", "toxic", f"explode(sequence(0, {n_folds})) AS left_out"
        )
        .selectExpr(
            "*", f"pmod(xxhash64(doc_id, 'fold'), {n_folds}) = left_out AS is_unseen"
        )
        .repartitionById(n_folds + 1, "left_out")
        .sortWithinPartitions("is_unseen", "doc_id")
    )
    results_df = checkpoint(
        partitioned_df.mapInArrow(fit_and_release_memory, _FIT_RESULT_SCHEMA)
    )
    weight_slices = (
        results_df.where("weights IS NOT NULL")
        .select("array", "first", "weights")
        .collect()
    )
    return partial(_build_network, weight_slices, settings.network), results_df.where(
        "weights IS NULL"
    ).select("doc_id", "unseen_score")


def score(docs: DataFrame, network_factory: Callable[[], TextNetwork]) -> DataFrame:
    """Score each document's full text and return a checkpoint of ``doc_id``, ``lang`` and ``score``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "score", pa.array(get_network().scores(chunk["text"]))
            )

    with shipped(docs.sparkSession, network_factory) as get_network:
        texts_df = ensure_parallelism(docs.select("doc_id", "lang", "text"))
        return checkpoint(
            texts_df.mapInArrow(
                score_partition, "doc_id long, lang string, score double"
            )
        )


def calibrate_thresholds(
    scored_df: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, float]:
    """Return each ``language``'s ``threshold`` in steps of 0.01, and a pooled fallback for languages without labels.

    Each threshold minimises the regularised error count described in ``ToxicitySettings``. Languages with few labels
    shrink towards the pooled threshold, which in turn shrinks towards the default when there are few labels overall.
    """
    score_bins = scored_df.groupBy(
        F.struct("lang").alias("language"),
        F.floor(F.col("score") * _TRAINING_STEPS).alias("step"),
    )
    errors_df = checkpoint(
        score_bins.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .selectExpr("*", f"explode(sequence(1, {_TRAINING_STEPS - 1})) AS cut")
        .groupBy("language", "cut")
        .agg(
            F.expr("sum(if(step >= cut, n - toxic, toxic)) AS mistakes"),
            F.sum("n").alias("n"),
        )
    )
    prior_cost = (
        settings.stiffness
        * (np.arange(_TRAINING_STEPS) / _TRAINING_STEPS - settings.default_threshold)
        ** 2
    )
    for cutoff, error_rate in (
        errors_df.groupBy("cut").agg(F.expr("sum(mistakes) / sum(n)")).collect()
    ):
        prior_cost[cutoff] += settings.pooled_examples * error_rate
    cost_expr = f"mistakes + array({', '.join(map(double, prior_cost))})[cut]"
    thresholds_df = errors_df.groupBy("language").agg(
        F.expr(f"min(struct({cost_expr}, cut)).cut / {_TRAINING_STEPS} AS threshold")
    )
    return (
        checkpoint(thresholds_df),
        (1 + int(prior_cost[1:].argmin())) / _TRAINING_STEPS,
    )


def _build_network(
    parts: list[tuple[int, int, bytes]], settings: NetworkSettings
) -> TextNetwork:
    network = TextNetwork(settings)
    for array_index, offset, compressed in parts:
        weights = np.frombuffer(zlib.decompress(compressed), np.float32)
        network.weights()[array_index].reshape(-1)[
            offset : offset + _WEIGHTS_PER_ROW
        ] = weights
    return network


def _sample_labelled_docs(
    docs: DataFrame, doc_labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled documents in hash order, up to the row and byte limits."""
    hashed_df = doc_labels.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id, {settings.network.seed}), 1000000007) / 1000000007 AS draw",
    )
    sampled_labels = hashed_df.orderBy("draw", "doc_id").limit(settings.max_examples)
    sampled_docs = checkpoint(
        docs.join(F.broadcast(sampled_labels), "doc_id").select(
            "doc_id", "text", "toxic", "draw"
        )
    )
    remaining_bytes = settings.max_example_bytes
    cutoff = 1.0
    eligible_docs = sampled_docs.where(F.octet_length("text") <= remaining_bytes)
    for draw, n_bytes in sorted(
        eligible_docs.select("draw", F.octet_length("text")).collect()
    ):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            cutoff = draw
            break
    return eligible_docs.where(F.col("draw") < cutoff)
