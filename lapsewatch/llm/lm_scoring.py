"""Score documents with a causal self-attention language model trained on the same corpus.

Texts are tokenised into subword ids once, and a short warm-up on a bounded sample initialises the model. *All* training
documents are then hash-partitioned into shards by id. Each epoch trains a copy of the model on every shard; Spark
averages the weight deltas and sums the expected counts using fixed-point arithmetic. The result therefore depends on
the documents, not on file layout or the number of tasks or cores. Only the fixed-size model is collected to the driver.
"""

from __future__ import annotations

import base64
import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import ScratchDir, shipped, select_texts
from lapsewatch.llm.kernels.attention import AttentionModel, ModelSettings
from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.word_cache import WordCache
from lapsewatch.llm.kernels.words import Words, chunks
from lapsewatch.llm.word_counts import compute_unigram_scores
from lapsewatch.session import checkpoint, ensure_parallelism

_PRETOKENIZE_PATTERN = " ?[^ ]+"
_FIXED_POINT_SCALE = 2**16
# Weight, in tokens, that each shard gives to its prior counts.
_INHERITED_TOKENS = 200_000
_WARM_UP_WINDOWS = 256
_WARM_UP_MEMORY = 0.96
_MODEL_STATE_FIELDS = ("weights", "counts", "squares")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for warm-up and distributed training.

    The warm-up runs ``warm_up_steps`` steps on about ``warm_up_tokens`` tokens; each epoch then covers every token.
    A shard holds about ``share_tokens`` tokens, not counting any single document that exceeds that size.
    """

    epochs: int = 1
    share_tokens: int = 2**22
    batch_windows: int = 1024
    warm_up_steps: int = 600
    warm_up_tokens: int = 1_000_000
    model: ModelSettings = ModelSettings()


def score_texts(
    docs: DataFrame,
    held_out: Column,
    ranks_file: Path,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the documents that do not match ``held_out``, a predicate on ``doc_id``, then score all documents.

    Returns one row per document with ``held_out``, the columns of ``word_counts.compute_unigram_scores``,
    ``n_subwords`` and ``score``. The score is the model's log10 probability of the lower-cased, space-joined words
    followed by the end-of-text token. ``ranks_file`` is a byte-level BPE vocabulary in tiktoken format.

    A null or blank text is encoded as just the end-of-text token. With no training documents, the model keeps its
    near-uniform initial state. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the maximum
    text, and other columns are ignored. Empty input returns no rows. The result is independent of row order and
    partitioning.
    """
    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    end_id = max(ranks.values()) + 1
    texts = ensure_parallelism(select_texts(docs), "doc_id").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    spark = docs.sparkSession
    base_schema = "doc_id long, held_out boolean, n_subwords long"
    with ScratchDir(spark) as scratch:
        with shipped(spark, lambda: WordCache(_build_word_encoder(ranks))) as cache:
            encoded = texts.mapInArrow(
                partial(_encode, cache=cache, end_id=end_id),
                f"{base_schema}, ids binary",
            )
            encoded = scratch.store(encoded, "subwords")
        model = train(
            encoded.filter("NOT held_out"),
            AttentionModel(end_id + 1, end_id, settings.model),
            settings,
        )
        baseline = compute_unigram_scores(texts, scratch)
        with shipped(spark, lambda: model) as get_model:
            scores = encoded.mapInArrow(
                partial(_score_batches, model=get_model), f"{base_schema}, score double"
            )
            joined = baseline.join(scores.hint("merge"), "doc_id")
            return checkpoint(
                joined.select(
                    "doc_id", "held_out", *baseline.columns[1:], "score", "n_subwords"
                )
            )


def train(
    encoded: DataFrame, model: AttentionModel, settings: TrainingSettings
) -> AttentionModel:
    """Train ``model`` in place on all tokens. ``ids`` must be packed in the smallest dtype that fits the vocabulary."""
    n_tokens = encoded.selectExpr("sum(n_subwords)").first()[0]
    if not n_tokens:
        return model
    _warm_up(encoded, n_tokens, model, settings)
    n_shards = n_tokens // settings.share_tokens + 1
    with_shard_id = encoded.selectExpr(
        f"int(pmod(xxhash64(doc_id), {n_shards})) AS share", "doc_id", "ids"
    )
    shards = with_shard_id.repartitionById(n_shards, "share")
    stat_cols = [f"figure_{i}" for i in range(1 + 2 * settings.model.width)]
    sum_exprs = [
        F.expr(f"double(sum(CAST({name} AS DECIMAL(20)))) / {_FIXED_POINT_SCALE}")
        for name in stat_cols
    ]
    for _ in range(settings.epochs):
        with shipped(encoded.sparkSession, lambda: model) as get_model:
            train_fn = partial(_train_partition, start=get_model, settings=settings)
            updates = shards.mapInArrow(
                train_fn, ", ".join(f"{name} long" for name in ("row", *stat_cols))
            )
            rows, frequencies, *sums = (
                column.to_numpy()
                for column in updates.groupBy("row").agg(*sum_exprs).toArrow().columns
            )
        deltas, counts = np.hsplit(np.stack(sums, axis=1), 2)
        model.weights[rows] += deltas / frequencies[:, None]
        model.counts[:] = 0
        model.counts[rows[rows < model.vocabulary]] = counts[rows < model.vocabulary]
        model.rescale_counts(1)
    return model


def _warm_up(
    encoded: DataFrame, n_tokens: int, model: AttentionModel, settings: TrainingSettings
) -> None:
    """Pre-train the model in a single task, since averaging requires latent states to be aligned across shards.

    Sampling 1,024-byte segments instead of whole documents bounds the sample size regardless of document length.
    """

    def train_on_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            sample = pa.Table.from_batches(input_batches).sort_by(
                [("doc_id", "ascending"), ("nth", "ascending")]
            )
            windows, bounds = model.windows(*_ids(sample["ids"], model))
            rng = np.random.default_rng(settings.model.seed)
            order = rng.integers(
                0, bounds[-1], settings.warm_up_steps * _WARM_UP_WINDOWS
            )
            for batch in windows.batches(order, _WARM_UP_WINDOWS):
                model.step(batch)
                model.rescale_counts(_WARM_UP_MEMORY)
            yield pa.record_batch(
                {name: [getattr(model, name).tobytes()] for name in _MODEL_STATE_FIELDS}
            )

    segments = encoded.selectExpr(
        "doc_id",
        "posexplode(transform(sequence(1, octet_length(ids), 1024), at -> substring(ids, at, 1024))) AS (nth, ids)",
    )
    sampled = segments.filter(
        F.expr("pmod(xxhash64(doc_id, nth), 1e12D) / 1e12D")
        < settings.warm_up_tokens / n_tokens
    )
    for state in (
        sampled.repartition(1)
        .mapInArrow(
            train_on_sample, ", ".join(f"{name} binary" for name in _MODEL_STATE_FIELDS)
        )
        .collect()
    ):
        for name in _MODEL_STATE_FIELDS:
            getattr(model, name).reshape(-1)[:] = np.frombuffer(state[name], np.float32)


def _build_word_encoder(
    ranks: dict[bytes, int],
) -> Callable[[pa.LargeBinaryArray], pa.ListArray]:
    encoding = tiktoken.Encoding(
        "words", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(words: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = from_strings(words)
        ids = encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return encode


def _encode(
    batches: Iterator[pa.RecordBatch], cache: Callable[[], WordCache], end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = Words(chunk["text"], lower=True)
        ids, offsets = cache().ids(words.spaced(), words.offsets)
        ids = np.insert(ids.astype(np.min_scalar_type(end_id + 1)), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        packed = to_strings(ids.view(np.uint8), offsets * ids.itemsize).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_subwords": np.diff(offsets),
                "ids": packed,
            }
        )


def _ids(packed: pa.Array, model: AttentionModel) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = from_strings(packed), np.min_scalar_type(model.vocabulary)
    return data.view(dtype), offsets // dtype.itemsize


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    start: Callable[[], AttentionModel],
    settings: TrainingSettings,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield each used weight row's frequency, frequency-weighted delta and new expected counts."""
    if not (input_batches := list(batches)):
        return
    model = copy.deepcopy(start())
    rng = np.random.default_rng(settings.model.seed)
    model.rescale_counts(_INHERITED_TOKENS / model.counts.sum())
    ids, offsets = _ids(
        pa.Table.from_batches(input_batches).sort_by("doc_id")["ids"], model
    )
    prior_counts, (windows, bounds) = model.counts.copy(), model.windows(ids, offsets)
    for batch in windows.batches(rng.permutation(bounds[-1]), settings.batch_windows):
        model.step(batch)
    frequencies = np.bincount(ids, minlength=len(model.weights))
    frequencies[model.vocabulary :] = len(ids)
    rows = np.flatnonzero(frequencies)
    counts = np.pad(
        model.counts - prior_counts, ((0, len(frequencies) - model.vocabulary), (0, 0))
    )
    stats = np.vstack(
        [
            frequencies[rows],
            (model.weights - start().weights)[rows].T * frequencies[rows],
            counts[rows].T,
        ]
    )
    stats = np.rint(stats * _FIXED_POINT_SCALE).astype(np.int64, order="C")
    yield pa.record_batch(
        {"row": rows} | {f"figure_{i}": stat for i, stat in enumerate(stats)}
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Callable[[], AttentionModel]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "ids"):
        scores = model().log10_probabilities(*_ids(chunk["ids"], model()))
        yield chunk.drop_columns("ids").append_column("score", pa.array(scores))
