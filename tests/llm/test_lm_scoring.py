"""Tests that the attention model is a valid causal language model and the unigram baseline counts are exact."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lapsewatch.llm import lm_scoring
from lapsewatch.llm.corpus import ScratchDir, select_texts, resolve_tokenizer_path
from lapsewatch.llm.kernels.attention import AttentionModel, ModelSettings
from lapsewatch.llm.kernels.ragged import lengths_to_offsets
from lapsewatch.llm.lm_scoring import TrainingSettings
from lapsewatch.llm.word_counts import compute_unigram_scores
from lapsewatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)
from tests.support import configured

BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
FAST_SETTINGS = TrainingSettings(warm_up_steps=200)
RANKS = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
VOCABULARY, END = 9, 8


def score(spark, texts, held_out):
    return lm_scoring.score_texts(
        documents(spark, texts), held_out, RANKS, FAST_SETTINGS
    )


def assert_baseline(scores_df, texts, is_held_out):
    expected = brute_force.unigram_scores(texts, is_held_out)
    assert collect_by_id(scores_df, *BASELINE_COLUMNS) == {
        doc_id: pytest.approx(row, rel=1e-10) for doc_id, row in expected.items()
    }


@pytest.fixture
def model():
    model = AttentionModel(VOCABULARY, END, ModelSettings(width=4, window=6, stride=4))
    model.weights[:] = np.random.default_rng(0).normal(0, 0.7, model.weights.shape)
    return model


def log10_probability(model, ids):
    return model.log10_probabilities(
        np.array(ids, int), lengths_to_offsets([len(ids)])
    )[0]


def test_held_out_text_scores_higher_in_learned_order_than_shuffled(spark):
    rng = random.Random(9)
    word_classes = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "likes"],
        ["red", "blue"],
        ["fish", "milk", "rice"],
    ]
    ordered = [
        [rng.choice(word_class) for _ in range(12) for word_class in word_classes]
        for _ in range(300)
    ]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(ordered, start=-10)}
    texts |= {-100 - i: " ".join(rng.sample(ordered[i], 60)) for i in range(10)}
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 3000)], start=1000)
    ) | {-999: "the cat " * 100_000}
    scores_df = score(spark, texts, F.col("doc_id") < 0)
    assert_baseline(scores_df, texts, lambda doc_id: doc_id < 0)
    rows = {row.doc_id: row for row in scores_df.collect()}
    assert all(
        row.held_out == (doc_id < 0) and -np.inf < row.score < 0
        for doc_id, row in rows.items()
    )
    assert (
        rows[1000].score == pytest.approx(rows[1002].score)
        and rows[1000].n_subwords == 1
    )
    for i in range(10):
        original, shuffled = rows[i - 10], rows[-100 - i]
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > original.base_score + 10 > shuffled.score


def test_scores_are_independent_of_input_file_count(spark, tmp_path):
    rng = random.Random(12)
    docs_df = documents(
        spark, assign_ids([generate_text(rng, rng.randrange(200)) for _ in range(150)])
    )
    scores = []
    settings = TrainingSettings(
        share_tokens=8000, batch_windows=64, warm_up_steps=20, warm_up_tokens=5000
    )
    for n_files in (1, 3, 16):
        docs_df.repartition(n_files).write.parquet(path := f"{tmp_path}/{n_files}")
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(7 * n_files)}
        ):
            scores_df = lm_scoring.score_texts(
                spark.read.parquet(path), F.col("doc_id") < 0, RANKS, settings
            )
        scores.append(collect_by_id(scores_df, "score"))
    assert scores[1:] == [pytest.approx(scores[0], rel=1e-6)] * 2


def test_long_word_subword_count_matches_whole_word_encoding(spark):
    scores_df = score(spark, {1: "=" * 64 * 20}, F.lit(True))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS.read_bytes().splitlines())
    }
    tokenizer = tiktoken.Encoding(
        "whole", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert (
        scores_df.first().n_subwords == len(tokenizer.encode(" " + "=" * 64 * 20)) + 1
    )


def test_words_outside_broadcast_vocabulary_are_counted_via_join(spark):
    rng = random.Random(10)
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "-7 0",
            *(generate_text(rng, 80) for _ in range(60)),
        ]
    )
    flagged_df = select_texts(documents(spark, texts)).selectExpr(
        "*", "pmod(doc_id, 3) = 1 AS held_out"
    )
    with ScratchDir(spark) as scratch:
        assert_baseline(
            compute_unigram_scores(flagged_df, scratch, common_words=5),
            texts,
            lambda doc_id: doc_id % 3 == 1,
        )


def test_empty_corpus_and_empty_training_set(spark):
    assert score(spark, {}, F.lit(False)).collect() == []
    scores_df = score(spark, {1: "some words", 2: None}, F.lit(True))
    assert_baseline(scores_df, {1: "some words", 2: None}, lambda _: True)
    assert collect_by_id(scores_df, "score") == pytest.approx(
        {1: -3 * np.log10(50_257), 2: -np.log10(50_257)}, rel=0.15
    )


def test_training_counts_every_token(spark):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, VOCABULARY, size, np.uint8) for size in range(1, 90)]
    rows = [
        {"doc_id": doc_id, "n_subwords": len(ids), "ids": ids.tobytes()}
        for doc_id, ids in enumerate(texts)
    ]
    encoded_df = create_local_df(
        spark, rows, "doc_id long, n_subwords long, ids binary"
    ).repartition(3)
    settings = TrainingSettings(epochs=2, warm_up_steps=5, warm_up_tokens=100)
    trained_model = lm_scoring.train(
        encoded_df, AttentionModel(VOCABULARY, END, settings.model), settings
    )
    assert trained_model.counts.sum(axis=1) == pytest.approx(
        np.bincount(np.concatenate(texts)), abs=0.1
    )


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 13])
def test_next_token_probabilities_are_causal_and_sum_to_one(model, length):
    ids = np.random.default_rng(length).integers(0, VOCABULARY, length).tolist()
    log_probs = [
        log10_probability(model, [*ids, token]) - log10_probability(model, ids)
        for token in range(VOCABULARY)
    ]
    assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1, abs=1e-4)


def test_batched_window_scores_match_per_token_reference(model):
    texts = [
        np.random.default_rng(size).integers(0, VOCABULARY, size).tolist()
        for size in (1, 4, 0, 23)
    ]
    query_proj, value_proj, biases = model._maps()
    emissions = (model.counts + 0.002) / (model.counts + 0.002).sum(axis=0)

    def compute_token_log_prob(ids, pos):
        context = model.weights[([END] * 3 + ids)[pos - pos % 4 : pos + 3]].astype(
            float
        )
        attention = 2 ** (
            context @ (context[-1] @ query_proj) + biases[: len(context)][::-1]
        )
        states = 2 ** (context[-1] + attention / attention.sum() @ context @ value_proj)
        return np.log10(states / states.sum() @ emissions[ids[pos]])

    actual = model.log10_probabilities(
        np.array(sum(texts, [])), lengths_to_offsets(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [
            sum(compute_token_log_prob(ids, pos) for pos in range(len(ids)))
            for ids in texts
        ],
        rel=1e-5,
    )


def test_gradients_match_finite_differences(model):
    ids = np.random.default_rng(2).integers(0, VOCABULARY, 14)
    windows, _ = model.windows(ids, lengths_to_offsets([len(ids)]))
    _, (tokens, embedding_grads), projection_grads = model.gradients(windows)
    grads = np.concatenate([np.zeros((VOCABULARY, 4)), projection_grads])
    grads[tokens] = embedding_grads
    for index in np.ndindex(model.weights.shape):
        losses, original = [], model.weights[index]
        for step in (0.01, -0.01):
            model.weights[index] = original + step
            losses.append(-log10_probability(model, ids) / np.log10(2))
        model.weights[index] = original
        assert grads[index] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-3)
