"""The toxicity classifier learns synthetic insults from labels and detects them at any position in unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import toxicity
from lapsewatch.llm.kernels import text_cnn
from lapsewatch.llm.kernels.text_cnn import NetworkSettings, TextNetwork
from lapsewatch.llm.toxicity import ToxicitySettings
from lapsewatch.session import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

SMALL_NETWORK = NetworkSettings(hash_bits=16, min_steps=150)
INSULTS = ["grumblewort", "Snarf!", "blighter,"]


def insert_insult(rng: random.Random, text: str, insult: str | None = None) -> str:
    words = text.split()
    words.insert(rng.randrange(len(words)), insult or rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, labels):
    return create_local_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
        "doc_id long, toxic int",
    )


def test_rejects_unlabelled_toxic_documents_and_keeps_clean_ones(spark):
    rng = random.Random(7)
    texts = {
        doc_id: generate_text(rng, rng.randrange(10, 200)) for doc_id in range(900)
    }
    toxic_ids = set(range(0, 900, 5))
    texts |= {doc_id: insert_insult(rng, texts[doc_id]) for doc_id in toxic_ids}
    long_text = generate_text(rng, 100_000)
    texts |= {1000: f"{long_text} SNARF", 1001: long_text, 1002: texts[0]} | dict(
        enumerate(EDGE_CASE_TEXTS, start=2000)
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-5, 1),
    ]
    docs_df = documents(
        spark, texts, langs={doc_id: "en" for doc_id in range(0, 900, 2)} | {1002: "xx"}
    )
    settings = ToxicitySettings(max_examples=300, network=SMALL_NETWORK)
    actual = collect_by_id(
        toxicity.score_toxicity(docs_df, make_labels_df(spark, labels), settings),
        "score",
        "rejected",
    )
    assert actual.keys() == texts.keys() and all(
        0 <= score <= 1 for score, _ in actual.values()
    )
    assert {
        doc_id for doc_id, (_, rejected) in actual.items() if rejected
    } == toxic_ids | {1000, 1002}
    assert actual[0] == actual[1002] and actual[2000] == actual[2001]


def test_drops_nothing_without_toxic_examples(spark):
    settings = ToxicitySettings(network=SMALL_NETWORK)
    docs_df = documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    filtered_df = toxicity.drop_toxic(docs_df, make_labels_df(spark, []), settings)
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df, "text"
    ) == dict(enumerate(EDGE_CASE_TEXTS))
    assert (
        toxicity.score_toxicity(
            documents(spark, {}), make_labels_df(spark, [(1, 1)]), settings
        ).collect()
        == []
    )


def thresholds(spark, groups, **settings):
    rows = [
        {"lang": lang, "score": score, "toxic": toxic}
        for lang, *scores, count in groups
        for toxic, score in list(enumerate(scores)) * count
    ]
    scored_df = create_local_df(spark, rows, "lang string, score double, toxic int")
    thresholds_df, pooled_threshold = toxicity.calibrate_thresholds(
        scored_df, ToxicitySettings(**settings)
    )
    return (
        dict(thresholds_df.select("language.lang", "threshold").collect()),
        pooled_threshold,
    )


def test_thresholds_are_calibrated_per_language(spark):
    groups = [
        ("shy", 0.105, 0.405, 5),
        ("loud", 0.855, 0.955, 5),
        (None, 0.0, 1.0, 5),
        ("rare", 0.1, 0.2, 1),
    ]
    assert thresholds(spark, groups, pooled_examples=0) == (
        {"shy": 0.4, "loud": 0.86, None: 0.7, "rare": 0.7},
        0.7,
    )


def test_language_with_few_labels_uses_pooled_threshold(spark):
    groups = [
        ("shy", 0.105, 0.405, 400),
        ("loud", 0.855, 0.955, 60),
        ("rare", 0.855, 0.955, 3),
    ]
    assert thresholds(spark, groups) == ({"shy": 0.4, "loud": 0.86, "rare": 0.4}, 0.4)
    assert thresholds(spark, []) == ({}, 0.7)


def test_calibration_scores_are_out_of_fold(spark):
    rng = random.Random(4)
    settings = ToxicitySettings(network=NetworkSettings(hash_bits=12, min_steps=20))
    rows = [
        {"doc_id": doc_id, "text": generate_text(rng, 30), "toxic": doc_id % 2}
        for doc_id in range(40)
    ]
    scores = []
    for label in (0, 1):
        train_df = create_local_df(
            spark,
            [rows[0] | {"toxic": label}, *rows[1:]],
            "doc_id long, text string, toxic int",
        )
        scores.append(
            collect_by_id(toxicity.fit(train_df, settings)[1], "unseen_score")
        )
    assert (
        len(scores[0]) == 40 and scores[0][0] == scores[1][0] and scores[0] != scores[1]
    )


@pytest.fixture
def network():
    network = TextNetwork(NetworkSettings(hash_bits=5, embedding_size=3))
    rng = np.random.default_rng(0)
    for weights in network.weights():
        weights[:] = rng.normal(0, 0.3, weights.shape)
    network.filters *= network._taps
    return network


def compute_reference_score(weights, embedding_indices) -> float:
    """Score a text with a naive convolution, applying each filter at its own width with a stride of one word."""
    embeddings, filters, output_weights, bias = weights
    word_vectors = [embeddings[indices].sum(axis=0) for indices in embedding_indices.T]
    max_activations = []
    for kernel, width in zip(
        filters.reshape(len(filters), 3, -1), np.repeat((1, 2, 3), 4)
    ):
        activations = [
            sum(map(np.dot, kernel[:width], word_vectors[start : start + width]))
            for start in range(len(word_vectors))
        ]
        max_activations.append(max([0, *activations]))
    return 1 / (1 + np.exp(-np.dot(max_activations, output_weights) - bias[0]))


def test_network_matches_reference_convolution_with_max_pooling(network):
    texts = pa.array(["", "one", "two words", generate_text(random.Random(0), 60)])
    expected = [
        compute_reference_score(network.weights(), embedding_indices)
        for embedding_indices in network._rows(texts)
    ]
    assert network.scores(texts) == pytest.approx(expected, abs=1e-6)


def test_gradients_match_finite_differences(network):
    (embedding_indices,) = network._rows(
        pa.array([generate_text(random.Random(1), 12)])
    )
    weights_f64 = [weights.astype(np.float64) for weights in network.weights()]
    gradients = [
        np.atleast_1d(gradient) for gradient in network._learn(embedding_indices, 1)
    ]
    gradients.insert(
        0, (weights_f64[0] - network.embeddings) / NetworkSettings().embedding_rate
    )
    for weights, gradient in zip(weights_f64, gradients):
        for index in np.ndindex(weights.shape):
            base_loss = -np.log(compute_reference_score(weights_f64, embedding_indices))
            weights[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (
                    -np.log(compute_reference_score(weights_f64, embedding_indices))
                    - base_loss
                )
                / 1e-7,
                abs=1e-4,
            )


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "repeat('x', if(id % 4 = 0, 5000, 100)) AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "0 AS toxic")
    assert (
        toxicity._sample_labelled_docs(
            docs_df, labels_df, ToxicitySettings(max_examples=7)
        ).count()
        == 7
    )
    assert (
        toxicity._sample_labelled_docs(
            docs_df, labels_df, ToxicitySettings(max_example_bytes=1250)
        ).count()
        == 12
    )


def test_wider_filters_learn_toxic_bigram_of_benign_words(monkeypatch):
    rng = random.Random(8)
    labels = np.arange(1600) % 2
    texts = [generate_text(rng, 6, vocabulary=40) for _ in labels]
    texts = pa.array(
        (
            insert_insult(rng, text, "soggy turnip")
            if label
            else f"turnip {insert_insult(rng, text, 'soggy')}"
        )
        for text, label in zip(texts, labels)
    )
    network = TextNetwork(NetworkSettings(hash_bits=12, min_steps=400)).fit(
        texts[:1200], labels[:1200]
    )
    scores = network.scores(texts[1200:])
    assert ((scores > 0.5) == labels[1200:]).mean() > 0.95
    monkeypatch.setattr(text_cnn, "_STRIP_WORDS", 3)
    assert np.allclose(network.scores(texts[1200:]), scores, atol=1e-5)
