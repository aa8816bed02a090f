"""Anchor-based substring deduplication removes exactly the same words as a brute-force scan of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm import repeats
from lapsewatch.llm.kernels import varints
from lapsewatch.llm.kernels.words import Words
from lapsewatch.llm.substring_dedup import DifferenceCover, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_ids,
    generate_text,
)


def make_texts() -> dict:
    rng = random.Random(4)
    shared_text = generate_text(rng, 55)
    long_text = generate_text(rng, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 50,
        "tick tock " * 30,
        shared_text.upper(),
        shared_text.replace(" ", "\n \t"),
        long_text,
    ]
    texts += [
        apply_random_edits(rng, long_text[:9000], 30),
        *(f"{generate_text(rng, n_words)} {shared_text}" for n_words in range(80)),
    ]
    # Duplicate passages within one word of the window length, at every offset modulo the period.
    for shift in range(13):
        for length in (19, 20, 21):
            passage = generate_text(rng, length, vocabulary=10**6)
            texts += [
                f"{generate_text(rng, 3 * shift % 7)} {passage}",
                f"{generate_text(rng, shift + 3 * shift % 7)} {passage} end",
            ]
    return assign_ids(texts)


@pytest.mark.parametrize(
    "cover",
    [DifferenceCover(), DifferenceCover(window=7, period=7, remainders=(1, 2, 4))],
)
def test_removal_matches_brute_force(spark, cover):
    texts = make_texts()
    actual = collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), cover),
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    )
    assert actual.keys() == texts.keys()
    for doc_id, removed_positions in brute_force.find_removed_words(
        texts, cover.window
    ).items():
        words, (n_words, n_removed, spans, kept_text) = (
            brute_force.words(texts[doc_id]),
            actual[doc_id],
        )
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert [
            span["first_word"] + offset
            for span in spans
            for offset in range(span["n_words"])
        ] == sorted(removed_positions)
        assert kept_text == " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


def test_multi_stage_shuffle_and_multi_shard_tasks_preserve_results(spark, monkeypatch):
    for name, value in {
        "MARKS_PER_SHARD": 60,
        "MAX_FAN_OUT": 3,
        "MAX_TASKS": 7,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    texts = {
        doc_id: text for doc_id, text in make_texts().items() if len(text or "") < 5000
    }
    expected = {
        doc_id: len(removed_positions)
        for doc_id, removed_positions in brute_force.find_removed_words(texts).items()
    }
    assert (
        collect_by_id(remove_duplicate_substrings(documents(spark, texts)), "n_removed")
        == expected
    )


@pytest.mark.parametrize("shards", [80, 2048, 10**4, 10**6, 16 * 10**6])
def test_shuffle_rows_and_bytes_are_bounded_for_any_shard_count(shards):
    rng = np.random.default_rng(0)
    n_fingerprints = 300_000
    row_indices = np.arange(n_fingerprints) // 500
    fingerprints = repeats.build_short_fingerprints(
        row_indices,
        np.zeros(n_fingerprints, int),
        rng.integers(0, 2**64, n_fingerprints, np.uint64),
    )
    search = repeats.DuplicateSearch(
        lambda chunk: fingerprints, shards, shards // 3, spare_first=False
    )
    shuffle_table = pa.Table.from_batches(
        search.send([pa.record_batch({"doc_id": np.arange(600), "text": [""] * 600})])
    )
    assert len(shuffle_table) < 5000
    assert shuffle_table.nbytes < 9 * n_fingerprints


def test_handles_empty_table_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, {})).collect() == []
    assert collect_by_id(
        remove_duplicate_substrings(documents(spark, {1: None})),
        "n_words",
        "removed",
        "kept_text",
    ) == {1: (0, [], "")}


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(remainders=(0, 1, 2, 3))


@pytest.mark.parametrize("spare_first", [False, True])
def test_incremental_shard_processing_reports_each_duplicate_once(
    monkeypatch, spare_first
):
    monkeypatch.setattr(repeats, "MARKS_PER_SHARD", 10)
    rng = random.Random(5)
    docs = {
        doc_id: generate_text(rng, 12, vocabulary=2000)
        for doc_id in rng.sample(range(-99, 99), 40)
    }

    def fingerprint_words(chunk):
        hashes = Words(chunk["text"]).hashes()
        return repeats.build_short_fingerprints(
            np.zeros(len(hashes), int), np.arange(len(hashes)), hashes
        )

    batches = (
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in docs.items()
    )
    search = repeats.DuplicateSearch(
        fingerprint_words, shards=1, homes=1, spare_first=spare_first
    )
    duplicate_batches = search.gather(search.settle_shard(search.send(batches)))
    actual = [
        (row["doc_id"], position)
        for batch in duplicate_batches
        for row in batch.to_pylist()
        for position in row["places"]
    ]
    words = {
        (doc_id, position): word
        for doc_id in sorted(docs)
        for position, word in enumerate(docs[doc_id].split())
    }
    counts = Counter(words.values())
    first_locations = {word: location for location, word in reversed(words.items())}
    expected = [
        location
        for location, word in words.items()
        if (first_locations[word] != location if spare_first else counts[word] > 1)
    ]
    assert sorted(actual) == expected


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(values):
    assert (
        varints.decode(varints.encode(np.array(values, np.int64))[0]).tolist() == values
    )


@given(st.lists(st.none() | st.text("aAÄ \t\n\x00\x1c\xa0", max_size=40), max_size=6))
def test_words_are_split_correctly_and_hashed_on_all_bytes(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    expected = [brute_force.words(text, lower=True) for text in texts]
    flat_words = [f" {word}".encode() for doc_words in expected for word in doc_words]
    assert (words.counts.tolist(), words.spaced().to_pylist()) == (
        list(map(len, expected)),
        flat_words,
    )
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_text_shuffle_is_reused_across_all_three_passes(spark, small_dir, capsys):
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1
