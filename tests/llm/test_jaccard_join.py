"""Tests that the Jaccard similarity join finds the same components as a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.jaccard_join import JoinSettings, find_near_duplicates
from lapsewatch.llm.kernels.prefixes import compute_signatures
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
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "a b c",
        "a " * 40,
        "a " * 7,
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)
    ] + [base_text.upper()]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randrange(5, 12), vocabulary=3) for _ in range(60)]
    texts += [generate_text(rng, 60) for _ in range(40)]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    # Sharing 3 of 4 shingles exactly meets the threshold; 5 of 7 falls below it.
    texts += [
        "k1 k2 k3 k4 k5 k6 k7",
        "k1 k2 k3 k4 k5 k6 k7 k8",
        "m1 m2 m3 m4 m5 m6 m7 m8 m9",
    ]
    return assign_ids([*texts, "m1 m2 m3 m4 m5 m6 m7 m8 m9 m10 m11"])


def test_components_match_brute_force(spark):
    actual = collect_by_id(
        find_near_duplicates(documents(spark, make_texts())),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.find_jaccard_components(make_texts())


def test_custom_settings_with_small_tiles_and_shuffle_joins(spark, no_broadcasts):
    join_settings = JoinSettings(
        shingle_words=3, percent=85, class_limits=(3, 50), slice_shingles=1500
    )
    actual = collect_by_id(
        find_near_duplicates(documents(spark, make_texts()), join_settings),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.find_jaccard_components(
        make_texts(), width=3, percent=85
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, {})).collect() == []


@settings(max_examples=1500, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.integers(0, 2**32),
    st.booleans(),
)
def test_sets_at_threshold_share_a_signature(
    n_shared, percent, seed, unshared_are_rarest
):
    rng = np.random.default_rng(seed)
    n_unshared = n_shared * 100 // percent - n_shared
    tokens = rng.integers(-(2**63), 2**63, n_shared + n_unshared)
    counts = rng.choice([1, 5, 6, 7, 50, 60][rng.integers(6) :], len(tokens))
    if unshared_are_rarest:
        counts = np.sort(counts)[::-1]
    side = np.append(
        np.zeros(n_shared), rng.choice([1, 2], n_unshared, p=rng.dirichlet([0.3, 0.3]))
    )
    left, right = (
        compute_signatures(
            tokens[side != excluded], counts[side != excluded], percent, (3, 20)
        )
        for excluded in (1, 2)
    )
    assert np.intersect1d(left, right).size


def test_frequent_tokens_use_linear_number_of_composite_signatures():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    assert (
        np.isin(
            compute_signatures(tokens, np.ones_like(tokens), 75, (3, 20)), tokens
        ).sum()
        == 10_001
    )
    for count in (10, 100):
        signatures = compute_signatures(
            tokens, np.full_like(tokens, count), 75, (3, 20)
        )
        assert not np.isin(signatures, tokens).any() and len(signatures) < 3 * len(
            tokens
        )
    with pytest.raises(ValueError):
        JoinSettings(percent=0)
