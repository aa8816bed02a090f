"""Tests that the source mix meets its targets and that its blocks and documents match the reported word usage."""

import random
from collections import Counter

import pytest

from lapsewatch.llm.mixing import Mix, MixSettings, permute_index, cycle_weights
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents

SETTINGS = MixSettings(block_words=16, shard_blocks=100)
WEIGHTS = cycle_weights((1, 2, 3))

# Code point order differs from UTF-16 order for the last two names. Each word is prefixed with its document ID.
DOCS_PER_SOURCE = {"hot": 200, "B": 1, "a": 50, "": 8, None: 30, "Ａ": 40, "😀": 14}
RNG = random.Random(12)
SOURCES = dict(
    enumerate(
        (source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)),
        start=-5,
    )
)
TEXTS = {
    doc_id: " " + "\n".join(f"{doc_id}:{n}" for n in range(RNG.randrange(1, 90)))
    for doc_id in SOURCES
}
SOURCES |= {900: "blank", 901: "blank", 902: "a", 903: "hot"}
TEXTS |= {
    900: None,
    901: " \t",
    902: "",
    903: " ".join(f"903:{n}" for n in range(6000)),
}


@pytest.fixture(scope="module")
def mix(spark):
    return Mix(documents(spark, TEXTS, SOURCES), WEIGHTS, SETTINGS)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_by_id(mix.usage(), "size", "source_size", "target", "taken")


def test_sources_meet_capped_targets(usage):
    source_sizes = Counter()
    sampled_counts = Counter()
    for doc_id, source in SOURCES.items():
        source_sizes[source] += len(brute_force.words(TEXTS[doc_id]))
        sampled_counts[source] += usage[doc_id][3]
    targets = brute_force.compute_mix_targets(source_sizes)
    assert (
        targets["B"] == 3 * source_sizes["B"]
        and targets["hot"] < source_sizes["hot"]
        and usage.keys() == TEXTS.keys()
    )
    assert sampled_counts == pytest.approx(targets, abs=SETTINGS.block_words / 2)
    for doc_id, (size, source_size, target, n_sampled) in usage.items():
        source = SOURCES[doc_id]
        assert (size, source_size) == (
            len(brute_force.words(TEXTS[doc_id])),
            source_sizes[source],
        )
        assert target == pytest.approx(targets[source])
        epochs = target // max(source_size, 1)
        assert epochs * size <= n_sampled <= min(epochs + 1, 3) * size


def test_blocks_and_documents_contain_sampled_words(mix, usage):
    blocks = mix.blocks().collect()
    excerpts = mix.documents().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for row in excerpts for word in row.text.split()
    )
    sampled_counts = Counter({doc_id: stats[3] for doc_id, stats in usage.items()})
    assert (
        Counter(int(word.split(":")[0]) for word in block_word_counts.elements())
        == sampled_counts
    )
    for row in excerpts:
        assert row.text in TEXTS[row.doc_id] and (row.source, row.key) == (
            SOURCES[row.doc_id],
            "clash",
        )
    assert [row.text for row in excerpts if row.source == "B"] == [TEXTS[195]] * 3

    assert sorted(100 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(DOCS_PER_SOURCE)
    fraction = sum(block.source == "a" for block in blocks) / len(blocks)
    counts = [
        sum(b.source == "a" for b in blocks if b.shard == shard)
        for shard in range(len(blocks) // 100)
    ]
    variance = sum((count - 100 * fraction) ** 2 for count in counts) / len(counts)
    assert 0.2 < variance / (100 * fraction * (1 - fraction)) < 2.5


def test_usage_is_independent_of_partitioning_and_join_strategy(
    spark, usage, no_broadcasts
):
    repartitioned_mix = Mix(
        documents(spark, dict(reversed(TEXTS.items())), SOURCES).repartition(5),
        WEIGHTS,
        SETTINGS,
    )
    assert (
        collect_by_id(
            repartitioned_mix.usage(), "size", "source_size", "target", "taken"
        )
        == usage
    )


def test_corpora_without_words(spark):
    assert Mix(documents(spark, {}), WEIGHTS).usage().collect() == []
    assert collect_by_id(
        Mix(documents(spark, {1: None}), WEIGHTS).usage(), "target", "taken"
    ) == {1: (0, 0)}


def test_permute_index_is_a_permutation_for_any_length(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    rows = indices_df.selectExpr(
        "n", "i", permute_index("i", "n", "1"), permute_index("i", "n", "2")
    ).collect()
    assert sorted((n, first) for n, _, first, _ in rows) == sorted(
        (n, i) for n, i, _, _ in rows
    )
    assert sum(first in (i, second) for _, i, first, second in rows) < 0.1 * len(rows)
