"""Tests that LSH embedding deduplication matches a brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.embedding_dedup import LshSettings, find_near_duplicate_vectors
from lapsewatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import CONFLICTING_COLUMNS, collect_by_id


def make_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    samples = [(centre + rng.normal(0, 0.25, 16), 1) for _ in range(120)]
    samples += [(rng.normal(size=16), i % 3) for i in range(100)]
    samples += [(centre, 1)] * 110 + [
        (3 * centre, 1),
        (centre, 2),
        (centre, None),
        (centre, None),
        (centre[:8], 1),
    ]
    # An arc where only adjacent vectors match, plus pairs just above and just below the similarity threshold.
    samples += [([math.cos(0.3 * step), math.sin(0.3 * step)], 5) for step in range(15)]
    samples += [
        ([1, 0], 6),
        ([0.93001, math.sqrt(1 - 0.93001**2)], 6),
        ([0.92999, -math.sqrt(1 - 0.92999**2)], 6),
    ]
    samples = [([float(x) for x in vector], label) for vector, label in samples]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [3e38, 3e38],
        [1e-44, 1e-44],
    ]
    samples += [(vector, 7) for vector in edge_cases * 2]
    ids = random.Random(0).sample(range(-1000, 10**12), len(samples))
    return [(vec_id, *row) for vec_id, row in zip(ids, samples)]


def table(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    df = create_local_df(
        spark, records, "vec_id long, embedding array<float>, label int"
    )
    return df.selectExpr("*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("large", [False, True])
def test_links_and_components_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    rows = make_vectors()
    settings = LshSettings(miss_rate=1e-7, slice_size=25 if large else 1024)
    result_df = find_near_duplicate_vectors(
        table(spark, [*rows, rows[0], (None, *rows[0][1:])]), settings
    )
    expected = {
        vec_id: (*result, vec_id == result[1])
        for vec_id, result in brute_force.find_cosine_components(rows).items()
    }
    assert (
        collect_by_id(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


def test_long_hash_codes_preserve_recall_at_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(300):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        rows += [
            (2 * i, base.tolist(), 0),
            (2 * i + 1, (0.931 * base + 0.365 * orthogonal).tolist(), 0),
        ]
    settings = LshSettings(bucket_size=1)
    assert settings.shape(len(rows))[1] == 10
    assert find_near_duplicate_vectors(table(spark, rows), settings).filter(
        "n_links = 1"
    ).count() >= 0.99 * len(rows)


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_connected_components_across_partitions(spark, many_slices):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 260)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((max(nodes[100:180]), node) for node in nodes[100:180]),
    ]
    edges += [(rng.choice(nodes[180:]), rng.choice(nodes[180:])) for _ in range(50)]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges + edges[:9]], "a long, b long"
    ).repartition(8)
    expected = {
        node: root
        for node, root in brute_force.find_connected_components(nodes, edges).items()
        if node != root
    }
    assert (
        collect_by_id(
            connected_components(edges_df, links_per_task=30), "component", key="node"
        )
        == expected
    )
