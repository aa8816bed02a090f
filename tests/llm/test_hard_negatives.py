"""Tests that hard negative mining with slots and suffix merges matches a brute-force search of each score window."""

import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.hard_negatives import MiningSettings, mine_negatives
from lapsewatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import CONFLICTING_COLUMNS


def collect_mined_negatives(spark, rows, anchor_ids, settings=MiningSettings()):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    df = create_local_df(
        spark, records, "vec_id long, embedding array<float>, label int"
    )
    df = df.selectExpr(
        "*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)
    return sorted(
        map(
            tuple,
            mine_negatives(df, F.col("vec_id").isin(*anchor_ids), settings).collect(),
        )
    )


def test_score_window_is_inclusive_and_spans_lower_slots(spark):
    scores = {
        0: (1, 0),
        1: (200, 0),
        2: (100, 0),
        3: (191, 1),
        4: (190, 1),
        5: (100, 1),
        6: (99, 1),
    }
    scores |= {8: (95, 1), 7: (95, 2), 9: (50, 1), 10: (49, 1), 11: (180, 0)}
    actual = collect_mined_negatives(
        spark,
        [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()],
        [0],
    )
    negatives = {
        positive: [row[3] for row in actual if row[1] == positive]
        for positive in (1, 2, 11)
    }
    assert negatives == {1: [4, 5], 2: [7, 8, 9], 11: [5, 6, 7]}


@pytest.mark.parametrize(
    "settings", [MiningSettings(slice_size=25), MiningSettings(2, 7, 0, 100)]
)
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(
    spark, no_broadcasts, settings
):
    rng = random.Random(2)
    vectors = [[rng.randint(-3, 3) / 200 for _ in range(3)] for _ in range(120)] + [
        [0.01, 0.0, 0.01]
    ] * 60
    vectors += [[rng.gauss(0, 1) for _ in range(8)] for _ in range(60)] + [
        [0.0] * 3,
        [],
        [],
    ] * 4
    vectors += [
        [magnitude, 0.5, -0.25]
        for magnitude in (3e5, 2e5, 1e6, 9e5, 7e5, 1e12, 8e11, 3e38, -3e38)
    ] * 2
    vectors += [None, [None, 1.0, 1.0], [float("nan")] * 3, [1.0, float("-inf"), 1.0]]
    ids = rng.sample(range(-500, 2**40), len(vectors))
    rows = [
        (vec_id, vector, rng.choice([0, 0, 1, 2, None]))
        for vec_id, vector in zip(ids, vectors)
    ]
    rows += [
        (-1000, [1.0, 1.0, 1.0], 9),
        (-1001, [-1.0, -1.0, -1.0], 9),
        (-1002, [1.0, 0.0, 0.0], 8),
    ]
    anchor_ids = {*ids[::3], *ids[-40:], -1000, -1002}
    limits = (
        settings.n_positives,
        settings.n_negatives,
        settings.low_percent,
        settings.high_percent,
    )
    expected = brute_force.mine_hard_negatives(rows, anchor_ids, *limits)
    assert max(row[-1] for row in expected) > 2**53
    assert (
        collect_mined_negatives(
            spark, [*rows, rows[0], (None, vectors[0], 0)], anchor_ids, settings
        )
        == expected
    )


def test_empty_or_single_label_input_returns_no_negatives(spark):
    assert (
        collect_mined_negatives(spark, [], [0])
        == collect_mined_negatives(spark, [(0, [1.0], 1), (1, [1.0], 1)], [0])
        == []
    )
