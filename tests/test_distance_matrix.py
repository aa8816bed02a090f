"""Pairwise KS distances are exact, and the number of passes does not grow with the number of samples."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.operators import distance_matrix, joins
from tests import brute_force


def collect_distances(spark, samples) -> dict:
    sample_ids = np.repeat(
        np.arange(len(samples), dtype=np.int32), list(map(len, samples))
    )
    values_df = spark.createDataFrame(
        pa.table({"side": sample_ids, "value": np.concatenate(samples)})
    ).repartition(3)
    return {
        (row.a, row.b): row[2:]
        for row in distance_matrix.compute_ks_matrix(values_df, len(samples)).collect()
    }


def compute_expected_distances(samples) -> dict:
    return {
        (a, b): (
            len(sample_a),
            len(sample_b),
            pytest.approx(brute_force.ks_distance(sample_a, sample_b), abs=1e-15),
        )
        for (a, sample_a), (b, sample_b) in combinations(enumerate(samples), 2)
        if len(sample_a) and len(sample_b)
    }


@pytest.fixture
def passes(monkeypatch):
    bits_per_pass = []
    original_histogram = distance_matrix._histogram
    monkeypatch.setattr(
        distance_matrix,
        "_histogram",
        lambda df, bits: bits_per_pass.append(bits) or original_histogram(df, bits),
    )
    return bits_per_pass


def test_tied_values_form_a_single_cdf_step(spark):
    assert collect_distances(spark, [[0.1, 0.2, 0.2, 0.4], [0.2, 0.3, 0.5, 0.6]]) == {
        (0, 1): (4, 4, 0.5)
    }
    assert collect_distances(spark, [[0.5]]) == {}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_bin_refinement_finds_cdf_gaps_at_any_resolution(
    spark, monkeypatch, passes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(distance_matrix, "MAX_LISTED", 20)
    values = np.random.default_rng(0).random(900)
    values[:300] = 0.25
    samples = [
        values,
        values[::-1],
        values**2,
        values.round(),
        values[:0],
        values[250:400],
        np.nextafter(values, 1),
    ]
    samples += [0.5 + values / 10**6, 0.5 + values**3 / 10**6, np.array([-0.0, 1.0])]
    assert collect_distances(spark, samples) == compute_expected_distances(samples)
    assert passes == [10, 18, 26, 34, None]


def test_sixty_samples_take_two_passes(spark, passes):
    rng = np.random.default_rng(1)
    samples = [rng.beta(2, 5 + i % 3, 500) for i in range(60)]
    assert collect_distances(spark, samples) == compute_expected_distances(samples)
    assert passes == [10, None]
