"""The arithmetic that runs inside tasks, against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.kernels.shapley import Explainer
from lapsewatch.kernels.trees import MAX_DEPTH, Forest, expected_depth, grow_trees
from tests import brute_force
from tests.support import rank_correlation


def make_mixed_feature_matrix(seed: int, n_rows: int, n_features: int) -> np.ndarray:
    """Two continuous features and some with three values, as customers have."""
    random = np.random.default_rng(seed)
    return np.column_stack(
        [
            random.normal(size=(n_rows, 2)),
            random.integers(0, 3, (n_rows, n_features - 2)),
        ]
    )


def test_expected_depth():
    assert expected_depth(np.array([1, 2, 3, 256])) == pytest.approx(
        [0, 1, 1.207392, 10.244771], abs=1e-6
    )


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(2, 8), st.integers(1, 12)
)
def test_lengths_and_attributions_match_brute_force(
    seed, n_rows, n_features, n_background
):
    nodes = grow_trees(
        make_mixed_feature_matrix(seed, n_rows, n_features), n_rows, 2, 256, seed
    )
    rows = make_mixed_feature_matrix(seed + 1, 5, n_features)
    background = make_mixed_feature_matrix(seed + 2, n_background, n_features)
    forest = Forest(nodes)
    listed = brute_force.nodes_to_records(nodes)
    assert forest.path_lengths(rows) == pytest.approx(
        brute_force.path_lengths(listed, rows), abs=1e-12
    )
    expected = brute_force.attributions(listed, rows, background)
    assert Explainer(forest, background).attributions(rows) == pytest.approx(
        expected, abs=1e-12
    )


def test_the_deepest_trees_are_explained_exactly_and_deeper_ones_refused():
    pool = make_mixed_feature_matrix(1, 2 ** (MAX_DEPTH + 1), 5)
    nodes = grow_trees(pool, len(pool), 1, 2**MAX_DEPTH, 1)
    expected = brute_force.attributions(
        brute_force.nodes_to_records(nodes), pool[:5], pool[5:20]
    )
    assert Explainer(Forest(nodes), pool[5:20]).attributions(pool[:5]) == pytest.approx(
        expected, abs=1e-12
    )
    with pytest.raises(ValueError, match="depth"):
        Forest(grow_trees(pool, len(pool), 1, len(pool), 1))


def test_a_row_gets_the_same_bits_in_any_batch():
    rows = make_mixed_feature_matrix(2, 12_345, 19)
    forest = Forest(grow_trees(rows, len(rows), 23, 256, 2))
    explainer = Explainer(forest, rows[:200])
    lengths = forest.path_lengths(rows)
    attributions = explainer.attributions(rows)
    assert attributions.sum(axis=1) == pytest.approx(
        lengths[:200].mean() - lengths, abs=1e-12
    )
    for part in (slice(0, 0), slice(7, 8), slice(9_990, 10_100)):
        assert np.array_equal(forest.path_lengths(rows[part]), lengths[part])
        assert np.array_equal(explainer.attributions(rows[part]), attributions[part])


def test_neighbouring_paths_share_their_lookups():
    rows = make_mixed_feature_matrix(8, 2000, 19)
    nodes = grow_trees(rows, len(rows), 20, 256, 8)
    splits = {
        (node["tree"], node["node"])
        for node in brute_force.nodes_to_records(nodes)
        if node["feature"] != -1
    }
    n_paths = len(splits - {(tree, node // 2) for tree, node in splits})
    n_lookups = sum(map(len, Explainer(Forest(nodes), rows[:200])._lookups.values()))
    assert n_lookups < 1.5 * n_paths


def test_a_value_on_the_threshold_goes_left_and_unused_features_get_zero():
    fields = dict(
        tree=[0, 0, 0],
        node=[1, 2, 3],
        feature=[1, -1, -1],
        threshold=[0.5, 0, 0],
        n_rows=[3, 1, 2],
    )
    forest = Forest({name: np.array(values) for name, values in fields.items()})
    rows = np.array([[9.0, 0.5], [7.0, np.nextafter(0.5, 1)]])
    assert forest.path_lengths(rows).tolist() == [1, 2]
    assert Explainer(forest, rows[1:]).attributions(rows).tolist() == [[0, 1], [0, 0]]


def test_the_order_of_the_trees_does_not_change_a_length():
    rows = make_mixed_feature_matrix(7, 500, 6)
    nodes = grow_trees(rows, len(rows), 100, 256, 7)
    backwards = Forest({**nodes, "tree": 99 - nodes["tree"]})
    assert np.array_equal(
        Forest(nodes).path_lengths(rows), backwards.path_lengths(rows)
    )


def test_grown_nodes_count_the_rows_that_reach_them():
    rows = np.repeat(make_mixed_feature_matrix(3, 50, 4), 2, axis=0)
    for tree in brute_force.group_nodes_by_tree(
        brute_force.nodes_to_records(grow_trees(rows, len(rows), 10, 256, 3))
    ):
        reaching = {1: rows}
        for number, node in sorted(tree.items()):
            here = reaching.pop(number)
            assert node["n_rows"] == len(here) > 0
            assert (node["feature"] == -1) == (number >= 128 or (here == here[0]).all())
            if node["feature"] != -1:
                left = here[:, node["feature"]] <= node["threshold"]
                reaching.update({2 * number: here[left], 2 * number + 1: here[~left]})
        assert not reaching


def test_splits_are_uniform_over_the_features_that_vary():
    rows = np.array([[0.0, 5.0, 0.0, 0.0], [1.0, 5.0, 1.0, 1.0]])
    nodes = grow_trees(rows, 2, 6000, 256, 4)
    roots = nodes["node"] == 1
    assert np.bincount(nodes["feature"][roots]) / 6000 == pytest.approx(
        [1 / 3, 0, 1 / 3, 1 / 3], abs=0.03
    )
    assert (
        brute_force.ks_distance(nodes["threshold"][roots], np.linspace(0, 1, 6000))
        < 0.03
    )


def test_a_forest_from_a_pool_agrees_with_an_independent_one():
    rows = make_mixed_feature_matrix(5, 60_000, 8)
    forest = Forest(grow_trees(rows[:25_600], len(rows), 100, 256, 5))
    scores = forest.anomaly_scores(forest.path_lengths(rows[-2000:]))
    independent = brute_force.anomaly_scores(
        brute_force.grow_forest(rows, 6), rows[-2000:]
    )
    assert rank_correlation(scores, independent) > 0.9
    assert np.abs(scores - independent).mean() < 0.02
