"""Exact interventional Shapley values of a forest's path length (Lundberg et al., 2020).

A tree decomposes into a sum of deltas, one per split: the change in path length for rows that reach the split and
go right. A delta depends only on a row's left/right decisions along the path, and eight splits allow 256 such
decision patterns. The background is therefore averaged once per delta and pattern, and deltas on the same path share
a lookup table. Adjacent paths differ in only a split or two, so they are also bundled into one table. Explaining a
row then takes a few lookups per bundle, regardless of the background size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np

from lapsewatch.kernels.trees import ROW_BLOCK_SIZE, Forest, transpose_bits

_BUNDLE_BATCH_SIZE = 16
_TREE_BATCH_SIZE = 10
_WIDTH = 4  # features per lookup table; NumPy fetches four doubles about as fast as one
_MAX_BUNDLE_SPLITS = 10  # a bundle's tables double in size with every split and should fit in the CPU cache
_MAX_BUNDLE_FEATURES = 3 * _WIDTH
_PATTERN_BITS = 16


class _DecisionPath(NamedTuple):
    """The split nodes on a path from the root, their features, and the attributions indexed by pattern and level."""

    nodes: list[int]
    features: list[int]
    table: np.ndarray


class Explainer:
    """Precomputed Shapley lookup tables for one forest and background dataset."""

    def __init__(self, forest: Forest, background: np.ndarray):
        self._forest = forest
        self._steps, self._matters = _steps(forest)
        self._unit = math.lcm(*range(1, forest.depth + 1))
        self._bundles: list[list[int]] = []
        self._lookups = defaultdict(list)
        self._shelves: dict[tuple[int, ...], tuple[int, ...]] = {}
        weights = [
            _compute_shapley_weights(level + 1, self._unit)
            for level in range(forest.depth)
        ]
        get_patterns = partial(
            self._patterns, len(background), *forest.answers(background)
        )
        for start in range(0, forest.n_trees, _TREE_BATCH_SIZE):
            self._tabulate(
                start
                + np.flatnonzero(self._matters[1, start : start + _TREE_BATCH_SIZE]),
                get_patterns,
                weights,
            )
        self._asked = np.array(self._bundles, np.intp)
        # Reuse the buffer across blocks: allocating this much memory costs more than filling it.
        self._buffer = np.empty(
            (len(self._bundles), ROW_BLOCK_SIZE), f"u{_PATTERN_BITS // 8}"
        )

    def attributions(self, rows: np.ndarray) -> np.ndarray:
        """Return one Shapley value per row and feature, positive where the feature shortens the row's paths."""
        totals = np.zeros(rows.shape[::-1])
        for start in range(0, len(rows), ROW_BLOCK_SIZE):
            self._add_up(
                rows[start : start + ROW_BLOCK_SIZE],
                totals[:, start : start + ROW_BLOCK_SIZE],
            )
        return totals.T

    def _add_up(self, rows: np.ndarray, totals: np.ndarray) -> None:
        masks, mask_index = self._forest.answers(rows, _PATTERN_BITS)
        mask_ids = mask_index.take(self._asked)
        patterns = self._buffer[:, : len(rows)]
        for start in range(0, len(mask_ids), _BUNDLE_BATCH_SIZE):
            batch = slice(start, start + _BUNDLE_BATCH_SIZE)
            patterns[batch] = transpose_bits(masks.take(mask_ids[batch], axis=0))[
                :, : len(rows)
            ]
        subtotal = _allocate_aligned((len(rows), _WIDTH))
        buffer = _allocate_aligned((len(rows), _WIDTH))
        for features in sorted(self._lookups):
            (bundle, table), *remaining = self._lookups[features]
            table.take(patterns[bundle], axis=0, out=subtotal, mode="wrap")
            for bundle, table in remaining:
                subtotal += table.take(
                    patterns[bundle], axis=0, out=buffer, mode="wrap"
                )
            for feature, values in zip(features, subtotal.T):
                totals[feature] += values

    def _patterns(
        self,
        n_rows: int,
        masks: np.ndarray,
        mask_index: np.ndarray,
        node: np.ndarray,
        tree: np.ndarray,
    ):
        """Return, per split and row, a bitset of the levels on the path to that split where the row goes right."""
        shifts = np.frexp(node)[1][:, None] - 1 - np.arange(self._forest.pattern_bits)
        mask_ids = np.where(
            shifts >= 0, mask_index[node[:, None] >> shifts.clip(0), tree[:, None]], 0
        )
        return transpose_bits(masks.take(mask_ids, axis=0))[:, :n_rows]

    def _tabulate(
        self,
        tree: np.ndarray,
        get_patterns: Callable,
        weights_by_level: list[np.ndarray],
    ) -> None:
        """Build the lookup tables for a batch of trees, level by level.

        Each split passes its table to exactly one child, so the last split on a path holds the accumulated table.
        ``mismatches`` holds, per split and pattern, a bitset of the features that route a row away from the split.
        A feature's bit position is the first level that splits on it.
        """
        node = np.ones_like(tree)
        features = np.empty((len(tree), 0), int)
        mismatches = np.zeros((len(tree), 1), int)
        parent_table = np.zeros((len(tree), 1, 0))
        paths = defaultdict(list)
        for level, weights in enumerate(weights_by_level):
            if not len(node):
                break
            features = np.column_stack([features, self._forest.feature[node, tree]])
            bit = 1 << (features == features[:, -1:]).argmax(axis=1, keepdims=True)
            left_mismatches = np.hstack([mismatches, mismatches | bit])
            right_mismatches = np.hstack([mismatches | bit, mismatches])

            background_patterns = get_patterns(node, tree)
            scale = -self._steps[node, tree] / (
                self._unit * background_patterns.shape[1] * self._forest.n_trees
            )
            table = (
                _sum_shapley_weights(
                    right_mismatches, background_patterns, weights, self._unit
                )
                * scale[:, None, None]
            )
            table.reshape(len(node), 2, -1, level + 1)[..., :level] += parent_table[
                :, None
            ]

            has_left = self._matters[2 * node, tree]
            has_right = self._matters[2 * node + 1, tree]
            for terminal in np.flatnonzero(~has_left & ~has_right):
                nodes = [int(node[terminal]) >> shift for shift in range(level, -1, -1)]
                paths[int(tree[terminal])].append(
                    _DecisionPath(nodes, features[terminal].tolist(), table[terminal])
                )
            node = np.concatenate([2 * node[has_left], 2 * node[has_right] + 1])
            mismatches = np.concatenate(
                [left_mismatches[has_left], right_mismatches[has_right]]
            )
            parent = np.concatenate(
                [np.flatnonzero(has_left), np.flatnonzero(has_right)]
            )
            tree = tree[parent]
            features = features[parent]
            parent_table = table[parent]
            parent_table[(node % 2 == 1) & has_left[parent]] = 0
        for tree_id, tree_paths in paths.items():
            for bundle in _bundle_paths(tree_paths):
                self._file(tree_id, bundle)

    def _file(self, tree: int, bundle: list[_DecisionPath]) -> None:
        """Sum a bundle's tables, split the result into feature chunks and register each under its feature group."""
        nodes = sorted({node for path in bundle for node in path.nodes})
        features = sorted({feature for path in bundle for feature in path.features})
        totals = np.zeros((len(features) + 1, *[2] * len(nodes)))
        for path in bundle:
            shape = [2 if node in path.nodes else 1 for node in reversed(nodes)]
            path_features = sorted(set(path.features))
            values = path.table.T[
                [path.features.index(feature) for feature in path_features]
            ]
            totals[
                [features.index(feature) for feature in path_features]
            ] += values.reshape(-1, *shape)
        totals = totals.reshape(len(totals), -1)
        for chunk in self._strips(tuple(features)):
            group = self._shelf(chunk)
            columns = [
                features.index(feature) if feature in chunk else -1 for feature in group
            ]
            table = totals[columns + [-1] * (_WIDTH - len(group))].T.copy()
            self._lookups[group].append((len(self._bundles), table))
        # Pad with node 0: it does not exist, so its mask sends all rows left.
        padded = nodes + [0] * (_PATTERN_BITS - len(nodes))
        self._bundles.append([node * self._forest.n_trees + tree for node in padded])

    def _strips(self, features: tuple[int, ...]) -> list[tuple[int, ...]]:
        """Split features into chunks, preferring existing groups because each group costs one addition per feature."""
        if len(features) <= _WIDTH:
            return [features]
        candidates = zip(
            combinations(features, _WIDTH),
            reversed([*combinations(features, len(features) - _WIDTH)]),
        )
        chunk, rest = max(
            candidates,
            key=lambda pair: (pair[0] in self._shelves) + (pair[1] in self._shelves),
        )
        return [chunk, *self._strips(rest)]

    def _shelf(self, chunk: tuple[int, ...]) -> tuple[int, ...]:
        """Return the first feature group that contains every feature in ``chunk``, creating one if needed."""
        if chunk not in self._shelves:
            for size in range(1, len(chunk) + 1):
                for subset in combinations(chunk, size):
                    self._shelves.setdefault(subset, chunk)
        return self._shelves[chunk]


def _bundle_paths(paths: list[_DecisionPath]) -> Iterator[list[_DecisionPath]]:
    """Group one tree's paths, left to right, into bundles with a bounded number of splits and features."""
    bundle, nodes, features = [], set(), set()
    for path in sorted(paths, key=lambda path: path.nodes):
        nodes = nodes.union(path.nodes)
        features = features.union(path.features)
        if bundle and (
            len(nodes) > _MAX_BUNDLE_SPLITS or len(features) > _MAX_BUNDLE_FEATURES
        ):
            yield bundle
            bundle = []
            nodes = set(path.nodes)
            features = set(path.features)
        bundle.append(path)
    yield bundle


def _allocate_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate a cache-aligned float64 array so that no SIMD instruction spans two cache lines."""
    buffer = np.empty(math.prod(shape) + 8)
    start = -buffer.ctypes.data % 64 // 8
    return buffer[start : start + math.prod(shape)].reshape(shape)


def _steps(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return, by node and tree, each split's path length delta and whether its subtree has any nonzero delta."""
    leftmost = forest.length.copy()
    deltas = np.zeros_like(leftmost)
    has_nonzero_delta = np.zeros(leftmost.shape, bool)
    for level in reversed(range(forest.depth)):
        nodes = np.arange(1 << level, 2 << level)
        leftmost[nodes] = leftmost[2 * nodes]
        deltas[nodes] = leftmost[2 * nodes + 1] - leftmost[2 * nodes]
        has_nonzero_delta[nodes] = (
            (deltas[nodes] != 0)
            | has_nonzero_delta[2 * nodes]
            | has_nonzero_delta[2 * nodes + 1]
        )
    return deltas * forest.length_unit, has_nonzero_delta


def _sum_shapley_weights(
    mismatches: np.ndarray,
    background_patterns: np.ndarray,
    weights: np.ndarray,
    scale: int,
) -> np.ndarray:
    """Sum the Shapley weights over ``background_patterns``, by split, pattern and level.

    All terms are integers, so the matrix product is exact and reproducible across machines.
    """
    bins = mismatches + np.arange(len(mismatches))[:, None] * mismatches.shape[1]
    counts = np.bincount(
        np.take_along_axis(bins, background_patterns, axis=1).ravel(),
        minlength=bins.size,
    )
    exact_dtype = (
        np.float32 if background_patterns.shape[1] * scale < 2**24 else np.float64
    )
    sums = counts.reshape(bins.shape).astype(exact_dtype) @ weights
    return sums.reshape(bins.size, -1).take(bins, axis=0)


def _compute_shapley_weights(n_levels: int, scale: int) -> np.ndarray:
    """Return a delta's Shapley weights times ``scale``, by background mismatch set, row mismatch set and level.

    The delta applies when the coalition includes all ``a`` features on which the background mismatches the path and
    none of the ``b`` on which the row does. Each of the former contributes (a - 1)! b! / (a + b)!, and each of the
    latter contributes -a! (b - 1)! / (a + b)!.
    """
    subsets = np.arange(2**n_levels)
    membership = (subsets[:, None] >> np.arange(n_levels)) & 1
    sizes = membership.sum(axis=1)
    counts = range(n_levels + 1)
    coefficients = np.array(
        [
            [scale // (a * math.comb(a + b, a)) if a else 0 for b in counts]
            for a in counts
        ]
    )
    pair_weights = coefficients[sizes[:, None], sizes] * (
        subsets[:, None] & subsets == 0
    )
    weights = (
        pair_weights[:, :, None] * membership[:, None, :]
        - pair_weights.T[:, :, None] * membership[None, :, :]
    )
    return weights.reshape(len(subsets), -1).astype(np.float32)
