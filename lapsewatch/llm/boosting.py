"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as one SQL expression.

Features are small integers. Examples with identical features are pre-aggregated, and each tree level then takes
one pass that sums gradients by node, feature and value. Only those sums are collected to the driver. They use
fixed-point arithmetic, so the fitted model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.literals import double
from lapsewatch.session import checkpoint

_FIXED_POINT_SCALE = 2**20
_CELLS_PER_TASK = 250_000

# One (value, gradient sum, hessian sum) entry for each value of a feature within a node.
Histogram = list[tuple[int, float, float]]


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node k sends rows with ``feature <= value`` to 2k and the rest to 2k + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    outputs: dict[int, float] = field(default_factory=dict)

    def leaf(self) -> str:
        return self._walk(1, str)

    def output(self) -> str:
        return self._walk(1, lambda node: double(self.outputs[node]))

    def _walk(self, node: int, render_leaf) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self._walk(2 * node, render_leaf)}, {self._walk(2 * node + 1, render_leaf)})"


@dataclass
class BoostedTrees:
    prior: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> str:
        """Return a SQL expression for the probability of the positive class."""
        return f"1 / (1 + exp(-({' + '.join([double(self.prior), *(tree.output() for tree in self.trees)])})))"


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a model by minimizing logistic loss over all examples. With no examples, it always predicts 0.5."""
    counts_df = checkpoint(
        examples.groupBy(*features).agg(
            F.count("*").alias("_rows"), F.count_if(label).alias("_true")
        )
    )
    n_groups, n_rows, n_positive = counts_df.selectExpr(
        "count(*)", "coalesce(sum(_rows), 0)", "coalesce(sum(_true), 0)"
    ).first()
    model = BoostedTrees(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))
    counts_df = counts_df.coalesce(n_groups // _CELLS_PER_TASK + 1)
    for _ in range(settings.trees):
        tree = _grow_tree(
            counts_df.withColumn("_p", F.expr(model.probability())), features, settings
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    counts_df: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Tree:
    tree, frontier = Tree(), [1]
    for _ in range(settings.depth):
        histograms = _build_histograms(counts_df, features, tree)
        best_splits = {
            node: max(
                (*_find_best_split(histograms[node, feature], settings), feature)
                for feature in features
            )
            for node in frontier
        }
        frontier = []
        for node, (gain, threshold, left, right, feature) in best_splits.items():
            if gain > settings.min_gain:
                tree.splits[node] = feature, threshold
                tree.outputs |= {2 * node: left, 2 * node + 1: right}
                frontier += [2 * node, 2 * node + 1]
        if not frontier:
            break
    return tree


def _build_histograms(
    counts_df: DataFrame, features: Sequence[str], tree: Tree
) -> dict[tuple[int, str], Histogram]:
    sums_df = (
        counts_df.selectExpr(
            f"{tree.leaf()} AS _node",
            f"bigint(rint((_rows * _p - _true) * {_FIXED_POINT_SCALE})) AS _gradient",
            f"bigint(rint(_rows * _p * (1 - _p) * {_FIXED_POINT_SCALE})) AS _curvature",
            f"array({', '.join(features)}) AS _values",
        )
        .selectExpr(
            "_node",
            "_gradient",
            "_curvature",
            "posexplode(_values) AS (_feature, _value)",
        )
        .groupBy("_node", "_feature", "_value")
        .sum("_gradient", "_curvature")
    )
    histograms = defaultdict(list)
    for node, feature, value, gradient, hessian in sorted(sums_df.collect()):
        histograms[node, features[feature]].append(
            (value, gradient / _FIXED_POINT_SCALE, hessian / _FIXED_POINT_SCALE)
        )
    return histograms


def _find_best_split(
    histogram: Histogram, settings: BoostingSettings
) -> tuple[float, int, float, float]:
    """Return the best split's gain, threshold, and left and right leaf values (scaled Newton steps)."""
    total_gradient, total_hessian = (
        sum(entry[i] for entry in histogram) for i in (1, 2)
    )
    parent_score = total_gradient**2 / (total_hessian + settings.ridge)
    best = (-math.inf, 0, 0.0, 0.0)
    left_gradient = 0.0
    left_hessian = 0.0
    for threshold, bin_gradient, bin_hessian in histogram[:-1]:
        left_gradient = left_gradient + bin_gradient
        left_hessian = left_hessian + bin_hessian
        left = -left_gradient / (left_hessian + settings.ridge)
        right = -(total_gradient - left_gradient) / (
            total_hessian - left_hessian + settings.ridge
        )
        gain = (
            -left * left_gradient
            - right * (total_gradient - left_gradient)
            - parent_score
        )
        best = max(
            best,
            (
                gain,
                threshold,
                settings.learning_rate * left,
                settings.learning_rate * right,
            ),
        )
    return best
