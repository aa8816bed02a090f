"""Brute-force reference implementation of the model that shares no code with the library."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import combinations

import numpy as np

NUMERIC_FEATURES = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")


def number(value) -> float | None:
    if isinstance(value, str):
        value = (
            float(value)
            if re.fullmatch(
                r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value, re.A | re.I
            )
            else None
        )
    return value if value is not None and math.isfinite(value) else None


def prepare(customers: list[dict], package: dict) -> np.ndarray:
    def preprocess_feature(customer, params):
        value = customer[params["name"].lower()]
        if params["name"] in NUMERIC_FEATURES:
            value = params["median"] if number(value) is None else number(value)
        else:
            value = "Unknown" if value is None else value
            value = params["classes"].index(value) if value in params["classes"] else -1
        return (value - params["mean"]) / params["scale"]

    return np.array(
        [
            [preprocess_feature(customer, params) for params in package["features"]]
            for customer in customers
        ]
    )


def average_path_length(n: int) -> float:
    return (
        {1: 0, 2: 1}[n]
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    )


def group_nodes_by_tree(nodes: list[dict]) -> list[dict[int, dict]]:
    trees = {}
    for node in nodes:
        trees.setdefault(node["tree"], {})[node["node"]] = node
    return list(trees.values())


def nodes_to_records(nodes: dict[str, np.ndarray]) -> list[dict]:
    """Convert the library's columnar node arrays to the list of records stored in model packages."""
    return [
        dict(zip(nodes, values))
        for values in zip(*(array.tolist() for array in nodes.values()))
    ]


def compute_tree_path_lengths(
    tree: dict[int, dict], rows: np.ndarray, node_id: int = 1
) -> np.ndarray:
    node = tree[node_id]
    if node["feature"] == -1:
        return np.full(
            len(rows),
            node_id.bit_length() - 1 + average_path_length(node["n_rows"]),
            float,
        )
    left_mask = rows[:, node["feature"]] <= node["threshold"]
    lengths = np.empty(len(rows))
    lengths[left_mask], lengths[~left_mask] = compute_tree_path_lengths(
        tree, rows[left_mask], 2 * node_id
    ), compute_tree_path_lengths(tree, rows[~left_mask], 2 * node_id + 1)
    return lengths


def path_lengths(nodes: list[dict], rows: np.ndarray) -> np.ndarray:
    return np.mean(
        [compute_tree_path_lengths(tree, rows) for tree in group_nodes_by_tree(nodes)],
        axis=0,
    )


def anomaly_scores(nodes: list[dict], rows: np.ndarray) -> np.ndarray:
    return 2 ** (
        -path_lengths(nodes, rows)
        / average_path_length(max(node["n_rows"] for node in nodes))
    )


def sample_background_ids(ids) -> list:
    return sorted(
        ids, key=lambda key: hashlib.md5(f"42:background:{key}".encode()).hexdigest()
    )[:200]


def attributions(
    nodes: list[dict], rows: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute negated Shapley values by evaluating every coalition of the features each tree uses."""
    trees = group_nodes_by_tree(nodes)
    values = np.zeros(rows.shape)
    for tree in trees:
        split_features = sorted({node["feature"] for node in tree.values()} - {-1})
        coalition_values = {}
        for size in range(len(split_features) + 1):
            for coalition in combinations(split_features, size):
                masked_rows = np.where(
                    np.isin(range(rows.shape[1]), coalition), rows[:, None], background
                )
                lengths = compute_tree_path_lengths(
                    tree, masked_rows.reshape(-1, rows.shape[1])
                )
                coalition_values[frozenset(coalition)] = lengths.reshape(
                    len(rows), -1
                ).mean(axis=1)
        for coalition, coalition_value in coalition_values.items():
            for feature in set(split_features) - coalition:
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, len(coalition))
                )
                values[:, feature] -= (
                    weight
                    * (coalition_values[coalition | {feature}] - coalition_value)
                    / len(trees)
                )
    return values


def grow_forest(
    rows: np.ndarray, seed: int, n_trees: int = 100, sample_size: int = 256
) -> list[dict]:
    rng, nodes = np.random.RandomState(seed), []
    size = min(sample_size, len(rows))

    def grow_subtree(tree_id, node_id, samples):
        node = {
            "tree": tree_id,
            "node": node_id,
            "feature": -1,
            "threshold": 0.0,
            "n_rows": len(samples),
        }
        nodes.append(node)
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        if node_id.bit_length() - 1 < math.ceil(math.log2(size)) and (low < high).any():
            feature = int(rng.choice(np.flatnonzero(low < high)))
            node.update(
                feature=feature, threshold=rng.uniform(low[feature], high[feature])
            )
            grow_subtree(
                tree_id, 2 * node_id, samples[samples[:, feature] <= node["threshold"]]
            )
            grow_subtree(
                tree_id,
                2 * node_id + 1,
                samples[samples[:, feature] > node["threshold"]],
            )

    for tree_id in range(n_trees):
        grow_subtree(tree_id, 1, rows[rng.permutation(len(rows))[:size]])
    return nodes


def ks_distance(left, right) -> float:
    left, right = np.sort(left), np.sort(right)
    pooled = np.concatenate([left, right])
    return np.abs(
        left.searchsorted(pooled, "right") / len(left)
        - right.searchsorted(pooled, "right") / len(right)
    ).max()
