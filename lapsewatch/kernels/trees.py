"""Isolation tree training and traversal (Liu, Ting and Zhou, "Isolation Forest", 2008)."""

from __future__ import annotations

import numpy as np

LEAF = -1
EULER_GAMMA = 0.5772156649
NODE_FIELDS = ("tree", "node", "feature", "threshold", "n_rows")
MAX_DEPTH = 10  # arrays double with every level; ten levels cover trees grown from up to 1,024 rows
ROW_BLOCK_SIZE = 10_000

_TREE_BATCH_SIZE = 10


def expected_depth(n_rows: np.ndarray) -> np.ndarray:
    """Return the average number of further splits needed to isolate one of ``n_rows`` rows."""
    n_clamped = np.maximum(n_rows, 3.0)
    estimate = (
        2.0 * (np.log(n_clamped - 1.0) + EULER_GAMMA)
        - 2.0 * (n_clamped - 1.0) / n_clamped
    )
    return np.where(n_rows > 2, estimate, n_rows - 1.0)


def transpose_bits(masks: np.ndarray) -> np.ndarray:
    """Convert groups of 8 or 16 bitmasks to one integer per group and row, whose bit k is the row's bit in mask k.

    This transposes small bit matrices in place by swapping ever smaller blocks (Warren, "Hacker's Delight", 7-3).
    """
    n_groups, width, n_words = masks.shape
    for size in (1 << power for power in reversed(range(width.bit_length() - 1))):
        low, high = masks.reshape(-1, 2, size * n_words).swapaxes(0, 1)
        swap = low >> size
        swap ^= high
        swap &= (2**64 - 1) // (2**size + 1)
        high ^= swap
        swap <<= size
        low ^= swap
    return masks.view(f"u{width // 8}").reshape(n_groups, 64 * n_words)


class Forest:
    """A forest stored as arrays indexed by node and tree. The root is node 1; node k has children 2k and 2k + 1.

    Every tree is padded to the full depth: a node below a leaf repeats the leaf's path length. Lengths are integer
    multiples of ``length_unit``, so their sums are exact and rows with equal path lengths tie exactly.
    """

    def __init__(self, nodes: dict[str, np.ndarray]):
        tree, node, feature, threshold, n_rows = (nodes[name] for name in NODE_FIELDS)
        self.depth = int(node.max()).bit_length() - 1
        if self.depth > MAX_DEPTH:
            raise ValueError(
                f"trees of depth {self.depth} exceed the limit of {MAX_DEPTH}"
            )
        self.pattern_bits = 8 if self.depth <= 8 else 16
        self.n_trees = int(tree.max()) + 1
        self.typical_length = float(expected_depth(n_rows.max()))
        shape = (2 << self.depth, self.n_trees)
        self.feature = np.full(shape, LEAF)
        self.length = np.zeros(shape, np.int64)
        self.feature[node, tree] = feature
        self.length_unit = 2.0 ** (
            int(self.n_trees * (self.depth + self.typical_length)).bit_length() - 62
        )
        for term in (np.frexp(node)[1] - 1, expected_depth(n_rows)):
            self.length[node, tree] += np.rint(term / self.length_unit).astype(np.int64)
        for level in range(1, self.depth + 1):
            idx = np.arange(1 << level, 2 << level)
            self.length[idx] = np.where(
                self.feature[idx // 2] == LEAF, self.length[idx // 2], self.length[idx]
            )
        indices_by_feature = {
            f: np.flatnonzero(feature == f) for f in np.unique(feature[feature != LEAF])
        }
        self._splits = {
            f: (node[idx], tree[idx], threshold[idx])
            for f, idx in indices_by_feature.items()
        }

    def answers(
        self, rows: np.ndarray, width: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate every split condition on every row.

        Returns the distinct bitmasks, each with one bit per row that is set where the row goes right, and the mask
        index for each node and tree. Mask 0 sends all rows left. Bits are laid out so that ``transpose_bits``
        restores the original row order from groups of ``width`` masks (default: ``pattern_bits``).
        """
        n_words = -(-len(rows) // 64)
        word, bit = np.divmod(
            np.arange(64 * n_words).reshape(-1, width or self.pattern_bits).T.ravel(),
            64,
        )
        bit = np.uint64(1) << bit.astype(np.uint64)
        masks = [np.zeros((1, n_words), np.uint64)]
        mask_index = np.zeros(self.feature.shape, np.intp)
        negated = np.ascontiguousarray(-rows.T)
        for feature, (node, tree, threshold) in self._splits.items():
            # With rows sorted by descending value, every mask selects a prefix of the rows.
            order = negated[feature].argsort()
            n_right, inverse = np.unique(
                negated[feature].take(order).searchsorted(-threshold),
                return_inverse=True,
            )
            order = order[: n_right[-1]]
            added_bits = np.zeros((len(n_right), n_words), np.uint64)
            first_mask_offset = np.repeat(
                np.arange(0, added_bits.size, n_words), np.diff(n_right, prepend=0)
            )
            np.add.at(
                added_bits.reshape(-1),
                first_mask_offset + word.take(order),
                bit.take(order),
            )
            mask_index[node, tree] = sum(map(len, masks)) + inverse
            masks.append(added_bits.cumsum(axis=0, out=added_bits))
        return np.concatenate(masks), mask_index

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across the trees. Each result is independent of the other rows."""
        totals = np.zeros(len(rows), np.int64)
        leaf_lengths = self.length[1 << self.depth :].T.copy()
        for start in range(0, len(rows), ROW_BLOCK_SIZE):
            block_totals = totals[start : start + ROW_BLOCK_SIZE]
            masks, mask_index = self.answers(rows[start : start + ROW_BLOCK_SIZE])
            for first_tree in range(0, self.n_trees, _TREE_BATCH_SIZE):
                trees = slice(first_tree, first_tree + _TREE_BATCH_SIZE)
                for lengths, leaf_indices in zip(
                    leaf_lengths[trees], self._routes(masks, mask_index[:, trees])
                ):
                    block_totals += lengths.take(
                        leaf_indices[: len(block_totals)], mode="wrap"
                    )
        return totals // self.n_trees * self.length_unit

    def _routes(self, masks: np.ndarray, mask_index: np.ndarray) -> np.ndarray:
        """Return the bottom-level index that each row reaches in each tree, processing 64 rows per machine word."""
        decisions = np.zeros(
            (mask_index.shape[1], self.pattern_bits, masks.shape[1]), np.uint64
        )
        prior_decisions = []
        for level in range(self.depth):
            # Each prior decision acts as a bitwise multiplexer, selecting one half of this level's masks.
            candidates = masks.take(mask_index[1 << level : 2 << level], axis=0)
            for went_right in prior_decisions:
                left = candidates[: len(candidates) // 2]
                candidates = candidates[len(candidates) // 2 :]
                candidates ^= left
                candidates &= went_right
                candidates ^= left
            prior_decisions.append(candidates[0])
            decisions[:, self.depth - 1 - level] = candidates[0]
        return transpose_bits(decisions)

    def anomaly_scores(self, path_lengths: np.ndarray) -> np.ndarray:
        """Convert path lengths to 0-1 scores; shorter paths score higher. A forest trained on one row returns 0.5."""
        if self.typical_length == 0:
            return np.full(len(path_lengths), 0.5)
        return np.exp2(-path_lengths / self.typical_length)


def grow_trees(
    pool: np.ndarray, population_size: int, n_trees: int, sample_size: int, seed: int
) -> dict[str, np.ndarray]:
    """Grow all trees level by level and return their nodes.

    ``pool`` is a prefix of a random permutation of ``population_size`` rows. Each tree samples indices from the whole
    population, and the distinct sampled indices are remapped to pool rows. This has the same distribution as
    sampling the population once per tree, but needs at most ``n_trees * sample_size`` rows.
    """
    rng = np.random.default_rng(seed)
    size = min(sample_size, population_size)
    sampled = np.concatenate(
        [rng.choice(population_size, size, replace=False) for _ in range(n_trees)]
    )
    row_indices = np.unique(sampled, return_inverse=True)[1]
    tree = np.arange(n_trees)
    node = np.ones(n_trees, np.int64)
    n_rows = np.full(n_trees, size)
    levels = []
    for _ in range((size - 1).bit_length()):
        feature, threshold = _sample_splits(pool, row_indices, n_rows, rng)
        levels.append((tree, node, feature, threshold, n_rows))
        node_indices = np.repeat(np.arange(len(node)), n_rows)
        is_internal = feature[node_indices] != LEAF
        row_indices = row_indices[is_internal]
        node_indices = node_indices[is_internal]
        child = 2 * node_indices + (
            pool[row_indices, feature[node_indices]] > threshold[node_indices]
        )
        row_indices = row_indices[np.argsort(child, kind="stable")]
        sizes = np.bincount(child)
        child = np.flatnonzero(sizes)
        tree = tree[child // 2]
        node = 2 * node[child // 2] + child % 2
        n_rows = sizes[child]
    levels.append((tree, node, np.full(len(node), LEAF), np.zeros(len(node)), n_rows))
    return {
        name: np.concatenate(parts) for name, parts in zip(NODE_FIELDS, zip(*levels))
    }


def _sample_splits(
    pool: np.ndarray,
    row_indices: np.ndarray,
    n_rows: np.ndarray,
    rng: np.random.Generator,
):
    """Sample a split feature and threshold for each node. ``row_indices`` lists pool rows, grouped by node.

    Each node tries the features in an independent random order and uses the first that is not constant in its rows.
    """
    feature = np.full(len(n_rows), LEAF)
    threshold = np.zeros(len(n_rows))
    feature_order = rng.random((len(n_rows), pool.shape[1])).argsort(axis=1)
    pending = np.flatnonzero(n_rows > 1)
    row_indices = row_indices[np.repeat(n_rows > 1, n_rows)]
    for candidate in feature_order.T:
        if not len(pending):
            break
        sizes = n_rows[pending]
        starts = np.cumsum(sizes) - sizes
        values = pool[row_indices, np.repeat(candidate[pending], sizes)]
        low = np.minimum.reduceat(values, starts)
        high = np.maximum.reduceat(values, starts)
        can_split = low < high
        split_nodes = pending[can_split]
        low = low[can_split]
        high = high[can_split]
        fraction = rng.random(len(split_nodes))
        feature[split_nodes] = candidate[split_nodes]
        threshold[split_nodes] = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        pending = pending[~can_split]
        row_indices = row_indices[np.repeat(~can_split, sizes)]
    return feature, threshold
