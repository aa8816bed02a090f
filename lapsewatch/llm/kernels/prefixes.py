"""Token-combination prefix filtering: set signatures such that any two sufficiently similar sets share at least one.

Tokens are sorted by ascending frequency. Classic prefix filtering indexes the leading tokens individually, taking one
more than the number that can be missing from a matching set. Frequent tokens make unselective keys, though. Here they
are partitioned into groups, and a group of class k is indexed by its k-token combinations, which far fewer sets share.
A group with n tokens in the prefix then has a coverage of only n - k + 1, so the prefix is extended until its total
coverage equals the classic prefix length.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lapsewatch.llm.kernels.ragged import distinct, concat_ranges


def compute_signatures(
    tokens: np.ndarray,
    counts: np.ndarray,
    threshold_percent: int,
    class_limits: Sequence[int],
) -> np.ndarray:
    """Return the signatures of a set of hashed tokens, for a Jaccard similarity of at least ``threshold_percent``.

    A token's count must be the same in every set. Its class is 1 plus the number of ``class_limits`` its count exceeds.
    """
    order = np.lexsort((tokens, counts))
    tokens = tokens[order]
    classes = 1 + np.searchsorted(class_limits, counts[order])
    min_match_size = -(-threshold_percent * len(tokens) // 100)
    required_coverage = len(tokens) - min_match_size + 1
    if classes[required_coverage - 1] == 1:
        return tokens[:required_coverage]
    signatures = []
    # Larger sets need more groups to limit the number of combinations. A pair uses the group count of its smaller set.
    for magnitude in range(min_match_size.bit_length(), len(tokens).bit_length() + 1):
        n_groups = max(1, 2 ** (magnitude - 1) * (100 - threshold_percent) // 100)
        groups = classes * n_groups + tokens % n_groups
        group_order = np.argsort(groups, kind="stable")
        ranks = np.empty(len(tokens), np.int64)
        ranks[group_order] = np.arange(len(tokens)) - np.searchsorted(
            groups[group_order], groups[group_order]
        )
        prefix_length = (
            np.searchsorted(np.cumsum(ranks + 1 >= classes), required_coverage) + 1
        )
        if prefix_length > len(tokens):
            # Even the full set has too little coverage. Fall back to the classic prefix so two such sets can match.
            signatures.append(tokens[:required_coverage])
        prefix = group_order[group_order < prefix_length]
        signatures += _sum_combinations(tokens[prefix], classes[prefix], ranks[prefix])
    return distinct(np.concatenate(signatures))


def _sum_combinations(
    tokens: np.ndarray, classes: np.ndarray, ranks: np.ndarray
) -> list[np.ndarray]:
    """Return the sum of every k-token combination within each group of class k.

    ``tokens`` must be sorted by group, and ``ranks`` gives each token's index within its group.
    """
    sums_by_class = []
    first_indices = np.arange(len(tokens))
    partial_sums = tokens
    while len(first_indices):
        is_complete = classes[first_indices] == len(sums_by_class) + 1
        sums_by_class.append(partial_sums[is_complete])
        first_indices = first_indices[~is_complete]
        partial_sums = partial_sums[~is_complete]
        n_choices = ranks[first_indices]
        first_indices = concat_ranges(first_indices - n_choices, n_choices)
        partial_sums = np.repeat(partial_sums, n_choices) + tokens[first_indices]
    return sums_by_class
