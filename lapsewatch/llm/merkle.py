"""Build Merkle trees and inclusion proofs over ordered groups of hashes, using a butterfly exchange in pure Spark SQL.

Each group's leaves are split into aligned *parts*, and each part hashes its own subtree. In each exchange round, the
``fanout`` parts whose indices differ only in that round's digit exchange their current roots, and each computes the
shared parent. This duplicates a few hash computations, but each part receives exactly the siblings on its path to the
root. After the last round, every part has the group's root and its leaves' upper proof, so no top-down pass is needed.

A proof is a list of steps from leaf to root, each holding the sibling hashes ``before`` and ``after`` the node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordered import with_running_totals
from lapsewatch.session import checkpoint

PROOF_TYPE = "array<struct<before string, after string>>"

_ROUNDS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class TreeShape:
    """Tree dimensions: ``fanout`` consecutive nodes share a parent, and each part spans ``part_levels`` levels."""

    fanout: int = 2
    part_levels: int = 10

    def __post_init__(self):
        if self.fanout < 2 or self.part_levels < 1 or self.part_size > 2**16:
            raise ValueError(
                "the fanout must be 2 or more, and a part must have between that many and 65,536 leaves"
            )

    @property
    def part_size(self) -> int:
        return self.fanout**self.part_levels


def build_trees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build a Merkle tree per group and return a checkpointed DataFrame with one row per part.

    ``leaves`` must be materialized and have a non-null ``group``, a sort ``key`` and a ``leaf`` hash, which breaks
    ties between equal keys. The result has ``group``, ``part``, the group's ``size`` and ``root``, the part's
    ``keys``, its ``levels`` of hashes from the leaves up, and the ``upper_proof`` from its top node to the root.
    """
    subtrees = checkpoint(_build_subtrees(leaves, shape))
    return checkpoint(
        subtrees.join(
            _butterfly_merge(subtrees, shape).hint("merge"), ["group", "part"]
        )
    )


def proof_at(leaf_index: str, shape: TreeShape) -> str:
    """Return SQL for the full proof of the leaf at zero-based ``leaf_index`` in a ``build_trees`` row."""

    def build_step(level: int) -> str:
        index = f"int({leaf_index} DIV {shape.fanout**level})"
        return _proof_step(
            f"levels[{level}]",
            f"{index} - {index} % {shape.fanout}",
            f"{index} % {shape.fanout}",
            shape,
        )

    steps = ", ".join(
        f"IF(size(levels) > {level + 1}, {build_step(level)}, NULL)"
        for level in range(shape.part_levels)
    )
    return f"concat(slice(array({steps}), 1, size(levels) - 1), upper_proof)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def concat_siblings(proof: str) -> str:
    """Return SQL that concatenates a proof's sibling hashes, level by level and left to right."""
    return (
        f"array_join(transform({proof}, step -> concat(step.before, step.after)), '')"
    )


def _build_subtrees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build each part's subtree, hashing every level where the group has multiple nodes, even if the part has one."""
    ranked = with_running_totals(
        leaves.selectExpr("group", "key", "leaf", "1 AS n"),
        ["group"],
        ["key", "leaf"],
        ["n"],
    )
    parts = ranked.groupBy(
        "group", F.expr(f"(n_upto - 1) DIV {shape.part_size} AS part")
    ).agg(
        F.max("n_total").alias("size"),
        F.expr("sort_array(collect_list(struct(key, leaf))) AS entries"),
    )
    spans = ", ".join(str(shape.fanout**level) for level in range(shape.part_levels))
    child_level = "element_at(levels, -1)"
    children = ", ".join(
        f"get({child_level}, first + {offset})" for offset in range(shape.fanout)
    )
    parents = f"transform(sequence(0, size({child_level}) - 1, {shape.fanout}), first -> sha2(concat_ws('', {children}), 256))"
    levels = f"""aggregate(filter(array({spans}), span -> span < size),
        CAST(array(entries.leaf) AS array<array<string>>), (levels, span) -> array_append(levels, {parents}))"""
    return parts.selectExpr(
        "group", "part", "size", "entries.key AS keys", f"{levels} AS levels"
    )


def _butterfly_merge(subtrees: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute each part's ``root`` and ``upper_proof``. No task holds more than ``fanout`` parts at once.

    Each group is padded with empty parts up to a power of the fanout. A padding part's node is null until it receives
    a hash from a non-empty part. It then serves as the exchange partner for parts that would otherwise have none.
    """
    fanout = shape.fanout
    max_size = subtrees.selectExpr("coalesce(max(size), 0)").first()[0]
    strides = [
        fanout**power
        for power in range(max_size.bit_length())
        if shape.part_size * fanout**power < max_size
    ]
    n_parts = f"((size - 1) DIV {shape.part_size} + 1)"
    n_padded = " * ".join(
        ["1L", *(f"IF({n_parts} > {stride}, {fanout}, 1)" for stride in strides)]
    )
    state = subtrees.selectExpr(
        "*", f"explode(sequence(part, {n_padded} - 1, {n_parts})) AS seat"
    ).selectExpr(
        "group",
        "size",
        "seat AS part",
        "IF(seat = part, element_at(levels, -1)[0], NULL) AS node",
        f"CAST(array() AS {PROOF_TYPE}) AS upper_proof",
    )
    for round_number, stride in enumerate(strides, start=1):
        digit = f"part DIV {stride} % {fanout}"
        siblings = f"sort_array(collect_list(struct(part, node)) OVER (PARTITION BY group, part - {digit} * {stride}))"
        should_merge = f"{n_parts} > {stride} AND run[0] IS NOT NULL"
        state = state.selectExpr("*", f"{siblings}.node AS run").selectExpr(
            "group",
            "size",
            "part",
            f"IF({should_merge}, sha2(concat_ws('', run), 256), node) AS node",
            f"IF({should_merge}, array_append(upper_proof, {_proof_step('run', '0', digit, shape)}), upper_proof) AS upper_proof",
        )
        if round_number % _ROUNDS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
    return state.selectExpr("group", "part", "node AS root", "upper_proof")


def _proof_step(nodes: str, start: str, offset: str, shape: TreeShape) -> str:
    """Return SQL for the proof step of the node at ``offset`` in the sibling group beginning at ``nodes[start]``."""

    def concat_side(operator: str) -> str:
        siblings = (
            f"IF({i} {operator} {offset}, get({nodes}, {start} + {i}), NULL)"
            for i in range(shape.fanout)
        )
        return f"concat_ws('', {', '.join(siblings)})"

    return f"struct({concat_side('<')} AS before, {concat_side('>')} AS after)"
