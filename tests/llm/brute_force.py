"""Brute-force reference implementations of the corpus operators. ``texts`` arguments map document ids to text."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import batched, combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_jaccard_components(
    texts: dict, width: int = 5, percent: int = 75
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text, lower=True)
        shingles[doc_id] = {
            " ".join(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
            if tokens
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    }


def find_removed_words(texts: dict, window: int = 20) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        tokens, removed[doc_id] = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def find_cosine_components(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return each id's degree and connected component in the cosine similarity graph of (id, vector, label) rows."""
    valid_rows = [
        (vec_id, np.array(vector, np.float32).astype(float), label)
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ]
    edges = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(valid_rows, 2)
        if label_a == label_b
        and len(x) == len(y)
        and x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (degrees[node], root)
        for node, root in find_connected_components(
            [row[0] for row in rows], edges
        ).items()
    }


def unigram_scores(texts: dict, is_held_out) -> dict[int, tuple[int, int, int, float]]:
    tokens_by_doc = {
        doc_id: [*words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def compute_mix_targets(sizes: dict, weights=(1, 2, 3), max_epochs: int = 3) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[index % len(weights)] for index, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sources if source not in capped
        ]
        targets = {
            source: remaining_budget
            * source_weights[source]
            / sum(source_weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def contamination(
    texts: dict, items: list[tuple], window: int = 10
) -> dict[int, tuple[int, set[int], list[str]]]:
    """Return each document's word count, matched word positions and matched item ids, given (id, text) items."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(1, len(tokenize(text)) - window + 1)):
            ngram_index[tokenize(text)[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index)) - {0}
    results = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        results[doc_id] = (
            len(tokens),
            matched_positions,
            sorted(map(str, matched_ids - {None})),
        )
    return results


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    level = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(level) > 1:
        sibling_groups = list(batched(level, fanout))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                {
                    "before": "".join(sibling_groups[group_index][:offset]),
                    "after": "".join(sibling_groups[group_index][offset + 1 :]),
                }
            )
        level = [sha256(*group) for group in sibling_groups]
        leaves_per_node = leaves_per_node * fanout
    return level[0], proofs


def manifest(rows: list[dict], fanout: int = 2) -> list[dict]:
    subtrees = []
    for lang in sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        leaf_entries = sorted(
            (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
            for row in rows
            if row["lang"] == lang
        )
        subtrees.append(
            (
                leaf_entries,
                *build_merkle_tree([leaf for *_, leaf in leaf_entries], fanout),
            )
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "proof": proof + subroot_proof,
            "subroot": subroot,
            "root": root,
        }
        for (leaf_entries, subroot, proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaf_entries, proofs)
    ]


def mine_hard_negatives(
    rows: list[tuple],
    anchors,
    n_positives=5,
    n_negatives=3,
    min_percent=50,
    max_percent=95,
) -> list[tuple]:
    """Return (anchor, positive, rank, negative, positive score, negative score) tuples from (id, vector, label) rows."""
    quantized = {
        vec_id: ([math.floor(256 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor in quantized.keys() & anchors:
        anchor_vector, label = quantized[anchor]
        scores = {
            key: math.sumprod(anchor_vector, other_vector)
            for key, (other_vector, _) in quantized.items()
            if len(other_vector) == len(anchor_vector)
        }
        ranked = sorted(
            (key for key in scores if abs(scores[key]) < 2**63),
            key=lambda key: (-scores[key], key),
        )
        for positive in [
            key for key in ranked if key != anchor and quantized[key][1] == label
        ][:n_positives]:
            candidates = [
                key
                for key in ranked
                if min_percent * scores[positive]
                <= 100 * scores[key]
                <= max_percent * scores[positive]
            ]
            negatives = enumerate(
                [key for key in candidates if quantized[key][1] != label][:n_negatives],
                start=1,
            )
            results += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in negatives
            ]
    return sorted(results)
