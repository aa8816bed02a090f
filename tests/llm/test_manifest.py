"""Tests that the butterfly exchange produces the same Merkle roots and proofs as a single-process reference."""

import random

import pytest

from lapsewatch.llm.manifest import Layout, Manifest, verify_inclusion
from lapsewatch.llm.merkle import PROOF_TYPE, TreeShape
from lapsewatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_rows


def make_synthetic_rows(counts_by_lang: dict) -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "doc_id": doc_id,
            "text": rng.choice(EDGE_CASE_TEXTS),
            "lang": lang,
            "source": rng.choice([None, "-", "1:a"]),
        }
        | {"n_chars": rng.choice([None, -1, 2**63 - 1])}
        for lang, count in counts_by_lang.items()
        for doc_id in rng.sample(range(-(2**40), 2**40), count)
    ]


def table(spark, rows):
    return (
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
        .selectExpr("*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(2, 1), TreeShape(3, 2), TreeShape()], ids=str
)
def test_roots_and_proofs_match_brute_force_for_ragged_trees(spark, many_slices, shape):
    counts_by_lang = {
        None: 1,
        "": 2,
        "en": 67,
        "de": 16,
        "Z": 9,
        "é": 5,
        "￿": 3,
        "😀": 10,
        "fr": 28,
    }
    rows = make_synthetic_rows(counts_by_lang)
    rows += [
        rows[5],
        {**rows[6], "text": "same id"},
        {**rows[7], "doc_id": None},
        {**rows[8], "doc_id": None},
    ]
    manifest = Manifest.of(table(spark, rows), Layout(shape=shape))
    assert_same_rows(
        collect_rows(manifest.proofs()), brute_force.manifest(rows, shape.fanout)
    )


def test_saved_manifest_detects_altered_missing_and_added_rows(spark, tmp_path):
    rows = make_synthetic_rows({"en": 9, None: 3})
    rows += [rows[-1], {**rows[-2], "doc_id": None}]
    Manifest.of(table(spark, rows), Layout(shape=TreeShape(2, 2))).write(
        f"{tmp_path}/manifest"
    )
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    assert {(row.section, row.n_rows) for row in manifest.sections().collect()} == {
        ("en", 9),
        (None, 5),
    }
    tampered_rows = [
        {**rows[0], "text": "edited"},
        {**rows[1], "lang": None},
        {**rows[2], "doc_id": 7},
        *rows[3:],
        rows[3],
    ]
    results = manifest.verify(table(spark, tampered_rows)).collect()
    ids = [row["doc_id"] for row in rows]
    expected_failures = [
        (ids[0], "altered"),
        (ids[1], "altered"),
        (ids[2], "missing"),
        (7, "added"),
        (ids[3], "added"),
    ]
    assert sorted(
        (row.doc_id, row.status) for row in results if not row.verified
    ) == sorted(expected_failures)
    root = brute_force.manifest(rows)[0]["root"]
    assert [(row.folded_root, row.status) for row in results if row.verified] == [
        (root, "intact")
    ] * 11


def test_single_row_root_is_leaf_hash_and_empty_table_returns_no_rows(spark):
    (row,) = make_synthetic_rows({"en": 1})
    (actual,) = Manifest.of(table(spark, [row])).proofs().collect()
    assert (actual.proof, actual.subroot, actual.root) == (
        [],
        brute_force.hash_leaf(row),
        brute_force.hash_leaf(row),
    )
    assert Manifest.of(table(spark, [])).verify(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        TreeShape(fanout=16)


def test_verifies_subset_inclusion_against_published_root(spark):
    # A forged row whose leaf hash appears as the text of a real document.
    forged_row = {"doc_id": 1, "text": "forged"}
    row_with_hash = {
        "doc_id": 2,
        "lang": None,
        "text": brute_force.hash_leaf(forged_row),
    }
    rows = [row_with_hash, *make_synthetic_rows({"en": 11, "de": 3})]
    manifest = Manifest.of(table(spark, rows), Layout(shape=TreeShape(2, 2)))
    expected = brute_force.manifest(rows)
    subset = [
        row_with_hash,
        rows[3],
        rows[3],
        rows[13],
        {**rows[5], "text": "edited"},
        forged_row,
        {"doc_id": None},
    ]
    proofs, subset_ids = collect_rows(manifest.proofs_of(table(spark, subset))), {
        row["doc_id"] for row in subset
    }
    assert_same_rows(proofs, [row for row in expected if row["doc_id"] in subset_ids])

    (valid_proof,) = (row["proof"] for row in proofs if row["doc_id"] == 2)
    forged_step = {"before": "1:2---64:", "after": ""}
    assert brute_force.sha256(
        forged_step["before"], row_with_hash["text"]
    ) == brute_force.hash_leaf(row_with_hash)
    proofs += [
        *proofs,
        *(
            {"leaf": row_with_hash["text"], "proof": proof}
            for proof in ([forged_step, *valid_proof], [], None)
        ),
    ]
    proofs_df = create_local_df(spark, proofs, f"leaf string, proof {PROOF_TYPE}")
    root = expected[0]["root"]
    results = verify_inclusion(table(spark, subset), proofs_df, root).collect()
    verified_counts = {row.doc_id: row.n_rows for row in results if row.verified}
    assert (verified_counts, len(results)) == (
        {2: 1, rows[3]["doc_id"]: 2, rows[13]["doc_id"]: 1},
        6,
    )
    assert (
        verify_inclusion(table(spark, subset), proofs_df, "0" * 64)
        .filter("verified")
        .isEmpty()
    )
    assert verify_inclusion(table(spark, []), proofs_df, root).isEmpty()
