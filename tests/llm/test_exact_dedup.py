"""Tests that the hash index groups byte-identical texts, even with key collisions, bucket splits and data skew."""

import random
from hashlib import sha256

import pytest

from lapsewatch.llm.exact_dedup import (
    Directory,
    HashIndex,
    IndexSettings,
    drop_duplicates,
    find_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

RNG = random.Random(1)
DISTINCT_TEXTS = [generate_text(RNG, 30) for _ in range(150)]
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "one ",
        *DISTINCT_TEXTS,
        *DISTINCT_TEXTS[:20],
        *[DISTINCT_TEXTS[0]] * 90,
        "y " * 500_000,
    ]
)
RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def compute_expected_results() -> dict:
    groups = {}
    for doc_id, text in TEXTS.items():
        groups.setdefault(text or "", []).append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_drop_duplicates_keeps_max_id_and_preserves_columns(spark):
    docs_df = documents(spark, TEXTS)
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text") == {
        doc_id: TEXTS[doc_id]
        for doc_id, result in compute_expected_results().items()
        if result[2]
    }


@pytest.mark.parametrize("key_bits", [4, 63])
def test_groups_and_lookups_are_correct_with_small_buckets(
    spark, tmp_path, no_broadcasts, key_bits
):
    HashIndex.build(
        documents(spark, TEXTS), str(tmp_path), IndexSettings(3000, 2500, key_bits)
    )
    index = HashIndex(spark, str(tmp_path))
    assert collect_by_id(index.groups(), *RESULT_COLUMNS) == compute_expected_results()

    slots = index.directory.orderBy("slot").collect()
    depth = max(slot.local_depth for slot in slots)
    assert depth > 2 and [slot.slot for slot in slots] == list(range(2**depth))
    assert all(
        sum(other.bucket == slot.bucket for other in slots)
        == 2 ** (depth - slot.local_depth)
        for slot in slots
    )
    entries = index.entries.drop("content").collect()
    assert all(
        slots[entry.key >> (key_bits - depth)].bucket == entry.bucket
        for entry in entries
    )
    assert (max(entry.link for entry in entries) > 1) == (key_bits == 4)
    assert len(entries) < len(TEXTS) - 70

    probes_df = documents(
        spark, {1: DISTINCT_TEXTS[0], 2: DISTINCT_TEXTS[0] + " ", 3: None}
    )
    keep_id_by_text = {
        TEXTS[doc_id] or "": doc_id
        for doc_id, result in compute_expected_results().items()
        if result[2]
    }
    assert collect_by_id(index.find(probes_df), "keep_id") == {
        1: keep_id_by_text[DISTINCT_TEXTS[0]],
        2: None,
        3: keep_id_by_text[""],
    }


def test_extending_index_splits_buckets_and_groups_old_and_new_documents(
    spark, tmp_path
):
    settings = IndexSettings(bucket_bytes=6000, lane_bytes=2500)
    ids = list(TEXTS)
    initial_texts = {doc_id: TEXTS[doc_id] for doc_id in ids[::3]}
    new_texts = {
        doc_id: TEXTS[doc_id] for doc_id in ids if doc_id not in initial_texts
    } | {ids[3]: "under an id that is taken"}
    initial_index = HashIndex.build(
        documents(spark, initial_texts), str(tmp_path / "first"), settings
    )
    extended_index = initial_index.extended(
        documents(spark, new_texts), str(tmp_path / "second"), settings
    )
    assert (
        collect_by_id(extended_index.groups(), *RESULT_COLUMNS)
        == compute_expected_results()
    )
    assert set(collect_by_id(initial_index.groups(), "keep_id")) == set(initial_texts)

    before = Directory.of_slots(initial_index.directory)
    after = Directory.of_slots(extended_index.directory)
    assert (
        after.depth > before.depth
        and extended_index.directory.count() == 2**after.depth
    )
    for depth, prefix in after.buckets:
        assert any(
            (depth - splits, prefix >> splits) in before.buckets
            for splits in range(depth + 1)
        )

    unchanged_index = extended_index.extended(
        documents(spark, {}), str(tmp_path / "third"), settings
    )
    assert (
        collect_by_id(unchanged_index.groups(), *RESULT_COLUMNS)
        == compute_expected_results()
        and Directory.of_slots(unchanged_index.directory) == after
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = Directory(1, {(1, 0), (1, 1)})
    directory.split(1, 0)
    directory.split(1, 1)
    assert directory.depth == 2
    directory.split(2, 3)
    assert directory == Directory(3, {(2, 0), (2, 1), (2, 2), (3, 6), (3, 7)})


def test_empty_table_has_no_groups(spark):
    assert find_duplicate_groups(documents(spark, {})).collect() == []
