"""Tests that the FM-index finds all occurrences of benchmark phrases with no false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import decontamination
from lapsewatch.llm.decontamination import (
    CorpusIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_leaked_items,
)
from lapsewatch.llm.kernels.fm_index import FMIndex, WaveletTree, build_suffix_array
from lapsewatch.llm.kernels.ragged import lengths_to_offsets
from lapsewatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

TEXTS = st.lists(st.lists(st.integers(1, 3), max_size=70), min_size=1, max_size=4)


def make_benchmark_df(spark, items):
    rows = [
        {"item_id": item_id, "text": text, "size": "clash"} for item_id, text in items
    ]
    return create_local_df(spark, rows, "item_id long, text string, size string")


@given(st.lists(st.integers(1, 2), min_size=2, max_size=200))
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=130))
def test_wavelet_tree_access_and_rank(symbols):
    tree = WaveletTree.of(np.array(symbols))
    positions = np.arange(len(symbols))
    assert tree.symbols_at(positions).tolist() == symbols
    assert tree.ranks(np.array(symbols), positions + 1)[0].tolist() == [
        symbols[: n + 1].count(symbols[n]) for n in positions
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6), st.integers(1, 9))
def test_deserialized_index_locates_phrases_within_text_boundaries(
    texts, length, sample_step
):
    flattened = sum(texts, [])
    delimited = sum((text + [0] for text in texts), [])
    index = FMIndex.of(
        np.array(flattened, np.int32),
        lengths_to_offsets(list(map(len, texts))),
        sample_step,
    )
    index = FMIndex.from_bytes(**index.to_bytes())
    starts = np.arange(0, len(flattened) - length + 1, 3)
    for start, row_range in zip(
        starts,
        index.search(np.array(flattened), starts, np.full_like(starts, length)).T,
    ):
        expected = [
            pos
            for pos in range(len(delimited))
            if delimited[pos : pos + length] == flattened[start : start + length]
        ]
        assert sorted(index.locate(np.arange(*row_range))) == expected


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**22, 2**22), (3000, 9000)])
def test_hits_spans_and_items_match_brute_force(
    spark, tmp_path, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "_LINKS_AT_ONCE", 50)
    rng = random.Random(3)
    boilerplate = generate_text(rng, 12)
    questions = [generate_text(rng, rng.randrange(3, 40)) for _ in range(30)]
    items = [
        *enumerate(questions),
        *((100 + n, f"{boilerplate} {generate_text(rng, 5)}") for n in range(40)),
        (0, questions[0]),
    ]
    items += [
        (1, "la " * 11),
        (None, "no name"),
        (7, "?!"),
        *enumerate(EDGE_CASE_TEXTS, start=-10),
    ]
    texts = [
        f"{generate_text(rng, 20)} {text.upper().replace(' ', ', _')}.{generate_text(rng, 9)}"
        for text in questions[:20]
    ]
    texts += [
        " ".join(text.split()[:prefix_len])
        for text in questions[20:]
        for prefix_len in (9, 10)
    ]
    texts += [boilerplate] * 30 + [
        questions[2] + "\n" + questions[3],
        "la " * 5000,
        "No-name",
        "no",
        "name",
        "ÜNÏCODE",
    ]
    texts = assign_ids(
        [*texts, *EDGE_CASE_TEXTS, f"{generate_text(rng, 60_000)} {questions[5]}"]
    )
    index = CorpusIndex.write(documents(spark, texts), f"{tmp_path}/index", shard_bytes)
    actual = index.contamination(
        make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    actual = collect_by_id(actual, "n_words", "n_hit", "spans", "item_ids")
    expected = brute_force.contamination(texts, items)
    assert actual.keys() == texts.keys()
    for doc_id, (n_words, n_hit, spans, item_ids) in actual.items():
        hit_positions = [
            pos
            for span in spans
            for pos in range(span["first_word"], span["first_word"] + span["n_words"])
        ]
        assert (n_words, set(hit_positions), item_ids) == expected[
            doc_id
        ] and n_hit == len(set(hit_positions))
        assert [span["first_word"] for span in spans] == sorted(
            set(hit_positions) - {pos + 1 for pos in hit_positions}
        )


def test_reuses_index_across_benchmarks_and_removes_contamination(spark, tmp_path):
    texts = {
        1: "Keep É: Two plus two? Keep.",
        2: "two PLUS two",
        3: "two plus three",
        4: None,
    }
    docs_df = documents(spark, texts)
    CorpusIndex.write(docs_df, f"{tmp_path}/index")
    index = CorpusIndex(spark, f"{tmp_path}/index")
    contamination_df = index.contamination(
        make_benchmark_df(spark, [(1, "Two plus two")])
    )
    assert collect_by_id(
        remove_contaminated_spans(docs_df, contamination_df), "text"
    ) == {1: "Keep É: ? Keep.", 2: "", 3: texts[3], 4: ""}
    clean_df = drop_contaminated(
        docs_df,
        index.contamination(
            make_benchmark_df(spark, [(1, "plus three is five")]), window=2
        ),
    )
    assert clean_df.columns == docs_df.columns and collect_by_id(
        clean_df, "text"
    ).keys() == {1, 2, 4}
    assert set(
        collect_by_id(
            index.contamination(make_benchmark_df(spark, [])), "n_hit"
        ).values()
    ) == {0}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    index = CorpusIndex.write(documents(spark, {}), f"{tmp_path}/index")
    assert index.contamination(make_benchmark_df(spark, [(1, "a")])).collect() == []


def test_reports_contaminated_documents_per_benchmark_item(spark, tmp_path):
    texts = {
        9: "red fox, red fox",
        4: "A red fox and a blue jay",
        6: "grey owl",
        7: None,
    }
    docs_df = create_local_df(
        spark,
        [{"doc_id": doc_id, "text": texts[doc_id]} for doc_id in texts],
        "doc_id long, text string",
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, "red fox"),
            (1, "blue jay"),
            (2, "blue jay"),
            (3, "elk"),
            (4, None),
            (None, "owl"),
        ],
    )
    contamination_df = CorpusIndex.write(docs_df, f"{tmp_path}/index").contamination(
        benchmark_df
    )
    leaks = sorted(
        map(tuple, find_leaked_items(benchmark_df, contamination_df).collect())
    )
    assert leaks == [("1", 2, 4), ("2", 1, 4), ("3", 0, None), ("4", 0, None)]
    assert find_leaked_items(benchmark_df.limit(0), contamination_df.limit(0)).isEmpty()
