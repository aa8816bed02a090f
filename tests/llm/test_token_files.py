"""Token files match whole-text tokenization for both sequential reads and random access."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm import token_files
from lapsewatch.llm.corpus import resolve_tokenizer_path
from lapsewatch.llm.kernels.direct_codes import DirectCodes
from lapsewatch.llm.kernels.ragged import to_lists
from lapsewatch.llm.kernels.word_cache import WordCache
from lapsewatch.llm.token_files import TokenFileSettings, TokenFile, TokenDataset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

FRAGMENTS = [*" \n\t\x0b\x1c\x85\xa0\u2003\u3000é1.", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole_text(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_cache(vocabulary):
    return WordCache(
        token_files._build_word_encoder(vocabulary.read_text(encoding="utf-8")),
        capacity=500,
    )


def test_documents_and_individual_tokens_round_trip(
    spark, tmp_path, vocabulary, whole_text, many_slices
):
    rng = random.Random(6)
    output_dir = tmp_path / "token files"
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(rng, 40_000),
            *(generate_text(rng, size) for size in range(100)),
        ]
    )
    TokenDataset.write(
        documents(spark, texts),
        str(output_dir),
        vocabulary,
        TokenFileSettings(file_tokens=700),
    )
    expected, all_token_ids = {}, []
    for doc_id in sorted(texts):
        token_ids = [*whole_text(texts[doc_id]), 0]
        expected[doc_id] = (
            len(all_token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        all_token_ids += token_ids
    tokens_per_file = [
        TokenFile(pa.memory_map(str(path))).documents()[1]
        for path in sorted(output_dir.glob("*.dac"))
    ]
    assert (
        len(tokens_per_file) > 10
        and np.concatenate(tokens_per_file).tolist() == all_token_ids
    )

    (output_dir / "tokens-00000000-00000-lost.dac").write_bytes(
        b"left by an attempt that failed"
    )
    dataset = TokenDataset(spark, str(output_dir))
    assert (
        collect_by_id(dataset.documents(), "start", "n_tokens", "ids_crc32", "ids")
        == expected
    )
    positions_df = spark.range(-37, len(all_token_ids) + 99, 37).toDF("position")
    assert collect_by_id(
        dataset.tokens_at(positions_df), "token", key="position"
    ) == dict(list(enumerate(all_token_ids))[::37])
    with pytest.raises(FileExistsError):
        TokenDataset.write(documents(spark, texts), str(output_dir), vocabulary)


def test_empty_table_produces_empty_dataset(spark, tmp_path, vocabulary):
    assert (
        TokenDataset.write(documents(spark, {}), str(tmp_path), vocabulary)
        .documents()
        .collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        TokenDataset.write(
            documents(spark, {}),
            str(tmp_path),
            resolve_tokenizer_path("word_bpe_49k.json"),
        )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_per_word_encoding_matches_whole_text_encoding(
    forgetful_cache, whole_text, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = to_lists(
        *forgetful_cache.ids(*token_files._split_at_word_boundaries(pa.array(texts)))
    )
    assert actual.to_pylist() == list(map(whole_text, texts))


@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.lists(st.sampled_from([1, 2, 4, 8]), min_size=1, max_size=4),
)
def test_direct_codes_round_trip_for_any_bit_widths(values, widths):
    codes = DirectCodes.encode(np.array(values, np.uint32), widths)
    assert (
        codes.decode().tolist()
        == codes.access(np.arange(len(values))).tolist()
        == values
    )


def test_single_token_lookup_reads_only_a_few_pages():
    values = (50_000 ** np.random.default_rng(0).random(1_000_000)).astype(np.uint32)
    sink = pa.BufferOutputStream()
    TokenFile.write(
        sink,
        np.array([1]),
        np.array([0, len(values)]),
        DirectCodes.encode(values, (8, 4, 4, 8)),
    )
    content = sink.getvalue().to_pybytes()
    read_sizes = []

    class RecordingSource:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    assert TokenFile(RecordingSource()).tokens_at(
        np.array([values.argmax()])
    ).tolist() == [values.max()]
    assert sum(read_sizes) < 13 * 4096 and len(content) < 2 * len(values)
    assert np.array_equal(
        TokenFile(RecordingSource()).tokens_at(np.arange(0, len(values), 7)),
        values[::7],
    )
