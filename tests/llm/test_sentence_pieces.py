"""Tests that the transducers produce the same token IDs and decoded text as the SentencePiece library."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lapsewatch.llm import sentence_pieces
from lapsewatch.llm.corpus import resolve_tokenizer_path
from lapsewatch.llm.sentence_pieces import compile_model
from tests.llm.samples import EDGE_CASE_TEXTS, documents, assign_ids, generate_text

PIECE_TYPE = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def codec():
    return compile_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def make_synthetic_model(model_type: int, seed: int, normalises: bool) -> ModelProto:
    """Build a random model over a small alphabet. Merge ranks may tie and need not follow merge dependency order."""
    rng, model = random.Random(seed), ModelProto()
    if normalises:
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model_type, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.escape_whitespaces = (
        True,
        True,
    )
    model.normalizer_spec.remove_extra_whitespaces = normalises
    model.pieces.add(piece="<unk>", type=PIECE_TYPE.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=PIECE_TYPE.BYTE)
    multi_char_pieces = [
        first + "".join(rest)
        for size in (1, 2, 3)
        for first in "▁ab"
        for rest in product("abé", repeat=size)
    ]
    for piece in [*"▁abé", *rng.sample(multi_char_pieces, 70)]:
        cost = (
            rng.randrange(12)
            if model_type == TrainerSpec.BPE
            else rng.randint(1, 999) / 64
        )
        model.pieces.add(piece=piece, score=-cost)
    return model


def test_dataframe_encoding_matches_sentencepiece_and_round_trips(
    spark, codec, library
):
    rng = random.Random(11)
    docs_df = documents(
        spark,
        assign_ids(
            [
                *EDGE_CASE_TEXTS,
                " " * 70 + "=" * 300,
                generate_text(rng, 150_000),
                generate_text(rng, 50),
            ]
        ),
    )
    encoded_df = sentence_pieces.encode(docs_df.selectExpr("*", "text AS given"), codec)
    assert (
        encoded_df.columns[-3:] == ["n_pieces", "ids", "round_trip"]
        and encoded_df.columns.count("ids") == 1
    )
    rows = sentence_pieces.decode(
        encoded_df.selectExpr("*", "ids AS kept_ids"), codec
    ).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row.kept_ids == library.encode(row.given or "") and row.n_pieces == len(
            row.kept_ids
        )
        assert row.text == (row.given or "").replace("▁", " ") and row.round_trip == (
            row.text == (row.given or "")
        )
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(documents(spark, {}), codec), codec
        ).collect()
        == []
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("the ingaé=-\n▁"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    assert codec.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_lists)


def test_out_of_vocabulary_ids_decode_as_unknown(codec):
    id_lists = pa.array([None, [], [-1, None, 32_000]], pa.list_(pa.int32()))
    assert codec.decode(id_lists).to_pylist() == ["", "", " ⁇ " * 3]


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("seed", range(6))
def test_synthetic_models_match_sentencepiece(tmp_path, kind, seed):
    path = tmp_path / "made_up.model"
    rng = random.Random(seed)
    path.write_bytes(
        make_synthetic_model(kind, seed, normalises=seed % 2 == 1).SerializeToString()
    )
    alphabet = [*"aaaaaabbbbé  ", "e\N{COMBINING ACUTE ACCENT}", *"Ａａﬁ\t\x00\x01z"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)]
    tokenizer = SentencePieceProcessor(model_file=str(path))
    actual, expected = compile_model(path).encode(
        pa.array(texts)
    ).to_pylist(), tokenizer.encode(texts)
    if kind == TrainerSpec.UNIGRAM:
        # Reordering the same pieces gives the same total score, so shortest paths can tie.
        actual, expected = (
            [
                (tokenizer.decode(ids), sum(map(tokenizer.get_score, ids)))
                for ids in id_lists
            ]
            for id_lists in (actual, expected)
        )
    assert actual == expected


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "plain.model").write_bytes(ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        compile_model(tmp_path / "plain.model")


def test_long_runs_without_word_boundaries_match_sentencepiece(codec, library):
    rng = random.Random(3)
    runs = [
        "=" * 200_001,
        "a " + " " * 3000 + "b",
        "語" + "-" * 700 + "😀",
        "".join(rng.choices("acgt", k=20_000)),
    ]
    assert codec.encode(pa.array(runs)).to_pylist() == library.encode(runs)
