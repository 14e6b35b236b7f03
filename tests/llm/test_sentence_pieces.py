"""Check encoding and decoding against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pithead.llm import piece_lattice, words
from pithead.llm.piece_model import PieceModel
from pithead.llm.queries import PIECE_MODEL, tokenizer_path
from pithead.llm.sentence_pieces import PieceCodec, SentencePieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PieceModel.load(tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieces(spark, tokenizer_path(PIECE_MODEL))


def write_model(path, scores, model_type, trims_spaces=False):
    """Write a SentencePiece model file with a synthetic vocabulary and no byte-fallback pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    vocabulary = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(piece, score, 1) for piece, score in scores.items()
    )
    path.write_bytes(
        vocabulary
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, bytes([0x20, trims_spaces]))
    )
    return path


def test_token_ids_match_sentencepiece_and_round_trip(spark, pieces, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "Repeated row.",
        "Repeated row.",
        generate_text(1, 300),
        generate_text(2, 200_000),
        "ab" * 20_000,
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "token_ids", "n_tokens", "decoded_text"
    )
    decoded_df = pieces.decode(pieces.encode(docs))
    expected = [
        (ids := library.encode(text or ""), len(ids), text or "") for text in texts
    ]
    assert (
        collect_by_id(decoded_df, "token_ids", "n_tokens", "decoded_text") == expected
    )
    assert_extra_columns_preserved(decoded_df)
    assert physical_plan(decoded_df).count("Exchange") == physical_plan(docs).count(
        "Exchange"
    )


def test_round_trip_check_fails_only_for_literal_whitespace_marker(
    spark, pieces, library
):
    texts = [*EDGE_CASE_TEXTS, "the mark ▁ itself"]
    verified_df = pieces.encode_and_verify(
        with_conflicting_columns(corpus(spark, texts), "token_ids", "round_trip")
    )
    assert collect_by_id(verified_df, "token_ids") == [
        library.encode(text or "") for text in texts
    ]
    assert collect_by_id(verified_df, "round_trip") == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ]
    assert physical_plan(verified_df).count("verified_ids") == 1


def test_preserves_rows_with_null_or_duplicate_ids(spark, pieces, library):
    encoded_df = pieces.encode(corpus(spark, ["a", "b", "b"], ids=[None, 1, 1]))
    assert collect_by_id(encoded_df, "token_ids") == library.encode(["a", "b", "b"])


def test_empty_input_returns_no_rows(spark, pieces):
    assert pieces.decode(pieces.encode(corpus(spark, []))).collect() == []


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(max_size=40) | st.text("the ▁\r;.-=aeinor", max_size=60), max_size=8
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_small_index_and_cache_limits_do_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "INDEXED_CHARACTERS", 300)
    monkeypatch.setattr(words, "CACHED_WORDS", 50)
    codec = PieceCodec(PieceModel.load(tokenizer_path(PIECE_MODEL)))
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_decode_handles_control_unknown_and_invalid_ids(codec, library):
    word_id, lead_byte_id, space_byte_id = (
        library.piece_to_id(piece) for piece in ("▁a", "<0xE2>", "<0x20>")
    )
    in_vocab_ids = [
        [1, word_id, word_id, 2],
        [],
        [0, word_id],
        [space_byte_id, word_id],
        [word_id, lead_byte_id],
        [1],
    ]
    decoded = codec.decode(
        pa.array([*in_vocab_ids, None, [10**6, None]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [*map(library.decode, in_vocab_ids), "", library.decode([0, 0])]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(6))
def test_random_vocabularies_with_tied_scores_match_sentencepiece(
    tmp_path, model_type, seed
):
    rng = random.Random(seed)
    random_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    ]
    scores = {piece: -rng.randint(1, 6) for piece in [*"▁abc", *random_pieces]}
    path = write_model(
        tmp_path / "made-up.model", scores, model_type, trims_spaces=seed % 2 == 1
    )
    texts = [
        "".join(rng.choices("aaabbbcc  ?", k=rng.randint(0, 60))) for _ in range(200)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert (
        PieceCodec(PieceModel.load(path)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_cross_word_pieces_and_unsupported_model_types(tmp_path):
    with pytest.raises(ValueError, match="span words"):
        PieceModel.load(
            write_model(tmp_path / "phrases.model", {"a": -1, "▁": -1, "a▁a": -1}, 1)
        )
    with pytest.raises(ValueError, match="not a unigram or BPE"):
        PieceModel.load(write_model(tmp_path / "characters.model", {"a": -1}, 4))
