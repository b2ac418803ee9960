"""Tests that lattice encoding matches the ``sentencepiece`` library and decodes back to the original text."""

from __future__ import annotations

import struct
from itertools import product
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from changeledger.llm.inputs import PIECE_MODEL, get_tokenizer_path
from changeledger.llm.piece_model import load_piece_model
from changeledger.llm.pieces import decode_pieces, encode_pieces
from changeledger.llm.queries import piece_round_trip
from tests.comparing import to_multiset, index_by_key, collect_records
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
)

# Piece type enum values used in SentencePiece model files.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


def build_unigram_model(
    scores: dict[str, float], squeezes_spaces: bool = False
) -> bytes:
    """Build a protobuf-encoded unigram model with byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, UNKNOWN), *((f"<0x{n:02X}>", 0, BYTE) for n in range(256))]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    serialized_pieces = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in pieces
    ]
    byte_fallback = b"\x98\x02\x01"
    normalizer = bytes([32, squeezes_spaces])
    return (
        b"".join(encode_field(1, piece) for piece in serialized_pieces)
        + encode_field(2, byte_fallback)
        + encode_field(3, normalizer)
    )


def test_sample_encoding_matches_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = {
        row["doc_id"]: (library.encode(row["text"]), True)
        for row in read_rows(data_dir, "documents")
    }
    assert (
        index_by_key(piece_round_trip(spark, data_dir), "doc_id", "ids", "round_trips")
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000])
def test_encodes_ties_whitespace_and_special_characters_at_any_broadcast_size(
    spark, model, library, broadcast_bytes
):
    rng = Random(broadcast_bytes)
    pieces = model.pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(200)]
    texts += ["".join(rng.choices("aab =-\r\n▁😀\x00é", k=30)) for _ in range(100)]
    texts += [char * length + "b" for char, length in product(" a=.", range(1, 40))] + [
        "<s> <0x41> </s>"
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts), model, broadcast_bytes
    )
    assert index_by_key(encoded_df, "doc_id", "ids") == dict(
        enumerate(library.encode(texts))
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = Random(0)
    stems = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in ["▁", *stems, *(f"▁{stem}" for stem in stems[:12])]
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    reference = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    texts = ["".join(rng.choices("abcabc é", k=25)) for _ in range(100)]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts),
        load_piece_model(str(tmp_path / "unigram.model")),
    )
    # Compare sorted IDs: permutations of the same pieces have equal scores, so rounding breaks the tie.
    for row in collect_records(encoded_df):
        assert (sorted(row["ids"]), reference.decode(row["ids"])) == (
            sorted(reference.encode(row["text"])),
            row["text"],
        )


def test_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        build_unigram_model({"a": -1.5}, squeezes_spaces=True)
    )
    with pytest.raises(ValueError, match="not lossless"):
        load_piece_model(str(tmp_path / "lossy.model"))


def test_edge_case_rows_and_conflicting_columns_round_trip(spark, model):
    edge_case_df = create_df(spark, "documents", make_edge_case_documents())
    decoded = decode_pieces(
        encode_pieces(add_conflicting_columns(edge_case_df), model), model
    ).toArrow()
    assert to_multiset(decoded, "doc_id", "decoded_text") == to_multiset(
        edge_case_df.fillna("", "text"), "doc_id", "text"
    )
    assert set(to_multiset(decoded, "key", "rare", "c`d")) == {("extra",) * 3}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_no_tokens(spark, model, texts):
    assert [
        row["ids"]
        for row in collect_records(
            encode_pieces(create_documents_df(spark, texts), model)
        )
    ] == [[] for _ in texts]


def test_decodes_control_tokens_partial_utf8_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = model.first_byte_id + 0xE4
    rows = [
        ([1, *hello_ids, 2],),
        ([*hello_ids, lead_byte_id],),
        ([*hello_ids, -1, None, 10**6],),
        (None,),
    ]
    decoded_df = decode_pieces(spark.createDataFrame(rows, "ids array<int>"), model)
    assert [row["decoded_text"] for row in collect_records(decoded_df)] == [
        "Hello",
        "Hello�",
        "Hello" + " ⁇ " * 3,
        None,
    ]
