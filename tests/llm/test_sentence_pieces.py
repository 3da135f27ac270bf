"""Test the trie against brute force, Viterbi against SentencePiece, and encoding round trips."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from handmill.llm.double_array import DoubleArrayTrie
from handmill.llm.inputs import get_tokenizer_path
from handmill.llm.jobs import PIECE_MODEL, sentence_piece_ids
from handmill.llm.sentence_pieces import decode_pieces, encode_pieces
from handmill.llm.unigram import UnigramModel
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

NORMAL, UNKNOWN, BYTE = 1, 2, 6
SCORES = {
    "▁": -2.5,
    "▁▁": -3.25,
    "a": -2.0,
    "b": -3.0,
    "é": -4.0,
    "ab": -4.125,
    "ba": -2.0625,
}
SCORES |= {"▁a": -4.75, "aba": -5.5, "▁bab": -6.5, "aç": -9.0}


def build_unigram_model_proto() -> bytes:
    """Serialize `SCORES` as a unigram model protobuf with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [(text, score, NORMAL) for text, score in SCORES.items()]
    serialized_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        serialized_pieces
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@pytest.fixture(scope="module")
def small_models(tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(build_unigram_model_proto())
    return UnigramModel.from_file(str(path)), SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(get_tokenizer_path(PIECE_MODEL))


@settings(deadline=None)
@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ", min_size=1))
def test_trie_finds_all_key_occurrences(keys, text):
    key_to_id = {key.encode(): i for i, key in enumerate(keys)}
    raw = text.encode()
    matches_by_length = DoubleArrayTrie.of(key_to_id).matches(
        np.frombuffer(raw, np.uint8), np.full(len(raw), len(raw))
    )
    assert {match for matches in matches_by_length for match in zip(*matches)} == {
        (start, start + len(key), key_id)
        for key, key_id in key_to_id.items()
        for start in range(len(raw))
        if raw.startswith(key, start)
    }


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("aab b éç\n", max_size=30), min_size=1))
def test_unigram_ids_match_sentencepiece(small_models, texts):
    unigram_model, reference_model = small_models
    assert unigram_model.encode(pa.array(texts)).to_pylist() == reference_model.encode(
        texts
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁<s>a\n"), min_size=1))
def test_encode_decode_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_edge_case_and_long_documents_round_trip_without_shuffle(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x", prose(0, 200_000), "a" * 20_000]
    encoded_df = encode_pieces(
        add_conflicting_columns(make_corpus(spark, texts), "piece_ids", "n_pieces"),
        model,
    )
    rows = decode_pieces(encoded_df, model).collect()
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
    assert [row.n_pieces for row in rows[:2]] == [0, 0] and rows[5].n_byte_pieces > 0
    reference_model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert reference_model.id_to_piece(rows[4].piece_ids) == ["▁two", "▁words"]
    assert reference_model.decode(rows[7].piece_ids) == texts[7]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decoding_skips_nulls_and_control_pieces_and_replaces_invalid_utf8(
    spark, model
):
    lead_byte_id, letter_id = (int(model.byte_ids[byte]) for byte in b"\xc3a")
    id_lists = [(None,), ([1, None, letter_id, 2],), ([lead_byte_id],)]
    encoded_df = spark.createDataFrame(id_lists, "piece_ids array<int>")
    assert [row.text for row in decode_pieces(encoded_df, model).collect()] == [
        "",
        "a",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert encode_pieces(make_corpus(spark, []), model).collect() == []


def test_job_round_trips_every_document(spark, tiny_dir):
    assert set(
        collect_sorted_rows(sentence_piece_ids(spark, tiny_dir), "round_trip")
    ) == {(True,)}
