"""Tests for best-fit sequence packing and for reconstructing documents from packed output."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from handmill.llm.inputs import get_tokenizer_path
from handmill.llm.jobs import PACKING_VOCABULARY, packing_plan
from handmill.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from handmill.llm.token_ids import TokenEncoder
from handmill.llm.word_cache import WordCache
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TokenEncoder(path), Tokenizer.from_file(path)


def fit(lengths, **options):
    pieces = [
        Piece(None, 0, length, memoryview(bytes(4 * length))) for length in lengths
    ]
    windows = pack_best_fit(pieces, PackingConfig(sequence_length=10, **options))
    return [[piece.length for piece in window.pieces] for window in windows]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def test_selects_best_fit_window_and_closes_fullest():
    assert fit([5, 7, 2, 6, 5, 23], open_windows=2, max_padding=9) == [
        [7, 2],
        [5, 5],
        [10],
        [10],
        [6, 3],
    ]


def test_splits_piece_to_avoid_exceeding_max_padding():
    assert fit([7, 6, 5], open_windows=2, max_padding=1) == [[7, 3], [6, 2]]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aS's Σİ1é́.\t\n\x1c\x85 <|>"), min_size=1))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    texts = [*texts, "a<|endoftext|>b"]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_character_and_vocabulary_encodings_match_reference_tokenizer():
    path = get_tokenizer_path(PACKING_VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(path)
    characters = map(chr, [*range(0x2100), *range(0x4E00, 0x4F00)])
    texts = [f"a{character}'S {character * 2}." for character in characters]
    texts += [token.removesuffix("</w>") for token in reference_tokenizer.get_vocab()]
    expected = [encoding.ids for encoding in reference_tokenizer.encode_batch(texts)]
    assert TokenEncoder(path).encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_encodes_correctly_after_eviction():
    def encode_as_bytes(words):
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(capacity=4)
    for seed in range(20):
        words = prose(seed, seed % 7, "ab").encode().split()
        encoded = cache.encode(
            pa.array([words, []], pa.list_(pa.binary())), encode_as_bytes
        )
        assert encoded.to_pylist() == [list(b"".join(words)), []]


def test_packs_every_token_exactly_once_with_bounded_padding(spark):
    path = get_tokenizer_path(PACKING_VOCABULARY)
    texts = [
        *(prose(i, i * 7 % 90) for i in range(400)),
        *EDGE_CASE_TEXTS,
        prose(-1, 30_000),
    ]
    config = PackingConfig(sequence_length=256, open_windows=8, max_padding=4)
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts), "start", "offset", "sequence_id"
    )
    pieces_df = pack_documents(docs_df, path, config)

    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
        pieces_by_sequence[piece.sequence_id].append(piece)
    tokenizer = Tokenizer.from_file(path)
    assert tokens_by_doc == dict(
        enumerate([*tokenizer.encode(text or "").ids, 2] for text in texts)
    )

    sequences = assemble_sequences(pieces_df, config, padding_id=300).collect()
    assert sum(sequence.n_tokens < 256 - 4 for sequence in sequences) <= 1
    for sequence in sequences:
        sequence_pieces = sorted(
            pieces_by_sequence[sequence.sequence_id], key=lambda piece: piece.offset
        )
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(sequence.piece_lengths),
        ][:-1]
        assert all(
            piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
            for piece in sequence_pieces
        )
        unpadded_ids = unpack_token_ids(
            b"".join(piece.token_ids for piece in sequence_pieces)
        )
        assert unpack_token_ids(sequence.token_ids) == unpadded_ids + [300] * (
            256 - len(unpadded_ids)
        )
        assert len(unpadded_ids) == sequence.n_tokens <= 256


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    docs_df = make_corpus(spark, ["two words", "two words", None], [5, 5, None])
    pieces_df = pack_documents(docs_df, get_tokenizer_path(PACKING_VOCABULARY))
    assert collect_sorted_rows(pieces_df, "doc_id", "length", "offset") == [
        (None, 1, 6),
        (5, 3, 0),
        (5, 3, 3),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        pack_documents(
            make_corpus(spark, []), get_tokenizer_path(PACKING_VOCABULARY)
        ).collect()
        == []
    )


def test_job_padding_is_below_one_percent(spark, small_dir):
    plan_df = packing_plan(spark, small_dir)
    num_tokens, num_sequences = plan_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert 0.99 < num_tokens / (4096 * num_sequences) <= 1
