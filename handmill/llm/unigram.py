"""Batched unigram Viterbi encoding and decoding with a SentencePiece vocabulary."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from handmill.llm.blocks import (
    to_binary_array,
    to_byte_buffer,
    list_offsets,
    lengths_to_offsets,
)
from handmill.llm.double_array import DoubleArrayTrie
from handmill.llm.word_cache import WordCache

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_SPACE = ord(" ")
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


class UnigramModel:
    """Segments text into the pieces with the highest total log score.

    Text is not normalised. A space is prepended, and spaces match the whitespace marker in pieces.
    Out-of-vocabulary characters and literal whitespace markers in the input use byte fallback, so
    every text round-trips exactly.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        size: int,
    ) -> None:
        """Build a model from a mapping of id to (text, log score) and the 256 byte piece ids.

        Other ids below `size` are control pieces, which match no text and decode to nothing.
        """
        piece_bytes = {
            piece_id: text.replace(WHITESPACE_MARKER, " ").encode()
            for piece_id, (text, _) in pieces.items()
        }
        if any(b" " in text.lstrip(b" ") for text in piece_bytes.values()):
            raise ValueError("pieces that span several words are not supported")
        self._trie = DoubleArrayTrie.of(
            {text: piece_id for piece_id, text in piece_bytes.items()}
        )
        self.byte_ids = np.array(byte_ids, np.int32)

        self._scores = np.zeros(size)
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        is_lead_byte = np.arange(256) >> 6 != 0b10
        self._scores[self.byte_ids[is_lead_byte]] = (
            self._scores.min() - _FALLBACK_PENALTY
        )

        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(size)]
        )
        self._words = WordCache()

    @classmethod
    def from_file(cls, model_path: str) -> "UnigramModel":
        """Load the pieces and scores of a SentencePiece model with byte fallback.

        BPE models store integer merge ranks instead of log scores, so their pieces are assigned
        Zipf log probabilities in id order.
        """
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            dict(zip(ids, zip(model.id_to_piece(ids), scores))), byte_ids, len(model)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each non-null text. Empty text yields an empty list."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_byte_buffer(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.ListArray.from_arrays(
            bounds.searchsorted(offsets), to_binary_array(data, bounds)
        )
        return self._words.encode(words, self._encode_words)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = to_byte_buffer(self._spellings.take(id_lists.flatten()))
        texts = to_binary_array(data, offsets[list_offsets(id_lists)]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts], "str"
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        indices = np.arange(len(data), dtype=np.int32)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        edges = [
            (indices, indices + 1, self.byte_ids[data]),
            *self._trie.matches(data, word_ends),
        ]
        starts, stops, ids = map(np.concatenate, zip(*edges))
        path = _best_path(len(data), starts, stops, self._scores[ids])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[path], offsets), ids[path]
        )


def _best_path(
    size: int, starts: np.ndarray, stops: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edges of the Viterbi path from position 0 to `size`. Later edges win ties.

    Positions that no edge crosses split the lattice into independent segments, and each step
    advances all segments by one byte.
    """
    deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    is_boundary = np.cumsum(deltas) == 0
    segment_starts = np.maximum.accumulate(
        np.where(is_boundary, np.arange(size + 1), 0)
    )
    steps = stops - segment_starts[starts]
    edges_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max())), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for step_start, step_stop in pairwise(
        lengths_to_offsets(np.bincount(steps)).tolist()
    ):
        edges = edges_by_step[step_start:step_stop]
        sources, targets = starts[edges], stops[edges]
        path_scores = (
            np.where(is_boundary[sources], 0, best_scores[sources]) + scores[edges]
        )
        np.maximum.at(best_scores, targets, path_scores)
        is_best = path_scores == best_scores[targets]
        np.maximum.at(backpointers, targets[is_best], edges[is_best])

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]
