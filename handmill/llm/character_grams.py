"""Character n-gram extraction and Kneser-Ney models backed by sorted hash arrays."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from handmill.llm.blocks import lengths_to_offsets

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character."""

    # One row of code points per distinct n-gram.
    distinct: np.ndarray
    # Each n-gram's index into `distinct`, in text order, and each text's start offset in `rows`.
    rows: np.ndarray
    offsets: np.ndarray


@cache
def alphabet() -> np.ndarray:
    """Build a code point lookup that lowercases letters, keeps marks and maps the rest to space."""

    def normalise(char: str) -> int:
        return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE

    return np.fromiter(map(normalise, map(chr, range(sys.maxunicode + 1))), np.uint32)


def extract_ngrams(texts: Sequence[str], order: int) -> NGrams:
    """Extract at least one n-gram per text, with words normalised and bounded by single spaces."""
    padding = np.full(order - 1, _SPACE, np.uint32)
    parts = []
    for text in texts:
        code_points = alphabet()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
        in_word = code_points != _SPACE
        single_spaced = code_points[1:][in_word[1:] | in_word[:-1]]
        parts += [padding, single_spaced if len(single_spaced) else code_points[:1]]
    is_text = np.repeat(np.arange(len(parts)) % 2 == 1, [len(part) for part in parts])
    windows = sliding_window_view(np.concatenate(parts), order)
    positions = np.flatnonzero(is_text[order - 1 :])

    encoded = pa.array(hash_rows(windows)[positions]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    distinct_positions = np.empty(len(encoded.dictionary), np.int64)
    distinct_positions[indices] = positions
    return NGrams(
        windows[distinct_positions],
        indices,
        lengths_to_offsets([len(part) for part in parts[1::2]]),
    )


def hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row, ignoring trailing zeros."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T[::-1]:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by short strings, stored as parallel arrays sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[str], values: np.ndarray) -> "HashArray":
        """Build a table from at least one key. Duplicate keys must have the same value."""
        code_points = np.array(keys, str).view(np.uint32).reshape(len(keys), -1)
        hashes, indices = np.unique(hash_rows(code_points), return_index=True)
        return cls(hashes, values[indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning `default` where it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNeyModel:
    """An interpolated model with discounted probabilities `shares` and backoff weights `leftovers`.

    P(c | context) = shares[context + c] + leftovers[context] * P(c | context[1:]).
    """

    shares: HashArray
    leftovers: HashArray
    alphabet_size: int

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / self.alphabet_size)
        for start in reversed(range(ngrams.shape[1])):
            discounted_probs = self.shares.get(hash_rows(ngrams[:, start:]), 0.0)
            backoff_weights = self.leftovers.get(hash_rows(ngrams[:, start:-1]), 1.0)
            probs = discounted_probs + backoff_weights * probs
        return probs

    def cross_entropies(self, ngrams: NGrams) -> np.ndarray:
        """Return the cross-entropy of each text in bits per character."""
        bits = -np.log2(self.probabilities(ngrams.distinct))
        return np.add.reduceat(bits[ngrams.rows], ngrams.offsets[:-1]) / np.diff(
            ngrams.offsets
        )
