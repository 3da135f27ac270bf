"""Encode each word as a fixed-width code so that byte windows correspond to word windows."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from handmill.llm.blocks import to_binary_array, list_offsets, lengths_to_offsets

CODE_BYTES = 8

_WORD = re.compile(r"(\S+)")


def encode_words(texts: pa.Array) -> pa.BinaryArray:
    """Split each text on Unicode whitespace and concatenate the 64-bit hashes of its words."""
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
    dict_encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab = dict_encoded.dictionary
    indices = dict_encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), "<u8"
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[indices]
    offsets = lengths_to_offsets(is_word)[list_offsets(tokens)]
    return to_binary_array(hashes[indices[is_word]], offsets * CODE_BYTES)


def locate_words(texts: pa.Array, code_spans: pa.ListArray) -> pa.ListArray:
    """Map spans of word codes to the corresponding byte spans in the original texts."""
    return pa.array(
        map(_to_char_spans, texts.to_pylist(), code_spans.to_pylist()), code_spans.type
    )


def _to_char_spans(
    text: str, code_spans: list[dict[str, int]]
) -> list[tuple[int, int]]:
    ends = np.cumsum([len(part.encode()) for part in _WORD.split(text)])
    starts, stops = ends[::2], ends[1::2]
    return [
        (starts[span["start"] // CODE_BYTES], stops[span["stop"] // CODE_BYTES - 1])
        for span in code_spans
    ]
