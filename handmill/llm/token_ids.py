"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from handmill.llm.blocks import block_slices
from handmill.llm.word_cache import ID_LISTS, WordCache
from handmill.llm.word_end_bpe import PLAIN_WORD, WordEndBpe

# `tokenizers` uses about 100 times the input size in memory while encoding.
_ENCODE_BATCH_BYTES = 1 << 16
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 words. "


class TokenEncoder:
    """Encodes texts without adding special tokens. An instance is the size of its vocabulary file.

    If the tokenizer discards whitespace, a word's ids don't depend on its position, so each
    distinct word is encoded once and cached. Otherwise, texts are encoded in full.
    """

    def __init__(self, tokenizer_path: str):
        self._config = Path(tokenizer_path).read_bytes()
        full_text_ids = self._encode_each(pa.array([_SPACING_PROBE])).flatten()
        per_word_ids = self._encode_each(pa.array(_SPACING_PROBE.split())).flatten()
        self._words = WordCache() if full_text_ids.equals(per_word_ids) else None
        config = json.loads(self._config)
        self._plain_words = WordEndBpe(config) if WordEndBpe.suits(config) else None
        # Tasks rebuild the tokenizer lazily if a word can't use the plain-word fast path.
        del self._tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if self._words is None:
            return self._encode_each(texts)
        return self._words.encode(pc.ascii_split_whitespace(texts), self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self._plain_words is None:
            return self._encode_each(words)
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._plain_words.encode(words.filter(is_plain))
        fallback_ids = self._encode_each(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = [pa.array([], ID_LISTS)]
        for rows in block_slices(texts, _ENCODE_BATCH_BYTES):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(pa.array([encoding.ids for encoding in encodings], ID_LISTS))
        return pa.concat_arrays(encoded)
