"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import pyarrow as pa

from handmill.llm.blocks import block_slices, list_offsets

ID_LISTS = pa.list_(pa.int32())

_ENCODE_BATCH_BYTES = 1 << 16


class WordCache:
    """Caches token ids for up to `capacity` words; overflow keeps the oldest `capacity // 2`."""

    def __init__(self, capacity: int = 250_000):
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LISTS)

    def encode(
        self, word_lists: pa.ListArray, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word list, calling `encode_words` only on cache misses."""
        # Arrow's allocator would otherwise retain the peak memory used by earlier blocks.
        pa.default_memory_pool().release_unused()
        num_cached = len(self._words)
        words = word_lists.flatten().cast(pa.binary())
        # Dictionary values are in order of first appearance, so new words follow cached ones.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        blocks = block_slices(new_words, _ENCODE_BATCH_BYTES)
        ids = pa.concat_arrays(
            [self._ids, *(encode_words(new_words[rows]) for rows in blocks)]
        )
        num_retained = len(ids) if len(ids) <= self._capacity else self._capacity // 2
        self._words, self._ids = (
            dict_encoded.dictionary[:num_retained],
            ids[:num_retained],
        )

        per_word_ids = ids.take(dict_encoded.indices[num_cached:])
        offsets = list_offsets(per_word_ids)[list_offsets(word_lists)]
        return pa.ListArray.from_arrays(offsets, per_word_ids.flatten())
