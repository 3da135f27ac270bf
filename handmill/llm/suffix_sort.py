"""Build a per-task suffix array by bucket-pointer refinement and find duplicate windows.

The algorithm is from Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array
Construction", 2007. Symbols in `data` are bytes or 64-bit codes; positions and lengths are
measured in symbols.
"""

import numpy as np

GRAM_BYTES = 8

# Each batch of buckets is fully refined before the next, so later batches reuse earlier work.
_NUM_BATCHES = 32


def packed_gram_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each position as a big-endian uint64, preserving their sort order."""
    return np.ndarray(
        len(data) - _gram_length(data) + 1, ">u8", data, strides=(data.itemsize,)
    )


def _gram_length(data: np.ndarray) -> int:
    return GRAM_BYTES // data.itemsize


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `data`, sorted by at least the first `depth` symbols.

    Suffixes are first bucketed by leading gram, and each points to its bucket's first slot. A
    bucket with a common prefix of n symbols is split by the pointers n positions ahead. Pointers
    are updated immediately, and each split extends the sorted prefix by the prefix length of the
    referenced bucket.
    """
    size, gram_len = len(data), _gram_length(data)
    grams = packed_gram_view(
        np.concatenate([data, np.zeros(gram_len - 1, data.dtype)])
    ).astype(np.uint64)
    suffix_array = np.argsort(grams)
    # Positions past the end are singleton buckets that sort before all others.
    pointers = np.concatenate(
        [np.empty(size, np.int32), -1 - np.arange(depth, dtype=np.int32)]
    )
    prefix_lengths = np.full(size + depth, gram_len, np.int32)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket per run of equal keys and return the slots that still need sorting."""
        suffixes = suffix_array[slots]
        is_boundary = np.ones(len(slots) + 1, bool)
        is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
        pointers[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        return slots[~is_singleton & (prefix_lengths[suffixes] < depth)]

    unsorted = split_buckets(np.arange(size), grams[suffix_array])
    batch_starts = pointers[
        suffix_array[unsorted[:: len(unsorted) // _NUM_BATCHES + 1]]
    ]
    for slots in np.split(unsorted, np.searchsorted(unsorted, batch_starts)):
        while len(slots):
            suffixes = suffix_array[slots]
            offsets = prefix_lengths[suffixes]
            lookahead = suffixes + offsets
            keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[lookahead]
            prefix_lengths[suffixes] = offsets + prefix_lengths[lookahead]
            # Most buckets don't split, and a stable sort is nearly linear on mostly sorted keys.
            key_order = np.argsort(keys, kind="stable")
            suffix_array[slots] = suffixes[key_order]
            slots = split_buckets(slots, keys[key_order])
    return suffix_array


def find_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of duplicate windows among those marked by `is_start`."""
    suffix_array = sort_suffixes(data, length)
    suffix_array = suffix_array[is_start[suffix_array]]
    # Equal windows are now adjacent. A reused pointer can split a bucket on bytes beyond the
    # window, so compare adjacent suffixes by content rather than by bucket.
    left, right = suffix_array[:-1], suffix_array[1:]
    grams = packed_gram_view(data).astype(np.uint64)
    gram_len = _gram_length(data)
    for offset in [length - gram_len, *range(0, length - gram_len, gram_len)]:
        is_equal = grams[left + offset] == grams[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return np.flatnonzero(is_repeated)
