"""Executor-side steps of duplicate passage detection.

A window is the `length` bytes starting at some position in a text. A q-gram, where q is
`length - width + 1`, starts at each of its first `width` positions. The q-gram with the smallest
hash (the minimizer) determines the window's bucket, and its start position is the anchor. Equal
windows therefore share a bucket. Adjacent windows usually share an anchor too, and are shuffled
together as one run.

A text consists of symbols of `step` bytes (1 or 8), and windows are aligned to symbol boundaries.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from handmill.llm.blocks import block_slices, to_byte_buffer
from handmill.llm.suffix_sort import GRAM_BYTES, packed_gram_view, find_repeated_windows

# A run begins at byte `start`, `lead` bytes before its anchor. Its windows cover `size` bytes,
# which hash to `digest`. It represents `copies` consecutive identical runs ending at `stop`.
RUN_FIELDS = ("start", "stop", "lead", "size", "copies", "bucket", "digest")

# Maps raw text bytes to the symbols to search for duplicates.
TextEncoder = Callable[[pa.Array], pa.BinaryArray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WINDOWS_PER_BATCH = 1 << 18
_SPLIT_BATCH_SYMBOLS = 1 << 15
_SORT_CHUNK_SYMBOLS = 1 << 17


def cut_into_runs(
    length: int,
    width: int,
    step: int,
    docs: Iterable[pa.RecordBatch],
    spell: TextEncoder | None = None,
) -> Iterator[pa.RecordBatch]:
    """Explode each document into one row per run of windows, dropping the `bytes` column."""
    for batch in docs:
        for rows in block_slices(batch["bytes"]):
            block = batch[rows]
            texts = spell(block["bytes"]) if spell else block["bytes"]
            if run_chunks := list(_iter_runs(texts, length, width, step)):
                doc_indices, *fields = np.concatenate(run_chunks, axis=1)
                doc_metadata = block.drop_columns("bytes").take(doc_indices)
                names = [*doc_metadata.schema.names, *RUN_FIELDS]
                yield pa.RecordBatch.from_arrays(
                    [*doc_metadata.columns, *fields], names
                )


def find_repeats(
    length: int, step: int, runs: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows by suffix-sorting `runs`, which must be in bucket order."""
    for chunk in _rebatch_by_bucket(runs, _SORT_CHUNK_SYMBOLS * step):
        data, offsets = to_byte_buffer(chunk["bytes"])
        run_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets) // step)
        is_start = np.arange(0, len(data), step) + length <= offsets[1:][run_indices]
        positions = find_repeated_windows(
            data.view(f"u{step}"), is_start, length // step
        )
        first_positions = positions[np.diff(positions, prepend=-2) > 1]
        last_positions = positions[np.diff(positions, append=len(data) + 1) > 1]
        spans = chunk.drop_columns("bytes").take(run_indices[first_positions])
        shift = spans["start"].to_numpy() - offsets[run_indices[first_positions]]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": spans["doc_id"],
                "text_hash": spans["text_hash"],
                "start": first_positions * step + shift,
                "stop": last_positions * step + shift + length,
            }
        )


def _iter_runs(
    texts: pa.Array, length: int, width: int, step: int
) -> Iterator[np.ndarray]:
    """Yield run row indices and `RUN_FIELDS` per chunk (a few texts or part of a long one)."""
    data, offsets = to_byte_buffer(texts)
    for rows in block_slices(texts, _SPLIT_BATCH_SYMBOLS * step):
        end = int(offsets[rows.stop])
        for start in range(offsets[rows.start], end - length + 1, _WINDOWS_PER_BATCH):
            chunk = data[
                start : min(start + _WINDOWS_PER_BATCH + length - step, end)
            ].tobytes()
            yield _find_runs_in_chunk(chunk, offsets - start, length, width, step)


def _find_runs_in_chunk(
    chunk: bytes, offsets: np.ndarray, length: int, width: int, step: int
) -> np.ndarray:
    """Find the runs in a chunk of concatenated texts. `offsets` are relative to the chunk start."""
    anchors = _find_minimizers(chunk, length, width, step)
    is_boundary = _run_boundaries(anchors)
    # Windows that cross into the next text form separate runs, which are then dropped.
    is_boundary[
        (np.append(offsets, offsets - length + step) // step).clip(0, len(anchors))
    ] = True
    bounds = np.flatnonzero(is_boundary) * step
    starts = bounds[:-1]
    stops = bounds[1:] + length - step
    rows = np.searchsorted(offsets, starts, "right") - 1
    rows, starts, stops = np.stack([rows, starts, stops])[:, stops <= offsets[rows + 1]]
    sizes = stops - starts
    digests = _hash_spans(chunk, starts, stops)

    # Collapse consecutive identical runs: text with a short period produces one per period.
    is_boundary = (
        _run_boundaries(rows) | _run_boundaries(sizes) | _run_boundaries(digests)
    )
    first_runs = np.flatnonzero(is_boundary[:-1])
    last_runs = np.flatnonzero(is_boundary[1:])
    rows = rows[first_runs]
    starts = starts[first_runs]
    stops = stops[last_runs]
    anchors = anchors[starts // step]
    fields = {
        "start": starts - offsets[rows],
        "stop": stops - offsets[rows],
        "lead": anchors - starts,
        "size": sizes[first_runs],
        "copies": last_runs - first_runs + 1,
        "bucket": _hash_spans(chunk, anchors, anchors + length - width + step),
        "digest": digests[first_runs],
    }
    return np.stack([rows, *(fields[name] for name in RUN_FIELDS)])


def _find_minimizers(text: bytes, length: int, width: int, step: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among its first `width` (a power of 2).

    The hash covers the whole q-gram. With only a prefix hashed, q-grams that extend past a periodic
    region would tie with those inside it, and each period there would produce a distinct run.
    """
    grams = (
        packed_gram_view(np.frombuffer(text, np.uint8)).view("<u8")[::step]
        * _HASH_MULTIPLIER
    )
    prefix_sums = np.cumsum(grams)
    num_tail_grams = (length - width + step - GRAM_BYTES) // step
    hashes = prefix_sums[num_tail_grams:] - prefix_sums[:-num_tail_grams]
    hashes += grams[:-num_tail_grams] * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    hashes &= ~_LOW_32_BITS_MASK
    hashes |= np.arange(0, len(hashes) * step, step, dtype=np.uint64)
    for level in range((width // step).bit_length() - 1):
        hashes = np.minimum(hashes[: -(1 << level)], hashes[1 << level :])
    return (hashes & _LOW_32_BITS_MASK).view(np.int64)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between runs of equal values, including both ends."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def _hash_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), stops.tolist())
    hashes = [xxh3_64_intdigest(text[start:stop]) for start, stop in spans]
    return np.array(hashes, np.uint64).view(np.int64)


def _rebatch_by_bucket(
    runs: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch runs into chunks small enough to sort quickly, without splitting a bucket."""
    pending = []
    for batch in runs:
        for rows in block_slices(batch["bytes"], chunk_bytes):
            chunk = pa.concat_batches([*pending, batch[rows]])
            buckets = chunk["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            if last_bucket_start:
                yield chunk[:last_bucket_start]
            pending = [chunk[last_bucket_start:]]
    yield from pending
