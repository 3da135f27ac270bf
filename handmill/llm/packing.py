"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from handmill.functions.columns import named_exprs
from handmill.llm.blocks import block_slices, list_offsets, small_arrow_batches
from handmill.llm.token_ids import TokenEncoder
from handmill.shipping import ship_package
from handmill.storage.scratch import materialize

ID_BYTES = 4

_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, token_ids binary, is_leftover boolean"""
_PIECE_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        *((name, pa.int64()) for name in ("sequence_id", "offset")),
        ("token_ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)
# A sequence id encodes a partition or merge group id, a merged-leftovers flag bit, and a counter.
_TASK_SHIFT = 32
_MERGED_FLAG = 1 << (_TASK_SHIFT - 1)
_BINS_PER_MERGE = 128
_BINS_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing."""

    sequence_length: int = 4096
    # Token id appended to each document.
    end_id: int = 2
    open_windows: int = 64
    # A bin that must close with more free space than this is first filled by splitting a document.
    max_padding: int = 16


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        rest = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=rest
        )


@dataclass
class SequenceBin:
    """A bin holding the pieces and remaining capacity of one sequence."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill_from(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, rest = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= head.length
        return rest


def pack_documents(
    docs: DataFrame, tokenizer_path: str, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position in a sequence.

    The columns are `doc_id`, `start` (the token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (contiguous from 0) and `token_ids` (little-endian
    uint32). Every token belongs to exactly one piece: a null or empty text produces only the end
    token, duplicate rows are each packed, and a null `doc_id` stays null. Empty input returns no
    rows, and other columns are ignored.

    Each task streams its partition, holding only its open bins in memory. Only underfilled bins are
    shuffled, to be merged in groups of about a hundred. At most one sequence per merge group thus
    needs more padding than `max_padding`. The placement depends on the input partitioning.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(TokenEncoder(tokenizer_path))
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text")
    # Materialize so that a task's sequences and leftovers come from the same task attempt.
    with small_arrow_batches(spark):
        pack = partial(_pack_partition, encoder, rules)
        pieces = materialize(texts.mapInArrow(pack, _PIECE_SCHEMA))
    leftovers = pieces.where("is_leftover")
    num_groups = leftovers.where("offset = 0").count() // _BINS_PER_MERGE + 1
    grouped = leftovers.groupBy(
        *named_exprs(merge_group=f"pmod(xxhash64(sequence_id), {num_groups})")
    )
    merged = grouped.applyInArrow(
        lambda key, table: _repack_leftovers(rules, key[0].as_py(), table),
        _PIECE_SCHEMA,
    )
    return pieces.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, rules: PackingConfig = PackingConfig(), padding_id: int = 0
) -> DataFrame:
    """Build one row per sequence: `n_tokens`, `piece_lengths` for attention masks, padded ids."""
    padding = f"string(X'{padding_id.to_bytes(ID_BYTES, 'little').hex()}')"
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, length, string(token_ids) AS ids)))"
    )
    padded = f"concat_ws('', pieces.ids, repeat({padding}, {rules.sequence_length} - n_tokens))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*named_exprs(pieces=sorted_pieces, n_tokens="sum(length)"))
        .select(
            "sequence_id",
            "n_tokens",
            *named_exprs(piece_lengths="pieces.length", token_ids=f"binary({padded})"),
        )
    )


def pack_best_fit(
    pieces: Iterable[Piece], rules: PackingConfig
) -> Iterator[SequenceBin]:
    """Pack pieces by best fit, yielding bins as they close and finally those still open.

    A piece goes to the open bin with the least free space that can hold it. If there is none and
    the open-bin limit is reached, the fullest bin is closed.
    """
    get_free_space = attrgetter("room")
    open_bins: list[SequenceBin] = []
    for piece in pieces:
        while piece.length:
            best_index = bisect_left(open_bins, piece.length, key=get_free_space)
            if best_index < len(open_bins):
                sequence_bin = open_bins.pop(best_index)
            elif (
                len(open_bins) < rules.open_windows
                or piece.length >= rules.sequence_length
            ):
                sequence_bin = SequenceBin(rules.sequence_length)
            elif open_bins[0].room > rules.max_padding:
                sequence_bin = open_bins.pop(0)
            else:
                yield open_bins.pop(0)
                continue
            piece = sequence_bin.fill_from(piece)
            if sequence_bin.room:
                insort(open_bins, sequence_bin, key=get_free_space)
            else:
                yield sequence_bin
    yield from open_bins


def _pack_partition(
    encoder: Broadcast, rules: PackingConfig, docs: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << _TASK_SHIFT
    return _to_record_batches(
        pack_best_fit(_tokenize_documents(encoder, rules, docs), rules), first_id, rules
    )


def _tokenize_documents(
    encoder: Broadcast, rules: PackingConfig, docs: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = rules.end_id.to_bytes(ID_BYTES, "little")
    for batch in docs:
        for row_slice in block_slices(batch["text"]):
            encoded = encoder.value.encode(batch["text"][row_slice])
            all_ids = encoded.flatten().to_numpy().astype("<u4")
            offsets = list_offsets(encoded).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                ids = memoryview(all_ids[start:stop].tobytes() + end_token)
                yield Piece(doc_id, 0, stop - start + 1, ids)


def _repack_leftovers(
    rules: PackingConfig, group_id: int, leftovers: pa.Table
) -> pa.Table:
    """Repack leftovers by best-fit decreasing, then merge any underfilled bins sequentially."""
    longest_first = leftovers.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    pieces = (
        Piece(
            row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["token_ids"])
        )
        for row in longest_first.to_pylist()
    )
    filled_bins, remaining_pieces = [], []
    for sequence_bin in pack_best_fit(pieces, rules):
        if sequence_bin.room > rules.max_padding:
            remaining_pieces += sequence_bin.pieces
        else:
            filled_bins.append(sequence_bin)
    bins = [
        *filled_bins,
        *pack_best_fit(remaining_pieces, replace(rules, open_windows=1)),
    ]
    batches = _to_record_batches(bins, (group_id << _TASK_SHIFT) + _MERGED_FLAG, rules)
    return pa.Table.from_batches(batches, _PIECE_ARROW_SCHEMA)


def _to_record_batches(
    bins: Iterable[SequenceBin], first_id: int, rules: PackingConfig
) -> Iterator[pa.RecordBatch]:
    for numbered_bins in batched(enumerate(bins, first_id), _BINS_PER_BATCH):
        rows = []
        for sequence_id, sequence_bin in numbered_bins:
            offset = 0
            is_leftover = sequence_bin.room > rules.max_padding
            for piece in sequence_bin.pieces:
                doc_fields = (piece.doc_id, piece.start, piece.length, piece.doc_tokens)
                # Copy to bytes because PyArrow never releases a memoryview that it has converted.
                rows.append(
                    (*doc_fields, sequence_id, offset, bytes(piece.ids), is_leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_ARROW_SCHEMA)
