"""Count a document's tokens per section or field by encoding its full text once.

Tokens merge across section boundaries, so encoding sections separately would count tokens that the
model never sees. Instead, each token's character span is joined to the section spans. Both are
sorted within a document, so the join is a binary search inside the encoding task and tokens are
never shuffled.
"""

import base64
from collections.abc import Sequence
from enum import Enum
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    nvl,
    regexp_extract_all,
    transform,
)

from handmill.llm.blocks import (
    block_udf,
    to_byte_buffer,
    list_offsets,
    lengths_to_offsets,
)
from handmill.llm.documents import with_struct_fields

# Pre-tokenization pattern for byte-level BPE. The regex engine overflows its stack on a million
# consecutive spaces, so they are matched 100,000 at a time.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

_SENTENCE_PATTERN = r"(?!\z)[^.!?\n]*+[.!?]*+\s*+"
_COUNTS = """
    n_tokens bigint, crossing_tokens bigint, unattributed_tokens bigint,
    section_tokens array<bigint>"""
_BLOCK_BYTES = 1 << 20


class BoundaryRule(Enum):
    """Rule for assigning a token that spans multiple sections."""

    FIRST_CHARACTER = "the section of its first character"
    LAST_CHARACTER = "the section of its last character"
    MOST_CHARACTERS = (
        "the section with most of its characters; on a tie, the earliest of those"
    )


class SpanEncoder:
    """Computes the character spans of byte-level BPE tokens."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(ranks_path).name,
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token stops and text offsets within the concatenated texts.

        All three are in code points. A token containing part of a multi-byte character is treated
        as covering that character.
        """
        encode = partial(self._encoding.encode_to_numpy, disallowed_special=())
        ids = [encode(text) for text in texts.to_pylist()]
        bounds = lengths_to_offsets(self._token_bytes[np.concatenate(ids)])
        data, offsets = to_byte_buffer(texts)
        char_offsets = lengths_to_offsets(data >> 6 != 0b10)
        return (
            char_offsets[bounds[:-1] + 1] - 1,
            char_offsets[bounds[1:]],
            char_offsets[offsets],
        )


def count_section_tokens(
    docs: DataFrame,
    encoder: SpanEncoder,
    rule: BoundaryRule = BoundaryRule.MOST_CHARACTERS,
) -> DataFrame:
    """Add `n_tokens`, `crossing_tokens`, `unattributed_tokens` and `section_tokens`.

    `section_chars` lists the lengths, in code points, of consecutive sections of `text`, and
    `section_tokens` holds one count per section. Every token is counted once: `rule` assigns tokens
    that cross a boundary, and tokens assigned past the last section are unattributed. A null list
    is treated as empty, a null or negative length as 0, and sections are clipped to the text.

    Null or empty text has no tokens, and long text is encoded in full. Duplicate rows are
    preserved, and an empty DataFrame returns no rows. Existing columns are kept unless an added
    column has the same name.
    """
    spark = docs.sparkSession
    count_block = partial(_count_block, spark.sparkContext.broadcast(encoder), rule)
    count_udf = block_udf(spark, count_block, _COUNTS, _BLOCK_BYTES)
    return with_struct_fields(docs, count_udf("text", "section_chars"))


def with_sentence_sections(docs: DataFrame) -> DataFrame:
    """Add `section_chars` for the sentences and lines of `text`, including trailing whitespace."""
    sentences = regexp_extract_all(nvl("text", lit("")), lit(_SENTENCE_PATTERN), 0)
    return docs.withColumn("section_chars", transform(sentences, length))


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate `fields` into `text` and add their lengths as `section_chars`.

    Null fields are treated as empty, and each separator counts towards the preceding field.
    """
    parts: list[Column] = [nvl(name, lit("")) for name in fields]
    parts[:-1] = [concat(part, lit(separator)) for part in parts[:-1]]
    return df.withColumns(
        {"text": concat(*parts), "section_chars": array(*map(length, parts))}
    )


def _count_block(
    encoder: Broadcast, rule: BoundaryRule, texts: pa.Array, section_chars: pa.ListArray
) -> pa.StructArray:
    starts, stops, text_offsets = encoder.value.spans(texts)
    bounds, remainder_indices = _section_boundaries(section_chars, text_offsets)
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, stops, "left") - 1
    crossing = np.flatnonzero(first != last)

    assigned_sections = last if rule is BoundaryRule.LAST_CHARACTER else first
    if rule is BoundaryRule.MOST_CHARACTERS:
        assigned_sections[crossing] = _max_overlap_sections(
            bounds, starts[crossing], stops[crossing], first[crossing], last[crossing]
        )
    counts = np.bincount(assigned_sections, minlength=len(bounds) - 1)
    fields = {
        "n_tokens": np.diff(np.searchsorted(starts, text_offsets)),
        "crossing_tokens": np.diff(np.searchsorted(starts[crossing], text_offsets)),
        "unattributed_tokens": counts[remainder_indices],
        "section_tokens": pa.ListArray.from_arrays(
            list_offsets(section_chars), np.delete(counts, remainder_indices)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _section_boundaries(
    section_chars: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return section boundaries, including a remainder per text, and the remainders' indices."""
    offsets = list_offsets(section_chars)
    rows = np.repeat(np.arange(len(section_chars)), np.diff(offsets))
    cum_chars = lengths_to_offsets(
        section_chars.flatten().fill_null(0).to_numpy().clip(0, text_offsets[-1])
    )
    ends = text_offsets[rows] + cum_chars[1:] - cum_chars[offsets[rows]]
    ends = np.insert(
        np.minimum(ends, text_offsets[rows + 1]), offsets[1:], text_offsets[1:]
    )
    return np.concatenate([[0], ends]), offsets[1:] + np.arange(len(section_chars))


def _max_overlap_sections(
    bounds: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """For each span, return the section from `first` to `last` with the largest overlap."""
    offsets = lengths_to_offsets(last - first + 1)
    span_indices = np.repeat(np.arange(len(starts)), np.diff(offsets))
    sections = (
        first[span_indices] + np.arange(len(span_indices)) - offsets[span_indices]
    )
    overlaps = np.minimum(stops[span_indices], bounds[sections + 1]) - np.maximum(
        starts[span_indices], bounds[sections]
    )
    return sections[np.lexsort((-overlaps, span_indices))[offsets[:-1]]]
