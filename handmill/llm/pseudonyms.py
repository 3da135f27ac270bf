"""Replace PII with keyed, format-preserving pseudonyms."""

import re
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    map_values,
    struct,
    when,
)

from handmill.llm.blocks import block_udf
from handmill.llm.documents import with_struct_fields
from handmill.llm.feistel import FeistelCipher
from handmill.llm.personal_values import PII_TYPES

# Every PII value contains a digit or an at sign, and none spans multiple lines.
_PII_PREFILTER_PATTERN = "[0-9@]"
_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("pseudonyms", pa.map_(pa.string(), pa.int64()))]
)


def pseudonymise(docs: DataFrame, key: bytes, backwards: bool = False) -> DataFrame:
    """Replace PII in `text` and add the counts `n_pseudonyms` (total) and `pseudonyms` (by type).

    Card numbers, IBANs, SSNs, phone numbers, IPv4 addresses and dates are validated first, and
    invalid matches are left unchanged. Email local parts and access tokens are also replaced. For
    a given key, the mapping is one-to-one and deterministic across documents and runs, and needs
    no lookup table or shuffle. Set `backwards` to restore the original values.

    Null, empty and PII-free texts are unchanged. Long texts are scanned in full, duplicate rows get
    identical output, and an empty DataFrame returns no rows. Other columns are preserved, including
    nulls, unless they share a name with one of the two count columns.
    """
    pseudonymise_udf = block_udf(
        docs.sparkSession,
        partial(_pseudonymise_block, FeistelCipher(key, backwards)),
        "struct<text: string, pseudonyms: map<string, bigint>>",
    )
    # Prefilter in the JVM so texts that can't contain PII are never sent to Python workers.
    output = pseudonymise_udf(
        when(col("text").rlike(_PII_PREFILTER_PATTERN), col("text"))
    )
    total = aggregate(
        map_values(output["pseudonyms"]), expr("0L"), lambda acc, x: acc + x
    )
    result = struct(
        coalesce(output["text"], col("text")).alias("text"),
        total.alias("n_pseudonyms"),
        output["pseudonyms"].alias("pseudonyms"),
    )
    return with_struct_fields(docs, result)


def pseudonymise_line(line: str, cipher: FeistelCipher) -> tuple[str, Counter]:
    """Return the pseudonymised line and the number of replacements per PII type."""
    replacements = []
    mask = bytearray(len(line))
    for name, pii_type in PII_TYPES.items():
        for match in pii_type.pattern.finditer(line):
            start, stop = match.span(match.lastgroup or 0)
            if not any(mask[start:stop]) and (
                pseudonym := pii_type.pseudonym(line[start:stop], cipher)
            ):
                mask[start:stop] = b"\1" * (stop - start)
                replacements.append((start, stop, pseudonym, name))
    parts, offset = [], 0
    for start, stop, pseudonym, _ in sorted(replacements):
        parts += [line[offset:start], pseudonym]
        offset = stop
    return "".join([*parts, line[offset:]]), Counter(name for *_, name in replacements)


def _pseudonymise_block(cipher: FeistelCipher, texts: pa.Array) -> pa.StructArray:
    """Pseudonymise a block of texts. The output `text` is null if nothing was replaced."""
    results = []
    for text in texts.to_pylist():
        lines, counts = text.split("\n"), Counter()
        for i, line in enumerate(lines):
            if re.search(_PII_PREFILTER_PATTERN, line):
                lines[i], line_counts = pseudonymise_line(line, cipher)
                counts += line_counts
        results.append(("\n".join(lines) if counts else None, sorted(counts.items())))
    return pa.array(results, _RESULT_TYPE)
