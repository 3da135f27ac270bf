"""Group near-duplicates using SimHash fingerprints and meet-in-the-middle Hamming ball hashing."""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from handmill.functions.columns import named_exprs
from handmill.llm.blocks import block_udf
from handmill.llm.documents import DOCUMENT_KEY, TEXT_HASH, join_and_deduplicate
from handmill.operators.components import label_components
from handmill.operators.salting import salted_join, with_group_totals
from handmill.session import eager_shuffle_cleanup
from handmill.storage.scratch import materialize, materialize_and_clean_up

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# Deduplication keeps each group's first document in this order: id ascending, nulls last.
_DEDUP_SORT_KEY = "struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size` per row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    Null texts and texts without words have fingerprint zero and are linked like any others.
    Duplicate rows are preserved, an empty DataFrame returns no rows, and other columns are ignored.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
        clusters = materialize(_cluster_fingerprints(doc_fingerprints, max_distance))
    labelled_clusters = with_group_totals(
        clusters,
        ["component"],
        ["fingerprint"],
        least=("min", "first.doc_id"),
        size=("sum", "copies"),
    )
    return salted_join(
        doc_fingerprints, labelled_clusters, ["fingerprint"], DOCUMENT_KEY
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "least AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per `group_near_duplicates` group, by smallest id."""

    def select_representatives() -> DataFrame:
        clusters = _cluster_fingerprints(
            materialize(_compute_fingerprints(docs, shingle_words)), max_distance
        )
        first_docs = clusters.groupBy("component").agg(*named_exprs(first="min(first)"))
        return first_docs.select("first.doc_id", "first.text_hash")

    with eager_shuffle_cleanup(docs.sparkSession):
        representatives = materialize_and_clean_up(
            docs.sparkSession, select_representatives
        )
    keyed_docs = docs.selectExpr(
        "doc_id", f"{TEXT_HASH} AS text_hash", "struct(*) AS document"
    )
    return join_and_deduplicate(
        keyed_docs, representatives, "xxhash64(to_json(document))"
    ).select("document.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint: a bitwise majority vote of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (a, b) that connect all pairs of distinct fingerprints within `max_distance`.

    Any such pair shares a bit-flip variant halfway between them. Fingerprints that emit the same
    variant are linked only to the one nearest to it, which is within `max_distance` of both members
    of the pair. Fingerprints per variant are bounded by the Hamming ball size, not the data size.
    """
    radius = (max_distance + 1) // 2
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for count in range(radius + 1)
            for bits in combinations(range(_BITS), count)
        ],
        np.uint64,
    ).view(np.int64)
    # Shuffle each variant with its flip mask, which compresses far better than its fingerprint.
    nearest_flip = "min_by(flip, struct(bit_count(flip), variant ^ flip)) OVER (PARTITION BY variant)"
    return (
        fingerprints.select("fingerprint", explode(lit(flip_masks)).alias("flip"))
        .selectExpr("flip", "fingerprint ^ flip AS variant")
        .selectExpr(f"variant ^ {nearest_flip} AS a", "variant ^ flip AS b")
        .where("a <> b")
        .distinct()
        .where(f"bit_count(a ^ b) <= {max_distance}")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = block_udf(
        docs.sparkSession, partial(_fingerprint_block, shingle_words), "bigint"
    )
    return docs.select(
        "doc_id",
        *named_exprs(text_hash=TEXT_HASH),
        fingerprint_udf("text").alias("fingerprint"),
    )


def _fingerprint_block(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [simhash(text, shingle_words) for text in encoded_texts], pa.int64()
    )


def _cluster_fingerprints(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the `first` document, row count (`copies`) and `component` for each fingerprint."""
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *named_exprs(first=f"min({_DEDUP_SORT_KEY})", copies="count(*)")
        )
    )
    labels = label_components(link_fingerprints(fingerprints, max_distance))
    return fingerprints.join(labels, expr("fingerprint = node"), "left").selectExpr(
        "fingerprint",
        "first",
        "copies",
        "coalesce(component, fingerprint) AS component",
    )
