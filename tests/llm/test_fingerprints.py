"""Test consistent weighted sampling against a reference implementation and exact similarities."""

import math
import struct
from collections import Counter

import pytest
import xxhash

from handmill.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)


def compute_hash(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content, 42)


def reference_sample(text: str, sample_index: int) -> tuple[str, int]:
    """Return the sampled term and its level, evaluating the full formula for every term."""

    def sample_term(term, weight):
        seeds = (
            compute_hash(term.encode()) ^ (2 * sample_index + stream)
            for stream in (0, 1)
        )
        hash_halves = (
            divmod(compute_hash(struct.pack("<Q", seed)), 2**32) for seed in seeds
        )
        u, v, x, y = ((half + 0.5) / 2**32 for pair in hash_halves for half in pair)
        r, c = -math.log(u * v), -math.log(x * y)
        beta = -math.log(v) / r
        level = math.floor(math.log(weight) / r + beta)
        return c / math.exp(r * (level - beta + 1)), term, level

    return min(
        sample_term(*weighted_term)
        for weighted_term in Counter(text.lower().split()).items()
    )[1:]


def compute_similarities(spark, pairs, num_samples):
    docs_df = make_corpus(spark, [text for pair in pairs for text in pair])
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            fingerprint_texts(docs_df, num_samples)
        )
    ]
    pairs_df = spark.createDataFrame(
        list(zip(fingerprints[::2], fingerprints[1::2])), "a string, b string"
    )
    return [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]


def test_collision_rate_matches_reference_implementation(spark):
    pairs = [
        (prose(i, 50 * 4**i), f"{prose(i, 30 * 4**i)} {prose(9, 40)}") for i in range(4)
    ]
    expected = [
        sum(
            reference_sample(a, sample_index) == reference_sample(b, sample_index)
            for sample_index in range(64)
        )
        / 64
        for a, b in pairs
    ]
    assert compute_similarities(spark, pairs, 64) == expected


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    similarity_by_pair = {
        ("a a a b", "a b b b"): 2 / 6,
        ("a " * 1000, "a " * 700): 0.7,
        ("a b c d", "c d e f"): 2 / 6,
        ("a " * 9 + "b", "a c"): 1 / 11,
        ("a b", "c d"): 0,
        ("A b\nb", "b a b"): 1,
    }
    assert compute_similarities(spark, similarity_by_pair, 4096) == pytest.approx(
        list(similarity_by_pair.values()), abs=0.025
    )


def test_fingerprints_edge_case_long_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "x", prose(0, 200_000)]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [None, 1, 2, 3, 4, 5, 6, 6, 7]), "fingerprint", "band"
    )
    fingerprints_df = fingerprint_texts(
        docs_df, carry=["doc_id", "band", "fingerprint"]
    )
    doc_ids, bands, fingerprints = zip(*collect_sorted_rows(fingerprints_df))
    assert doc_ids == (None, 1, 2, 3, 4, 5, 6, 6, 7) and set(bands) == {"theirs"}
    assert (
        set(fingerprints[:3]) == {"0" * 512}
        and fingerprints[3] == fingerprints[6] == fingerprints[7]
    )
    assert len(set(fingerprints)) == 5 and "00000000" not in fingerprints[8]
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_reuses_partitioning_on_passthrough_column(spark):
    docs_df = make_corpus(spark, ["a b"]).repartition(4, "doc_id")
    assert get_physical_plan(fingerprint_texts(docs_df)).count("Exchange") == 1


def test_empty_corpus_returns_no_rows(spark):
    assert fingerprint_texts(make_corpus(spark, [])).collect() == []
