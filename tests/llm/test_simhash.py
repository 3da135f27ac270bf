"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from handmill.llm.inputs import read_documents
from handmill.llm.jobs import near_copy_groups
from handmill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash_groups(texts_by_id):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts_by_id}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_connected_components_match_pairwise_reference(spark, limit):
    rng = random.Random(limit)
    bits = [1 << bit for bit in range(0, 63, 4)] + [-(1 << 63)]
    fingerprints = list({sum(rng.sample(bits, rng.randrange(9))) for _ in range(120)})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df.coalesce(2), limit))
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= limit
    ]
    assert all(distance(*edge) <= limit for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_groups_match_reference_for_transitive_near_duplicates_and_edge_cases(spark):
    words = prose(0, 1500).split()
    texts = [" ".join(words[2 * i : 2 * i + 1000]) for i in range(60)]
    texts += [*EDGE_CASE_TEXTS, "TWO\twords", "É a b", "é a b", prose(1, 40_000)]
    expected = reference_simhash_groups(enumerate(texts))
    grouped_df = group_near_duplicates(make_corpus(spark, texts))
    assert (
        collect_sorted_rows(grouped_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    frequent_text, unique_text, null_id_text = (prose(seed, 60) for seed in range(3))
    texts = [frequent_text] * 300 + [unique_text, null_id_text, null_id_text]
    ids = [None, 4, 4, *range(10, 307), 4, None, None]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, ids), "rank", "first", "document", "fingerprint"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and get_physical_plan(deduped_df).count("Exchange") == 2
    )
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        (4, frequent_text),
        (4, unique_text),
        (None, null_id_text),
    }
    assert deduped_df.count() == 3
    sizes_df = (
        group_near_duplicates(docs_df).groupBy("component_id", "component_size").count()
    )
    assert collect_sorted_rows(sizes_df) == [(None, 2, 2), (4, 1, 1), (4, 300, 300)]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


def test_job_matches_reference(spark, tiny_dir):
    expected = reference_simhash_groups(
        collect_sorted_rows(read_documents(spark, tiny_dir), "doc_id", "text")
    )
    assert (
        collect_sorted_rows(near_copy_groups(spark, tiny_dir).drop("component_size"))
        == expected
    )
