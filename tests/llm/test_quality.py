"""Test text statistics against a brute-force reference, and robust estimates against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from handmill.definitions import get_definition_sql
from handmill.llm import robust_covariance
from handmill.llm.chi_square import chi_square_quantile
from handmill.llm.inputs import DOCUMENT_SCHEMA
from handmill.llm.jobs import quality_verdicts
from handmill.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from handmill.llm.text_statistics import compute_text_statistics
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", "|", " ", " ", " ", "\n", "\t", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "ab c d a bc d",
        "spam " * 100_000,
        prose(1, 200_000),
    ]
    stats_df = compute_text_statistics(
        make_corpus(spark, texts).select("doc_id", "text")
    )
    expected = [
        (i, *reference_quality_counts(text or "")) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(stats_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert "Exchange" not in get_physical_plan(stats_df)


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)


def test_group_estimates_are_robust_to_one_third_outliers(spark, monkeypatch):
    rng = np.random.default_rng(0)
    true_params = {
        1: ([0, 50], [[400, 360], [360, 400]]),
        2: ([90, -40], [[100, -80], [-80, 900]]),
    }
    rows = [(3, [1.0, 2.0])]
    for scope, (centre, covariance) in true_params.items():
        inliers = rng.multivariate_normal(centre, covariance, 2000)
        outliers = rng.normal(np.add(centre, [70, -60]), 8, (1000, 2))
        rows += [(scope, vector) for vector in np.vstack([inliers, outliers]).tolist()]
    vectors_df = (
        spark.createDataFrame(rows, "scope bigint, vector array<double>")
        .coalesce(2)
        .cache()
    )
    estimates = robust_covariance.MinimumCovarianceDeterminant(dimensions=2).fit(
        vectors_df
    )

    fitted = {row.scope: row for row in estimates.rows.collect()}
    assert fitted.keys() == true_params.keys()
    for scope, (centre, covariance) in true_params.items():
        estimated_cov = np.linalg.inv(np.reshape(fitted[scope].precision, (2, 2)))
        assert fitted[scope].centre == pytest.approx(centre, abs=2)
        assert estimated_cov == pytest.approx(np.array(covariance), rel=0.2)
        assert fitted[scope].log_det == pytest.approx(
            np.linalg.slogdet(estimated_cov).logabsdet
        )

    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_GROUPS", 0)
    scored_rows = estimates.with_distance(vectors_df).collect()
    assert len(scored_rows) == 6000
    for row in scored_rows[::100]:
        delta = np.subtract(row.vector, row.centre)
        assert row.distance == pytest.approx(
            delta @ np.reshape(row.precision, (2, 2)) @ delta
        )


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_table_text(seed):
        return prose(seed, 80).replace(" ", " | ")

    groups = {
        "prose": [(prose(i, 80), "xx", "web") for i in range(90)],
        "a heap of copies": [(make_table_text(0), "xx", "web")] * 300,
        "tables among tables": [
            (make_table_text(100 + i), "xx", None) for i in range(30)
        ],
        "prose among tables": [(prose(200, 80), "xx", None)],
        "prose of a rare source": [(prose(201, 80), "xx", "rare")],
        "a table of a rare language": [(make_table_text(202), None, "web")],
        "very long prose": [(prose(203, 50_000), "xx", "web")],
    }
    rows = [(None, *doc, 0, name) for name, docs in groups.items() for doc in docs]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, kind string").coalesce(2)
    quality_df = evaluate_quality(
        docs_df, QualityRules(min_group_documents=25), carry=["kind"]
    )
    assert collect_sorted_rows(quality_df.groupBy("kind", "kept").count()) == [
        ("a heap of copies", False, 300),
        ("a table of a rare language", False, 1),
        ("prose", True, 90),
        ("prose among tables", False, 1),
        ("prose of a rare source", True, 1),
        ("tables among tables", True, 30),
        ("very long prose", True, 1),
    ]


def test_small_corpus_uses_base_rules_and_preserves_columns(spark):
    texts = [
        prose(0, 50),
        prose(0, 50),
        prose(1, 49),
        "buy it now " * 40,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [5] * len(texts)), "kept", "document", "n_words"
    )
    assert drop_low_quality(docs_df).collect() == docs_df.take(2)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, [])).collect() == []


def test_job_matches_sql_definition_and_labels(spark, small_dir):
    quality_df = quality_verdicts(spark, small_dir)
    base_df = quality_df.select("doc_id", *BASE_METRIC_COLUMNS, "base_failed")
    assert_matches_sql(
        base_df, get_definition_sql("base_quality_statistics"), small_dir
    )
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labelled_df = quality_df.where("NOT base_failed").join(labels_df, "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
