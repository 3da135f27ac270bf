"""Test Kneser-Ney models against a recursive reference and check accuracy on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from handmill.llm.character_grams import alphabet
from handmill.llm.inputs import read_documents
from handmill.llm.jobs import language_predictions
from handmill.llm.kneser_ney import count_ngrams, estimate_models
from handmill.llm.language_id import fit_language_identifier
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import SYLLABLES, make_corpus, prose, add_conflicting_columns

LANGUAGES = {"aa": SYLLABLES, "bb": ("ta", "mi", "zö", "rak", "uch", "ny", "ve", "il")}
UNKNOWN_SYLLABLES = ("qua", "xi", "fe", "wo", "gj", "ta")


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts: Counter, ngram: str, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def trigram_counts(spark):
    rows = [("aa", "Abab, ab!  cab"), ("aa", "bäb ab")]
    return count_ngrams(
        spark.createDataFrame(rows, "lang string, text string"), 3
    ).cache()


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, prose(i, 40, syllables))
        for lang, syllables in LANGUAGES.items()
        for i in range(400)
    ]
    rows += [
        (None, prose(0, 500, UNKNOWN_SYLLABLES)),
        ("cc", None),
        ("cc", "123"),
        rows[0],
    ]
    training_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    return fit_language_identifier(
        add_conflicting_columns(training_df, "gram", "calibrates")
    )


def test_probabilities_match_reference_implementation(trigram_counts):
    padded_texts = ["  abab ab cab ", "  bäb ab "]
    counts = Counter(
        text[i : i + 3] for text in padded_texts for i in range(len(text) - 2)
    )
    assert dict(collect_sorted_rows(trigram_counts, "gram", "found")) == counts
    model = estimate_models(trigram_counts, 3, max_grams=1000)["aa"]
    ngrams = [a + b + c for a in " abcäz" for b in " abcäz" for c in " abcäz"]
    expected = [
        reference_probability(counts, ngram, model.alphabet_size) for ngram in ngrams
    ]
    assert model.probabilities(to_code_points(ngrams)) == pytest.approx(
        expected, rel=1e-5
    )


def test_pruned_model_respects_size_limit_and_stays_normalised(trigram_counts):
    model = estimate_models(trigram_counts, 3, max_grams=12)["aa"]
    assert len(model.shares.hashes) <= 12
    letters = np.unique(alphabet())
    for context in to_code_points([" a", "ab", "zz"]):
        ngrams = np.column_stack([np.tile(context, (len(letters), 1)), letters])
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_skips_pruning_when_ngram_count_is_within_limit(trigram_counts):
    ngrams = {
        ngram[start:]
        for (ngram,) in collect_sorted_rows(trigram_counts, "gram")
        for start in range(3)
    }
    assert len(
        estimate_models(trigram_counts, 3, len(ngrams))["aa"].shares.hashes
    ) == len(ngrams)


def test_join_fallback_for_large_models_matches_broadcast_results(spark):
    rows = [
        (lang, prose(i, 20, syllables))
        for lang, syllables in LANGUAGES.items()
        for i in range(200)
    ]
    training_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    texts = [
        None,
        "",
        "tami",
        "tami",
        "漢字𠀀",
        prose(900, 50),
        prose(1, 30, UNKNOWN_SYLLABLES),
    ]
    docs_df = add_conflicting_columns(make_corpus(spark, texts), "fit", "text_key")
    join_rows, broadcast_rows = (
        fit_language_identifier(training_df, max_grams=max_grams)
        .identify(docs_df)
        .sort("doc_id")
        .collect()
        for max_grams in (80, 1_000_000)
    )
    for row, expected in zip(join_rows, broadcast_rows, strict=True):
        assert row.asDict() == {
            name: pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for name, value in expected.asDict().items()
        }


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    syllable_sets = [*LANGUAGES.values(), UNKNOWN_SYLLABLES]
    texts = [
        prose(1000 + i, 10 + i, syllables)
        for syllables in syllable_sets
        for i in range(100)
    ]
    predictions = (
        identifier.identify(make_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert list(identifier.models) == ["aa", "bb"]
    assert [row.lang_pred for row in predictions[:200]] == ["aa"] * 100 + ["bb"] * 100
    assert all(0.9 < row.score <= 1 for row in predictions[:200])
    assert sum(row.rejected for row in predictions[:200]) <= 10
    assert all(row.rejected for row in predictions[200:])


def test_handles_edge_case_texts(spark, identifier):
    texts = [None, "", "12 + 3 🙂", "tami", "tami", prose(0, 300_000), "漢字"]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [None] * 7), "score", "lang_pred"
    )
    predictions = identifier.identify(docs_df).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert predictions[3] == predictions[4] and predictions[3].score < 1
    assert (
        predictions[5].lang_pred,
        predictions[5].rejected,
        predictions[5]["a.b c"],
    ) == ("aa", False, "theirs")
    assert predictions[6].lang_pred in LANGUAGES and predictions[6].rejected
    assert identifier.identify(make_corpus(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_identifier = fit_language_identifier(make_corpus(spark, []))
    assert collect_sorted_rows(
        untrained_identifier.identify(make_corpus(spark, ["word"])), "lang_pred"
    ) == [("und",)]


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    joined_df = language_predictions(spark, small_dir).join(
        read_documents(spark, small_dir), "doc_id"
    )
    held_out = collect_sorted_rows(joined_df.where("held_out"), "lang", "lang_pred")
    assert len(held_out) > 200
    assert sum(lang == predicted for lang, predicted in held_out) >= 0.98 * len(
        held_out
    )
