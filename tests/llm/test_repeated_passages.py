"""Test suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import random
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from handmill.llm import repeated_passages
from handmill.llm.blocks import BLOCK_BYTES
from handmill.llm.inputs import read_documents
from handmill.llm.jobs import repeated_passage_report
from handmill.llm.repeated_passages import (
    count_repeated_words,
    remove_repeated_passages,
)
from handmill.llm.suffix_sort import sort_suffixes
from handmill.llm.window_runs import cut_into_runs
from handmill.llm.word_codes import encode_words
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)


def reference_remove_passages(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(raw[i : i + length])
        for raw in encoded
        for i in range(len(raw) - length + 1)
    )
    for raw in encoded:
        mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if window_counts[hash(raw[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(raw, mask) if not is_repeated
        )


def reference_repeated_word_counts(texts, length):
    """Count the words in each text covered by a `length`-word n-gram that repeats in the corpus."""
    tokenized = [tuple((text or "").split()) for text in texts]
    doc_ngrams = [
        [words[i : i + length] for i in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    doc_starts = (
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in doc_ngrams
    )
    return [
        len({i + offset for i in starts for offset in range(length)})
        for starts in doc_starts
    ]


def assert_removal_matches_reference(docs_df, length, **options):
    rows = remove_repeated_passages(docs_df, length, **options).collect()
    assert len(rows) == docs_df.count()
    for row, expected in zip(
        rows, reference_remove_passages([row.text for row in rows], length)
    ):
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"a" * 9, b"ab" * 7, b"\xff"]), min_size=1)
)
def test_suffixes_are_sorted_to_given_depth(fragments):
    raw, depth = b"".join(fragments), 30
    order = sort_suffixes(np.frombuffer(raw, np.uint8), depth)
    assert sorted(order) == list(range(len(raw)))
    assert [raw[i : i + depth] for i in order] == sorted(
        raw[i : i + depth] for i in order
    )


@pytest.mark.parametrize(("length", "max_bucket_runs"), [(17, 500), (50, 500), (50, 2)])
def test_removal_matches_reference_for_spliced_and_periodic_texts(
    spark, length, max_bucket_runs
):
    rng = random.Random(length)
    source_text = prose(0, 400, ["é", "漢", "ta", "mi", "ko", "🙂", "b"])

    def sample_fragment():
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randrange(70)]
        return rng.choice([excerpt, prose(rng.randrange(10**9), 6), "ab" * 20])

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(8))) for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "q" * length, "z" * (length + 1), "\0" * 200, texts[1]]
    ids = rng.choices([None, *range(40)], k=len(texts))
    assert_removal_matches_reference(
        make_corpus(spark, texts, ids), length, max_bucket_runs=max_bucket_runs
    )


def test_removal_handles_long_texts_and_high_frequency_passage(spark):
    passage = prose(1, 90)
    texts = [
        f"{prose(i, 70)} {passage[: 300 + 2 * i]} {prose(i + 500, 70)}"
        for i in range(2, 120)
    ]
    texts += [f"{prose(200, 50_000)}{passage}{prose(201, 9_000)}", "a" * 300_000]
    assert_removal_matches_reference(make_corpus(spark, texts), 400, max_bucket_runs=20)


def test_removal_respects_min_length_and_document_boundaries(spark):
    first = prose(1, 100)[:400]
    second = prose(2, 100)[:400]
    texts = [
        f"<{first}>",
        f"({first})",
        second,
        f"{second[:399]}!",
        second[:200],
        second[200:],
    ]
    deduped_df = remove_repeated_passages(make_corpus(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "kept_text") == list(
        enumerate(["<>", "()", *texts[2:]])
    )


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = "a passage of some length"
    duplicate_text = "a row that comes twice"
    # The characters on each side of the passage differ in only one of their two UTF-8 bytes.
    texts = [f"é{passage}é", f"ĩ{passage}è", duplicate_text, duplicate_text, None]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [0, 1, 2, 2, 3]), "raw", "removed_spans", "text_hash"
    )
    deduped_df = remove_repeated_passages(docs_df, 16)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "kept_bytes", "kept_text", "raw"
    ) == [
        (0, b"\xc3\xa9", "éé", "theirs"),
        (1, b"\xc4\xa8", "ĩè", "theirs"),
        (2, b"", "", "theirs"),
        (2, b"", "", "theirs"),
        (3, b"", None, "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_job_matches_reference(spark, tiny_dir):
    ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, tiny_dir), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_repeated_words,
        )
        for doc_id, size, (spans, kept_bytes), n_repeated_words in zip(
            ids,
            [len(text.encode()) for text in texts],
            reference_remove_passages(texts, 400),
            reference_repeated_word_counts(texts, 51),
        )
    ]
    assert collect_sorted_rows(repeated_passage_report(spark, tiny_dir)) == expected


def test_job_reports_51_word_repeats_below_removal_threshold(spark, tmp_path):
    long, short = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 51), ("b", 50)]
    )
    texts = [f"x {long} y", f"z {long}", f"x {short} y", f"z {short}", None]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = repeated_passage_report(spark, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed", "n_repeated_words"
    ) == [
        (doc_id, 0, n_repeated_words)
        for doc_id, n_repeated_words in enumerate([51, 51, 0, 0, 0])
    ]


@pytest.mark.parametrize(("length", "max_bucket_runs"), [(2, 500), (51, 2)])
def test_repeated_word_counts_match_reference(spark, length, max_bucket_runs):
    rng = random.Random(length)
    source_words = prose(0, 600).split()

    def sample_fragment():
        start = rng.randrange(len(source_words))
        excerpt = " ".join(source_words[start : start + rng.randrange(120)])
        return rng.choice([excerpt, prose(rng.randrange(10**9), 6), "a b " * 30])

    texts = [
        "\n".join(sample_fragment() for _ in range(rng.randrange(6))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "q " * length,
        "z " * (length + 1),
        f"{prose(9, 32_740)} {texts[1]}",
    ]
    counts_df = count_repeated_words(make_corpus(spark, texts), length, max_bucket_runs)
    expected = [
        pair
        for pair in enumerate(reference_repeated_word_counts(texts, length))
        if pair[1]
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_repeated_words") == expected


def build_symbols_and_ngrams(texts, length, step):
    """Return each text's symbols (bytes or word hashes) and the window runs for all texts."""
    symbols = (
        pa.array(texts, pa.binary()) if step == 1 else encode_words(pa.array(texts))
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "bytes": symbols})
    runs = pa.Table.from_batches(cut_into_runs(length, 256, step, [batch]))
    return symbols.to_pylist(), runs.to_pylist()


@pytest.mark.parametrize(("length", "step"), [(400, 1), (408, 8)])
def test_end_of_periodic_prefix_does_not_emit_one_run_per_repeat(length, step):
    words = [f"{letter}{digit} " for letter in "abcdefghij" for digit in range(10)]
    texts = [word * 200 + prose(i, 70) for i, word in enumerate(words)]
    _, runs = build_symbols_and_ngrams(texts, length, step)
    assert len(runs) < 15 * len(texts)


@pytest.mark.parametrize(("length", "step"), [(400, 1), (408, 8)])
def test_runs_cover_each_document_window_exactly_once(length, step):
    texts = [prose(i, i % 130) for i in range(400)]
    texts += ["ab " * 300, "ab " * 300, "", prose(1, 60_000), "x" * length, " " * 500]
    symbols, runs = build_symbols_and_ngrams(texts, length, step)
    window_starts = [[] for _ in texts]
    for run in runs:
        window_starts[run["doc_id"]] += range(
            run["start"], run["stop"] - length + 1, step
        )
    assert window_starts == [
        list(range(0, len(raw) - length + 1, step)) for raw in symbols
    ]


def test_encode_words_splits_on_exactly_unicode_whitespace():
    characters = [chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    texts = ["", " \n", "  a\u00a0b  a ", "x".join(characters)]
    hashes = [
        np.frombuffer(raw, "<u8").tolist()
        for raw in encode_words(pa.array(texts)).tolist()
    ]
    assert hashes == [
        [xxh3_64_intdigest(word.encode()) for word in text.split()] for text in texts
    ]


def test_count_repeated_words_uses_small_batches_and_one_worker_per_task(
    spark, monkeypatch
):
    original_materialize = repeated_passages.materialize
    calls = []

    def spy_materialize(df):
        batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        python_operators = re.findall(
            "ArrowEvalPython|MapInArrow", get_physical_plan(df)
        )
        calls.append((len(python_operators), int(batch_bytes.removesuffix("b"))))
        return original_materialize(df)

    monkeypatch.setattr(repeated_passages, "materialize", spy_materialize)
    counts_df = count_repeated_words(
        make_corpus(spark, [prose(1, 60), prose(1, 60), " " * 200])
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_repeated_words") == [
        (0, 60),
        (1, 60),
    ]
    max_workers, max_batch_bytes = map(max, zip(*calls))
    assert max_workers == 1 and max_batch_bytes <= 3 * BLOCK_BYTES


def test_oversized_bucket_is_split_into_bands_only_once(spark, monkeypatch):
    original_materialize = repeated_passages.materialize
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(repeated_passages, "materialize", spy_materialize)
    texts = [f"a{i} {prose(1, 80)} z{i}" for i in range(5)]
    counts_df = count_repeated_words(make_corpus(spark, texts), max_bucket_runs=2)
    assert collect_sorted_rows(counts_df, "doc_id", "n_repeated_words") == [
        (i, 80) for i in range(5)
    ]
    assert "".join(plans).count("Generate explode") == 1
