"""Test per-section token counts against offsets from the Hugging Face `tokenizers` library."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from handmill.llm.inputs import get_tokenizer_path
from handmill.llm.jobs import COUNTING_VOCABULARY, sentence_token_counts
from handmill.llm.token_counts import (
    BoundaryRule,
    SpanEncoder,
    count_section_tokens,
    with_field_sections,
    with_sentence_sections,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

COUNT_COLUMNS = ("n_tokens", "crossing_tokens", "unattributed_tokens", "section_tokens")


@pytest.fixture(scope="module")
def encoder():
    return SpanEncoder(get_tokenizer_path(COUNTING_VOCABULARY))


def reference_token_counts(tokenizer, text, lengths, rule):
    char_to_section = [
        i for i, length in enumerate(lengths) for _ in range(length or 0)
    ]
    char_to_section += [len(lengths)] * len(text)
    token_sections = [
        char_to_section[start:stop] for start, stop in tokenizer.encode(text).offsets
    ]
    select_section = {
        BoundaryRule.FIRST_CHARACTER: min,
        BoundaryRule.LAST_CHARACTER: max,
        BoundaryRule.MOST_CHARACTERS: lambda sections: max(
            sections, key=sections.count
        ),
    }[rule]
    counts = Counter(map(select_section, token_sections))
    n_crossing = sum(len(set(sections)) > 1 for sections in token_sections)
    return (
        len(token_sections),
        n_crossing,
        counts[len(lengths)],
        [counts[i] for i in range(len(lengths))],
    )


@pytest.mark.parametrize("rule", BoundaryRule)
def test_tokens_are_assigned_to_sections_by_boundary_rule(spark, encoder, rule):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    rng = random.Random(0)
    texts = [
        prose(i, i % 20, ["é", "漢", "the", "ing", "🙂", "  "]) for i in range(100)
    ]
    rows = [
        (text, rng.choices([None, -3, 0, 1, 1, 2, 5, 30], k=rng.randrange(12)))
        for text in [*texts, *EDGE_CASE_TEXTS, "<|endoftext|>"]
    ]
    rows += [rows[5], ("no sections", None)]
    docs_df = spark.createDataFrame(
        rows, "text string, section_chars array<int>"
    ).coalesce(2)
    counts_df = count_section_tokens(
        add_conflicting_columns(docs_df, *COUNT_COLUMNS), encoder, rule
    ).select(*COUNT_COLUMNS)
    expected = [
        reference_token_counts(tokenizer, text or "", lengths or [], rule)
        for text, lengths in rows
    ]
    assert list(map(tuple, counts_df.collect())) == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_fields_are_tokenized_as_concatenated_text(spark, encoder):
    fields_df = spark.createDataFrame(
        [("Hello", "big world", None)], "a string, b string, c string"
    )
    docs_df = with_field_sections(fields_df, ["a", "b", "c"], separator=" ")
    # The tokens are "Hello", " big", " world" and " "; the second starts in the first field.
    assert count_section_tokens(docs_df, encoder).select(*COUNT_COLUMNS).first() == (
        4,
        1,
        0,
        [1, 3, 0],
    )
    first_char_df = count_section_tokens(docs_df, encoder, BoundaryRule.FIRST_CHARACTER)
    assert first_char_df.first().section_tokens == [2, 2, 0]


def test_sentence_sections_fully_cover_long_texts(spark, encoder):
    texts = ["One. Two?!\n\nthree", None, prose(0, 200_000), " " * 1_100_000 + "a"]
    rows = count_section_tokens(
        with_sentence_sections(make_corpus(spark, texts)), encoder
    ).collect()
    assert [row.section_chars for row in rows[:2]] == [[5, 7, 5], []]
    assert [sum(row.section_chars) for row in rows] == [
        len(text or "") for text in texts
    ]
    assert all(sum(row.section_tokens) == row.n_tokens for row in rows)
    assert rows[3].n_tokens == 1_100_000


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        count_section_tokens(
            with_sentence_sections(make_corpus(spark, [])), encoder
        ).collect()
        == []
    )


def test_job_assigns_every_token_to_a_section(spark, tiny_dir):
    rows = sentence_token_counts(spark, tiny_dir).collect()
    assert all(0 < row.n_tokens == sum(row.section_tokens) for row in rows)
