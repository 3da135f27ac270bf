"""Tests for the corpus pipeline, with one case per stage. The card number is fake."""

from string import ascii_letters

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from handmill.llm.inputs import get_tokenizer_path
from handmill.llm.jobs import PACKING_VOCABULARY
from handmill.storage.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus, prose, add_conflicting_columns

CARD_NUMBER = "4111111111111111"
PASSAGE = prose(100, 90)
TEXTS = [
    prose(0, 30_000),
    prose(0, 30_000) + " more",
    f"{prose(2, 200)}\n{PASSAGE}",
    f"{PASSAGE} {prose(3, 200)}",
    f"{prose(4, 200)} {CARD_NUMBER}",
    "too short",
    None,
    "",
    prose(8, 200),
    prose(8, 200),
]
IDS = [0, 1, 2, 3, 4, 5, 6, 7, None, None]


def test_each_stage_transforms_documents_and_preserves_columns(spark):
    docs_df = add_conflicting_columns(
        make_corpus(spark, TEXTS, IDS), "kept", "kept_text", "document", "pseudonyms"
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
        )
        docs_df = result_df
    assert doc_ids_by_stage == [[None, None, 0, 1, 2, 3, 4], *[[None, 0, 2, 3, 4]] * 3]

    texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert (texts[0], texts[None]) == (TEXTS[0], TEXTS[8])
    assert (texts[2], texts[3]) == (f"{prose(2, 200)}\n", f" {prose(3, 200)}")
    assert (
        texts[4][:-16] == TEXTS[4][:-16]
        and texts[4][-16:].isdigit()
        and CARD_NUMBER not in texts[4]
    )
    assert all(
        row.n_chars == len(row.text) and row.kept == "theirs"
        for row in docs_df.collect()
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    token_counts = dict(
        packing_stage(spark, docs_df, "").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in texts.items()
    }


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(spark):
    # All texts, including the licence lines, are synthetic.
    fifty_one_words = " ".join(ascii_letters[:51])
    fifty_words = " ".join(reversed(ascii_letters[:50]))
    licence, notice = (
        " ".join(f"{word}{i}" for i in range(30)) for word in ("use", "own")
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 134)))
    one_word_per_line = fifty_one_words.replace(" ", "\r\n")
    expected_by_input = {
        fifty_one_words: "",
        f"größer\u3000{fifty_one_words} {licence}": f"größer\u3000 {licence}",
        f" second {one_word_per_line} end": " second  end",
        f"<{cjk_text}>": "<>",
        f"({cjk_text}) {fifty_one_words}": "() ",
    }
    unchanged_texts = [
        f"one {fifty_words} two",
        f"three {fifty_words} ten",
        notice,
        f"{licence} {notice}",
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, make_corpus(spark, [*expected_by_input, *unchanged_texts]), ""
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *unchanged_texts])
    )


@pytest.mark.parametrize("name", ["suffix_array_dedup", "pii_pseudonyms"])
def test_rewriting_stages_preserve_null_empty_and_duplicate_rows(spark, name):
    docs_df = make_corpus(spark, [None, "", "twice", "twice"], [None, 1, 2, 2])
    assert collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    ) == collect_sorted_rows(docs_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
