"""Tests for Feistel-based pseudonymisation. All keys, numbers, addresses and tokens are fake."""

import re
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from handmill.llm.feistel import FeistelCipher
from handmill.llm.inputs import read_documents
from handmill.llm.jobs import PSEUDONYM_KEY_SETTING, pseudonymised_documents
from handmill.llm.pseudonyms import pseudonymise, pseudonymise_line
from handmill.session import temporary_settings
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

KEY = b"test key"
PII_TYPE_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (736) 555-0178": "phone",
    "736.555.0178": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "Ann.Lee7@mail.example.com": "email",
    'token = "0123456789abcdef0123456789abcdef01234567"': "secret",
    "API_KEY: " + "Zq9" * 50: "secret",
}


def pseudonymise_with_key(line, key=KEY, backwards=False):
    return pseudonymise_line(line, FeistelCipher(key, backwards))[0]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [FeistelCipher(KEY).permute(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, True).permute(value, size, "t") for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
def test_pseudonym_is_format_preserving_valid_and_key_dependent(value, kind):
    line = f"(see {value}), please."
    pseudonymised, counts = pseudonymise_line(line, FeistelCipher(KEY))
    assert (
        counts == {kind: 1}
        and len({line, pseudonymised, pseudonymise_with_key(line, b"another key")}) == 3
    )
    format_masks = [
        re.sub("[0-9]", "9", re.sub("[A-Za-z]", "a", text))
        for text in (line, pseudonymised)
    ]
    assert (
        format_masks[0] == format_masks[1]
        and pseudonymised.startswith("(see ")
        and pseudonymised.endswith("), please.")
    )
    assert pseudonymise_line(pseudonymised, FeistelCipher(KEY, backwards=True)) == (
        line,
        counts,
    )


@pytest.mark.parametrize(
    "line",
    [
        "4111 1111 1111 1112 and DE88 3704 0044 0532 0130 00",
        "666-45-6789, 192.0.2.256, 192.0.02.1 and 1.2.3.4.5",
        "2021-02-29, 1850-01-01, 0.4111111111111111 and x4111111111111111",
        "Version 4.0, 12 @ 3 each; the key: incomprehensibilities",
    ],
)
def test_invalid_values_are_unchanged(line):
    assert pseudonymise_line(line, FeistelCipher(KEY)) == (line, {})


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_with_key("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymise_with_key("4111111111111111")
    assert pseudonymise_with_key("+1 (736) 555-0178") == "+1 " + pseudonymise_with_key(
        "(736) 555-0178"
    )
    assert pseudonymise_with_key("ANN@example.com").lower() == pseudonymise_with_key(
        "ann@example.com"
    )
    date_formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT10:30",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%d %B %Y",
        "%B %d, %Y",
    ]
    dates = {
        datetime.strptime(pseudonymise_with_key(date(1987, 3, 14).strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert len(dates) == 1 and dates != {datetime(1987, 3, 14)}


@pytest.mark.parametrize(
    "mailbox", ["Иван.Петров", "ΜΑΡΙΑ", "山田太郎", "ÉÇÜÖ", "żółć", "محمد"]
)
def test_mailbox_pseudonym_preserves_unicode_script(mailbox):
    pseudonym = pseudonymise_with_key(f"{mailbox}@example.com").removesuffix(
        "@example.com"
    )
    scripts = [
        [unicodedata.name(char).split()[0] for char in text]
        for text in (mailbox, pseudonym)
    ]
    assert scripts[0] == scripts[1]
    assert (
        sum(old_char == new_char for old_char, new_char in zip(mailbox, pseudonym))
        <= len(mailbox) // 3
    )
    lowercase_result = pseudonymise_with_key(f"{mailbox.lower()}@example.com")
    assert lowercase_result.upper() == f"{pseudonym}@example.com".upper()


@pytest.mark.parametrize(
    "address",
    [
        "प्रिया@example.com",
        "สมศักดิ์@example.com",
        "rene\u0301@example.com",
        "ann@bü.example",
    ],
)
def test_detects_emails_with_combining_marks_or_accented_domains(address):
    assert pseudonymise_with_key(address) != address
    assert (
        pseudonymise_with_key(pseudonymise_with_key(address), backwards=True) == address
    )


@pytest.mark.parametrize("words", ["请发邮件到", "メールは", "ติดต่อที่"])
def test_adjacent_text_is_preserved_and_does_not_affect_email_pseudonym(words):
    address = "ann.lee@example.com"
    assert (
        pseudonymise_with_key(f"{words}{address}{words}")
        == f"{words}{pseudonymise_with_key(address)}{words}"
    )


@settings(deadline=None)
@given(
    st.text(
        st.characters(categories=["L", "N"]) | st.sampled_from("ßİıςǅµÿ._"), min_size=1
    )
)
def test_email_pseudonymisation_round_trips(mailbox):
    address = f"{mailbox}@example.com"
    assert len(pseudonymise_with_key(address)) == len(address)
    assert (
        pseudonymise_with_key(pseudonymise_with_key(address), backwards=True) == address
    )


def test_pseudonymises_edge_case_long_and_duplicate_texts_consistently_without_shuffle(
    spark,
):
    long_text = prose(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "at 192.0.2.17",
        "at 192.0.2.17",
        f"{long_text} 192.0.2.17\n2020-02-29",
    ]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [None] * 9), "pseudonyms"
    )
    actual = pseudonymise(docs_df, KEY).collect()
    ip_pseudonym = pseudonymise_with_key("192.0.2.17")
    date_pseudonym = pseudonymise_with_key("2020-02-29")
    expected = [
        *EDGE_CASE_TEXTS,
        f"at {ip_pseudonym}",
        f"at {ip_pseudonym}",
        f"{long_text} {ip_pseudonym}\n{date_pseudonym}",
    ]
    assert [row.text for row in actual] == expected
    assert [row.n_pseudonyms for row in actual] == [0] * 6 + [1, 1, 2]
    assert (
        actual[-1].pseudonyms == {"ip": 1, "date": 1}
        and actual[-1]["a.b c"] == "theirs"
    )
    assert "Exchange" not in get_physical_plan(pseudonymise(docs_df, KEY))


def test_empty_corpus_returns_no_rows(spark):
    assert pseudonymise(make_corpus(spark, []), KEY).collect() == []


def test_job_uses_key_from_session_config_and_is_reversible(spark, small_dir):
    with temporary_settings(spark, {PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymised_df = pseudonymised_documents(spark, small_dir)
    original_rows = collect_sorted_rows(
        read_documents(spark, small_dir), "doc_id", "text"
    )
    assert collect_sorted_rows(pseudonymised_df, "doc_id", "text") != original_rows
    assert (
        collect_sorted_rows(
            pseudonymise(pseudonymised_df, KEY, backwards=True), "doc_id", "text"
        )
        == original_rows
    )
