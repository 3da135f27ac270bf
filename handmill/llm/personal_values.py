"""PII types, with the patterns, validation and format-preserving pseudonymisation for each.

Each type's function takes a candidate match and returns its pseudonym, or None if the candidate is
invalid. Pseudonyms are themselves valid, and depend on the value but not on its formatting.
"""

import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple

import regex

from handmill.llm.feistel import FeistelCipher

_HEX_DIGITS = (string.digits, "abcdef", "ABCDEF")
# Code points that share a block of this size mostly belong to one script.
_BLOCK_CODE_POINTS = 128
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# IPv4 octet ranges by digit count. Pseudonyms preserve each octet's digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# A number must not be part of a longer word or number, such as a hash, a version or a decimal.
# Only a time component may follow it directly.
_LEFT_BOUNDARY = r"(?<!\w)(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?:(?!\w)(?![.-][0-9])|(?=T[0-9]{2}:))"
# Full Unicode blocks for Thai, Lao, Burmese, Khmer, Japanese and Chinese. These put no space before
# an email address, so the local part starts at the boundary between them and any other script.
_UNSPACED_SCRIPTS = r"[฀-໿က-ၿក-៿　-鿿\U00020000-\U0003FFFF]"
_SPACED_LETTER = rf"[[\p{{L}}\p{{M}}\p{{N}}]--{_UNSPACED_SCRIPTS}]"
_UNSPACED_LETTER = rf"[[\p{{L}}\p{{M}}\p{{N}}]&&{_UNSPACED_SCRIPTS}]"
_EMAIL_LOCAL_PART = "|".join(
    rf"(?<![{letter}_.+\-])[{letter}_.+\-]++"
    for letter in (_SPACED_LETTER, _UNSPACED_LETTER)
)
_MONTH_PATTERN = "|".join(_MONTHS)
# Supported date formats. When the year is last, slashes mean month first and dots mean day first.
_DATE_FORMATS = (
    r"(?P<year>[0-9]{4})[-/](?P<month>[0-9]{2})[-/](?P<day>[0-9]{2})",
    r"(?P<month>[0-9]{2})/(?P<day>[0-9]{2})/(?P<year>[0-9]{4})",
    r"(?P<day>[0-9]{2})\.(?P<month>[0-9]{2})\.(?P<year>[0-9]{4})",
    rf"(?P<short_day>[1-9][0-9]?) (?P<month_name>{_MONTH_PATTERN}) (?P<year>[0-9]{{4}})",
    rf"(?P<month_name>{_MONTH_PATTERN}) (?P<short_day>[1-9][0-9]?), (?P<year>[0-9]{{4}})",
)


class PiiType(NamedTuple):
    """A PII type. Candidates are matches of `pattern`, or of its `value` group if it has one."""

    pattern: re.Pattern | regex.Pattern
    pseudonym: Callable[[str, FeistelCipher], str | None]


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to `digits`."""
    digit_sums = (
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    )
    return str(-sum(digit_sums) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two IBAN check digits for a country code and account number."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymise_card_number(written: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, keeping the leading network digit and recomputing the check digit."""
    digits = _strip_formatting(written)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.permute_text(digits[1:-1], f"card {digits[0]}")
    return _restore_formatting(written, payload + luhn_check_digit(payload))


def _pseudonymise_iban(written: str, cipher: FeistelCipher) -> str | None:
    iban = _strip_formatting(written)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.permute_text(account, f"iban {country}")
    return _restore_formatting(
        written, country + iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(written: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(ssn: str) -> bool:
        return not re.match(r"000|666|9|...-00|.*-0000", ssn)

    if not is_valid_ssn(written):
        return None
    pseudonym = cipher.permute_text(written, "ssn")
    while not is_valid_ssn(pseudonym):
        pseudonym = cipher.permute_text(pseudonym, "ssn")
    return pseudonym


def _pseudonymise_phone(written: str, cipher: FeistelCipher) -> str | None:
    """Permute the last ten digits, so pseudonyms match with or without a country code."""
    digits = _strip_formatting(written)
    if not 8 <= len(digits) <= 15:
        return None
    return _restore_formatting(
        written, digits[:-10] + cipher.permute_text(digits[-10:], "phone")
    )


def _pseudonymise_ip_address(written: str, cipher: FeistelCipher) -> str | None:
    parts = [(int(part), _OCTET_RANGES[len(part)]) for part in written.split(".")]
    if any(octet not in octet_range for octet, octet_range in parts):
        return None
    value, size = 0, 1
    for octet, octet_range in parts:
        value = value * len(octet_range) + octet_range.index(octet)
        size = size * len(octet_range)
    value = cipher.permute(value, size, "ip " + re.sub("[0-9]", "0", written))
    octets = []
    for _, octet_range in reversed(parts):
        value, index = divmod(value, len(octet_range))
        octets.insert(0, str(octet_range[index]))
    return ".".join(octets)


def _pseudonymise_date(written: str, cipher: FeistelCipher) -> str | None:
    """Permute a date within the years 1900 to 2099, preserving its format."""
    match = next(
        filter(None, (re.fullmatch(pattern, written) for pattern in _DATE_FORMATS))
    )
    groups = match.groupdict()
    month = groups.get("month") or _MONTHS.index(groups["month_name"]) + 1
    try:
        day = date(
            int(groups["year"]),
            int(month),
            int(groups.get("day") or groups["short_day"]),
        )
    except ValueError:
        return None
    if not _FIRST_DAY <= day.toordinal() <= _LAST_DAY:
        return None
    new_offset = cipher.permute(
        day.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
    )
    day = date.fromordinal(_FIRST_DAY + new_offset)
    fields = {
        "year": str(day.year),
        "month": f"{day.month:02d}",
        "month_name": _MONTHS[day.month - 1],
        "day": f"{day.day:02d}",
        "short_day": str(day.day),
    }
    for name in sorted(groups, key=match.start, reverse=True):
        written = (
            written[: match.start(name)] + fields[name] + written[match.end(name) :]
        )
    return written


def _pseudonymise_email(written: str, cipher: FeistelCipher) -> str:
    """Permute the local part's letters and digits, in any script, and preserve the domain.

    Addresses that differ only in case get pseudonyms that differ only in case.
    """
    local_part, domain = written.split("@")
    lowered = "".join(map(_lower_if_reversible, local_part))
    alphabets = tuple(
        _get_alphabet(character) for character in set(lowered) if character.isalnum()
    )
    permuted = cipher.permute_text(lowered, f"email {domain.lower()}", alphabets)
    cased = (
        new if old == _lower_if_reversible(old) else new.upper()
        for old, new in zip(local_part, permuted)
    )
    return f"{''.join(cased)}@{domain}"


def _lower_if_reversible(character: str) -> str:
    """Lowercase a character only if uppercasing the result restores the original."""
    return character.lower() if character.lower().upper() == character else character


@cache
def _get_alphabet(character: str) -> str:
    """Return the alphanumerics sharing a character's block, Unicode category and case behaviour."""

    def classify(char: str) -> tuple[str, bool, bool]:
        has_uppercase = char != char.upper() and char == _lower_if_reversible(
            char.upper()
        )
        return (
            unicodedata.category(char),
            has_uppercase,
            char == _lower_if_reversible(char),
        )

    block_start = ord(character) - ord(character) % _BLOCK_CODE_POINTS
    block = map(chr, range(block_start, block_start + _BLOCK_CODE_POINTS))
    char_class = classify(character)
    return "".join(
        char for char in block if char.isalnum() and classify(char) == char_class
    )


def _pseudonymise_secret(written: str, cipher: FeistelCipher) -> str | None:
    """Permute a key or token if it contains a digit, preserving whether it is hexadecimal."""

    def is_hexadecimal(text: str) -> bool:
        return not re.search("[g-zG-Z]", text)

    if not re.search("[0-9]", written):
        return None
    if is_hexadecimal(written):
        return cipher.permute_text(written, "secret", _HEX_DIGITS)
    pseudonym = cipher.permute_text(written, "secret")
    while is_hexadecimal(pseudonym):
        pseudonym = cipher.permute_text(pseudonym, "secret")
    return pseudonym


def _strip_formatting(written: str) -> str:
    return re.sub("[^0-9A-Z]", "", written)


def _restore_formatting(template: str, unformatted: str) -> str:
    characters = iter(unformatted)
    return re.sub("[0-9A-Z]", lambda _: next(characters), template)


def _compile_number_pattern(*patterns: str) -> re.Pattern:
    return re.compile(
        f"{_LEFT_BOUNDARY}(?:{'|'.join(patterns)}){_RIGHT_BOUNDARY}", re.ASCII
    )


# In priority order: when valid candidates overlap, the type listed first takes precedence.
PII_TYPES = {
    "secret": PiiType(
        re.compile(
            r"""(?:token|secret|password|key)["']? ?[=:] ?["']?(?P<value>[\w+/-]{16,})""",
            re.ASCII | re.IGNORECASE,
        ),
        _pseudonymise_secret,
    ),
    "email": PiiType(
        regex.compile(
            rf"(?:{_EMAIL_LOCAL_PART})@(?:[{_SPACED_LETTER}\-]++\.)+[A-Za-z]{{2,}}",
            regex.V1,
        ),
        _pseudonymise_email,
    ),
    "iban": PiiType(
        _compile_number_pattern(
            r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
            r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?",
        ),
        _pseudonymise_iban,
    ),
    "phone": PiiType(
        _compile_number_pattern(
            r"(?:\+1[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
            r"\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,12}",
        ),
        _pseudonymise_phone,
    ),
    "card": PiiType(
        _compile_number_pattern(
            r"[0-9]{13,19}",
            r"[0-9]{4}(?:[ -][0-9]{4}){3}",
            r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        ),
        _pseudonymise_card_number,
    ),
    "ssn": PiiType(
        _compile_number_pattern(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    "ip": PiiType(
        _compile_number_pattern(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    "date": PiiType(
        _compile_number_pattern(
            *(re.sub(r"\?P<\w+>", "?:", pattern) for pattern in _DATE_FORMATS)
        ),
        _pseudonymise_date,
    ),
}
