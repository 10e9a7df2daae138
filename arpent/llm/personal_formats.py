"""Detection, validation and format-preserving permutation for each type of PII.

Each rewrite function returns a valid value of the same length, or ``None`` if the match is invalid.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date, timedelta
from ipaddress import IPv6Address
from itertools import batched
from typing import NamedTuple

from arpent.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in MONTHS]

# Countries whose IBAN ends in a full four-character group, keyed by the number of groups after the
# check digits. Only the group count separates such an IBAN from a word or number that follows it.
_COUNTRIES_BY_IBAN_GROUPS = {
    3: "BE",
    4: "AT BA EE KZ LT LU XK",
    5: "AD CZ ES MD PK RO SA SE SK TN VG",
    6: "AL AZ BY CY DO GT HU LB PL SV",
    7: "LC",
}

# Longer values are permuted in chunks to keep the cost linear in their length.
_SECRET_CHUNK_CHARS = 128
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX_ALPHABETS = (string.digits, string.digits + "abcdef", string.digits + "ABCDEF")
_DATE_FIELD = re.compile(r"\d+|[A-Z][a-z]+")
_ORDINAL = re.compile(r"(\d+)[a-z]+")


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` replaces the ``value`` capture group of ``pattern``."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[str, FeistelCipher], str | None]


def _get_alphabet(char: str) -> str:
    """Return the substitution alphabet for ``char``.

    Non-ASCII characters stay within their Unicode category and 128-code-point block.
    """
    if char.isascii():
        return string.digits if char.isdigit() else string.ascii_lowercase
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        c for c in block if unicodedata.category(c) == unicodedata.category(char)
    )


def _permute_alphanumerics(
    value: str,
    cipher: FeistelCipher,
    tweak: str,
    is_valid: Callable[[str], bool] = lambda _: True,
) -> str:
    """Permute letters and digits, independently of separators and ASCII case, which are preserved."""
    chars = list(value)
    for indices in batched(
        (i for i, char in enumerate(value) if char.isalnum()), _SECRET_CHUNK_CHARS
    ):
        original = [
            value[i].lower() if value[i].isascii() else value[i] for i in indices
        ]
        alphabets = [_get_alphabet(char) for char in original]
        permuted = cipher.permute_symbols(
            original, alphabets, tweak, lambda candidate: is_valid("".join(candidate))
        )
        for i, char in zip(indices, permuted):
            chars[i] = char.upper() if value[i] in string.ascii_uppercase else char
    return "".join(chars)


def _rewrite_email(value: str, cipher: FeistelCipher) -> str:
    mailbox, _, host = value.partition("@")
    domain, _, tld = host.rpartition(".")
    return f"{_permute_alphanumerics(mailbox, cipher, 'mailbox')}@{_permute_alphanumerics(domain, cipher, 'domain')}.{tld}"


def _rewrite_secret(value: str, cipher: FeistelCipher) -> str:
    def detect_hex_alphabet(chars: str | list) -> str | None:
        return next(
            (alphabet for alphabet in _HEX_ALPHABETS if set(chars) <= set(alphabet)),
            None,
        )

    def permute_chunk(chunk: str) -> str:
        if alphabet := detect_hex_alphabet(chunk):
            has_same_alphabet = (
                lambda candidate: detect_hex_alphabet(candidate) == alphabet
            )
            return "".join(
                cipher.permute_symbols(
                    chunk, [alphabet] * len(chunk), "hex", has_same_alphabet
                )
            )
        while detect_hex_alphabet(
            chunk := _permute_alphanumerics(chunk, cipher, "secret")
        ):
            continue
        return chunk

    return "".join(
        permute_chunk("".join(chunk)) for chunk in batched(value, _SECRET_CHUNK_CHARS)
    )


def _rewrite_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        rearranged = (account + value[:2] + "00").replace(" ", "")
        return (
            f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02d}"
        )

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _permute_alphanumerics(value[4:], cipher, "iban")
    return value[:2] + compute_check_digits(account) + account


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _rewrite_card_number(value: str, cipher: FeistelCipher) -> str | None:
    remainder = luhn_remainder(value)
    # 16 consecutive digits that fail the Luhn check may be a mistyped card, so still rewrite them.
    if remainder and not (len(value) == 16 and value.isdigit()):
        return None
    payload = _permute_alphanumerics(value[:-1], cipher, f"card{remainder}")
    return payload + str((remainder - luhn_remainder(payload + "0")) % 10)


def _rewrite_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(digits: str) -> bool:
        return bool(re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", digits))

    return (
        _permute_alphanumerics(value, cipher, "ssn", is_valid_ssn)
        if is_valid_ssn(value.replace("-", ""))
        else None
    )


def _rewrite_ipv4_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(part) for part in value.split(".")]
    alphabets = [_OCTETS_BY_WIDTH[len(part)] for part in value.split(".")]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _rewrite_hex_address(value: str, cipher: FeistelCipher) -> str:
    digits = iter(_rewrite_secret(re.sub("[:-]", "", value).lower(), cipher))
    rewritten = re.sub(r"\w", lambda _: next(digits), value)
    return rewritten.upper() if value.isupper() else rewritten


def _rewrite_ipv6_address(value: str, cipher: FeistelCipher) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return _rewrite_hex_address(value, cipher)


def _rewrite_phone(value: str, cipher: FeistelCipher) -> str | None:
    return (
        _permute_alphanumerics(value, cipher, "phone")
        if 7 <= sum(map(str.isdigit, value)) <= 13
        else None
    )


def _parse_date_fields(fields: list[str]) -> tuple[str, date] | None:
    """Return the field order and date, or ``None`` if invalid. Ambiguous dates parse day-first."""
    numbers = [
        _SHORT_MONTHS.index(f[:3]) + 1 if f.isalpha() else int(f) for f in fields
    ]
    for order in ("ymd", "dmy", "mdy"):
        year, month, day = (numbers[order.index(part)] for part in "ymd")
        if (
            FIRST_DAY.year <= year <= LAST_DAY.year
            and fields[order.index("d")].isdigit()
        ):
            try:
                return order, date(year, month, day)
            except ValueError:
                continue
    return None


def _format_date_field(template: str, number: int) -> str:
    """Format a year, month or day to match ``template``. "May" is treated as an abbreviation."""
    if template.isdigit():
        return str(number).zfill(len(template))
    return (_SHORT_MONTHS if len(template) == 3 else MONTHS)[number - 1]


def _format_ordinal(day: str) -> str:
    suffixes = {} if 11 <= int(day) <= 13 else {"1": "st", "2": "nd", "3": "rd"}
    return day + suffixes.get(day[-1], "th")


def _rewrite_date(value: str, cipher: FeistelCipher) -> str | None:
    fields = _DATE_FIELD.findall(value)
    if not (parsed := _parse_date_fields(fields)):
        return None
    order, parsed_date = parsed

    def format_fields(day_offset: int) -> list[str]:
        parts = dict(zip("ymd", (FIRST_DAY + timedelta(day_offset)).timetuple()))
        return [
            _format_date_field(field, parts[part]) for part, field in zip(order, fields)
        ]

    def get_widths(date_fields: list[str]) -> list[int]:
        padding = "0" if _ORDINAL.search(value) else ""
        return [len(field.lstrip(padding)) for field in date_fields]

    def preserves_format(day_offset: int) -> bool:
        candidate = format_fields(day_offset)
        return (
            get_widths(candidate) == get_widths(fields)
            and _parse_date_fields(candidate)[0] == order
        )

    day_offset = cipher.permute(
        (parsed_date - FIRST_DAY).days,
        (LAST_DAY - FIRST_DAY).days + 1,
        "date",
        preserves_format,
    )
    formatted = _DATE_FIELD.sub("{}", value).format(*format_fields(day_offset))
    return _ORDINAL.sub(lambda match: _format_ordinal(match[1]), formatted)


def _compile_number_pattern(
    body: str, prefix: str = "", end: str = r"(?!\w|[.-]\d)"
) -> re.Pattern:
    """Compile a regex for a number that is not part of a longer word or number."""
    return re.compile(rf"(?<!\w)(?<!\d[.-]){prefix}(?P<value>{body}){end}", re.ASCII)


def _compile_hex_pattern(body: str) -> re.Pattern:
    """Compile a regex for groups of hex digits that are not part of a longer sequence."""
    group = r"[\da-f]{2}"
    bounded_pattern = (
        rf"(?<!\w)(?<!\b{group}[:-])(?P<value>{body})(?!\w|[:-]{group}\b|:[\w:]|\.\d)"
    )
    return re.compile(bounded_pattern, re.ASCII | re.IGNORECASE)


_EMAIL = r"(?<![\w.+%-])(?P<value>[\w.+%-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"
_ASSIGNED_SECRET = (
    r"""(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)["']? ?"""
    r"""(?:= ?["']?|: ?["'])(?P<value>[\w+/-]{8,})"""
)
_PREFIXED_SECRET = (
    r"\b(?:AKIA|gh[pousr]_|sk_live_|xox[abp]-|Bearer )(?P<value>[\w-]{16,})"
)
_IBAN_GROUP = r"(?: ?[A-Z\d]{4})"
_FULL_GROUP_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d{_IBAN_GROUP}{{{n_groups}}}"
    for n_groups, countries in _COUNTRIES_BY_IBAN_GROUPS.items()
)
_IBAN = rf"{_FULL_GROUP_IBAN}|[A-Z]{{2}}\d\d{_IBAN_GROUP}{{2,7}}(?: ?[A-Z\d]{{1,3}})?"
_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_FOUR_YEARS = r"(?:(?:19|20)\d\d\b[ -]?){4}"
_IPV4 = r"(?<!\w)(?<!\d\.)(?P<value>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"
_IPV6 = r"[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}"
# The hyphenated form requires a hex letter, to avoid matching a sequence of two-digit numbers.
_MAC = r"[\da-f]{2}(?::[\da-f]{2}){5}|(?=[\d-]{0,16}[a-f])[\da-f]{2}(?:-[\da-f]{2}){5}"
_MONTH = rf"(?:{'|'.join(MONTHS)}|(?:{'|'.join(_SHORT_MONTHS)})\.?)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE = (
    r"\d{4}[/-]\d\d[/-]\d\d|\d\d?/\d\d?/\d{4}|\d\d[.-]\d\d[.-]\d{4}"
    rf"|{_DAY}(?:[ -]| of ){_MONTH}(?:,? |-)\d{{4}}|{_MONTH} {_DAY},? \d{{4}}"
)
_TEN_DIGIT_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_COUNTRY_CODE = r"\+(?:[17]|[2-689]\d)(?:\d? ?\(0\))?"
_PHONE_AFTER_ZERO = r"\d(?:[ .]\d\d){4}|\d\d \d{4} \d{4}|\d{3} \d{3} \d{4}|\d{4} \d{6}"

# In priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL), _rewrite_email),
    PiiFormat("secret", re.compile(_PREFIXED_SECRET, re.ASCII), _rewrite_secret),
    PiiFormat("secret", re.compile(_ASSIGNED_SECRET, re.ASCII), _rewrite_secret),
    PiiFormat("iban", _compile_number_pattern(_IBAN), _rewrite_iban),
    PiiFormat(
        "card",
        _compile_number_pattern(_CARD, prefix=rf"(?<!\+)(?!{_FOUR_YEARS})"),
        _rewrite_card_number,
    ),
    PiiFormat("ip_address", re.compile(_IPV4, re.ASCII), _rewrite_ipv4_address),
    PiiFormat("ip_address", _compile_hex_pattern(_IPV6), _rewrite_ipv6_address),
    PiiFormat("mac_address", _compile_hex_pattern(_MAC), _rewrite_hex_address),
    PiiFormat(
        "social_security", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(_DATE, end=r"(?:(?=T\d)|(?!\w|[./-]\d))"),
        _rewrite_date,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(_TEN_DIGIT_PHONE, prefix=r"(?:\+?1[ .-]?)?"),
        _rewrite_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"(?:[ .-]?\d){7,13}", prefix=_COUNTRY_CODE),
        _rewrite_phone,
    ),
    PiiFormat(
        "phone", _compile_number_pattern(_PHONE_AFTER_ZERO, prefix="0"), _rewrite_phone
    ),
)

# Every PII match contains one of these, so text without them can skip the full regex scan.
PII_PREFILTER = re.compile(r"[0-9@=:_-]|AKIA|Bearer")
