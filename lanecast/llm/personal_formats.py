"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each rewriter takes the matched text and returns its pseudonym, or None if the value is invalid.
Separators and case are preserved and do not affect the permutation, so a value maps to the same
pseudonym regardless of formatting.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from ipaddress import IPv6Address
from string import ascii_lowercase, digits

from lanecast.llm.feistel import Permutation

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
# Valid area, group and serial numbers for social security numbers.
_SOCIAL_SECURITY_PARTS = (
    [n for n in range(1, 900) if n != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX, _HEX_LETTERS = "[0-9A-Fa-f]", "abcdef"
# Regex ranges for non-ASCII Latin-1 letters, and the lowercase ones with a Latin-1 uppercase form.
_LATIN = "À-ÖØ-öø-ÿ"
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _normalize_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _replace_alphanumerics(template: str, chars: Iterable[str]) -> str:
    """Replace the template's letters and digits with ``chars``, preserving case and separators."""
    new_chars = iter(chars)
    return "".join(
        (
            (next(new_chars).upper() if char.isupper() else next(new_chars))
            if char.isalnum()
            else char
        )
        for char in template
    )


def _permute_chars(
    text: str, permutation: Permutation, tweak: str, letters: str = ascii_lowercase
) -> str:
    """Permute the text, preserving each character's class: digit, letter or accented letter."""
    chars = _normalize_alphanumerics(text)
    char_classes = (digits, letters, _ACCENTED)
    alphabets = [
        next((alphabet for alphabet in char_classes if char in alphabet), char)
        for char in chars
    ]
    return _replace_alphanumerics(text, permutation.of_choices(chars, alphabets, tweak))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_card(text: str, permutation: Permutation) -> str | None:
    number = _normalize_alphanumerics(text)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_chars(number[1:-1], permutation, f"card {number[0]}")
    return _replace_alphanumerics(text, payload + luhn_check_digit(payload))


def _permute_iban(text: str, permutation: Permutation) -> str | None:
    iban = _normalize_alphanumerics(text)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_chars(account, permutation, f"iban {country}")
    return _replace_alphanumerics(
        text, country + iban_check_digits(country, account) + account
    )


def _permute_ssn(text: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if not all(
        part in allowed
        for part, allowed in zip(parts, _SOCIAL_SECURITY_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.of_choices(parts, _SOCIAL_SECURITY_PARTS, "ssn")
    )


def _permute_phone(text: str, permutation: Permutation) -> str | None:
    number = _normalize_alphanumerics(text)
    if text.startswith("+") and not text.startswith("+1"):
        if not 8 <= len(number) <= 15:
            return None
        return _replace_alphanumerics(
            text, number[:2] + _permute_chars(number[2:], permutation, f"+{number[:2]}")
        )
    # Keep dialable North American area codes and exchanges (leading digit 2-9) dialable.
    alphabets = [
        ("01" if digit in "01" else digits[2:]) if i in (0, 3) else digits
        for i, digit in enumerate(number[-10:])
    ]
    return _replace_alphanumerics(
        text, [*number[:-10], *permutation.of_choices(number[-10:], alphabets, "+1")]
    )


def _permute_ipv4_address(text: str, permutation: Permutation) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in text.split(".")]
    if not all(
        octet in alphabet for octet, alphabet in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, permutation.of_choices(octets, alphabets, "ip")))


def _permute_ipv6_address(text: str, permutation: Permutation) -> str | None:
    try:
        IPv6Address(text)
    except ValueError:
        return None
    # Preserve the first group. Also preserve leading zeros, since other notations omit them.
    prefix, *groups = filter(None, text.lower().split(":"))
    if len(groups) < 2 or not "".join(groups).strip("0"):
        return None
    alphabets = list(prefix)
    for group in groups:
        leading_zeros = len(group) - len(group.lstrip("0"))
        for i, char in enumerate(group):
            allowed_digits = (
                "0"
                if i < leading_zeros
                else digits[1:] if i == leading_zeros else digits
            )
            alphabets.append(allowed_digits if char.isdigit() else _HEX_LETTERS)
    return _replace_alphanumerics(
        text,
        permutation.of_choices(
            _normalize_alphanumerics(text), alphabets, f"ipv6 {prefix}"
        ),
    )


def _permute_mac_address(text: str, permutation: Permutation) -> str | None:
    # Skip all-digit matches, which are just as likely to be a timestamp or a list of numbers.
    if _normalize_alphanumerics(text).isdigit():
        return None
    return _permute_chars(text, permutation, "hardware", _HEX_LETTERS)


def _permute_date(text: str, permutation: Permutation) -> str | None:
    first, first_sep, second, second_sep, third = re.split(r"(\W+)", text)
    if first.isdigit() and len(first) == 4:
        order = ("year", "month", "day")
    elif first.isalpha() or first_sep == "/" and int(first) <= 12:
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    raw_fields = dict(zip(order, (first, second, third), strict=True))
    has_month_name = raw_fields["month"].isalpha()
    month = (
        _MONTHS.index(raw_fields["month"]) + 1
        if has_month_name
        else int(raw_fields["month"])
    )
    try:
        day = date(int(raw_fields["year"]), month, int(raw_fields["day"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    num_days = (_LAST_DAY - _FIRST_DAY).days + 1
    day = _FIRST_DAY + timedelta(
        permutation.of_number((day - _FIRST_DAY).days, num_days, "date")
    )

    width = 1 if has_month_name or 1 in map(len, raw_fields.values()) else 2
    fields = {name: f"{getattr(day, name):0{width}}" for name in order}
    if has_month_name:
        fields["month"] = _MONTHS[day.month - 1]
    if first_sep == "/" and order[0] == "day":
        order = ("month", "day", "year")
    return (
        fields[order[0]] + first_sep + fields[order[1]] + second_sep + fields[order[2]]
    )


def _permute_email(text: str, permutation: Permutation) -> str:
    address, dot, tld = text.rpartition(".")
    return _permute_chars(address, permutation, f"email {tld.lower()}") + dot + tld


def _permute_credential(text: str, permutation: Permutation) -> str:
    prefix = re.match(r"A[KS]IA|\w+ ?[=:] ?[\"']?", text)[0]
    return prefix + _permute_chars(text[len(prefix) :], permutation, "credential")


def _standalone_number_pattern(pattern: str) -> str:
    """Wrap a pattern so that it cannot match inside a longer word, decimal or dotted number."""
    return rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d)"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Country-specific lengths are tried first to avoid capturing a trailing word or amount.
    """
    country_patterns = "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"\w{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}\d\d)(?:{country_patterns}|{fallback_pattern})\b"


# Maps each PII kind to (pattern, rewriter). Earlier entries take precedence at the same position.
FORMATS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        rf"(?<![\w.%+-])[\w{_LATIN}.%+-]{{1,64}}+"
        rf"@(?:[A-Za-z{_LATIN}0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}\b",
        _permute_email,
    ),
    "credential": (
        r"\bA[KS]IA[A-Z0-9]{16}\b"
        r"|(?i:password|passwd|secret|token|api_key)(?: ?= ?[\"']?|: ?[\"'])[^\W_][\w+/-]{7,511}",
        _permute_credential,
    ),
    "ipv6_address": (
        rf"(?<![\w:])[23Ff]{_HEX}{{3}}(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?(?!\w|[.:]\w)",
        _permute_ipv6_address,
    ),
    "hardware_address": (
        rf"(?<!\w)(?<!\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?!\w|[:-]\w)",
        _permute_mac_address,
    ),
    "iban": (_iban_pattern(), _permute_iban),
    "card": (
        _standalone_number_pattern(
            r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    "social_security": (_standalone_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ip_address": (
        _standalone_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ipv4_address,
    ),
    "phone": (
        _standalone_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
            r"|\+[2-9]\d{0,2}+(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"
        ),
        _permute_phone,
    ),
    "date": (
        r"(?<![\w-])\d{4}-\d\d-\d\d(?=T\d\d)|"
        + _standalone_number_pattern(
            r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
            rf"|{_MONTH_PATTERN} \d\d?, \d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}"
        ),
        _permute_date,
    ),
}
# Every supported value contains a match for this pattern, and no value spans multiple lines.
PREFILTER_PATTERN = r"[0-9@=:]|A[KS]IA"
