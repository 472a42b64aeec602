"""Detect PII in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Strip all characters except ASCII digits."""
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


# Only matches that capture `rest` are candidates. The email and IP patterns also consume prefixes
# that fail to match in full, because retrying from each character would take quadratic time.
_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?",
        bool,
    ),
    "ip": (r"[0-9][0-9]*+(?P<rest>\.[0-9]++\.[0-9]++\.[0-9]+)?", _is_ip),
    "card": (r"[0-9](?P<rest>(?:[ -]?[0-9])++)", _is_card),
    "phone": (r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])", _is_phone),
}

PII_TYPES = tuple(_DETECTORS)


def find_personal_data(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, ordered by PII type and start offset.

    Spans of the same type never overlap; spans of different types may.
    """
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in re.finditer(pattern, text)
        if match["rest"] and is_valid(match[0])
    ]
