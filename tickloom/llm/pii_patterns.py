"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A match only counts if its capture group matched. Otherwise the pattern just consumes a prefix that cannot
# succeed, which keeps the search linear on long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])++)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")
_DIGITS = "0123456789"


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit in _DIGITS]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(found.count, _DIGITS)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Invalid matches are dropped without trying shorter ones."""
    detectors = [("email", _EMAIL, bool)] if "@" in text else []
    if any(digit in text for digit in _DIGITS):
        detectors += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(match.group())
    ]
