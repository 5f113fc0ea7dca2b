"""PII spans and regex-based detection of emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "address", "iban", "person", "secret", "ssn")

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}


class Span(NamedTuple):
    """A PII span with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(extract_digits(found)) <= 15


# Maps each kind to its regex (captured in group 1) and validator. A match that fails at the start
# of a character run fails throughout it, so a second branch skips the run to keep the search linear.
_PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]+(?:\.[0-9]+){3})|[0-9]+", _is_ip),
    "card": (r"([0-9](?:[ -]?[0-9])+)", _is_card),
    "phone": (r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}

# Every PII match contains one of these characters, and no match spans multiple lines.
_ANCHOR = re.compile("[0-9@]")


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line in which a pattern could match."""
    end = 0
    while anchor := _ANCHOR.search(text, end):
        start = text.rfind("\n", 0, anchor.start()) + 1
        line_feed = text.find("\n", anchor.end())
        end = len(text) if line_feed < 0 else line_feed
        yield start, text[start:end]


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            if match[1] and is_valid(match[1]):
                yield Span(kind, *match.span())
