"""Regex patterns for standard PII formats, and validation checks for each PII kind."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Each pattern's capture group is set only on a real match. Consuming a non-matching run in one go, instead of
# retrying from each of its characters, keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_DIGIT = re.compile("[0-9]")
_NUMBER = re.compile("[0-9]+")
_EMAIL_LIKE = re.compile(r"\w(@|\W+at\W+| @ )\w[\w-]*(\.|\W+dot\W+)\w", re.IGNORECASE)


class Span(NamedTuple):
    """A PII span over code points [`start`, `end`). `learned` is true for tagger spans, false for regex spans."""

    kind: str
    start: int
    end: int
    learned: bool = False


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each kind, excluding implausible values."""
    has_digit = _DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and is_plausible(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether the value could be PII of the given kind, regardless of its separators."""
    if kind == "email":
        return "." in value.partition("@")[2] or bool(_EMAIL_LIKE.search(value))
    numbers = _NUMBER.findall(value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(number.lstrip("0")[:4] or 0) <= 255 for number in numbers
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(
        value // 10 + value % 10 for value in doubled
    )
