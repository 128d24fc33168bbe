"""High-precision PII detection using regex patterns and validators."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span, given as code point offsets into its text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(text)) <= 19 and luhn_sum(digits) % 10 == 0
    )


# Maps each PII kind to (required character, regex, validator). The first two patterns have optional
# suffixes to avoid rescanning long runs of letters or digits.
_RULES: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (".", re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
