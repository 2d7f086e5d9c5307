"""Detect PII with regexes and validators: emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]+", "", text)


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# The email and IP patterns also match their leading run alone, which the validator then rejects.
# If the regex failed there instead, it would retry at each later character, taking quadratic time.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
}

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by start offset.

    A match that fails validation is discarded entirely; its substrings are not rescanned.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, validator) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in filter(validator, pattern.finditer(text))
    ]
    return sorted(spans, key=lambda span: span.start)
