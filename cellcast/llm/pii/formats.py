"""Rule-based PII detection using strict patterns and validators. Matches are always redacted."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text range from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int


class PiiFormat(NamedTuple):
    """A regex, the character class of a match's leading run, and a validator for the match."""

    pattern: str
    opening: str
    is_valid: Callable[[str], bool]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a number passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 14 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

STRICT_FORMATS = {
    "email": PiiFormat(
        rf"{_EMAIL_LOCAL_CHARS}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
        bool,
    ),
    "ip": PiiFormat(r"[0-9]+(?:\.[0-9]+){3}", "[0-9]", _is_ip),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])+", "[0-9]", _is_card),
    "phone": PiiFormat(r"\+[0-9][ ().0-9-]+[0-9]", "", _is_phone),
}


def find_strict_spans(text: str, kind: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of a format that pass validation.

    A pattern that fails at the start of a run of leading characters also fails inside that run.
    Skipping those positions keeps the search linear on texts that consist of one long run.
    """
    pattern, leading_chars, is_valid = STRICT_FORMATS[kind]
    match_at = re.compile(pattern).match
    search_next_run = re.compile(
        f"(?<!{leading_chars}){pattern}" if leading_chars else pattern
    ).search
    position = 0
    while match := match_at(text, position) or search_next_run(text, position):
        if is_valid(match[0]):
            yield Span(kind, *match.span())
        position = match.end()
