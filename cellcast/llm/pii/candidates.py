"""High-recall patterns that generate candidate PII spans, and feature extraction for them."""

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from cellcast.llm.pii.formats import Span, extract_digits, passes_luhn

_AT_PATTERN = r" ?[(\[]at[)\]] ?"
_DOT_PATTERN = r"(?:\.| ?[(\[]dot[)\]] ?)"
_NAME_PATTERN = "[A-Z][a-z]{1,20}"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET_PATTERN = "(?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Way)"

# (entity type, pattern) pairs, where the only capture group is the span. The patterns work in both
# Python and RE2 and avoid catastrophic backtracking: a secret consumes its whole run of key
# characters, which is scanned only a few times, and all other quantifiers are bounded.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"\b([\w.+-]{{1,64}}{_AT_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}\w{{1,30}}){{1,4}})",
    ),
    ("ip", r"\b((?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4})\b"),
    ("card", r"\b(\d{12,19})\b"),
    ("card", r"\b(\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})\b"),
    ("phone", r"(\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4})\b"),
    ("phone", r"((?:\(\d{2,4}\)|\b\d{2,4})[ ./-]?\d{3,4}[ .-]?\d{3,4})\b"),
    ("national_id", r"\b(\d{3}[ -]?\d{2}[ -]?\d{4})\b"),
    ("iban", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)\b"),
    ("birth_date", r"\b(\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})\b"),
    (
        "birth_date",
        rf"\b(\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}})\b",
    ),
    ("address", rf"\b(\d{{1,5}}(?: {_NAME_PATTERN}){{1,3}} {_STREET_PATTERN})\b"),
    (
        "name",
        rf"\b(?:(?:Dr|Mr|Mrs|Ms|Prof)\.|[Nn]ame is|[Nn]ame:) ({_NAME_PATTERN}(?: {_NAME_PATTERN})?)\b",
    ),
    ("secret", r"""[:=] ?["']?([\w!#$%&*+/@^~-]{6,})"""),
    ("secret", r"\b([A-Z0-9]{16,}|[0-9a-f]{32,}|[a-z]{2,8}[_-][A-Za-z0-9_-]{20,})\b"),
)

# Keywords that indicate the type of the value that follows them.
CONTEXT_KEYWORDS = {
    "email": "e-mail email mail write",
    "ip": "client host ip ipv6 server",
    "card": "amex card credit debit mastercard visa",
    "phone": "call cell fax mobile phone tel telephone",
    "national_id": "security social ssn taxpayer",
    "iban": "account bank iban transfer",
    "birth_date": "birth birthday born dob",
    "address": "address lives resides ship",
    "name": "dr mr mrs ms name prof",
    "secret": "apikey bearer key passphrase passwd password pwd secret token",
    "harmless": (
        "build checksum commit dated file id invoice isbn md5 model order part product published "
        "ref serial sha sha1 sha256 sku time timestamp total tracking updated version"
    ),
}

_CONTEXT_CHARS = 48
_ENTITY_TYPES = list(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))
_KEYWORD_GROUP_INDEX = {
    word: index
    for index, keywords in enumerate(CONTEXT_KEYWORDS.values())
    for word in keywords.split()
}
_API_KEY_PREFIX_PATTERN = re.compile("AKIA|ASIA|AIza|gh[opsu]_|[ps]k[_-]|xox[abp]-")


def find_candidate_spans(
    text: str, patterns: Iterable[tuple[str, str]] = CANDIDATE_PATTERNS
) -> list[Span]:
    """Return the distinct spans matched by `patterns`. Spans may overlap."""
    spans = (
        Span(kind, *match.span(1))
        for kind, pattern in patterns
        for match in re.finditer(pattern, text, re.ASCII)
    )
    return list(dict.fromkeys(spans))


def extract_span_features(text: str, spans: list[Span]) -> np.ndarray:
    """Return a feature vector per span: one-hot entity type, format and context features."""
    return np.array(
        [
            [
                *(span.kind == kind for kind in _ENTITY_TYPES),
                *_extract_format_features(text[span.start : span.end]),
                *_extract_context_features(text, span),
            ]
            for span in spans
        ],
        float,
    )


def iban_remainder(account: str) -> int:
    """Return the ISO 7064 remainder of an alphanumeric account number; 1 for a valid IBAN."""
    # Process one character at a time, since Python refuses to parse ints with thousands of digits.
    remainder = 0
    for char in account[4:] + account[:4]:
        value = int(char, 36)
        remainder = (remainder * (10 if value < 10 else 100) + value) % 97
    return remainder


def _extract_format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = re.findall("[A-Za-z0-9]+", value) or ["0"]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        len(digits),
        *(
            len(re.findall(char_class, value)) / len(value)
            for char_class in ("[0-9]", "[a-z]", "[A-Z]")
        ),
        *map(value.count, " (+-./:"),
        len(groups),
        len(groups[0]),
        max(map(len, groups)),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        re.fullmatch("[0-9a-f]+", value) is not None,
        _API_KEY_PREFIX_PATTERN.match(value) is not None,
        len(digits) > 12 and passes_luhn(digits),
        value[:2].isupper() and iban_remainder("".join(groups)) == 1,
    ]


def _extract_context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    keyword_proximity = [0.0] * len(CONTEXT_KEYWORDS)
    words = re.findall("[a-z0-9]+", before.lower())
    for distance, word in zip(range(len(words), 0, -1), words, strict=True):
        if word in _KEYWORD_GROUP_INDEX:
            keyword_proximity[_KEYWORD_GROUP_INDEX[word]] = 1 / distance
    same_kind_proximity = keyword_proximity[list(CONTEXT_KEYWORDS).index(span.kind)]
    return [
        *keyword_proximity,
        same_kind_proximity,
        same_kind_proximity - keyword_proximity[-1],
        re.search("""= ?["']?$""", before) is not None,
        re.search(r"[0-9][./:-]$|\+[0-9]{0,3} ?$", before) is not None,
        re.match("[./:-][0-9]", after) is not None,
    ]
