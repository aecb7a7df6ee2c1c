"""Synthetic training examples for corpora without manual PII annotations.

All values are generated. PII values and similar-looking hard negatives are inserted into filler
text, with and without their usual context keywords, and sometimes adjacent to each other.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from cellcast.llm.pii.candidates import iban_remainder
from cellcast.llm.pii.formats import Span, extract_digits, passes_luhn


class AnnotatedText(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: list[Span]


class _ExampleTemplate(NamedTuple):
    """Pipe-separated alternatives for a value's prefix (`leads`) and for the value itself.

    `kind` is None for non-PII values. `<x3>` expands to 3 characters from alphabet x, and
    `<W>` to a capitalized word.
    """

    kind: str | None
    leads: str
    values: str


_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "x": string.ascii_letters + string.digits,
}

_PHONE_TEMPLATES = (
    "<d3>-<d3>-<d4>|<d3>.<d3>.<d4>|<d3> <d3> <d4>|0<d2> <d4> <d4>|0<d3>/<d7>|<d10>"
)
_DATE_TEMPLATES = "1<d1>/0<d1>/19<d2>|2<d1>.1.19<d2>|19<d2>-0<d1>-1<d1>|1<d1> March 19<d2>|May <d1>, 20<d2>"
_CARD_TEMPLATES = "<d13>|<d15>|<d16>|<d16>|<d19>|<d4> <d4> <d4> <d4>|<d4>-<d4>-<d4>-<d4>|<d4> <d6> <d5>"
_IBAN_TEMPLATES = "<U2><d20>|<U2><d2><U4><d14>|<U2><d2> <d4> <d4> <d4> <d4> <d2>"
_SECRET_TEMPLATES = "<h32>|<h40>|<h64>|<K20>|<x24>|<x40>"
_NON_PII_PREFIXES = (
    "order |invoice no. |ISBN |serial number |tracking id: |ref |SKU |total |timestamp="
)

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email", "|mail |write to ", "<l6> [at] <l7> [dot] com|<l4>.<l5>(at)<l6>.org"
    ),
    _ExampleTemplate(
        "ip",
        "|client |IP ",
        "2001:db8:<h4>:<h3>:<h4>:<h4>:<h2>:<h4>|2001:db8:<h4>::<h4>",
    ),
    _ExampleTemplate(
        None, "|at |time ", "1<d1>:2<d1>:3<d1>|<d1>:<d1>:<d1>|<d2>:<d2>:<d2>:<d2>"
    ),
    _ExampleTemplate("card", "|||card |Visa |credit card number: ", _CARD_TEMPLATES),
    _ExampleTemplate(None, f"|||||{_NON_PII_PREFIXES}", f"{_CARD_TEMPLATES}|<d12>"),
    _ExampleTemplate(
        "phone",
        "|||call |Tel: ",
        "+<d1> (<d3>) <d3>-<d4>|+<d2> <d3> <d7>|(<d3>) <d3>-<d4>",
    ),
    _ExampleTemplate(
        "phone",
        "call |call me on |phone: |Tel. |mobile |fax |phone number is ",
        _PHONE_TEMPLATES,
    ),
    _ExampleTemplate(
        None, f"|||{_NON_PII_PREFIXES}", f"{_PHONE_TEMPLATES}|<d8>|<d9>|19<d2>-20<d2>"
    ),
    _ExampleTemplate(
        "national_id", "SSN |SSN: |social security number ", "<d3>-<d2>-<d4>|<d9>"
    ),
    _ExampleTemplate("national_id", "", "<d3>-<d2>-<d4>"),
    _ExampleTemplate("iban", "|IBAN |account: |transfer to ", _IBAN_TEMPLATES),
    _ExampleTemplate(None, f"||{_NON_PII_PREFIXES}", _IBAN_TEMPLATES),
    _ExampleTemplate(
        "birth_date",
        "born |born on |DOB: |date of birth |birthday is ",
        _DATE_TEMPLATES,
    ),
    _ExampleTemplate(None, "||on |published |updated: |dated ", _DATE_TEMPLATES),
    _ExampleTemplate(
        "address", "|lives at |ship to |Address: ", "<d3> <W> Street|<d2> <W> <W> Road"
    ),
    _ExampleTemplate(
        "name", "Mr. |Mrs. |Ms. |Dr. |Prof. |my name is |Name: ", "<W>|<W> <W>"
    ),
    _ExampleTemplate(None, "file name: |product name is |model name: ", "<W>|<W> <W>"),
    _ExampleTemplate(
        "secret",
        'token = "|token: |api_key="|secret=|key = \'|Bearer ',
        _SECRET_TEMPLATES,
    ),
    _ExampleTemplate(
        "secret",
        'password=|password: |passwd=|pwd = "',
        "<x8>|<x12>|<x16>|<l12>|<l6><d2>!",
    ),
    _ExampleTemplate(
        "secret", "||key ", "AKIA<K16>|AKIA<U16>|ghp_<x36>|sk-<x32>|xoxb-<x24>"
    ),
    _ExampleTemplate(
        None, "||commit |sha256: |checksum=|md5 |build id=", _SECRET_TEMPLATES
    ),
    _ExampleTemplate(None, "", "<U16>|<U20>|<U26>|<l5>-<l9>-<l12>|<l4>_<l10>_<l12>"),
    _ExampleTemplate(
        None, 'Note: |<l5>: |<l4>=|class="|https:', "<l6>|<l12>|<W>|<d3>px|<x8>|//<l8>"
    ),
    _ExampleTemplate(
        None, "|version ", "<d2>.<d3>.<d3>.<d3>|<d3>.<d3>.<d3>.<d2>|<d1>.<d1>.<d4>"
    ),
)


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[AnnotatedText]:
    """Yield `count` short annotated texts, each containing a few generated values."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for kind, prefixes, values in rng.choices(_EXAMPLE_TEMPLATES, k=4):
            filler = (
                f"<l{rng.randint(2, 8)}> " for _ in range(rng.choice([0, 1, 3, 6, 10]))
            )
            prefix = _expand_template(
                "".join(filler) + rng.choice(prefixes.split("|")), rng
            )
            value = _with_check_digits(
                kind, _expand_template(rng.choice(values.split("|")), rng)
            )
            start = len(text) + len(prefix)
            if kind:
                spans.append(Span(kind, start, start + len(value)))
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            text += (
                prefix
                + value
                + closing_quote
                + rng.choice([" ", " ", ", ", ". ", ".\n"])
            )
        yield AnnotatedText(text, spans)


def _expand_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    return re.sub(
        r"<(\w)(\d+)>",
        expand_placeholder,
        template.replace("<W>", f"<U1><l{rng.randint(3, 8)}>"),
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02d}{value[4:]}"
    return value
