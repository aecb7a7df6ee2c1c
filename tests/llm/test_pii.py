"""Tests for PII detection and redaction. All names, numbers and keys are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm import queries
from cellcast.llm.pii.examples import generate_synthetic_examples
from cellcast.llm.pii.formats import find_strict_spans
from cellcast.llm.pii.redaction import Redactor
from cellcast.llm.tables import read_corpus_table
from cellcast.storage import literal_table
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import values

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._+- (0é٣",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0007",
    "4111111111111111",
    "+1 555 0100",
]


def reference_spans(text, kind):
    """Find the spans of one PII type with a naive regex search and validation."""

    def is_valid(match):
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return [
        (kind, *m.span()) for m in re.finditer(PATTERNS[kind], text) if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def redactor():
    return Redactor.from_made_up_examples()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_strict_spans_match_regex_reference(text):
    for kind in PATTERNS:
        assert list(find_strict_spans(text, kind)) == reference_spans(text, kind)


def test_redaction_depends_on_context(spark, redactor):
    cases = {
        "🌧 Write to ann.9@mail.example today.": "🌧 Write to [EMAIL] today.",
        "from 192.0.2.171 4111111111111111 on": "from [IP] [CARD] on",
        "on +1 (202) 555-0100 4111111111111111": "on [PHONE] [CARD]",
        "as root@192.0.2.1 again": "as [EMAIL] again",
        "Please call 202-555-0100 after six.": "Please call [PHONE] after six.",
        "She was born on 12/03/1980 in town.": "She was born on [BIRTH_DATE] in town.",
        "Ask Dr. Zorblat Quux, or ann [at] mail [dot] example.": "Ask Dr. [NAME], or [EMAIL].",
        "with password=x7Kq92LmZp04 set": "with password=[SECRET] set",
    }
    non_pii_texts = [
        "Your order 202-555-0100 has shipped.",
        "It was published 12/03/1980 in town.",
        "See commit 0123456789abcdef0123456789abcdef01234567 for that.",
        "Licensed under version 2.0. Note: nothing follows at 10:30:15.",
        "The number 4111111111111112 fails its check, as does 192.0.2.256 here.",
    ]
    redacted_df = redactor.redact(documents(spark, [*cases, *non_pii_texts]))
    assert values(redacted_df, "text") == [*cases.values(), *non_pii_texts]


@pytest.mark.parametrize("length", [600, 6000])
def test_long_secrets_are_fully_redacted(spark, redactor, length):
    # These keys are synthetic test data.
    mixed, hexadecimal, upper = (
        unit * (length // 6) for unit in ("x7Kq9L", "3fa90c", "QZ7K2M")
    )
    keys = [
        ("token=", mixed),
        ("token: ", upper),
        ("token=", f"sk-{mixed[:32]}+{mixed}"),
        ("Bearer ", hexadecimal),
        ("key ", upper),
        ("", f"ghp_{mixed}"),
    ]
    docs_df = documents(spark, [f"use {prefix}{key} for it" for prefix, key in keys])
    expected = [f"use {prefix}[SECRET] for it" for prefix, _ in keys]
    assert values(redactor.redact(docs_df), "text") == expected


def test_precision_and_recall_on_unseen_examples(spark, redactor):
    examples = list(generate_synthetic_examples(500, seed=1))
    detections = values(
        documents(spark, [text for text, _ in examples]), redactor.spans()
    )
    predicted = {(i, *span[:3]) for i, spans in enumerate(detections) for span in spans}
    ground_truth = {
        (i, *span) for i, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & ground_truth) / len(predicted) > 0.93
    assert len(predicted & ground_truth) / len(ground_truth) > 0.93


def test_handles_edge_case_and_adversarial_texts(spark, redactor):
    runs = [unit * 100_000 for unit in ("a", "1", "1.", "a@", "+1", "A1", "=")]
    texts = [*EDGE_CASE_TEXTS, make_prose(30_000, 0)]
    rows = [*texts, (0, None), (None, "no id")]
    docs_df = documents(spark, rows)
    assert redactor.redact(docs_df).collect() == docs_df.collect()
    assert values(docs_df, redactor.spans()) == [[]] * len(rows)

    adversarial_df = documents(
        spark, [f"{run} or a@b.example at 192.0.2.1" for run in runs + texts[-1:]]
    )
    assert all(
        t.endswith(" or [EMAIL] at [IP]")
        for t in values(redactor.redact(adversarial_df), "text")
    )
    assert redactor.redact(documents(spark, [])).collect() == []


def test_fit_learns_from_custom_annotations(spark):
    rows = [
        (f"order {1_000_000_007 * n % 10**10:010}", [("phone", 6, 16)])
        for n in range(40)
    ]
    rows += [(f"call {1_000_000_009 * n % 10**10:010}", []) for n in range(40)] + [
        (None, None)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    trained = Redactor.fit(literal_table(spark, rows, schema))
    docs_df = documents(spark, ["order 2025550100", "call 2025550100", "a@b.example"])
    assert values(trained.redact(docs_df), "text") == [
        "order [PHONE]",
        "call 2025550100",
        "[EMAIL]",
    ]
    untrained = Redactor.fit(literal_table(spark, [], schema))
    assert values(untrained.redact(docs_df), "text")[::2] == [
        "order 2025550100",
        "[EMAIL]",
    ]


def test_report_counts_and_hashes_strict_spans(spark, medium_data):
    texts = dict(
        values(read_corpus_table(spark, medium_data, "documents"), "doc_id", "text")
    )
    report = queries.personal_data(spark, medium_data).collect()
    assert len(report) == len(texts)
    for row in report:
        by_kind = [reference_spans(texts[row.doc_id], kind) for kind in PATTERNS]
        sorted_spans = sorted(
            (span for spans in by_kind for span in spans), key=lambda span: span[1]
        )
        serialized = [":".join(map(str, span)) for span in sorted_spans]
        assert list(row[1:5]) == [len(spans) for spans in by_kind]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in serialized
        ] == serialized
        assert row.spans == "" or re.search("[0-9=]|AKIA", texts[row.doc_id])
