"""Detect and redact PII in DataFrames of documents, in a single pass without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from cellcast.llm.pii.candidates import CANDIDATE_PATTERNS, find_candidate_spans
from cellcast.llm.pii.classifier import SpanClassifier
from cellcast.llm.pii.examples import AnnotatedText, generate_synthetic_examples
from cellcast.llm.pii.formats import STRICT_FORMATS, Span, find_strict_spans
from cellcast.llm.tables import hash_sample, sanitize_text

MAX_EXAMPLES = 2000

# Spans with the same start offset are sorted in this order.
ENTITY_TYPES = list(
    dict.fromkeys([*STRICT_FORMATS, *(kind for kind, _ in CANDIDATE_PATTERNS)])
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "strict": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Redactor:
    """Detects and redacts strict-format spans and any other candidates its classifier accepts.

    An accepted secret takes precedence over all candidates it contains. Other overlaps between
    accepted candidates are resolved by highest probability, then longest span, then earliest start.
    Candidates fully covered by strict spans are dropped. Null and empty texts have no spans, and
    long texts are not truncated. All rows, including duplicates, and all other columns are
    preserved. Empty input returns no rows.
    """

    classifier: SpanClassifier

    @classmethod
    def from_made_up_examples(cls, count: int = MAX_EXAMPLES, seed: int = 0) -> Self:
        """Train on `count` synthetic examples, for a corpus without annotations."""
        return cls(SpanClassifier.fit(generate_synthetic_examples(count, seed)))

    @classmethod
    def fit(cls, annotated: DataFrame, max_examples: int = MAX_EXAMPLES) -> Self:
        """Train on a hash sample of up to `max_examples` rows with `text` and all its `spans`.

        Each span is a struct of `kind`, `start` and `end`. Rows with null `spans` are ignored.
        """
        labeled = annotated.dropna(subset="spans").select(
            sanitize_text().alias("text"), "spans"
        )
        sampled_rows = hash_sample(
            labeled, xxhash64("text", "spans"), max_examples
        ).collect()
        examples = (
            AnnotatedText(
                text, [Span(span.kind, span.start, span.end) for span in spans]
            )
            for text, spans in sampled_rows
        )
        return cls(SpanClassifier.fit(examples))

    def spans(self, column: str = "text") -> Column:
        """Return the PII spans in a text column, sorted by start and then by `ENTITY_TYPES` order.

        Each entry has `kind`, `start` and `end` (in code points), a `strict` flag for strict-format
        matches, and a `probability`, which is 1 for strict matches.
        """
        classifier = self.classifier

        def detect_spans(texts: pa.Array) -> pa.Array:
            findings_by_row = [[] for _ in range(len(texts))]
            for row, _, findings in _detect_pii(classifier, texts):
                findings_by_row[row] = findings
            return pa.array(findings_by_row, _FINDINGS_TYPE)

        return arrow_udf(detect_spans, from_arrow_type(_FINDINGS_TYPE))(
            sanitize_text(column)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a tag for its entity type, such as `[EMAIL]`.

        Overlapping spans are merged under the first span's tag. Texts without spans, including
        nulls, are unchanged.
        """
        classifier = self.classifier

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted_texts = [None] * len(texts)
            for row, text, findings in _detect_pii(classifier, texts):
                redacted_texts[row] = _redact_text(text, findings)
            return pa.array(redacted_texts, pa.string())

        replacement = arrow_udf(redact_batch, "string")(sanitize_text())
        return docs.withColumn("text", coalesce(replacement, "text"))


def _detect_pii(
    classifier: SpanClassifier, texts: pa.Array
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield (row index, text, findings) for each text that contains PII.

    Arrow's linear-time regex engine acts as a prefilter: only patterns that match a text are run
    on it in Python.
    """

    def match_mask(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)

    format_masks = {
        kind: match_mask(pii_format.pattern)
        for kind, pii_format in STRICT_FORMATS.items()
    }
    candidate_masks = {rule: match_mask(rule[1]) for rule in CANDIDATE_PATTERNS}
    for row in np.flatnonzero(
        np.any([*format_masks.values(), *candidate_masks.values()], axis=0)
    ):
        text = texts[row].as_py()
        kinds = (kind for kind, mask in format_masks.items() if mask[row])
        strict_spans = [
            span for kind in kinds for span in find_strict_spans(text, kind)
        ]
        strict_coverage, accepted_coverage = np.zeros((2, len(text)), bool)
        for span in strict_spans:
            strict_coverage[span.start : span.end] = True
        candidates = find_candidate_spans(
            text, (rule for rule, mask in candidate_masks.items() if mask[row])
        )
        uncovered = [
            span
            for span in candidates
            if not strict_coverage[span.start : span.end].all()
        ]

        findings = [(*span, True, 1.0) for span in strict_spans]
        accepted = _drop_spans_inside_secrets(classifier.accept(text, uncovered))
        for probability, span in sorted(accepted, key=_span_priority_key):
            if not accepted_coverage[span.start : span.end].any():
                accepted_coverage[span.start : span.end] = True
                findings.append((*span, False, probability))
        if findings:
            yield row, text, sorted(
                findings,
                key=lambda item: (item[1], ENTITY_TYPES.index(item[0]), item[2]),
            )


def _drop_spans_inside_secrets(
    accepted: list[tuple[float, Span]],
) -> Iterator[tuple[float, Span]]:
    """Drop spans nested in a secret, since selecting one would leave the rest of it unredacted."""
    secret_start = secret_end = 0
    for probability, span in sorted(
        accepted, key=lambda item: (item[1].start, -item[1].end)
    ):
        if span.end > secret_end or (span.start, span.end) == (
            secret_start,
            secret_end,
        ):
            yield probability, span
            if span.kind == "secret":
                secret_start, secret_end = span.start, span.end


def _span_priority_key(accepted: tuple[float, Span]) -> tuple:
    probability, span = accepted
    return -probability, span.start - span.end, span.start


def _redact_text(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
