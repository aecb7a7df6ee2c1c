"""Gradient-boosted trees that classify candidate spans as PII or non-PII."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from cellcast.llm.boosting import FlatForest, HistogramBoosting, sigmoid
from cellcast.llm.pii.candidates import find_candidate_spans, extract_span_features
from cellcast.llm.pii.examples import AnnotatedText
from cellcast.llm.pii.formats import Span

MIN_PRECISION = 0.95
DEFAULT_LEARNER = HistogramBoosting(
    trees=50, depth=5, learning_rate=0.4, bins=32, min_leaf_weight=0.5, l2=1.0
)

# Every nth annotated text is held out from training and used for calibration.
_CALIBRATION_MODULUS = 3
_NEWTON_STEPS = 25
_SPANS_PER_BATCH = 4096


class SpanClassifier(NamedTuple):
    """A tree ensemble with Platt-scaled margins and a probability threshold per entity type."""

    forest: FlatForest
    scaling: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[AnnotatedText],
        min_precision: float = MIN_PRECISION,
        learner: HistogramBoosting = DEFAULT_LEARNER,
    ) -> Self:
        """Train a classifier, labeling a candidate positive if it exactly matches an annotation.

        Each entity type gets the lowest threshold of at least 0.5 that achieves `min_precision`
        on held-out texts. A type that never achieves it is always rejected.
        """
        features, labels, kinds, held_out = [], [], [], []
        for index, (text, annotations) in enumerate(examples):
            spans = find_candidate_spans(text)
            features.extend(extract_span_features(text, spans))
            labels.extend(span in annotations for span in spans)
            kinds.extend(span.kind for span in spans)
            held_out.extend([index % _CALIBRATION_MODULUS == 0] * len(spans))
        features, labels, held_out = (
            np.array(features),
            np.array(labels, float),
            np.array(held_out, bool),
        )
        forest = learner.fit(features[~held_out], labels[~held_out])

        margins, labels = forest.margins(features[held_out]), labels[held_out]
        kinds = np.array(kinds, str)[held_out]
        scaling = _fit_platt_scaling(margins, labels)
        probabilities = sigmoid(np.polyval(scaling, margins))
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in np.unique(kinds).tolist()
        }
        return cls(forest, scaling, thresholds)

    def accept(self, text: str, candidates: list[Span]) -> list[tuple[float, Span]]:
        """Return (probability, span) pairs for the candidates that meet their threshold."""
        accepted = []
        for start in range(0, len(candidates), _SPANS_PER_BATCH):
            spans = candidates[start : start + _SPANS_PER_BATCH]
            margins = self.forest.margins(extract_span_features(text, spans))
            scored = zip(
                sigmoid(np.polyval(self.scaling, margins)).tolist(), spans, strict=True
            )
            accepted += [
                (p, span) for p, span in scored if p >= self._threshold_of(span)
            ]
        return accepted

    def _threshold_of(self, span: Span) -> float:
        return self.thresholds.get(span.kind, np.inf)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps them finite."""
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    scaling = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ scaling)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        scaling -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return scaling


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf
