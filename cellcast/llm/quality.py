"""A quality classifier using histogram gradient-boosted trees on document-level text statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from cellcast.llm.arrays import lists_to_matrix, matrix_to_lists
from cellcast.llm.boosting import FlatForest, HistogramBoosting, sigmoid
from cellcast.llm.tables import hash_sample, sanitize_text
from cellcast.llm.text_statistics import compute_text_statistics

MIN_SCORE = 0.7
MAX_EXAMPLES = 30_000

# The prior is above MIN_SCORE so that no document is rejected when there are no training labels.
DEFAULT_LEARNER = HistogramBoosting(learning_rate=0.15, prior=0.8)


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled good, using only its text.

    Scoring is deterministic and takes a single pass with no shuffle. Null text is scored as an
    empty string, and long text is not truncated. Duplicate rows and other columns are preserved,
    and empty input produces empty output.
    """

    forest: FlatForest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        learner: HistogramBoosting = DEFAULT_LEARNER,
    ) -> Self:
        """Train on at most `max_examples` labelled documents, sampled by the hash of `doc_id`.

        `labels` maps `doc_id` to a `quality` of 1 or 0. Other values, null ids and ids with no
        matching document are ignored. If an id has multiple labels, the minimum is used. If no
        valid labels remain, the model predicts the learner's prior for every text.
        """
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = hash_sample(valid_labels, xxhash64("doc_id"), max_examples)
        features_udf = arrow_udf(_extract_features, "array<double>")
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id", "quality", features_udf(sanitize_text()).alias("statistics")
            )
            # Duplicate doc_ids can fan out the join, so reapply the limit.
            .orderBy("doc_id", "statistics")
            .limit(max_examples)
            .toArrow()
        )
        statistics = examples["statistics"].combine_chunks()
        features = lists_to_matrix(statistics) if len(examples) else np.zeros((0, 0))
        return cls(learner.fit(features, examples["quality"].to_numpy()))

    def score(self, column: str = "text") -> Column:
        """Return the quality score of a text column, between 0 and 1."""
        forest = self.forest

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(forest.margins(compute_text_statistics(texts))))

        return arrow_udf(quality_score, "double")(sanitize_text(column))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows with a score of at least `min_score`."""
        return docs.filter(self.score() >= min_score)


def _extract_features(texts: pa.Array) -> pa.Array:
    return matrix_to_lists(compute_text_statistics(texts))
