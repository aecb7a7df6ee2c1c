"""Tests for boosted trees, text statistics and classifier accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellcast.llm import queries
from cellcast.llm.boosting import HistogramBoosting
from cellcast.llm.quality import DEFAULT_LEARNER, QualityClassifier
from cellcast.llm.tables import read_corpus_table
from cellcast.llm.text_statistics import (
    compute_named_statistics,
    compute_text_statistics,
)
from cellcast.storage import literal_table
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose, words
from tests.support import values


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


def make_low_quality_text(num_words, seed):
    return ["$$$ ".join, " | ".join, lambda tokens: " ".join(tokens[:2] * num_words)][
        seed % 3
    ](words(num_words, seed))


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(0).random((6000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    forest = HistogramBoosting(trees=20, depth=3).fit(samples[:1500], labels[:1500])
    margins = forest.margins(samples)
    assert ((margins > 0) == labels)[1500:].mean() > 0.97

    for sample, margin in zip(samples[-20:], margins[-20:], strict=True):
        expected_margin = forest.bias
        for features, thresholds, leaves in zip(*forest[1:], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            expected_margin += leaves[node - len(features)]
        assert margin == pytest.approx(expected_margin)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert not batch_stats[0].any()
    assert batch_stats == pytest.approx(
        np.vstack([compute_text_statistics(pa.array([t])) for t in texts])
    )


def test_text_statistics_match_hand_computed_values():
    actual = compute_named_statistics(pa.array(["Go go\nGo go\n\nstop 12"]))
    expected = {
        "words": 6,
        "lines": 3,
        "digits": 2 / 20,
        "mean_word_length": 14 / 6,
        "repeated_words": 3 / 6,
        "top_word_pair": 2 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)


def test_accuracy_on_held_out_labels(spark, medium_data):
    labels = read_corpus_table(spark, medium_data, "labels").toPandas()
    scores = queries.quality_scores(spark, medium_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_scores_full_text_of_edge_cases_and_ignores_invalid_labels(spark):
    texts = [
        make_low_quality_text(60 + n, n) if n % 2 else make_prose(60 + n, n)
        for n in range(200)
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = QualityClassifier.fit(
        documents(spark, texts), make_labels_df(spark, labels), 150
    )

    mostly_spam = make_prose(100, 1) + " " + make_low_quality_text(20_000, 0)
    docs_df = documents(
        spark, [(1, texts[0]), (1, texts[0]), (None, mostly_spam), *EDGE_CASE_TEXTS]
    )
    clean_score, duplicate_score, spam_score, null_score, empty_score, *other_scores = (
        values(docs_df, model.score())
    )
    assert clean_score == duplicate_score > 0.7 > spam_score
    assert null_score == empty_score
    assert all(0 <= score <= 1 for score in [null_score, *other_scores])
    assert model.keep_good(docs_df.limit(3)).collect() == docs_df.take(2)
    assert model.keep_good(documents(spark, [])).collect() == []


def test_keeps_all_documents_when_fit_without_labels(spark):
    docs_df = documents(spark, ["text", None])
    model = QualityClassifier.fit(docs_df, make_labels_df(spark, []))
    assert values(model.keep_good(docs_df), model.score()) == pytest.approx(
        [DEFAULT_LEARNER.prior] * 2
    )
