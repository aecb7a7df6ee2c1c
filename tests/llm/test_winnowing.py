"""Winnowing matches a reference implementation and meets its detection guarantee."""

import pytest
from pyspark.sql.functions import col, lit

from cellcast.llm.winnowing import (
    DEFAULT_WINNOWING,
    Winnowing,
    compare_texts,
    shared_positions,
)
from cellcast.storage import literal_table
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import values


def make_text_pairs_df(spark, pairs):
    df = literal_table(spark, pairs, "text string, other string").coalesce(2)
    return df.withColumn("fingerprint", lit("extra"))


def test_selects_rightmost_minimum_hash_per_window(spark):
    texts = [*EDGE_CASE_TEXTS, "abcabcabc" * 9, make_prose(25_000, 0), "ab" * 40_000]
    gram_size, window_size = 5, 7
    all_grams_col, winnowed_col = (
        Winnowing(gram_size, size).fingerprint() for size in (1, window_size)
    )
    for text, grams, fingerprint in values(
        documents(spark, texts), "text", all_grams_col, winnowed_col
    ):
        text, hashes = text or "", grams.hashes
        assert grams.positions == list(
            range(max(len(text) - gram_size + 1, bool(text)))
        )
        gram_hash_pairs = {
            (text[pos : pos + gram_size], value) for pos, value in enumerate(hashes)
        }
        assert len(gram_hash_pairs) == len(dict(gram_hash_pairs)) == len(set(hashes))

        starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
        windows = (
            reversed(grams.positions[start : start + window_size]) for start in starts
        )
        expected_positions = sorted(
            {min(window, key=hashes.__getitem__) for window in windows}
        )
        assert fingerprint.positions == expected_positions
        assert fingerprint.hashes == [hashes[pos] for pos in expected_positions]


def test_locates_shared_passages_at_guarantee_threshold(spark):
    pairs = []
    for seed in range(100):
        passage = make_prose(30, seed)[: DEFAULT_WINNOWING.guarantee]
        pairs.append(
            tuple(
                make_prose(seed, n) + passage + make_prose(20, n + 1)
                for n in (1000, 2000)
            )
        )
    comparison_df = compare_texts(make_text_pairs_df(spark, pairs), {"other": "other"})
    positions_col = shared_positions(col("fingerprint"), col("other_fingerprint"))
    for text, other, matches in values(comparison_df, "text", "other", positions_col):
        assert matches
        assert all(
            text[a:][: DEFAULT_WINNOWING.gram] == other[b:][: DEFAULT_WINNOWING.gram]
            for a, b in matches
        )


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (make_prose(2000, seed) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (None, ""),
        ("", "a"),
    ]
    comparison_df = compare_texts(
        make_text_pairs_df(spark, pairs * 2), {"other": "other"}
    )
    assert values(comparison_df, "near_other") == pytest.approx(
        [1, 1 / 3, 0, 1, 0] * 2, abs=0.03
    )
    assert (
        compare_texts(make_text_pairs_df(spark, []), {"other": "other"}).collect() == []
    )
