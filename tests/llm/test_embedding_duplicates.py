"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from cellcast.llm.embedding_duplicates import (
    cluster_duplicate_embeddings,
    estimate_edge_recall,
)
from cellcast.llm.quantization import QuantizedIndex, l2_normalize
from cellcast.storage import literal_table
from tests.llm.builders import components, with_conflicting_columns


def make_vectors_df(spark, rows):
    df = literal_table(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_duplicate_classes(spark, vectors, **options):
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    return cluster_duplicate_embeddings(df, **options).toPandas().sort_values("vec_id")


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(1500, 64)))
    rotated = [
        rotate_to_cosine(base[:1000], 0.9501, rng),
        rotate_to_cosine(base[1000:], 0.9499, rng),
    ]
    degrees = (
        compute_duplicate_classes(spark, 3 * np.vstack([base, *rotated]))
        .n_links.to_numpy()
        .reshape(2, -1)
    )
    assert (degrees[0] == degrees[1]).all()
    assert degrees[0, :1000].mean() >= 0.98
    assert degrees.max() == 1
    assert not degrees[:, 1000:].any()


@pytest.mark.usefixtures("as_if_large")
def test_skewed_inverted_list_is_split_without_missing_or_duplicate_edges(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(100, 20)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 120, axis=0), 0.972, rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, np.repeat(cluster[:2], 30, axis=0)])
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    result = compute_duplicate_classes(
        spark, vectors, lists=4, probe_recall=1.0, block_vectors=40
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert result.component_id.tolist() == list(roots.values())
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_estimated_recall_reflects_insufficient_probes(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(400, 32)))
    vectors = np.vstack([base, rotate_to_cosine(base, 0.951, rng)])
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    clusters = cluster_duplicate_embeddings(df, probe_recall=0.1, max_sample=60)
    matched_count = clusters.where("vec_id % 2 = 0 AND n_links = 1").count()
    recall = estimate_edge_recall(df, clusters, query_every=2, block_vectors=150)
    assert 0.3 < recall == matched_count / 400 < 0.95


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    extreme = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    mixed_dims = [
        (30, [1.0, 1.0] + [0.0] * 20),
        (31, [1.0, 1.0] + [0.01] * 20),
        (32, [2.0]),
    ]
    rows = [
        *enumerate(invalid),
        *extreme,
        *mixed_dims,
        (None, [1.0, 1.0]),
        (40, [-1.0, -1.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 32, None, 40]),
        *[(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)],
        *[(30, 1, 30, True), (31, 1, 30, False)],
    ]
    clusters = cluster_duplicate_embeddings(make_vectors_df(spark, rows))
    assert Counter(map(tuple, clusters.collect())) == Counter(expected)


def test_vectors_without_candidate_pairs_are_singletons(spark):
    result = compute_duplicate_classes(spark, np.eye(16))
    assert result.n_links.tolist() == [0] * 16
    assert result.kept.all()


def test_empty_input_returns_no_clusters(spark):
    assert cluster_duplicate_embeddings(make_vectors_df(spark, [])).collect() == []


@pytest.mark.parametrize("lists", [1, 12])
def test_shortlist_has_full_recall_and_few_false_positives(lists):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    index = QuantizedIndex.fit(vectors[:1000], lists, cosine=0.95, recall=0.99, seed=0)
    probes, codes, errors = index.encode(vectors)
    candidates = index.shortlist(
        probes[:, 0], codes, errors, rotate_to_cosine(vectors, 0.95, rng), 0.95
    )
    assert codes.nbytes == 8 * len(vectors)
    assert candidates.diagonal().all()
    assert candidates.mean() < 0.01
