"""MinHash clusters and connected components match brute-force reference results."""

import random
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cellcast.llm import near_duplicates
from cellcast.llm.components import connected_components
from cellcast.llm.minhash import BBitMinHash, compute_shingle_sets
from cellcast.llm.near_duplicates import keep_one_of_each, cluster_near_duplicates
from cellcast.storage import literal_table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    words,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_classes(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left
        and None not in (a, b)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    roots = components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (key, len(ngrams), roots[key], roots[key] == key)
        for key, ngrams in shingle_sets
    )


def make_near_duplicate_chains(count, seed):
    """Generate chains of near-duplicates, each text editing a few words of an earlier one."""
    rng = random.Random(seed)
    texts = [words(120, seed)]
    for edit_index in range(count - 1):
        text = list(rng.choice(texts[-4:]))
        for position in rng.sample(range(len(text)), rng.choice([1, 1, 2, 3])):
            text[position] = f"edit{edit_index}"
        texts.append(text)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("block_documents", [2, 256])
def test_clusters_match_brute_force_for_any_block_size(spark, block_documents):
    texts = [
        text
        for seed, n in enumerate([60, 25, 3, 1])
        for text in make_near_duplicate_chains(n, seed)
    ]
    texts += [texts[5].upper()] * 40
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), 0.85, block_documents=block_documents
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_duplicate_classes(
        list(enumerate(texts)), 85
    )


def test_candidate_pruning_drops_partial_overlaps_and_keeps_near_duplicates(
    spark, monkeypatch
):
    passage, candidate_counts = words(150, 0), []
    texts = [" ".join(passage + words(40, seed)) for seed in range(1, 300)]
    texts += [f"{text} again" for text in texts[::30]]

    def prune_spy(df, search, prune=near_duplicates._without_loners):
        candidates_df = prune(df, search)
        candidate_counts.append(candidates_df.select("doc_id").distinct().count())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_without_loners", prune_spy)
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_documents=8)
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_duplicate_classes(
        list(enumerate(texts)), 80
    )
    assert candidate_counts == [20]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    long = words(30_000, 1)
    short = words(24, 2)
    shorter = words(23, 3)
    pairs = [long, long[500:], short, short[:21], shorter, shorter[:20]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "É",
        "é",
        *map(" ".join, pairs),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one"), (None, "one")]
    docs_df = documents(spark, rows)
    clusters_df = cluster_near_duplicates(docs_df, 0.85)
    expected = brute_force_duplicate_classes(rows, 85)
    assert Counter(map(tuple, clusters_df.collect())) == expected

    deduplicated_df = keep_one_of_each(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == {
        doc_id: 1 for doc_id, *_, is_canonical in expected if is_canonical
    } | {None: 2}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_packed_signatures_estimate_similarity_without_bias(bits):
    minhash = BBitMinHash(bands=20, rows=5, bits=bits)

    def compute_signatures(start):
        texts = [
            " ".join(f"{n}.{i}" for i in range(start, start + 150)) for n in range(300)
        ]
        return minhash.pack(minhash.minima(*compute_shingle_sets(pa.array(texts), 1)))

    for shift, similarity in [(0, 1.0), (10, 0.875), (50, 0.5), (150, 0.0)]:
        estimates = minhash.similarity(compute_signatures(0), compute_signatures(shift))
        assert estimates.mean() == pytest.approx(similarity, abs=0.02)
        assert estimates.min() >= minhash.lowest_estimate(similarity)


@pytest.mark.usefixtures("as_if_large")
def test_components_span_partitions(spark):
    ids = np.random.default_rng(0).permutation(range(-50, 250)).tolist()
    star_edges = [(max(ids[12:]), neighbor) for neighbor in ids[12:200]]
    edges = [
        *pairwise(ids[:12]),
        *star_edges,
        *zip(ids[200::2], ids[201::2], strict=True),
    ]
    edges_df = literal_table(
        spark, [*edges, *edges[:5], (7, None)], "a bigint, b bigint"
    )
    expected = {
        node: root for node, root in components(ids, edges).items() if node != root
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
