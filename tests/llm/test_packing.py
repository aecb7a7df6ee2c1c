"""Sequence packing preserves every token, fills sequences and balances their cost."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellcast.llm.packing import (
    assemble_sequences,
    plan_balanced_placement,
    pack_documents,
)
from cellcast.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose

CAPACITY = 64


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), min_size=1, max_size=60))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    num_sequences = -(-sum(lengths) // CAPACITY)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    expected = []
    for chunk, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        if candidates := [
            i for i in range(num_sequences) if used[i] + length <= CAPACITY
        ]:
            best = min(candidates, key=costs.__getitem__)
            expected.append([chunk, 0, length, best, used[best]])
            used[best] += length
            costs[best] += length + length**2 / 8
    placement = plan_balanced_placement(np.array(lengths), CAPACITY, 1 / 8)
    assert all(piece in placement.tolist() for piece in expected)
    assert np.bincount(placement[:, 0], placement[:, 2]).tolist() == lengths
    assert np.bincount(placement[:, 3], placement[:, 2]).max() <= CAPACITY


def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(5000, 0),
        *(make_prose(1 + seed % 30, seed) for seed in range(150)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "the same id again"), (None, "no id")]
    docs_df = documents(spark, rows)
    packed_df = pack_documents(docs_df, vocabulary, CAPACITY, shard_bytes=15_000)
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, ID_TYPE).tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *e) for e in enumerate(ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
    assert actual == expected
    num_shards = len({sequence_id >> 32 for sequence_id in sequences})
    assert num_shards > 1
    assert len(sequences) * CAPACITY - actual.total() < num_shards * CAPACITY

    assembled = assemble_sequences(packed_df, pad_id=7, capacity=CAPACITY).collect()
    padded = {
        sequence_id: ids + [7] * (CAPACITY - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        s.sequence_id: np.frombuffer(s.ids, ID_TYPE).tolist() for s in assembled
    } == padded

    repacked_df = pack_documents(
        docs_df.repartition(2), vocabulary, CAPACITY, shard_bytes=15_000
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_empty_input_returns_no_packed_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
