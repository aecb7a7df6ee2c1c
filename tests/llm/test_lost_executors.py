"""Tests that corpus operators return the same results after executor loss, on synthetic data."""

from collections import Counter

import numpy as np
import pytest

from cellcast.llm.embedding_duplicates import cluster_duplicate_embeddings
from cellcast.llm.near_duplicates import keep_one_of_each, cluster_near_duplicates
from cellcast.llm.queries import standard_mix, standard_packing
from cellcast.llm.token_files import read_token_files, write_token_files
from cellcast.llm.tokens import Vocabulary
from cellcast.storage import literal_table
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import simulate_executor_loss

pytestmark = pytest.mark.usefixtures("as_if_large")

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_prose(80, seed % 20) + " more" * (seed // 20) for seed in range(50)),
]

OPERATORS = {
    "near_duplicates": lambda docs: keep_one_of_each(
        docs, cluster_near_duplicates(docs)
    ),
    "mixing": lambda docs: standard_mix(docs).apply(docs),
    "packing": standard_packing,
}


def assert_survives_executor_loss(df):
    expected = Counter(df.collect())
    simulate_executor_loss(df.sparkSession)
    assert expected
    assert Counter(df.collect()) == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_document_operators_survive_executor_loss(spark, name):
    assert_survives_executor_loss(OPERATORS[name](documents(spark, TEXTS)))


def test_embedding_clusters_survive_executor_loss(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(20, 16)), 3, axis=0) + rng.normal(
        0, 0.05, (60, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    df = literal_table(spark, rows, "vec_id bigint, embedding array<double>")
    assert_survives_executor_loss(cluster_duplicate_embeddings(df))


def test_ignores_orphan_files_from_failed_and_duplicate_task_attempts(spark, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    write_token_files(documents(spark, TEXTS), str(tmp_path), vocabulary)
    expected = Counter(read_token_files(spark, str(tmp_path)).collect())
    part_bytes = min(tmp_path.glob("part-*.s8b")).read_bytes()
    (tmp_path / "part-000000-doubled.s8b").write_bytes(part_bytes)
    (tmp_path / "part-000000-torn.s8b").write_bytes(part_bytes[: len(part_bytes) // 2])
    assert expected.total() == len(TEXTS)
    assert Counter(read_token_files(spark, str(tmp_path)).collect()) == expected
