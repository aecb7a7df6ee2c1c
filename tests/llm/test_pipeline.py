"""Each corpus pipeline stage applies to the previous stage's output. Texts are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cellcast.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from cellcast.llm.tokens import Vocabulary
from cellcast.storage import materialize
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    words,
    split_words,
)
from tests.support import values


def test_pipeline_processes_injected_documents_end_to_end(spark, medium_data):
    corpus_df = read_corpus_table(spark, medium_data, "documents")
    labels_df = read_corpus_table(spark, medium_data, "labels")
    high_quality_df = (
        corpus_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
    )
    clean_text = " ".join(
        reversed(
            high_quality_df.filter("text NOT RLIKE '[0-9=]'").first().text.split(" ")
        )
    )
    injected_rows = [
        (-4, clean_text),
        (-3, f"{clean_text} indeed"),
        (-2, "$$$ ".join(words(300, 0))),
        (-1, f"{clean_text[:1500]} ann@mail.example"),
    ]
    docs_df = corpus_df.union(documents(spark, injected_rows).select(*DOCUMENT_COLUMNS))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus_df.dtypes
        docs_df = materialize(stage(spark, docs_df, medium_data))
        outputs[name] = docs_df.collect()

    def get_injected_docs(stage_name):
        return {row.doc_id: row.text for row in outputs[stage_name] if row.doc_id < 0}

    assert set(get_injected_docs("quality")) == {-4, -3, -1}
    assert set(get_injected_docs("near_dedup")) == {-4, -1}
    assert get_injected_docs("pii") == {
        -4: clean_text,
        -1: f"{clean_text[:1500]} [EMAIL]",
    }
    assert len(outputs["pii"]) == len(outputs["near_dedup"]) > 0.7 * corpus_df.count()
    assert all(row.n_chars == len(row.text) for row in outputs["pii"])

    words_before, words_after = (
        sum(len(split_words(r.text)) for r in outputs[n]) for n in ("pii", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert set(outputs["mixing"]) < set(outputs["pii"])

    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json", 1).definition)
    remaining_tokens = Counter()
    for row in outputs["mixing"]:
        remaining_tokens[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
    for piece in outputs["packing"]:
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}


@pytest.mark.parametrize(
    ("name", "copies"),
    [
        ("quality", {0, 2}),
        ("near_dedup", {1}),
        ("pii", {2}),
        ("mixing", {2, 4}),
        ("packing", {2}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, small_data, name, copies):
    rows = [
        *EDGE_CASE_TEXTS,
        make_prose(20_000, 0),
        (None, "no id", None),
        (99, "again"),
        (99, "again"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), small_data
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert values(result_df, "doc_id").count(99) in copies


def test_empty_corpus_returns_no_sequences(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, small_data, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
