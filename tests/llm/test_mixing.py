"""Tests that mixing reaches its targets, interleaves sources and samples whole documents."""

from collections import Counter

import pytest

from cellcast.llm.mixing import cyclic_weights, fixed_weights, plan_mix
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose, split_words


def reference_targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            n: epochs * sizes[n]
            for n, w in uncapped.items()
            if w * scale > epochs * sizes[n]
        }
        if not over_cap:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= over_cap


@pytest.mark.usefixtures("as_if_large")
def test_sources_reach_targets_and_are_evenly_interleaved(spark):
    counts = {"B": 20, "a": 400, "ｆ": 150, "🌧": 70, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, make_prose(5 + n % 11, n), source) for n, source in enumerate(sources)]
    docs = documents(spark, rows)
    mix = plan_mix(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)
    report = sorted(mix.report().collect())

    sizes, sampled_sizes = Counter(), Counter()
    for row, (doc_id, text, source) in zip(report, rows, strict=True):
        assert (row.doc_id, row.size) == (doc_id, len(split_words(text)))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
    budget = 1.5 * sizes.total()
    targets = reference_targets(
        sizes, dict(zip(counts, [3, 1, 2, 3, 1], strict=True)), budget, 2
    )
    assert {row.source: row.source_size for row in report} == sizes
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=15)
    assert budget <= sampled_sizes.total() < budget + 15

    running_totals = Counter()
    for entry in sorted(mix.schedule.collect(), key=lambda entry: entry.position):
        assert entry.position == running_totals.total()
        running_totals[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            running_totals[entry.source] / targets[entry.source]
        )
        assert entry.finish == pytest.approx(entry.position / budget, abs=0.01)

    repartitioned_mix = plan_mix(docs.repartition(5), cyclic_weights([3, 1, 2]), 1.5, 2)
    assert sorted(repartitioned_mix.report().collect()) == report


def test_edge_case_rows_match_planned_copy_counts(spark):
    rows = [
        (n, text, "odd")
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_prose(20_000, 0)])
    ]
    rows += [(3, "one", "odd"), (None, "no id", None), (50, "never wanted", "spam")]
    docs = documents(spark, rows)
    mix = plan_mix(
        docs, fixed_weights({"odd": 1, None: 1}), budget_share=5, max_epochs=2
    )
    copies = [
        2 if source != "spam" and split_words(text) else 0 for _, text, source in rows
    ]
    report = Counter(
        map(tuple, mix.report().select("doc_id", "size", "copies").collect())
    )
    row_copies = zip(rows, copies, strict=True)
    assert report == Counter(
        (i, len(split_words(text)), n) for (i, text, _), n in row_copies
    )
    expected = [
        row
        for row, count in zip(docs.collect(), copies, strict=True)
        for _ in range(count)
    ]
    assert Counter(mix.apply(docs).collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_corpus_has_no_words(spark, texts):
    report = plan_mix(documents(spark, texts), cyclic_weights([1])).report()
    assert report.select("target", "taken").collect() == [(0.0, 0)] * len(texts)
