"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents that repeats for each epoch. A document's virtual
finish time is its queue's cumulative word count, including that document, divided by the source's
target. Sorting by finish time interleaves the queues, so any contiguous range of the mix
approximates the target weights. The mix ends when the word budget is exhausted.

Prefix sums are computed over range partitions, so a large source is spread across many tasks. Only
ids and sizes are sorted, never the text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from cellcast.llm.tables import sanitize_text
from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_row_number, with_exclusive_prefix_sums
from cellcast.storage import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in `pattern` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        pattern_idx = (col("pos") - 1) % len(pattern)
        weight = get(
            lit([float(weight) for weight in pattern]), pattern_idx.cast("int")
        )
        return with_row_number(flagged, ["unnamed", "source"]).withColumn(
            "weight", weight
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    `schedule` has one row per occurrence of a document in the mix: `doc_id`, `source`, `epoch`,
    `size`, `finish` (virtual finish time) and `position` (word offset in the mix).
    """

    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `size` and words `taken`, with its source's size and `target`."""
        rows = _with_copy_counts(_join_targets(self.sized, self.targets), self.schedule)
        sampled_words = (col("copies") * col("doc.size")).alias("taken")
        doc_columns = (
            f"doc.{name}" for name in ("doc_id", "size", "source_size", "target")
        )
        return rows.select(*doc_columns, sampled_words, "doc.source", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each of the plan's input `docs` once per occurrence in the schedule."""
        repeats = explode(array_repeat(lit(0), col("copies")))
        return (
            _with_copy_counts(docs, self.schedule)
            .select("doc", repeats)
            .select("doc.*")
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with a budget of `budget_share` times the words in `docs`.

    The budget is allocated by weight. Each target is capped at `max_epochs` times its source's
    size, and the excess is redistributed to the other sources. A source's queue ends with the
    document that reaches its target, so it overshoots by at most one document.

    A null source is treated like any other. Null or empty text has size 0 and is never sampled.
    Rows with the same `doc_id` and `source`, including nulls, are sampled together. Ties are broken
    by source and `doc_id`, so the result is deterministic. Other columns are ignored, and empty
    input produces an empty mix.
    """
    size = regexp_count(sanitize_text(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    totals = [F.sum("size").alias("source_size"), count("*").alias("source_docs")]
    sources = weighting(materialize(doc_sizes.groupBy("source").agg(*totals)))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = _target_word_count(sources, budget, max_epochs).alias("target")
    targets = materialize(
        sources.select(_source_join_key(), "source_size", "source_docs", target)
    )

    entries = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "doc_id")
        .agg(F.sum("size").alias("size"))
    )
    hashed = entries.withColumn("draw", xxhash64("doc_id", lit(seed)))
    queued = with_exclusive_prefix_sums(
        hashed, ["draw", "doc_id"], {"before": "size"}, ["source"]
    )
    queue_offset = col("epoch") * col("source_size") + col("before")
    finish_time = (queue_offset + col("size")) / col("target")
    candidates = (
        _join_targets(queued, targets)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(queue_offset < col("target"))
        .select("doc_id", "source", "epoch", "size", finish_time.alias("finish"))
    )
    merged = with_exclusive_prefix_sums(
        candidates, ["finish", "source", "doc_id"], {"position": "size"}
    )
    return MixPlan(doc_sizes, targets, merged.filter(col("position") < budget))


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources use the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        sums = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return least(cap, scale * weight)
        scale = next_scale


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("queue")


def _join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    keyed = df.select("*", _source_join_key())
    return lookup_join(keyed, targets, ["queue"], ["doc_id"], counts="source_docs")


def _with_copy_counts(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each row as a `doc` struct, with its number of `copies` in the schedule."""
    key = struct("doc_id", "source").alias("key")
    copy_counts = schedule.groupBy(key).agg(count("*").cast("int").alias("copies"))
    return (
        df.select(key, struct("*").alias("doc"))
        .join(copy_counts, "key", "left")
        .fillna(0)
    )
