"""Cluster near-duplicate documents using b-bit MinHash with exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that share an LSH band are candidates. Instead of enumerating pairs, each is grouped
   under the bucket's *leader* (its smallest id), with a bit mask of the bands it shares with that
   leader. Two members of a group are candidates if and only if their masks overlap.
3. Each group is split into blocks of bounded size. Within a block, candidates are filtered by
   packed signature and verified on the full shingle sets. Only a spanning forest is returned.
4. If a group has several blocks, pairs of blocks are compared as well, except among members
   already in its largest cluster. A huge group of near-duplicates therefore takes linear work
   without missing any candidate. When many members are unlinked, e.g. because they only share a
   passage, shingle counts are used first to prune those that provably cannot match.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cellcast.llm.arrays import (
    binary_to_matrix,
    slice_by_bytes,
    flatten_bytes,
    matrix_to_binary,
    matrix_to_lists,
    lengths_to_offsets,
    concat_ranges,
)
from cellcast.llm.components import EDGE_SCHEMA, connected_components
from cellcast.llm.minhash import BBitMinHash, compute_shingle_sets
from cellcast.llm.tables import select_id_and_text
from cellcast.llm.words import counts_to_text_indices
from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
DOCUMENTS_PER_BLOCK = 256
DEFAULT_MINHASH = BBitMinHash()

# When sizing blocks, a document takes one extra slot per this many bytes of text.
_BYTES_PER_SLOT = 16 << 10
_SLICE_BYTES = 2 << 20

# Up to this many blocks, comparing them directly is cheaper than pruning documents first.
_SMALL_BLOCK_COUNT = 16

_SKETCH_SCHEMA = "doc_id long, n_shingles long, slots long, set_key binary, bands array<long>, signature binary"
_SHINGLE_SCHEMA = "shingle long, digest string, size long"


class _SearchConfig(NamedTuple):
    threshold: float
    shingle_words: int
    minhash: BBitMinHash
    block_documents: int


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: BBitMinHash = DEFAULT_MINHASH,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is kept. Text
    is split on ASCII whitespace with A-Z lowercased; a text shorter than a shingle forms a single
    shingle.

    Rows with no words, text or `doc_id` are never linked. Long texts are not truncated. Rows that
    share a `doc_id` each produce an output row, but form one graph node with all their edges.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, minhash, shingle_words), _SKETCH_SCHEMA
        )
    )
    distinct_sets = materialize(
        sketches.dropna(subset="set_key")
        .groupBy("set_key")
        .agg(
            F.min(struct("doc_id", "slots", "signature", "bands")).alias("first"),
            _count(),
        )
        .select("set_key", "first.*", "n")
    )
    config = _SearchConfig(threshold, shingle_words, minhash, block_documents)
    roots = _cluster_candidates(_build_candidate_pairs(distinct_sets, texts), config)
    clusters = distinct_sets.join(roots, col("doc_id") == col("node"), "left").select(
        "set_key", coalesce("root", "doc_id").alias("root"), "n"
    )
    doc_keys = sketches.select("doc_id", "n_shingles", "set_key")
    clustered = lookup_join(
        doc_keys, materialize(clusters), ["set_key"], ["doc_id"], counts="n"
    )
    component_id = coalesce("root", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def keep_one_of_each(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs` using the output of `cluster_near_duplicates`, preserving all columns.

    Rows that share a kept `doc_id` are deduplicated by text. Rows with a null id are all retained.
    """
    id_status = (
        clusters.dropna(subset="doc_id").groupBy("doc_id").agg(F.max("kept"), _count())
    )
    flagged_ids = materialize(
        id_status.toDF("doc_id", "kept", "n").filter("NOT kept OR n > 1")
    )
    deduplicated = docs.join(flagged_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_id_rows = docs.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            duplicate_id_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def _count() -> Column:
    return F.count("*").alias("n")


def _build_candidate_pairs(distinct_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a row per (candidate, bucket leader) pair. Leaders are paired with themselves too."""
    band_entries = distinct_sets.select(
        "doc_id", posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), _count()
    )
    shared_buckets = materialize(buckets.filter("n > 1"))
    band_masks = (
        lookup_join(
            band_entries, shared_buckets, ["bucket"], ["doc_id"], "inner", counts="n"
        )
        .groupBy("doc_id", "leader")
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("mask"))
    )
    with_signatures = band_masks.join(
        distinct_sets.select("doc_id", "slots", "signature"), "doc_id"
    )
    return materialize(with_signatures.join(texts, "doc_id").distinct())


def _cluster_candidates(candidates: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the connected components of all verified candidate pairs."""
    block_count = _required_block_count(F.sum("slots"), config).alias("blocks")
    large_groups = materialize(
        candidates.groupBy("leader").agg(block_count, _count()).filter("blocks > 1")
    )
    # Replicate the leader to every block in its group so that clusters connect across blocks.
    assigned_blocks = when(
        col("doc_id") == col("leader"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(_assign_block("blocks")))
    within_block_rows = (
        lookup_join(candidates, large_groups, ["leader"], ["doc_id"], counts="n")
        .fillna({"blocks": 1})
        .withColumn("block", explode(assigned_blocks))
        .withColumns({"other": col("block"), "root": col("doc_id")})
    )
    roots = connected_components(_find_tile_edges(within_block_rows, config))
    if large_groups.isEmpty():
        return roots

    large_group_rows = materialize(
        lookup_join(
            candidates, large_groups, ["leader"], ["doc_id"], "inner", counts="n"
        )
        .join(roots, col("doc_id") == col("node"), "left")
        .select(*candidates.columns, coalesce("root", "doc_id").alias("root"))
    )
    cross_block_edges = materialize(_find_cross_block_edges(large_group_rows, config))
    return (
        roots
        if cross_block_edges.isEmpty()
        else connected_components(roots.union(cross_block_edges))
    )


def _find_cross_block_edges(
    large_group_rows: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Compare each group's non-core rows with each other and with its `core` (largest cluster)."""
    layouts = _plan_block_layouts(large_group_rows, config)
    if not layouts.filter(col("stray_blocks") > _SMALL_BLOCK_COUNT).isEmpty():
        large_group_rows = materialize(_without_loners(large_group_rows, config))
        layouts = _plan_block_layouts(large_group_rows, config)
    in_core = col("root") == col("core")
    non_core_blocks = col("stray_blocks")
    block = when(in_core, non_core_blocks + _assign_block("core_blocks"))
    blocks_to_compare = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    cross_block_rows = (
        lookup_join(
            large_group_rows, layouts, ["leader"], ["doc_id"], "inner", counts="n"
        )
        .withColumn("block", block.otherwise(_assign_block("stray_blocks")))
        .withColumn("other", explode(sequence(lit(0), blocks_to_compare - 1)))
    )
    return _find_tile_edges(cross_block_rows, config)


def _plan_block_layouts(
    large_group_rows: DataFrame, config: _SearchConfig
) -> DataFrame:
    cluster_sizes = large_group_rows.groupBy("leader", "root").agg(
        F.sum("slots").alias("slots"), _count()
    )
    layouts = cluster_sizes.groupBy("leader").agg(
        F.max(struct("slots", "root"))["root"].alias("core"),
        _required_block_count(F.max("slots"), config).alias("core_blocks"),
        _required_block_count(F.sum("slots") - F.max("slots"), config).alias(
            "stray_blocks"
        ),
        F.sum("n").alias("n"),
    )
    return materialize(layouts.filter("stray_blocks > 0"))


def _without_loners(rows: DataFrame, config: _SearchConfig) -> DataFrame:
    """Prune texts with too many unshared shingles to reach the threshold with any other text."""
    texts = rows.select(md5("text").alias("digest"), "text").distinct()
    shingles = texts.mapInArrow(
        partial(_emit_shingles, config.shingle_words), _SHINGLE_SCHEMA
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min(struct("digest", "size")).alias("by"), _count()
    )
    unshared_counts = (
        shingle_counts.filter("n = 1").groupBy("by.digest", "by.size").agg(_count())
    )
    unmatchable = unshared_counts.filter(
        (col("size") - col("n")) / col("size") < config.threshold
    )
    return rows.join(unmatchable, md5("text") == col("digest"), "left_anti")


def _required_block_count(slots: Column, config: _SearchConfig) -> Column:
    return ceil(slots / config.block_documents)


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(count))


def _find_tile_edges(rows: DataFrame, config: _SearchConfig) -> DataFrame:
    """Group rows into tiles by leader and (`block`, `other`) pair, and return verified edges."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_candidates(config, tile)

    tile_key = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    tiles = rows.select(
        "leader", *tile_key, "block", "root", "mask", "signature", "text"
    )
    return tiles.groupBy("leader", "low", "high").applyInArrow(verify_tile, EDGE_SCHEMA)


def _emit_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"][row_slice], shingle_words
            )
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "digest": batch["digest"][row_slice].take(
                        counts_to_text_indices(sizes)
                    ),
                    "size": np.repeat(sizes, sizes),
                }
            )


def _compute_sketches(
    minhash: BBitMinHash, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids, texts = batch[row_slice].columns
            shingles, offsets = compute_shingle_sets(texts, shingle_words)
            min_hashes = minhash.minima(shingles, offsets)
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            is_unmatchable = (sizes == 0) | ids.is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": sizes,
                    "slots": 1 + np.diff(flatten_bytes(texts)[1]) // _BYTES_PER_SLOT,
                    "set_key": pa.array(digests, pa.binary(), mask=is_unmatchable),
                    "bands": matrix_to_lists(minhash.band_keys(min_hashes)),
                    "signature": matrix_to_binary(minhash.pack(min_hashes)),
                }
            )


def _verify_tile_candidates(config: _SearchConfig, tile: pa.Table) -> pa.Table:
    """Return edges that merge clusters (`root`) with similar documents, in one block or two."""
    threshold, shingle_words, minhash, _ = config
    roots, masks, blocks = (tile[name].to_numpy() for name in ("root", "mask", "block"))
    is_candidate = ((masks[:, None] & masks) != 0) & (roots[:, None] < roots)
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= blocks[:, None] != blocks
    left, right = np.nonzero(is_candidate)
    signatures = binary_to_matrix(tile["signature"].combine_chunks(), np.uint64)
    estimates = minhash.similarity(signatures[left], signatures[right])
    passes_filter = estimates >= minhash.lowest_estimate(threshold)
    merged_roots = roots
    if passes_filter.any():
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), shingle_words
        )
        merged_roots = _merge_similar(
            roots, left[passes_filter], right[passes_filter], *shingle_sets, threshold
        )
    return pa.table(
        {
            "node": roots[merged_roots < roots],
            "root": merged_roots[merged_roots < roots],
        }
    )


def _merge_similar(
    roots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the roots after merging pairs that meet `threshold`. `left` must be sorted."""
    roots, sizes = roots.copy(), np.diff(offsets)
    distinct_shingles, codes = np.unique(shingles, return_inverse=True)
    last_seen_in = np.full(len(distinct_shingles), -1)
    left_docs, group_starts = np.unique(left, return_index=True)
    for doc, candidates in zip(
        left_docs, np.split(right, group_starts[1:]), strict=True
    ):
        candidates = candidates[roots[candidates] != roots[doc]]
        if not len(candidates):
            continue
        last_seen_in[codes[offsets[doc] : offsets[doc + 1]]] = doc
        is_shared = (
            last_seen_in[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            == doc
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1]
        )
        matches = candidates[
            intersection / (sizes[doc] + sizes[candidates] - intersection) >= threshold
        ]
        roots_to_merge = np.append(roots[matches], roots[doc])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
