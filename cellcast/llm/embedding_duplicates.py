"""Cluster near-duplicate embeddings using an inverted index with product quantization (IVF-PQ).

Identical vectors are deduplicated to one point. Each point is a *member* (`is_resident`) of its
nearest inverted list, and a *query* (`is_visitor`) against its few nearest lists, including its
own.

1. Candidate generation: queries are shuffled as PQ codes of a few bytes and compared with the
   full-precision members using lookup tables.
2. Reranking: the remaining candidates are compared as full vectors by exact cosine similarity.
   Tasks emit only edge counts and a spanning forest, never the full set of pairs.

Both stages split each list into tiles of bounded size to spread skewed lists across tasks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellcast.llm.arrays import (
    binary_to_matrix,
    lists_to_matrix,
    matrix_to_binary,
    matrix_to_lists,
)
from cellcast.llm.components import connected_components, label_components
from cellcast.llm.quantization import QuantizedIndex, l2_normalize
from cellcast.llm.tables import hash_sample
from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

COSINE_THRESHOLD = 0.95
MAX_SAMPLE_SIZE = 32_768
PROBE_RECALL = 0.995
VECTORS_PER_BLOCK = 1024

# A code block holds this many times the rows of a vector block, in about the same number of bytes.
_CODES_PER_VECTOR = 16
_CODES_PER_BATCH = 1024

_TILE_KEYS = ("length", "list", "tile")
_ROLE_COLUMNS = ("is_resident", "is_visitor")
_CANDIDATE_SCHEMA = "point long, list int, is_resident boolean, is_visitor boolean"
_EDGE_COUNT_SCHEMA = "point long, links long, vec_id long, root long"


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    lists: int | None = None,
    probe_recall: float = PROBE_RECALL,
    max_sample: int = MAX_SAMPLE_SIZE,
    block_vectors: int = VECTORS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Two `embedding`s share an edge if their double-precision cosine similarity is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that vector is
    the one kept.

    The index is trained on a hash sample of at most `max_sample` vectors, then used to encode all
    of them. `lists` defaults to the square root of the number of distinct vectors. The number of
    probes is increased until recall reaches `probe_recall` for neighbours right at the threshold.
    An edge is found if either endpoint retrieves the other, so pair-level recall is higher.

    A vector gets no edges if it is null, empty or all zeros, has a null or non-finite element, or
    has a null `vec_id`. Vectors of different dimensions never match. Duplicate rows each produce an
    output row and count as edges. Other columns are ignored, and empty input returns no rows.
    """
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), _valid_embedding_or_null()
    )
    valid = rows.dropna(subset="embedding")
    distinct = valid.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), _count("copies")
    )
    points = materialize(distinct.withColumn("point", monotonically_increasing_id()))
    index = _fit_index(points, lists, threshold, probe_recall, max_sample, seed)
    encoded_schema = (
        f"{points.schema.toDDL()}, lists array<int>, code binary, error float"
    )
    encoded = materialize(
        points.mapInArrow(partial(_encode, index), encoded_schema).withColumns(
            {"length": F.size("embedding"), "home": col("lists")[0]}
        )
    )
    candidates = materialize(_find_candidates(encoded, index, threshold, block_vectors))
    matches = materialize(
        _rerank(candidates.join(encoded, "point"), threshold, block_vectors)
    )
    components = connected_components(matches.select("vec_id", "root"))
    degree = coalesce("links", lit(0)) + col("copies") - 1
    clusters = (
        points.join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .filter(degree > 0)
        .join(components, col("vec_id") == col("node"), "left")
        .select("embedding", "copies", degree, coalesce("root", "vec_id"))
        .toDF("embedding", "copies", "links", "root")
    )
    joined = lookup_join(
        rows, materialize(clusters), ["embedding"], ["vec_id"], counts="copies"
    )
    component_id = coalesce("root", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def estimate_edge_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    query_every: int = 50,
    block_vectors: int = 4 * VECTORS_PER_BLOCK,
) -> float:
    """Estimate the edge recall of `clusters`, using ids divisible by `query_every` as queries.

    The ground truth is a blockwise brute-force comparison of the queries with all vectors. Recall
    is 1 if there are no true edges.
    """
    is_query = col("vec_id") % query_every == 0
    rows = vectors.select("vec_id", _valid_embedding_or_null()).dropna(
        subset="embedding"
    )
    num_vectors, num_queries = rows.agg(count("*"), count_if(is_query)).first()

    def assign_blocks(num_rows: int, replicate: bool) -> Column:
        num_blocks = max(1, math.ceil(num_rows / block_vectors))
        block_id = pmod(xxhash64("vec_id"), num_blocks)
        return explode(sequence(lit(0), lit(num_blocks - 1))) if replicate else block_id

    def tile_rows(df: DataFrame, as_query: bool) -> DataFrame:
        row = assign_blocks(num_vectors, as_query)
        column = assign_blocks(num_queries, not as_query)
        return df.select("embedding", lit(as_query), row, column).toDF(
            "vector", "asks", "i", "j"
        )

    def count_matches(tile: pa.Table) -> pa.Table:
        normed = l2_normalize(lists_to_matrix(tile["vector"].combine_chunks()))
        mask = tile["asks"].to_numpy()
        return pa.table(
            {"close": [int((normed[mask] @ normed[~mask].T >= threshold).sum())]}
        )

    tiles = tile_rows(rows, False).union(tile_rows(rows.filter(is_query), True))
    counts = tiles.groupBy(F.size("vector"), "i", "j").applyInArrow(
        count_matches, "close long"
    )
    true_edges = (counts.agg(F.sum("close")).first()[0] or 0) - num_queries
    found_edges = clusters.filter(is_query).agg(F.sum("n_links")).first()[0]
    return found_edges / true_edges if true_edges > 0 else 1.0


def _count(name: str) -> Column:
    return count("*").alias(name)


def _valid_embedding_or_null() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = isnotnull("vec_id") & is_finite & is_nonzero
    return when(is_valid, col("embedding")).alias("embedding")


def _fit_index(
    points: DataFrame,
    lists: int | None,
    cosine: float,
    recall: float,
    max_sample: int,
    seed: int,
) -> QuantizedIndex | None:
    num_points = points.count()
    if not num_points:
        return None
    sampled = hash_sample(points, xxhash64("embedding", lit(seed)), max_sample)
    embeddings = sampled.select("embedding").toArrow()["embedding"].combine_chunks()
    dims = pc.list_value_length(embeddings)
    modal_dim_embeddings = embeddings.filter(pc.equal(dims, pc.mode(dims)[0]["mode"]))
    sample = l2_normalize(lists_to_matrix(modal_dim_embeddings))
    return QuantizedIndex.fit(
        sample, lists or math.isqrt(num_points), cosine, recall, seed
    )


def _encode(
    index: QuantizedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            group = batch.filter(pc.equal(dims, dim))
            lists, codes, errors = index.encode(
                l2_normalize(lists_to_matrix(group["embedding"]))
            )
            new_columns = [
                matrix_to_lists(lists),
                matrix_to_binary(codes),
                pa.array(errors),
            ]
            names = [*group.column_names, "lists", "code", "error"]
            yield pa.record_batch([*group.columns, *new_columns], names=names)


def _find_candidates(
    encoded: DataFrame, index: QuantizedIndex, threshold: float, block_vectors: int
) -> DataFrame:
    """Return the inverted lists in which each point may have a match, with its roles in each."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_tile_candidates(index, threshold, tile)

    member_embedding = when(col("is_resident"), col("embedding"))
    probes = (
        encoded.withColumn("list", explode("lists"))
        .withColumns(
            {"is_resident": col("list") == col("home"), "is_visitor": lit(True)}
        )
        .withColumn("embedding", member_embedding)
        .drop("lists", "vec_id", "copies")
    )
    tiles = _assign_tiles(probes, block_vectors, _CODES_PER_VECTOR * block_vectors)
    grouped = tiles.withColumn("embedding", member_embedding).groupBy(*_TILE_KEYS)
    hits = grouped.applyInArrow(filter_tile, _CANDIDATE_SCHEMA)
    return hits.groupBy("point", "list").agg(
        *(F.max(role).alias(role) for role in _ROLE_COLUMNS)
    )


def _rerank(candidates: DataFrame, threshold: float, block_vectors: int) -> DataFrame:
    """Verify candidates by exact cosine similarity and return per-tile edge counts and roots."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile_candidates(threshold, tile)

    tiles = _assign_tiles(
        candidates.drop("code", "error"), block_vectors, block_vectors
    )
    probed = when(col("is_resident"), col("lists"))
    return (
        tiles.withColumn("lists", probed)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify, _EDGE_COUNT_SCHEMA)
    )


def _assign_tiles(
    probes: DataFrame, members_per_block: int, queries_per_block: int
) -> DataFrame:
    """Return one row for each point and `tile` in which it is a member, a query or both.

    A list's tiles form a grid with one row per member block and one column per query block, so
    each member-query pair is compared exactly once.
    """
    is_member, is_query = map(col, _ROLE_COLUMNS)
    grids = probes.groupBy("length", "list").agg(
        ceil(count_if(is_member) / members_per_block).alias("height"),
        ceil(count_if(is_query) / queries_per_block).alias("width"),
        _count("visits"),
    )
    nonempty = materialize(grids.filter("height > 0 AND width > 0"))
    joined = lookup_join(
        probes, nonempty, ["length", "list"], ["point"], "inner", counts="visits"
    )

    height = col("height")
    width = col("width")
    tile = col("tile")
    row, column = (pmod(xxhash64("point"), size) for size in (height, width))
    row_tiles = when(is_member, sequence(row * width, (row + 1) * width - 1))
    column_tiles = when(
        is_query, sequence(column, (height - 1) * width + column, width)
    )
    tiles = array_union(row_tiles.otherwise(array()), column_tiles.otherwise(array()))
    roles = {
        "is_resident": is_member & (floor(tile / width) == row),
        "is_visitor": is_query & (tile % width == column),
    }
    tiled = joined.withColumn("tile", explode(tiles)).withColumns(roles)
    return tiled.drop("height", "width", "visits")


def _row_indices_by_role(tile: pa.Table) -> list[np.ndarray]:
    return [np.flatnonzero(tile[role].to_numpy()) for role in _ROLE_COLUMNS]


def _filter_tile_candidates(
    index: QuantizedIndex, threshold: float, tile: pa.Table
) -> pa.Table:
    """Return the members and queries for which the PQ codes cannot rule out a match in the tile."""
    members, queries = _row_indices_by_role(tile)
    member_mask, query_mask = np.zeros((2, len(tile)), bool)
    if len(members):
        vectors = l2_normalize(
            lists_to_matrix(tile["embedding"].take(members).combine_chunks())
        )
        codes = binary_to_matrix(tile["code"].combine_chunks(), np.uint8)
        list_ids = tile["home"].to_numpy()
        errors = tile["error"].to_numpy()
        for start in range(0, len(queries), _CODES_PER_BATCH):
            batch = queries[start : start + _CODES_PER_BATCH]
            hits = index.shortlist(
                list_ids[batch], codes[batch], errors[batch], vectors, threshold
            )
            hits &= batch[:, None] != members
            query_mask[batch] = hits.any(axis=1)
            member_mask[members] |= hits.any(axis=0)
    columns = [tile["point"], tile["list"], member_mask, query_mask]
    return pa.table(columns, names=["point", "list", *_ROLE_COLUMNS]).filter(
        member_mask | query_mask
    )


def _verify_tile_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the edge count and local component `root` of each point with a match in the tile."""
    members, queries = _row_indices_by_role(tile)
    src = dst = np.zeros(0, int)
    edge_counts = np.zeros(len(tile), np.int64)
    if len(members) and len(queries):
        vectors = l2_normalize(lists_to_matrix(tile["embedding"].combine_chunks()))
        is_match = vectors[members] @ vectors[queries].T >= threshold
        member_idx, query_idx = np.nonzero(is_match & (members[:, None] != queries))
        src, dst = members[member_idx], queries[query_idx]
        copies = tile["copies"].to_numpy()
        query_list_ids = tile["home"].to_numpy()[dst]
        # Avoid double counting: a member that probes the query's own list counts the edge there.
        is_one_way = np.ones(len(src), bool)
        for probed_ids in lists_to_matrix(
            tile["lists"].take(members).combine_chunks()
        ).T:
            is_one_way &= probed_ids[member_idx] != query_list_ids
        np.add.at(edge_counts, dst, copies[src])
        np.add.at(edge_counts, src[is_one_way], copies[dst[is_one_way]])
    roots = tile["vec_id"].take(label_components(len(tile), src, dst))
    result = {
        "point": tile["point"],
        "links": edge_counts,
        "vec_id": tile["vec_id"],
        "root": roots,
    }
    return pa.table(result).take(np.union1d(src, dst))
