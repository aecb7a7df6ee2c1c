"""Distributed and in-memory connected components for graphs with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest id in its component.

    Roots have no row of their own. Each iteration contracts the edges within every partition to
    star graphs, then relinks each edge to the smallest neighbours of its endpoints, halving path
    lengths. The edge count never grows, and each task only processes its own partition.
    """
    edges = edges.toDF("node", "root")
    while True:
        endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
            "root"
        )
        oriented_edges = edges.filter("node <> root").select(*endpoints).distinct()
        star_edges = materialize(
            oriented_edges.mapInArrow(_contract_partition_edges, EDGE_SCHEMA)
        )
        node_stats = materialize(_compute_node_stats(star_edges))
        if node_stats.filter("downward > 0 AND downward + upward > 1").isEmpty():
            return star_edges
        edges = _relink_to_min_neighbors(star_edges, node_stats.filter("downward > 0"))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root ids of an in-memory graph and the smallest id in each one's component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[label_components(len(ids), *endpoints.reshape(2, -1))]
    return ids[roots < ids], roots[roots < ids]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(compute_star_edges(*endpoints)), names=["node", "root"]
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BATCH:
            yield contract(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract(buffer)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each id's `lowest` smaller neighbour and its edge counts to smaller and larger ids."""
    src_nodes = edges.select(col("node").alias("id"), col("root").alias("below"))
    dst_nodes = edges.select(col("root").alias("id"), lit(None).alias("below"))
    return (
        src_nodes.union(dst_nodes)
        .groupBy("id")
        .agg(
            F.min("below").alias("lowest"),
            count("below").alias("downward"),
            count_if(isnull("below")).alias("upward"),
        )
    )


def _relink_to_min_neighbors(edges: DataFrame, stats: DataFrame) -> DataFrame:
    for key, other_key, degree in (
        ("node", "root", "downward"),
        ("root", "node", "upward"),
    ):
        lookup = stats.select(
            col("id").alias(key), col("lowest").alias(f"below_{key}"), degree
        )
        edges = lookup_join(edges, lookup, [key], [other_key], counts=degree)
    # Keep each node's edge to its smallest neighbour, or it would disconnect from its component.
    retained_node = when(col("below_node") == col("root"), col("node"))
    return edges.select(
        retained_node.otherwise(col("below_node")).alias("node"),
        coalesce("below_root", "root").alias("root"),
    )
