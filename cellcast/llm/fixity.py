"""Audit replicas of a WARC archive with Merkle trees and locate corrupt records.

One tree is built per file and replica. Leaves are hashes of the records' byte ranges, and each
internal node hashes its children and their offsets, in offset order. The digests in the index form
a reference tree that represents the archive as written. An audit compares the roots and descends
only into mismatched nodes. Trees are stored as tables, so they can be built close to each replica
and compared elsewhere.
"""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    floor,
    inline,
    isnull,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from cellcast.llm.warc import repartition_index, read_record_bytes
from cellcast.storage import materialize, qualified_uri

FANOUT = 32

_LEAF_SCHEMA = "replica string, file string, node long, offset long, digest binary, found_bytes long"
_NODE_KEYS = ["file", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files and replicas, stored as one DataFrame per level, leaves first.

    Each row has `replica` (null for the reference tree), `file`, `node` (its position within the
    level), `offset` (the start of its byte range) and `digest`.
    """

    index: DataFrame
    levels: list[DataFrame]
    fanout: int

    @classmethod
    def build(
        cls, index: DataFrame, replicas: Mapping[str, str], fanout: int = FANOUT
    ) -> Self:
        """Hash every byte of the indexed files in each of `replicas` (name to directory)."""
        if fanout < 2:
            raise ValueError("A node needs room for at least two children.")
        uris = {
            name: qualified_uri(index.sparkSession, path)
            for name, path in replicas.items()
        }
        ranges = repartition_index(
            index.select("file", "record_no", "offset", "length", "is_last")
        )
        actual = ranges.mapInArrow(partial(_hash_ranges, uris), _LEAF_SCHEMA)
        expected = index.select(
            lit(None), "file", "record_no", "offset", "sha256", "length"
        )
        levels = [materialize(actual.union(expected))]
        max_node_id = index.agg(F.max("record_no")).first()[0]
        while max_node_id:
            levels.append(materialize(_build_parent_level(levels[-1], fanout)))
            max_node_id //= fanout
        return cls(index, levels, fanout)

    def roots(self) -> DataFrame:
        """Return the hex `root` digest and `intact` flag for each `replica` and `file`."""
        root = lower(F.hex("digest")).alias("root")
        return _compare_with_index(self.levels[-1]).select(
            "replica", "file", root, "intact"
        )

    def locate_damage(self) -> DataFrame:
        """Return the index row and `problem` of each corrupt record, once per affected `replica`.

        `problem` is `missing` (file not found), `truncated`, `extended` (trailing bytes after the
        last record) or `altered`. Records are identified by position, so empty, long or duplicate
        pages and null ids need no special handling. Intact replicas and empty archives return no
        rows.
        """
        mismatches = _compare_with_index(self.levels[-1]).filter("NOT intact")
        for level in reversed(self.levels[:-1]):
            parents = mismatches.select("file", col("node").alias("parent"))
            children = level.withColumn("parent", _parent_node_id(self.fanout))
            candidates = children.join(parents, ["file", "parent"], "left_semi").drop(
                "parent"
            )
            mismatches = _compare_with_index(candidates).filter("NOT intact")
        actual_size = col("found_bytes")
        expected_size = col("length")
        problem = (
            when(actual_size.isNull(), "missing")
            .when(actual_size < expected_size, "truncated")
            .when(actual_size > expected_size, "extended")
            .otherwise("altered")
        )
        leaves = mismatches.select(
            "replica", "file", col("node").alias("record_no"), actual_size
        )
        entries = self.index.select(
            "file", "record_no", "offset", "length", "page_id", "url"
        )
        corrupt_records = leaves.join(entries, ["file", "record_no"])
        return corrupt_records.select(
            "replica", problem.alias("problem"), *entries.columns
        )


def _parent_node_id(fanout: int) -> Column:
    return floor(col("node") / fanout)


def _build_parent_level(level: DataFrame, fanout: int) -> DataFrame:
    child = struct("offset", concat_ws(":", "offset", F.hex("digest")).alias("entry"))
    hash_input = array_join(sort_array(collect_list(child))["entry"], ",")
    return level.groupBy("replica", "file", _parent_node_id(fanout).alias("node")).agg(
        F.min("offset").alias("offset"), unhex(sha2(hash_input, 256)).alias("digest")
    )


def _compare_with_index(nodes: DataFrame) -> DataFrame:
    """Return the replica nodes, flagged `intact` if their digest matches the reference tree."""
    is_reference = isnull("replica")
    version = struct(*(name for name in nodes.columns if name not in _NODE_KEYS))
    grouped = nodes.groupBy(*_NODE_KEYS).agg(
        F.max(when(is_reference, col("digest"))).alias("expected"),
        collect_list(when(~is_reference, version)).alias("versions"),
    )
    exploded = grouped.select(*_NODE_KEYS, "expected", inline("versions"))
    return exploded.withColumn("intact", col("digest") == col("expected")).drop(
        "expected"
    )


def _hash_ranges(
    replica_uris: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch.to_pylist()
        for replica, dir_uri in replica_uris.items():
            digests, sizes = [], []
            for record_bytes in read_record_bytes(dir_uri, entries):
                digests.append(hashlib.sha256(record_bytes or b"").digest())
                sizes.append(None if record_bytes is None else len(record_bytes))
            yield pa.record_batch(
                {
                    "replica": pa.repeat(replica, len(batch)),
                    "file": batch["file"],
                    "node": batch["record_no"],
                    "offset": batch["offset"],
                    "digest": pa.array(digests, pa.binary()),
                    "found_bytes": pa.array(sizes, pa.int64()),
                }
            )
