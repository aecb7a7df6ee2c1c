"""Pack documents into training sequences with equal fill and approximately equal compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than
one with many short documents. Pieces are placed greedily, longest first, into the lowest-cost
sequence with enough space. The algorithm is sequential, so it runs independently on hash-assigned
shards of roughly equal size.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cellcast.llm.arrays import to_binary_array, flatten_bytes, concat_ranges
from cellcast.llm.tables import select_id_and_text
from cellcast.llm.tokens import ID_TYPE, DocumentEncoder, Vocabulary
from cellcast.operators.sizing import shuffle_partitions

SEQUENCE_TOKENS = 2048

# A transformer layer of width d takes 24 n d^2 + 4 n^2 d FLOPs for n tokens; here d is 1024.
ATTENTION_WEIGHT = 1 / (6 * 1024)

SHARD_BYTES = 2 << 20

# Larger tasks encounter fewer unseen words per byte, so small input splits are coalesced.
_TOKENIZED_BYTES_PER_TASK = 256 << 20

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    attention_weight: float = ATTENTION_WEIGHT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    A piece holds `length` of the document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in `sequence_id`. Its `cost` is `length + attention_weight * length^2`.
    Documents are split every `capacity` tokens, and further only if a chunk fits in no sequence.
    Each shard (about `shard_bytes` of text) therefore has less than one sequence of padding.

    A null or empty text yields one piece containing the end token. Duplicate rows and rows with a
    null `doc_id` are packed normally. Ties are broken by `doc_id` and content, so the result does
    not depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + ID_TYPE.itemsize)).first()[0] or 1
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        total_bytes / (num_cores * _TOKENIZED_BYTES_PER_TASK)
    )
    chunks = texts.coalesce(num_tasks).mapInArrow(
        partial(_tokenize_into_chunks, vocabulary, capacity), _CHUNK_SCHEMA
    )
    shard_id = pmod(
        xxhash64("doc_id", "start", "ids"), math.ceil(total_bytes / shard_bytes)
    )
    # Assign shards to partitions round-robin, which causes less skew than hash partitioning.
    sharded = chunks.withColumn("shard", shard_id.cast("int"))
    repartitioned = sharded.repartitionById(shuffle_partitions(docs), "shard")

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), table, capacity, attention_weight)

    return repartitioned.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `capacity`, piece `lengths` and `cost`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def plan_balanced_placement(
    lengths: np.ndarray, capacity: int, attention_weight: float
) -> np.ndarray:
    """Pack chunks into the minimum number of sequences, balancing their cost.

    Returns sorted rows of (chunk index, offset in chunk, length, sequence, offset in sequence).
    """
    num_sequences = math.ceil(lengths.sum() / capacity)
    free_space = [capacity] * num_sequences
    cost_heap = [(0.0, sequence) for sequence in range(num_sequences)]
    # Sequences too full for the current length, deferred for shorter chunks. Max-heap by free space.
    deferred_heap = []
    pieces, unplaced = [], []
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        while deferred_heap and -deferred_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(deferred_heap)[1])
        while cost_heap and free_space[cost_heap[0][1]] < length:
            entry = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (-free_space[entry[1]], entry))
        if not cost_heap:
            unplaced.append((chunk, length))
            continue
        cost, sequence = cost_heap[0]
        heapq.heapreplace(
            cost_heap, (cost + _compute_cost(length, attention_weight), sequence)
        )
        pieces.append((chunk, 0, length, sequence, capacity - free_space[sequence]))
        free_space[sequence] -= length
    pieces.extend(_fill_gaps(unplaced, free_space, capacity))
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def _fill_gaps(
    chunks: list[tuple[int, int]], free_space: list[int], capacity: int
) -> Iterator[tuple]:
    """Split unplaced chunks across the remaining gaps, largest gap first."""
    sequences_by_space = sorted(range(len(free_space)), key=free_space.__getitem__)
    for chunk, length in chunks:
        chunk_offset = 0
        while chunk_offset < length:
            sequence = sequences_by_space[-1]
            piece_length = min(length - chunk_offset, free_space[sequence])
            yield chunk, chunk_offset, piece_length, sequence, capacity - free_space[
                sequence
            ]
            chunk_offset += piece_length
            free_space[sequence] -= piece_length
            if not free_space[sequence]:
                sequences_by_space.pop()


def _compute_cost(
    length: int | np.ndarray, attention_weight: float
) -> float | np.ndarray:
    return length + attention_weight * length * length


def _tokenize_into_chunks(
    vocabulary: Vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or DocumentEncoder(vocabulary)
        for row_slice, ids, offsets in encoder.encode(batch["text"]):
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": chunk_starts,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        ids, np.append(offsets[doc_indices] + chunk_starts, len(ids))
                    ),
                }
            )


def _pack_shard(
    shard_id: int, chunks: pa.Table, capacity: int, attention_weight: float
) -> pa.Table:
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    chunks = chunks.sort_by(sort_keys)
    data, byte_offsets = flatten_bytes(chunks["ids"].combine_chunks())
    ids = data.view(ID_TYPE)
    offsets = byte_offsets // ID_TYPE.itemsize
    placement = plan_balanced_placement(np.diff(offsets), capacity, attention_weight)
    chunk, chunk_offset, length, sequence, sequence_offset = placement.T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk),
            "start": chunks["start"].to_numpy()[chunk] + chunk_offset,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].take(chunk),
            "sequence_id": (shard_id << 32) + sequence,
            "offset": sequence_offset,
            "cost": _compute_cost(length, float(attention_weight)),
            "ids": to_binary_array(
                ids, np.append(offsets[chunk] + chunk_offset, len(ids))
            ),
        }
    )
