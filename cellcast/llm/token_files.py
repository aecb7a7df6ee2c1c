"""Read and write a tokenized corpus as Simple-8b binary files, in ascending `doc_id` order.

A corpus directory contains `part-*.s8b` files and an `_index/segments` table with one row per
segment. Each segment holds a few megabytes of complete documents in this little-endian layout:

    header          "S8BTOK01", then as 64-bit integers: document count, null `doc_id` count (those
                    documents come first), token count, escape marker, block offset row count,
                    word count, escape count
    doc ids         one signed 64-bit integer per document
    doc offsets     token offset of each document, then the total; 64 bits each
    block offsets   word and escape offsets of each 1024-token block, then the totals; 64 bits each
    words           the Simple-8b words
    escapes         the escaped token ids, 32 bits each
    checksum        CRC-32 of all of the above, after zero padding that aligns the segment to 8 bytes
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from cellcast.llm.arrays import to_binary_array
from cellcast.llm.files import create_part_file, open_file
from cellcast.llm.simple8b import EncodedValues, decode, encode
from cellcast.llm.tables import select_id_and_text
from cellcast.llm.tokens import DocumentEncoder, Vocabulary
from cellcast.operators.ranking import with_exclusive_prefix_sums
from cellcast.operators.sizing import estimated_bytes, shuffle_partitions
from cellcast.storage import exists, materialize, qualified_uri

_MAGIC = b"S8BTOK01"
_HEADER_FORMAT = "<8s7q"
_CHECKSUM_BYTES = 4

# The encoder's cache hit rate improves the more a task reads, so avoid smaller partitions.
_MIN_INPUT_BYTES_PER_FILE = 32 << 20

_SEGMENT_SCHEMA = (
    "file string, segment long, offset long, length long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class Segment(NamedTuple):
    """The ids, token offsets and encoded tokens of a run of consecutive documents."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    tokens: EncodedValues

    def to_bytes(self) -> bytes:
        """Serialize the segment to its on-disk format."""
        num_tokens, marker, block_offsets, words, escapes = self.tokens
        header_fields = (len(self.doc_ids), self.doc_ids.null_count, num_tokens, marker)
        sections = [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                *header_fields,
                len(block_offsets),
                len(words),
                len(escapes),
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_offsets.astype("<i8"),
            block_offsets.astype("<i8"),
            words.astype("<u8"),
            np.pad(escapes, (0, 1 - len(escapes) % 2)).astype("<u4"),
        ]
        body = b"".join(sections)
        return body + _checksum(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a segment, raising ValueError if it is corrupt."""
        body = data[:-_CHECKSUM_BYTES]
        checksum = data[-_CHECKSUM_BYTES:]
        if not body.startswith(_MAGIC) or _checksum(body) != checksum:
            raise ValueError("A token segment is damaged.")
        (
            _,
            num_docs,
            num_null_ids,
            num_tokens,
            marker,
            num_block_offsets,
            num_words,
            num_escapes,
        ) = struct.unpack_from(_HEADER_FORMAT, body)
        payload = np.frombuffer(data, "<i8", offset=struct.calcsize(_HEADER_FORMAT))
        section_ends = np.cumsum(
            [num_docs, num_docs + 1, 2 * num_block_offsets, num_words]
        )
        doc_ids, doc_offsets, block_offsets, words, tail = np.split(
            payload, section_ends
        )
        escapes = tail.view("<u4")[:num_escapes]
        tokens = EncodedValues(
            num_tokens, marker, block_offsets.reshape(-1, 2), words.view("<u8"), escapes
        )
        return cls(
            pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
            doc_offsets,
            tokens,
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of one document, decoding only the blocks it spans."""
        return decode(self.tokens, *self.doc_offsets[index : index + 2])


def write_token_files(docs: DataFrame, output_dir: str, vocabulary: Vocabulary) -> None:
    """Tokenize all documents and write them to `output_dir`, which must not already hold a corpus.

    Null or empty text is stored as just the end-of-document token, and long text is not truncated.
    Duplicate rows are kept. Null `doc_id`s sort first, and ties are broken by the hash of the text.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, f"{output_dir}/_index"):
        raise FileExistsError(f"There are token files at {output_dir} already.")
    parallelism = spark.sparkContext.defaultParallelism
    max_partitions = max(
        parallelism, estimated_bytes(docs) // _MIN_INPUT_BYTES_PER_FILE
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(min(max_partitions, shuffle_partitions(docs)), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_segments, qualified_uri(spark, output_dir), vocabulary
    )
    segments = materialize(sorted_docs.mapInArrow(write_partition, _SEGMENT_SCHEMA))
    index = with_exclusive_prefix_sums(
        segments, ["file", "segment"], {"start": "n_tokens"}
    )
    index.write.parquet(f"{output_dir}/_index/segments")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    index = spark.read.parquet(f"{input_dir}/_index/segments")
    repartitioned_index = index.repartition(shuffle_partitions(index), "start")
    return repartitioned_index.mapInArrow(
        partial(_read_segments, qualified_uri(spark, input_dir)), _DOCUMENT_SCHEMA
    )


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _write_segments(
    output_uri: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = DocumentEncoder(vocabulary)
    segment_ids = count()
    index_entries = []
    file_name, stream = create_part_file(output_uri, ".s8b")
    with stream:
        for batch in chain([first_batch], batches):
            for rows, ids, offsets in encoder.encode(batch["text"]):
                segment_bytes = Segment(
                    batch["doc_id"][rows], offsets, encode(ids)
                ).to_bytes()
                location = {
                    "file": file_name,
                    "segment": next(segment_ids),
                    "offset": stream.tell(),
                }
                sizes = {
                    "length": len(segment_bytes),
                    "n_docs": len(offsets) - 1,
                    "n_tokens": len(ids),
                }
                index_entries.append(location | sizes)
                stream.write(segment_bytes)
    yield pa.RecordBatch.from_pylist(index_entries)


def _read_segments(
    input_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(input_uri, entry["file"]) as file:
            segment = Segment.from_bytes(file.read_at(entry["length"], entry["offset"]))
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + segment.doc_offsets[:-1],
                "n_tokens": np.diff(segment.doc_offsets),
                "ids": to_binary_array(decode(segment.tokens), segment.doc_offsets),
            }
        )
