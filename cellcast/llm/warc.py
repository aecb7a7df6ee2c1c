"""Read and write web pages as WARC 1.1 files with one gzip member per record.

An archive is a directory of `*.warc.gz` files plus an index with one row per record: `file`,
`record_no`, `offset` and `length` in bytes, the `sha256` of those bytes, whether the record
`is_last` in its file, `page_id` and `url`. The index lets multiple tasks read one file in parallel.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, make_valid_utf8, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from cellcast.llm.files import create_part_file, open_file
from cellcast.llm.tables import sanitize_text
from cellcast.operators.sizing import shuffle_partitions
from cellcast.storage import qualified_uri

MAX_FILE_BYTES = 1 << 30

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 128
_READ_BUFFER_BYTES = 16 << 10

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "is_last": pa.bool_(),
        "page_id": pa.int64(),
        "url": pa.string(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write each row's `page_id`, `url` and `html` as a resource record, and return the index.

    `archive_dir` must not already contain an archive. Null `html` is written as empty, and long
    `html` is not truncated. The header for a null `page_id` or `url` is omitted, and whitespace in
    URLs is percent-encoded. Duplicate rows are all written. Other columns are ignored, and empty
    input produces an empty index.
    """
    spark = pages_df.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    columns = col("page_id").cast("long"), make_valid_utf8("url"), sanitize_text("html")
    write_fn = partial(
        _write_files, qualified_uri(spark, archive_dir), warc_date, max_file_bytes
    )
    index_df = (
        pages_df.select(*columns)
        .toDF(*_PAGE_SCHEMA.names)
        .mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA))
    )
    index_df.write.parquet(f"{archive_dir}/_index/records")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index written by `write_archive`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/_index/records"
    )


def build_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Index uncorrupted `*.warc.gz` files from any writer, streaming each file once."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(archive_dir)
    )
    file_names_df = files_df.select(substring_index("path", "/", -1).alias("file"))
    scan_fn = partial(_scan_files, qualified_uri(spark, archive_dir))
    return file_names_df.mapInArrow(scan_fn, from_arrow_schema(_INDEX_SCHEMA))


def read_pages(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read `page_id`, `url` and `html` from the resource and response records in `index_df`."""
    read_fn = partial(_read_pages, qualified_uri(index_df.sparkSession, archive_dir))
    return repartition_index(index_df).mapInArrow(
        read_fn, from_arrow_schema(_PAGE_SCHEMA)
    )


def repartition_index(index_df: DataFrame) -> DataFrame:
    """Repartition the index by batches of consecutive records, splitting large files across tasks."""
    batch_id = floor(col("record_no") / _RECORDS_PER_BATCH)
    repartitioned_df = index_df.repartition(
        shuffle_partitions(index_df), "file", batch_id
    )
    return repartitioned_df.sortWithinPartitions("file", "record_no")


def read_record_bytes(
    archive_uri: str, entries: Iterable[dict]
) -> Iterator[bytes | None]:
    """Yield the bytes in each index entry's range, or None if its file is missing.

    One extra byte is read after a file's last record so that appended data can be detected.
    """
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        try:
            file = open_file(archive_uri, file_name)
        except FileNotFoundError:
            yield from (None for _ in file_entries)
            continue
        with file:
            file_size = file.size()
            for entry in file_entries:
                yield file.read_at(
                    entry["length"] + entry["is_last"], min(entry["offset"], file_size)
                )


def _sanitize_page_url(page: dict) -> dict:
    url = page["url"] and _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"]
    )
    return page | {"url": url}


def _serialize_record(page: dict, warc_date: str) -> bytes:
    body = page["html"].encode()
    digest = hashlib.sha256(body).hexdigest()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['url']} {warc_date} {page['page_id']} {digest}"
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + _BLANK_LINE
        + body
        + _BLANK_LINE
    )


def _parse_record(record: bytes) -> dict:
    """Parse a record's `page_id` and `url`, plus `html` for a resource or an HTTP response."""
    header_bytes, _, remainder = record.partition(_BLANK_LINE)
    header_parts = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in header_parts}
    block = remainder[: int(headers["content-length"])]
    payload_by_type = {"resource": block, "response": block.partition(_BLANK_LINE)[2]}
    html = payload_by_type.get(headers["warc-type"])
    page_id = headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "html": None if html is None else html.decode(errors="replace"),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _build_index_entry(
    file_name: str,
    record_no: int,
    offset: int,
    member: bytes,
    is_last: bool,
    page: dict,
) -> dict:
    location = {
        "file": file_name,
        "record_no": record_no,
        "offset": offset,
        "length": len(member),
    }
    return (
        location
        | {"sha256": hashlib.sha256(member).digest(), "is_last": is_last}
        | page
    )


def _write_files(
    archive_uri: str,
    warc_date: str,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def write_records(pages: Iterator[dict]) -> Iterator[dict]:
        next_page = next(pages, None)
        while next_page:
            file_name, stream = create_part_file(archive_uri, ".warc.gz")
            record_no, offset, is_last = 0, 0, False
            with pa.BufferedOutputStream(stream, 1 << 20) as writer:
                while not is_last:
                    page, next_page = next_page, next(pages, None)
                    member = zlib.compress(
                        _serialize_record(page, warc_date), wbits=_GZIP_WBITS
                    )
                    writer.write(member)
                    is_last = (
                        next_page is None or offset + len(member) >= max_file_bytes
                    )
                    yield _build_index_entry(
                        file_name, record_no, offset, member, is_last, page
                    )
                    record_no, offset = record_no + 1, offset + len(member)

    return _to_record_batches(
        write_records(map(_sanitize_page_url, _rows(batches))), _INDEX_SCHEMA
    )


def _scan_files(
    archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def index_file(file_name: str) -> Iterator[dict]:
        with open_file(archive_uri, file_name) as file:
            offset, file_size = 0, file.size()
            for record_no, (member, record) in enumerate(_iter_gzip_members(file)):
                end = offset + len(member)
                yield _build_index_entry(
                    file_name,
                    record_no,
                    offset,
                    member,
                    end == file_size,
                    _parse_record(record),
                )
                offset = end

    return _to_record_batches(
        chain.from_iterable(index_file(row["file"]) for row in _rows(batches)),
        _INDEX_SCHEMA,
    )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed and decompressed bytes of each member of a gzip file."""
    pending = b""
    while pending := pending or file.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        compressed = [pending]
        decompressed = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BUFFER_BYTES)):
                raise EOFError("A WARC file ends within a record.")
            compressed.append(chunk)
            decompressed.append(decompressor.decompress(chunk))
        pending = decompressor.unused_data
        yield b"".join(compressed).removesuffix(pending), b"".join(decompressed)


def _read_pages(
    archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_pages() -> Iterator[dict]:
        for member in read_record_bytes(archive_uri, _rows(batches)):
            if member is None:
                raise FileNotFoundError(
                    f"An indexed file is missing from {archive_uri}"
                )
            page = _parse_record(zlib.decompress(member, _GZIP_WBITS))
            if page["html"] is not None:
                yield page

    return _to_record_batches(iter_pages(), _PAGE_SCHEMA)
