"""Tests for WARC round trips and fixity audits. Pages and corruption are synthetic."""

import gzip
import shutil
from collections import Counter

import pytest

from cellcast.llm.fixity import MerkleForest
from cellcast.llm.warc import build_index, read_pages, write_archive
from cellcast.storage import literal_table
from tests.llm.builders import EDGE_CASE_TEXTS, make_prose, with_conflicting_columns
from tests.support import values

BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n",
    make_prose(30_000, 0),
    *(make_prose(50, n) for n in range(150)),
]
PAGES = [(n, f"http://site.example/é/{n}", body) for n, body in enumerate(BODIES)]
PAGES += [
    PAGES[3],
    (None, None, "no id or address"),
    (-1, "http://a.example/x\r\nB: c", ""),
]


def make_pages_df(spark, rows):
    df = literal_table(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return archive_dir, write_archive(
        make_pages_df(spark, PAGES), str(archive_dir), max_file_bytes=10_000
    )


def test_pages_round_trip_and_scan_rebuilds_index(spark, archive):
    archive_dir, index_df = archive
    expected = [
        (n, url and url.replace("\r\nB: ", "%0D%0AB:%20"), h or "")
        for n, url, h in PAGES
    ]
    assert Counter(
        map(tuple, read_pages(index_df, str(archive_dir)).collect())
    ) == Counter(expected)
    assert Counter(build_index(spark, str(archive_dir)).collect()) == Counter(
        index_df.collect()
    )
    content = gzip.decompress(next(archive_dir.glob("*.warc.gz")).read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")


def test_reads_response_records_from_third_party_warc(spark, tmp_path):
    def make_record(record_type, block):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: http://b.example/\r\n"
        return gzip.compress(
            f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    records = make_record("request", "GET /"), make_record(
        "response", "HTTP/1.1 200 OK\r\n\r\n<p>Hi</p>"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    pages_df = read_pages(build_index(spark, str(tmp_path)), str(tmp_path))
    assert pages_df.collect() == [(None, "http://b.example/", "<p>Hi</p>")]


@pytest.mark.usefixtures("as_if_large")
def test_audit_reports_exactly_the_corrupted_records(archive, tmp_path):
    archive_dir, index_df = archive
    entries_by_file = {}
    for entry in sorted(index_df.collect(), key=lambda entry: entry.record_no):
        entries_by_file.setdefault(entry.file, []).append(entry)
    files_by_record_count = sorted(
        entries_by_file, key=lambda name: -len(entries_by_file[name])
    )
    altered, truncated, extended, missing, *_ = files_by_record_count
    for name in set(entries_by_file) - {missing}:
        shutil.copy(archive_dir / name, tmp_path / name)
    content = bytearray((archive_dir / altered).read_bytes())
    content[entries_by_file[altered][4].offset] ^= 1
    content[entries_by_file[altered][11].offset - 1] ^= 1
    (tmp_path / altered).write_bytes(content)
    truncate_at = entries_by_file[truncated][-2].offset + 9
    (tmp_path / truncated).write_bytes(
        (archive_dir / truncated).read_bytes()[:truncate_at]
    )
    (tmp_path / extended).write_bytes((archive_dir / extended).read_bytes() + b"more")

    forest = MerkleForest.build(
        index_df, {"good": str(archive_dir), "bad": str(tmp_path)}, fanout=3
    )
    expected = {
        "altered": [entries_by_file[altered][4], entries_by_file[altered][10]],
        "truncated": entries_by_file[truncated][-2:],
        "extended": entries_by_file[extended][-1:],
        "missing": entries_by_file[missing],
    }
    actual = values(forest.locate_damage(), "replica", "problem", "file", "offset")
    assert sorted(actual) == sorted(
        ("bad", problem, entry.file, entry.offset)
        for problem, entries in expected.items()
        for entry in entries
    )
    roots = values(forest.roots(), "replica", "file", "intact")
    assert len(roots) == 2 * len(entries_by_file) > 8
    assert {root[:2] for root in roots if not root[2]} == {
        ("bad", name) for name in files_by_record_count[:4]
    }


def test_empty_archive_passes_audit(spark, tmp_path):
    index_df = write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_pages(index_df, str(tmp_path)).collect() == []
    assert (
        MerkleForest.build(index_df, {"only": str(tmp_path)}).locate_damage().collect()
        == []
    )
