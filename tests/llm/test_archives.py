"""Tests for reading and writing web archives. All pages, records and corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import json
import random
import zipfile
from unittest import mock

import pyarrow as pa
import pytest

from spinledger.llm import queries, queries_sql
from spinledger.llm.archive_reader import (
    find_packages,
    parse_record,
    read_index,
    read_records,
    resolve_revisits,
)
from spinledger.llm.archive_writer import page_id_of, write_archives
from spinledger.llm.zip_directory import CorruptArchiveError, list_members
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def build_zip(
    members: dict[str, bytes], deflated: tuple[str, ...] = (), comment: bytes = b""
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.comment = comment
        for name, content in members.items():
            zip_file.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_index_line(url: str, filename: str, offset: int, length: int) -> bytes:
    return f"key 2024 {json.dumps({'url': url, 'filename': filename, 'offset': str(offset), 'length': length})}\n".encode()


@pytest.mark.parametrize(
    "zip64_from", [zipfile.ZIP64_LIMIT, 2000, 1], ids=["plain", "partly ZIP64", "ZIP64"]
)
def test_lists_members_of_zip_and_zip64_archives(zip64_from):
    members = {
        "small": b"x" * 9,
        "größe": random.Random(0).randbytes(3000),
        "packed": b"ab" * 2_000_000,
        "empty": b"",
    }
    with mock.patch.object(zipfile, "ZIP64_LIMIT", zip64_from):
        data = build_zip(
            members,
            deflated=("packed",),
            comment=b"PK\x05\x06 looks like the end record" * 3,
        )
    assert (b"PK\x06\x06" in data) == (zip64_from < len(data))
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.chunks(file)) for member in list_members(file)
    } == members


@pytest.mark.parametrize("length", [0, 5, 60, -1])
def test_rejects_truncated_zip_file(length):
    with pytest.raises(CorruptArchiveError):
        list_members(pa.BufferReader(build_zip({"a": b"content"})[:length]))


def test_parses_folded_headers_and_chunked_encoding_and_verifies_digest():
    response = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2;x\r\nab\r\n5\r\n\r\n\r\nc\r\n0\r\n\r\n"
    digest = hashlib.sha1(b"ab\r\n\r\nc").hexdigest()
    headers = (
        "WARC-TYPE:\r\n response",
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{digest}",
    )
    parsed = parse_record(record(response, *headers))
    assert (parsed["record_type"], parsed["status"], parsed["payload"]) == (
        "response",
        404,
        b"ab\r\n\r\nc",
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        parse_record(record(response.replace(b"ab", b"xy"), *headers))


def test_reads_third_party_packages_and_reports_corruption_per_row(spark, tmp_path):
    plain = record(b"one", "WARC-Type: resource")
    gzipped = gzip.compress(record(b"two", "WARC-Type: resource"))
    lines = [
        make_index_line("1", "a.warc", 4, len(plain)),
        make_index_line("2", "b.warc.gz", 0, len(gzipped)),
    ]
    corrupt_index = (
        b"nonsense\n"
        + make_index_line("3", "b.warc.gz", 0, 20)
        + make_index_line("4", "a.warc", 0, 10**6)
    )
    members = {
        "archive/a.warc": b"junk" + plain,
        "archive/b.warc.gz": gzipped,
        "indexes/more.cdx": b"!meta\n" + corrupt_index,
    }
    members["indexes/index.cdx.gz"] = b"".join(map(gzip.compress, lines))
    (tmp_path / "good one.wacz").write_bytes(
        build_zip(members, deflated=("indexes/more.cdx",))
    )
    (tmp_path / "deflated.zip").write_bytes(
        build_zip({"a.warc": plain, "index.cdxj": lines[0]}, deflated=("a.warc",))
    )
    (tmp_path / "unindexed.wacz").write_bytes(build_zip({"a.warc": plain}))
    (tmp_path / "broken.wacz").write_bytes(b"no package")

    index_df = read_index(find_packages(spark, str(tmp_path)))
    records = read_records(index_df).collect()
    assert sorted(row.payload for row in records if not row.error) == [b"one", b"two"]
    assert len({row.error for row in records if row.error}) == 6 == len(records) - 2
    assert collect_sorted_rows(
        read_records(index_df.filter("url = '2'")).select("payload")
    ) == [(b"two",)]


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    large = "é" * 500
    small = "s" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [
        *[large] * 40,
        small,
        small,
        warc_like,
        "long " * 1_000_000,
        *EDGE_CASE_TEXTS,
    ]
    urls = ["http://example.org/a b\r\nX: é", None, "", "!"]
    pages = [(i - 3, urls[i % 4], html) for i, html in enumerate(htmls)]
    dirty_df = with_conflicting_columns(
        spark.createDataFrame(
            [*pages, pages[0], (-3, None, ""), (None, None, large)], PAGES_SCHEMA
        )
    )
    packages_df = write_archives(
        dirty_df, str(tmp_path / "archives"), package_bytes=3000
    )
    assert (
        sum(row.n_records for row in packages_df.collect())
        == len(pages)
        > packages_df.count()
        > 5
    )
    for path in (tmp_path / "archives").glob("*.wacz"):
        with zipfile.ZipFile(path) as zip_file:
            assert (
                zip_file.testzip() is None
                and gzip.decompress(zip_file.read("archive/data.warc.gz"))[:5]
                == b"WARC/"
            )

    records_df = resolve_revisits(read_records(read_index(packages_df)))
    rows = collect_sorted_rows(
        records_df.select(
            page_id_of("record_id"),
            "payload",
            "payload_bytes",
            page_id_of("refers_to"),
            "url",
        )
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = [
        (page_id, data, len(data), 36 if page_id < 36 else None)
        for page_id, data in payloads.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert [row[4] for row in rows[:3]] == [
        "http://example.org/a%20b%0D%0AX:%20%C3%A9",
        "urn:page:-2",
        "urn:page:-1",
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "archives")
    )
    assert read_records(read_index(packages_df)).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.archived_pages(spark, sample_tables),
        queries_sql.ARCHIVED_PAGES,
        sample_tables,
    )


def test_reports_error_for_index_row_without_valid_byte_range(spark):
    rows = [
        (None, 0, 9, None),
        ("/a.wacz", None, 9, None),
        ("/a.wacz", 0, None, None),
        ("/a.wacz", -1, 9, None),
    ]
    index_df = spark.createDataFrame(
        rows, "package string, offset long, length long, error string"
    )
    records_df = read_records(index_df).select("package", "offset", "payload", "error")
    assert collect_sorted_rows(records_df) == collect_sorted_rows(
        (*row[:2], None, "the row names no range of a package") for row in rows
    )
