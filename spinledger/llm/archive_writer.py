"""Write web pages as WARC records in indexed ZIP packages (WACZ), deduplicating identical payloads."""

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
)

from spinledger.llm.batches import Batches, slice_batches
from spinledger.llm.frames import deduplicate_by_id
from spinledger.llm.zip_directory import GZIP
from spinledger.operators.joins import null_safe_join
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.task_files import create_file

# Names defined by the WACZ and WARC specifications.
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_DESCRIPTION = "datapackage.json"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 27,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new `output_dir` accessible to all executors.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest id is written as a
    response and the rest as revisits. Returns the `<output_dir>/manifest` table (`package`, `n_records`), which lists
    only the output of successful tasks. Records are timestamped with `captured_at`, which defaults to now.

    Null html becomes an empty payload, and html is never truncated. A null or empty url becomes `urn:page:<id>`,
    and invalid URL characters are percent-encoded. Rows with a null id are dropped, and duplicate ids keep the row
    whose html sorts last. Other columns are ignored. Empty input produces no packages.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _PackageWriter(
        HadoopFileSystem(spark, output_dir).unused(output_dir),
        package_bytes,
        captured_at,
    )
    df = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = df.select(
        "page_id",
        col("url").cast("binary"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = null_safe_join(df, originals, ["digest"], "left").select(
        "page_id", "url", "payload", "original_id"
    )
    joined.mapInArrow(writer.write, "package string, n_records long").write.parquet(
        f"{writer.folder}/manifest"
    )
    return spark.read.parquet(f"{writer.folder}/manifest")


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`. Other record ids give null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    package_bytes: int
    captured_at: datetime

    def write(self, batches: Batches) -> Batches:
        pages = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in pages:
            package = f"{self.folder}/{uuid.uuid4().hex}.wacz"
            with create_file(package) as file, zipfile.ZipFile(file, "w") as zip_file:
                n_records = self._fill(zip_file, chain([first_page], pages))
            yield pa.record_batch({"package": [package], "n_records": [n_records]})

    def _fill(self, zip_file: zipfile.ZipFile, pages: Iterator[dict]) -> int:
        """Stream records until the package reaches `package_bytes`, and return the record count.

        Only index lines are buffered in memory, and they count towards the size limit.
        """
        date = f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{self.captured_at:%Y%m%d%H%M%S}"
        index_lines, offset, index_bytes, digest = [], 0, 0, hashlib.sha256()
        with zip_file.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                url = quote(
                    page["url"] or f"urn:page:{page['page_id']}", _URL_PUNCTUATION
                )
                is_revisit = page["original_id"] not in (None, page["page_id"])
                record = zlib.compress(
                    _serialize_record(page, url, date, is_revisit), level=3, wbits=GZIP
                )
                archive.write(record)
                digest.update(record)
                location = {
                    "offset": offset,
                    "length": len(record),
                    "filename": _ARCHIVE.partition("/")[2],
                }
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if is_revisit else "text/html",
                    "status": "200",
                    **location,
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset, index_bytes = offset + len(record), index_bytes + len(
                    index_lines[-1]
                )
                if offset + index_bytes >= self.package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": path.partition("/")[2],
                "path": path,
                "hash": f"sha256:{sha256.hexdigest()}",
                "bytes": size,
            }
            for path, sha256, size in (
                (_ARCHIVE, digest, offset),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        zip_file.writestr(_DESCRIPTION, json.dumps(descriptor))
        return len(index_lines)


def _serialize_record(page: dict, url: str, date: str, is_revisit: bool) -> bytes:
    """Build a page's WARC record. A revisit omits the payload but keeps the HTTP headers, including Content-Length."""
    payload = page["payload"]
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{page['original_id']}>",
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort indexes: `https://www.example.org/a` becomes `org,example)/a`."""
    _, has_host, host_and_path = url.lower().partition("#")[0].partition("://")
    host, _, path = host_and_path.partition("/")
    key = (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
        if has_host
        else url.lower()
    )
    # Escape "!" because an index line that starts with it is treated as a comment.
    return key.replace("!", "%21")
