"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes that give each record's file, offset
and length. `read_index` converts these to byte ranges within the package, which can be filtered like any DataFrame,
and `read_records` fetches only the remaining ranges.
"""

import base64
import binascii
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.llm.batches import Batches
from spinledger.llm.zip_directory import (
    GZIP,
    CorruptArchiveError,
    Member,
    inflate,
    list_members,
    read_range,
)
from spinledger.operators.joins import null_safe_join
from spinledger.sources.task_files import open_file, repartition_for_io

_INDEX_SCHEMA = "package string, offset long, length long, url string, timestamp string, mime string, error string"
_RECORDS_SCHEMA = """package string, offset long, record_type string, record_id string, refers_to string, url string,
    date string, status int, content_type string, payload_bytes long, payload_digest string, payload binary,
    error string"""
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/\S+ +(\d{3})\b")
_BYTES_PER_RUN = 1 << 22
_BYTES_PER_BATCH = 1 << 22
# Exceptions raised by corrupt data. Storage I/O errors are excluded so that Spark retries the task.
_CORRUPTION_ERRORS = (ValueError, zlib.error)


def find_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the `package` paths under a directory without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(input_dir)
    )
    return files.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries (`offset`, `length`, `url`, `timestamp`, `mime`) of each distinct non-null `package`.

    An invalid package or index line produces a row with an `error` and does not stop the rest from being read.
    """
    paths = repartition_for_io(packages.select("package").dropna().distinct())
    return _map_rows(
        paths,
        lambda rows: (entry for row in rows for entry in _entries(row["package"])),
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each `read_index` row: its WARC and HTTP fields, and its `payload` without HTTP headers.

    `payload_bytes` and `payload_digest` (hex SHA-1) are computed from the payload, which is verified against the
    declared digest. A revisit has no payload and reports its declared length and digest. Only `package`, `offset`
    and `error` are populated for corrupt records, input rows that already have an error, and rows with a null
    package or byte range. Records are read in full regardless of size.

    Adjacent records go to the same task, and large packages are split across tasks. Empty input gives empty output.
    """
    is_valid_range = (
        col("package").isNotNull() & (col("offset") >= 0) & (col("length") > 0)
    )
    error = coalesce(
        "error",
        when(~is_valid_range.eqNullSafe(True), "the row names no range of a package"),
    )
    ranges = index.select("package", "offset", "length", error.alias("error"))
    partitioned = repartition_for_io(
        ranges, "package", expr(f"offset div {_BYTES_PER_RUN}")
    )
    return _map_rows(
        partitioned.sortWithinPartitions("package", "offset"),
        _read_partition_records,
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if that record is present in `records`."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .dropna(subset="record_id")
        .groupBy(col("record_id").alias("refers_to"))
    )
    payloads = originals.agg(F.max("payload").alias("payload"))
    resolved = null_safe_join(
        records.where(is_revisit).drop("payload"), payloads, ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def _map_rows(rows: DataFrame, partition_func, schema: str) -> DataFrame:
    """Map each partition with a function that consumes and yields dicts, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for result in partition_func(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(result)
            buffer_bytes += 512 + len(result.get("payload") or b"")
            if buffer_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _entries(package: str) -> Iterator[dict]:
    with open_file(package) as file:
        try:
            members = list_members(file)
            indexes = [member for member in members if _INDEX_NAME.search(member.name)]
            if not indexes:
                raise CorruptArchiveError("the package has no index")
            archives = {
                posixpath.basename(member.name): (member, member.data_offset(file))
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            }
            for line in (
                line for index in indexes for line in _read_index_lines(file, index)
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield {"package": package, **_parse_index_entry(line, archives)}
        except _CORRUPTION_ERRORS as exc:
            yield {"package": package, "error": str(exc)}


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    partial_line = b""
    for chunk in (
        inflate(index.chunks(file), GZIP)
        if index.name.endswith(".gz")
        else index.chunks(file)
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_entry(line: bytes, archives: dict[str, tuple[Member, int]]) -> dict:
    """Parse a CDXJ line, which consists of a sort key, a timestamp and a JSON object."""
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        archive, archive_offset = archives[posixpath.basename(fields["filename"])]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (ValueError, LookupError, TypeError):
        return {"error": f"an index line names no range of an archive: {line[:200]!r}"}
    if not archive.is_stored:
        return {
            "error": f"{archive.name} is compressed by ZIP, so no range of it can be read"
        }
    if not 0 <= offset < offset + length <= archive.stored_bytes:
        return {"error": f"a record lies outside {archive.name}"}
    metadata = {
        name: fields[name]
        for name in ("url", "mime")
        if isinstance(fields.get(name), str)
    }
    return {
        "offset": archive_offset + offset,
        "length": length,
        "timestamp": timestamp,
        **metadata,
    }


def _read_partition_records(rows: Iterable[dict]) -> Iterator[dict]:
    for (package, is_readable), ranges in groupby(
        rows, lambda row: (row["package"], row["error"] is None)
    ):
        if not is_readable:
            yield from ranges
            continue
        with open_file(package) as file:
            for row in ranges:
                try:
                    yield row | parse_record(
                        read_range(file, row["offset"], row["length"])
                    )
                except _CORRUPTION_ERRORS as exc:
                    yield row | {"error": str(exc)}


def parse_record(data: bytes) -> dict:
    """Parse a single WARC record, given either uncompressed or as a gzip member."""
    version, warc_headers, block = _split_message(
        b"".join(inflate([data], GZIP)) if data.startswith(_GZIP_MAGIC) else data
    )
    length = _count(warc_headers.get("content-length"))
    if not version.startswith("WARC/") or length is None or length > len(block):
        raise CorruptArchiveError("not a whole WARC record")
    record = {
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "refers_to": warc_headers.get("warc-refers-to"),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
    }
    payload = block[:length]
    headers = {"content-type": warc_headers.get("content-type")}
    if payload and warc_headers.get("content-type", "").startswith("application/http"):
        start_line, headers, payload = _split_message(payload)
        record["status"] = (
            int(status_match[1])
            if (status_match := _STATUS_LINE.match(start_line))
            else None
        )
    record["content_type"] = headers.get("content-type")
    declared_digest = _declared_sha1(warc_headers.get("warc-payload-digest", ""))
    if record["record_type"] == "revisit":
        return record | {
            "payload_bytes": _count(headers.get("content-length")),
            "payload_digest": declared_digest,
        }

    # WARC writers differ on whether they hash a chunked body before or after decoding it, so accept either digest.
    digests = [hashlib.sha1(payload).hexdigest()]
    if headers.get("transfer-encoding", "").lower() == "chunked":
        payload = _decode_chunked(payload)
        digests.append(hashlib.sha1(payload).hexdigest())
    if declared_digest and declared_digest not in digests:
        raise CorruptArchiveError("the payload does not match its digest")
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": digests[-1],
        "payload": payload,
    }


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, unfolded headers keyed by lower-case name, and body."""
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return start_line, headers, b"".join(body)


def _count(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _declared_sha1(digest: str) -> str | None:
    algorithm, _, value = digest.lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    return (
        binascii.unhexlify(value)
        if len(value) == 40
        else base64.b32decode(value, casefold=True)
    ).hex()


def _decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if it is not actually chunked."""
    chunks = []
    offset = 0
    size_pattern = re.compile(rb"([0-9a-fA-F]{1,15})[^\r\n]*\r\n")
    while header := size_pattern.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        chunks.append(body[header.end() : header.end() + size])
        offset = header.end() + size + 2
    return body
