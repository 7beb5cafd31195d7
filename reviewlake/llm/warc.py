"""Reader and writer for WARC 1.1 web archives, with each record compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, substr

from reviewlake.llm.task_files import create_file, resolve_empty_output_uri, open_file
from reviewlake.sources.files import StoragePath

TARGET_FILE_BYTES = 1024**3
FILE_SUFFIX = ".warc.gz"

SPAN_SCHEMA = "offset bigint, length bigint, digest binary, record_id string, url string, payload binary"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8192
_MAX_HEADER_BYTES = 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_HEADER_FIELD_PATTERN = re.compile(
    rb"^(warc-record-id|warc-target-uri|content-length):[ \t]*(.*?)\r?$",
    re.IGNORECASE | re.MULTILINE,
)


class Span(NamedTuple):
    """A byte range of a file and its SHA-256: one valid record if ``record_id`` is set, otherwise corrupt data."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None = None
    url: str | None = None
    payload: bytes | None = None


def write_archive(
    pages: DataFrame, folder: str, date: str, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to an empty folder as resource records and return the count.

    ``date`` is the capture timestamp, such as ``2024-01-31T12:00:00Z``. Each task writes its own partition without a
    shuffle and rolls over to a new file after ``file_bytes``. Record ids are derived from page content, so duplicate
    rows share an id. A null ``html`` becomes an empty payload, a null ``url`` omits its header field, and line breaks
    in a URL are percent-encoded. Other columns are ignored, and empty input produces no files.
    """
    write_partition = partial(
        _write_files,
        folder=resolve_empty_output_uri(pages.sparkSession, folder),
        date=date,
        file_bytes=file_bytes,
    )
    rows = pages.select("page_id", make_valid_utf8("url"), col("html").cast("binary"))
    return (
        rows.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .collect()[0][0]
        or 0
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list archive files as ``file`` (relative to ``folder``) and ``path``.

    Return an empty DataFrame if the folder does not exist.
    """
    location = StoragePath(spark, folder)
    if not location.exists():
        return spark.createDataFrame([], "file string, path string")
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{FILE_SUFFIX}", recursiveFileLookup=True
    )
    return files.select(
        substr("path", lit(len(location.uri) + 2)).alias("file"), "path"
    )


def read_spans(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Split the file at each ``path`` into ``SPAN_SCHEMA`` rows, passing through the other columns of ``files``.

    Every byte belongs to exactly one span. Files are streamed, and reading resumes at the next valid record after
    corrupt data. With ``payloads=False``, memory use is constant regardless of record size.
    """
    passthrough_schema = files.drop("path", *Span._fields).schema
    output_schema = ", ".join(filter(None, [passthrough_schema.toDDL(), SPAN_SCHEMA]))
    span_types = [
        pa.int64(),
        pa.int64(),
        pa.binary(),
        pa.string(),
        pa.string(),
        pa.binary(),
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                with open_file(path) as file:
                    for spans in _batch_spans(scan_spans(file, payloads)):
                        columns = [
                            batch[name].take([row_index] * len(spans))
                            for name in passthrough_schema.names
                        ]
                        columns += map(pa.array, zip(*spans, strict=True), span_types)
                        yield pa.record_batch(
                            columns, [*passthrough_schema.names, *Span._fields]
                        )

    return (
        files.filter("path IS NOT NULL")
        .select(*passthrough_schema.names, "path")
        .mapInArrow(read_partition, output_schema)
    )


def scan_spans(file: BinaryIO, payloads: bool) -> Iterator[Span]:
    """Yield the spans of a file in offset order."""
    file_size, offset = file.seek(0, 2), 0
    while offset < file_size:
        span = _read_record_at(file, offset, payloads) or _read_corrupt_span(
            file, offset
        )
        yield span
        offset += span.length


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in zip(*batch.columns, strict=True))
    members = (
        _build_gzip_member(*(value.as_py() for value in page), date) for page in pages
    )
    file_counter = count()
    member = next(members, None)
    while member:
        bytes_written = record_count = 0
        with create_file(
            f"{folder}/part-{TaskContext.get().partitionId():05d}-{next(file_counter):04d}{FILE_SUFFIX}"
        ) as file:
            while member and (not record_count or bytes_written < file_bytes):
                bytes_written += file.write(member)
                record_count += 1
                member = next(members, None)
        yield pa.record_batch({"records": [record_count]})


def _build_gzip_member(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    payload = html or b""
    digest = base64.b32encode(hashlib.sha256(payload).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + payload + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _read_record_at(file: BinaryIO, offset: int, payloads: bool) -> Span | None:
    """Return the record at ``offset``, or ``None`` if it fails decompression, checksum, header or length checks."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    content = bytearray()
    compressed_size = decompressed_size = 0
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk:
            return None
        bytes_consumed = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:bytes_consumed])
        compressed_size = compressed_size + bytes_consumed
        decompressed_size = decompressed_size + len(decompressed)
        if payloads or len(content) < _MAX_HEADER_BYTES:
            content += decompressed

    header, _, block = content.partition(_BLANK_LINE)
    fields = {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    content_length = decompressed_size - len(header) - 2 * len(_BLANK_LINE)
    if (
        not header.startswith(b"WARC/")
        or "warc-record-id" not in fields
        or fields.get("content-length") != str(content_length)
    ):
        return None
    payload = bytes(block[:content_length]) if payloads else None
    return Span(
        offset,
        compressed_size,
        digest.digest(),
        fields["warc-record-id"],
        fields.get("warc-target-uri"),
        payload,
    )


def _read_corrupt_span(file: BinaryIO, offset: int) -> Span:
    """Return the span from ``offset`` to the next valid record or the end of the file."""
    digest, end = hashlib.sha256(), offset
    while True:
        file.seek(end)
        chunk = file.read(_READ_BYTES + len(_GZIP_MAGIC))
        magic_index = chunk.find(_GZIP_MAGIC, 1)
        skipped = chunk[: magic_index if magic_index > 0 else _READ_BYTES]
        digest.update(skipped)
        end += len(skipped)
        if not chunk or (
            magic_index > 0 and _read_record_at(file, end, payloads=False)
        ):
            return Span(offset, end - offset, digest.digest())


def _batch_spans(spans: Iterator[Span]) -> Iterator[list[Span]]:
    batch, batch_bytes = [], 0
    for span in spans:
        batch.append(span)
        batch_bytes += span.length + len(span.payload or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
