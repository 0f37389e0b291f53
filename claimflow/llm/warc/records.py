"""Parse WARC archives into records, and HTTP responses into status, headers and payload."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.llm.warc.headers import HEADERS_TYPE
from claimflow.llm.warc.members import GZIP_MAGIC, GzipMembers

# Maps WARC header names to output columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "warc_type",
    "warc-target-uri": "target_uri",
    "warc-date": "warc_date",
    "warc-profile": "profile",
    "warc-payload-digest": "payload_digest",
    "warc-etag": "warc_etag",
    "warc-truncated": "truncated",
}
_RECORD_SCHEMA = ", ".join(
    [
        "path string",
        *[f"{column} string" for column in _HEADER_TO_COLUMN.values()],
        f"http_status int, http_headers {HEADERS_TYPE}, payload binary, problem string",
    ]
)

_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD = 2048
_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n?")
_LENGTH = re.compile(r"[0-9]{1,9}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the uncompressed or gzipped archives at a path or glob.

    Each task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it one
    record at a time.
    """
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse each archive's ``content`` into one row per record, keeping the archive's ``path``.

    ``payload`` is the raw body for HTTP responses and the full content block for other records.
    Corrupt data never fails the job: it is always reported as a row with ``problem`` set, and parsing
    resumes at the next record, if any. Malformed dates become null. Null or empty content yields no
    records, duplicate archives yield duplicate records, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py() or b""):
                    buffer.append({"path": path, **record})
                    buffered_bytes += len(record.get("payload", b"")) + _RECORD_OVERHEAD
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    input_df = archives.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    records = input_df.mapInArrow(parse_batches, _RECORD_SCHEMA)
    return records.withColumn("warc_date", F.col("warc_date").try_cast("timestamp"))


def _iter_records(content: bytes) -> Iterator[dict]:
    return (
        _iter_gzip_records(content)
        if content.startswith(GZIP_MAGIC)
        else _parse_record_stream(io.BytesIO(content))
    )


def _iter_gzip_records(content: bytes) -> Iterator[dict]:
    """Yield the records of all valid members, and one error record per run of corrupt members."""
    reader = GzipMembers(content)
    is_recovering = False
    while reader:
        try:
            for record in _parse_record_stream(io.BufferedReader(reader)):
                is_recovering = False
                yield record
            return
        except zlib.error:
            if not is_recovering:
                yield {"problem": "damaged compression"}
            reader, is_recovering = reader.after_damage(), True


def _parse_record_stream(stream: BinaryIO) -> Iterator[dict]:
    is_recovering = False
    for line in stream:
        if _VERSION.fullmatch(line):
            record = _read_record(stream)
            is_recovering = "problem" in record
            yield record
        elif line.strip() and not is_recovering:
            is_recovering = True
            yield {"problem": "data outside any record"}


def _read_record(stream: BinaryIO) -> dict:
    headers = {name.lower(): value for name, value in _read_headers(stream)}
    record = {column: headers.get(name) for name, column in _HEADER_TO_COLUMN.items()}
    if (record["target_uri"] or "").startswith("<"):
        record["target_uri"] = record["target_uri"][1:].removesuffix(">")
    if not _LENGTH.fullmatch(length := headers.get("content-length", "")):
        return {**record, "problem": "no usable Content-Length"}

    record["payload"] = block = stream.read(int(length))
    if len(block) < int(length):
        record["problem"] = "the archive ends inside the record"
    if record["warc_type"] in ("response", "revisit") and (
        status_match := _STATUS_LINE.match(block)
    ):
        message = io.BytesIO(block)
        message.seek(status_match.end())
        record["http_status"], record["http_headers"] = int(
            status_match[1]
        ), _read_headers(message)
        record["payload"] = message.read()
    return record


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (name, value) pairs up to the next empty line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and headers:
            headers[-1].append(text.strip())
        else:
            name, _, value = text.partition(":")
            headers.append([name.strip(), value.strip()])
    return [(name, " ".join(filter(None, lines))) for name, *lines in headers]
