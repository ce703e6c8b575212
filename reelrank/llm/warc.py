"""Read and write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication.

Each record is a separate gzip member, so it can be read independently by offset. A ``response``
record stores the payload. A ``revisit`` record stores only the digest and a reference to that response.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.arrays import SLICE_BYTES, iter_text_slices
from reelrank.llm.frames import (
    join_by_size,
    temporary_tables,
    row_struct,
    normalised_text,
)
from reelrank.llm.storage import (
    commit_manifest,
    create_file,
    folder_uri,
    new_folder_uri,
    open_file,
    read_manifest,
)
from reelrank.operators.joins import lookup_join, semi_join

# Default timestamp for captures with no known time.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "urn:reelrank:no-url"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP, _READ_BYTES = 31, 1 << 14


def write_archives(
    pages: DataFrame,
    path: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and ``html`` in the new folder ``path`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id
    becomes the response and the others become revisits. Null ids sort last, and rows tied for the lowest
    id are all responses. Null html is written as an empty payload, and a null URL reads back as null.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. The capture time
    comes from ``time_column`` and defaults to :data:`UNKNOWN_TIME`. Other columns are ignored.
    """
    folder = new_folder_uri(pages.sparkSession, path)
    captured_at = (
        coalesce(col(time_column).cast("timestamp"), lit(UNKNOWN_TIME))
        if time_column
        else lit(UNKNOWN_TIME)
    )
    url = make_valid_utf8(col("url").cast("string"))
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        captured_at.alias("time"),
        url.alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"),
        normalised_text("html").cast("binary").alias("payload"),
    )
    captures = captures.withColumn("digest", sha2("payload", 256))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        records = (
            _encode_page_record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            yield _write_file(folder, chain([first_record], records), file_bytes)

    with temporary_tables(pages.sparkSession) as stage:
        original_capture = F.min(struct(isnull("capture.page_id"), "capture"))[
            "capture"
        ].alias("original")
        by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        duplicate_digests = stage(
            by_digest.agg(original_capture, count("*").alias("n"))
            .where(col("n") > 1)
            .drop("n")
        )
        joined = join_by_size(captures, duplicate_digests, "digest", "left")
        return commit_manifest(
            joined.mapInArrow(
                write_partition, "file string, n_bytes bigint, n_records bigint"
            ),
            path,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all captures as :data:`RECORD_SCHEMA` rows. Revisits have a null payload and payload size.

    Every payload is verified against its digest; a corrupt or truncated archive raises an error.
    """
    folder = folder_uri(spark, path)
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        return _batch_records(
            (record for name in file_names for record in _read_file(folder, name)),
            schema,
        )

    return read_manifest(spark, path).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_payloads(requested: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Return the ``requested`` rows of the archive ``index``, each with its full ``payload``.

    A revisit resolves to the payload of its response, or null if that response is missing from the index.
    Only the required records are read, by offset, and each is read once even if many rows refer to it.
    """
    folder = folder_uri(index.sparkSession, path)
    schema = pa.schema(map(RECORD_SCHEMA.field, ("record_id", "payload")))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, file_entries in groupby(entries, itemgetter("file")):
            with open_file(folder, name) as file:
                for entry in file_entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP
                    )
                    yield {**entry, **_parse_capture(*_split_record(record))}

    keyed = requested.select(
        row_struct(), coalesce("refers_to_record", "record_id").alias("record_id")
    )
    responses = index.where(col("record_type") == "response").select(
        "record_id", "file", "offset", "length"
    )
    locations = semi_join(responses, keyed, ["record_id"]).dropDuplicates(["record_id"])
    sorted_locations = locations.repartitionByRange(
        "file", "offset"
    ).sortWithinPartitions("file", "offset")
    payloads = sorted_locations.mapInArrow(
        lambda batches: _batch_records(fetch_records(batches), schema),
        from_arrow_schema(schema),
    )
    # Hint a sort-merge join: Spark estimates the payloads' size from the location rows and might broadcast them.
    joined = lookup_join(keyed, payloads.hint("merge"), ["record_id"], "left")
    return joined.select(
        col("row").withField("payload", col("payload")).alias("row")
    ).select("row.*")


def _batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += record["length"] + (record["payload_bytes"] or 0)
        if n_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_file(
    folder: str, records: Iterator[bytes], file_bytes: int
) -> pa.RecordBatch:
    """Write records until they are exhausted or the file reaches ``file_bytes``, and return its manifest entry."""
    name, file = create_file(
        folder, f"pages-{TaskContext.get().partitionId():07}", ".warc.gz"
    )
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with file:
        file.write(
            _encode_record(
                warcinfo_headers,
                b"software: reelrank\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        n_records = 0
        for record in records:
            file.write(record)
            n_records += 1
            if file.tell() >= file_bytes:
                break
        return pa.RecordBatch.from_pylist(
            [{"file": name, "n_bytes": file.tell(), "n_records": n_records}]
        )


def _encode_page_record(
    digest: str, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _capture_id(capture, digest),
        "WARC-Date": _format_warc_date(capture["time"]),
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _capture_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["time"]),
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _encode_record(
        headers, http_headers + _DOUBLE_CRLF + (b"" if is_revisit else payload)
    )


def _encode_record(headers: dict, block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _DOUBLE_CRLF + block + _DOUBLE_CRLF, level=3, wbits=_GZIP
    )


def _capture_id(capture: dict, digest: str) -> str:
    """Derive a deterministic record id, so a revisit can reference its response and retries write the same id."""
    return _record_id(
        f"{capture['page_id']} {_format_warc_date(capture['time'])} {digest} {_format_target_uri(capture['url'])}"
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _format_target_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else quote(url, _VISIBLE_ASCII)


def _read_file(folder: str, name: str) -> Iterator[dict]:
    with open_file(folder, name) as file:
        for offset, length, record in _iter_gzip_members(file):
            headers, body = _split_record(record)
            if headers["warc-type"] in ("response", "revisit"):
                yield {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    **_parse_capture(headers, body),
                }


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_DOUBLE_CRLF)
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {field.lower(): value.strip() for field, _, value in fields}, body


def _parse_capture(headers: dict[str, str], body: bytes) -> dict:
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    payload = None
    if headers["warc-type"] == "response":
        payload = body[: int(headers["content-length"])].partition(_DOUBLE_CRLF)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"The payload of record {headers['warc-record-id']} does not have its digest."
            )
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": (
            None
            if headers["warc-target-uri"] == _PLACEHOLDER_URL
            else headers["warc-target-uri"]
        ),
        "captured_at": datetime.fromisoformat(headers["warc-date"]),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    stream = pa.BufferedInputStream(file, SLICE_BYTES)
    offset = 0
    bytes_read = 0
    unused_data = b""
    while offset < file.size():
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        while not decompressor.eof:
            data = unused_data or stream.read(_READ_BYTES)
            if not data:
                raise ValueError("An archive ends in the middle of a record.")
            bytes_read += 0 if unused_data else len(data)
            chunks.append(decompressor.decompress(data))
            unused_data = decompressor.unused_data
        yield offset, bytes_read - len(unused_data) - offset, b"".join(chunks)
        offset = bytes_read - len(unused_data)
