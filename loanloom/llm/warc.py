"""Read and write web pages as Zstandard WARC archives: a shared dictionary, then one frame per record."""

import io
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.arrays import iter_record_chunks
from loanloom.llm.rows import bounded_sample, column
from loanloom.llm.staging import Scratch
from loanloom.llm.warc_records import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    FrameReader,
    WarcError,
    format_record,
    parse_record,
    sha1_digest,
    build_skippable_frame,
)
from loanloom.operators.joins import lookup_join
from loanloom.sources.files import Location

# Extension fields that link a record to its source row, and a revisit to the row of the original response.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

# The dictionary is trained on the leading bytes of a bounded sample of pages.
_DICTIONARY_BYTES = 2**16
_SAMPLE_PAGES = 500
_SAMPLE_PAGE_BYTES = 2**13
_BATCH_BYTES, _RENAMES_AT_ONCE = 4 * 2**20, 32

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to archives of about ``archive_bytes`` in a new directory at ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the rest as revisit records without a payload. Rows tied for that id are
    all responses, and a null id sorts lowest. Null HTML becomes an empty payload, and a null or empty
    URL becomes ``about:blank``.
    """
    html = coalesce(column(html_column).cast("binary"), lit(b""))
    payloads_df = pages.select(
        column(id_column).cast("long").alias("id"),
        column(url_column).cast("string").alias("url"),
        html.alias("payload"),
        unhex(sha2(html, 256)).alias("digest"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch("warc-work") as scratch:
        duplicates_df = (
            payloads_df.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("id").alias("response_id"), count("*").alias("copies"))
            .where("copies > 1")
        )
        joined_df = lookup_join(
            payloads_df, scratch.stage(duplicates_df.drop("copies")), "digest"
        )
        archives_df = joined_df.mapInArrow(
            partial(
                _build_archives, _train_dictionary(payloads_df), date, archive_bytes
            ),
            "value binary",
        )
        # Spark's text writer commits files safely on any file system, even when tasks are retried. It writes
        # each row's bytes unchanged; the line separator is set to an empty skippable frame, which readers ignore.
        writer = archives_df.selectExpr("string(value)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            path,
            compression="none",
            lineSep=build_skippable_frame(SKIPPABLE_MAGICS[0]).decode(),
        )
    _rename_archive_files(Location(pages.sparkSession, path))


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 * 2**20,
    stream_from_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob pattern) into one row per record.

    Each row has the ``archive``, the ``offset`` and ``frame_bytes`` of its frame, ``record_type``,
    ``record_id``, ``url``, all ``fields`` and ``http_headers`` keyed by lowercase name, and the ``payload``.
    The version, required fields, lengths, checksums and digests are validated. In ``strict`` mode, a
    corrupt record fails the job with its file and offset. Otherwise it yields a row with an ``error``, and
    reading resumes at the next frame if one can be located. An empty file yields no records.

    Spark loads each archive whole into a single task. Archives of ``stream_from_bytes`` or more are
    streamed by the task instead, which requires a file system that Arrow supports.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_large = col("length") >= stream_from_bytes
    archives_df = (
        files_df.where(~is_large)
        .select("path", "content")
        .unionByName(files_df.where(is_large).select("path"), allowMissingColumns=True)
    )
    return archives_df.mapInArrow(
        partial(_read_archives, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _rename_archive_files(directory: Location) -> None:
    def rename(name: str) -> None:
        (directory / name).move_to(directory / f"{name.removesuffix('.txt')}.warc.zst")

    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(rename, directory.names()))


def _train_dictionary(df: DataFrame) -> bytes | None:
    """Train a compression dictionary, or return None if there is too little data; the format makes it optional."""
    truncated_df = df.withColumn("payload", substring("payload", 1, _SAMPLE_PAGE_BYTES))
    sample = bounded_sample(
        truncated_df, xxhash64("id", "url"), _SAMPLE_PAGES, df.count()
    ).collect()
    examples = [
        _format_page_record(
            {**row.asDict(), "response_id": None}, "2000-01-01T00:00:00Z"
        )
        for row in sample
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, examples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _build_archives(
    dictionary: bytes | None,
    date: str,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    dictionary_frame = (
        build_skippable_frame(DICTIONARY_MAGIC, zstandard.compress(dictionary))
        if dictionary
        else b""
    )
    frames = bytearray()
    for pages in iter_record_chunks(batches):
        for page in pages:
            frames += compressor.compress(_format_page_record(page, date))
            if len(frames) >= archive_bytes:
                yield pa.record_batch({"value": [dictionary_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"value": [dictionary_frame + frames]})


def _format_page_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.UUID(bytes=page['digest'][:16]), str(page_id)).urn}>"

    payload = page["payload"]
    response_id = page["response_id"]
    is_revisit = response_id not in (None, page["id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["id"],
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not is_revisit:
        return format_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": build_record_id(response_id),
        REFERS_TO_PAGE_FIELD: response_id,
    }
    return format_record(fields | revisit_fields, http_header.encode())


def _read_archives(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as stream:
                for row in _read_archive(FrameReader(stream, max_record_bytes)):
                    if strict and "error" in row:
                        raise WarcError(
                            f"{path} at byte {row['offset']}: {row['error']}"
                        )
                    rows.append({"archive": path, **row})
                    buffered_bytes += 1_000 + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, file_path = FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return file_system.open_input_stream(file_path, compression=None, buffer_size=2**20)


def _read_archive(reader: FrameReader) -> Iterator[dict]:
    try:
        for frame in reader.frames():
            yield {
                "offset": reader.offset,
                "frame_bytes": len(frame),
                **_read_record(reader, frame),
            }
    except WarcError as error:
        yield {"offset": reader.offset, "error": str(error)}


def _read_record(reader: FrameReader, frame: bytes) -> dict:
    try:
        fields, http_headers, payload = parse_record(reader.decompress(frame))
    except WarcError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_headers": http_headers,
        "payload": payload,
    }
