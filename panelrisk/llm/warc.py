"""Write WARC archives (ISO 28500), make them seekable, and read them by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially. Normalisation
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in a sidecar index.
This allows parallel random access to records. Tasks stream archives through PyArrow filesystems.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelrisk.llm.frames import shuffle_partitions
from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise
from panelrisk.sources import files

INDEX_SUFFIX = ".idx.jsonl"
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_LINE_END, _RECORD_END = "\r\n", b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_RECORDS_PER_BATCH = 128


def _header_line(name: str, value: Column) -> Column:
    """Format a header line, or return an empty string if the value is null."""
    return coalesce(
        concat(lit(f"{name}: "), value.cast("string"), lit(_LINE_END)), lit("")
    )


def _record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), digest, url))
    return regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest id gets a response record and
    the rest get revisit records. Payloads are never truncated, and null payloads are written as empty. A null URL is
    written as ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows each get a record, and a
    row with a null id is always a response. Other columns are ignored, and empty input produces no records.
    """
    html = coalesce("html", lit(""))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    df = pages.select(
        col("page_id").cast("long"),
        coalesce(url, lit("about:blank")).alias("url"),
        html.alias("html"),
        sha1(html).alias("digest"),
    ).withColumn(
        "shareable", when(octet_length("html") >= min_revisit_bytes, col("digest"))
    )
    originals = materialise(
        df.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("shareable")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    df = join_lookup(
        df, originals, ["shareable"], "left", frequency="copies", row_width=32
    )
    df = df.withColumn(
        "original", when(col("page_id") < col("original.page_id"), col("original"))
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _RECORD_END.decode(),
    }
    df.select(_format_record(captured_at or datetime.now(UTC))).write.options(
        **options
    ).format("text").save(output_dir)


def _format_record(captured_at: datetime) -> Column:
    original = col("original")
    digest = col("digest")
    is_revisit = original.isNotNull()
    http_header = concat(
        lit(
            f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}"
        ),
        _header_line("Content-Length", octet_length("html")),
        lit(_LINE_END),
    )
    payload = when(is_revisit, "").otherwise(col("html"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), digest),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"], digest)
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    lines = (_header_line(name, value) for name, value in fields.items())
    return concat(
        lit(f"WARC/1.1{_LINE_END}"), *lines, lit(_LINE_END), http_header, payload
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or retried tasks leave no partial output."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name, skipping the first line."""
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record should begin, but there is {line[:40]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    return b"".join(lines)


def _recompress_records(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Stream each record in chunks into a separate gzip member and yield its index entry."""
    offset = 0
    while header := _read_next_header(stream):
        fields = _parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = archive.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining > 0:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise ValueError("the last record is cut short")
            length += archive.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += archive.write(compressor.compress(_RECORD_END) + compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            **_extract_record_identifiers(fields),
        }
        offset += length


def _extract_record_identifiers(fields: dict[str, str]) -> dict[str, str | None]:
    header_names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in header_names.items()}


def _normalise_archive(source: str, output_dir: str, level: int) -> dict:
    # Hashing the path avoids collisions between same-named files in different directories and is stable across retries.
    stem = source.rpartition("/")[2].partition(".")[0]
    target = (
        f"{output_dir}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    )
    filesystem, path = _resolve_filesystem(source)
    num_records = 0
    with (
        filesystem.open_input_stream(path, compression=None) as compressed,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            for num_records, entry in enumerate(
                _recompress_records(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), archive, level
                ),
                1,
            ):
                index.write(json.dumps(entry).encode() + b"\n")
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            raise ValueError(
                f"{source} is not a complete gzipped WARC file: {exc}"
            ) from exc
    return {"source": source, "archive": target, "records": num_records}


def normalise_archives(
    spark: SparkSession, source: str, output_dir: str, level: int = 1
) -> DataFrame:
    """Rewrite the gzipped archives at ``source`` to ``output_dir`` with one gzip member per record and a sidecar index.

    Record bytes are preserved, and memory use is independent of archive and record size. Multi-member input is also
    supported. A corrupt archive fails the job with an error naming the file. Returns each ``source`` with its output
    ``archive`` and number of ``records``.
    """
    files.claim_folder(spark, output_dir, "normalise_archives")
    output_dir = files.as_uri(spark, output_dir)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(path, output_dir, level)
                    for path in batch["path"].to_pylist()
                ]
            )

    # With the content column pruned, Spark only lists the files and partitions them by size.
    paths = (
        spark.read.format("binaryFile")
        .load(source)
        .select(col("_metadata.file_path").alias("path"))
    )
    return materialise(
        paths.mapInArrow(normalise, "source string, archive string, records long")
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes as ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    entries = spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_path = col("_metadata.file_path")
    return entries.select(
        left(index_path, F.length(index_path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, *rest = re.split(rb"\r?\n\r?\n", content, maxsplit=1)
    return _parse_header_fields(header), b"".join(rest)


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("-?[0-9]{1,19}", value) else None


def _parse_record(member: bytes) -> dict:
    fields, payload = _split_header(zlib.decompress(member, _GZIP_WBITS))
    http_fields = {}
    payload = payload[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = _split_header(payload)
    if fields.get("warc-type") == "revisit":
        algorithm, _, digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        # Other WARC writers encode the 20-byte SHA-1 digest in Base32.
        digest = (
            base64.b32decode(digest, casefold=True).hex()
            if len(digest) == 32 and algorithm == "sha1"
            else digest
        )
        size = _parse_int(http_fields.get("content-length"))
        digest = digest if algorithm == "sha1" else None
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    ids = {
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    return {
        **ids,
        **_extract_record_identifiers(fields),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in an index, or any subset of it, by byte offset.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (a page id), ``payload_bytes``,
    ``payload_digest`` (SHA-1 in hexadecimal) and ``payload``. Size and digest are computed from the bytes that were
    read. Revisit records have a null payload and take their size and digest from the headers.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for uri, archive_entries in groupby(entries, key=lambda entry: entry[0]):
            filesystem, path = _resolve_filesystem(uri)
            with filesystem.open_input_file(path) as archive:
                for entry_batch in batched(archive_entries, _RECORDS_PER_BATCH):
                    records = [
                        _parse_record(archive.read_at(length, offset))
                        for _, offset, length in entry_batch
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Index entries are much smaller than their records, so set the partition count explicitly rather than by data size.
    chunk_id = expr(f"offset div {_CHUNK_BYTES}")
    entries = index.select("archive", "offset", "length")
    entries = entries.repartition(
        shuffle_partitions(index.sparkSession), "archive", chunk_id
    )
    return entries.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )
