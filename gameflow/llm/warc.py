"""Read and write WARC 1.1 archives (ISO 28500) as a DataFrame of chunks.

A record has one row per payload chunk, with ``record_id``, a zero-based ``chunk_no`` and ``data``.
Each row repeats the record's ``headers`` and ``http_head``, so filtering on them keeps whole
records. Archives are streamed one chunk at a time, so memory use depends on the chunk size rather
than the record size. Rows read from an archive also carry the payload's cumulative size and SHA-1,
so a record can be verified from its last row alone.

Tasks access archives through Arrow filesystems, which support shared mounts, HDFS and S3.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gameflow.llm.batches import Batches, map_batches, slice_by_bytes
from gameflow.operators.joins import salted_join, split_by_candidate_keys
from gameflow.sources import files
from gameflow.sources.scratch import stage

CHUNK_SCHEMA = """
    record_id string, chunk_no bigint, data binary, headers map<string, string>, http_head binary,
    is_last boolean, bytes_so_far bigint, digest_so_far string, declared_digest string
"""
CHUNK_BYTES = 1 << 20

_PAGE_URN_PREFIX = "urn:page:"
# Standard WARC profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "\r\n".join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_MAX_HEADER_BYTES = 1 << 26
_BYTES_PER_BATCH = 1 << 22


def pages_to_chunks(
    pages: DataFrame,
    date: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to a chunked record captured at ``date``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` gets the ``response``, and the rest become ``revisit``
    records that refer to it and store no payload. Null IDs sort first, and a null URL is written as
    ``about:blank``. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    is_large = F.length("payload") >= min_revisit_bytes
    payloads = payloads.withColumn(
        "content", F.when(is_large, F.unhex(F.sha2("payload", 256)))
    )
    by_hash = payloads.where(is_large).groupBy("content")
    originals = by_hash.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = stage(originals.where("copies > 1").drop("copies"))
    candidates, unique = split_by_candidate_keys(payloads, originals, "content")
    with_originals = salted_join(candidates, originals, "content").unionByName(
        unique, allowMissingColumns=True
    )

    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> page_id")
    http_head = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.length("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _page_record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _page_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_head) + stored_bytes).cast("string"),
    }
    headers = F.create_map(
        *chain.from_iterable((F.lit(name), value) for name, value in fields.items())
    )
    records = with_originals.select(
        fields["WARC-Record-ID"].alias("record_id"),
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        F.substring("payload", 1, stored_bytes).alias("stored"),
    )
    last_chunk = f"greatest(length(stored) - 1, 0) DIV {chunk_bytes}"
    return records.selectExpr(
        "*", f"explode(sequence(0, {last_chunk})) AS chunk_no"
    ).selectExpr(
        *("record_id", "chunk_no"),
        f"substring(stored, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
        *("headers", "http_head"),
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract ``page_id`` from a record ID made by ``pages_to_chunks``, or null for other IDs."""
    return F.regexp_extract(record_id, rf"\A<{_PAGE_URN_PREFIX}(-?\d+)>\z", 1).try_cast(
        "bigint"
    )


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Write one archive per partition and return each one's ``path`` and ``records`` count.

    ``folder`` must be empty. A record's chunks must be contiguous and ordered within a partition,
    as returned by ``pages_to_chunks`` and ``read_chunks``. After a shuffle, repartition by
    ``record_id`` and sort by ``record_id`` and ``chunk_no``. Each record is a separate gzip member,
    and line breaks in its headers are percent-encoded. An archive is renamed to its final path only
    once complete, and a retried task overwrites it.
    """
    spark = chunks.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    write = partial(
        _write_partition, files.qualify_path(spark, folder), compression_level
    )
    projected = chunks.select("record_id", "chunk_no", "data", "headers", "http_head")
    return stage(map_batches(projected, write, "path string, records bigint"))


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read any ``.warc`` and ``.warc.gz`` files in ``folder`` into ``CHUNK_SCHEMA`` rows.

    Header names are lowercased. The payload is the body for an HTTP message, and the whole content
    block for any other record. An empty payload yields one empty chunk. Digests are lowercase hex.
    A truncated or malformed archive raises an error that includes its path.
    """
    paths = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))
    return map_batches(
        paths, partial(_read_partition, schema, chunk_bytes), CHUNK_SCHEMA
    )


def chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Summarise the output of ``read_chunks`` as one row per record, without a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload, or taken from the
    headers for revisits. ``is_intact`` is false if the payload does not match its declared digest.
    """
    is_revisit = "headers['warc-type'] = 'revisit'"
    declared_bytes = (
        r"regexp_extract(string(http_head), r'(?im)^content-length:\s*(\d+)')"
    )
    return chunks.where("is_last").selectExpr(
        "record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS target_uri",
        "headers['warc-refers-to'] AS refers_to",
        f"IF({is_revisit}, try_cast({declared_bytes} AS bigint), bytes_so_far) AS payload_bytes",
        f"IF({is_revisit}, declared_digest, digest_so_far) AS payload_digest",
        f"coalesce({is_revisit} OR declared_digest = digest_so_far, true) AS is_intact",
    )


def _page_record_id(id_column: str) -> Column:
    return F.format_string(f"<{_PAGE_URN_PREFIX}%s>", id_column)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_partition(folder: str, level: int, batches: Batches) -> Batches:
    chunks = (
        chunk
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
        for chunk in batch[row_slice].to_pylist()
    )
    if (peeked_chunk := next(chunks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        for first_chunk in chain([peeked_chunk], chunks):
            with gzip.GzipFile("", "wb", level, archive, mtime=0) as member:
                _write_record(member, first_chunk, chunks)
            record_count += 1
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})


def _write_record(
    archive: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    """Write one record, starting with ``first_chunk`` and continuing from ``remaining_chunks``."""
    fields = [
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES)
        for name, value in first_chunk["headers"]
    ]
    http_head = first_chunk["http_head"] or b""
    archive.write("\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + http_head)
    content_length = {name.lower(): value for name, value in first_chunk["headers"]}[
        "content-length"
    ]
    remaining_bytes = int(content_length) - len(http_head)
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        remaining_bytes -= archive.write(chunk["data"] or b"")
        if not remaining_bytes:
            archive.write(b"\r\n\r\n")
            return
    raise ValueError(
        f"the chunks of {first_chunk['record_id']} are out of order or of the wrong length"
    )


def _read_partition(schema: pa.Schema, chunk_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for chunk in _read_archive(uri, chunk_bytes):
            rows.append(chunk)
            buffered_bytes += sum(
                map(
                    len, [chunk["data"], chunk["http_head"], *chunk["headers"].values()]
                )
            )
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        archive = (
            gzip.GzipFile(fileobj=raw)
            if uri.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := archive.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(archive, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is not a sound archive: {error!r}") from error


def _read_record(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_header_block(archive, _MAX_HEADER_BYTES))
    content_length = int(headers["content-length"])
    http_head = b""
    if content_length < 0:
        raise ValueError("a record's length is negative")
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head = _read_header_block(archive, min(content_length, _MAX_HEADER_BYTES))
    record = {
        "record_id": headers["warc-record-id"],
        "headers": headers,
        "http_head": http_head,
        "declared_digest": _as_hex_sha1(headers.get("warc-payload-digest", "")),
    }
    digest = hashlib.sha1()
    payload_bytes = content_length - len(http_head)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = archive.read(stop - start)
        if len(data) < stop - start:
            raise EOFError("the last record is cut off")
        digest.update(data)
        progress = {"bytes_so_far": stop, "digest_so_far": digest.hexdigest()}
        yield record | progress | {
            "chunk_no": chunk_no,
            "data": data,
            "is_last": stop == payload_bytes,
        }


def _read_header_block(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next empty line, stopping after at most ``limit`` bytes."""
    header_block = bytearray()
    while True:
        line = archive.readline(limit - len(header_block))
        header_block += line
        if not line.strip(b"\r\n"):
            return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", header_block).splitlines():
        name, colon, value = (
            part.strip().decode(errors="replace") for part in line.partition(b":")
        )
        if colon:
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _as_hex_sha1(digest_header: str) -> str | None:
    """Convert a Base32 or hex SHA-1 digest header to hex, or return None for any other format."""
    if base32_match := re.fullmatch(r"SHA-?1:([A-Z2-7]{32})", digest_header.upper()):
        return base64.b32decode(base32_match[1]).hex()
    hex_match = re.fullmatch(r"sha-?1:([0-9a-f]{40})", digest_header.lower())
    return hex_match and hex_match[1]
