"""Tests for writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import base64
import gzip
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from gameflow.llm import queries, queries_sql, warc
from tests.llm.corpus import run_corpus_sql, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    collect_tuples,
    write_parquet_file,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2025-03-01T00:00:00Z"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def write_page_archives(spark, rows, output_dir, chunk_bytes):
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload", "content", "headers"
    )
    return warc.write_archives(
        warc.pages_to_chunks(pages_df, DATE, chunk_bytes=chunk_bytes), str(output_dir)
    )


def make_external_record(record_type, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <urn:{record_type}>",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_only_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, small_slices, no_broadcasts
):
    payloads = [None, "", "x" * 999, "é" * 500, FAKE_RECORD_HEADER * 40, "\x00"] * 2
    payloads += [generate_text(0, 400_000)] + ["hot" * 400] * 60
    urls = [
        None,
        "",
        "http://example.org/a\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    rows = [(i - 5, urls[i % 4], html) for i, html in enumerate(payloads)]
    rows += [(None, None, "é" * 500), rows[3], rows[9]]
    write_parquet_file(tmp_path / "pages.parquet", rows, PAGES_SCHEMA)

    archived_df = queries.archive_pages(spark, str(tmp_path))

    expected = run_corpus_sql(queries_sql.ARCHIVED_PAGES, tmp_path)
    assert_same_rows(archived_df.select(expected.column_names), expected)
    assert archived_df.filter("record_type = 'revisit'").count() == 63
    assert archived_df.filter("NOT is_intact").count() == 0


def test_archived_dataset_pages_match_reference_sql(spark, data_root):
    expected = run_corpus_sql(queries_sql.ARCHIVED_PAGES, f"{data_root}/sf0.01")
    archived_df = queries.archive_pages(spark, f"{data_root}/sf0.01")
    assert_same_rows(archived_df.select(expected.column_names), expected)


def test_chunks_round_trip_payloads_with_running_digests(spark, tmp_path, tiny_batches):
    pages = {
        size: generate_text(size, 400)[:size] for size in (0, 1, 63, 64, 65, 128, 2000)
    }
    archive_dir = tmp_path / "an odd #folder"
    write_page_archives(
        spark,
        [(size, None, html) for size, html in pages.items()],
        archive_dir,
        chunk_bytes=50,
    )

    chunks_df = warc.read_chunks(spark, str(archive_dir), chunk_bytes=64)

    expected = [
        (
            size,
            start // 64,
            prefix[start:],
            len(prefix),
            sha1(prefix).hexdigest(),
            len(prefix) == size,
        )
        for size, html in pages.items()
        for start in range(0, max(size, 1), 64)
        for prefix in [html.encode()[: start + 64]]
    ]
    columns = ["chunk_no", "data", "bytes_so_far", "digest_so_far", "is_last"]
    assert_same_rows(
        chunks_df.select(warc.extract_page_id("record_id"), *columns), expected
    )

    warc.write_archives(chunks_df, f"{tmp_path}/copy")
    assert_same_rows(
        warc.read_chunks(spark, f"{tmp_path}/copy", chunk_bytes=64), chunks_df
    )


def test_writes_standard_warc_format(spark, tmp_path):
    manifest_df = write_page_archives(
        spark, [(7, "http://example.org/", "<p>é")], tmp_path, 2
    )

    (archive,) = tmp_path.iterdir()
    http_response = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_response += "Content-Length: 5\r\n\r\n<p>é"
    lines = [
        *[
            "WARC/1.1",
            "WARC-Type: response",
            "WARC-Record-ID: <urn:page:7>",
            f"WARC-Date: {DATE}",
        ],
        "WARC-Target-URI: http://example.org/",
        f"WARC-Payload-Digest: sha1:{sha1('<p>é'.encode()).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        *[f"Content-Length: {len(http_response.encode())}", "", http_response, "", ""],
    ]
    assert gzip.decompress(archive.read_bytes()).decode() == "\r\n".join(lines)
    assert collect_tuples(manifest_df) == [(f"file:{archive}", 1)]


def test_reads_and_verifies_external_archives(spark, tmp_path):
    digest = sha1(b"body")
    digest_header = (
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}"
    )
    content_type_header = "content-type: application/http;\r\n\tmsgtype=response"
    (tmp_path / "plain.warc").write_bytes(
        make_external_record(
            "response", b"HTTP/1.0 200 OK\n\nbody", digest_header, content_type_header
        )
        + make_external_record("resource", b"changed", digest_header)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(make_external_record("warcinfo", b"body"))
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    actual = records(warc.chunks_to_records(warc.read_chunks(spark, str(tmp_path))))

    assert {
        row["record_type"]: (row["payload_digest"], row["is_intact"]) for row in actual
    } == {
        "response": (digest.hexdigest(), True),
        "resource": (sha1(b"changed").hexdigest(), False),
        "warcinfo": (digest.hexdigest(), True),
    }


def test_corruption_raises_instead_of_losing_data(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("resource", b"a payload")[:-8]
    )
    with pytest.raises(PythonException, match="cut.warc is not a sound archive"):
        warc.read_chunks(spark, str(tmp_path)).collect()

    chunks_df = warc.pages_to_chunks(
        make_df(spark, [(1, None, "abcdef")], PAGES_SCHEMA), DATE, chunk_bytes=2
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), f"{tmp_path}/new")
    assert warc.read_chunks(spark, f"{tmp_path}/new").count() == 0


def test_empty_input_produces_no_records(spark, tmp_path):
    write_parquet_file(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert queries.archive_pages(spark, str(tmp_path)).count() == 0
